"""Page rendering; all pages here are made up for the tests."""

from tripspark.llm.html_text import render, render_pages


def test_blocks_lists_and_tables_keep_their_layout():
    html = """<html><head><title>no</title><style>p{}</style></head><body><h1>Top &amp; more</h1><p>one
      <b>bold</b>text<p>two<br>lines<div hidden>never</div><span style="display: none">no</span>
      <ul><li>a<li>b<ol><li>x</li><li>y</ol><li>c</ul>
      <table><tr><th>name<th>n<tr><td>long name<td>1<tr><td>b<td>22</table>
      <pre>  kept
    as is</pre>end<script>var x = "</p>";</script>"""
    assert render(html) == (
        "Top & more\n\none boldtext\n\ntwo\nlines\n\n- a\n- b\n  1. x\n  2. y\n- c\n\n"
        "name      | n\nlong name | 1\nb         | 22\n\n  kept\n    as is\n\nend")


def test_odd_pages_render():
    assert render(None) == render("") == ""
    assert render("a < b & c &lt; d</p></div>") == "a < b & c < d"
    assert render("<div>" * 30_000 + "deep") == "deep"
    assert render("<td>lone cell</td><li>lone item") == "lone cell\n- lone item"
    assert render("<table><tr><td><table><tr><td>in<td>ner</table><td>out</table>") == "in | ner | out"
    assert len(render("<p>word " * 50_000).split()) == 50_000


def test_a_head_without_end_tag_hides_no_text():
    assert render("<head><title>x</title>Hello<br>world") == "Hello\nworld"
    assert render("<head><title>x</title>\n<meta name=a><br>one<p>two") == "one\n\ntwo"
    assert render("<head><head><title>x</title><li>first<li>second") == "- first\n- second"
    assert render("<table><tr><td><head><td>cell</table>") == " | cell"
    assert render("<head><noscript><img>no</noscript><style>no</style></head><body>yes") == "yes"


def test_drawings_and_formulas_show_their_text():
    drawing = "<svg><title>no</title><desc>no</desc><path d='M0'/><text>May</text><text>June</text></svg>"
    assert render(f"<p>Sales {drawing} rise") == "Sales\nMay\nJune\nrise"
    assert render("<p>so <math><semantics><mi>x</mi><mo>=</mo><mn>2</mn><annotation>no</annotation></semantics></math>.") == "so x=2."
    assert render("<desc>shown</desc>") == "shown"


def test_every_page_keeps_its_row(spark, sf_small):
    pages = spark.createDataFrame([(1, None, "x"), (1, "<p>a", "y"), (1, "<p>a", "y")], "page_id long, html string, page_text string")
    assert sorted(r["page_text"] for r in render_pages(pages).collect()) == ["", "a", "a"]
    assert render_pages(pages.limit(0)).count() == 0


def test_odd_declarations_are_comments():
    for mark in ("<![foo>", "<![ x >", "<![if !IE]>", "<![CDATA[x]]>"):
        assert render(f"<p>a{mark}b</p>") == "ab"
    assert render("<p>a</p><![ open") == "a"
