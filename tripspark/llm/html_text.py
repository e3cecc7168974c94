"""Render web pages as plain text, laid out the way a reader sees them.

A page becomes a tree first, with the end tags that HTML lets authors leave out. Walking the
tree emits all visible text: blocks on lines of their own, paragraphs apart, list items with
their marks, and table cells in aligned columns.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.catalog import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head title script style template noscript iframe object datalist audio video canvas".split())
#: Tags that hide their text inside drawings and formulas only, and those that leave a head open.
UNDRAWN = frozenset("desc metadata annotation annotation-xml".split())
IN_HEAD = frozenset("html head title base basefont bgsound link meta script style template noscript noframes".split())
#: Blocks with a blank line around them, and blocks that only start a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure form fieldset hr".split())
PLAIN = frozenset("address article aside body caption dd details dialog div dt figcaption footer header html legend li main menu nav section summary tbody tfoot thead tr option text".split())
#: An opening tag ends the nearest open element of these tags, unless one of the second set lies between.
IMPLIED = {
    "li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "option": ("option", "select"),
    "td": ("td th", "table"), "th": ("td th", "table"), "tr": ("tr", "table"),
    "tbody": ("thead tbody tfoot", "table"), "thead": ("thead tbody tfoot", "table"), "tfoot": ("thead tbody tfoot", "table"),
}
IMPLIED = {tag: (frozenset(ended.split()), frozenset(within.split())) for tag, (ended, within) in IMPLIED.items()}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
_BLANKS = re.compile(r"[ \t\n\r\f]+")


class _Tree(HTMLParser):
    """Builds nested lists: [tag, hidden, child, child, ...]; a text is a string."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = ["body", False]
        self.open = [self.root]
        self.count = Counter()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...>`, which HTML treats as a comment, whatever stands in it."""
        if self.rawdata.startswith("<![CDATA[", i):
            return super().parse_marked_section(i, report)
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def end(self, tags: frozenset, within: frozenset) -> None:
        """Close the nearest open element of `tags` and all inside it, unless one of `within` is nearer."""
        if not any(self.count[tag] for tag in tags):
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] in tags:
                self.count.subtract(node[0] for node in self.open[at:])
                del self.open[at:]
                return
            if self.open[at][0] in within:
                return

    def end_head(self, from_within: bool = False) -> None:
        """Close a head that is the innermost open element, or any if `from_within`."""
        while self.open[-1][0] == "head" or from_within and self.count["head"] > 0:
            self.end(frozenset(["head"]), frozenset())

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in IN_HEAD:
            self.end_head(tag == "body")
        # The labels of a drawing stand on lines of their own, but leave the paragraph around it open.
        if tag in SPACED or tag in PLAIN and tag != "text":
            self.end(frozenset(["p"]), frozenset(["td", "th", "table", "button"]))
        if tag in IMPLIED:
            self.end(*IMPLIED[tag])
        drawn = self.count["svg"] > 0 or self.count["math"] > 0
        hidden = tag in UNSEEN or drawn and tag in UNDRAWN or any(k == "hidden" or k == "style" and v and _HIDDEN_STYLE.search(v) for k, v in attrs)
        node = [tag, hidden]
        self.open[-1].append(node)
        if tag not in VOID:
            self.open.append(node)
            self.count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID:
            self.end(frozenset([tag]), frozenset(["table"]) if tag not in ("table", "body", "html") else frozenset())

    def handle_data(self, data: str) -> None:
        if not _BLANKS.fullmatch(data):
            self.end_head()
        self.open[-1].append(data)


class _Sheet:
    """Lines of text with pending blank lines, indents and list marks."""

    def __init__(self):
        self.lines, self.line, self.gap, self.indent, self.mark = [], [], 0, "", None

    def write(self, text: str) -> None:
        text = _BLANKS.sub(" ", text)
        if not self.line or self.line[-1].endswith(" "):
            text = text.lstrip(" ")
        if text:
            self.line.append(text)

    def end_line(self, gap: int = 0) -> None:
        if text := "".join(self.line).rstrip(" "):
            if self.lines:
                self.lines.extend([""] * self.gap)
            self.lines.append((self.indent if self.mark is None else self.mark) + text)
            self.gap, self.mark = 0, None
        self.line = []
        self.gap = max(self.gap, gap)

    def keep(self, text: str) -> None:
        """Preformatted text: every line and blank stays."""
        first, *rest = text.split("\n")
        self.line.append(first)
        for line in rest:
            if "".join(self.line).strip():
                self.end_line()
            elif self.lines:
                self.gap += 1
            self.line = [line]


def _aligned(rows: list[list[str]]) -> list[str]:
    widths = [max((len(row[k]) for row in rows if k < len(row)), default=0) for k in range(max(map(len, rows), default=0))]
    return [" | ".join(cell.ljust(width) for cell, width in zip(row, widths)).rstrip() for row in rows if any(row)]


def render(html: str | None) -> str:
    """The visible text of a page; null and empty pages give an empty text."""
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    sheets, tables, lists, preformatted = [_Sheet()], [], [], 0
    todo: list = [(tree.root, False)]
    while todo:
        node, leaving = todo.pop()
        sheet = sheets[-1]
        if isinstance(node, str):
            sheet.keep(node) if preformatted else sheet.write(node)
            continue
        tag = node[0]
        gap = 1 if tag in SPACED and not (tag in ("ul", "ol") and len(lists) > leaving) else 0
        cell = tag in ("td", "th") and tables
        if not leaving:
            if node[1]:
                continue
            if tag == "br":
                sheet.end_line()
                continue
            if tag in SPACED or tag in PLAIN:
                sheet.end_line(gap)
            if tag in VOID:
                continue
            if tag == "pre":
                preformatted += 1
            elif tag in ("ul", "ol"):
                lists.append([tag, 0, sheet.indent])
            elif tag == "li":
                kind = lists[-1] if lists else ["ul", 0, sheet.indent]
                kind[1] += 1
                mark = "- " if kind[0] == "ul" else f"{kind[1]}. "
                sheet.mark, sheet.indent = kind[2] + mark, kind[2] + " " * len(mark)
            elif tag == "table":
                tables.append([])
            elif tag == "tr" and tables:
                tables[-1].append([])
            elif cell:
                sheets.append(_Sheet())
            todo.append((node, True))
            todo.extend((child, False) for child in reversed(node[2:]))
            continue
        if cell:
            sheet.end_line()
            sheets.pop()
            if not tables[-1]:
                tables[-1].append([])
            tables[-1][-1].append(" ".join(line.strip() for line in sheet.lines if line))
            continue
        if tag in SPACED or tag in PLAIN:
            sheet.end_line()
        if tag == "pre":
            preformatted -= 1
        elif tag in ("ul", "ol"):
            sheet.indent, sheet.mark = lists.pop()[2], None
        elif tag == "li":
            sheet.indent, sheet.mark = (lists[-1][2] if lists else ""), None
        elif tag == "table":
            for row in _aligned(tables.pop()):
                sheet.line = [row]
                sheet.end_line()
        sheet.gap = max(sheet.gap, gap)
    sheets[0].end_line()
    return "\n".join(sheets[0].lines)


def render_pages(pages: DataFrame, column: str = "html") -> DataFrame:
    """Add `page_text`, the visible text of `column`, to every row; a column of that name is replaced."""

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(render, na_action=None)

    return pages.withColumn("page_text", text(F.col(column)))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page in the table `pages`."""
    return render_pages(read_table(spark, tables_dir, "pages").select("page_id", "url", "html")).drop("html")
