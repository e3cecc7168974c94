"""Private-data search against a direct reading of the patterns; all personal data here is made up."""

import re

from tripspark.llm.private_data import estimate_reliability, find_private_data, redact

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def plain_search(text):
    valid = {"email": lambda v, d: True, "ip": lambda v, d: all(int(p) <= 255 for p in v.split(".")),
             "card": lambda v, d: 13 <= len(d) <= 19 and luhn(d), "phone": lambda v, d: 9 <= len(d) <= 15}
    return [(kind, m.start(), m.end()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text or "")
            if valid[kind](m[0], re.sub("[^0-9]", "", m[0]))]


TEXTS = [
    "mail a.b@c-d.example.org, x@y and é😀 z@q.w.@r.t a@b.c-d@e.f a@b.c._x@d.e", "ip 1.2.3.4 1.2.3.4.5.6.7.8 300.1.1.1 0001.002.03.0255 1.2.3",
    "card 4111 1111 1111 1111 and 4111-1111-1111-1112, 4111111111111111", "call +1 (017) 555-7713, +12 3 or +49 30 1234567.", None, "", "plain words",
    "9" * 30_000, "a" * 30_000 + " a@b.co", "token = \"04dbebab91ab85687d33eeaaf9ac699e1188f962\" x", "+1 2 3 4 5 6 7 8 9 0 " * 400, "4111111111111111" * 2]


def test_base_spans_equal_a_plain_search(spark):
    rows = spark.createDataFrame([(i, t, [1]) for i, t in enumerate(TEXTS)] * 2, "doc_id long, text string, private_data array<int>")
    found = find_private_data(rows).collect()
    assert len(found) == 2 * len(TEXTS)
    for row in found:
        base = [(s["kind"], s["start"], s["end"]) for s in row["private_data"] if s["kind"] in PATTERNS]
        assert base == plain_search(row["text"]), row["doc_id"]
    assert any(s["kind"] == "secret" for row in found for s in row["private_data"])
    assert find_private_data(rows.limit(0)).count() == 0


def test_redaction_replaces_each_span(spark):
    rows = spark.createDataFrame([(1, "to a@b.co, 1.2.3.4!"), (2, None), (3, "é +49 30 1234567")], "doc_id long, text string")
    assert [r["text"] for r in redact(find_private_data(rows)).orderBy("doc_id").collect()] == ["to <EMAIL>, <IP>!", None, "é <PHONE>"]


def test_a_labeler_that_disagrees_with_the_others_gets_less_weight():
    prior, weights = estimate_reliability([((1, 1, 1), 60), ((1, 1, -1), 40), ((-1, -1, 1), 45), ((-1, -1, -1), 55), ((1, -1, 1), 3)])
    assert weights[0][1] > 2 and weights[1][1] > 2 and abs(weights[2][1]) < 1
