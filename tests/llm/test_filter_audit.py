"""The filter audit against applying the filters one after another in every order."""

import re
from itertools import permutations

import pytest

from tripspark.llm import filter_audit

NAMES = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failures(text):
    words = re.findall(r"[^ \t-\r]+", text)
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text))}


def expected(documents, labels):
    first = {}
    for doc_id, text, _ in documents:
        first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    parts = {}
    for doc_id, text, lang in documents:
        fails = failures(text or "") | {"E": doc_id > first[text or ""]}
        good, toxic = (any(row[k] == 1 for row in labels if row[0] == doc_id) for k in (1, 2))
        parts.setdefault(lang or "", []).append((frozenset(k for k, v in fails.items() if v), good, toxic))
    found = set()
    for part, rows in parts.items():
        table, shapley = [], dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = rows
            for step, name in enumerate(order, 1):
                gone, left = [r for r in left if name in r[0]], [r for r in left if name not in r[0]]
                shapley[name] += len(gone)
                table.append((part, order, step, len(left), len(gone), sum(name in r[0] for r in rows) - len(gone),
                              sum(r[0] == {name} for r in rows), sum(r[1] for r in gone), sum(r[2] for r in gone)))
        found |= {(*row, shapley[row[1][row[2] - 1]]) for row in table}
    return found


def answers(frame):
    rows = frame.select(NAMES).collect()
    assert len(rows) == len(set(rows))
    return {tuple(r) for r in rows}


def distinct_words(count, first=0):
    return " ".join(f"w{first + i}" for i in range(count))


def test_equals_filtering_in_every_order(spark):
    # Texts at both sides of each limit, made up for the test.
    texts = [None, "", distinct_words(199), distinct_words(200), distinct_words(100) + " x" * 100, distinct_words(100) + " x" * 101,
             "ABC " + "x" * 96, "ABCD" + "x" * 96, distinct_words(300) + " 50%", "Éa" * 300, " ".join("ab" * 200)]
    rows = [(i, text, [None, "", "en", "de"][i % 4]) for i, text in enumerate(texts * 6)]
    labels = [(0, 1, 0), (1, 0, 1), (2, None, None), (3, 1, 1), (3, 0, None), (15, 1, 0), (99, 1, 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(5).selectExpr("*", "lang AS part", "1 AS mask")
    found = filter_audit.audit_filters(documents, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert answers(found) == expected(rows, labels)


def test_sums_do_not_spill_into_the_next_field():
    many = 2**40
    total = sum(many * filter_audit.counter(mask, True, True) for mask in range(32))
    table = filter_audit.unpack("en", filter_audit._pack(total))
    assert (table["kept"] + table.groupby("filter_order")["removed"].cumsum() == 32 * many).all()
    assert (table.loc[table.step == 1, "removed"] == 16 * many).all() and (table.loc[table.step == 5, "removed"] == many).all()


def test_repeated_and_missing_ids_and_no_documents(spark):
    documents = spark.createDataFrame([(1, "x", "en"), (1, "x", "en"), (None, "x", "en"), (None, "y", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    first = filter_audit.audit_filters(documents, labels).where("filter_order = 'EABCD' AND step = 1").first()
    assert (first["removed"], first["kept"]) == (1, 3)
    assert filter_audit.audit_filters(documents.limit(0), labels).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_all_documents(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang").collect()
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality", "toxic").collect()
    assert answers(filter_audit.document_filter_audit(spark, folder)) == expected(documents, labels)
