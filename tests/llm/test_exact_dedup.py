"""Exact duplicates against a dictionary of texts, on small tables made for the tests."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from tripspark.llm import exact_dedup


def expected(rows):
    """doc_id -> (keep_id, group_size, kept, digest), by comparing whole texts."""
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[ \t-\r]", "", text or ""), []).append((-len(text or ""), doc_id))
    found = {}
    for content, members in groups.items():
        keep = min(members)[1]
        for _, doc_id in members:
            found[doc_id] = (keep, len(members), doc_id == keep, hashlib.sha256(content.encode()).hexdigest())
    return found


def answers(frame, digest="digest"):
    return {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r[digest]) for r in frame.collect()}


ROWS = [(7, "a b\tc"), (3, "abc"), (9, "a  b c"), (2, "a bc"), (1, None), (4, ""), (5, " \n "), (6, "é" * 50_000), (8, "é " * 50_000)] + [
    (100 + i, "the same words") for i in range(400)] + [(600 + i, f"text {i % 5}") for i in range(20)]


def documents(spark, rows):
    """Documents with columns named like those that the operator makes."""
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({"digest": F.lit("x"), "carried": F.lit(1), "kept": F.lit(False)})


def test_groups_equal_a_dictionary(spark):
    rows = documents(spark, ROWS).repartition(7)
    assert answers(exact_dedup.group_equal_texts(rows)) == expected(ROWS)


def test_texts_with_the_same_digest_are_told_apart(spark):
    weak = exact_dedup.group_equal_texts(documents(spark, ROWS).repartition(5), lambda content: F.substring(content, 1, 1))
    assert {k: v[:3] for k, v in answers(weak).items()} == {k: v[:3] for k, v in expected(ROWS).items()}


def test_one_document_of_each_text_stays_with_its_columns(spark):
    rows = documents(spark, ROWS + ROWS[:5] + [(None, "only here"), (None, "only here"), (None, "abc")])
    kept = exact_dedup.keep_one_of_equal_texts(rows)
    assert kept.columns == rows.columns
    wanted = {keep for keep, *_ in expected(ROWS).values()} | {None}
    found = [r["doc_id"] for r in kept.collect()]
    assert len(found) == len(wanted) and set(found) == wanted


def test_an_empty_table_gives_no_rows(spark):
    assert exact_dedup.group_equal_texts(documents(spark, ROWS).limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_all_documents(spark, data_root, scale):
    rows = spark.read.parquet(f"{data_root}/{scale}/documents.parquet").select("doc_id", "text").collect()
    assert answers(exact_dedup.exact_duplicates(spark, f"{data_root}/{scale}"), "text_sha256") == expected(rows)
