"""How document filters interact: what each removes, at each place of every order.

A document fails some of the filters, which is its mask. The mask decides at which step of each
order the document goes. A packed counter is one wide integer with a 64-bit field for every
order and step; that of a mask has a one wherever such a document is removed. Adding up the
counters of all documents of a part therefore counts all orders at once, and every other figure
follows from these sums.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tripspark.catalog import read_table
from tripspark.llm.columns import once
from tripspark.llm.skew import join_facts
from tripspark.operators.storage import materialize
from tripspark.session import fresh_workspace

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
STEPS = len(ORDERS) * len(FILTERS)
#: Fields of a counter: removals of all, of good and of toxic documents, then the number of documents.
FIELDS = 3 * STEPS + 1
FIELD_BITS = 64
SALTS = 256
PARTS_AT_ONCE = 1000

RESULT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def text_failures(text: Column) -> Column:
    """The filters A to D that a text fails, as the lowest four bits of a number.

    A: fewer than 200 words; B: under half of the words are distinct; C: more than 3 % of the
    characters are capitals from A to Z; D: holds one of the characters #$%&*|.
    """
    def words_fail(words: Column) -> Column:
        few = F.size(words) < 200
        repeated = 100 * F.size(F.array_distinct(words)) < 50 * F.size(words)
        return few.cast("int") + 2 * repeated.cast("int")

    words = F.regexp_extract_all(text, F.lit(r"[^ \t-\r]+"), F.lit(0))
    capitals = 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text)
    return once(words, words_fail) + 4 * capitals.cast("int") + 8 * text.rlike(r"[#$%&*|]").cast("int")


@lru_cache(maxsize=None)
def counter(mask: int, good: bool, toxic: bool) -> int:
    """The packed counter of one document that fails the filters in `mask`."""
    removed = 0
    for place, order in enumerate(ORDERS):
        step = next((step for step, name in enumerate(order) if mask >> FILTERS.index(name) & 1), None)
        if step is not None:
            removed |= 1 << FIELD_BITS * (place * len(FILTERS) + step)
    block = FIELD_BITS * STEPS
    return removed | good * removed << block | toxic * removed << 2 * block | 1 << 3 * block


def _pack(total: int) -> bytes:
    return total.to_bytes(FIELDS * FIELD_BITS // 8, "little")


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of the counters of each part among the rows of a task."""
    salt = TaskContext.get().partitionId() % SALTS
    totals: dict[str, int] = defaultdict(int)

    def ready() -> pa.RecordBatch:
        made = pa.record_batch({"part": pa.array(totals, pa.string()), "salt": pa.array([salt] * len(totals), pa.int32()),
                                "packed": pa.array(map(_pack, totals.values()), pa.binary())})
        totals.clear()
        return made

    for batch in batches:
        alike = pa.Table.from_batches([batch]).group_by(["part", "mask", "good", "toxic"]).aggregate([([], "count_all")])
        for row in alike.to_pylist():
            totals[row["part"]] += row["count_all"] * counter(row["mask"], row["good"], row["toxic"])
            if len(totals) >= PARTS_AT_ONCE:
                yield ready()
    yield ready()


@F.pandas_udf(BinaryType())
def _total(packed: pd.Series) -> bytes:
    return _pack(sum(int.from_bytes(one, "little") for one in packed))


def unpack(part: str, packed: bytes) -> pd.DataFrame:
    """All figures of a part, one row for each order and step, from the sum of its counters."""
    fields = np.frombuffer(packed, "<u8").astype(np.int64)
    removed, good, toxic = fields[:-1].reshape(3, len(ORDERS), len(FILTERS))
    letters = np.array([[FILTERS.index(name) for name in order] for order in ORDERS])
    # A filter removes all that fail it when it comes first, and what fails nothing else when it comes last.
    fails, alone, shapley = (np.zeros(len(FILTERS), np.int64) for _ in range(3))
    fails[letters[:, 0]], alone[letters[:, -1]] = removed[:, 0], removed[:, -1]
    np.add.at(shapley, letters, removed)
    return pd.DataFrame({
        "part": part, "filter_order": np.repeat(ORDERS, len(FILTERS)), "step": np.tile(np.arange(1, len(FILTERS) + 1), len(ORDERS)),
        "kept": (fields[-1] - removed.cumsum(axis=1)).ravel(), "removed": removed.ravel(), "redundant": (fails[letters] - removed).ravel(),
        "unique_fails": alone[letters].ravel(), "good_lost": good.ravel(), "toxic_lost": toxic.ravel(), "shapley": shapley[letters].ravel()})


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What the five filters keep, remove and lose in every order, for each language.

    Filters A to D are those of `text_failures`. E fails if a smaller `doc_id` of the whole
    table has the identical text, removed or not. A null text is empty, and documents without a
    language form the part ''. Rows that share an id are not copies of each other; a row without an
    id comes after all others. A document counts as good (`quality` 1) or toxic (`toxic` 1) if
    any of its label rows says so. Returns 600 rows per part; without documents, none.
    """
    spark = documents.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    judged = materialize(documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
        F.sha2(text, 256).alias("digest"), text_failures(text).alias("failures")), fresh_workspace(spark, "filter_audit", "documents"))
    firsts = materialize(judged.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1"),
                         fresh_workspace(spark, "filter_audit", "copies"))
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    copied = F.col("first_id").isNotNull() & (F.col("doc_id").isNull() | (F.col("doc_id") > F.col("first_id")))
    masks = join_facts(judged, firsts, "digest", "copies", "doc_id").join(known, "doc_id", "left").select(
        "part", (F.col("failures") + 16 * copied.cast("int")).alias("mask"),
        F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))
    sums = masks.mapInArrow(_add_up, "part string, salt int, packed binary")
    for keys in (["part", "salt"], ["part"]):
        sums = sums.groupBy(*keys).agg(_total("packed").alias("packed"))

    def tables(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from map(unpack, batch["part"], batch["packed"])

    return sums.select("part", "packed").mapInPandas(tables, RESULT)


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit the five filters over all documents and their labels."""
    return audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
