"""Find benchmark passages inside documents, with DataFrame functions only.

A document is compared with an item if they share one of the item's rarest shingles, of which
so many are taken that no passage as similar as asked can do without all of them. Windows as
long as the item are then laid wherever the best one can start, and their weighted-shingle
similarity is computed exactly. No match is lost on the way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.catalog import read_table
from tripspark.llm.columns import lower_words, once
from tripspark.session import checkpoint_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.75
SHINGLES_PER_PASS = 100_000


def shingles(words: Column) -> Column:
    """Hashes of all runs of five words, in their order."""
    last = F.size(words) - (SHINGLE_WORDS - 1)
    starts = F.when(last > 0, F.sequence(F.lit(1), F.greatest(last, F.lit(1)))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda at: F.xxhash64(F.slice(words, at, SHINGLE_WORDS)))


def weighted_similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two shingle arrays; a shingle weighs as often as it occurs."""

    def occurrences(items: Column, item: Column) -> Column:
        return F.size(F.filter(items, lambda x: x == item))

    common = F.array_intersect(a, b)
    weighed = F.aggregate(common, F.lit(0), lambda total, s: total + F.least(occurrences(a, s), occurrences(b, s)))
    shared = F.when(F.size(F.array_distinct(b)) == F.size(b), F.size(common)).otherwise(weighed)
    return once(shared, lambda both: both / (F.size(a) + F.size(b) - both))


def _least_shared(n_shingles: Column) -> Column:
    """How many of an item's shingles a window as similar as asked holds at least."""
    return F.ceil(n_shingles * SIMILARITY).cast("int")


def _best_window(text: Column, item: Column) -> Column:
    """`similarity` and negated `start` of the window of `text` most similar to `item`, both as shingles.

    Moving a window on to its next shingle that the item has never makes it less similar, so
    the best one is among those that start with such a shingle. Windows that place a shared
    shingle as in the item come on top: of equally similar windows the first is taken, which
    is then the one that lies like the item.
    """
    length, least = F.size(item), _least_shared(F.size(item))
    shared = F.filter(F.sequence(F.lit(1), F.size(text)), lambda at: F.array_contains(item, F.get(text, at - 1)))

    def best(places: Column) -> Column:
        full = F.filter(places, lambda at, k: F.get(places, k + least - 1) < at + length)
        aligned = F.transform(places, lambda at: F.greatest(at - F.array_position(item, F.get(text, at - 1)).cast("int") + 1, F.lit(1)))
        return F.array_max(F.transform(F.array_distinct(F.concat(full, aligned)), lambda at: F.struct(
            once(F.slice(text, at, length), lambda window: weighted_similarity(window, item)).alias("similarity"), (-at).alias("start"))))

    return once(shared, best)


def find_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items of which a near copy stands somewhere in a document.

    Reads `doc_id` and `text`, and `item_id` and `text` of the benchmark. Returns `doc_id`,
    `text_hash` (xxhash64 of the document's text), `item_id`, `start_word` (from 1), `n_words`
    and `similarity` of the best window for each document and item. Nulls are empty texts.
    Items of fewer than five words are no evidence of a leak and are left out. Repeated items
    and documents are each reported.
    """
    checkpoint_dir(documents.sparkSession)
    items = (benchmark.select("item_id", lower_words(F.col("text")).alias("_words")).where(F.size("_words") >= SHINGLE_WORDS)
             .select("item_id", F.size("_words").alias("n_words"), shingles(F.col("_words")).alias("item"))
             .checkpoint().withColumn("_item", F.monotonically_increasing_id()))
    each = items.select("_item", F.explode("item").alias("shingle"))
    ranked = each.join(each.groupBy("shingle").count(), "shingle").groupBy("_item").agg(F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("_all"))
    needed = F.slice("_all", 1, F.size("_all") - _least_shared(F.size("_all")) + 1)
    marks = ranked.select("_item", F.explode(F.array_distinct(needed["shingle"])).alias("shingle")).checkpoint()
    passes = max(1, -(-marks.count() // SHINGLES_PER_PASS))
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    found = [_search(texts, items, marks.where(F.pmod("shingle", F.lit(passes)) == k)) for k in range(passes)]
    best = found[0]
    for more in found[1:]:
        best = best.union(more)
    return best.groupBy("doc_id", "text_hash", "item_id").agg(F.max_by(F.struct("start_word", "n_words", "similarity"), F.struct(
        "similarity", -F.col("start_word"))).alias("_b")).select("doc_id", "text_hash", "item_id", "_b.*")


def _search(texts: DataFrame, items: DataFrame, marks: DataFrame) -> DataFrame:
    """Matches of documents and items that share one of `marks`, a bounded number of item shingles."""
    known = ",".join(f"{row[0]}L" for row in marks.select("shingle").distinct().collect()) or "NULL"
    held = (texts.select("doc_id", "text_hash", once(lower_words(F.col("text")), shingles).alias("_own"))
            .select("doc_id", "text_hash", F.expr(f"transform(array(_own), own -> struct(own, filter(own, s -> s IN ({known})) AS met))[0]").alias("_h"))
            .where(F.size("_h.met") > 0).select("doc_id", "text_hash", "_h.own", F.array_distinct("_h.met").alias("met")))
    # Few documents share a rare shingle with an item. Their shingles are kept, so the rest need not be read again.
    suspects = held.checkpoint().withColumn("_row", F.monotonically_increasing_id())
    pairs = suspects.select("_row", F.explode("met").alias("shingle")).join(marks, "shingle").select("_row", "_item").distinct()
    # Exploding the one window keeps the planner from computing it anew for the condition and every field.
    best = F.explode(F.filter(F.array(_best_window(F.col("own"), F.col("item"))), lambda window: window.similarity >= SIMILARITY))
    return (suspects.drop("met").join(pairs, "_row").join(items, "_item").select("doc_id", "text_hash", "item_id", "n_words", best.alias("_best"))
            .select("doc_id", "text_hash", "item_id", (-F.col("_best.start")).alias("start_word"), "n_words", "_best.similarity"))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item stands; rows and columns stay as they are."""
    leaked = find_passages(documents, benchmark).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    same = documents["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(documents["text"]) == F.col("_hash"))
    return documents.join(leaked, same, "left_anti")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a near copy of a benchmark item, with the item and its place."""
    return find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")).drop("text_hash")
