"""Exact Jaccard join of documents on word n-grams, by vertical partitioning.

The global order of all n-grams (by hash) is cut into fragments. A fragment sees the slice
that every document has in it and counts there, apart from all others, which n-grams are
shared at all. Summed per document, this leaves only those that can have a partner. Candidate
groups of these are then compared fragment by fragment: each counts the partial overlap of
every pair, and the sums decide which documents link.

Documents with equal sets are one class throughout, named by a hash of the set, so exact
copies are never compared. Pairs live in matrices of bounded blocks of documents; what leaves a
block is a spanning forest of its links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.catalog import read_table
from tripspark.llm.graph import components
from tripspark.llm.words import find_words, mix, slices
from tripspark.session import checkpoint_dir

SHINGLE_WORDS = 5
PERCENT = 75
FRAGMENT_SHINGLES = 2_000_000
BLOCK_DOCUMENTS = 1_000
OVERLAP_FRAGMENTS = 4


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text as (text number, hash), sorted by both.

    A text with fewer than five words has its whole word sequence as its one shingle.
    """
    words = find_words(texts, lower=True)
    owners, counts = words.owners(), np.diff(words.first)
    grams, at = words.shingles(SHINGLE_WORDS)
    found, owner = [grams], [owners[at]]
    for size in range(1, SHINGLE_WORDS):
        if (counts == size).any():
            short, at = words.shingles(size)
            own = owners[at]
            whole = counts[own] == size
            found.append(mix(short[whole] + np.uint64(size)))
            owner.append(own[whole])
    grams, owner = np.concatenate(found), np.concatenate(owner)
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], grams[new]


def _set_keys(owner: np.ndarray, grams: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and 64-bit name of each text's set."""
    sizes = np.bincount(owner, minlength=texts)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)])
    ends = np.cumsum(sizes)
    return sizes, mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def document_sets(documents: DataFrame) -> DataFrame:
    """`doc_id`, `n_shingles` and `set_key` of every row; texts without words have a null key."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sizes, keys = _set_keys(*shingle_sets(part.column("text")), len(part))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes), pa.array(keys, mask=sizes == 0)], ["doc_id", "n_shingles", "set_key"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        name, "doc_id long, n_shingles long, set_key long")


def _pack(**columns: np.ndarray) -> dict[str, bytes]:
    return {name: values.tobytes() for name, values in columns.items()}


def _unpack(rows: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(rows.column(name).to_pylist()), kind)


def _runs(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values start, and the end of the last."""
    return np.concatenate([np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])), [len(values)]]) if len(values) else np.zeros(1, np.int64)


def _may_have_partners(documents: DataFrame, shingles: int) -> DataFrame:
    """The sets of which at least 75 % of the shingles occur in other sets too.

    Returns `key`, `size`, `grams` (the shared shingles, sorted) and `prefix`: of all shingles
    with the rarest first, the shared ones among the first 25 %. Two sets that link have a
    shingle in common there.
    """
    fragments = max(1, -(-shingles // FRAGMENT_SHINGLES))
    bins = max(1, fragments // 4)
    width = min(2**64 // fragments + 1, 2**64 - 1)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            owner, grams = shingle_sets(part.column("text"))
            sizes, keys = _set_keys(owner, grams, len(part))
            first = np.zeros(len(part), bool)
            first[np.unique(keys, return_index=True)[1]] = True
            owner, grams = owner[first[owner]], grams[first[owner]]
            fragment = (grams // np.uint64(width)).astype(np.int32)
            order = np.argsort(fragment, kind="stable")
            owner, grams, fragment = owner[order], grams[order], fragment[order]
            ends = _runs(fragment)
            rows = []
            for low, high in zip(ends[:-1], ends[1:]):
                runs = low + _runs(owner[low:high])
                own = owner[runs[:-1]]
                rows.append({"fragment": int(fragment[low])} | _pack(keys=keys[own], sizes=sizes[own], counts=np.diff(runs), grams=grams[low:high]))
            if rows:
                yield pa.RecordBatch.from_pylist(rows, pa.schema([("fragment", pa.int32()), *((n, pa.binary()) for n in ("keys", "sizes", "counts", "grams"))]))

    def count_shared(rows: pa.Table) -> pa.Table:
        counts = _unpack(rows, "counts", np.int64)
        keys, sizes = (np.repeat(_unpack(rows, name, np.int64), counts) for name in ("keys", "sizes"))
        grams = _unpack(rows, "grams", np.uint64)
        order = np.lexsort((keys, grams))
        grams, keys, sizes = grams[order], keys[order], sizes[order]
        new = np.ones(len(grams), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (keys[1:] != keys[:-1])
        grams, keys, sizes = grams[new], keys[new], sizes[new]
        runs = _runs(grams)
        holders = np.repeat(np.diff(runs), np.diff(runs))
        shared = holders > 1
        grams, keys, sizes, holders = grams[shared], keys[shared], sizes[shared], holders[shared]
        target = keys % bins
        order = np.lexsort((keys, target))
        ends = _runs(target[order])
        parts = [order[low:high] for low, high in zip(ends[:-1], ends[1:])]
        return pa.Table.from_pylist([{"bin": int(target[own[0]])} | _pack(keys=keys[own], sizes=sizes[own], grams=grams[own], holders=holders[own]) for own in parts],
                                    pa.schema([("bin", pa.int64()), *((n, pa.binary()) for n in ("keys", "sizes", "grams", "holders"))]))

    def select(rows: pa.Table) -> pa.Table:
        keys, sizes, holders = (_unpack(rows, name, np.int64) for name in ("keys", "sizes", "holders"))
        grams = _unpack(rows, "grams", np.uint64)
        order = np.lexsort((grams, keys))
        keys, sizes, holders, grams = keys[order], sizes[order], holders[order], grams[order]
        ends = _runs(keys)
        out = []
        for low, high in zip(ends[:-1], ends[1:]):
            size, shared = int(sizes[low]), high - low
            if 100 * shared >= PERCENT * size:
                needed = -(-PERCENT * size // 100)
                rare = np.argsort(holders[low:high], kind="stable")[: shared - needed + 1]
                out.append({"key": int(keys[low]), "size": size, "grams": grams[low:high].tobytes(), "prefix": grams[low:high][rare].view(np.int64).tolist()})
        return pa.Table.from_pylist(out, pa.schema([("key", pa.int64()), ("size", pa.int64()), ("grams", pa.binary()), ("prefix", pa.list_(pa.int64()))]))

    cut_up = documents.select(F.col("text").cast("string").alias("text")).mapInArrow(cut, "fragment int, keys binary, sizes binary, counts binary, grams binary")
    shared = cut_up.groupBy("fragment").applyInArrow(count_shared, "bin long, keys binary, sizes binary, grams binary, holders binary")
    return shared.groupBy("bin").applyInArrow(select, "key long, size long, grams binary, prefix array<long>")


def _overlaps(rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Common elements of every pair of the given arrays, counted through blocks of columns."""
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    values, column = np.unique(np.concatenate(rows), return_inverse=True)
    total = np.zeros((len(rows), len(rows)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for low in range(0, len(values), 4096):
        left, right = np.searchsorted(column, [low, low + 4096])
        block = np.zeros((len(rows), min(4096, len(values) - low)), np.float32)
        block[owner[left:right], column[left:right] - low] = 1
        total += block @ block.T
    return total.astype(np.int32)


def _links(candidates: DataFrame) -> DataFrame:
    """Edges (`a`, `b`) that connect all sets linked directly or through others."""
    posts = candidates.select("key", F.explode("prefix").alias("gram"))
    leaders = posts.groupBy("gram").agg(F.min("key").alias("leader"), F.count("*").alias("n")).where("n > 1")
    groups = components(posts.join(leaders, "gram").select(F.col("key").alias("a"), F.col("leader").alias("b")))
    grouped = groups.union(groups.select(F.col("root"), "root").distinct()).checkpoint()
    sizes = grouped.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).alias("blocks"))
    bins = max(1, grouped.count() // BLOCK_DOCUMENTS)
    own = F.pmod(F.xxhash64("key"), F.col("blocks"))
    members = (candidates.drop("prefix").join(grouped.join(sizes, "root"), F.col("key") == F.col("node")).withColumn("own", own)
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
               .withColumn("fragment", F.explode(F.array(*[F.lit(k) for k in range(OVERLAP_FRAGMENTS)]))))
    # Small groups share tasks; a large one has a task for every pair of its blocks.
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("root"), F.lit(bins))).otherwise(F.xxhash64("root"))
    low, high = F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    width = 2**64 // OVERLAP_FRAGMENTS

    def count_overlaps(rows: pd.DataFrame) -> pd.DataFrame:
        start = int(rows["fragment"].iloc[0]) * width
        out = []
        for root, own in rows.sort_values("key").groupby("root"):
            slices_ = []
            for grams in own["grams"]:
                grams = np.frombuffer(grams, np.uint64)
                slices_.append(grams[np.searchsorted(grams, np.uint64(start)) : np.searchsorted(grams, np.uint64(start + width - 1), "right")])
            out.append((root, own["low"].iloc[0], own["high"].iloc[0], own["key"].to_numpy().tobytes(), own["size"].to_numpy().tobytes(), _overlaps(slices_).tobytes()))
        return pd.DataFrame(out, columns=["root", "low", "high", "keys", "sizes", "overlaps"])

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        keys, sizes = (np.frombuffer(rows[name].iloc[0], np.int64) for name in ("keys", "sizes"))
        common = sum(np.frombuffer(part, np.int32).astype(np.int64) for part in rows["overlaps"]).reshape(len(keys), len(keys))
        linked = 100 * common >= PERCENT * (sizes[:, None] + sizes[None, :] - common)
        root = np.full(len(keys), -1)
        for start in range(len(keys)):
            reached = np.array([start]) if root[start] < 0 else np.zeros(0, int)
            while len(reached):
                root[reached] = start
                reached = np.flatnonzero(linked[reached].any(axis=0) & (root < 0))
        return pd.DataFrame({"a": keys, "b": keys[root]})[root != np.arange(len(keys))]

    overlaps = (members.select("root", "key", "size", "grams", "fragment", low, high, task.alias("task")).groupBy("task", "low", "high", "fragment")
                .applyInPandas(count_overlaps, "root long, low long, high long, keys binary, sizes binary, overlaps binary"))
    return overlaps.groupBy("root", "low", "high").applyInPandas(link, "a long, b long")


def link_documents(documents: DataFrame) -> DataFrame:
    """`doc_id`, `n_shingles` and `component_id` of every row of `documents`.

    Two documents link if their sets of five-word shingles have a Jaccard similarity of 0.75
    or more; a component's id is the smallest `doc_id` in it. Only `doc_id` and `text` are
    read. Null texts and texts without words link with nothing. Repeated rows are each
    returned; rows with a null id are members, but never name a component that has other ids.
    """
    checkpoint_dir(documents.sparkSession)
    sets = document_sets(documents).checkpoint()
    shingles = sets.agg(F.sum("n_shingles")).first()[0] or 0
    roots = components(_links(_may_have_partners(documents, shingles).checkpoint()))
    placed = sets.join(roots, F.col("set_key") == F.col("node"), "left").withColumn("_set", F.coalesce("root", "set_key")).select("doc_id", "n_shingles", "_set")
    least = placed.where("_set IS NOT NULL").groupBy("_set").agg(F.min("doc_id").alias("_least"))
    return placed.join(least, "_set", "left").select("doc_id", "n_shingles", F.coalesce("_least", "doc_id").alias("component_id"))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """One document of every component, the one with the smallest id; rows and columns stay as they are.

    Of rows that repeat an id one stays. Rows without an id cannot be told apart from outside,
    so one stays for each of their texts.
    """
    found = link_documents(documents)
    kept = found.where("doc_id = component_id OR doc_id IS NULL").groupBy("doc_id").agg(F.count("*").alias("_n"))
    own = documents.join(kept, documents["doc_id"].eqNullSafe(kept["doc_id"])).drop(kept["doc_id"])
    repeated = own.where((F.col("_n") > 1) | F.col("doc_id").isNull())
    once = repeated.withColumn("_text", F.when(F.col("doc_id").isNull(), F.col("text"))).dropDuplicates(["doc_id", "_text"]).drop("_text")
    return own.where((F.col("_n") == 1) & F.col("doc_id").isNotNull()).unionByName(once).drop("_n")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of near copies that every document belongs to."""
    return link_documents(read_table(spark, tables_dir, "documents"))
