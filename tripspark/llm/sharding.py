"""Stable assignment of rows to shards by jump consistent hashing.

A row's shard follows from its key and the number of shards alone. When shards are
appended, a row either stays or moves to a new shard, so only the necessary fraction of the
data moves, and no ring or lookup table is kept.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripspark.catalog import read_table

SHARDS = 24
SLOT_BLOCKS = 1024


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0 to `shards` - 1, of each unsigned 64-bit key."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    target = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = target[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        chance = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        target[moving] = ((shard[moving] + 1) * (2.0**31 / chance)).astype(np.int64)
        moving = moving[target[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key column of any type; null keys share one shard."""

    @F.pandas_udf("int")
    def jump(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy(np.int64), shards), dtype="int32")

    return jump(F.xxhash64(key))


def assign_shards(rows: DataFrame, key: str, shards: int = SHARDS, order: list[str] | None = None) -> DataFrame:
    """Add `shard` and `slot`, the row's gapless position inside its shard.

    Columns of these names are replaced; all other columns and all rows stay, repeated ones
    included. Slots follow `order` (default: the key) inside blocks of hashed keys: a first
    pass over the keys counts every block, so a shard is numbered by many tasks and never
    sorted as a whole. Rows with equal keys share a shard whatever else they hold.
    """
    block = F.pmod(F.xxhash64(F.lit("slot"), F.col(key)), F.lit(SLOT_BLOCKS)).cast("int")
    placed = rows.withColumns({"shard": shard_of(F.col(key), shards), "_block": block})
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "_block").agg(F.count("*").alias("_n"))
    starts = counts.select("shard", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("shard", "_block").orderBy(*(order or [key]))
    numbered = placed.withColumn("_rank", F.row_number().over(inside) - 1)
    # One row per shard and block: its size depends on the two parameters, not on the data.
    joined = numbered.join(F.broadcast(starts), ["shard", "_block"])
    return joined.withColumn("slot", F.col("_start") + F.col("_rank")).drop("_block", "_rank", "_start")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, each in several files that list their rows by slot."""
    (sharded.repartition("shard", F.floor(F.col("slot") / 1_000_000)).sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put every document into one of 24 shards by its id, and tell where it would be with 25.

    A null text has no bytes and the checksum of an empty text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(documents, "doc_id", SHARDS, ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"))
