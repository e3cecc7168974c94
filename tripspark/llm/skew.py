"""Joining what is known of each key to rows that share few keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEYS = 1000


def join_facts(rows: DataFrame, facts: DataFrame, key: str, weight: str, spread: str) -> DataFrame:
    """Left-join `facts`, one row per value of `key`, to `rows`; nulls match nulls.

    `weight` names the column of `facts` that counts the rows of each value. A value that holds
    a thousandth of them or more is hot. At most a thousand values can be, so these are
    broadcast. All others are joined by a shuffle, in which the rows of hot values are dealt by
    the column `spread` instead, so that no task gets all rows of a value. `facts` is read
    twice and should be a written table.
    """
    total = facts.agg(F.sum(weight)).first()[0] or 0
    names = [name for name in facts.columns if name != key]
    packed = facts.select(F.col(key).alias("_key"), F.struct(*names).alias("_facts"), (F.col(weight) * HOT_KEYS >= total).alias("_is_hot"))
    hot = packed.where("_is_hot").select(F.col("_key").alias("_hot_key"), F.col("_facts").alias("_hot"))
    others = packed.where("not _is_hot").select("_key", F.col("_facts").alias("_other"), F.lit(-1).cast("long").alias("_at"))
    seen = rows.join(F.broadcast(hot), F.col(key).eqNullSafe(F.col("_hot_key")), "left")
    dealt = seen.withColumn("_place", F.when(F.col("_hot").isNull(), F.lit(-1)).otherwise(F.abs(F.xxhash64(spread) % (1 << 20))))
    joined = dealt.join(others, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_place") == F.col("_at")), "left")
    found = F.coalesce("_hot", "_other")
    return joined.select(*rows.columns, *[found[name].alias(name) for name in names])
