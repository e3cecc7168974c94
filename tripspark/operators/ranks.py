"""Running sums over sorted groups that no single task has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import fresh_workspace
from .storage import broadcast_if_small, materialize


def running_sums(df: DataFrame, group: list[str], order: str, sums: list[str]) -> DataFrame:
    """Add ``before_<column>`` for each of ``sums``: its sum over the earlier rows of the group.

    Rows are range-partitioned by group and ``order``, so a large group spans many tasks. Each
    task adds up its own rows, and the totals of earlier partitions give it a starting value.
    ``order`` must be unique within a group, and the group columns must not be NULL.
    """
    ranged = df.repartitionByRange(*group, order).withColumn("_part", F.spark_partition_id())
    ranged = materialize(ranged, fresh_workspace(df.sparkSession, "ranges"))
    place = [*group, "_part"]

    def earlier(keys: list[str], by: str, column: str):
        window = Window.partitionBy(*keys).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    totals = ranged.groupBy(*place).agg(*[F.sum(c).alias(c) for c in sums])
    starts = totals.select(*place, *[earlier(group, "_part", c).alias(f"_start_{c}") for c in sums])
    inside = ranged.select("*", *[earlier(place, order, c).alias(f"_inside_{c}") for c in sums])
    return inside.join(broadcast_if_small(starts), place).select(
        *df.columns, *[(F.col(f"_start_{c}") + F.col(f"_inside_{c}")).alias(f"before_{c}") for c in sums])


def exact_medians(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Rows and exact median of ``value`` per group, as ``n`` and ``median``; no task holds a group."""
    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("n"))
    ranked = materialize(running_sums(counts, group, value, ["n"]), fresh_workspace(df.sparkSession, "ranked_values"))
    totals = ranked.groupBy(*group).agg(F.sum("n").alias("total"))
    before, after = F.col("before_n"), F.col("before_n") + F.col("n")

    def at(rank: str):
        return F.max(F.when((before <= F.expr(rank)) & (F.expr(rank) < after), F.col(value)))

    middle = ranked.join(broadcast_if_small(totals), group).groupBy(*group).agg(
        F.sum("n").alias("n"), at("(total - 1) div 2").alias("_low"), at("total div 2").alias("_high"))
    return middle.select(*group, "n", (F.col("_low") + (F.col("_high") - F.col("_low")) / 2).alias("median"))
