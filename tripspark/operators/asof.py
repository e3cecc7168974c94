"""As-of matching: the latest mark at or before each point."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import fresh_workspace
from .storage import materialize


def latest_at_or_before(points: DataFrame, marks: DataFrame, group: list[str], order: str) -> DataFrame:
    """Distinct ``group`` and ``order`` of ``points``, each with ``latest``: the largest ``order`` of
    the group's ``marks`` that is not above it, or NULL.

    Only distinct values travel. They are range-partitioned, so a group of any size spans many
    tasks; what earlier partitions saw last gives each task its starting value. Rows with a NULL
    in ``group`` or ``order`` are ignored.
    """
    keys = [*group, order]
    both = (points.select(*keys, F.lit(True).alias("_point"), F.lit(False).alias("_mark"))
            .unionByName(marks.select(*keys, F.lit(False).alias("_point"), F.lit(True).alias("_mark"))).dropna(subset=keys)
            .groupBy(*keys).agg(F.max("_point").alias("_point"), F.max(F.when(F.col("_mark"), F.col(order))).alias("_mark")))
    ranged = materialize(both.repartitionByRange(*keys).withColumn("_part", F.spark_partition_id()), fresh_workspace(points.sparkSession, "ranges"))
    place = [*group, "_part"]
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy(*place).agg(F.max("_mark").alias("_last")).select(*place, F.max("_last").over(earlier).alias("_start")).where("_start IS NOT NULL")
    so_far = Window.partitionBy(*place).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = ranged.withColumn("_inside", F.max("_mark").over(so_far)).where("_point")
    # Only groups that go on from an earlier partition have a start: at most one for each partition.
    return seen.join(F.broadcast(starts), place, "left").select(*keys, F.coalesce("_inside", "_start").alias("latest"))
