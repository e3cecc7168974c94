"""Cutting lineage and choosing join strategies with a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import compiled_methods

# Largest row count of a side that may be broadcast to every executor.
BROADCAST_MAX_ROWS = 2_000_000


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a shared path and read it back.

    This cuts the lineage and survives the loss of executors, unlike caching.
    """
    with compiled_methods(df.sparkSession):
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only when the side is proven to hold at most ``max_rows`` rows.

    Beyond that the planner keeps a shuffle join. The count stops early through
    ``limit``, so a large side costs little to check.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over at least the session's default parallelism.

    For tables that are read many times (training sets); a table that already
    has that many partitions is left as it is.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
