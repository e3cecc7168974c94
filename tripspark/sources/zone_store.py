"""Saving and loading the high-traffic zone set, a one-column table of zone keys."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..catalog import read_optional

ZONE_SET_SCHEMA = T.StructType([T.StructField("zone", T.StringType())])


def save_zone_set(zones: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the sorted, distinct zone keys as JSON lines."""
    (zones.select("zone").where("zone IS NOT NULL").distinct().orderBy("zone")
     .write.mode("overwrite").json(path))


def load_zone_set(spark: SparkSession, path: str) -> DataFrame:
    """The saved zone set; an absent one reads back as an empty set, with a warning."""
    df = read_optional(spark, path, "json", schema=ZONE_SET_SCHEMA)
    if df is None:
        warnings.warn(f"zone set {path} not found; using an empty set", stacklevel=2)
        return spark.createDataFrame([], ZONE_SET_SCHEMA)
    return df
