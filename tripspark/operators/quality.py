"""Data-quality checks of trip tables. Each check is one aggregation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numeric import nan_to_null

# Valid New York bounding box: column -> (lower, upper), bounds included.
COORDINATE_BOUNDS = {
    "pickup_latitude": (40.5, 41.0),
    "pickup_longitude": (-74.25, -73.7),
    "dropoff_latitude": (40.5, 41.0),
    "dropoff_longitude": (-74.25, -73.7),
}

# Output names of the coordinate checks, in order.
COORDINATE_CHECKS = [
    ("invalid_pickup_lat", "pickup_latitude"),
    ("invalid_pickup_lon", "pickup_longitude"),
    ("invalid_dropoff_lat", "dropoff_latitude"),
    ("invalid_dropoff_lon", "dropoff_longitude"),
]

EXPECTED_FLAGS = ["Y", "N"]


def missing_value(df: DataFrame, name: str) -> Column:
    """Whether a value is NULL, or NaN in a floating-point column."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_value_report(df: DataFrame) -> DataFrame:
    """Missing count and percentage per column with gaps, largest first.

    Missing is NULL, or NaN in a floating-point column; one aggregation over all columns.
    """
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(missing_value(df, c)).alias(c) for c in df.columns])
    long = counts.unpivot(["_rows"], df.columns, "column_name", "missing_count")
    return (long.where(F.col("missing_count") > 0)
            .select("column_name", F.col("missing_count").cast("bigint").alias("missing_count"),
                    (F.col("missing_count") * 100.0 / F.col("_rows")).alias("missing_percentage"))
            .orderBy(F.col("missing_count").desc(), "column_name"))


def duplicate_row_count(df: DataFrame) -> DataFrame:
    """Rows minus distinct rows; NULL equals NULL and NaN equals NaN.

    Grouping on all columns combines copies map-side before the shuffle.
    """
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows")))


def _invalid_time(df: DataFrame) -> Column:
    if "dropoff_datetime" not in df.columns:
        return F.lit(False)
    return F.col("dropoff_datetime") < F.col("pickup_datetime")


def _unexpected_flag() -> Column:
    f = F.col("store_and_fwd_flag")
    return f.isNull() | ~f.isin(*EXPECTED_FLAGS)


def _outside(name: str) -> Column:
    lo, hi = COORDINATE_BOUNDS[name]
    return ~nan_to_null(F.col(name)).between(lo, hi)


def negative_duration_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count_if(F.col("trip_duration") < 0).cast("bigint").alias("negative_duration_trips"))


def invalid_time_sequence_count(df: DataFrame) -> DataFrame:
    """Rows whose dropoff precedes the pickup; 0 when there is no dropoff column."""
    return df.agg(F.count_if(_invalid_time(df)).cast("bigint").alias("invalid_time_sequence"))


def invalid_coordinate_counts(df: DataFrame) -> DataFrame:
    """Coordinates outside the bounding box; NULL and NaN are not counted."""
    return df.agg(*[F.count_if(_outside(src)).cast("bigint").alias(out) for out, src in COORDINATE_CHECKS])


def unexpected_flag_values(df: DataFrame) -> DataFrame:
    """Distinct raw flag values other than exactly 'Y' or 'N' (NULL included)."""
    return df.where(_unexpected_flag()).select(F.col("store_and_fwd_flag").alias("flag_value")).distinct()


def zero_distance_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count_if(F.col("haversine_distance") == 0).cast("bigint").alias("zero_distance_trips"))


def quality_report(df: DataFrame) -> DataFrame:
    """Duplicates, negative durations, bad time order, unexpected flags and coordinates in one row.

    The table is grouped once on all columns; every other check is a
    count-weighted aggregate over those groups, so the whole report is one shuffle.
    The flag values come back sorted by code point, NULL last when present.
    """
    g = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    flag = F.col("store_and_fwd_flag")

    def weighted(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("bigint")

    sorted_flags = F.array_sort(F.collect_set(F.when(_unexpected_flag(), flag)))
    has_null = F.max(flag.isNull().cast("int")) == 1
    flags = F.when(has_null, F.concat(sorted_flags, F.array(F.lit(None).cast("string")))).otherwise(sorted_flags)
    return g.agg(
        F.coalesce(F.sum(n - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        weighted(F.col("trip_duration") < 0).alias("negative_duration_trips"),
        weighted(_invalid_time(df)).alias("invalid_time_sequence"),
        F.coalesce(flags, F.array().cast("array<string>")).alias("unexpected_store_and_fwd_flag_values"),
        *[weighted(_outside(src)).alias(out) for out, src in COORDINATE_CHECKS],
    )
