"""Feature derivation on trip tables.

Every step is a projection of column expressions, so Catalyst fuses them into
one whole-stage-codegen span and prunes features that a later step drops.
Steps are presence-driven: a step is skipped when its input columns are absent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import geo, temporal
from ..functions.numeric import clip, nan_to_null
from ..functions.text import strip_upper
from ..schemas import COORDINATE_COLUMNS

# Plausible ranges of model inputs: column -> (lower, upper); None leaves a side open.
CLIP_BOUNDS = {
    "passenger_count": (1, 6),
    "pickup_latitude": (40.5, 41.0),
    "pickup_longitude": (-74.25, -73.7),
    "dropoff_latitude": (40.5, 41.0),
    "dropoff_longitude": (-74.25, -73.7),
    "haversine_distance": (0, 100),
    "manhattan_distance": (0, None),
    "bearing": (0, 360),
    "distance_hour_interaction": (0, 2400),
}


def _has(df: DataFrame, *cols: str) -> bool:
    return all(c in df.columns for c in cols)


def _as_timestamp(df: DataFrame, col: str):
    """Text times become ``timestamp_ntz``; unparsable text becomes NULL."""
    dtype = df.schema[col].dataType
    if isinstance(dtype, T.StringType):
        return F.col(col).try_cast("timestamp_ntz")
    return F.col(col)


def _as_double(df: DataFrame, col: str):
    dtype = df.schema[col].dataType
    if isinstance(dtype, T.StringType):
        return nan_to_null(F.col(col).try_cast("double"))
    return F.col(col)


def add_distance(df: DataFrame) -> DataFrame:
    """``haversine_distance`` in km from the four coordinates."""
    if not _has(df, *COORDINATE_COLUMNS):
        return df
    return df.withColumn("haversine_distance", geo.haversine_km(
        "pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"))


def add_calendar_parts(df: DataFrame, time_col: str = "pickup_datetime", prefix: str = "pickup") -> DataFrame:
    """Hour, weekday (Monday 0), month, day of month and quarter of a wall-clock time."""
    if not _has(df, time_col):
        return df
    ts = _as_timestamp(df, time_col)
    return df.withColumns({
        f"{prefix}_hour": temporal.hour(ts),
        f"{prefix}_day_of_week": temporal.weekday_monday0(ts),
        f"{prefix}_month": temporal.month(ts),
        f"{prefix}_day": temporal.day_of_month(ts),
        f"{prefix}_quarter": temporal.quarter(ts),
    })


def engineer_features(df: DataFrame) -> DataFrame:
    """Raw trips to the processed stage: distance plus pickup calendar parts."""
    return add_calendar_parts(add_distance(df))


def time_features(df: DataFrame, prefixes=("pickup", "dropoff")) -> DataFrame:
    """Season, day of year, ISO week, holiday flag and part of day per trip time.

    The time is parsed leniently (bad text becomes NULL); hour, weekday and month
    are (re)derived alongside. A missing time gives a holiday flag of 0.
    """
    for prefix in prefixes:
        col = f"{prefix}_datetime"
        if not _has(df, col):
            continue
        df = df.withColumn(col, _as_timestamp(df, col))
        ts = F.col(col)
        df = df.withColumns({
            f"{prefix}_hour": temporal.hour(ts),
            f"{prefix}_day_of_week": temporal.weekday_monday0(ts),
            f"{prefix}_month": temporal.month(ts),
            f"{prefix}_season": temporal.season(ts),
            f"{prefix}_day_of_year": temporal.day_of_year(ts),
            f"{prefix}_week_of_year": temporal.iso_week(ts),
            f"{prefix}_is_holiday": temporal.is_federal_holiday(ts),
            f"{prefix}_part_of_day": temporal.part_of_day(ts),
        })
    return df


def normalize_flag(df: DataFrame) -> DataFrame:
    """Strip white space from the store-and-forward flag and upper-case it."""
    if not _has(df, "store_and_fwd_flag"):
        return df
    return df.withColumn("store_and_fwd_flag", strip_upper("store_and_fwd_flag"))


def encode_flag(df: DataFrame) -> DataFrame:
    """Normalised 'Y' becomes 1; 'N', any other text and NULL become 0 (tinyint)."""
    if not _has(df, "store_and_fwd_flag"):
        return df
    return df.withColumn("store_and_fwd_flag",
                         F.when(F.col("store_and_fwd_flag") == "Y", 1).otherwise(0).cast("byte"))


def coerce_trip_numbers(df: DataFrame) -> DataFrame:
    """Coordinates, passenger counts and distances sent as text become numbers or NULL."""
    cols = [c for c in COORDINATE_COLUMNS + ["passenger_count", "haversine_distance"] if _has(df, c)]
    return df.withColumns({c: _as_double(df, c) for c in cols
                           if isinstance(df.schema[c].dataType, T.StringType)})


def location_features(df: DataFrame) -> DataFrame:
    """Manhattan distance, bearing, grid zones, route and same-zone flag.

    Computed from unclipped coordinates; a no-op unless all four coordinates exist.
    """
    if not _has(df, *COORDINATE_COLUMNS):
        return df
    df = coerce_trip_numbers(df)
    args = ("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude")
    df = df.withColumns({
        "manhattan_distance": geo.manhattan_degrees(*args),
        "bearing": geo.bearing_degrees(*args),
        "pickup_zone": geo.grid_zone("pickup_latitude", "pickup_longitude"),
        "dropoff_zone": geo.grid_zone("dropoff_latitude", "dropoff_longitude"),
    })
    return df.withColumns({
        "route_zone": F.concat(F.col("pickup_zone"), F.lit("_to_"), F.col("dropoff_zone")),
        "same_zone": F.when(F.col("pickup_zone").isNotNull() & F.col("dropoff_zone").isNotNull(),
                            (F.col("pickup_zone") == F.col("dropoff_zone")).cast("int")),
    })


def mark_high_traffic(df: DataFrame, zones: DataFrame | None) -> DataFrame:
    """0/1 membership of the pickup and dropoff zones in a zone set, and their OR.

    ``zones`` has one string column ``zone``. It is joined twice as a mark join;
    the caller decides (by size) whether it is broadcast. No set or no zone gives 0.
    """
    if not _has(df, "pickup_zone"):
        return df
    sides = [s for s in ("pickup", "dropoff") if _has(df, f"{s}_zone")]
    if zones is None:
        for s in sides:
            df = df.withColumn(f"{s}_high_traffic", F.lit(0))
    else:
        z = zones.select(F.col("zone").cast("string").alias("zone")).where(F.col("zone").isNotNull()).distinct()
        for s in sides:
            hit = z.select(F.col("zone").alias(f"_{s}_zone_hit"), F.lit(1).alias(f"_{s}_mark"))
            df = (df.join(hit, F.col(f"{s}_zone") == F.col(f"_{s}_zone_hit"), "left")
                  .withColumn(f"{s}_high_traffic", F.coalesce(F.col(f"_{s}_mark"), F.lit(0)))
                  .drop(f"_{s}_zone_hit", f"_{s}_mark"))
    route = F.col("pickup_high_traffic")
    if "dropoff" in sides:
        route = F.greatest(route, F.col("dropoff_high_traffic"))
    return df.withColumn("high_traffic_route", route.cast("int"))


def interaction_features(df: DataFrame) -> DataFrame:
    """Distance x pickup hour and weekday x holiday flag, from unclipped values."""
    out = {}
    if _has(df, "haversine_distance", "pickup_hour"):
        out["distance_hour_interaction"] = F.col("haversine_distance") * F.col("pickup_hour")
    if _has(df, "pickup_day_of_week", "pickup_is_holiday"):
        out["day_of_week_holiday_interaction"] = (F.col("pickup_day_of_week") * F.col("pickup_is_holiday")).cast("int")
    return df.withColumns(out) if out else df


def clip_features(df: DataFrame, bounds: dict | None = None) -> DataFrame:
    """Clip model inputs to plausible ranges; NULL and NaN become or stay NULL."""
    bounds = CLIP_BOUNDS if bounds is None else bounds
    return df.withColumns({c: clip(c, lo, hi).cast(df.schema[c].dataType)
                           for c, (lo, hi) in bounds.items() if _has(df, c)})


def drop_dropoff_columns(df: DataFrame) -> DataFrame:
    """Drop every column whose name starts with ``dropoff_``."""
    return df.drop(*[c for c in df.columns if c.startswith("dropoff_")])
