"""Deterministic row samples and ordered previews.

A sample ranks every row occurrence by a seeded 64-bit hash of its content
(NULL markers included), so the same seed and data give the same rows whatever
the partitioning or file order. Copies of a row share a hash and are
interchangeable, so the chosen multiset is unique. For a large table only rows
under a hash threshold sized for ``n`` (plus six standard deviations) reach the
final ordering, so the top-``n`` step never gathers more than about ``n`` rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import is_present

_TWO_64 = 2.0 ** 64


def row_hash(df: DataFrame, seed: int) -> Column:
    """Seeded xxhash64 of every column and its NULL marker (NULL and NaN hash apart)."""
    parts = []
    for c in df.columns:
        parts += [F.col(c), F.col(c).isNull()]
    return F.xxhash64(F.lit(seed), *parts)


def preview_rows(df: DataFrame, n: int = 5, key: str = "id") -> DataFrame:
    """The first ``n`` rows by ``key`` in code-point order (a top-k, not a sort)."""
    return df.orderBy(F.col(key).asc()).limit(n)


def sample_exact(df: DataFrame, n: int, seed: int = 42, sigma: float = 6.0) -> DataFrame:
    """Exactly ``min(n, rows)`` row occurrences, without replacement, every row equally likely."""
    cols = df.columns
    total = df.count()
    if total <= n:
        return df
    ranked = df.withColumn("_h", row_hash(df, seed))
    share = min(1.0, (n + sigma * math.sqrt(n) + 1) / total)
    if share < 1.0:
        threshold = int(-(2 ** 63) + share * _TWO_64)
        candidates = ranked.where(F.col("_h") < F.lit(threshold))
        if candidates.count() >= n:
            ranked = candidates
    return ranked.orderBy("_h", *cols).limit(n).select(*cols)


def map_points(sampled: DataFrame) -> DataFrame:
    """One pickup point per sampled trip and a dropoff point when dropoff data exists."""
    kinds = [("pickup", "pickup_latitude", "pickup_longitude", "pickup_datetime")]
    if all(c in sampled.columns for c in ("dropoff_latitude", "dropoff_longitude")):
        kinds.append(("dropoff", "dropoff_latitude", "dropoff_longitude", "dropoff_datetime"))
    points = [F.struct(F.col("id"), F.lit(kind).alias("kind"), F.col(lat).alias("latitude"),
                       F.col(lon).alias("longitude"),
                       (F.col(t) if t in sampled.columns else F.lit(None).cast("timestamp_ntz")).alias("time"))
              for kind, lat, lon, t in kinds]
    return (sampled.select(F.inline(F.array(*points)))
            .where(is_present("latitude") & is_present("longitude")))


def log_points(sampled: DataFrame, x: str = "haversine_distance", y: str = "trip_duration") -> DataFrame:
    """``log10`` of both values for rows where both are positive."""
    return (sampled.where((F.col(x) > 0) & (F.col(y) > 0) & is_present(x) & is_present(y))
            .select("id", F.log10(x).alias("log_distance"), F.log10(y).alias("log_duration")))
