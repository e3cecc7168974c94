"""Joining optional side tables (weather, traffic) to trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import SIDE_TABLE_KEYS, SIDE_TABLE_PAYLOADS
from .asof import latest_at_or_before
from .storage import BROADCAST_MAX_ROWS

DEFAULT_ORDER_COLUMN = "source_order"


def side_payloads(side: DataFrame) -> list[str]:
    return [c for c in SIDE_TABLE_PAYLOADS if c in side.columns]


def first_rows_per_key(side: DataFrame, keys: list[str], order_col: str = DEFAULT_ORDER_COLUMN,
                       payloads: list[str] | None = None) -> DataFrame:
    """One row per key, taken whole from the row with the smallest ``order_col``.

    A NULL key forms one group. ``min_by`` is a declarative aggregate with a
    partial phase, so a hot key is reduced map-side before the shuffle. Without an
    order column the first-seen position in the input stands in for file order.
    """
    payloads = side_payloads(side) if payloads is None else payloads
    if order_col not in side.columns:
        side = side.withColumn(order_col, F.monotonically_increasing_id())
    first = F.min_by(F.struct(*[F.col(c) for c in payloads]), F.col(order_col)).alias("_first")
    return side.groupBy(*keys).agg(first).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in payloads])


def enrich_external(trips: DataFrame, side: DataFrame | None, order_col: str = DEFAULT_ORDER_COLUMN,
                    broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Left-join the allowed payloads of a side table on the keys both tables have.

    Keys compare NULL-safely (a NULL key matches the NULL-key row); times match
    exactly. Only the allowed payload columns are imported, never the target.
    A payload name already in ``trips`` gets ``_x`` (trips) and ``_y`` (side).
    An absent or empty side table, or one without a shared key or an allowed
    payload, leaves ``trips`` as it is. The deduplicated side is broadcast only
    when the raw side table is proven to hold at most ``broadcast_max_rows`` rows;
    otherwise the planner (with AQE) picks the join and splits skewed partitions.
    """
    if side is None:
        return trips
    keys = [k for k in SIDE_TABLE_KEYS if k in trips.columns and k in side.columns]
    payloads = side_payloads(side)
    if not keys or not payloads:
        return trips
    side_rows = side.limit(broadcast_max_rows + 1).count()
    if side_rows == 0:
        return trips
    first = first_rows_per_key(side, keys, order_col, payloads)
    clashes = [c for c in payloads if c in trips.columns]
    if clashes:
        trips = trips.withColumnsRenamed({c: f"{c}_x" for c in clashes})
    right = first.select(*[F.col(k).alias(f"_key_{k}") for k in keys],
                         *[F.col(c).alias(f"{c}_y" if c in clashes else c) for c in payloads])
    if side_rows <= broadcast_max_rows:
        right = F.broadcast(right)
    cond = None
    for k in keys:
        c = trips[k].eqNullSafe(right[f"_key_{k}"])
        cond = c if cond is None else cond & c
    return trips.join(right, cond, "left").drop(*[f"_key_{k}" for k in keys])


def attach_latest(trips: DataFrame, side: DataFrame, time_col: str, payloads: list[str], max_age_minutes: int) -> DataFrame:
    """Left-join the payloads of the latest row of ``side`` at or before each trip's time.

    A row older than ``max_age_minutes`` is not used. Of rows with equal times the first
    delivered counts, and rows without a time are ignored. Every trip stays.
    """
    first = first_rows_per_key(side.where(F.col(time_col).isNotNull()), [time_col], payloads=payloads)
    latest = latest_at_or_before(trips, first, [], time_col)
    fresh = latest.where(F.col(time_col) <= F.col("latest") + F.make_dt_interval(mins=F.lit(max_age_minutes)))
    known = fresh.join(first.withColumnRenamed(time_col, "latest"), "latest").drop("latest")
    return trips.join(known, time_col, "left")
