"""Grid-zone traffic: visit counts and the high-traffic zone set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .features import location_features
from .quantiles import DEFAULT_ACCURACY

HIGH_TRAFFIC_QUANTILE = 0.9


def zone_visit_counts(trips: DataFrame) -> DataFrame:
    """Visits per zone: each trip contributes its pickup and its dropoff zone.

    One scan (``explode`` instead of a ``UNION ALL``) and a partial-then-final
    count, so a hot zone is combined map-side before the shuffle.
    """
    if "pickup_zone" not in trips.columns or "dropoff_zone" not in trips.columns:
        trips = location_features(trips)
    return (trips.select(F.explode(F.array("pickup_zone", "dropoff_zone")).alias("zone"))
            .where(F.col("zone").isNotNull())
            .groupBy("zone").agg(F.count(F.lit(1)).alias("visits")))


def high_traffic_zones(counts: DataFrame, quantile: float = HIGH_TRAFFIC_QUANTILE,
                       exact: bool = True, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Zones whose visits reach the ``quantile`` of all zone counts (ties included).

    The threshold is a scalar subquery over the (small) per-zone counts; with
    ``exact`` it is the linearly interpolated quantile, otherwise an approximate
    one with rank error ``1 / accuracy``. No zones in, no rows out.
    """
    visits = F.col("visits").cast("double")
    thr = F.percentile(visits, quantile) if exact else F.percentile_approx(visits, quantile, accuracy)
    threshold = counts.select(thr.alias("threshold")).scalar()
    return counts.where(F.col("visits") >= threshold).select("zone", "visits")


def fit_high_traffic_zones(trips: DataFrame, quantile: float = HIGH_TRAFFIC_QUANTILE,
                           exact: bool = True) -> DataFrame:
    return high_traffic_zones(zone_visit_counts(trips), quantile, exact)
