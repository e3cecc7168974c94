"""Zone traffic and side-table enrichment reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..catalog import read_optional, read_table, table_path
from ..operators import enrich, zones
from ..operators import features as feat
from ..operators.storage import broadcast_if_small, materialize
from ..session import fresh_workspace
from ..sources.zone_store import load_zone_set, save_zone_set
from .features import TRIP_FEATURES_SQL


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trip_records")


def zone_visit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zones.zone_visit_counts(_trips(spark, tables_dir))


def high_traffic_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-traffic zones of the training trips, saved as a zone set and read back."""
    found = zones.fit_high_traffic_zones(_trips(spark, tables_dir))
    path = fresh_workspace(spark, "zone_sets")
    saved = materialize(found, path + "/with_visits")
    save_zone_set(saved, path + "/zones")
    return saved.join(load_zone_set(spark, path + "/zones"), "zone", "left_semi").select("zone", "visits")


def approx_high_traffic_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zones.fit_high_traffic_zones(_trips(spark, tables_dir), exact=False)


def high_traffic_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test trips marked against the zone set learned on training trips."""
    path = fresh_workspace(spark, "zone_sets")
    save_zone_set(zones.fit_high_traffic_zones(_trips(spark, tables_dir)), path)
    zone_set = broadcast_if_small(load_zone_set(spark, path))
    test = feat.location_features(read_table(spark, tables_dir, "test_trips"))
    return feat.mark_high_traffic(test, zone_set).select(
        "id", "pickup_zone", "dropoff_zone", "pickup_high_traffic", "dropoff_high_traffic", "high_traffic_route")


def side_table_first_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first-delivered weather observation per pickup time."""
    weather = read_table(spark, tables_dir, "weather_obs")
    return enrich.first_rows_per_key(weather, ["pickup_datetime"])


def enrich_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips with the weather at their pickup time; without a weather table, the trips alone."""
    weather = read_optional(spark, table_path(tables_dir, "weather_obs"))
    trips = _trips(spark, tables_dir)
    out = trips if weather is None else enrich.enrich_external(trips, weather)
    cols = ["id", "pickup_datetime", "trip_duration"] + [c for c in enrich.SIDE_TABLE_PAYLOADS if c in out.columns]
    return out.select(*cols)


def enrich_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips = feat.location_features(_trips(spark, tables_dir)).select("id", "pickup_zone")
    out = enrich.enrich_external(trips, read_table(spark, tables_dir, "zone_traffic"))
    return out.select("id", "pickup_zone", *[c for c in ("average_speed", "traffic_congestion") if c in out.columns])


# --- Reference statements (DuckDB) -------------------------------------------------

ZONE_VISIT_COUNTS_SQL = f"""
WITH t AS ({TRIP_FEATURES_SQL})
SELECT zone, count(*) AS visits FROM (
  SELECT pickup_zone AS zone FROM t UNION ALL SELECT dropoff_zone FROM t)
WHERE zone IS NOT NULL GROUP BY zone
"""

HIGH_TRAFFIC_ZONES_SQL = f"""
WITH c AS ({ZONE_VISIT_COUNTS_SQL})
SELECT zone, visits FROM c WHERE visits >= (SELECT quantile_cont(visits, 0.9) FROM c)
"""

HIGH_TRAFFIC_FLAGS_SQL = f"""
WITH hz AS ({HIGH_TRAFFIC_ZONES_SQL}),
t AS (
  SELECT id,
    CAST(round_even(CASE WHEN isnan(pickup_latitude) THEN NULL ELSE pickup_latitude END * 100, 0) / 100 AS VARCHAR)
    || '_' ||
    CAST(round_even(CASE WHEN isnan(pickup_longitude) THEN NULL ELSE pickup_longitude END * 100, 0) / 100 AS VARCHAR)
    AS pickup_zone,
    CAST(round_even(CASE WHEN isnan(dropoff_latitude) THEN NULL ELSE dropoff_latitude END * 100, 0) / 100 AS VARCHAR)
    || '_' ||
    CAST(round_even(CASE WHEN isnan(dropoff_longitude) THEN NULL ELSE dropoff_longitude END * 100, 0) / 100 AS VARCHAR)
    AS dropoff_zone
  FROM test_trips
)
SELECT id, pickup_zone, dropoff_zone,
  CAST(coalesce(pickup_zone IN (SELECT zone FROM hz), false) AS INT) AS pickup_high_traffic,
  CAST(coalesce(dropoff_zone IN (SELECT zone FROM hz), false) AS INT) AS dropoff_high_traffic,
  CAST(coalesce(pickup_zone IN (SELECT zone FROM hz), false) OR coalesce(dropoff_zone IN (SELECT zone FROM hz), false)
       AS INT) AS high_traffic_route
FROM t
"""

SIDE_TABLE_FIRST_ROWS_SQL = """
SELECT pickup_datetime, temperature, precipitation, wind_speed, weather_type FROM weather_obs
QUALIFY row_number() OVER (PARTITION BY pickup_datetime ORDER BY source_order) = 1
"""

ENRICH_WEATHER_SQL = f"""
WITH f AS (SELECT * FROM weather_obs QUALIFY row_number() OVER (PARTITION BY pickup_datetime ORDER BY source_order) = 1)
SELECT t.id, t.pickup_datetime, t.trip_duration, f.temperature, f.precipitation, f.wind_speed, f.weather_type
FROM trip_records t LEFT JOIN f ON t.pickup_datetime IS NOT DISTINCT FROM f.pickup_datetime
"""

ENRICH_TRAFFIC_SQL = f"""
WITH f AS (SELECT * FROM zone_traffic QUALIFY row_number() OVER (PARTITION BY pickup_zone ORDER BY source_order) = 1),
t AS ({TRIP_FEATURES_SQL})
SELECT t.id, t.pickup_zone, f.average_speed, f.traffic_congestion
FROM t LEFT JOIN f ON t.pickup_zone IS NOT DISTINCT FROM f.pickup_zone
"""
