"""Feature reports over the raw training trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import read_table
from ..functions.temporal import is_federal_holiday
from ..operators import features as feat


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trip_records")


def engineer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Great-circle distance and pickup calendar parts of every raw training trip."""
    return feat.engineer_features(_trips(spark, tables_dir)).select(
        "id", "haversine_distance", "pickup_hour", "pickup_day_of_week", "pickup_month", "pickup_day",
        "pickup_quarter")


def pickup_time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season, day of year, ISO week, holiday flag and part of day of each pickup."""
    return feat.time_features(_trips(spark, tables_dir), prefixes=("pickup",)).select(
        "id", "pickup_season", "pickup_day_of_year", "pickup_week_of_year", "pickup_is_holiday",
        "pickup_part_of_day")


def federal_holiday_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holiday flag of every distinct pickup date of the train and test trips."""
    dates = (_trips(spark, tables_dir).select("pickup_datetime")
             .unionByName(read_table(spark, tables_dir, "test_trips").select("pickup_datetime"))
             .select(F.to_date("pickup_datetime").alias("pickup_date"))
             .where(F.col("pickup_date").isNotNull()).distinct())
    return dates.select("pickup_date", is_federal_holiday(F.col("pickup_date")).alias("is_holiday"))


def location_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manhattan distance, bearing, grid zones, route and same-zone flag of every trip."""
    return feat.location_features(_trips(spark, tables_dir)).select(
        "id", "manhattan_distance", "bearing", "pickup_zone", "dropoff_zone", "route_zone", "same_zone")


def flag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store-and-forward flag as stored, normalised and encoded."""
    df = _trips(spark, tables_dir).withColumn("store_and_fwd_flag_raw", F.col("store_and_fwd_flag"))
    df = feat.normalize_flag(df).withColumn("store_and_fwd_flag_text", F.col("store_and_fwd_flag"))
    return feat.encode_flag(df).select("id", "store_and_fwd_flag_raw", "store_and_fwd_flag_text",
                                       "store_and_fwd_flag")


def interaction_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance x pickup hour and weekday x holiday of every trip."""
    df = feat.time_features(feat.engineer_features(_trips(spark, tables_dir)), prefixes=("pickup",))
    return feat.interaction_features(df).select("id", "distance_hour_interaction",
                                                "day_of_week_holiday_interaction")


def clip_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model inputs clipped to plausible ranges after every feature is derived."""
    df = feat.time_features(feat.engineer_features(_trips(spark, tables_dir)), prefixes=("pickup",))
    df = feat.interaction_features(feat.location_features(df))
    return feat.clip_features(df).select(
        "id", "passenger_count", "pickup_latitude", "pickup_longitude", "haversine_distance",
        "manhattan_distance", "bearing", "distance_hour_interaction", "trip_duration")


# --- Reference statements (DuckDB) -------------------------------------------------

# Observed federal holidays of 1970-2060, generated date by date.
HOLIDAY_DATES_SQL = """
  SELECT CASE isodow(h) WHEN 6 THEN h - 1 WHEN 7 THEN h + 1 ELSE h END AS day
  FROM (SELECT make_date(CAST(y.range AS INT), t.m, t.d) AS h
        FROM range(1970, 2061) AS y,
             (VALUES (1, 1, 0), (6, 19, 2021), (7, 4, 0), (11, 11, 0), (12, 25, 0)) AS t(m, d, since)
        WHERE y.range >= t.since)
  UNION
  SELECT first_day + CAST((t_wd - isodow(first_day) + 7) % 7 AS INT) AS day
  FROM (SELECT make_date(CAST(y.range AS INT), t.m, t.fd) AS first_day, t.wd AS t_wd
        FROM range(1970, 2061) AS y,
             (VALUES (1, 1, 15, 1986), (2, 1, 15, 0), (5, 1, 25, 0), (9, 1, 1, 0), (10, 1, 8, 0),
                     (11, 4, 22, 0)) AS t(m, wd, fd, since)
        WHERE y.range >= t.since)"""

_ZONE_SQL = "CAST(round_even({x} * 100, 0) / 100 AS VARCHAR)"

def trip_features_sql(table: str) -> str:
    """Every trip of ``table`` with NaN coordinates as NULL and all derived features, unclipped."""
    return _TRIP_FEATURES_TEMPLATE.replace("__TABLE__", table)


_TRIP_FEATURES_TEMPLATE = f"""
  WITH c AS (
    SELECT *,
      CASE WHEN isnan(pickup_latitude) THEN NULL ELSE pickup_latitude END AS plat,
      CASE WHEN isnan(pickup_longitude) THEN NULL ELSE pickup_longitude END AS plon,
      CASE WHEN isnan(dropoff_latitude) THEN NULL ELSE dropoff_latitude END AS dlat,
      CASE WHEN isnan(dropoff_longitude) THEN NULL ELSE dropoff_longitude END AS dlon
    FROM __TABLE__
  ), a AS (
    SELECT *, pow(sin((radians(dlat) - radians(plat)) / 2), 2)
              + cos(radians(plat)) * cos(radians(dlat)) * pow(sin((radians(dlon) - radians(plon)) / 2), 2) AS a,
      {_ZONE_SQL.format(x='plat')} || '_' || {_ZONE_SQL.format(x='plon')} AS pickup_zone,
      {_ZONE_SQL.format(x='dlat')} || '_' || {_ZONE_SQL.format(x='dlon')} AS dropoff_zone
    FROM c
  ), holidays AS ({HOLIDAY_DATES_SQL})
  SELECT *,
    2 * 6371.0 * asin(sqrt(CASE WHEN a > 1 THEN 1.0 ELSE a END)) AS haversine_distance,
    CAST(hour(pickup_datetime) AS INT) AS pickup_hour,
    CAST(isodow(pickup_datetime) - 1 AS INT) AS pickup_day_of_week,
    CAST(month(pickup_datetime) AS INT) AS pickup_month,
    CAST(day(pickup_datetime) AS INT) AS pickup_day,
    CAST(quarter(pickup_datetime) AS INT) AS pickup_quarter,
    CASE WHEN month(pickup_datetime) IN (12, 1, 2) THEN 'winter'
         WHEN month(pickup_datetime) IN (3, 4, 5) THEN 'spring'
         WHEN month(pickup_datetime) IN (6, 7, 8) THEN 'summer'
         WHEN month(pickup_datetime) IN (9, 10, 11) THEN 'autumn' END AS pickup_season,
    CAST(dayofyear(pickup_datetime) AS INT) AS pickup_day_of_year,
    CAST(week(pickup_datetime) AS INT) AS pickup_week_of_year,
    CAST(coalesce(CAST(pickup_datetime AS DATE) IN (SELECT day FROM holidays), false) AS INT) AS pickup_is_holiday,
    CASE WHEN hour(pickup_datetime) < 6 THEN 'night' WHEN hour(pickup_datetime) < 12 THEN 'morning'
         WHEN hour(pickup_datetime) < 18 THEN 'afternoon' WHEN hour(pickup_datetime) < 24 THEN 'evening'
    END AS pickup_part_of_day,
    abs(dlat - plat) + abs(dlon - plon) AS manhattan_distance,
    (degrees(atan2(sin(radians(dlon - plon)) * cos(radians(dlat)),
                   cos(radians(plat)) * sin(radians(dlat))
                   - sin(radians(plat)) * cos(radians(dlat)) * cos(radians(dlon - plon)))) + 360) % 360 AS bearing,
    pickup_zone || '_to_' || dropoff_zone AS route_zone,
    CAST(pickup_zone = dropoff_zone AS INT) AS same_zone
  FROM a"""

TRIP_FEATURES_SQL = trip_features_sql("trip_records")

ENGINEER_FEATURES_SQL = f"""
WITH t AS ({TRIP_FEATURES_SQL})
SELECT id, haversine_distance, pickup_hour, pickup_day_of_week, pickup_month, pickup_day, pickup_quarter FROM t
"""

FEDERAL_HOLIDAY_FLAG_SQL = f"""
WITH holidays AS ({HOLIDAY_DATES_SQL}
), dates AS (
  SELECT DISTINCT CAST(pickup_datetime AS DATE) AS pickup_date FROM (
    SELECT pickup_datetime FROM trip_records UNION ALL SELECT pickup_datetime FROM test_trips)
  WHERE pickup_datetime IS NOT NULL
)
SELECT pickup_date, CAST(pickup_date IN (SELECT day FROM holidays) AS INT) AS is_holiday FROM dates
"""

PICKUP_TIME_FEATURES_SQL = f"""
WITH t AS ({TRIP_FEATURES_SQL})
SELECT id, pickup_season, pickup_day_of_year, pickup_week_of_year, pickup_is_holiday, pickup_part_of_day FROM t
"""

LOCATION_FEATURES_SQL = f"""
WITH t AS ({TRIP_FEATURES_SQL})
SELECT id, manhattan_distance, bearing, pickup_zone, dropoff_zone, route_zone, same_zone FROM t
"""

FLAG_FEATURES_SQL = """
SELECT id, store_and_fwd_flag AS store_and_fwd_flag_raw,
  upper(regexp_replace(store_and_fwd_flag, '^\\s+|\\s+$', '', 'g')) AS store_and_fwd_flag_text,
  CAST(CASE WHEN upper(regexp_replace(store_and_fwd_flag, '^\\s+|\\s+$', '', 'g')) = 'Y' THEN 1 ELSE 0 END
       AS TINYINT) AS store_and_fwd_flag
FROM trip_records
"""

INTERACTION_FEATURES_SQL = f"""
WITH t AS ({TRIP_FEATURES_SQL})
SELECT id, haversine_distance * pickup_hour AS distance_hour_interaction,
  CAST(pickup_day_of_week * pickup_is_holiday AS INT) AS day_of_week_holiday_interaction
FROM t
"""

CLIP_FEATURES_SQL = f"""
WITH t AS ({TRIP_FEATURES_SQL}),
w AS (
  SELECT id, CAST(passenger_count AS DOUBLE) AS pc, plat, plon, haversine_distance AS hd,
         manhattan_distance AS md, bearing AS br, haversine_distance * pickup_hour AS dhi, trip_duration
  FROM t
)
SELECT id,
  CAST(CASE WHEN pc < 1 THEN 1 WHEN pc > 6 THEN 6 ELSE pc END AS INT) AS passenger_count,
  CASE WHEN plat < 40.5 THEN 40.5 WHEN plat > 41.0 THEN 41.0 ELSE plat END AS pickup_latitude,
  CASE WHEN plon < -74.25 THEN -74.25 WHEN plon > -73.7 THEN -73.7 ELSE plon END AS pickup_longitude,
  CASE WHEN hd < 0 THEN 0.0 WHEN hd > 100 THEN 100.0 ELSE hd END AS haversine_distance,
  CASE WHEN md < 0 THEN 0.0 ELSE md END AS manhattan_distance,
  CASE WHEN br < 0 THEN 0.0 WHEN br > 360 THEN 360.0 ELSE br END AS bearing,
  CASE WHEN dhi < 0 THEN 0.0 WHEN dhi > 2400 THEN 2400.0 ELSE dhi END AS distance_hour_interaction,
  trip_duration
FROM w
"""
