"""Data-quality reports over the raw trip tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import read_table
from ..operators import features as feat
from ..operators import quality


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trip_records")


def missing_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column of the raw training trips, largest first."""
    return quality.missing_value_report(_trips(spark, tables_dir))


def duplicate_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw training rows that repeat an earlier identical row."""
    return quality.duplicate_row_count(_trips(spark, tables_dir))


def negative_duration_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.negative_duration_count(_trips(spark, tables_dir))


def invalid_time_sequence_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dropoffs before pickups, per split; the test split has no dropoff and counts 0."""
    train = quality.invalid_time_sequence_count(_trips(spark, tables_dir)).select(
        F.lit("train").alias("split"), "invalid_time_sequence")
    test = quality.invalid_time_sequence_count(read_table(spark, tables_dir, "test_trips")).select(
        F.lit("test").alias("split"), "invalid_time_sequence")
    return train.unionByName(test)


def invalid_coordinate_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.invalid_coordinate_counts(_trips(spark, tables_dir))


def unexpected_flag_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unexpected_flag_values(_trips(spark, tables_dir))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row quality summary of the raw training trips."""
    return quality.quality_report(_trips(spark, tables_dir))


def zero_distance_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips whose pickup and dropoff points coincide."""
    return quality.zero_distance_count(feat.add_distance(_trips(spark, tables_dir)))


# --- Reference statements (DuckDB) -------------------------------------------------

MISSING_VALUE_REPORT_SQL = """
WITH m AS (
  UNPIVOT (SELECT
    count(*) FILTER (WHERE id IS NULL) AS id,
    count(*) FILTER (WHERE vendor_id IS NULL) AS vendor_id,
    count(*) FILTER (WHERE pickup_datetime IS NULL) AS pickup_datetime,
    count(*) FILTER (WHERE dropoff_datetime IS NULL) AS dropoff_datetime,
    count(*) FILTER (WHERE passenger_count IS NULL) AS passenger_count,
    count(*) FILTER (WHERE pickup_longitude IS NULL OR isnan(pickup_longitude)) AS pickup_longitude,
    count(*) FILTER (WHERE pickup_latitude IS NULL OR isnan(pickup_latitude)) AS pickup_latitude,
    count(*) FILTER (WHERE dropoff_longitude IS NULL OR isnan(dropoff_longitude)) AS dropoff_longitude,
    count(*) FILTER (WHERE dropoff_latitude IS NULL OR isnan(dropoff_latitude)) AS dropoff_latitude,
    count(*) FILTER (WHERE store_and_fwd_flag IS NULL) AS store_and_fwd_flag,
    count(*) FILTER (WHERE trip_duration IS NULL OR isnan(trip_duration)) AS trip_duration
  FROM trip_records) ON COLUMNS(*) INTO NAME column_name VALUE missing_count
)
SELECT column_name, CAST(missing_count AS BIGINT) AS missing_count,
  missing_count * 100.0 / (SELECT count(*) FROM trip_records) AS missing_percentage
FROM m WHERE missing_count > 0
"""

DUPLICATE_ROW_COUNT_SQL = """
SELECT CAST((SELECT count(*) FROM trip_records) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trip_records))
       AS BIGINT) AS duplicate_rows
"""

NEGATIVE_DURATION_COUNT_SQL = """
SELECT CAST(count(*) FILTER (WHERE trip_duration < 0 AND NOT isnan(trip_duration)) AS BIGINT)
  AS negative_duration_trips FROM trip_records
"""

INVALID_TIME_SEQUENCE_COUNT_SQL = """
SELECT 'train' AS split,
  CAST(count(*) FILTER (WHERE dropoff_datetime < pickup_datetime) AS BIGINT) AS invalid_time_sequence
FROM trip_records
UNION ALL SELECT 'test', CAST(0 AS BIGINT)
"""

_OUTSIDE_SQL = "count(*) FILTER (WHERE NOT isnan({c}) AND NOT ({c} BETWEEN {lo} AND {hi}))"

INVALID_COORDINATE_COUNTS_SQL = f"""
SELECT CAST({_OUTSIDE_SQL.format(c='pickup_latitude', lo=40.5, hi=41.0)} AS BIGINT) AS invalid_pickup_lat,
  CAST({_OUTSIDE_SQL.format(c='pickup_longitude', lo=-74.25, hi=-73.7)} AS BIGINT) AS invalid_pickup_lon,
  CAST({_OUTSIDE_SQL.format(c='dropoff_latitude', lo=40.5, hi=41.0)} AS BIGINT) AS invalid_dropoff_lat,
  CAST({_OUTSIDE_SQL.format(c='dropoff_longitude', lo=-74.25, hi=-73.7)} AS BIGINT) AS invalid_dropoff_lon
FROM trip_records
"""

UNEXPECTED_FLAG_VALUES_SQL = """
SELECT DISTINCT store_and_fwd_flag AS flag_value FROM trip_records
WHERE store_and_fwd_flag IS NULL OR store_and_fwd_flag NOT IN ('Y', 'N')
"""

QUALITY_REPORT_SQL = f"""
SELECT
  (SELECT duplicate_rows FROM ({DUPLICATE_ROW_COUNT_SQL})) AS duplicate_rows,
  (SELECT negative_duration_trips FROM ({NEGATIVE_DURATION_COUNT_SQL})) AS negative_duration_trips,
  (SELECT CAST(count(*) FILTER (WHERE dropoff_datetime < pickup_datetime) AS BIGINT) FROM trip_records)
    AS invalid_time_sequence,
  (SELECT list(flag_value ORDER BY flag_value ASC NULLS LAST) FROM ({UNEXPECTED_FLAG_VALUES_SQL}))
    AS unexpected_store_and_fwd_flag_values,
  c.* FROM ({INVALID_COORDINATE_COUNTS_SQL}) AS c
"""

ZERO_DISTANCE_COUNT_SQL = """
WITH c AS (
  SELECT radians(pickup_latitude) AS p1, radians(dropoff_latitude) AS p2,
         radians(pickup_longitude) AS l1, radians(dropoff_longitude) AS l2
  FROM trip_records
  WHERE NOT (isnan(pickup_latitude) OR isnan(pickup_longitude) OR isnan(dropoff_latitude)
             OR isnan(dropoff_longitude))
)
SELECT CAST(count(*) FILTER (WHERE
  2 * 6371.0 * asin(sqrt(least(pow(sin((p2 - p1) / 2), 2) + cos(p1) * cos(p2) * pow(sin((l2 - l1) / 2), 2), 1.0)))
  = 0) AS BIGINT) AS zero_distance_trips
FROM c
"""
