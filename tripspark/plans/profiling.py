"""Profiles and samples of the training trips (the tables behind the EDA charts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import read_table
from ..operators import features as feat
from ..operators import profile, sampling
from ..operators.enrich import attach_latest
from ..operators.ranks import exact_medians
from ..operators.storage import materialize
from ..session import fresh_workspace
from .features import TRIP_FEATURES_SQL

# Numeric columns of the processed training trips.
PROCESSED_NUMERIC_COLUMNS = [
    "vendor_id", "passenger_count", "pickup_longitude", "pickup_latitude", "dropoff_longitude",
    "dropoff_latitude", "trip_duration", "haversine_distance", "pickup_hour", "pickup_day_of_week",
    "pickup_month", "pickup_day", "pickup_quarter",
]

# Columns counted by value; True keeps a NULL value as its own row.
VALUE_COUNT_COLUMNS = [
    ("passenger_count", False), ("vendor_id", False), ("store_and_fwd_flag", False),
    ("pickup_season", True), ("pickup_part_of_day", True),
]

SAMPLE_SEED = 42
MAP_SAMPLE_SIZE = 1000
SCATTER_SAMPLE_SIZE = 100_000
WEATHER_MINUTES = 60


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trip_records")


def _processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.engineer_features(_trips(spark, tables_dir))


def column_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.column_overview(_trips(spark, tables_dir))


def describe_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.describe_columns(_processed(spark, tables_dir), PROCESSED_NUMERIC_COLUMNS)


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = feat.time_features(_trips(spark, tables_dir), prefixes=("pickup",))
    return profile.value_counts(df, VALUE_COUNT_COLUMNS)


def pickups_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.pickups_by_time(_processed(spark, tables_dir))


def median_duration_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.median_duration_by_time(_processed(spark, tables_dir))


def approx_median_duration_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.median_duration_by_time(_processed(spark, tables_dir), exact=False)


def median_duration_ci(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.median_duration_ci(_processed(spark, tables_dir))


def histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.histograms(_processed(spark, tables_dir))


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.box_stats(feat.location_features(_processed(spark, tables_dir)))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.correlation_matrix(_processed(spark, tables_dir), PROCESSED_NUMERIC_COLUMNS)


def distance_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.distance_density(_processed(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.preview_rows(_trips(spark, tables_dir), 5)


def sample_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.sample_exact(_trips(spark, tables_dir), MAP_SAMPLE_SIZE, SAMPLE_SEED)


def map_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.map_points(sampling.sample_exact(_trips(spark, tables_dir), MAP_SAMPLE_SIZE, SAMPLE_SEED))


def distance_duration_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    sampled = sampling.sample_exact(_trips(spark, tables_dir), SCATTER_SAMPLE_SIZE, SAMPLE_SEED)
    return sampling.log_points(feat.add_distance(sampled))


def _trip_speeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone, time, part of day and speed in km/h of every trip whose speed is a finite number."""
    trips = feat.time_features(feat.location_features(_processed(spark, tables_dir)), ("pickup",))
    speed = F.try_divide(F.col("haversine_distance") * 3600, F.col("trip_duration"))
    usable = trips.where("pickup_zone IS NOT NULL AND pickup_part_of_day IS NOT NULL AND trip_duration > 0 AND trip_duration < double('inf')")
    return usable.select("pickup_zone", "pickup_datetime", "pickup_part_of_day", speed.alias("speed")).where("speed < double('inf')")


def zone_speed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and exact median speed in km/h per pickup zone and part of day."""
    return exact_medians(_trip_speeds(spark, tables_dir), ["pickup_zone", "pickup_part_of_day"], "speed").select(
        "pickup_zone", "pickup_part_of_day", F.col("n").alias("trips"), F.col("median").alias("median_speed_kmh"))


def weather_slowdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median speed in each kind of weather, and its ratio to what is usual for the part of day.

    A trip's weather is the latest observation of the hour before its pickup; trips without one
    form a kind of their own, with a NULL type.
    """
    speeds = attach_latest(_trip_speeds(spark, tables_dir), read_table(spark, tables_dir, "weather_obs"), "pickup_datetime", ["weather_type"], WEATHER_MINUTES)
    speeds = materialize(speeds.select("pickup_part_of_day", F.lower(F.btrim("weather_type", F.lit(" \t\n\r"))).alias("weather_type"), "speed"), fresh_workspace(spark, "weather_speeds"))
    # A struct is never NULL itself, so that trips of unknown weather are a group like any other.
    kinds = exact_medians(speeds.select(F.struct("pickup_part_of_day", "weather_type").alias("kind"), "speed"), ["kind"], "speed")
    usual = exact_medians(speeds, ["pickup_part_of_day"], "speed").select("pickup_part_of_day", F.col("median").alias("usual"))
    return kinds.select("kind.*", "n", "median").join(usual, "pickup_part_of_day").select(
        "pickup_part_of_day", "weather_type", F.col("n").alias("trips"), F.col("median").alias("median_speed_kmh"),
        F.try_divide("median", "usual").alias("speed_ratio"))


# --- Reference statements (DuckDB) -------------------------------------------------

_NUMERIC_LIST = ", ".join(PROCESSED_NUMERIC_COLUMNS)

# Present values of the processed numeric columns as (column_name, x) rows.
_PROCESSED_VALUES_SQL = f"""
  SELECT column_name, x FROM (
    UNPIVOT (SELECT {", ".join(f"CAST(CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE {c} END AS DOUBLE) AS {c}"
                               for c in PROCESSED_NUMERIC_COLUMNS)}
             FROM ({TRIP_FEATURES_SQL}))
    ON COLUMNS(*) INTO NAME column_name VALUE x)
  WHERE x IS NOT NULL"""

COLUMN_OVERVIEW_SQL = """
WITH c AS (SELECT
  count(*) AS n, count(id) AS c1, count(vendor_id) AS c2, count(pickup_datetime) AS c3,
  count(dropoff_datetime) AS c4, count(passenger_count) AS c5,
  count(*) FILTER (WHERE NOT isnan(pickup_longitude)) AS c6, count(*) FILTER (WHERE NOT isnan(pickup_latitude)) AS c7,
  count(*) FILTER (WHERE NOT isnan(dropoff_longitude)) AS c8, count(*) FILTER (WHERE NOT isnan(dropoff_latitude)) AS c9,
  count(store_and_fwd_flag) AS c10, count(*) FILTER (WHERE NOT isnan(trip_duration)) AS c11
  FROM trip_records)
SELECT CAST(p AS INT) AS position, name AS column_name, t AS data_type, CAST(v AS BIGINT) AS non_null_count,
  CAST(n AS BIGINT) AS row_count
FROM c, (VALUES (1, 'id', 'string'), (2, 'vendor_id', 'int'), (3, 'pickup_datetime', 'timestamp_ntz'),
                (4, 'dropoff_datetime', 'timestamp_ntz'), (5, 'passenger_count', 'int'),
                (6, 'pickup_longitude', 'double'), (7, 'pickup_latitude', 'double'),
                (8, 'dropoff_longitude', 'double'), (9, 'dropoff_latitude', 'double'),
                (10, 'store_and_fwd_flag', 'string'), (11, 'trip_duration', 'double')) AS k(p, name, t),
  LATERAL (SELECT CASE p WHEN 1 THEN c1 WHEN 2 THEN c2 WHEN 3 THEN c3 WHEN 4 THEN c4 WHEN 5 THEN c5
           WHEN 6 THEN c6 WHEN 7 THEN c7 WHEN 8 THEN c8 WHEN 9 THEN c9 WHEN 10 THEN c10 ELSE c11 END AS v)
"""

DESCRIBE_COLUMNS_SQL = f"""
WITH v AS ({_PROCESSED_VALUES_SQL}),
cols AS (SELECT * FROM (VALUES {", ".join(f"('{c}')" for c in PROCESSED_NUMERIC_COLUMNS)}) AS t(column_name))
SELECT cols.column_name, CAST(count(x) AS BIGINT) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
  quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM cols LEFT JOIN v USING (column_name) GROUP BY cols.column_name
"""

VALUE_COUNTS_SQL = f"""
WITH t AS ({TRIP_FEATURES_SQL})
SELECT 'passenger_count' AS column_name, CAST(passenger_count AS VARCHAR) AS value, count(*) AS trips
  FROM t WHERE passenger_count IS NOT NULL GROUP BY 2
UNION ALL SELECT 'vendor_id', CAST(vendor_id AS VARCHAR), count(*) FROM t WHERE vendor_id IS NOT NULL GROUP BY 2
UNION ALL SELECT 'store_and_fwd_flag', store_and_fwd_flag, count(*) FROM t
  WHERE store_and_fwd_flag IS NOT NULL GROUP BY 2
UNION ALL SELECT 'pickup_season', pickup_season, count(*) FROM t GROUP BY 2
UNION ALL SELECT 'pickup_part_of_day', pickup_part_of_day, count(*) FROM t GROUP BY 2
"""

_TIME_ROWS_SQL = f"""
  SELECT d.dimension, CAST(CASE d.dimension WHEN 'hour' THEN pickup_hour WHEN 'day_of_week' THEN pickup_day_of_week
                               ELSE pickup_month END AS INT) AS value, trip_duration
  FROM ({TRIP_FEATURES_SQL}), (VALUES ('hour'), ('day_of_week'), ('month')) AS d(dimension)
  WHERE pickup_datetime IS NOT NULL"""

PICKUPS_BY_TIME_SQL = f"""
SELECT dimension, value, count(*) AS trips FROM ({_TIME_ROWS_SQL}) GROUP BY dimension, value
"""

MEDIAN_DURATION_BY_TIME_SQL = f"""
SELECT dimension, value, count(*) AS trips, quantile_cont(trip_duration, 0.5) AS median_duration
FROM ({_TIME_ROWS_SQL}) WHERE trip_duration IS NOT NULL AND NOT isnan(trip_duration)
GROUP BY dimension, value
"""

HISTOGRAMS_SQL = f"""
WITH v AS ({_PROCESSED_VALUES_SQL}
  AND column_name IN ('haversine_distance', 'passenger_count', 'trip_duration')),
s AS (
  SELECT column_name, CASE column_name WHEN 'haversine_distance' THEN 50 ELSE 40 END AS b,
    CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
    CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM v GROUP BY column_name
), grid AS (
  SELECT s.*, k.range AS bin, lo + ((k.range - 1) * (hi - lo)) / b AS lower, lo + (k.range * (hi - lo)) / b AS upper
  FROM s, LATERAL range(1, b + 1) AS k
)
SELECT g.column_name, CAST(g.bin AS INT) AS bin, g.lower, g.upper,
  CAST(count(v.x) AS BIGINT) AS count
FROM grid g LEFT JOIN v ON v.column_name = g.column_name
  AND v.x >= g.lower AND (v.x < g.upper OR (g.bin = g.b AND v.x <= g.hi))
GROUP BY g.column_name, g.bin, g.lower, g.upper
"""

BOX_STATS_SQL = f"""
WITH t AS ({TRIP_FEATURES_SQL}),
v AS (
  SELECT column_name, x FROM (UNPIVOT (
    SELECT CAST(passenger_count AS DOUBLE) AS passenger_count, haversine_distance, manhattan_distance, bearing,
           CASE WHEN isnan(trip_duration) THEN NULL ELSE trip_duration END AS trip_duration FROM t)
    ON COLUMNS(*) INTO NAME column_name VALUE x) WHERE x IS NOT NULL
), q AS (
  SELECT column_name, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
         quantile_cont(x, 0.75) AS q3
  FROM v GROUP BY column_name
)
SELECT q.column_name, CAST(q.n AS BIGINT) AS n, q.q1, q.median, q.q3,
  min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  CAST(count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS outliers
FROM q JOIN v USING (column_name) GROUP BY q.column_name, q.n, q.q1, q.median, q.q3
"""

CORRELATION_MATRIX_SQL = f"""
WITH t AS ({TRIP_FEATURES_SQL}),
w AS (SELECT row_number() OVER () AS rid, {", ".join(
    f"CAST(CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE {c} END AS DOUBLE) AS {c}"
    for c in PROCESSED_NUMERIC_COLUMNS)} FROM t),
v AS (UNPIVOT w ON {_NUMERIC_LIST} INTO NAME column_name VALUE x),
p AS (
  SELECT a.column_name AS column_a, b.column_name AS column_b, count(*) AS n,
    regr_sxy(b.x, a.x) AS sxy, regr_sxx(b.x, a.x) AS sxx, regr_syy(b.x, a.x) AS syy
  FROM v a JOIN v b USING (rid) GROUP BY 1, 2
), cols AS (SELECT * FROM (VALUES {", ".join(f"('{c}')" for c in PROCESSED_NUMERIC_COLUMNS)}) AS c(name))
SELECT a.name AS column_a, b.name AS column_b, CAST(coalesce(p.n, 0) AS BIGINT) AS n_pairs,
  CASE WHEN p.n >= 2 AND p.sxx > 0 AND p.syy > 0 THEN p.sxy / sqrt(p.sxx * p.syy) END AS pearson
FROM cols a CROSS JOIN cols b LEFT JOIN p ON p.column_a = a.name AND p.column_b = b.name
"""

DISTANCE_DENSITY_SQL = f"""
WITH v AS (SELECT haversine_distance AS x FROM ({TRIP_FEATURES_SQL}) WHERE haversine_distance IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM v),
p AS (SELECT *, sd * pow(n, -0.2) AS h FROM s WHERE n >= 2 AND sd > 0),
g AS (SELECT CAST(i.range AS INT) AS point,
             CASE WHEN i.range = 199 THEN hi ELSE lo + i.range * ((hi - lo) / 199) END AS gx, p.*
      FROM p, range(0, 200) AS i)
SELECT point, gx AS x, sum(exp(-pow((gx - v.x) / h, 2) / 2)) / (n * h * sqrt(2 * pi())) AS density,
  sum(exp(-pow((gx - v.x) / h, 2) / 2)) / (n * h * sqrt(2 * pi())) * n * (hi - lo) / 50 AS expected_count
FROM g, v GROUP BY point, gx, n, h, hi, lo
"""

PREVIEW_ROWS_SQL = """
SELECT * FROM trip_records ORDER BY id LIMIT 5
"""

# The whole table is the sample when it holds at most 100,000 rows.
DISTANCE_DURATION_POINTS_SQL = f"""
SELECT id, log10(haversine_distance) AS log_distance, log10(trip_duration) AS log_duration
FROM ({TRIP_FEATURES_SQL})
WHERE haversine_distance > 0 AND trip_duration > 0 AND NOT isnan(trip_duration)
"""

ZONE_SPEED_PROFILE_SQL = f"""
WITH speeds AS (
  SELECT pickup_zone, pickup_part_of_day, haversine_distance / (trip_duration / 3600) AS speed
  FROM ({TRIP_FEATURES_SQL})
  WHERE pickup_zone IS NOT NULL AND pickup_part_of_day IS NOT NULL AND isfinite(trip_duration) AND trip_duration > 0
)
SELECT pickup_zone, pickup_part_of_day, count(*) AS trips, median(speed) AS median_speed_kmh
FROM speeds WHERE isfinite(speed) GROUP BY ALL
"""

WEATHER_SLOWDOWN_SQL = f"""
WITH speeds AS (
  SELECT pickup_datetime, pickup_part_of_day, haversine_distance / (trip_duration / 3600) AS speed
  FROM ({TRIP_FEATURES_SQL})
  WHERE pickup_zone IS NOT NULL AND pickup_part_of_day IS NOT NULL AND isfinite(trip_duration) AND trip_duration > 0
), observed AS (
  SELECT pickup_datetime AS observed_at, trim(lower(weather_type), E' \\t\\n\\r') AS kind FROM weather_obs WHERE pickup_datetime IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY pickup_datetime ORDER BY source_order) = 1
), placed AS (
  SELECT pickup_part_of_day, speed, CASE WHEN pickup_datetime <= observed_at + INTERVAL 1 HOUR THEN kind END AS weather_type
  FROM speeds ASOF LEFT JOIN observed ON pickup_datetime >= observed_at WHERE isfinite(speed)
), usual AS (SELECT pickup_part_of_day, median(speed) AS usual FROM placed GROUP BY ALL)
SELECT pickup_part_of_day, weather_type, count(*) AS trips, median(speed) AS median_speed_kmh,
  CASE WHEN usual <> 0 THEN median(speed) / usual END AS speed_ratio
FROM placed JOIN usual USING (pickup_part_of_day) GROUP BY pickup_part_of_day, weather_type, usual
"""
