"""End-to-end stage jobs: landing, EDA, feature cleaning, CSV export and archive scans.

Every job writes its stages below an output folder (by default a fresh folder
below the session's shared checkpoint folder) and returns the written rows as
read back, so downstream steps start from storage rather than a long lineage.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import read_table, table_path
from ..operators import features as feat
from ..operators import profile, quality
from ..operators.cleaning import clean_train, cleaning_counts, derive_features
from ..operators.enrich import enrich_external
from ..operators.storage import broadcast_if_small, materialize
from ..operators.zones import fit_high_traffic_zones
from ..schemas import CLEANED_COLUMNS, NON_FEATURE_COLUMNS, RAW_TRIP_COLUMNS, RAW_TRIP_SCHEMA, SIDE_TABLE_PAYLOADS
from ..session import fresh_workspace, workspace
from ..sources.csv_export import read_csv, write_csv
from ..sources.landing import land_table
from ..sources.zone_store import load_zone_set, save_zone_set
from .features import trip_features_sql
from .modeling import side_tables
from .profiling import PROCESSED_NUMERIC_COLUMNS, VALUE_COUNT_COLUMNS

SPLITS = (("train", "trip_records"), ("test", "test_trips"))
PROCESSED_COLUMNS = ["split"] + RAW_TRIP_COLUMNS + [
    "haversine_distance", "pickup_hour", "pickup_day_of_week", "pickup_month", "pickup_day", "pickup_quarter"]


def _key(tables_dir: str) -> str:
    return hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]


def _write_reports(reports: dict[str, DataFrame], folder: str) -> None:
    for name, df in reports.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}")


def _with_split(df: DataFrame, split: str, columns: list[str]) -> DataFrame:
    present = set(df.columns)
    types = {f.name: f.dataType for f in RAW_TRIP_SCHEMA.fields}
    cols = [F.lit(split).alias("split")]
    for c in columns[1:]:
        cols.append(F.col(c) if c in present else F.lit(None).cast(types.get(c, "double")).alias(c))
    return df.select(*cols)


def land_raw_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the raw train and test trips once as raw-stage Parquet and read them back."""
    root = workspace(spark, "landing", _key(tables_dir))
    parts = []
    for split, name in SPLITS:
        landed = land_table(spark, table_path(tables_dir, name), f"{root}/{split}")
        parts.append(_with_split(landed, split, ["split"] + RAW_TRIP_COLUMNS))
    return parts[0].unionByName(parts[1])


def eda_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quality and profile reports, then the processed stage of both splits."""
    out = out_dir or fresh_workspace(spark, "eda")
    raw = {split: read_table(spark, tables_dir, name) for split, name in SPLITS}
    reports = {"quality_report_train": quality.quality_report(raw["train"])}
    for split, df in raw.items():
        reports[f"missing_values_{split}"] = quality.missing_value_report(df)
        reports[f"column_overview_{split}"] = profile.column_overview(df)
    processed = {split: materialize(feat.engineer_features(df), f"{out}/processed/{split}") for split, df in raw.items()}
    train = processed["train"]
    reports.update({
        "describe_columns": profile.describe_columns(train, PROCESSED_NUMERIC_COLUMNS),
        "value_counts": profile.value_counts(feat.time_features(train, ("pickup",)), VALUE_COUNT_COLUMNS),
        "pickups_by_time": profile.pickups_by_time(train),
        "median_duration_by_time": profile.median_duration_by_time(train),
        "histograms": profile.histograms(train),
        "box_stats": profile.box_stats(feat.location_features(train)),
    })
    _write_reports(reports, f"{out}/reports")
    parts = [_with_split(processed[split], split, PROCESSED_COLUMNS) for split, _ in SPLITS]
    return parts[0].unionByName(parts[1])


def clean_splits(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Fit zones and medians on train, clean both splits and write the cleaned stages."""
    raw = {split: read_table(spark, tables_dir, name) for split, name in SPLITS}
    save_zone_set(fit_high_traffic_zones(raw["train"]), f"{out}/zones")
    zones = broadcast_if_small(load_zone_set(spark, f"{out}/zones"))
    sides = side_tables(spark, tables_dir)
    processed = {split: feat.engineer_features(df) for split, df in raw.items()}
    cleaning, train = clean_train(processed["train"], zones, sides, out)
    train.write.mode("overwrite").parquet(f"{out}/cleaned/train")
    cleaning.transform(processed["test"], sides).write.mode("overwrite").parquet(f"{out}/cleaned/test")
    cleaned = [spark.read.parquet(f"{out}/cleaned/{split}") for split, _ in SPLITS]
    payloads = [c for c in SIDE_TABLE_PAYLOADS if c in cleaned[0].columns]
    cols = CLEANED_COLUMNS + payloads
    parts = [c.select(F.lit(split).alias("split"), *[F.col(x) if x in c.columns else F.lit(None).cast("double")
                                                     .alias(x) for x in cols])
             for c, (split, _) in zip(cleaned, SPLITS)]
    return parts[0].unionByName(parts[1])


def feature_cleaning_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cleaned model table of both splits, with diagnostics of cleaned train."""
    out = out_dir or fresh_workspace(spark, "cleaning")
    cleaned = clean_splits(spark, tables_dir, out)
    train = cleaned.where("split = 'train'").drop("split")
    _write_reports(profile.feature_diagnostics(train), f"{out}/diagnostics")
    return cleaned


def cleaning_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values that cleaning fills in or clips, per split and model feature.

    High-traffic flags are never missing, whatever zones are busy, so no zone set is learned here.
    """
    parts = []
    for split, name in SPLITS:
        df = derive_features(feat.engineer_features(read_table(spark, tables_dir, name)))
        for side in side_tables(spark, tables_dir):
            df = enrich_external(df, side)
        columns = [c for c in CLEANED_COLUMNS + SIDE_TABLE_PAYLOADS if c in df.columns and c not in NON_FEATURE_COLUMNS]
        parts.append(cleaning_counts(df, columns).select(F.lit(split).alias("split"), "*"))
    return parts[0].union(parts[1])


def feature_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles of the cleaned training table; one summary row per written output."""
    out = fresh_workspace(spark, "diagnostics")
    cleaned = clean_splits(spark, tables_dir, out).where("split = 'train'").drop("split")
    outputs = profile.feature_diagnostics(cleaned)
    _write_reports(outputs, f"{out}/diagnostics")
    rows = [(name, spark.read.parquet(f"{out}/diagnostics/{name}").count(), ",".join(df.columns),
             f"{out}/diagnostics/{name}") for name, df in outputs.items()]
    return spark.createDataFrame(rows, "output string, rows bigint, columns string, path string")


def export_trips_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned splits as gzip CSV and read them back."""
    out = out_dir or fresh_workspace(spark, "export")
    cleaned = clean_splits(spark, tables_dir, f"{out}/stages")
    parts = []
    for split, _ in SPLITS:
        rows = cleaned.where(F.col("split") == split).drop("split")
        write_csv(rows, f"{out}/csv/{split}")
        back = read_csv(spark, f"{out}/csv/{split}", rows.schema)
        parts.append(back.select(F.lit(split).alias("split"), "*"))
    both = parts[0].unionByName(parts[1])
    return both.select("split", "id", "trip_duration", "pickup_zone", "route_zone", "haversine_distance")


# --- Reference statements (DuckDB) -------------------------------------------------

_RAW_TEST_AS_TRAIN = """id, vendor_id, pickup_datetime, CAST(NULL AS TIMESTAMP) AS dropoff_datetime, passenger_count,
  pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, store_and_fwd_flag,
  CAST(NULL AS DOUBLE) AS trip_duration"""

LAND_RAW_TRIPS_SQL = f"""
SELECT 'train' AS split, * FROM trip_records
UNION ALL
SELECT 'test' AS split, {_RAW_TEST_AS_TRAIN} FROM test_trips
"""

_PROCESSED_PARTS = """haversine_distance, pickup_hour, pickup_day_of_week, pickup_month, pickup_day, pickup_quarter"""

EDA_JOB_SQL = f"""
SELECT 'train' AS split, {", ".join(RAW_TRIP_COLUMNS)}, {_PROCESSED_PARTS}
FROM ({trip_features_sql("trip_records")})
UNION ALL
SELECT 'test' AS split, {_RAW_TEST_AS_TRAIN}, {_PROCESSED_PARTS}
FROM ({trip_features_sql("test_trips")})
"""

# Cleaned columns that always have a value, and those that hold text.
_NEVER_MISSING = ("store_and_fwd_flag", "pickup_high_traffic", "high_traffic_route")
_TEXT_COLUMNS = ("pickup_season", "pickup_part_of_day", "pickup_zone", "route_zone", "weather_type")


def _impact_sql(split: str) -> str:
    def value(name: str) -> str:
        if name in _NEVER_MISSING:
            return "0"
        if name == "distance_hour_interaction":
            return "haversine_distance * pickup_hour"
        if name == "day_of_week_holiday_interaction":
            return "pickup_day_of_week * pickup_is_holiday"
        return name

    def counts(name: str) -> str:
        x = value(name) if name in _TEXT_COLUMNS else f"CASE WHEN NOT isnan(CAST({value(name)} AS DOUBLE)) THEN {value(name)} END"
        low, high = feat.CLIP_BOUNDS.get(name, (None, None))
        outside = " OR ".join(f"{x} {sign} {bound}" for sign, bound in (("<", low), (">", high)) if bound is not None) or "false"
        return (f"SELECT '{split}' AS split, '{name}' AS column_name, count(*) AS row_count, count(*) FILTER ({x} IS NULL) AS missing, "
                f"count(*) FILTER ({outside}) AS clipped FROM {split}_rows")

    return " UNION ALL ".join(counts(c) for c in CLEANED_COLUMNS + SIDE_TABLE_PAYLOADS if c not in NON_FEATURE_COLUMNS)


def _enriched_sql(table: str) -> str:
    return f"""SELECT t.*, w.temperature, w.precipitation, w.wind_speed, w.weather_type, z.average_speed, z.traffic_congestion
  FROM ({trip_features_sql(table)}) t
  LEFT JOIN (SELECT * FROM weather_obs QUALIFY row_number() OVER (PARTITION BY pickup_datetime ORDER BY source_order) = 1) w
    ON t.pickup_datetime IS NOT DISTINCT FROM w.pickup_datetime
  LEFT JOIN (SELECT * FROM zone_traffic QUALIFY row_number() OVER (PARTITION BY pickup_zone ORDER BY source_order) = 1) z
    ON t.pickup_zone IS NOT DISTINCT FROM z.pickup_zone"""


CLEANING_IMPACT_SQL = f"""
WITH train_rows AS MATERIALIZED ({_enriched_sql("trip_records")}), test_rows AS MATERIALIZED ({_enriched_sql("test_trips")})
{" UNION ALL ".join(_impact_sql(split) for split, _ in SPLITS)}
"""
