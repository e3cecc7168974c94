"""Laws of queries whose exact output is open: error bounds, invariants and round trips."""

import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.compare import duckdb_over


def _rows(df):
    """Rows as sortable tuples, with NaN made comparable to itself."""
    def norm(v):
        return "NaN" if isinstance(v, float) and math.isnan(v) else v
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)
from tripspark.plans import jobs, modeling, profiling, zones


def test_approx_median_lies_between_neighbouring_quantiles(spark, sf_mid):
    got = {(r.dimension, r.value): r for r in profiling.approx_median_duration_by_time(spark, sf_mid).collect()}
    exact = {(r.dimension, r.value): r for r in profiling.median_duration_by_time(spark, sf_mid).collect()}
    assert got.keys() == exact.keys()
    con = duckdb_over(sf_mid)
    bounds = {(d, v): (lo, hi) for d, v, lo, hi in con.sql(f"""
        SELECT dimension, value, quantile_cont(trip_duration, 0.49), quantile_cont(trip_duration, 0.51)
        FROM ({profiling._TIME_ROWS_SQL}) WHERE trip_duration IS NOT NULL AND NOT isnan(trip_duration)
        GROUP BY ALL""").fetchall()}
    for key, r in got.items():
        lo, hi = bounds[key]
        assert r.trips == exact[key].trips and lo - 1e-9 <= r.approx_median <= hi + 1e-9


def test_bootstrap_interval_bounds(spark, sf_mid):
    rows = profiling.median_duration_ci(spark, sf_mid).collect()
    exact = {(r.dimension, r.value): r.median_duration for r in profiling.median_duration_by_time(spark, sf_mid).collect()}
    con = duckdb_over(sf_mid)
    sorted_values = {(d, v): xs for d, v, xs in con.sql(f"""
        SELECT dimension, value, list(trip_duration ORDER BY trip_duration)
        FROM ({profiling._TIME_ROWS_SQL}) WHERE trip_duration IS NOT NULL AND NOT isnan(trip_duration)
        GROUP BY ALL""").fetchall()}
    for r in rows:
        xs = sorted_values[(r.dimension, r.value)]
        n = len(xs)

        def x(rank):
            return xs[min(max(rank, 1), n) - 1]
        assert r.median_duration == exact[(r.dimension, r.value)]
        assert x(math.floor(n / 2 - 1.15 * math.sqrt(n))) <= r.ci_low <= x(math.ceil(n / 2 - 0.8 * math.sqrt(n)))
        assert x(math.floor(n / 2 + 0.8 * math.sqrt(n))) <= r.ci_high <= x(math.ceil(n / 2 + 1.15 * math.sqrt(n)))
        assert r.ci_low <= r.median_duration <= r.ci_high


def test_approx_high_traffic_zones_within_quantile_band(spark, sf_mid):
    counts = {r.zone: r.visits for r in zones.zone_visit_counts(spark, sf_mid).collect()}
    got = {r.zone: r.visits for r in zones.approx_high_traffic_zones(spark, sf_mid).collect()}
    values = sorted(counts.values())

    def q(p):
        pos = (len(values) - 1) * p
        k = math.floor(pos)
        return values[k] + (pos - k) * (values[min(k + 1, len(values) - 1)] - values[k])
    assert all(counts[z] == v for z, v in got.items())
    assert {z for z, v in counts.items() if v >= q(0.91)} <= set(got)
    assert all(v >= q(0.89) for v in got.values())


def test_cleaning_job_keeps_rows_and_fills_features(spark, sf_small):
    cleaned = jobs.feature_cleaning_job(spark, sf_small)
    raw = {s: spark.read.parquet(f"{sf_small}/{t}.parquet").count() for s, t in jobs.SPLITS}
    assert {r.split: r["count"] for r in cleaned.groupBy("split").count().collect()} == raw
    assert not any(c.startswith("dropoff_") for c in cleaned.columns)
    features = [c for c in cleaned.columns if c not in ("split", "id", "pickup_datetime", "trip_duration")]
    nulls = cleaned.select([F.count_if(F.col(c).isNull()).alias(c) for c in features]).first().asDict()
    assert all(v == 0 for v in nulls.values()), nulls
    assert dict(cleaned.dtypes)["store_and_fwd_flag"] == "tinyint"
    assert dict(cleaned.dtypes)["passenger_count"] == "double"


def test_csv_export_round_trips_the_cleaned_rows(spark, sf_small, scratch):
    back = jobs.export_trips_csv(spark, sf_small, scratch)
    cleaned = jobs.clean_splits(spark, sf_small, f"{scratch}/again").select(*back.columns)
    first = _rows(back)
    assert first == _rows(cleaned)
    assert _rows(jobs.export_trips_csv(spark, sf_small, scratch)) == first  # a rerun replaces, never adds


def test_landing_rerun_gives_the_same_rows(spark, sf_small):
    first = _rows(jobs.land_raw_trips(spark, sf_small))
    assert _rows(jobs.land_raw_trips(spark, sf_small)) == first
    source = spark.read.parquet(f"{sf_small}/trip_records.parquet")
    assert len([r for r in first if r[0] == "train"]) == source.count()


def test_holdout_split_of_the_training_rows(spark, sf_mid):
    split = modeling.train_holdout_split(spark, sf_mid)
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert 0.18 <= counts["holdout"] / sum(counts.values()) <= 0.22
    assert split.groupBy("id").agg(F.countDistinct("split").alias("k")).where("k > 1").count() == 0
