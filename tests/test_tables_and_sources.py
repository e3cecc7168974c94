import datetime as dt
import io
import zipfile

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from tripspark.models.preprocess import holdout_split
from tripspark.operators import enrich, sampling
from tripspark.operators.quantiles import column_medians
from tripspark.sources.landing import land_table
from tripspark.sources.zone_store import load_zone_set, save_zone_set

NAN = float("nan")


def _trips(spark, n=3000):
    rows = [(f"id{i}", i % 7 * 1.5, "Y" if i % 5 else None) for i in range(n)]
    rows += rows[:40]  # repeated deliveries
    return spark.createDataFrame(rows, "id string, x double, f string")


def test_sample_exact_size_subset_and_partition_independence(spark):
    df = _trips(spark)
    a = sampling.sample_exact(df, 500, 42).collect()
    b = sampling.sample_exact(df.repartition(7).orderBy(F.rand(3)), 500, 42).collect()
    assert len(a) == 500 and sorted(a) == sorted(b)
    counts = {r: c for r, c in df.groupBy(*df.columns).count().rdd.map(lambda r: (tuple(r[:3]), r[3])).collect()}
    for row in set(a):
        assert a.count(row) <= counts[tuple(row)]
    assert sorted(sampling.sample_exact(df, 10_000, 42).collect()) == sorted(df.collect())


def test_preview_orders_by_code_point(spark):
    df = spark.createDataFrame([("id9",), ("id10",), ("id1",)], "id string")
    assert [r.id for r in sampling.preview_rows(df, 2).collect()] == ["id1", "id10"]


def test_holdout_split_is_stable_and_near_share(spark):
    df = spark.createDataFrame([(f"id{i % 10000}",) for i in range(12000)], "id string")
    a = holdout_split(df).distinct().collect()
    b = holdout_split(df.repartition(5)).distinct().collect()
    assert sorted(a) == sorted(b)
    assert len({r.id for r in a}) == len(a)  # one side per id
    share = sum(r.split == "holdout" for r in a) / len(a)
    assert 0.18 <= share <= 0.22


def test_exact_median_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (None,), (NAN,)], "v double")
    assert column_medians(df, ["v"]) == {"v": 3.0}


def test_side_table_first_rows_and_null_safe_join(spark):
    side = spark.createDataFrame(
        [(3, dt.datetime(2016, 1, 1, 1), 5.0, "rain", 999.0), (1, dt.datetime(2016, 1, 1, 1), 7.0, "clear", 999.0),
         (2, None, 1.0, None, 1.0), (4, dt.datetime(2016, 1, 1, 2), None, " Rain", 1.0)],
        "source_order long, pickup_datetime timestamp_ntz, temperature double, weather_type string, trip_duration double")
    trips = spark.createDataFrame(
        [("a", dt.datetime(2016, 1, 1, 1), 60.0), ("a", dt.datetime(2016, 1, 1, 1), 60.0), ("b", None, 70.0),
         ("c", dt.datetime(2016, 1, 1, 3), 80.0)], "id string, pickup_datetime timestamp_ntz, trip_duration double")
    out = enrich.enrich_external(trips, side, broadcast_max_rows=2)
    assert out.columns == ["id", "pickup_datetime", "trip_duration", "temperature", "weather_type"]
    got = sorted((r.id, r.trip_duration, r.temperature, r.weather_type) for r in out.collect())
    assert got == [("a", 60.0, 7.0, "clear"), ("a", 60.0, 7.0, "clear"), ("b", 70.0, 1.0, None),
                   ("c", 80.0, None, None)]
    assert enrich.enrich_external(trips, side.limit(0)).columns == trips.columns
    assert enrich.enrich_external(trips, None) is trips


def test_payload_clash_gets_suffixes(spark):
    trips = spark.createDataFrame([("z1", 1.0)], "pickup_zone string, average_speed double")
    side = spark.createDataFrame([(1, "z1", 9.0)], "source_order long, pickup_zone string, average_speed double")
    assert enrich.enrich_external(trips, side).columns == ["pickup_zone", "average_speed_x", "average_speed_y"]


def test_zone_set_roundtrip_and_absent_set(spark, scratch):
    zones = spark.createDataFrame([("40.75_-73.98",), ("40.7_-74.0",), (None,)], "zone string")
    save_zone_set(zones, f"{scratch}/zones")
    assert sorted(r.zone for r in load_zone_set(spark, f"{scratch}/zones").collect()) == ["40.75_-73.98", "40.7_-74.0"]
    with pytest.warns(UserWarning):
        assert load_zone_set(spark, f"{scratch}/absent").count() == 0


def test_landing_is_idempotent_and_needs_a_source(spark, scratch):
    src = spark.createDataFrame([(1, NAN, " y "), (1, NAN, " y ")], "k int, x double, s string")
    src.write.parquet(f"{scratch}/src")
    landed = land_table(spark, f"{scratch}/src", f"{scratch}/dst").collect()
    assert len(landed) == 2 and landed[0].s == " y "
    assert land_table(spark, f"{scratch}/missing", f"{scratch}/dst").count() == 2  # source not read
    with pytest.raises(FileNotFoundError):
        land_table(spark, f"{scratch}/missing", f"{scratch}/none")


def _zip(members: dict) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in members.items():
            z.writestr(name, text)
    return buf.getvalue()


def test_exact_quantiles_by_selection_match_numpy(spark):
    import numpy as np

    from tripspark.operators import quantiles

    df = spark.range(5003).selectExpr(
        "rand(3) * 1000 AS a", "CASE WHEN id % 7 = 0 THEN NULL WHEN id % 11 = 0 THEN double('NaN') ELSE randn(5) END AS c",
        "CASE WHEN id % 3 > 0 THEN -0.0D WHEN id % 2 = 0 THEN 0.0D ELSE -id * 1e300D END AS ties", "cast(NULL AS double) AS none", "id AS whole")
    shares = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = quantiles.exact_quantiles(df, df.columns, shares)
    pdf = df.toPandas()
    for c in ("a", "c", "ties", "whole"):
        want = np.quantile(pdf[c].dropna().to_numpy(), shares)
        assert np.allclose(got[c], want, rtol=1e-15, atol=1e-12)
    assert got["none"] == [None] * 5


def test_running_sums_cross_partitions(spark):
    from tripspark.operators.ranks import running_sums

    df = spark.range(0, 3000, 1, 7).selectExpr("if(id < 2900, 'big', 'small') AS g", "(id * 7919) % 3001 AS x", "id % 5 AS n")
    found = running_sums(df, ["g"], "x", ["n"]).collect()
    for group in ("big", "small"):
        total = 0
        for row in sorted((r for r in found if r["g"] == group), key=lambda r: r["x"]):
            assert row["before_n"] == total
            total += row["n"]


def test_resampled_medians_follow_the_bootstrap(spark):
    import numpy as np

    from tripspark.operators.profile import _resampled_ranks

    for n in (1, 2, 9, 40):
        rng = np.random.default_rng(n)
        drawn = _resampled_ranks(n, 40_000, rng)
        assert drawn.min() >= 0 and drawn.max() < n and (drawn[0] <= drawn[1]).all()
        plain = np.median(rng.integers(0, n, (40_000, n)), axis=1)
        shares = [0.05, 0.25, 0.5, 0.75, 0.95]
        assert abs(drawn.mean(axis=0).mean() - plain.mean()) < 0.1
        assert np.abs(np.quantile(drawn.mean(axis=0), shares) - np.quantile(plain, shares)).max() <= 0.5


def test_plain_csv_lands_once_and_a_broken_run_leaves_nothing(spark, tmp_path):
    # Made-up rows for the test; the last note does not fit the first schema.
    source, landed = tmp_path / "trips.csv", f"{tmp_path}/landed"
    source.write_text("id,note\na,\"x, y\"\na,\"x, y\"\nb,not a number\n")
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        land_table(spark, str(source), landed, "csv", "id string, note int", header=True, mode="FAILFAST")
    assert not (tmp_path / "landed").exists()
    rows = land_table(spark, str(source), landed, "csv", "id string, note string", header=True)
    assert sorted(map(tuple, rows.collect())) == [("a", "x, y"), ("a", "x, y"), ("b", "not a number")]
    source.write_text("id,note\nc,later\n")
    assert land_table(spark, str(source), landed, "csv").count() == 3
