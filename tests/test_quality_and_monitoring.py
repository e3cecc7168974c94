from pyspark.sql import functions as F

from tripspark.operators import monitoring, quality

NAN = float("nan")


def test_missing_value_report_only_columns_with_gaps(spark):
    df = spark.createDataFrame([(1.0, 1), (None, 2), (3.0, 3), (NAN, 4)], "a double, b int")
    rows = quality.missing_value_report(df).collect()
    assert [(r.column_name, r.missing_count, r.missing_percentage) for r in rows] == [("a", 2, 50.0)]


def test_duplicates_count_nulls_and_nan_as_equal(spark):
    df = spark.createDataFrame([(1.0, None), (1.0, None), (NAN, "x"), (NAN, "x"), (NAN, "x"), (2.0, "x")], "a double, b string")
    assert quality.duplicate_row_count(df).first()[0] == 3


def test_negative_durations_and_missing_dropoff(spark):
    df = spark.createDataFrame([(300.0,), (-5.0,), (NAN,), (None,), (0.0,)], "trip_duration double")
    assert quality.negative_duration_count(df).first()[0] == 1
    assert quality.invalid_time_sequence_count(df).first()[0] == 0


def test_coordinates_and_flags(spark):
    df = spark.createDataFrame(
        [(40.75, -73.98, 40.75, -73.98, "Y"), (10.0, 0.0, NAN, None, "X"), (40.5, -74.25, 41.0, -73.7, None)],
        "pickup_latitude double, pickup_longitude double, dropoff_latitude double, dropoff_longitude double, "
        "store_and_fwd_flag string")
    r = quality.invalid_coordinate_counts(df).first()
    assert tuple(r) == (1, 1, 0, 0)
    assert sorted(quality.unexpected_flag_values(df).collect(), key=str) == sorted([(None,), ("X",)], key=str)


def test_quality_report_sorts_flags_with_null_last(spark):
    df = spark.createDataFrame(
        [("a", 1.0, "n"), ("a", 1.0, "n"), ("b", -1.0, None), ("c", 2.0, " y "), ("d", 2.0, "Y")],
        "id string, trip_duration double, store_and_fwd_flag string")
    df = df.withColumns({c: F.lit(40.7) for c in ("pickup_latitude", "dropoff_latitude")}) \
           .withColumns({c: F.lit(-74.0) for c in ("pickup_longitude", "dropoff_longitude")})
    r = quality.quality_report(df).first()
    assert r.duplicate_rows == 1 and r.negative_duration_trips == 1 and r.invalid_time_sequence == 0
    assert r.unexpected_store_and_fwd_flag_values == [" y ", "n", None]


def _log(spark):
    rows = [(1, "baseline", "m", 100.0, 110.0), (2, "baseline", "m", 200.0, 180.0), (3, "surge", "m", 100.0, 400.0),
            (4, "live", "m", 50.0, None)]
    return spark.createDataFrame(rows, "log_id long, batch_label string, model_used string, "
                                       "predicted_seconds double, actual_seconds double")


def test_batch_summary_and_drift(spark):
    s = {r.batch_label: r for r in monitoring.batch_summary(_log(spark)).collect()}
    assert s["baseline"].mae == 15.0 and s["surge"].mae == 300.0 and s["live"].mae is None
    assert s["live"]["count"] == 1 and s["live"].avg_actual is None
    d = monitoring.drift_check(_log(spark)).first()
    assert d.drift_detected and d.mae_ratio == 20.0


def test_drift_never_flags_without_a_nonzero_baseline(spark):
    df = spark.createDataFrame([(1, "baseline", "m", 100.0, 100.0), (2, "surge", "m", 100.0, 500.0)],
                               "log_id long, batch_label string, model_used string, predicted_seconds double, "
                               "actual_seconds double")
    d = monitoring.drift_check(df).first()
    assert d.drift_detected is False and d.mae_ratio is None


def test_regression_metrics_perfect_and_constant_target(spark):
    perfect = spark.createDataFrame([("m", 1.0, 1.0), ("m", 2.0, 2.0)], "model_used string, p double, y double")
    r = monitoring.regression_metrics(perfect, "p", "y", by=["model_used"]).first()
    assert (r.mae, r.rmse, r.r2) == (0.0, 0.0, 1.0)
    const = spark.createDataFrame([("m", 1.0, 5.0), ("m", 2.0, 5.0)], "model_used string, p double, y double")
    assert monitoring.regression_metrics(const, "p", "y", by=["model_used"]).first().r2 == 0.0


def test_surge_backtest_flags_a_rush_hour_surge(spark):
    rows = [(i, "live", "m", 600.0 + i % 50, None, f"2016-01-0{1 + i % 7} {h:02d}:15:00") for i, h in
            zip(range(4000), [8, 12, 18, 3] * 1000)]
    df = spark.createDataFrame(rows, "log_id long, batch_label string, model_used string, predicted_seconds double, "
                                     "actual_seconds double, pickup_datetime string")
    a, b = monitoring.surge_backtest(df).first(), monitoring.surge_backtest(df).first()
    assert a == b and a.drift_detected
    assert abs(a.baseline_mae - 0.1 * 625 * (2 / 3.14159265) ** 0.5) / a.baseline_mae < 0.03
