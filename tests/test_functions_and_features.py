import datetime as dt
import math

import numpy as np
import pyarrow as pa
import pytest

from tripspark.functions import geo, temporal
from tripspark.operators import features as feat
from tripspark.operators import quantiles

NAN = float("nan")


def test_haversine_known_distance_and_missing_inputs(spark):
    df = spark.createDataFrame(
        [(40.7580, -73.9855, 40.7829, -73.9654), (40.7, -74.0, 40.7, -74.0), (NAN, -74.0, 40.7, -74.0),
         (None, -74.0, 40.7, -74.0)], "a double, b double, c double, d double")
    out = [r[0] for r in df.select(geo.haversine_km("a", "b", "c", "d")).collect()]
    assert out[0] == pytest.approx(3.24516, abs=1e-5)
    assert out[1] == 0.0
    assert out[2] is None and out[3] is None


def test_bearing_manhattan_and_zones_of_sample_trip(spark):
    df = spark.createDataFrame([(40.7580, -73.9855, 40.7829, -73.9654)], "pla double, plo double, dla double, dlo double")
    r = df.select(geo.bearing_degrees("pla", "plo", "dla", "dlo").alias("b"),
                  geo.manhattan_degrees("pla", "plo", "dla", "dlo").alias("m"),
                  geo.grid_zone("pla", "plo").alias("pz"), geo.grid_zone("dla", "dlo").alias("dz")).first()
    assert r["b"] == pytest.approx(31.432561, abs=1e-6)
    assert r["m"] == pytest.approx(0.045, abs=1e-9)
    assert f"{r['pz']}_to_{r['dz']}" == "40.76_-73.99_to_40.78_-73.97"


def test_zone_text_is_unpadded(spark):
    df = spark.createDataFrame([(40.7, -74.0), (0.0, 0.0)], "a double, b double")
    assert [r[0] for r in df.select(geo.grid_zone("a", "b")).collect()] == ["40.7_-74.0", "0.0_0.0"]


def test_calendar_parts_of_a_monday(spark):
    df = spark.createDataFrame([(dt.datetime(2016, 3, 14, 9, 30),)], "pickup_datetime timestamp_ntz")
    r = feat.time_features(feat.add_calendar_parts(df), ("pickup",)).first()
    assert (r.pickup_hour, r.pickup_day_of_week, r.pickup_month) == (9, 0, 3)
    assert (r.pickup_season, r.pickup_day_of_year, r.pickup_week_of_year) == ("spring", 74, 11)
    assert (r.pickup_is_holiday, r.pickup_part_of_day) == (0, "morning")


@pytest.mark.parametrize("day,flag", [
    ("2016-01-01", 1), ("2016-01-02", 0), ("2016-12-26", 1), ("2016-12-25", 0), ("2021-12-31", 1),
    ("2016-01-18", 1), ("1985-01-21", 0), ("2016-05-30", 1), ("2016-11-24", 1), ("2020-06-19", 0),
    ("2021-06-18", 1), ("2016-07-04", 1), ("2016-09-05", 1), ("2016-10-10", 1), ("2016-02-15", 1),
])
def test_observed_federal_holidays(spark, day, flag):
    df = spark.createDataFrame([(dt.date.fromisoformat(day),)], "d date")
    assert df.select(temporal.is_federal_holiday("d")).first()[0] == flag


def test_missing_time_is_not_a_holiday(spark):
    df = spark.createDataFrame([(None,)], "d timestamp_ntz")
    assert df.select(temporal.is_federal_holiday("d")).first()[0] == 0


def test_request_time_parsing_keeps_wall_clock(spark):
    texts = ["2026-12-14T09:30:00-05:00", "2026-12-14 09:30", "2026-12-14T09:30:00Z", "2026-12-14 09:30:00.1234567",
             "2026-13-01 00:00:00", "2026-12-14 25:00:00", "", None, "14/12/2026 09:30", "2026-12-14  09:30"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(temporal.parse_wall_clock("t")).collect()]
    assert got[:4] == [dt.datetime(2026, 12, 14, 9, 30)] * 3 + [dt.datetime(2026, 12, 14, 9, 30, 0, 123456)]
    assert got[4:] == [None] * 6


def test_flag_normalisation_and_encoding(spark):
    df = spark.createDataFrame([(" y ",), ("n",), ("\tN",), ("X",), ("yes",), ("",), (None,)], "store_and_fwd_flag string")
    text = [r[0] for r in feat.normalize_flag(df).collect()]
    assert text == ["Y", "N", "N", "X", "YES", "", None]
    assert [r[0] for r in feat.encode_flag(feat.normalize_flag(df)).collect()] == [1, 0, 0, 0, 0, 0, 0]


def test_interactions(spark):
    df = spark.createDataFrame([(2.0, 5, 3, 1), (2.0, None, 0, 1)],
                               "haversine_distance double, pickup_hour int, pickup_day_of_week int, pickup_is_holiday int")
    rows = feat.interaction_features(df).collect()
    assert (rows[0].distance_hour_interaction, rows[0].day_of_week_holiday_interaction) == (10.0, 3)
    assert (rows[1].distance_hour_interaction, rows[1].day_of_week_holiday_interaction) == (None, 0)


def test_clipping_keeps_missing_missing(spark):
    df = spark.createDataFrame([(10.0, 0), (40.7, 9), (NAN, None), (None, 3)], "pickup_latitude double, passenger_count int")
    rows = feat.clip_features(df).collect()
    assert [r.pickup_latitude for r in rows] == [40.5, 40.7, None, None]
    assert [r.passenger_count for r in rows] == [1, 6, None, 3]


def test_location_features_null_when_a_zone_is_missing(spark):
    df = spark.createDataFrame([(40.75, -73.99, 40.75, -73.99), (NAN, -73.99, 40.75, -73.99)],
                               "pickup_latitude double, pickup_longitude double, dropoff_latitude double, dropoff_longitude double")
    rows = feat.location_features(df).collect()
    assert rows[0].same_zone == 1 and rows[0].route_zone == "40.75_-73.99_to_40.75_-73.99"
    assert rows[1].pickup_zone is None and rows[1].route_zone is None and rows[1].same_zone is None
    assert math.isclose(rows[0].manhattan_distance, 0.0)


def test_quantiles_send_only_counts_that_are_not_zero():
    batch = pa.RecordBatch.from_arrays([pa.array([1.0, 1.0, None, 2.0]), pa.array([5.0] * 4)], ["v0", "v1"])
    start = [np.zeros(1, np.uint64)] * 2
    found = pa.Table.from_batches(quantiles._count_digits(start, quantiles.KEY_BITS, quantiles.KEY_BITS - quantiles.DIGIT_BITS)([batch]))
    assert sorted(found["count"].to_pylist()) == [1, 2, 4]
