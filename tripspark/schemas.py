"""Schemas and column lists of the trip tables, the side tables and the log."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_TRIP_COLUMNS = [
    "id", "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count",
    "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude",
    "store_and_fwd_flag", "trip_duration",
]

COORDINATE_COLUMNS = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]

RAW_TRIP_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("vendor_id", T.IntegerType()),
    T.StructField("pickup_datetime", T.TimestampNTZType()),
    T.StructField("dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("pickup_longitude", T.DoubleType()),
    T.StructField("pickup_latitude", T.DoubleType()),
    T.StructField("dropoff_longitude", T.DoubleType()),
    T.StructField("dropoff_latitude", T.DoubleType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("trip_duration", T.DoubleType()),
])

PROCESSED_FEATURE_COLUMNS = [
    "haversine_distance", "pickup_hour", "pickup_day_of_week", "pickup_month", "pickup_day", "pickup_quarter",
]

# The 28 columns of the cleaned stage, in order.
CLEANED_COLUMNS = [
    "id", "vendor_id", "pickup_datetime", "passenger_count", "pickup_longitude", "pickup_latitude",
    "store_and_fwd_flag", "trip_duration", "haversine_distance", "pickup_hour", "pickup_day_of_week",
    "pickup_month", "pickup_day", "pickup_quarter", "pickup_season", "pickup_day_of_year",
    "pickup_week_of_year", "pickup_is_holiday", "pickup_part_of_day", "manhattan_distance", "bearing",
    "pickup_zone", "route_zone", "same_zone", "pickup_high_traffic", "high_traffic_route",
    "distance_hour_interaction", "day_of_week_holiday_interaction",
]

# Side-table join keys and the only payload columns a side table may contribute.
SIDE_TABLE_KEYS = ["pickup_datetime", "pickup_zone", "dropoff_zone", "route_zone"]
SIDE_TABLE_PAYLOADS = ["temperature", "precipitation", "wind_speed", "weather_type", "average_speed",
                       "traffic_congestion"]

TARGET = "trip_duration"

# Columns that identify a row or its time and are never model features.
NON_FEATURE_COLUMNS = ["id", "pickup_datetime", TARGET]

REQUEST_FIELDS = [
    "vendor_id", "passenger_count", "pickup_datetime", "pickup_longitude", "pickup_latitude",
    "dropoff_longitude", "dropoff_latitude", "store_and_fwd_flag",
]

MODEL_NAMES = ["gradient_boosting", "linear_regression"]
DEFAULT_MODEL = "gradient_boosting"

PREDICTION_LOG_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("batch_label", T.StringType()),
    T.StructField("model_used", T.StringType()),
    T.StructField("predicted_seconds", T.DoubleType()),
    T.StructField("actual_seconds", T.DoubleType()),
    T.StructField("vendor_id", T.IntegerType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("pickup_datetime", T.StringType()),
    T.StructField("pickup_latitude", T.DoubleType()),
    T.StructField("pickup_longitude", T.DoubleType()),
    T.StructField("dropoff_latitude", T.DoubleType()),
    T.StructField("dropoff_longitude", T.DoubleType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
])

LIVE_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("vendor_id", T.IntegerType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("pickup_datetime", T.StringType()),
    T.StructField("pickup_longitude", T.DoubleType()),
    T.StructField("pickup_latitude", T.DoubleType()),
    T.StructField("dropoff_longitude", T.DoubleType()),
    T.StructField("dropoff_latitude", T.DoubleType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("algorithm", T.StringType()),
])

COMPLETED_TRIP_SCHEMA = T.StructType([
    T.StructField("completion_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("reported_at", T.TimestampType()),
    T.StructField("pickup_datetime", T.TimestampNTZType()),
    T.StructField("dropoff_datetime", T.TimestampNTZType()),
    T.StructField("trip_duration", T.DoubleType()),
])
