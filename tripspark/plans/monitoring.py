"""Monitoring reports over the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..catalog import read_table
from ..operators import monitoring
from ..session import fresh_workspace
from ..sources import prediction_log as plog

# Columns of a cleared log as reported.
CLEARED_LOG_COLUMNS = ["log_id", "logged_at", "batch_label", "model_used", "predicted_seconds", "actual_seconds"]


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "prediction_log")


def batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.batch_summary(_log(spark, tables_dir))


def recent_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.recent_predictions(_log(spark, tables_dir), 20)


def drift_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.drift_check(_log(spark, tables_dir))


def drift_verdict_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.drift_check(_log(spark, tables_dir), by=["model_used"])


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.regression_metrics(_log(spark, tables_dir), "predicted_seconds", "actual_seconds",
                                         by=["model_used"])


def surge_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.surge_backtest(_log(spark, tables_dir))


def clear_prediction_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the log to a working log, clear it, and read it back (no rows, same schema)."""
    path = fresh_workspace(spark, "prediction_log")
    plog.seed_log(spark, _log(spark, tables_dir), path)
    cleared = plog.clear_log(spark, path)
    return cleared.select(*CLEARED_LOG_COLUMNS)


# --- Reference statements (DuckDB) -------------------------------------------------

BATCH_SUMMARY_SQL = """
SELECT batch_label, count(*) AS count, avg(predicted_seconds) AS avg_predicted, avg(actual_seconds) AS avg_actual,
  avg(abs(predicted_seconds - actual_seconds)) AS mae
FROM prediction_log GROUP BY batch_label
"""

RECENT_PREDICTIONS_SQL = """
SELECT log_id, logged_at, batch_label, model_used, predicted_seconds, actual_seconds,
  abs(predicted_seconds - actual_seconds) AS absolute_error, vendor_id, passenger_count, pickup_datetime,
  pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude, store_and_fwd_flag
FROM prediction_log ORDER BY log_id DESC LIMIT 20
"""

_DRIFT_SQL = """
  SELECT {keys}
    count(*) FILTER (WHERE batch_label = 'baseline') AS baseline_count,
    count(*) FILTER (WHERE batch_label = 'surge') AS candidate_count,
    avg(abs(predicted_seconds - actual_seconds)) FILTER (WHERE batch_label = 'baseline') AS baseline_mae,
    avg(abs(predicted_seconds - actual_seconds)) FILTER (WHERE batch_label = 'surge') AS candidate_mae
  FROM prediction_log {where} {group}"""

_VERDICT_SQL = """
  CASE WHEN baseline_mae IS NOT NULL AND candidate_mae IS NOT NULL AND baseline_mae <> 0
       THEN candidate_mae / baseline_mae END AS mae_ratio,
  coalesce(baseline_mae IS NOT NULL AND candidate_mae IS NOT NULL AND baseline_mae <> 0 AND candidate_mae <> 0
           AND candidate_mae > 1.5 * baseline_mae, false) AS drift_detected"""

DRIFT_CHECK_SQL = f"""
SELECT 'baseline' AS baseline_label, 'surge' AS candidate_label, CAST(baseline_count AS BIGINT) AS baseline_count,
  CAST(candidate_count AS BIGINT) AS candidate_count, baseline_mae, candidate_mae, {_VERDICT_SQL}
FROM ({_DRIFT_SQL.format(keys='', where='', group='')})
"""

DRIFT_VERDICT_BY_MODEL_SQL = f"""
SELECT model_used, CAST(baseline_count AS BIGINT) AS baseline_count,
  CAST(candidate_count AS BIGINT) AS candidate_count, baseline_mae, candidate_mae, {_VERDICT_SQL}
FROM ({_DRIFT_SQL.format(keys='model_used,', where="WHERE batch_label IN ('baseline', 'surge')",
                         group='GROUP BY model_used')})
"""

REGRESSION_METRICS_SQL = """
SELECT model_used, count(*) AS n, avg(abs(predicted_seconds - actual_seconds)) AS mae,
  sqrt(avg(pow(predicted_seconds - actual_seconds, 2))) AS rmse,
  CASE WHEN var_pop(actual_seconds) > 0
       THEN 1 - sum(pow(predicted_seconds - actual_seconds, 2)) / (var_pop(actual_seconds) * count(*))
       WHEN sum(pow(predicted_seconds - actual_seconds, 2)) = 0 THEN 1.0 ELSE 0.0 END AS r2
FROM prediction_log WHERE actual_seconds IS NOT NULL GROUP BY model_used
"""

CLEAR_PREDICTION_LOG_SQL = """
SELECT log_id, logged_at, batch_label, model_used, predicted_seconds, actual_seconds FROM prediction_log WHERE false
"""
