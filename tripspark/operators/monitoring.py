"""Monitoring of logged predictions: per-batch summaries, error metrics and drift."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.temporal import leading_hour

DRIFT_THRESHOLD = 1.5
BASELINE_LABEL = "baseline"
CANDIDATE_LABEL = "surge"

# Simulated surge: predictions in these pickup hours take this multiple of their time.
SURGE_HOURS = [7, 8, 9, 17, 18, 19]
SURGE_MULTIPLIER = 1.8
NOISE_RATIO = 0.1
MIN_SIMULATED_SECONDS = 60.0


def absolute_error(pred: str = "predicted_seconds", actual: str = "actual_seconds") -> Column:
    """``|predicted - actual|``; NULL without an actual."""
    return F.abs(F.col(pred) - F.col(actual))


def batch_summary(log: DataFrame) -> DataFrame:
    """Per exact batch label: all rows, mean prediction, mean actual and MAE over rows with an actual."""
    return log.groupBy("batch_label").agg(
        F.count(F.lit(1)).alias("count"), F.avg("predicted_seconds").alias("avg_predicted"),
        F.avg("actual_seconds").alias("avg_actual"), F.avg(absolute_error()).alias("mae"))


def recent_predictions(log: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` rows with the largest log id, newest first, with their absolute error."""
    cols = [c for c in log.columns]
    out = log.orderBy(F.col("log_id").desc()).limit(limit).withColumn("absolute_error", absolute_error())
    order = cols[:cols.index("actual_seconds") + 1] + ["absolute_error"] + cols[cols.index("actual_seconds") + 1:]
    return out.select(*order)


def drift_columns(baseline: Column, candidate: Column, threshold: float) -> dict[str, Column]:
    ratio = F.when(baseline.isNotNull() & candidate.isNotNull() & (baseline != 0), candidate / baseline)
    detected = F.coalesce(baseline.isNotNull() & candidate.isNotNull() & (baseline != 0) & (candidate != 0)
                          & (candidate > F.lit(threshold) * baseline), F.lit(False))
    return {"mae_ratio": ratio, "drift_detected": detected}


def _drift_aggs(baseline_label: str, candidate_label: str) -> list[Column]:
    label = F.col("batch_label")
    err = absolute_error()
    return [
        F.count_if(label == baseline_label).cast("bigint").alias("baseline_count"),
        F.count_if(label == candidate_label).cast("bigint").alias("candidate_count"),
        F.avg(F.when(label == baseline_label, err)).alias("baseline_mae"),
        F.avg(F.when(label == candidate_label, err)).alias("candidate_mae"),
    ]


def drift_check(log: DataFrame, baseline_label: str = BASELINE_LABEL, candidate_label: str = CANDIDATE_LABEL,
                threshold: float = DRIFT_THRESHOLD, by: list[str] | None = None) -> DataFrame:
    """MAE of a candidate batch against a baseline batch, pooled over models and runs.

    Drift is flagged when both MAEs exist and are non-zero and the candidate's is
    strictly above ``threshold`` times the baseline's; the flag is never NULL.
    ``by`` computes one verdict per value of extra columns (such as ``model_used``).
    """
    if by:
        relevant = log.where(F.col("batch_label").isin(baseline_label, candidate_label))
        agg = relevant.groupBy(*by).agg(*_drift_aggs(baseline_label, candidate_label))
    else:
        agg = log.agg(*_drift_aggs(baseline_label, candidate_label))
    agg = agg.withColumns(drift_columns(F.col("baseline_mae"), F.col("candidate_mae"), threshold))
    head = [] if by else [F.lit(baseline_label).alias("baseline_label"), F.lit(candidate_label).alias("candidate_label")]
    return agg.select(*(by or []), *head, "baseline_count", "candidate_count", "baseline_mae", "candidate_mae",
                      "mae_ratio", "drift_detected")


def regression_metrics(df: DataFrame, pred: str, actual: str, by: list[str] | None = None) -> DataFrame:
    """n, MAE, RMSE and R^2 per group over rows with an actual.

    R^2 is ``1 - SSE/SST``; with a constant actual it is 1 for a perfect fit, else 0.
    """
    rows = df.where(F.col(actual).isNotNull() & F.col(pred).isNotNull())
    e = F.col(pred) - F.col(actual)
    aggs = [F.count(F.lit(1)).cast("bigint").alias("n"), F.avg(F.abs(e)).alias("mae"),
            F.sqrt(F.avg(e * e)).alias("rmse"), F.sum(e * e).alias("_sse"),
            (F.var_pop(actual) * F.count(F.lit(1))).alias("_sst")]
    agg = rows.groupBy(*by).agg(*aggs) if by else rows.agg(*aggs)
    r2 = (F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst"))
          .when(F.col("_sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
    out = agg.withColumn("r2", r2).select(*(by or []), "n", "mae", "rmse", "r2")
    return out if by else out.where(F.col("n") > 0)


def _uniform(seed: int, *parts: Column) -> Column:
    """A uniform number in (0, 1) from a seeded hash of ``parts``."""
    h = F.xxhash64(F.lit(seed), *parts)
    return (F.pmod(h, F.lit(2 ** 53)).cast("double") + 0.5) / float(2 ** 53)


def normal_noise(seed: int, key: Column, copy: int) -> Column:
    """Standard normal noise per (key, copy) by Box-Muller over two hashed uniforms."""
    u1 = _uniform(seed, key, F.lit(copy), F.lit(1))
    u2 = _uniform(seed, key, F.lit(copy), F.lit(2))
    return F.sqrt(-2 * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def surge_backtest(log: DataFrame, seed: int = 42, threshold: float = DRIFT_THRESHOLD) -> DataFrame:
    """Check the drift rule on real predictions with simulated normal and surge actuals.

    Each row gets a baseline actual ``max(60, p + e)`` and a surge actual
    ``max(60, m p + e)`` (``m`` = 1.8 in rush hours, else 1) with independent
    noise ``e ~ N(0, (0.1 |p|)^2)`` seeded by the log id and copy.
    """
    p = F.col("predicted_seconds")
    key = F.col("log_id")
    sd = F.lit(NOISE_RATIO) * F.abs(p)
    m = F.when(leading_hour(F.col("pickup_datetime")).isin(*SURGE_HOURS), F.lit(SURGE_MULTIPLIER)).otherwise(1.0)
    base = F.greatest(F.lit(MIN_SIMULATED_SECONDS), p + sd * normal_noise(seed, key, 0))
    surge = F.greatest(F.lit(MIN_SIMULATED_SECONDS), m * p + sd * normal_noise(seed, key, 1))
    agg = log.where(p.isNotNull()).agg(F.avg(F.abs(p - base)).alias("baseline_mae"),
                                       F.avg(F.abs(p - surge)).alias("surge_mae"))
    agg = agg.withColumns(drift_columns(F.col("baseline_mae"), F.col("surge_mae"), threshold))
    return agg.select("baseline_mae", "surge_mae", "mae_ratio", "drift_detected")
