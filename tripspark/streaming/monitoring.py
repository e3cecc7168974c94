"""Monitoring summaries and drift verdicts kept up to date over a log stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.monitoring import (BASELINE_LABEL, CANDIDATE_LABEL, DRIFT_THRESHOLD, absolute_error,
                                    drift_columns)
from ..schemas import PREDICTION_LOG_SCHEMA


def read_log_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(PREDICTION_LOG_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _start(agg: DataFrame, write_batch, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (agg.writeStream.outputMode("complete").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_batch_summary(log: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per-label count, mean prediction, mean actual and MAE over everything seen so far.

    The aggregation state (one row per label) lives in the checkpoint; each
    micro-batch replaces ``out_dir`` with the complete current summary.
    """
    agg = log.groupBy("batch_label").agg(
        F.count(F.lit(1)).alias("count"), F.avg("predicted_seconds").alias("avg_predicted"),
        F.avg("actual_seconds").alias("avg_actual"), F.avg(absolute_error()).alias("mae"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_dir)

    return _start(agg, write_batch, checkpoint, available_now)


def start_drift_alert(log: DataFrame, alerts_dir: str, checkpoint: str, baseline: str = BASELINE_LABEL,
                      candidate: str = CANDIDATE_LABEL, threshold: float = DRIFT_THRESHOLD,
                      available_now: bool = True) -> StreamingQuery:
    """Re-evaluate the drift verdict after every micro-batch and record it.

    Each verdict over all rows seen so far is written to
    ``alerts_dir/batch_id=<n>`` (replaced on a replay of that batch).
    """
    label, err = F.col("batch_label"), absolute_error()
    agg = log.agg(F.count_if(label == baseline).cast("bigint").alias("baseline_count"),
                  F.count_if(label == candidate).cast("bigint").alias("candidate_count"),
                  F.avg(F.when(label == baseline, err)).alias("baseline_mae"),
                  F.avg(F.when(label == candidate, err)).alias("candidate_mae"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        verdict = (batch.withColumns(drift_columns(F.col("baseline_mae"), F.col("candidate_mae"), threshold))
                   .withColumn("evaluated_at", F.current_timestamp()))
        verdict.write.mode("overwrite").parquet(f"{alerts_dir}/batch_id={batch_id}")

    return _start(agg, write_batch, checkpoint, available_now)


def latest_verdict(spark: SparkSession, alerts_dir: str) -> DataFrame:
    alerts = spark.read.parquet(alerts_dir)
    return alerts.orderBy(F.col("batch_id").desc()).limit(1)
