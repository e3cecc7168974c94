import os
import shutil

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from tripspark.models import preprocess as prep
from tripspark.operators.monitoring import batch_summary, drift_check
from tripspark.operators.storage import materialize
from tripspark.plans import modeling
from tripspark.streaming import monitoring as smon


def _frame(spark, n=400, outliers=False):
    rng = np.random.default_rng(7)
    x = rng.uniform(0.5, 10, n)
    cat = rng.choice(["a", "b", "c"], n)
    y = 60 + 120 * x + np.where(cat == "b", 50.0, 0.0) + rng.normal(0, 20, n)
    if outliers:
        y[::25] += 50_000
    rows = [(f"id{i}", float(x[i]), str(cat[i]), float(y[i])) for i in range(n)]
    return spark.createDataFrame(rows, "id string, x double, cat string, trip_duration double")


def test_models_share_one_cleaned_table(spark, sf_small, scratch, monkeypatch):
    trips = spark.read.parquet(f"{sf_small}/trip_records.parquet").limit(150)
    cleaned, fit = [], modeling.fit_cleaned_train
    monkeypatch.setattr(modeling, "fit_cleaned_train", lambda *args: cleaned.append(fit(*args)) or cleaned[-1])
    first, second, other = (modeling.prepared_train(spark, scratch, True, trips, f"{scratch} {content}") for content in ("a", "a", "b"))
    assert len(cleaned) == 2 and other.run_dir != first.run_dir == second.run_dir
    assert second.cleaning.medians == first.cleaning.medians
    assert sorted(second.cleaned.collect(), key=str) == sorted(first.cleaned.collect(), key=str)


def test_scoring_fails_without_a_model(spark, sf_small, scratch):
    trips = spark.read.parquet(f"{sf_small}/test_trips.parquet")
    with pytest.raises(FileNotFoundError):
        modeling.score_trips(trips, f"{scratch}/empty", "linear_regression", (), f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out")


def test_empty_training_set_is_rejected(spark):
    df = spark.createDataFrame([("a", None)], "id string, trip_duration double")
    with pytest.raises(ValueError):
        prep.require_rows(prep.features_and_target(df))


def _split_files(df, folder, parts):
    chunks = [df.where(F.col(df.columns[0]) % parts == i) for i in range(parts)]
    for i, chunk in enumerate(chunks):
        chunk.coalesce(1).write.parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(parts)]


def _feed(parts, stream_dir, names):
    os.makedirs(stream_dir, exist_ok=True)
    for p in parts:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(p, f), os.path.join(stream_dir, f"{os.path.basename(p)}-{f}"))
                names.append(f)


def test_stream_summary_and_drift_survive_restart(spark, sf_small, scratch):
    log = spark.read.parquet(f"{sf_small}/prediction_log.parquet")
    parts = _split_files(log, f"{scratch}/parts", 4)
    fed: list[str] = []
    for round_parts in (parts[:2], parts[2:]):
        _feed(round_parts, f"{scratch}/in", fed)
        stream = smon.read_log_stream(spark, f"{scratch}/in", max_files_per_trigger=1)
        smon.start_batch_summary(stream, f"{scratch}/summary", f"{scratch}/ck1").awaitTermination()
        stream = smon.read_log_stream(spark, f"{scratch}/in", max_files_per_trigger=1)
        smon.start_drift_alert(stream, f"{scratch}/alerts", f"{scratch}/ck2").awaitTermination()
    got = sorted(spark.read.parquet(f"{scratch}/summary").collect())
    want = sorted(batch_summary(log).collect())
    assert [r.batch_label for r in got] == [r.batch_label for r in want]
    for g, w in zip(got, want):
        assert g["count"] == w["count"]
        assert (g.mae is None and w.mae is None) or g.mae == pytest.approx(w.mae, rel=1e-9, abs=1e-9)
    verdict = smon.latest_verdict(spark, f"{scratch}/alerts").first()
    expected = drift_check(log).first()
    assert verdict.baseline_count == expected.baseline_count and verdict.drift_detected == expected.drift_detected
    assert spark.read.parquet(f"{scratch}/alerts").select("batch_id").distinct().count() >= 2


def test_wide_tables_are_written_in_methods_that_the_jvm_compiles(spark, tmp_path, monkeypatch):
    key, seen = "spark.sql.codegen.hugeMethodLimit", []
    before, written = spark.conf.get(key), DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: (seen.append(int(spark.conf.get(key))), written(self, path)))
    assert materialize(spark.range(3), str(tmp_path / "rows")).count() == 3
    assert seen == [8000] and spark.conf.get(key) == before
