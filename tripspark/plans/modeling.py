"""Cleaning, training, scoring and logging jobs.

Models live in a registry folder below the session's shared checkpoint folder,
one registry per input folder; jobs that score with a model train it there
first when it is absent or was trained on different data.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import read_optional, read_table, table_path
from ..models import preprocess as prep
from ..models.boosting import BoostingParams, fit_boosting
from ..models.linear import FEATURES, feature_vectors, fit_linear
from ..models.registry import TrainedModel, load_model, save_model
from ..models.runs import append_run, latest_runs, run_rows
from ..models.scoring import log_rows, score_request_table
from ..operators import features as feat
from ..operators.cleaning import CleaningModel, clean_train, derive_features, fit_fill_medians, numeric_columns, prepare_for_fill
from ..operators.drift import feature_distances
from ..operators.fingerprint import fingerprint
from ..operators.monitoring import regression_metrics
from ..operators.quantiles import column_medians, median_expr
from ..operators.requests import requests_as_trips, split_requests
from ..operators.storage import broadcast_if_small, materialize
from ..operators.zones import fit_high_traffic_zones
from ..schemas import CLEANED_COLUMNS, DEFAULT_MODEL, MODEL_NAMES, NON_FEATURE_COLUMNS, REQUEST_FIELDS, TARGET
from ..session import fresh_workspace, workspace
from ..sources import prediction_log as plog
from ..sources.fs import path_exists, read_text, write_text
from ..sources.zone_store import load_zone_set, save_zone_set
from .deliveries import merge_trip_deliveries

SIDE_TABLES = ("weather_obs", "zone_traffic")
HOLDOUT_SHARE = 0.2
SEED = 42
REPLAY_LABEL = "replay"
TOP_FEATURES = 10


@dataclass
class CleanedTrain:
    cleaning: CleaningModel
    cleaned: DataFrame
    run_dir: str


def registry_for(spark: SparkSession, tables_dir: str) -> str:
    key = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return workspace(spark, "models", key)


def side_tables(spark: SparkSession, tables_dir: str, with_sides: bool = True) -> list[DataFrame]:
    if not with_sides:
        return []
    return [t for t in (read_optional(spark, table_path(tables_dir, n)) for n in SIDE_TABLES) if t is not None]


def fit_cleaned_train(spark: SparkSession, tables_dir: str, with_sides: bool = True, trips: DataFrame | None = None) -> CleanedTrain:
    """Fit zones and medians on the training trips (by default the stored ones) and write the cleaned training table."""
    run_dir = fresh_workspace(spark, "runs")
    trips = read_table(spark, tables_dir, "trip_records") if trips is None else trips
    save_zone_set(fit_high_traffic_zones(trips), f"{run_dir}/zones")
    zones = broadcast_if_small(load_zone_set(spark, f"{run_dir}/zones"))
    sides = side_tables(spark, tables_dir, with_sides)
    processed = feat.engineer_features(trips)
    cleaning, cleaned = clean_train(processed, zones, sides, run_dir)
    cleaned = materialize(cleaned, f"{run_dir}/cleaned_train")
    return CleanedTrain(cleaning, cleaned, run_dir)


def prepared_train(spark: SparkSession, tables_dir: str, with_sides: bool, trips: DataFrame, raw_fingerprint: str) -> CleanedTrain:
    """The cleaned training table of these trips; models that are trained on equal tables share one."""
    sides = side_tables(spark, tables_dir, with_sides)
    key = "\n".join([raw_fingerprint, *[fingerprint(side).first()["fingerprint"] for side in sides]])
    note = workspace(spark, "prepared", f"{hashlib.sha1(key.encode()).hexdigest()}.json")
    if path_exists(spark, note):
        saved = json.loads(read_text(spark, note))
        if path_exists(spark, f"{saved['run_dir']}/cleaned_train/_SUCCESS"):
            zones = broadcast_if_small(load_zone_set(spark, f"{saved['run_dir']}/zones"))
            return CleanedTrain(CleaningModel(zones, saved["medians"]), spark.read.parquet(f"{saved['run_dir']}/cleaned_train"), saved["run_dir"])
    ct = fit_cleaned_train(spark, tables_dir, with_sides, trips)
    write_text(spark, note, json.dumps({"run_dir": ct.run_dir, "medians": ct.cleaning.medians}))
    return ct


def _split(cleaned: DataFrame) -> DataFrame:
    data = prep.require_rows(prep.features_and_target(cleaned))
    return prep.holdout_split(data, HOLDOUT_SHARE, SEED)


def train(spark: SparkSession, tables_dir: str, algorithm: str, registry: str | None = None,
          params: BoostingParams | None = None, with_sides: bool = True,
          trips: DataFrame | None = None) -> tuple[TrainedModel, list[dict], dict]:
    """Train, evaluate on the holdout, save and record one model; return it, its steps and final metrics."""
    registry = registry or registry_for(spark, tables_dir)
    trips = read_table(spark, tables_dir, "trip_records") if trips is None else trips
    raw_fp = fingerprint(trips).first()["fingerprint"]
    ct = prepared_train(spark, tables_dir, with_sides, trips, raw_fp)
    split = materialize(_split(ct.cleaned), fresh_workspace(spark, "splits"))
    train_side, holdout = split.where("split = 'train'"), split.where("split = 'holdout'")
    numeric, categorical = prep.feature_columns(ct.cleaned)
    boosting = algorithm == "gradient_boosting"
    pre = prep.fit_preprocessor(train_side, numeric, categorical, scale=boosting, one_hot=False)
    prepared = materialize(pre.transform(split).select(*pre.numeric, *pre.categorical, TARGET, "split"), fresh_workspace(spark, "prepared_rows"))
    fitted, judged = prepared.where("split = 'train'"), prepared.where("split = 'holdout'")
    steps: list[dict] = []
    if boosting:
        p = params or BoostingParams()
        trees, steps = fit_boosting(fitted, judged, pre.numeric, pre.categorical, TARGET, p)
        model = TrainedModel(algorithm, ct.cleaning, pre, boosted=trees)
        run_params = {"n_estimators": p.n_estimators, "learning_rate": p.learning_rate, "max_depth": p.max_depth,
                      "loss": "huber", "test_size": HOLDOUT_SHARE, "random_state": SEED}
    else:
        model = TrainedModel(algorithm, ct.cleaning, pre, linear=fit_linear(fitted, pre, TARGET))
        run_params = {"test_size": HOLDOUT_SHARE, "random_state": SEED}
    final_row = regression_metrics(model.predict_cleaned(holdout), "prediction", TARGET).first()
    final = {"mae": final_row["mae"], "rmse": final_row["rmse"], "r2": final_row["r2"]}
    counts = split.groupBy("split").count().collect()
    rows = {r["split"]: r["count"] for r in counts}
    cleaned_fp = fingerprint(ct.cleaned.drop("split") if "split" in ct.cleaned.columns else ct.cleaned).first()
    model.info = {"algorithm": algorithm, "params": run_params, "steps": steps, "final": final,
                  "train_rows": rows.get("train", 0), "holdout_rows": rows.get("holdout", 0),
                  "data_fingerprint": cleaned_fp["fingerprint"], "raw_fingerprint": raw_fp,
                  "with_side_tables": with_sides,
                  "importances": model.boosted.importances()[:TOP_FEATURES] if boosting else []}
    save_model(model, registry)
    append_run(run_rows(spark, algorithm, run_params, steps, final, cleaned_fp["fingerprint"]),
               f"{registry}/run_metrics")
    return model, steps, final


def ensure_model(spark: SparkSession, tables_dir: str, name: str = DEFAULT_MODEL,
                 registry: str | None = None) -> TrainedModel:
    """The saved model of this input folder, trained first when absent or trained on other data."""
    registry = registry or registry_for(spark, tables_dir)
    try:
        model = load_model(spark, registry, name)
        current = fingerprint(read_table(spark, tables_dir, "trip_records")).first()["fingerprint"]
        if model.info.get("raw_fingerprint") == current:
            return model
    except FileNotFoundError:
        pass
    train(spark, tables_dir, name, registry)
    return load_model(spark, registry, name)


# --- Training-data reports --------------------------------------------------------

def _cleaned_no_sides(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fit_cleaned_train(spark, tables_dir, with_sides=False).cleaned


def _train_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = _split(_cleaned_no_sides(spark, tables_dir))
    return split.where("split = 'train'")


def features_and_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned training rows with a usable target (id and target)."""
    cleaned = _cleaned_no_sides(spark, tables_dir)
    return prep.require_rows(prep.features_and_target(cleaned)).select("id", TARGET)


def train_holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _split(_cleaned_no_sides(spark, tables_dir)).select("id", "split")


def _unfilled_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned training columns without side tables, just before their gaps are filled."""
    trips = read_table(spark, tables_dir, "trip_records")
    run_dir = fresh_workspace(spark, "runs")
    save_zone_set(fit_high_traffic_zones(trips), f"{run_dir}/zones")
    zones = broadcast_if_small(load_zone_set(spark, f"{run_dir}/zones"))
    return prepare_for_fill(derive_features(feat.engineer_features(trips), zones))


def numeric_fill_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact training medians of the numeric cleaned columns (before filling)."""
    return spark.createDataFrame(list(fit_fill_medians(_unfilled_train(spark, tables_dir)).items()), "column_name string, median double")


def approx_numeric_fill_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepared = _unfilled_train(spark, tables_dir)
    cols = numeric_columns(prepared)
    values = [F.col(c).cast("double") for c in cols]
    row = prepared.agg(*[F.count(F.when(~F.isnan(v), v)).alias(f"n{i}") for i, v in enumerate(values)],
                       *[median_expr(v, exact=False).alias(f"m{i}") for i, v in enumerate(values)])
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("count"), F.col(f"m{i}").alias("approx_median"))
        for i, c in enumerate(cols)])))


def categorical_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    side = _train_side(spark, tables_dir)
    _, categorical = prep.feature_columns(side)
    return prep.categorical_modes(side, categorical)


def scaling_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    side = _train_side(spark, tables_dir)
    numeric, categorical = prep.feature_columns(side)
    medians = column_medians(side, numeric)
    kept = [c for c in numeric if medians[c] is not None]
    pre = prep.Preprocessor(kept, [], {c: medians[c] for c in kept}, {})
    return prep.scaling_parameters(pre.impute(side), kept)


def one_hot_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    side = _train_side(spark, tables_dir)
    _, categorical = prep.feature_columns(side)
    modes = {r["column_name"]: r["mode"] for r in prep.categorical_modes(side, categorical).collect()}
    imputed = side.withColumns({c: F.coalesce(F.col(c), F.lit(modes.get(c)).cast("string")) for c in categorical})
    return prep.one_hot_vocabulary(imputed, categorical)


def preprocessed_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature vectors of the cleaned training rows: imputed numeric block, then one-hot blocks."""
    split = _split(_cleaned_no_sides(spark, tables_dir))
    train_side = split.where("split = 'train'")
    numeric, categorical = prep.feature_columns(split)
    pre = prep.fit_preprocessor(train_side, numeric, categorical, scale=False)
    return feature_vectors(pre.transform(split), pre).select("id", "split", F.col(FEATURES).alias("features"), TARGET)


# --- Training jobs ----------------------------------------------------------------

def train_linear_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, _, final = train(spark, tables_dir, "linear_regression")
    info = model.info
    return spark.createDataFrame(
        [("linear_regression", info["train_rows"], info["holdout_rows"], final["mae"], final["rmse"], final["r2"])],
        "model string, train_rows bigint, holdout_rows bigint, mae double, rmse double, r2 double")


def train_boosting_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, steps, _ = train(spark, tables_dir, "gradient_boosting")
    return spark.createDataFrame([(s["step"], s["mae"], s["rmse"], s["r2"]) for s in steps],
                                 "step int, mae double, rmse double, r2 double")


def retrain_and_promote(spark: SparkSession, tables_dir: str, registry: str | None = None,
                        params: BoostingParams | None = None) -> DataFrame:
    """Retrain both models on the merged trips and let each take over its name if it is more accurate.

    Both versions predict the holdout trips of the merged table. A trip's side follows from its
    id, so neither version has been trained on one of them.
    """
    registry = registry or registry_for(spark, tables_dir)
    merged = materialize(merge_trip_deliveries(spark, tables_dir), fresh_workspace(spark, "retraining", "trips"))
    holdout = prep.holdout_split(prep.features_and_target(merged), HOLDOUT_SHARE, SEED).where("split = 'holdout'").drop("split")
    sides = side_tables(spark, tables_dir)
    rows = []
    for name in MODEL_NAMES:
        current = ensure_model(spark, tables_dir, name, registry)
        retrained, _, _ = train(spark, tables_dir, name, fresh_workspace(spark, "retraining", "models"), params, trips=merged)
        errors = [regression_metrics(model.predict(holdout, sides), "prediction", TARGET).first()["mae"] for model in (current, retrained)]
        if promoted := errors[1] < errors[0]:
            save_model(retrained, registry)
        rows.append((name, retrained.info["train_rows"], retrained.info["holdout_rows"], *errors, promoted))
    return spark.createDataFrame(rows, "model string, train_rows bigint, holdout_rows bigint, current_mae double, "
                                       "retrained_mae double, promoted boolean")


def holdout_error_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and mean absolute error of both saved models per pickup zone, on the rows none was trained on."""
    models = {name: ensure_model(spark, tables_dir, name) for name in MODEL_NAMES}
    trips = read_table(spark, tables_dir, "trip_records")
    cleaned = prepared_train(spark, tables_dir, True, trips, fingerprint(trips).first()["fingerprint"]).cleaned
    holdout = _split(cleaned).where("split = 'holdout'")
    parts = [models[name].predict_cleaned(holdout).select(
        F.lit(name).alias("model_used"), "pickup_zone", F.abs(F.col("prediction") - F.col(TARGET)).alias("error")) for name in MODEL_NAMES]
    return parts[0].union(parts[1]).groupBy("model_used", "pickup_zone").agg(F.count(F.lit(1)).alias("trips"), F.avg("error").alias("mae"))


def live_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance between the training trips and the live requests for each model feature."""
    ct = fit_cleaned_train(spark, tables_dir, with_sides=False)
    valid, _ = split_requests(read_table(spark, tables_dir, "live_requests"))
    live = materialize(ct.cleaning.transform(requests_as_trips(valid.dropDuplicates(["request_id"]))), f"{ct.run_dir}/cleaned_requests")
    features = [c for c in CLEANED_COLUMNS if c not in NON_FEATURE_COLUMNS]
    return feature_distances(ct.cleaned, live, features).select(
        "feature", F.col("left_rows").alias("train_rows"), F.col("right_rows").alias("live_rows"), "distance")


def feature_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = ensure_model(spark, tables_dir, "gradient_boosting")
    top = model.boosted.importances()[:TOP_FEATURES]
    return spark.createDataFrame([(i + 1, name, float(v)) for i, (name, v) in enumerate(top)],
                                 "rank int, feature string, importance double")


def training_run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    registry = registry_for(spark, tables_dir)
    for name in ("gradient_boosting", "linear_regression"):
        ensure_model(spark, tables_dir, name, registry)
    return latest_runs(spark, f"{registry}/run_metrics")


# --- Scoring jobs -----------------------------------------------------------------

def score_trips(trips: DataFrame, registry: str, model_name: str, sides: list[DataFrame] | tuple, folder: str) -> DataFrame:
    """Score every trip with a saved model and write the scored rows; a missing model is an error."""
    model = load_model(trips.sparkSession, registry, model_name)
    scored = model.predict(trips, sides, "predicted_trip_duration_seconds")
    return materialize(scored.select("id", F.lit(model_name).alias("model_used"), "predicted_trip_duration_seconds"), folder)


def score_test_trips(spark: SparkSession, tables_dir: str, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """Train the model of these tables if they have none yet, then score every test trip with it."""
    ensure_model(spark, tables_dir, model_name)
    return score_trips(read_table(spark, tables_dir, "test_trips"), registry_for(spark, tables_dir), model_name,
                       side_tables(spark, tables_dir), fresh_workspace(spark, "scored_test_trips"))


def _request_models(spark: SparkSession, tables_dir: str, requests: DataFrame) -> dict[str, TrainedModel]:
    names = {DEFAULT_MODEL} | {r[0] for r in requests.where(F.col("algorithm").isNotNull())
                               .select("algorithm").distinct().collect()
                               if r[0] in ("gradient_boosting", "linear_regression")}
    return {n: ensure_model(spark, tables_dir, n) for n in sorted(names)}


def score_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the valid requests; the rejected ones are written beside the predictions with their reasons."""
    out = out_dir or fresh_workspace(spark, "scored_requests")
    requests = read_table(spark, tables_dir, "live_requests")
    scored, rejected = score_request_table(requests, _request_models(spark, tables_dir, requests))
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    return materialize(scored.select("request_id", "model_used", "predicted_trip_duration_seconds"), f"{out}/predictions")


def score_with_saved_model(spark: SparkSession, tables_dir: str, name: str = DEFAULT_MODEL) -> DataFrame:
    """Save a model under its name, reload it, and score every test trip with both copies."""
    before = ensure_model(spark, tables_dir, name)
    registry = fresh_workspace(spark, "saved_models")
    save_model(before, registry)
    after = load_model(spark, registry, name)
    test = read_table(spark, tables_dir, "test_trips").withColumn("_row", F.monotonically_increasing_id())
    test = materialize(test, fresh_workspace(spark, "keyed_test_trips"))
    a = before.predict(test, (), "prediction_before").select("_row", "id", "prediction_before")
    b = after.predict(test, (), "prediction_after").select("_row", "prediction_after")
    return a.join(b, "_row").select("id", F.lit(name).alias("model_used"), "prediction_before", "prediction_after")


# --- Logging jobs -----------------------------------------------------------------

def _shared_log(spark: SparkSession, tables_dir: str) -> str:
    """The prediction log of these tables, started from their logged predictions."""
    path = f"{registry_for(spark, tables_dir)}/prediction_log"
    if not path_exists(spark, path):
        plog.seed_log(spark, read_table(spark, tables_dir, "prediction_log"), path)
    return path


def log_scored_requests(scored: DataFrame, log_path: str, batch_label: str = "live") -> DataFrame:
    """Append scored requests (one per request id not yet logged) as predictions without an actual."""
    spark = scored.sparkSession
    logged = plog.read_log(spark, log_path).where(F.col("request_id").isNotNull()).select("request_id")
    fresh = scored.dropDuplicates(["request_id"]).join(logged, "request_id", "left_anti")
    return plog.append_predictions(log_rows(fresh, batch_label), log_path)


def log_live_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate, score and log live requests under 'live'; returns their log rows.

    Requests that the log holds already are not appended again. Rejected requests are written
    to ``rejected`` below ``out_dir`` with their reasons.
    """
    out = out_dir or fresh_workspace(spark, "logged_requests")
    requests = read_table(spark, tables_dir, "live_requests")
    scored, rejected = score_request_table(requests, _request_models(spark, tables_dir, requests))
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    log = _shared_log(spark, tables_dir)
    log_scored_requests(scored, log)
    logged = plog.read_log(spark, log).join(requests.select("request_id").distinct(), "request_id", "left_semi")
    return logged.select("log_id", "request_id", "batch_label", "model_used", "predicted_seconds",
                         "actual_seconds", "absolute_error",
                         F.col("pickup_datetime").try_cast("timestamp_ntz").alias("pickup_datetime"), "logged_at")


REPLAY_COLUMNS = REQUEST_FIELDS + [TARGET]


def replay_trips(trips: DataFrame, model: TrainedModel, log_path: str, batch_label: str,
                 strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Score known trips as requests and log each with its actual duration.

    Returns (appended log rows, rejected rows with reasons). Missing required
    columns fail before anything is written; in strict mode so does any invalid row.
    """
    missing = [c for c in REPLAY_COLUMNS if c not in trips.columns]
    if missing:
        raise ValueError(f"replay needs the columns {REPLAY_COLUMNS}; missing {missing}")
    valid, rejected = split_requests(trips.select(*REPLAY_COLUMNS))
    bad_target = valid.where(F.col(TARGET).isNull() | F.isnan(TARGET))
    rejected = rejected.unionByName(bad_target.withColumn("reasons", F.array(F.lit(TARGET))))
    valid = valid.where(F.col(TARGET).isNotNull() & ~F.isnan(TARGET))
    if strict and not rejected.isEmpty():
        raise ValueError("replay batch has invalid rows; nothing was written")
    scored = model.predict(requests_as_trips(valid.withColumn("_row", F.monotonically_increasing_id()), "_row"),
                           (), "predicted_seconds")
    rows = scored.select(
        F.lit(batch_label).alias("batch_label"), F.lit(model.name).alias("model_used"), "predicted_seconds",
        F.col(TARGET).alias("actual_seconds"), *[c for c in REQUEST_FIELDS if c != "pickup_datetime"],
        F.col("pickup_datetime").cast("string").alias("pickup_datetime"))
    return plog.append_predictions(rows, log_path), rejected


def replay_batch(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the training trips through the default model into the log; rejected trips are written with reasons."""
    out = out_dir or fresh_workspace(spark, "replayed_trips")
    model = ensure_model(spark, tables_dir, DEFAULT_MODEL)
    appended, rejected = replay_trips(read_table(spark, tables_dir, "trip_records"), model, _shared_log(spark, tables_dir), REPLAY_LABEL)
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    return appended.select("log_id", "batch_label", "model_used", "predicted_seconds", "actual_seconds",
                           "absolute_error", "vendor_id", "passenger_count",
                           F.col("pickup_datetime").try_cast("timestamp_ntz").alias("pickup_datetime"),
                           "store_and_fwd_flag")


# --- Reference statements (DuckDB) -------------------------------------------------

# Cleaning keeps every row and leaves the target as it is.
FEATURES_AND_TARGET_SQL = """
SELECT id, trip_duration FROM trip_records
WHERE trip_duration IS NOT NULL AND NOT isnan(trip_duration) AND NOT isinf(trip_duration)
"""
