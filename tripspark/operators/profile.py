"""Profiles of trip tables: the tables behind the usual charts, over all rows."""

from __future__ import annotations

import sys

import math
import zlib

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numeric import is_present, nan_to_null
from ..session import fresh_workspace
from .quantiles import DEFAULT_ACCURACY, exact_quantiles
from .ranks import running_sums
from .storage import materialize

# Functions of this module run inside Python workers; ship them by value so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Equal-width histogram bins per column.
HISTOGRAM_BINS = {"haversine_distance": 50, "passenger_count": 40, "trip_duration": 40}

BOX_COLUMNS = ["passenger_count", "haversine_distance", "manhattan_distance", "bearing", "trip_duration"]

TIME_DIMENSIONS = [("hour", "pickup_hour"), ("day_of_week", "pickup_day_of_week"), ("month", "pickup_month")]


def column_overview(df: DataFrame) -> DataFrame:
    """Position, name, type and count of present (non-NULL, non-NaN) values per column."""
    dtypes = df.dtypes
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(_present(df, c)).alias(f"_c{i}") for i, (c, _) in enumerate(dtypes)])
    rows = [F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"), F.lit(t).alias("data_type"),
                     F.col(f"_c{i}").cast("bigint").alias("non_null_count"),
                     F.col("_rows").cast("bigint").alias("row_count"))
            for i, (c, t) in enumerate(dtypes)]
    return agg.select(F.inline(F.array(*rows)))


def _present(df: DataFrame, name: str) -> Column:
    if isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType)):
        return is_present(name)
    return F.col(name).isNotNull()


def describe_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of each column.

    Moments come from one aggregation and quartiles from ``exact_quantiles``;
    the result is one small row per column.
    """
    aggs = []
    for i, c in enumerate(cols):
        v = nan_to_null(F.col(c).cast("double"))
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"mean{i}"), F.stddev_samp(v).alias(f"std{i}"),
                 F.min(v).alias(f"min{i}"), F.max(v).alias(f"max{i}")]
    row = df.agg(*aggs).first()
    quartiles = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    out = [(c, int(row[f"n{i}"]), row[f"mean{i}"], row[f"std{i}"], row[f"min{i}"], *quartiles[c], row[f"max{i}"])
           for i, c in enumerate(cols)]
    return df.sparkSession.createDataFrame(
        out, "column_name string, count bigint, mean double, std double, min double, p25 double, p50 double, "
             "p75 double, max double")


def value_counts(df: DataFrame, columns: list[tuple[str, bool]]) -> DataFrame:
    """Row counts per (column, value as text). ``columns`` pairs a name with keep-NULL."""
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                      F.lit(keep).alias("_keep_null")) for c, keep in columns]
    return (df.select(F.inline(F.array(*pairs)))
            .where(F.col("value").isNotNull() | F.col("_keep_null"))
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("trips")))


def _time_dimensions(df: DataFrame, *extra: str) -> DataFrame:
    """One row per trip and time dimension: (dimension, value, extra...); no NULL times."""
    parts = [F.struct(F.lit(d).alias("dimension"), F.col(c).cast("int").alias("value"),
                      *[F.col(e) for e in extra]) for d, c in TIME_DIMENSIONS]
    return df.where(F.col("pickup_datetime").isNotNull()).select(F.inline(F.array(*parts)))


def pickups_by_time(df: DataFrame) -> DataFrame:
    """Trips per pickup hour, weekday and month, from one scan."""
    return _time_dimensions(df).groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("trips"))


def median_duration_by_time(df: DataFrame, exact: bool = True, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Trips with a duration and their median duration per time dimension value."""
    rows = _time_dimensions(df, "trip_duration").where(is_present("trip_duration"))
    d = F.col("trip_duration")
    med = F.median(d) if exact else F.percentile_approx(d, 0.5, accuracy).cast("double")
    name = "median_duration" if exact else "approx_median"
    return rows.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("trips"), med.alias(name))


def _resampled_ranks(n: int, replicates: int, rng: np.random.Generator) -> np.ndarray:
    """0-based ranks of the two middle values of each resample of ``n`` sorted values.

    The k-th smallest of n uniform draws follows a beta distribution, and a draw u picks the
    value of rank floor(n u), so a resample never has to be made.
    """
    low, high = (n + 1) // 2, n // 2 + 1
    upper = rng.beta(high, n - high + 1, replicates)
    lower = upper if low == high else upper * rng.random(replicates) ** (1 / low)
    return np.minimum(np.floor(n * np.stack([lower, upper])), n - 1).astype(np.int64)


def _pick_ranks(wanted: dict[tuple, np.ndarray]):
    """Rows (dimension, value, rank, x) for the wanted ranks, from rows that say how many values come before."""
    def run(batches):
        for pdf in batches:
            for key, rows in pdf.groupby(["dimension", "value"]):
                before, ranks = rows["before_n"].to_numpy(), wanted[key]
                first, end = np.searchsorted(ranks, before), np.searchsorted(ranks, before + rows["n"].to_numpy())
                found = np.repeat(np.arange(len(rows)), end - first)
                place = np.arange(len(found)) - np.repeat(np.cumsum(end - first) - (end - first), end - first)
                yield pd.DataFrame({"dimension": key[0], "value": key[1], "rank": ranks[first[found] + place], "x": rows["x"].to_numpy()[found]})
    return run


def median_duration_ci(df: DataFrame, replicates: int = 1000, seed: int = 42) -> DataFrame:
    """Exact median and a 95% bootstrap interval per time dimension value.

    The ranks of the resampled medians are drawn from the size of a group alone. Running counts
    over the sorted durations then give the value at each rank, so what reaches the driver
    depends on the groups and replicates only.
    """
    counts = (_time_dimensions(df, "trip_duration").where(is_present("trip_duration"))
              .groupBy("dimension", "value", F.col("trip_duration").alias("x")).agg(F.count(F.lit(1)).alias("n")))
    ranked = materialize(running_sums(counts, ["dimension", "value"], "x", ["n"]), fresh_workspace(df.sparkSession, "ranked_durations"))
    draws, wanted = {}, {}
    for row in ranked.groupBy("dimension", "value").agg(F.sum("n").alias("n")).collect():
        key, n = (row["dimension"], row["value"]), row["n"]
        rng = np.random.default_rng([seed, zlib.crc32(repr(key).encode())])
        draws[key] = np.hstack([[[(n - 1) // 2], [n // 2]], _resampled_ranks(n, replicates, rng)])
        wanted[key] = np.unique(draws[key])
    values = {(r["dimension"], r["value"], r["rank"]): r["x"]
              for r in ranked.mapInPandas(_pick_ranks(wanted), "dimension string, value int, rank long, x double").collect()}
    out = []
    for key, ranks in draws.items():
        low, high = (np.array([values[(*key, rank)] for rank in side.tolist()]) for side in ranks)
        medians = low + 0.5 * (high - low)
        ci_low, ci_high = np.percentile(medians[1:], [2.5, 97.5])
        out.append((*key, float(medians[0]), float(min(ci_low, medians[0])), float(max(ci_high, medians[0]))))
    return df.sparkSession.createDataFrame(out, "dimension string, value int, median_duration double, ci_low double, ci_high double")


def _stacked_values(df: DataFrame, cols: list[str]) -> DataFrame:
    pairs = [F.struct(F.lit(c).alias("column_name"), nan_to_null(F.col(c).cast("double")).alias("x"))
             for c in cols]
    return df.select(F.inline(F.array(*pairs))).where(F.col("x").isNotNull())


def histograms(df: DataFrame, bins: dict[str, int] | None = None) -> DataFrame:
    """Equal-width bins from min to max (last bin closed), empty bins included.

    Bin ``k`` spans ``[lo + (k-1)(hi-lo)/B, lo + k(hi-lo)/B)``; a zero range is
    widened by 0.5 on each side. Values are assigned by arithmetic and then
    nudged to agree exactly with the reported bounds.
    """
    bins = HISTOGRAM_BINS if bins is None else bins
    values = _stacked_values(df, list(bins))
    nbins = F.create_map(*[x for c, b in bins.items() for x in (F.lit(c), F.lit(b))])
    stats = (values.groupBy("column_name").agg(F.min("x").alias("_mn"), F.max("x").alias("_mx"))
             .select("column_name", nbins[F.col("column_name")].alias("_b"),
                     F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
                     F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi")))
    stats = F.broadcast(stats)  # one row per histogram column

    def lower(k: Column) -> Column:
        return F.col("_lo") + ((k - 1) * (F.col("_hi") - F.col("_lo"))) / F.col("_b")

    guess = F.least(F.greatest(
        F.floor((F.col("x") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * F.col("_b")).cast("int") + 1,
        F.lit(1)), F.col("_b"))
    binned = values.join(stats, "column_name").withColumn("_g", guess)
    g = F.col("_g")
    binned = binned.withColumn("bin", F.when((g > 1) & (F.col("x") < lower(g)), g - 1)
                               .when((g < F.col("_b")) & (F.col("x") >= lower(g + 1)), g + 1).otherwise(g))
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("_count"))
    grid = stats.select("column_name", "_lo", "_hi", "_b", F.explode(F.sequence(F.lit(1), F.col("_b"))).alias("bin"))
    k = F.col("bin")
    return (grid.join(counts, ["column_name", "bin"], "left")
            .select("column_name", k.alias("bin"), lower(k).alias("lower"),
                    (F.col("_lo") + (k * (F.col("_hi") - F.col("_lo"))) / F.col("_b")).alias("upper"),
                    F.coalesce(F.col("_count"), F.lit(0)).cast("bigint").alias("count")))


def box_stats(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Quartiles, 1.5-IQR whiskers and outlier counts per column.

    Exact quartiles first (a few numbers per column), then one aggregation
    against the broadcast fences (one row per column) finds whiskers and outliers.
    """
    cols = BOX_COLUMNS if cols is None else cols
    quartiles = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    fences = []
    for c in cols:
        q1, med, q3 = quartiles[c]
        if q1 is None:
            continue
        iqr = q3 - q1
        fences.append((c, q1, med, q3, q1 - 1.5 * iqr, q3 + 1.5 * iqr))
    spark = df.sparkSession
    schema = ("column_name string, n bigint, q1 double, median double, q3 double, lower_whisker double, "
              "upper_whisker double, outliers bigint")
    if not fences:
        return spark.createDataFrame([], schema)
    q = spark.createDataFrame(fences, "column_name string, q1 double, median double, q3 double, "
                                      "_fence_lo double, _fence_hi double")
    joined = _stacked_values(df, cols).join(F.broadcast(q), "column_name")
    x = F.col("x")
    inside_lo, inside_hi = x >= F.col("_fence_lo"), x <= F.col("_fence_hi")
    return (joined.groupBy("column_name", "q1", "median", "q3")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                 F.min(F.when(inside_lo, x)).alias("lower_whisker"),
                 F.max(F.when(inside_hi, x)).alias("upper_whisker"),
                 F.count_if(~(inside_lo & inside_hi)).cast("bigint").alias("outliers"))
            .select("column_name", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"))


_PAIR_SUMS_SCHEMA = ("i int, j int, n double, sa double, sb double, qa double, qb double, p double, "
                     "la double, ha double, lb double, hb double")


def _pair_sums(k: int, centre: list[float]):
    """Per partition: pairwise-complete sums of centred values for every column pair, as k*k rows.

    With X the centred values (0 where missing) and M the presence mask, the
    pair counts, sums, sums of squares and cross products are the matrix
    products M'M, X'M, (X*X)'M and X'X.
    """
    def run(batches):
        for pdf in batches:
            x = pdf.to_numpy(dtype="float64") - np.asarray(centre)
            m = ~np.isnan(x)
            x0 = np.where(m, x, 0.0)
            mf = m.astype("float64")
            n, s, q, p = mf.T @ mf, x0.T @ mf, (x0 * x0).T @ mf, x0.T @ x0
            lo = np.full((k, k), np.inf)
            hi = np.full((k, k), -np.inf)
            for j in range(k):
                rows = np.where(m & m[:, [j]], x, np.nan)
                if rows.size:
                    with np.errstate(all="ignore"):
                        lo[:, j] = np.fmin(lo[:, j], np.nanmin(np.where(np.isnan(rows), np.inf, rows), axis=0))
                        hi[:, j] = np.fmax(hi[:, j], np.nanmax(np.where(np.isnan(rows), -np.inf, rows), axis=0))
            ii, jj = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
            yield pd.DataFrame({"i": ii.ravel(), "j": jj.ravel(), "n": n.ravel(), "sa": s.ravel(), "sb": s.T.ravel(),
                                "qa": q.ravel(), "qb": q.T.ravel(), "p": p.ravel(), "la": lo.ravel(),
                                "ha": hi.ravel(), "lb": lo.T.ravel(), "hb": hi.T.ravel()})
    return run


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered column pair over rows where both are present.

    A first aggregation gives each column's mean, used to centre the values so
    sums of squares do not cancel. Each partition then turns its rows into
    pairwise-complete sums for all column pairs with a few NumPy matrix
    products (k*k rows per partition, whatever its size); Spark adds them up by
    pair, and the k*k totals become coefficients on the driver. The coefficient
    is NULL with fewer than two pairs or a constant side.
    """
    k = len(cols)
    values = df.select(*[nan_to_null(F.col(c).cast("double")).alias(f"_x{i}") for i, c in enumerate(cols)])
    first = values.selectExpr(*[f"avg(_x{i}) AS m{i}" for i in range(k)]).first()
    centre = [float(first[f"m{i}"]) if first[f"m{i}"] is not None else 0.0 for i in range(k)]
    sums = (values.mapInPandas(_pair_sums(k, centre), _PAIR_SUMS_SCHEMA)
            .groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in ("n", "sa", "sb", "qa", "qb", "p")],
                                   F.min("la").alias("la"), F.max("ha").alias("ha"),
                                   F.min("lb").alias("lb"), F.max("hb").alias("hb"))
            .collect())
    by_pair = {(r["i"], r["j"]): r for r in sums}
    out = []
    for i in range(k):
        for j in range(k):
            r = by_pair.get((i, j))
            n = int(round(r["n"])) if r is not None else 0
            pearson = None
            if n >= 2 and r["la"] < r["ha"] and r["lb"] < r["hb"]:
                sxy = r["p"] - r["sa"] * r["sb"] / n
                sxx = r["qa"] - r["sa"] * r["sa"] / n
                syy = r["qb"] - r["sb"] * r["sb"] / n
                if sxx > 0 and syy > 0:
                    pearson = sxy / math.sqrt(sxx * syy)
            out.append((cols[i], cols[j], n, pearson))
    return df.sparkSession.createDataFrame(out, "column_a string, column_b string, n_pairs bigint, pearson double")


def _kernel_sums(grid: list[float], h: float, chunk: int = 4096):
    """Per partition: sum over its (value, count) rows of count * Gaussian kernel at each grid point."""
    def run(batches):
        g = np.asarray(grid)
        total = np.zeros(len(g))
        for pdf in batches:
            x, n = pdf["x"].to_numpy(dtype="float64"), pdf["n"].to_numpy(dtype="float64")
            for start in range(0, len(x), chunk):
                z = (g[None, :] - x[start:start + chunk, None]) / h
                total += (n[start:start + chunk, None] * np.exp(-0.5 * z * z)).sum(axis=0)
        yield pd.DataFrame({"point": np.arange(len(g), dtype="int32"), "s": total})
    return run


def distance_density(df: DataFrame, column: str = "haversine_distance", points: int = 200,
                     hist_bins: int = 50) -> DataFrame:
    """Gaussian kernel density (Scott bandwidth) on an evenly spaced grid, scaled to counts.

    The sample's size, deviation and range are four numbers read first. Values
    are then reduced to (value, count) by a shuffle, each partition adds its
    kernels at the grid points with NumPy (one row per grid point out), and
    Spark sums the partial curves by grid point.
    """
    x = nan_to_null(F.col(column).cast("double"))
    values = df.select(x.alias("x")).where(F.col("x").isNotNull())
    st = values.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("x").alias("s"),
                    F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    spark = df.sparkSession
    schema = "point int, x double, density double, expected_count double"
    n, s, lo, hi = st["n"], st["s"], st["lo"], st["hi"]
    if n < 2 or s is None or s == 0:
        return spark.createDataFrame([], schema)
    h = s * n ** (-1 / 5)
    step = (hi - lo) / (points - 1)
    grid = [hi if i == points - 1 else lo + i * step for i in range(points)]
    compressed = values.groupBy("x").agg(F.count(F.lit(1)).alias("n"))
    sums = (compressed.mapInPandas(_kernel_sums(grid, h), "point int, s double")
            .groupBy("point").agg(F.sum("s").alias("s")).collect())
    scale = n * h * math.sqrt(2 * math.pi)
    rows = [(int(r["point"]), grid[r["point"]], r["s"] / scale, r["s"] / scale * n * (hi - lo) / hist_bins)
            for r in sorted(sums, key=lambda r: r["point"])]
    return spark.createDataFrame(rows, schema)


# Diagnostics of the cleaned table: counted columns, histogram columns, box-plot columns.
DIAGNOSTIC_COUNT_COLUMNS = ["vendor_id", "store_and_fwd_flag", "pickup_season", "pickup_part_of_day",
                            "passenger_count"]
DIAGNOSTIC_HISTOGRAM_BINS = {"haversine_distance": 40, "manhattan_distance": 40, "bearing": 40,
                             "distance_hour_interaction": 40, "passenger_count": 40, "trip_duration": 40}


def feature_diagnostics(cleaned: DataFrame) -> dict[str, DataFrame]:
    """Profiles of a cleaned table; each output is skipped when its columns are absent."""
    from .sampling import log_points, map_points, sample_exact

    have = set(cleaned.columns)
    out: dict[str, DataFrame] = {}
    counted = [(c, True) for c in DIAGNOSTIC_COUNT_COLUMNS if c in have]
    if counted:
        out["value_counts"] = value_counts(cleaned, counted)
    bins = {c: b for c, b in DIAGNOSTIC_HISTOGRAM_BINS.items() if c in have}
    if bins:
        out["histograms"] = histograms(cleaned, bins)
    if "haversine_distance" in have:
        out["distance_density"] = distance_density(cleaned)
    boxed = [c for c in BOX_COLUMNS if c in have]
    if boxed:
        out["box_stats"] = box_stats(cleaned, boxed)
    numeric = [f.name for f in cleaned.schema.fields
               if isinstance(f.dataType, (T.ByteType, T.IntegerType, T.LongType, T.DoubleType))]
    if len(numeric) >= 2:
        out["correlation_matrix"] = correlation_matrix(cleaned, numeric)
    if {"pickup_hour", "pickup_datetime"} <= have:
        out["pickups_by_time"] = pickups_by_time(cleaned)
        if "trip_duration" in have:
            out["median_duration_by_time"] = median_duration_by_time(cleaned)
    if {"id", "pickup_latitude", "pickup_longitude"} <= have:
        sampled = sample_exact(cleaned, 1000, 42)
        out["map_points"] = map_points(sampled)
    if {"id", "haversine_distance", "trip_duration"} <= have:
        out["distance_duration_points"] = log_points(sample_exact(cleaned, 100_000, 42))
    return out
