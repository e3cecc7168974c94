"""Preparing cleaned trips for a model.

Numeric features are imputed with medians learned on the training side (and
optionally standardised with the population deviation); text features are
imputed with their mode and one-hot encoded over the sorted training
categories. Everything learned is a handful of numbers or labels per column.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numeric import non_finite_to_null
from ..operators.cleaning import numeric_columns, string_columns
from ..operators.quantiles import column_medians
from ..operators.ranks import running_sums
from ..schemas import NON_FEATURE_COLUMNS, TARGET
from ..session import compiled_methods

HOLDOUT_SHARE = 0.2
SPLIT_SEED = 42
EXCLUDED = NON_FEATURE_COLUMNS + ["split"]


def feature_columns(df: DataFrame) -> tuple[list[str], list[str]]:
    """(numeric, text) feature columns: everything but id, pickup time, target and split."""
    return numeric_columns(df, exclude=EXCLUDED), string_columns(df, exclude=EXCLUDED)


def features_and_target(cleaned: DataFrame, label: str = TARGET) -> DataFrame:
    """Rows with a usable target; +/-infinity counts as missing in every numeric column.

    Negative, zero and extreme targets stay.
    """
    fixes = {f.name: non_finite_to_null(F.col(f.name)) for f in cleaned.schema.fields
             if isinstance(f.dataType, (T.FloatType, T.DoubleType))}
    return cleaned.withColumns(fixes).where(F.col(label).isNotNull())


def require_rows(df: DataFrame, what: str = "training set") -> DataFrame:
    if df.isEmpty():
        raise ValueError(f"the {what} is empty: no row has a usable target")
    return df


def holdout_split(df: DataFrame, share: float = HOLDOUT_SHARE, seed: int = SPLIT_SEED, key: str = "id") -> DataFrame:
    """Add ``split`` ('train' or 'holdout') from a seeded hash of ``key``.

    Repeatable, independent of partitioning and row order, and rows that share
    a key fall on the same side.
    """
    u = (F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(2 ** 53)).cast("double") + 0.5) / float(2 ** 53)
    return df.withColumn("split", F.when(u < share, F.lit("holdout")).otherwise(F.lit("train")))


def _stack(df: DataFrame, cols: list[str]) -> DataFrame:
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]
    return df.select(F.inline(F.array(*pairs)))


def categorical_modes(df: DataFrame, cols: list[str]) -> DataFrame:
    """Most frequent non-NULL value per column; ties go to the smallest by code point.

    Counts per (column, value) are combined map-side, then one row per column
    is chosen; a column without values has a NULL mode.
    """
    counts = (_stack(df, cols).where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    best = counts.groupBy("column_name").agg(
        F.min_by("value", F.struct((-F.col("n")).alias("neg_n"), F.col("value"))).alias("mode"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(best, "column_name", "left")


def one_hot_vocabulary(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct values per column with dense 0-based positions in code-point order."""
    distinct = _stack(df, cols).where(F.col("value").isNotNull()).distinct().withColumn("one", F.lit(1))
    return running_sums(distinct, ["column_name"], "value", ["one"]).select(
        "column_name", F.col("value").alias("category"), F.col("before_one").cast("int").alias("position"))


def scaling_parameters(df: DataFrame, cols: list[str]) -> DataFrame:
    """Mean, population deviation and scale (the deviation, or 1 when it is 0) per column."""
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        aggs += [F.avg(v).alias(f"m{i}"), F.stddev_pop(v).alias(f"s{i}")]
    row = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("std"),
                        F.when(F.col(f"s{i}") == 0, F.lit(1.0)).otherwise(F.col(f"s{i}")).alias("scale"))
               for i, c in enumerate(cols)]
    return row.select(F.inline(F.array(*structs)))


@dataclass
class Preprocessor:
    """Learned imputation (and scaling) of the model features."""

    numeric: list[str]
    categorical: list[str]
    medians: dict[str, float] = field(default_factory=dict)
    modes: dict[str, str | None] = field(default_factory=dict)
    scaling: dict[str, tuple[float, float]] | None = None
    vocabulary: dict[str, list[str]] = field(default_factory=dict)

    def impute(self, df: DataFrame) -> DataFrame:
        out = {}
        for c in self.numeric:
            v = non_finite_to_null(F.col(c).cast("double")) if c in df.columns else F.lit(None).cast("double")
            out[c] = F.coalesce(v, F.lit(self.medians[c]))
        for c in self.categorical:
            v = F.col(c).cast("string") if c in df.columns else F.lit(None).cast("string")
            out[c] = F.coalesce(v, F.lit(self.modes.get(c)).cast("string"))
        return df.withColumns(out)

    def transform(self, df: DataFrame) -> DataFrame:
        df = self.impute(df)
        if self.scaling:
            df = df.withColumns({c: (F.col(c) - F.lit(m)) / F.lit(s) for c, (m, s) in self.scaling.items()})
        return df

    def to_dict(self) -> dict:
        return {"numeric": self.numeric, "categorical": self.categorical, "medians": self.medians,
                "modes": self.modes, "scaling": self.scaling, "vocabulary": self.vocabulary}

    @classmethod
    def from_dict(cls, d: dict) -> Preprocessor:
        scaling = {k: tuple(v) for k, v in d["scaling"].items()} if d.get("scaling") else None
        return cls(d["numeric"], d["categorical"], d["medians"], d["modes"], scaling, d.get("vocabulary", {}))


def fit_preprocessor(train_side: DataFrame, numeric: list[str], categorical: list[str], scale: bool,
                     exact: bool = True, one_hot: bool = True) -> Preprocessor:
    """Learn medians, modes, optional scaling and (for ``one_hot``) vocabularies on the training side.

    A numeric column without any value on the training side is dropped.
    """
    medians = column_medians(train_side, numeric, exact=exact)
    kept = [c for c in numeric if medians[c] is not None]
    modes = {r["column_name"]: r["mode"] for r in categorical_modes(train_side, categorical).collect()} \
        if categorical else {}
    pre = Preprocessor(kept, categorical, {c: medians[c] for c in kept}, modes)
    imputed = pre.impute(train_side)
    if scale and kept:
        with compiled_methods(train_side.sparkSession):
            pre.scaling = {r["column_name"]: (float(r["mean"]), float(r["scale"]))
                           for r in scaling_parameters(imputed, kept).collect()}
    if categorical and one_hot:
        vocab: dict[str, list[str]] = {c: [] for c in categorical}
        for r in one_hot_vocabulary(imputed, categorical).orderBy("column_name", "position").collect():
            vocab[r["column_name"]].append(r["category"])
        pre.vocabulary = vocab
    return pre
