"""Turning processed trips into the cleaned model table.

``derive_features`` adds the calendar, flag, location, high-traffic and
interaction features from unclipped values; side-table payloads are joined
next (``enrich.enrich_external``); ``finish_cleaning`` then drops the dropoff
columns, clips, encodes the flag and fills gaps. Medians are learned once on
the training split (``fit_fill_medians``) and reused for every split, so the
result does not depend on how the data is partitioned.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import TARGET
from . import features as feat
from .enrich import enrich_external
from .quality import missing_value
from .quantiles import column_medians
from .storage import materialize

UNKNOWN = "unknown"

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)


def numeric_columns(df: DataFrame, exclude=(TARGET,)) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC) and f.name not in exclude]


def string_columns(df: DataFrame, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def derive_features(df: DataFrame, zones: DataFrame | None = None) -> DataFrame:
    """Time, flag, location, high-traffic and interaction features, in that order."""
    if "haversine_distance" not in df.columns:
        df = feat.engineer_features(df)
    df = feat.time_features(df)
    df = feat.normalize_flag(df)
    df = feat.location_features(df)
    df = feat.mark_high_traffic(df, zones)
    return feat.interaction_features(df)


def prepare_for_fill(df: DataFrame) -> DataFrame:
    """Drop dropoff columns, clip the model inputs and encode the flag."""
    return feat.encode_flag(feat.clip_features(feat.drop_dropoff_columns(df)))


def cleaning_counts(derived: DataFrame, columns: list[str]) -> DataFrame:
    """Per column, how many values cleaning will fill in (``missing``) or change to a bound (``clipped``).

    ``derived`` has all features and side-table payloads, unclipped. One aggregation counts all
    columns; NULL and NaN are missing and never clipped.
    """
    df = feat.encode_flag(derived)

    def outside(name: str):
        low, high = feat.CLIP_BOUNDS.get(name, (None, None))
        value = F.col(name)
        below = F.lit(False) if low is None else value < low
        above = F.lit(False) if high is None else value > high
        return ~missing_value(df, name) & (below | above)

    counts = df.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(missing_value(df, c)).alias(f"missing_{c}") for c in columns],
                    *[F.count_if(outside(c)).alias(f"clipped_{c}") for c in columns])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("rows").alias("row_count"), F.col(f"missing_{c}").alias("missing"), F.col(f"clipped_{c}").alias("clipped"))
        for c in columns])))


def fit_fill_medians(prepared: DataFrame, exact: bool = True) -> dict[str, float | None]:
    """Median of every numeric column except the target (None when a column has no values)."""
    return column_medians(prepared, numeric_columns(prepared), exact=exact)


def fill_gaps(df: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Numeric gaps take the learned medians (integers widen to double, the byte flag
    stays); string gaps become 'unknown'; times stay missing; the target is untouched."""
    out = {}
    for c in numeric_columns(df):
        dtype = df.schema[c].dataType
        value = F.col(c) if isinstance(dtype, T.ByteType) else F.col(c).cast("double")
        if c in medians and medians[c] is not None:
            value = F.coalesce(value, F.lit(medians[c]).cast(value_type(dtype)))
        out[c] = value
    for c in string_columns(df):
        out[c] = F.coalesce(F.col(c), F.lit(UNKNOWN))
    return df.withColumns(out)


def value_type(dtype) -> str:
    return "byte" if isinstance(dtype, T.ByteType) else "double"


@dataclass
class CleaningModel:
    """What cleaning learns on train: the zone set and the fill medians."""

    zones: DataFrame | None
    medians: dict[str, float | None] = field(default_factory=dict)

    def transform(self, processed: DataFrame, side_tables: list[DataFrame | None] | tuple = ()) -> DataFrame:
        df = derive_features(processed, self.zones)
        for side in side_tables:
            df = enrich_external(df, side)
        return fill_gaps(prepare_for_fill(df), self.medians)


def clean_train(train_processed: DataFrame, zones: DataFrame | None, side_tables: list[DataFrame | None] | tuple,
                folder: str) -> tuple[CleaningModel, DataFrame]:
    """Learn the fill medians on the training trips; returns them with the cleaned training table.

    The features are derived and the side tables joined once: the table is written below
    ``folder`` before its gaps are filled.
    """
    df = derive_features(train_processed, zones)
    for side in side_tables:
        df = enrich_external(df, side)
    unfilled = materialize(prepare_for_fill(df), f"{folder}/unfilled_train")
    medians = fit_fill_medians(unfilled)
    return CleaningModel(zones, medians), fill_gaps(unfilled, medians)
