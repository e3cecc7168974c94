"""How far two tables are apart, feature by feature."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import nan_to_null
from .cleaning import numeric_columns
from .ranks import running_sums


def _counts(left: DataFrame, right: DataFrame, columns: list[str], value) -> DataFrame:
    """How many rows of each side have each value of each feature; missing values are left out."""
    def stack(df: DataFrame, side: int) -> DataFrame:
        pairs = [F.struct(F.lit(c).alias("feature"), value(F.col(c)).alias("x")) for c in columns]
        return df.select(F.inline(F.array(*pairs))).where("x IS NOT NULL").withColumns({
            "in_left": F.lit(1 - side), "in_right": F.lit(side)})

    return stack(left, 0).union(stack(right, 1)).groupBy("feature", "x").agg(F.sum("in_left").alias("n_left"), F.sum("in_right").alias("n_right"))


def feature_distances(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of both sides and their distance (0: alike, 1: nothing in common) for each feature.

    Numbers: the largest difference between the two cumulative distributions. Text: half the
    sum of the differences between the shares of each category. Only present values count; a
    side without any gives a NULL distance. Swapping the sides changes no distance.
    """
    numeric = [c for c in columns if c in numeric_columns(left, exclude=())]
    text = [c for c in columns if c not in numeric]
    parts = []
    if numeric:
        counts = _counts(left, right, numeric, lambda c: nan_to_null(c.cast("double")) + 0.0)
        parts.append(_distances(running_sums(counts, ["feature"], "x", ["n_left", "n_right"]),
                                lambda side: F.col(f"before_n_{side}") + F.col(f"n_{side}"), F.max))
    if text:
        parts.append(_distances(_counts(left, right, text, lambda c: c), lambda side: F.col(f"n_{side}"), lambda c: F.sum(c) / 2))
    found = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    names = left.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    return names.join(found, "feature", "left").fillna(0, ["left_rows", "right_rows"])


def _distances(counts: DataFrame, amount, combine) -> DataFrame:
    totals = counts.groupBy("feature").agg(F.sum("n_left").alias("left_rows"), F.sum("n_right").alias("right_rows"))

    def share(side: str) -> Column:
        return F.when(F.col(f"{side}_rows") > 0, amount(side) / F.col(f"{side}_rows"))

    # One row per feature.
    return counts.join(F.broadcast(totals), "feature").groupBy("feature", "left_rows", "right_rows").agg(
        combine(F.abs(share("left") - share("right"))).alias("distance"))
