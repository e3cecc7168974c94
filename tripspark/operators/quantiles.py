"""Exact and approximate quantiles, global or per group.

Exact quantiles interpolate linearly between order statistics at position
``(n - 1) * q``, like ``percentile``/``median``.

``exact_quantiles`` finds the order statistics of all columns together. A double maps to a
64-bit key that sorts like the number. Five passes over the keys each settle their next 13 bits:
tasks count the values that share the bits found so far by the bits that follow, and the sums
tell where each wanted rank lies. The work and memory do not depend on how many values are
distinct or how often one repeats.

The approximate variants (``percentile_approx``, rank error ``1 / accuracy``)
are the cheaper opt-in for very large tables.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import nan_to_null
from ..session import fresh_workspace
from .storage import materialize

DEFAULT_ACCURACY = 10_000
KEY_BITS, DIGIT_BITS = 64, 13


def quantile_expr(c: Column | str, qs, exact: bool = True, accuracy: int = DEFAULT_ACCURACY) -> Column:
    """Quantiles of the present (non-NULL, non-NaN) values of ``c`` as an array column."""
    v = nan_to_null(c)
    qs = [float(q) for q in qs]
    if exact:
        return F.percentile(v, F.array(*[F.lit(q) for q in qs]))
    return F.percentile_approx(v, F.array(*[F.lit(q) for q in qs]), accuracy)


def median_expr(c: Column | str, exact: bool = True, accuracy: int = DEFAULT_ACCURACY) -> Column:
    v = nan_to_null(c)
    return F.median(v) if exact else F.percentile_approx(v, 0.5, accuracy).cast("double")


def sort_keys(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit keys in the order of the numbers; 0.0 and -0.0 are one number."""
    bits = (values + 0.0).view(np.uint64)
    return np.where(bits >> np.uint64(63), ~bits, bits | np.uint64(1 << 63))


def key_values(keys: np.ndarray) -> np.ndarray:
    """The numbers behind ``sort_keys``."""
    keys = np.asarray(keys, np.uint64)
    return np.where(keys >> np.uint64(63), keys ^ np.uint64(1 << 63), ~keys).view(np.float64)


def _count_digits(prefixes: list[np.ndarray], before: int, after: int):
    """Per task: how many keys of each column begin with each prefix, by their next digit.

    ``before`` and ``after`` are the bits to the right of the prefix and of the digit.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((sum(map(len, prefixes)), 1 << DIGIT_BITS))
        for batch in batches:
            row = 0
            for column, known in zip(batch.columns, prefixes):
                keys = sort_keys(column.drop_null().to_numpy())
                starts = keys >> np.uint64(before) if before < KEY_BITS else np.zeros_like(keys)
                digits = ((keys >> np.uint64(after)) & np.uint64((1 << (before - after)) - 1)).astype(np.int64)
                for prefix in known:
                    counts[row] += np.bincount(digits[starts == prefix], minlength=1 << DIGIT_BITS)
                    row += 1
        place = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(counts.ravel()[place].astype(np.int64))], ["place", "count"])
    return run


def _summed(counts: DataFrame, rows: int) -> np.ndarray:
    """The counts of all tasks, added up by place before they reach the driver."""
    found = counts.groupBy("place").agg(F.sum("count").alias("count")).toPandas()
    total = np.zeros(rows << DIGIT_BITS)
    total[found["place"].to_numpy(np.int64)] = found["count"].to_numpy(float)
    return total.reshape(rows, -1)


def exact_quantiles(df: DataFrame, cols: list[str], qs: list[float]) -> dict[str, list[float | None]]:
    """Exact interpolated quantiles ``qs`` of the present values of each column.

    The columns are written once and read five times. Only counts per digit reach the driver.
    """
    if not cols:
        return {}
    values = materialize(df.select(*[nan_to_null(F.col(c).cast("double")).alias(f"v{i}") for i, c in enumerate(cols)]),
                         fresh_workspace(df.sparkSession, "quantiles"))
    sizes = values.agg(*[F.count(c).alias(c) for c in values.columns]).first()
    # Per column, each wanted rank with the bits of its key found so far and its rank among the keys that share them.
    found = [{rank: (0, rank) for q in qs if n for rank in (math.floor((n - 1) * q), math.ceil((n - 1) * q))} for n in sizes]
    before = KEY_BITS
    while before:
        after = max(before - DIGIT_BITS, 0)
        prefixes = [np.unique(np.array([prefix for prefix, _ in ranks.values()], np.uint64)) for ranks in found]
        counts = _summed(values.mapInArrow(_count_digits(prefixes, before, after), "place long, count long"), sum(map(len, prefixes)))
        row = 0
        for known, ranks in zip(prefixes, found):
            upto = dict(zip(known.tolist(), np.cumsum(counts[row:row + len(known)], axis=1)))
            row += len(known)
            for rank, (prefix, place) in ranks.items():
                digit = int(np.searchsorted(upto[prefix], place, "right"))
                ranks[rank] = (prefix << (before - after)) | digit, place - (int(upto[prefix][digit - 1]) if digit else 0)
        before = after

    def at(ranks: dict[int, tuple[int, int]], position: float) -> float:
        low, high = (float(key_values(np.array([ranks[r][0]], np.uint64))[0]) for r in (math.floor(position), math.ceil(position)))
        share = position - math.floor(position)
        return low if low == high or not share else (1 - share) * low + share * high

    return {c: [at(ranks, (n - 1) * q) if n else None for q in qs] for c, ranks, n in zip(cols, found, sizes)}


def column_medians(df: DataFrame, cols: list[str], exact: bool = True,
                   accuracy: int = DEFAULT_ACCURACY) -> dict[str, float | None]:
    """Median of each column; a column without values gives ``None``.

    The result is one number per column, the only data that reaches the driver.
    """
    if not cols:
        return {}
    if exact:
        found = exact_quantiles(df, cols, [0.5])
        return {c: (None if found[c][0] is None else float(found[c][0])) for c in cols}
    row = df.agg(*[median_expr(F.col(c).cast("double"), exact, accuracy).alias(c) for c in cols]).first()
    return {c: (None if row[c] is None else float(row[c])) for c in cols}
