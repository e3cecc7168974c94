"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are learned by rounds of exact integer k-means. Between rounds every part keeps its
closest entries with a lower bound on the distance to each, one outer bound for all other entries,
and an upper bound on the distance to its own. After the entries have moved, the bounds tell for
most parts that nothing can have changed, and for the others which few entries must be compared.
Bounds only ever exclude entries: what is uncertain, ties included, is decided by exact integer
distances, so the result is that of comparing everything.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.catalog import read_table
from tripspark.llm.skew import join_facts
from tripspark.operators.storage import materialize
from tripspark.session import fresh_workspace
from tripspark.sources.fs import remove_folder

PARTS, ENTRIES, ROUNDS = 8, 16, 6
STEPS_PER_UNIT = 4096
#: Entries with a bound of their own in the first round, and the share of parts that may need more.
FIRST_BOUNDS, UNCERTAIN_SHARE = 8, 0.02
#: Covers the rounding of distances, which are roots of integers, in double precision.
SLACK = 1e-3

STATE = "vec_id long, label string, point binary, nearest binary, bounds binary, compared binary"


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    """Binary values of equal length as the rows of a matrix."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data.view(kind).reshape(len(column), -1)


def _binary(matrix: np.ndarray) -> pa.Array:
    rows = np.ascontiguousarray(matrix)
    width = rows.strides[0] if len(rows) else 0
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(width)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows.tobytes())])


def distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances from each point to each entry, exact in 64-bit integers."""
    return (points * points).sum(1)[:, None] - 2 * (points @ entries.T) + (entries * entries).sum(1)


def assign_first(points: np.ndarray, entries: np.ndarray, kept: int) -> tuple[np.ndarray, np.ndarray]:
    """The `kept` nearest entries of each point and its bounds, found by comparing all entries.

    The first bound is the distance to the nearest entry, the next ones are those to the other
    kept entries, and the last is that to the closest entry which is not kept.
    """
    squared = distances(points, entries)
    order = np.argsort(squared, axis=1, kind="stable")
    bounds = np.sqrt(np.take_along_axis(squared, order, 1)[:, : kept + 1])
    if bounds.shape[1] == kept:
        bounds = np.hstack([bounds, np.full((len(points), 1), np.inf)])
    return order[:, :kept].astype(np.uint8), bounds


def assign_again(points: np.ndarray, entries: np.ndarray, moved: np.ndarray, nearest: np.ndarray, bounds: np.ndarray,
                 kept: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Update the nearest entries after each has moved by `moved`; also returns how many were compared."""
    before = nearest.shape[1]
    upper = bounds[:, 0] + moved[nearest[:, 0]]
    lower = bounds[:, 1:] - np.hstack([moved[nearest[:, 1:]], np.full((len(points), 1), moved.max())])
    # Each bound now holds for its own entry and for all that follow.
    lower = np.minimum.accumulate(lower[:, ::-1], axis=1)[:, ::-1]
    needed = (upper[:, None] + SLACK >= lower).sum(1)
    nearest, bounds = nearest.copy(), np.hstack([upper[:, None], lower])
    for count in range(1, before):
        at = np.flatnonzero(needed == count)
        # In ascending order, so that a stable sort leaves ties to the lower entry.
        near = np.sort(nearest[at, : count + 1], axis=1)
        squared = ((points[at][:, None] - entries[near]) ** 2).sum(2)
        order = np.argsort(squared, axis=1, kind="stable")
        nearest[at, : count + 1] = np.take_along_axis(near, order, 1)
        bounds[at, : count + 1] = np.sqrt(np.take_along_axis(squared, order, 1))
    # Forgetting the last entries makes the closest bound among them the outer one.
    bounds = np.hstack([bounds[:, :kept], bounds[:, kept:].min(1, keepdims=True)])
    nearest = nearest[:, :kept]
    at = np.flatnonzero(needed == before)
    nearest[at], bounds[at] = assign_first(points[at], entries, kept)
    return nearest, bounds, np.where(needed == before, len(entries), needed + (needed > 0)).astype(np.uint8)


def _outward(bounds: np.ndarray) -> np.ndarray:
    """Single-precision bounds that are still bounds: the first rounded up, the others down."""
    rounded = bounds.astype(np.float32)
    rounded[..., 0] = np.nextafter(rounded[..., 0], np.float32(np.inf))
    rounded[..., 1:] = np.nextafter(rounded[..., 1:], np.float32(-np.inf))
    return rounded


def _step(state: DataFrame, kind: type, books: np.ndarray, old: np.ndarray | None, kept: int) -> DataFrame:
    """Assign every part to the entries of `books`; `old` are the entries that the state refers to."""
    moved = None if old is None else np.sqrt(((books - old) ** 2).sum(2))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            points = _matrix(batch.column("point"), kind).astype(np.int64).reshape(len(batch), PARTS, -1)
            if moved is None:
                found = [(*assign_first(points[:, part], books[part], kept), np.full(len(batch), books.shape[1], np.uint8)) for part in range(PARTS)]
            else:
                nearest = _matrix(batch.column("nearest"), np.uint8).reshape(len(batch), PARTS, -1)
                bounds = _matrix(batch.column("bounds"), np.float32).reshape(len(batch), PARTS, -1).astype(np.float64)
                found = [assign_again(points[:, part], books[part], moved[part], nearest[:, part], bounds[:, part], kept) for part in range(PARTS)]
            nearest, bounds, compared = (np.stack(made, axis=1) for made in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in ("vec_id", "label", "point")), _binary(nearest.reshape(len(batch), -1)),
                 _binary(_outward(bounds).reshape(len(batch), -1)), _binary(compared)], STATE_NAMES)

    return state.mapInArrow(assign, STATE)


STATE_NAMES = [column.split()[0] for column in STATE.split(", ")]


def _tally(state: DataFrame, kind: type, entries: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sums and sizes of the parts at each entry, and how many parts compared how many entries."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((PARTS, entries, width + 1), np.int64)
        compared = np.zeros(entries + 1, np.int64)
        for batch in batches:
            if not len(batch):
                continue
            points = _matrix(batch.column("point"), kind).astype(np.int64).reshape(len(batch), PARTS, width)
            nearest = _matrix(batch.column("nearest"), np.uint8).reshape(len(batch), PARTS, -1)[:, :, 0]
            for part in range(PARTS):
                member = (nearest[:, part] == np.arange(entries)[:, None]).astype(np.int64)
                sums[part] += np.hstack([member @ points[:, part], member.sum(1, keepdims=True)])
            compared += np.bincount(_matrix(batch.column("compared"), np.uint8).ravel(), minlength=entries + 1)
        values = np.concatenate([sums.ravel(), compared])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["place", "value"])

    total = np.zeros(PARTS * entries * (width + 1) + entries + 1, object)
    for row in state.select("point", "nearest", "compared").mapInArrow(add_up, "place long, value long").groupBy("place").agg(
            F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect():
        total[row["place"]] = int(row["value"])
    sums = total[: -entries - 1].reshape(PARTS, entries, width + 1)
    return sums[..., :-1], sums[..., -1], total[-entries - 1 :]


def _bounds_to_keep(compared: np.ndarray, kept: int) -> int:
    """The fewest bounds with which all but a small share of the parts would have been decided."""
    within = np.cumsum(compared[: kept + 1])
    enough = np.flatnonzero(within >= (1 - UNCERTAIN_SHARE) * compared.sum())
    return min(kept, max(2, int(enough[0]))) if len(enough) else kept


def learn_codes(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Learn codebooks from all vectors and encode each: the codes and the codebooks.

    Reads `vec_id`, `embedding` and `label`. Each component becomes an integer, 4096 to a unit,
    and each vector is cut into 8 equal parts (zeros fill it up where 8 does not divide its
    length). The 16 vectors with the smallest ids give the first entries, fewer if there are
    fewer. Left out are vectors that are null, empty, hold a null or non-finite component, or
    have another length than the one with the smallest id. Repeated ids are encoded each time.

    The codes have one row per vector: `vec_id`, `label` (as text), `code` (two hexadecimal
    digits per part) and `error`, the squared distance to the entries. The codebooks are an array
    of part, entry and position.
    Raises ValueError if components are so large that squared distances exceed 64 bits.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                            F.col("embedding").cast("array<double>").alias("vector")).where(
        (F.size("vector") > 0) & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
    seeds = usable.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select("vector").limit(ENTRIES).collect()
    if not seeds:
        return usable.selectExpr("vec_id", "label", "'' AS code", "0L AS error"), np.zeros((PARTS, 0, 0), np.int64)
    length = len(seeds[0]["vector"])
    usable = usable.where(F.size("vector") == length)
    largest = usable.agg(F.max(F.array_max(F.transform("vector", F.abs)))).first()[0] * STEPS_PER_UNIT + 1
    width = -(-length // PARTS)
    if 4 * PARTS * width * largest**2 >= 2**63:
        raise ValueError("components are too large for exact 64-bit distances")
    kind = np.int16 if largest < 2**15 else np.int32

    def integers(values: np.ndarray) -> np.ndarray:
        whole = np.floor(values.reshape(-1, length) * STEPS_PER_UNIT).astype(kind)
        return np.pad(whole, ((0, 0), (0, PARTS * width - length)))

    def quantize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = integers(batch.column("vector").flatten().to_numpy())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), _binary(points)], ["vec_id", "label", "point"])

    first = np.array([row["vector"] for row in seeds if len(row["vector"]) == length])
    books = integers(first).astype(np.int64).reshape(-1, PARTS, width).swapaxes(0, 1)
    entries = books.shape[1]
    folder = fresh_workspace(spark, "vector_codes")
    state = usable.mapInArrow(quantize, "vec_id long, label string, point binary")
    old, kept = None, min(FIRST_BOUNDS, entries)
    for number in range(ROUNDS + 1):
        state = materialize(_step(state, kind, books, old, kept), f"{folder}/{number}")
        if number:
            remove_folder(spark, f"{folder}/{number - 1}")
        if number < ROUNDS:
            sums, sizes, compared = _tally(state, kind, entries, width)
            kept = _bounds_to_keep(compared, kept) if number else kept
            old, books = books, np.where(sizes[..., None] > 0, sums // np.maximum(sizes, 1)[..., None], books).astype(np.int64)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            points = _matrix(batch.column("point"), kind).astype(np.int64).reshape(len(batch), PARTS, width)
            nearest = _matrix(batch.column("nearest"), np.uint8).reshape(len(batch), PARTS, -1)[:, :, 0]
            error = ((points - books[np.arange(PARTS), nearest]) ** 2).sum((1, 2))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array([row.tobytes().hex() for row in nearest]),
                                              pa.array(error)], ["vec_id", "label", "code", "error"])

    return state.mapInArrow(encode, "vec_id long, label string, code string, error long"), books


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 over all components by part, entry and position, as decimals with commas between them."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all embeddings, with the error of each and that of all with the same label."""
    codes, books = learn_codes(read_table(spark, tables_dir, "embeddings"))
    codes = materialize(codes, fresh_workspace(spark, "vector_codes", "codes"))
    labels = materialize(codes.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("vectors")),
                         fresh_workspace(spark, "vector_codes", "labels"))
    return join_facts(codes, labels, "label", "vectors", "vec_id").select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256"))
