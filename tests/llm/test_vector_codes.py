"""Vector codes against k-means that compares every part with every entry."""

import hashlib

import numpy as np
import pytest

from tripspark.llm import vector_codes


def expected(rows):
    """vec_id -> (code, error, label error) and the codebooks, for (vec_id, vector, label) rows."""
    rows = sorted((r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: r[0])
    points = np.floor(np.array([r[1] for r in rows], np.float64) * 4096).astype(np.int64).reshape(len(rows), 8, -1)
    books = points[:16].swapaxes(0, 1).copy()

    def assign():
        squared = ((points[:, :, None] - books[None]) ** 2).sum(3)
        return squared.argmin(2), squared.min(2).sum(1)

    for _ in range(6):
        nearest, _ = assign()
        for part in range(8):
            for entry in range(books.shape[1]):
                own = points[nearest[:, part] == entry, part]
                if len(own):
                    books[part, entry] = own.sum(0) // len(own)
    nearest, errors = assign()
    by_label = {}
    for (_, _, label), error in zip(rows, errors):
        by_label[label] = by_label.get(label, 0) + int(error)
    return {r[0]: ("".join(f"{e:02x}" for e in near), int(error), by_label[r[2]]) for r, near, error in zip(rows, nearest, errors)}, books


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 AS point", "2 AS code")


def clustered(count, dims, spread, seed):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(20, dims))
    return [(i, (centres[i % 20] + spread * rng.normal(size=dims)).tolist(), i % 3) for i in range(count)]


@pytest.mark.parametrize("rows", [
    clustered(700, 16, 0.1, 1), clustered(700, 32, 1.0, 2), clustered(9, 16, 0.5, 3), clustered(1, 8, 0.5, 4),
    # Many ties: few different whole numbers, and many copies of one vector.
    [(i, np.random.default_rng(i % 40).integers(-1, 2, 16).astype(float).tolist(), None) for i in range(500)]],
    ids=["clusters", "noise", "fewer than entries", "one", "ties"])
def test_equals_comparing_everything(spark, rows):
    codes, books = vector_codes.learn_codes(table(spark, rows).repartition(3))
    wanted, wanted_books = expected(rows)
    assert np.array_equal(books, wanted_books)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in codes.collect()} == {k: v[:2] for k, v in wanted.items()}


def test_bounds_save_comparisons_and_adapt():
    rng = np.random.default_rng(5)
    entries = rng.integers(-4000, 4000, (16, 8))
    points = entries[rng.integers(0, 16, 3000)] + rng.integers(-300, 300, (3000, 8))
    nearest, bounds = vector_codes.assign_first(points, entries, 8)
    after = entries + rng.integers(-60, 60, entries.shape)
    moved = np.sqrt(((after - entries) ** 2).sum(1))
    found, _, compared = vector_codes.assign_again(points, after, moved, nearest, bounds, 4)
    assert np.array_equal(found[:, 0], vector_codes.distances(points, after).argmin(1)) and found.shape[1] == 4
    assert compared.mean() < 4
    assert vector_codes._bounds_to_keep(np.array([970, 0, 20, 10] + [0] * 13), 8) == 2
    assert vector_codes._bounds_to_keep(np.array([100] + [0] * 15 + [900]), 8) == 8


def test_unusable_vectors_are_left_out(spark):
    good = clustered(40, 12, 0.5, 6)
    odd = [(50, None, 1), (51, [None] * 12, 1), (52, [float("nan")] * 12, 1), (53, [float("inf")] + [0.0] * 11, 1), (54, [], 1), (55, [1.0], 1)]
    codes, _ = vector_codes.learn_codes(table(spark, good + odd + [(None, good[0][1], None), good[3]]))
    found = [r["vec_id"] for r in codes.collect()]
    assert len(found) == 42 and set(found) == set(range(40)) | {None}
    assert vector_codes.learn_codes(table(spark, odd[:3]))[0].count() == 0
    with pytest.raises(ValueError):
        vector_codes.learn_codes(table(spark, [(1, [1e12] * 8, 1)]))


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_all_embeddings(spark, data_root, scale):
    rows = spark.read.parquet(f"{data_root}/{scale}/embeddings.parquet").select("vec_id", "embedding", "label").collect()
    wanted, books = expected(rows)
    found = vector_codes.embedding_codes(spark, f"{data_root}/{scale}").collect()
    assert {r["vec_id"]: (r["code"], r["error"], r["label_error"]) for r in found} == wanted
    joined = ",".join(str(x) for part in books for entry in part for x in entry)
    assert {r["codebooks_sha256"] for r in found} == {hashlib.sha256(joined.encode()).hexdigest()}
