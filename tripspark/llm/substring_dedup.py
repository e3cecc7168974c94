"""Remove word passages that an earlier document already holds, with a count-min prefilter.

Documents are dealt into blocks. Every block sketches which windows of words it holds: rows of
counters that windows are hashed to. The sketches are merged piece by piece, which may
overestimate the count of a window but never underestimates it, and each block learns which of
its own counters reached two. Only windows whose counters all did are then grouped exactly.
Both exchanges carry packed arrays, and what comes back is one bit for each value sent, so
neither the sketch nor the windows have to fit into one task.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.catalog import read_table
from tripspark.llm.words import find_words, mix, slices

WINDOW_WORDS = 13
BLOCK_BYTES = 8 << 20
SKETCH_ROWS = 2
#: Counters in one piece of a sketch row. A row has about one counter for each byte of text.
PIECE_COUNTERS = 1 << 25
_LAST = np.iinfo(np.int64).max

SENT = "piece int, block int, row int, n int, first binary, second binary, third binary"
REPLY = "block int, row int, piece int, bits binary"


def _planes(values: np.ndarray) -> bytes:
    """The bytes of all values, most significant ones together: small values compress well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _values(planes: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, -1).T).view(kind).ravel()


class _Block:
    """All windows of a block of documents, in one fixed order."""

    def __init__(self, rows: pa.Table, pieces: int):
        # Both passes over a block must see its documents in the same order.
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
        self.counters = pieces * PIECE_COUNTERS
        names, checks, starts, owners = [], [], [], []
        self.first = [0]
        done = 0
        for part in slices(self.rows.to_batches()):
            words = find_words(part.column("text"))
            name, at = words.shingles(WINDOW_WORDS)
            names.append(name)
            checks.append((words.shingles(WINDOW_WORDS, 1)[0] >> np.uint64(32)).astype(np.uint32))
            starts.append(at + self.first[-1])
            owners.append(words.owners()[at] + done)
            self.first.extend((words.first[1:] + self.first[-1]).tolist())
            done += len(part)
        self.name, self.check = np.concatenate(names), np.concatenate(checks)
        self.start, self.owner = np.concatenate(starts), np.concatenate(owners)
        self.doc_id = self.rows.column("doc_id").fill_null(_LAST).to_numpy()

    def row_counters(self, row: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Counters this block raises in a row of the sketch, the place of each window's, and their counts."""
        return np.unique(mix(self.name + np.uint64(row + 1)) % np.uint64(self.counters), return_inverse=True, return_counts=True)[:3]

    def repeated(self, replies: dict[int, np.ndarray]) -> np.ndarray:
        """Windows whose counters reached two in every row."""
        found = np.ones(len(self.name), bool)
        for row in range(SKETCH_ROWS):
            counters, place, _ = self.row_counters(row)
            found &= replies[row][: len(counters)][place]
        return np.flatnonzero(found)

    def exact_keys(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct windows among the chosen: one window of each with the smallest id, sorted, and the key of each chosen window."""
        order = np.lexsort((self.doc_id[self.owner[chosen]], self.check[chosen], self.name[chosen]))
        name, check = self.name[chosen][order], self.check[chosen][order]
        new = np.ones(len(order), bool)
        new[1:] = (name[1:] != name[:-1]) | (check[1:] != check[:-1])
        key = np.empty(len(order), np.int64)
        key[order] = np.cumsum(new) - 1
        return chosen[order[new]], key


def _cut(values: np.ndarray, width: int) -> list[tuple[int, int, int]]:
    """Pieces of a sorted array by ranges of `width`: (piece, from, to)."""
    piece = (values // np.uint64(width)).astype(np.int64)
    ends = np.concatenate([[0], np.flatnonzero(np.diff(piece)) + 1, [len(piece)]])
    return [(int(piece[low]), int(low), int(high)) for low, high in zip(ends[:-1], ends[1:]) if high > low]


def _by_row(replies: pa.Table, sent: list[tuple[int, int, int]], row: int) -> np.ndarray:
    """The reply bits of a row in the order in which its values were sent."""
    own = {r["piece"]: r["bits"] for r in replies.to_pylist() if r["row"] == row}
    parts = [np.unpackbits(np.frombuffer(own[piece], np.uint8), count=high - low) for piece, low, high in sent]
    return np.concatenate(parts).astype(bool) if parts else np.zeros(0, bool)


def _schema(ddl: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in ddl.split(", "))])


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Cut every word out of a document that lies in a window which an earlier document holds too.

    A window is 13 consecutive words; earlier means a smaller `doc_id`. Reads `doc_id` and
    `text`, and returns `doc_id`, `n_words`, `n_removed` and `kept_text`, the words that stay
    with single spaces between them. All windows are judged on the input. A null text has no
    words. Rows without an id count as later than all others; rows that share an id, such as
    repeated rows, do not count as earlier than each other.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    blocks, pieces = -(-total // BLOCK_BYTES), -(-total // PIECE_COUNTERS)
    width = min(2**64 // pieces + 1, 2**64 - 1)
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int"))

    def sketch(rows: pa.Table) -> pa.Table:
        own, out = _Block(rows, pieces), []
        for row in range(SKETCH_ROWS):
            counters, _, counts = own.row_counters(row)
            for piece, low, high in _cut(counters, PIECE_COUNTERS):
                place = (counters[low:high] % np.uint64(PIECE_COUNTERS)).astype(np.uint32)
                out.append({"piece": piece, "block": rows.column("block")[0].as_py(), "row": row, "n": high - low,
                            "first": _planes(np.diff(place, prepend=np.uint32(0))), "second": np.packbits(counts[low:high] > 1).tobytes()})
        return pa.Table.from_pylist(out, _schema(SENT))

    def merge(parts: pa.Table) -> pa.Table:
        once, twice = np.zeros(PIECE_COUNTERS, bool), np.zeros(PIECE_COUNTERS, bool)
        parts = parts.to_pylist()
        for part in parts:
            place = np.cumsum(_values(part["first"], np.uint32), dtype=np.uint32)
            twice[place] |= once[place] | np.unpackbits(np.frombuffer(part["second"], np.uint8), count=part["n"]).astype(bool)
            once[place] = True
        return pa.Table.from_pylist([{"block": part["block"], "row": part["row"], "piece": part["piece"], "bits": np.packbits(
            twice[np.cumsum(_values(part["first"], np.uint32), dtype=np.uint32)]).tobytes()} for part in parts], _schema(REPLY))

    def estimated(own: _Block, replies: pa.Table) -> np.ndarray:
        return own.repeated({row: _by_row(replies, _cut(own.row_counters(row)[0], PIECE_COUNTERS), row) for row in range(SKETCH_ROWS)})

    def send_repeated(rows: pa.Table, replies: pa.Table) -> pa.Table:
        own, out = _Block(rows, pieces), []
        keys, _ = own.exact_keys(estimated(own, replies))
        for piece, low, high in _cut(own.name[keys], width):
            part = keys[low:high]
            out.append({"piece": piece, "block": rows.column("block")[0].as_py(), "row": SKETCH_ROWS, "n": high - low, "first": own.name[part].tobytes(),
                        "second": own.check[part].tobytes(), "third": _planes(own.doc_id[own.owner[part]])})
        return pa.Table.from_pylist(out, _schema(SENT))

    def group(parts: pa.Table) -> pa.Table:
        parts = parts.to_pylist()
        name = np.concatenate([np.frombuffer(part["first"], np.uint64) for part in parts])
        check = np.concatenate([np.frombuffer(part["second"], np.uint32) for part in parts])
        least = np.concatenate([_values(part["third"], np.int64) for part in parts])
        order = np.lexsort((least, check, name))
        new = np.ones(len(order), bool)
        new[1:] = (name[order][1:] != name[order][:-1]) | (check[order][1:] != check[order][:-1])
        earliest = np.empty(len(order), np.int64)
        earliest[order] = least[order][np.flatnonzero(new)[np.cumsum(new) - 1]]
        ends = np.cumsum([part["n"] for part in parts])
        return pa.Table.from_pylist([{"block": part["block"], "row": part["row"], "piece": part["piece"], "bits": np.packbits(
            (earliest < least)[end - part["n"] : end]).tobytes()} for part, end in zip(parts, ends)], _schema(REPLY))

    def remove(rows: pa.Table, replies: pa.Table) -> pa.Table:
        own = _Block(rows, pieces)
        chosen = estimated(own, replies)
        keys, key = own.exact_keys(chosen)
        elsewhere = _by_row(replies, _cut(own.name[keys], width), SKETCH_ROWS)
        later = own.doc_id[own.owner[chosen]] > own.doc_id[own.owner[keys]][key]
        cut = own.start[chosen[elsewhere[key] | later]]
        change = np.zeros(own.first[-1] + 1, np.int64)
        np.add.at(change, cut, 1)
        np.add.at(change, cut + WINDOW_WORDS, -1)
        stays = np.cumsum(change)[:-1] == 0
        kept, counts, removed = [], np.diff(own.first), []
        for low, high, text in zip(own.first[:-1], own.first[1:], own.rows.column("text")):
            words, stay = text.as_py().encode().split(), stays[low:high]
            removed.append(int((~stay).sum()))
            kept.append(b" ".join(compress(words, stay.tolist()) if removed[-1] else words).decode())
        return pa.table({"doc_id": own.rows.column("doc_id"), "n_words": counts, "n_removed": pa.array(removed, pa.int64()), "kept_text": pa.array(kept, pa.string())})

    # One job from here on, so that all passes read the same exchange of the texts.
    answered = dealt.groupBy("block").applyInArrow(sketch, SENT).groupBy("piece").applyInArrow(merge, REPLY)
    exact = dealt.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(send_repeated, SENT).groupBy("piece").applyInArrow(group, REPLY)
    return dealt.groupBy("block").cogroup(answered.union(exact).groupBy("block")).applyInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept_text string")


def deduplicated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document after passages of earlier documents are cut out."""
    return remove_repeated_passages(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
