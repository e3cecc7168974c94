"""Pack tokenised documents into fixed-length sequences along a space-filling curve.

Each document becomes a hashed word vector, which is projected to a few dimensions. Documents
are range-sorted by their position on a Hilbert curve through that space, so that a sequence
holds documents that are alike, and each sorted partition is cut into full sequences.
"""

from __future__ import annotations

import base64
import itertools
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.catalog import read_table
from tripspark.llm.words import find_words, slices

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
DIMENSIONS, BITS, FEATURES = 4, 8, 4096
CACHED_CHUNKS = 400_000
#: Text in one range of the curve, and documents sampled to find where the ranges end: per range, and at most.
RANGE_BYTES = 16 << 20
SAMPLED_PER_RANGE, MOST_SAMPLED = 50, 1_000_000
# The marker of the vocabulary that is one token wherever it stands in a text.
MARKER, MARKER_ID = "<|endoftext|>", 50256

# The split pattern of the byte-level vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as the pattern's \s has it.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Tokens never reach from other characters into white space, so these chunks are encoded apart.
_CHUNK = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")


@lru_cache(maxsize=2)
def _encoding(ranks_file: str):
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), {}


def encode(text: str, ranks_file: str) -> np.ndarray:
    """Token ids of a text. Ids of recent chunks (a word with the blanks before it) are reused."""
    if MARKER in text:
        parts = [encode(part, ranks_file) for part in text.split(MARKER)]
        return np.concatenate([parts[0], *[np.append(np.uint32(MARKER_ID), part) for part in parts[1:]]])
    encoding, known = _encoding(ranks_file)
    chunks = _CHUNK.findall(text)
    if len(known) > CACHED_CHUNKS:
        known.clear()
    for chunk in set(chunks).difference(known):
        known[chunk] = encoding.encode_ordinary(chunk)
    return np.fromiter(itertools.chain.from_iterable(map(known.__getitem__, chunks)), np.uint32)


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of each row of `points`, whose coordinates have `bits` bits."""
    axes = [column.astype(np.int64) for column in points.T]
    count = len(axes)
    for bit in reversed(range(1, bits)):
        high, low = 1 << bit, (1 << bit) - 1
        for i in range(count):
            inside = (axes[i] & high) != 0
            swap = np.where(inside, 0, (axes[0] ^ axes[i]) & low)
            axes[0] = np.where(inside, axes[0] ^ low, axes[0] ^ swap)
            axes[i] = axes[i] ^ swap
    for i in range(1, count):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros(len(points), np.int64)
    for bit in reversed(range(1, bits)):
        turn = np.where(axes[-1] & (1 << bit), turn ^ ((1 << bit) - 1), turn)
    key = np.zeros(len(points), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            key = (key << 1) | (((axis ^ turn) >> bit) & 1)
    return key


@lru_cache(maxsize=1)
def _projection() -> np.ndarray:
    return np.random.default_rng(11).standard_normal((FEATURES, DIMENSIONS))


def curve_keys(texts: pa.Array) -> np.ndarray:
    """Hilbert key of each text's hashed word vector; texts without words share one key."""
    words = find_words(texts)
    features = (words.hashes() % np.uint64(FEATURES)).astype(np.int64)
    sums = np.zeros((len(features) + 1, DIMENSIONS))
    np.cumsum(_projection()[features], axis=0, out=sums[1:])
    places = sums[words.first[1:]] - sums[words.first[:-1]]
    length = np.linalg.norm(places, axis=1, keepdims=True)
    unit = np.divide(places, length, out=np.zeros_like(places), where=length > 0)
    return hilbert_key(np.minimum((unit + 1) / 2 * (1 << BITS), (1 << BITS) - 1).astype(np.int64))


def ranges_of(places: np.ndarray, ids: np.ndarray, ends: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The range of each (place, id): how many of the sorted `ends` lie at or before it."""
    is_end = np.arange(len(ends[0]) + len(places)) < len(ends[0])
    order = np.lexsort((~is_end, np.concatenate([ends[1], ids]), np.concatenate([ends[0], places])))
    found = np.empty(len(order), np.int32)
    found[order] = np.cumsum(is_end[order])
    return found[len(ends[0]) :]


class _Packer:
    """Fills sequences one after another and hands out the pieces of those that are complete."""

    def __init__(self, first_sequence: int):
        self.sequence, self.filled, self.open, self.ready = first_sequence, 0, [], []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        start = 0
        while start < len(ids):
            part = ids[start : start + SEQUENCE_TOKENS - self.filled]
            self.open.append((doc_id, start, part, len(ids)))
            self.filled, start = self.filled + len(part), start + len(part)
            if self.filled == SEQUENCE_TOKENS:
                self.close(SEQUENCE_TOKENS)

    def close(self, size: int) -> None:
        """Complete a sequence with the first `size` open tokens; the rest stays open."""
        offset, rest = 0, []
        for doc_id, start, ids, total in self.open:
            part = ids[: size - offset]
            if len(part):
                self.ready.append((doc_id, start, len(part), part.tobytes(), total, self.sequence, offset))
            if len(part) < len(ids):
                rest.append((doc_id, start + len(part), ids[len(part) :], total))
            offset += len(part)
        self.open, self.filled, self.sequence = rest, self.filled - size, self.sequence + 1

    def finish(self) -> None:
        """Cut what is left into sequences whose lengths are powers of two, which need no padding."""
        while self.filled:
            self.close(1 << (self.filled.bit_length() - 1))


def pack_documents(documents: DataFrame, ranks_file: str) -> DataFrame:
    """Cut all documents into pieces and lay them gaplessly into sequences of at most 2048 tokens.

    Reads `doc_id` and `text` (null: empty) and ignores other columns. A document is its
    tokens and an end mark. Returns one row per piece: `doc_id`, `start` (the document's
    tokens before it), `length`, `ids` (little-endian unsigned 32-bit), `doc_tokens`,
    `sequence_id` and `offset` in the sequence. Repeated documents are packed each time.
    Equal curve keys are ordered by id, so copies of one text spread over many tasks. Where the
    ranges of the curve end is learned from a sample of the documents; every document is packed.
    """

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array(curve_keys(part.column("text"))), part.column("doc_id").fill_null(-1)], ["place", "doc_id"])

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            places = curve_keys(part.column("text"))
            own = ranges_of(places, part.column("doc_id").fill_null(-1).to_numpy(), ends)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(places), pa.array(own)], ["doc_id", "text", "place", "range"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(TaskContext.get().partitionId() << 40)
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

        def ready() -> pa.RecordBatch:
            columns = zip(*packer.ready) if packer.ready else [()] * len(names)
            batch = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
            packer.ready = []
            return batch

        for part in slices(batches):
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                packer.add(doc_id, np.append(encode(text or "", ranks_file), np.uint32(END_OF_DOCUMENT)))
            yield ready()
        packer.finish()
        yield ready()

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    total = rows.agg(F.count("*").alias("rows"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("size")).first()
    ranges = total["size"] // RANGE_BYTES + 1
    share = min(1.0, min(SAMPLED_PER_RANGE * ranges, MOST_SAMPLED) / max(total["rows"], 1))
    found = rows.sample(share, 7).mapInArrow(sampled, "place long, doc_id long").orderBy("place", "doc_id").toPandas() if ranges > 1 else None
    cuts = np.arange(1, ranges) * len(found) // ranges if ranges > 1 else np.arange(0)
    ends = tuple(found[name].to_numpy(np.int64)[cuts] if ranges > 1 else np.zeros(0, np.int64) for name in ("place", "doc_id"))
    placed = rows.mapInArrow(locate, "doc_id long, text string, place long, range int")
    ordered = placed.repartitionById(ranges, "range").sortWithinPartitions("place", "doc_id").select("doc_id", "text")
    return ordered.mapInArrow(fill, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def default_ranks_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack every document, and return where each piece lies with a checksum of its tokens."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), default_ranks_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
