"""Sharding, language identification and packing of small document tables made for the tests."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tripspark.llm import language, packing, sharding
from tripspark.llm.words import find_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, None, "s", len(t or "")) for i, t in enumerate(texts)], SCHEMA)


def test_words_are_runs_between_ascii_blanks():
    words = find_words(pa.array(["a b c\x0bD", None, "", " ß ", "ab"]))
    found = [bytes(words.data[s:e]).decode() for s, e in zip(words.start, words.end)]
    assert found == ["a", "b c", "D", "ß", "ab"]
    assert np.diff(words.first).tolist() == [3, 0, 0, 1, 1]
    same = find_words(pa.array(["x ab", "ab", "ba"])).hashes()
    assert same[1] == same[2] and len(set(same)) == 3


def test_a_new_shard_takes_rows_only_into_itself():
    keys = np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64)
    before, after = sharding.jump_hash(keys, 24), sharding.jump_hash(keys, 25)
    assert set(after[before != after]) == {24}
    assert abs((before != after).mean() - 1 / 25) < 0.01
    assert np.bincount(before, minlength=24).min() > 700


def test_slots_are_gapless_with_repeated_and_null_keys(spark):
    rows = documents(spark, ["x", None, "", "x"] * 50).union(documents(spark, ["x"] * 30)).union(
        spark.createDataFrame([(None, "y", None, None, None)] * 3, SCHEMA)).withColumnRenamed("source", "slot")
    found = sharding.assign_shards(rows, "doc_id", 5).collect()
    assert len(found) == 233
    for shard in range(5):
        slots = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert sharding.assign_shards(rows.limit(0), "doc_id").count() == 0


def test_written_shards_hold_every_row(spark, scratch):
    sharded = sharding.assign_shards(documents(spark, ["x"] * 40), "doc_id", 3)
    sharding.write_shards(sharded, scratch + "/shards")
    assert spark.read.parquet(scratch + "/shards").count() == 40


def test_languages_are_learned_and_odd_texts_get_none(spark):
    known = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "fr"), ("x", None)], "text string, lang string")
    profiles = language.learn_profiles(known)
    assert sorted(profiles) == ["de", "en"]
    texts = ["and the cat", "UND DIE KATZE", None, "", "123 !?", "the " * 20_000]
    found = language.predict_language(documents(spark, texts).withColumnRenamed("source", "score"), profiles).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found] == ["en", "de", "und", "und", "und", "en"]
    assert all(0 <= r["score"] <= 1 for r in found)
    assert {r["lang_pred"] for r in language.predict_language(documents(spark, texts), {}).collect()} == {"und"}


def test_held_out_accuracy(spark, sf_mid):
    found = language.document_languages(spark, sf_mid).join(spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "lang"), "doc_id")
    tested = found.where("held_out").collect()
    assert len(tested) > 100
    assert np.mean([r["lang"] == r["lang_pred"] for r in tested]) > 0.95


def test_the_curve_visits_neighbours_and_every_cell():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = packing.hilbert_key(grid, 3)
    assert sorted(keys) == list(range(512))
    assert set(np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    return Tokenizer.from_file(folder + "/byte_bpe_50k.json")


@pytest.mark.parametrize("range_bytes", [1 << 24, 3000])
def test_every_token_lies_in_one_piece(spark, tokenizer, monkeypatch, range_bytes):
    monkeypatch.setattr(packing, "RANGE_BYTES", range_bytes)
    texts = ["one two  three\n\n four  five  x it's\x1c !\x85y", None, "", "the cat " * 3000, "<|endoftext|> ok", "two <|endoftext|><|endoftext|>", " lead", "trail  "] + ["copy of a line"] * 300
    pieces = packing.pack_documents(documents(spark, texts), packing.default_ranks_file()).toPandas()
    for doc_id, text in enumerate(texts):
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert own.start.tolist() == np.concatenate([[0], np.cumsum(own.length)[:-1]]).tolist()
        assert set(own.doc_tokens) == {len(ids)}
    for _, own in pieces.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own.offset.tolist() == np.concatenate([[0], np.cumsum(own.length)[:-1]]).tolist()
        total = own.length.sum()
        assert total <= 2048 and total & (total - 1) == 0
    assert zlib.crc32(pieces.ids[0]) >= 0
    assert packing.pack_documents(documents(spark, ["x"]).limit(0), packing.default_ranks_file()).count() == 0
