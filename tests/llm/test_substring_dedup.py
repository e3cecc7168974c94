"""Passage removal against brute force over small documents made for the tests."""

import random
import re

import pytest

from tripspark.llm import substring_dedup


def brute(rows):
    documents = [(doc_id if doc_id is not None else 2**62, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text in rows]
    earliest = {}
    for doc_id, words in documents:
        for i in range(len(words) - 12):
            window = tuple(words[i:i + 13])
            earliest[window] = min(earliest.get(window, doc_id), doc_id)
    out = []
    for (doc_id, words), (own_id, _) in zip(documents, rows):
        gone = {i + k for i in range(len(words) - 12) if earliest[tuple(words[i:i + 13])] < doc_id for k in range(13)}
        out.append((own_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("block,piece", [(8 << 20, 1 << 25), (3_000, 1 << 12)])
def test_result_equals_brute_force(spark, monkeypatch, block, piece):
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", block)
    monkeypatch.setattr(substring_dedup, "PIECE_COUNTERS", piece)
    random.seed(2)
    vocabulary = [f"w{i}é" for i in range(300)]
    passages = [random.choices(vocabulary, k=k) for k in (12, 13, 14, 30, 60)]
    rows = [(900, None), (901, ""), (902, "x"), (None, " ".join(passages[3])), (None, " ".join(passages[3])), (903, "a " * 400)]
    for doc_id in range(150):
        words = random.choices(vocabulary, k=random.randrange(40))
        for _ in range(random.randrange(3)):
            at = random.randrange(len(words) + 1)
            words[at:at] = random.choice(passages)
        rows.append((doc_id, random.choice([" ", "\n", " \t "]).join(words)))
    rows += [rows[30], rows[30], (500, rows[40][1])]
    documents = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, block int").repartition(3)
    assert sorted(map(tuple, substring_dedup.remove_repeated_passages(documents).collect()), key=str) == brute(rows)


def test_empty_table(spark):
    assert substring_dedup.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
