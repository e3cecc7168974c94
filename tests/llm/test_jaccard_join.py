"""Near-duplicate groups against brute force over small documents made for the tests."""

import random
import re

import pytest

from tripspark.llm import jaccard_join
from tripspark.llm.graph import components


def brute(rows):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                root = [root[j] if r == root[i] else r for r in root]
    ids = [doc_id for doc_id, _ in rows]
    return sorted((d, len(s), min(i for i, r in zip(ids, root) if r == own)) for d, s, own in zip(ids, sets, root))


def made_up_rows():
    random.seed(5)
    vocabulary = [f"w{i}" for i in range(60)]
    rows = [(1000, None), (1001, ""), (1002, " \t"), (1003, "one"), (1004, "ONE"), (1005, "a b c d"), (1006, "a  b\nc d"), (1007, "Ünï x"), (1008, "ünï x")]
    for group in range(25):
        words = random.choices(vocabulary, k=random.choice([6, 20, 60]))
        for _ in range(random.choice([1, 2, 3, 25])):
            copy = list(words)
            for _ in range(random.choice([0, 1, 1, 2, 3])):
                copy[random.randrange(len(copy))] = random.choice(vocabulary)
            rows.append((len(rows), " ".join(copy)))
    return rows + [rows[20], rows[20]]


@pytest.mark.parametrize("block,fragment", [(1_000, 2_000_000), (7, 500)])
def test_components_equal_brute_force(spark, monkeypatch, block, fragment):
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(jaccard_join, "FRAGMENT_SHINGLES", fragment)
    rows = made_up_rows()
    documents = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, root int, size int").repartition(5)
    assert sorted(map(tuple, jaccard_join.link_documents(documents).collect())) == brute(rows)


def test_one_document_of_each_group_stays(spark):
    rows = [(1, "a b c d e f"), (2, "a b c d e f"), (2, "a b c d e f"), (3, "x"), (3, "x"), (None, "a b c d e f"), (None, "q"), (None, "q"), (4, None), (5, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(str, map(tuple, jaccard_join.keep_one_of_each(documents).collect()))) == ["(1, 'a b c d e f')", "(3, 'x')", "(4, None)", "(5, None)", "(None, 'a b c d e f')", "(None, 'q')"]
    assert jaccard_join.link_documents(documents.limit(0)).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)}
