"""Benchmark passages planted in documents made for the tests, against a brute-force search."""

import random
from collections import Counter

from tripspark.llm.decontamination import find_passages, remove_contaminated


def similarity(a, b):
    a, b = (Counter(tuple(x[i:i + 5]) for i in range(len(x) - 4)) for x in (a, b))
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def brute(documents, items):
    found = {}
    for doc_id, text in documents:
        words = (text or "").lower().split()
        for item_id, item in items:
            own = (item or "").lower().split()
            if len(own) >= 5:
                best = max((similarity(words[i:i + len(own)], own) for i in range(len(words))), default=0)
                if best >= 0.75:
                    found[doc_id, item_id] = round(best, 9)
    return found


def test_planted_passages_are_found(spark):
    random.seed(3)
    vocabulary = [f"w{i}" for i in range(400)]
    items = [(i, " ".join(random.choices(vocabulary, k=15 + 3 * i))) for i in range(12)]
    documents = []
    for doc_id in range(120):
        words = random.choices(vocabulary, k=80)
        if doc_id % 3 == 0:
            leak = items[doc_id % 12][1].upper().split()
            if doc_id % 2:
                leak[random.randrange(len(leak))] = "changed"
            words[40:40] = leak
        documents.append((doc_id, "\n ".join(words)))
    documents += [(500, None), (501, ""), (502, "short"), (503, items[5][1] * 2 + " tail"), (504, ("a b c d e f " * 30_000).strip())]
    items += [(90, None), (91, "two words"), (92, "a b c d e f a b c d e f")]
    rows = spark.createDataFrame([(i, t, "x") for i, t in documents], "doc_id long, text string, words string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): round(r["similarity"], 9) for r in find_passages(rows, benchmark).collect()}
    small = [d for d in documents if d[0] != 504]
    assert {k: v for k, v in found.items() if k[0] != 504} == brute(small, items)
    assert found[504, 92] == 1
    clean = remove_contaminated(rows, benchmark)
    assert clean.columns == rows.columns
    assert {r["doc_id"] for r in clean.collect()} == {d for d, _ in documents} - {d for d, _ in found}
    assert find_passages(rows, benchmark.limit(0)).count() == 0 and find_passages(rows.limit(0), benchmark).count() == 0


def test_long_items_quoted_in_part_or_in_another_order_are_found(spark):
    random.seed(5)
    items = [(i, [f"w{random.randrange(10**6)}" for _ in range(200 if i % 2 else 59)]) for i in range(60)]
    documents = []
    for i, words in items:
        # A changed end of one repeated word, of other words, or the halves swapped.
        end = len(words) * (7 if i % 2 == 0 else 8) // 59
        changed = [["same"] * end, [f"x{random.randrange(10**6)}" for _ in range(end)]][i // 2 % 2]
        leak = words[:-end] + changed if i % 3 else words[len(words) // 2:] + words[:len(words) // 2]
        documents.append((i, " ".join(["before"] * 20 + leak + ["after"] * 20)))
    items = [(i, " ".join(words)) for i, words in items]
    right = {pair: best for i in range(60) for pair, best in brute(documents[i:i + 1], items[i:i + 1]).items()}
    assert len(right) == 60 and sum(s <= 0.8 for s in right.values()) >= 30
    found = find_passages(spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]): round(r["similarity"], 9) for r in found.collect()} == right
