"""As-of matching against brute force, on points and marks made for the tests."""

import random

from tripspark.operators.asof import latest_at_or_before


def test_latest_marks_equal_brute_force(spark):
    random.seed(3)
    points = [(random.choice("aab") if i else None, random.randrange(400)) for i in range(500)] + [("a", None)]
    marks = [(random.choice("aac"), random.randrange(50, 400)) for _ in range(60)]
    schema = "name string, at int"
    found = latest_at_or_before(spark.createDataFrame(points, schema), spark.createDataFrame(marks, schema), ["name"], "at")
    wanted = {(n, t): max((m for k, m in marks if k == n and m <= t), default=None) for n, t in points if n and t is not None}
    assert sorted(map(tuple, found.collect()), key=str) == sorted(((*key, m) for key, m in wanted.items()), key=str)
    alone = latest_at_or_before(spark.createDataFrame(points, schema), spark.createDataFrame(marks, schema), [], "at")
    assert {r["at"]: r["latest"] for r in alone.collect()} == {t: max((m for _, m in marks if m <= t), default=None) for _, t in points if t is not None}
