"""Feature distances and grouped medians against NumPy, on small tables made for the tests."""

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tripspark.operators.drift import feature_distances
from tripspark.plans import jobs, profiling


def test_distances_equal_brute_force_in_both_directions(spark):
    rng = np.random.default_rng(2)
    left = [(float(x), str(c), None, int(n)) for x, c, n in zip(rng.normal(size=700).round(1), rng.integers(0, 6, 700), rng.integers(0, 3, 700))]
    right = [(float(x), str(c), 1.0, int(n)) for x, c, n in zip(rng.normal(0.4, 1, 90).round(1), rng.integers(3, 9, 90), rng.integers(5, 8, 90))]
    left[0], right[0] = (float("nan"), None, None, None), (None, "x", float("nan"), None)
    schema = "x double, c string, gone double, n int"
    a, b = spark.createDataFrame(left, schema), spark.createDataFrame(right, schema)

    def values(rows, i):
        return [r[i] for r in rows if r[i] is not None and r[i] == r[i]]

    def largest(i):
        one, two = np.sort(values(left, i)), np.sort(values(right, i))
        points = np.concatenate([one, two])
        return np.abs(np.searchsorted(one, points, "right") / len(one) - np.searchsorted(two, points, "right") / len(two)).max()

    shares = [np.array([values(side, 1).count(c) for c in [*map(str, range(9)), "x"]]) / len(values(side, 1)) for side in (left, right)]
    wanted = {"x": largest(0), "c": np.abs(shares[0] - shares[1]).sum() / 2, "n": 1.0}
    found = {r.feature: r for r in feature_distances(a, b, ["x", "c", "gone", "n"]).collect()}
    back = {r.feature: r.distance for r in feature_distances(b, a, ["x", "c", "gone", "n"]).collect()}
    for feature, distance in wanted.items():
        assert found[feature].distance == pytest.approx(distance, abs=1e-12) and back[feature] == pytest.approx(distance, abs=1e-12)
    assert (found["gone"].left_rows, found["gone"].right_rows, found["gone"].distance) == (0, 89, None)


def test_zone_speeds_match_reference(spark, sf_small):
    assert_same_rows(profiling.zone_speed_profile(spark, sf_small), profiling.ZONE_SPEED_PROFILE_SQL, sf_small, rel=1e-9)


@pytest.mark.parametrize("query,statement", [(profiling.weather_slowdown, profiling.WEATHER_SLOWDOWN_SQL), (jobs.cleaning_impact, jobs.CLEANING_IMPACT_SQL)])
def test_weather_speeds_and_cleaning_counts_match_reference(spark, sf_small, query, statement):
    assert_same_rows(query(spark, sf_small), statement, sf_small, rel=1e-9)
