import pytest

from tests.compare import assert_same_rows
from tripspark.plans import features as plans

CASES = [
    (plans.engineer_features, plans.ENGINEER_FEATURES_SQL),
    (plans.pickup_time_features, plans.PICKUP_TIME_FEATURES_SQL),
    (plans.federal_holiday_flag, plans.FEDERAL_HOLIDAY_FLAG_SQL),
    (plans.location_features, plans.LOCATION_FEATURES_SQL),
    (plans.flag_features, plans.FLAG_FEATURES_SQL),
    (plans.interaction_features, plans.INTERACTION_FEATURES_SQL),
    (plans.clip_features, plans.CLIP_FEATURES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_feature_query_matches_reference(spark, sf_mid, query, sql):
    assert_same_rows(query(spark, sf_mid), sql, sf_mid)
