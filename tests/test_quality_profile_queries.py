import pytest

from tests.compare import assert_same_rows
from tripspark.plans import profiling, quality

CASES = [
    (quality.missing_value_report, quality.MISSING_VALUE_REPORT_SQL),
    (quality.duplicate_row_count, quality.DUPLICATE_ROW_COUNT_SQL),
    (quality.negative_duration_count, quality.NEGATIVE_DURATION_COUNT_SQL),
    (quality.invalid_time_sequence_count, quality.INVALID_TIME_SEQUENCE_COUNT_SQL),
    (quality.invalid_coordinate_counts, quality.INVALID_COORDINATE_COUNTS_SQL),
    (quality.unexpected_flag_values, quality.UNEXPECTED_FLAG_VALUES_SQL),
    (quality.quality_report, quality.QUALITY_REPORT_SQL),
    (quality.zero_distance_count, quality.ZERO_DISTANCE_COUNT_SQL),
    (profiling.column_overview, profiling.COLUMN_OVERVIEW_SQL),
    (profiling.describe_columns, profiling.DESCRIBE_COLUMNS_SQL),
    (profiling.value_counts, profiling.VALUE_COUNTS_SQL),
    (profiling.pickups_by_time, profiling.PICKUPS_BY_TIME_SQL),
    (profiling.median_duration_by_time, profiling.MEDIAN_DURATION_BY_TIME_SQL),
    (profiling.histograms, profiling.HISTOGRAMS_SQL),
    (profiling.box_stats, profiling.BOX_STATS_SQL),
    (profiling.correlation_matrix, profiling.CORRELATION_MATRIX_SQL),
    (profiling.distance_density, profiling.DISTANCE_DENSITY_SQL),
    (profiling.preview_rows, profiling.PREVIEW_ROWS_SQL),
    (profiling.distance_duration_points, profiling.DISTANCE_DURATION_POINTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference(spark, sf_mid, query, sql):
    assert_same_rows(query(spark, sf_mid), sql, sf_mid, rel=1e-7, abs_tol=1e-9)
