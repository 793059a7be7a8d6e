"""Diagnostic, check and run-record jobs against their reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from monthcast.operators import diagnostics
from monthcast.plans import diagnosing as dg
from tests.oracle import assert_matches

CASES = [
    ("accuracy_by_family", dg.ACCURACY_BY_FAMILY_SQL),
    ("accuracy_by_horizon", dg.ACCURACY_BY_HORIZON_SQL),
    ("champion_accuracy", dg.CHAMPION_ACCURACY_SQL),
    ("worst_series", dg.WORST_SERIES_SQL),
    ("worst_predictions", dg.WORST_PREDICTIONS_SQL),
    ("prediction_profile", dg.PREDICTION_PROFILE_SQL),
    ("scale_check", dg.SCALE_CHECK_SQL),
    ("residual_distribution", dg.RESIDUAL_DISTRIBUTION_SQL),
    ("series_errors", dg.SERIES_ERRORS_SQL),
    ("overall_accuracy", dg.OVERALL_ACCURACY_SQL),
    ("errors_by_group", dg.ERRORS_BY_GROUP_SQL),
    ("top_series_by_error", dg.TOP_SERIES_BY_ERROR_SQL),
    ("priority_series", dg.PRIORITY_SERIES_SQL),
    ("series_health", dg.SERIES_HEALTH_SQL),
    ("orphan_predictions", dg.ORPHAN_PREDICTIONS_SQL),
    ("backtest_coverage", dg.BACKTEST_COVERAGE_SQL),
    ("forecast_eligibility_check", dg.FORECAST_ELIGIBILITY_CHECK_SQL),
    ("negative_bounds", dg.NEGATIVE_BOUNDS_SQL),
    ("forecast_profile", dg.FORECAST_PROFILE_SQL),
    ("latest_run", dg.LATEST_RUN_SQL),
    ("model_run_summary", dg.MODEL_RUN_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_matches(getattr(dg, name)(spark, sf001), sf001, sql)


def test_run_coverage_counts(spark, sf001):
    rows = {r["table_name"]: r for r in dg.run_coverage(spark, sf001).collect()}
    assert set(rows) == {"ACTUALS", "BUDGET", "MIX", "TRAINING_SET"}
    assert all(r["run_rows"] > 0 and r["current_rows"] >= r["run_rows"] for r in rows.values())
    assert rows["TRAINING_SET"]["horizons"] == 12


def test_segment_split_accuracy_counts_unmixed_segments(spark):
    # Made-up split rows and monthly aggregate: segment C booked revenue but has no share.
    split = spark.createDataFrame(
        [("U", "P", 80, "A", 60.0), ("U", "P", 80, "B", 40.0)],
        "unit_code string, category string, target_seq int, segment string, forecast_seg double")
    cube = spark.createDataFrame(
        [("U", "P", "A", 80, 50.0), ("U", "P", "C", 80, 10.0), ("U", "P", "A", 81, 99.0), ("V", "P", "A", 80, 7.0)],
        "unit string, category string, segment string, seq int, net double")
    got = {r["segment"]: r for r in diagnostics.segment_split_accuracy(split, cube).collect()}
    assert set(got) == {"A", "B", "C"}
    assert float(got["A"]["abs_error"]) == 10.0 and float(got["B"]["actual"]) == 0.0
    assert float(got["C"]["forecast"]) == 0.0 and got["C"]["wape"] == 1.0
    assert got["B"]["wape"] is None
