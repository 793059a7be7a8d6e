"""Preparation jobs against their reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from monthcast.plans import preparation as prep
from tests.oracle import assert_matches

CASES = [
    ("fiscal_month_table", prep.FISCAL_MONTH_TABLE_SQL),
    ("asof_month", prep.ASOF_MONTH_SQL),
    ("resolved_settings", prep.RESOLVED_SETTINGS_SQL),
    ("seeded_settings", prep.SEEDED_SETTINGS_SQL),
    ("facts_normalized", prep.FACTS_NORMALIZED_SQL),
    ("fact_load_validation", prep.FACT_LOAD_VALIDATION_SQL),
    ("source_coverage", prep.SOURCE_COVERAGE_SQL),
    ("active_unit_exclusions", prep.ACTIVE_UNIT_EXCLUSIONS_SQL),
    ("unit_monthly_net", prep.UNIT_MONTHLY_NET_SQL),
    ("unit_lookback_stats", prep.UNIT_LOOKBACK_STATS_SQL),
    ("unit_eligibility", prep.UNIT_ELIGIBILITY_SQL),
    ("eligibility_counts", prep.ELIGIBILITY_COUNTS_SQL),
    ("excluded_units_report", prep.EXCLUDED_UNITS_REPORT_SQL),
    ("unit_volatility", prep.UNIT_VOLATILITY_SQL),
    ("monthly_actuals", prep.MONTHLY_ACTUALS_SQL),
    ("monthly_budget", prep.MONTHLY_BUDGET_SQL),
    ("actuals_restatement_merge", prep.ACTUALS_RESTATEMENT_MERGE_SQL),
    ("segment_mix", prep.SEGMENT_MIX_SQL),
    ("mix_level_counts", prep.MIX_LEVEL_COUNTS_SQL),
    ("share_violations", prep.SHARE_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_matches(getattr(prep, name)(spark, sf001), sf001, sql)


def test_rule_rows_match(spark, sf001):
    df = prep.eligibility_rule_results(spark, sf001).select("run_id", "unit", "rule", "passed")
    assert_matches(df, sf001, prep.ELIGIBILITY_RULE_RESULTS_SQL)


def test_cube_is_reused_until_an_input_file_changes(spark, sf0001, tmp_path):
    import os
    import shutil

    from monthcast.plans.context import Context

    folder = tmp_path / "inputs"
    shutil.copytree(sf0001, folder)
    first = Context(spark, str(folder)).cube
    assert Context(spark, str(folder)).cube is first
    facts_path = folder / "revenue_facts.parquet"
    target = facts_path if facts_path.is_file() else next(p for p in facts_path.rglob("*.parquet"))
    st = os.stat(target)
    os.utime(target, ns=(st.st_atime_ns, st.st_mtime_ns + 1_000_000_000))
    rebuilt = Context(spark, str(folder)).cube
    assert rebuilt is not first
    assert rebuilt.count() == first.count()
