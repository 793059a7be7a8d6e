"""Report jobs against their reference SQL at sf0.01."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from monthcast.plans import reporting as rep
from monthcast.plans.context import Context
from monthcast.sources import sinks
from tests.oracle import assert_matches

CASES = [
    ("monthly_forecast_summary", rep.MONTHLY_FORECAST_SUMMARY_SQL),
    ("series_forecast_summary", rep.SERIES_FORECAST_SUMMARY_SQL),
    ("forecast_yoy", rep.FORECAST_YOY_SQL),
    ("annual_forecast_vs_budget", rep.ANNUAL_FORECAST_VS_BUDGET_SQL),
    ("top_contributors", rep.TOP_CONTRIBUTORS_SQL),
    ("top_segments", rep.TOP_SEGMENTS_SQL),
    ("forecast_export_csv", rep.FORECAST_EXPORT_CSV_SQL),
    ("monthly_forecast_vs_budget", rep.MONTHLY_FORECAST_VS_BUDGET_SQL),
    ("actual_forecast_trend", rep.ACTUAL_FORECAST_TREND_SQL),
    ("what_if_scenario", rep.WHAT_IF_SCENARIO_SQL),
    ("forecast_breakdown", rep.FORECAST_BREAKDOWN_SQL),
    ("dimension_values", rep.DIMENSION_VALUES_SQL),
    ("report_slice", rep.REPORT_SLICE_SQL),
    ("budget_backtest", rep.BUDGET_BACKTEST_SQL),
    ("forecast_revisions", rep.FORECAST_REVISIONS_SQL),
    ("forecast_report_mart", rep.FORECAST_REPORT_MART_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_matches(getattr(rep, name)(spark, sf001), sf001, sql)


def test_forecast_revisions_on_odd_rows(spark):
    import os

    from tests.conftest import data_root

    odd = os.path.join(data_root(), "odd")
    assert_matches(rep.forecast_revisions(spark, odd), odd, rep.FORECAST_REVISIONS_SQL)


def test_forecast_revisions_statuses(spark, sf001):
    rows = rep.forecast_revisions(spark, sf001).collect()
    status = {r["status"] for r in rows}
    assert status <= {"BOTH", "NEW", "DROPPED"}
    for r in rows:
        if r["status"] == "BOTH":
            assert r["change"] == r["latest"] - r["previous"]


def test_forecast_revisions_count_a_copied_row_once(spark):
    from decimal import Decimal

    from monthcast.operators import reports

    # Made-up published rows: run r2 repeats one row exactly and adds a new series-month.
    rows = [("r1", "U", "P", 202601, Decimal("100.00")), ("r1", "U", "P", 202602, Decimal("50.00")),
            ("r2", "U", "P", 202601, Decimal("120.00")), ("r2", "U", "P", 202601, Decimal("120.00")),
            ("r2", "V", "P", 202601, Decimal("7.00"))]
    fc = spark.createDataFrame(rows, "forecast_run_id string, unit_code string, category string, "
                                     "target_period int, forecast decimal(18,2)")
    got = {(r["unit_code"], r["target_period"]): r for r in reports.forecast_revisions(fc, "r2", "r1").collect()}
    assert got[("U", 202601)]["latest"] == Decimal("120.00") and got[("U", 202601)]["change"] == Decimal("20.00")
    assert got[("U", 202601)]["pct_change"] == 0.2
    assert got[("U", 202602)]["status"] == "DROPPED" and got[("V", 202601)]["status"] == "NEW"


def test_report_mart_adds_up_and_is_replaced_by_run(spark, sf0001):
    ctx = Context(spark, sf0001)
    built = rep.build_report_mart(ctx)
    # Reading the mart moves none of its rows: a run can hold more of them than one task should.
    assert "SortMergeJoin" not in built._jdf.queryExecution().executedPlan().toString()
    first = built.checkpoint()
    rows, runs = first.count(), [r[0] for r in first.select("model_run_id").distinct().collect()]
    key = ["model_run_id", "unit_code", "category", "anchor_seq", "horizon"]
    whole = ctx.predictions.distinct().groupBy(*key).agg(F.sum("y_pred").alias("whole"), F.count("*").alias("copies"))
    parts = first.groupBy(*key).agg(F.sum("forecast").alias("parts"), F.count("*").alias("n"), F.sum("share").alias("shares"))
    both = whole.join(parts, key, "full")
    assert both.filter("whole is null and parts is not null or whole is not null and parts is null").count() == 0
    assert both.filter("shares > 0 and abs(whole - parts) > 0.01 * n").count() == 0
    assert rep.build_report_mart(ctx, runs[:1]).count() < rows
    assert sinks.read_table(spark, ctx.path("report_mart")).count() == rows
    # The report reads the stored table and its segments add up to the run's total.
    total = rep.segment_accuracy(spark, sf0001).groupBy("model_run_id").agg(F.sum("forecast").alias("f"))
    known = first.filter("horizon = 1 and forecast is not null and actual is not null").groupBy("model_run_id").agg(F.sum("forecast").alias("g"))
    assert total.join(known, "model_run_id").filter("f = g").count() == len(runs) == total.count()
