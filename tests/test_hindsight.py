"""Hindsight jobs against their reference SQL, and against plain loops over a few made-up rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from monthcast.operators import hindsight as ops
from monthcast.plans import hindsight
from monthcast.plans.context import Context
from tests.oracle import assert_matches

CASES = [
    ("interval_coverage", hindsight.INTERVAL_COVERAGE_SQL),
    ("bias_calibration", hindsight.BIAS_CALIBRATION_SQL),
    ("actuals_vintages", hindsight.ACTUALS_VINTAGES_SQL),
    ("eligibility_history", hindsight.ELIGIBILITY_HISTORY_SQL),
    ("segment_mix_history", hindsight.SEGMENT_MIX_HISTORY_SQL),
    ("segment_backtest_accuracy", hindsight.SEGMENT_BACKTEST_ACCURACY_SQL),
    ("blended_backtest", hindsight.BLENDED_BACKTEST_SQL),
    ("year_outlook", hindsight.YEAR_OUTLOOK_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_folder, folder, name, sql):
    path = data_folder(folder)
    assert_matches(getattr(hindsight, name)(spark, path), path, sql)


@pytest.fixture(scope="module")
def made_up(spark):
    """Predictions of two series whose errors change from month to month; one run is not registered."""
    rng = np.random.default_rng(4)
    rows = [(run, "7", category, anchor, horizon, anchor + horizon, float(rng.integers(-50, 900)), float(rng.integers(-50, 900)))
            for run in ("known", "stray") for category in ("A", "B") for anchor in range(10, 18) for horizon in (1, 2, 3)]
    rows += [rows[3], ("known", "7", "A", 18, 1, 19, None, 5.0), ("known", "7", "A", 19, 1, 20, 5.0, None)]
    frame = spark.createDataFrame(rows, "model_run_id string, unit_code string, category string, anchor_seq int, horizon int, "
                                  "target_seq int, y_true double, y_pred double")
    frame = frame.withColumns({c: frame[c].cast("decimal(18,2)") for c in ("y_true", "y_pred")})
    return rows[:-3], frame, spark.createDataFrame([("known",), ("unused",)], "model_run_id string")


def test_bands_use_only_errors_known_at_the_anchor(made_up):
    rows, frame, runs = made_up
    own = [r for r in rows if r[0] == "known"]
    for got in ops.interval_coverage(frame, runs).collect():
        inside, widths, informed = 0, [], 0
        for _, _, category, anchor, horizon, _, y, p in own:
            if horizon != got.horizon:
                continue
            errors = [abs(r[7] - r[6]) for r in own if r[2] == category and r[4] == horizon and r[5] <= anchor]
            w = np.percentile(errors, 90) if errors else 0.2 * abs(p)
            informed += bool(errors)
            lo, hi = max(0, p - w), p + w
            inside, widths = inside + (lo <= y <= hi), [*widths, hi - lo]
        assert (got.rows, got.from_errors, got.inside) == (len(widths), informed, inside)
        assert got.mean_width == pytest.approx(np.mean(widths)) and got.coverage == inside / len(widths)


def test_calibration_uses_no_actual_after_the_anchor(made_up):
    rows, frame, runs = made_up
    own = [r for r in rows if r[0] == "known"]

    def factor(upto):
        known = [r for r in own if r[5] <= upto]
        return sum(r[6] for r in known) / sum(r[7] for r in known) if known else 1.0

    total = sum(abs(r[6]) for r in own)
    off = [r[7] * factor(r[3]) - r[6] for r in own]
    [got] = ops.bias_calibration(frame, runs).collect()
    assert got.rows == len(own) and got.next_factor == pytest.approx(factor(99))
    assert got.calibrated_wape == pytest.approx(sum(map(abs, off)) / total) and got.calibrated_bias == pytest.approx(sum(off) / total)


def test_late_credits_and_loads_outside_the_calendar(spark):
    days = spark.createDataFrame([(dt.date(2024, m, d), 2024, m) for m in range(1, 6) for d in (1, 28)],
                                 "calendar_date date, fiscal_year int, fiscal_month int")
    months = spark.createDataFrame([(202400 + m, m, 2024, m) for m in range(1, 6)], "period int, seq int, fiscal_year int, fiscal_month int")
    line = lambda category, revenue, *loaded: ("7", category, 202401, revenue, dt.datetime(*loaded))
    facts = spark.createDataFrame([
        line("A", 100, 2023, 12, 1), line("A", -30, 2024, 3, 28, 23, 59), line(None, 5, 2030, 1, 1), line("B", 7, 2024, 1, 28)],
        "unit string, category string, period int, revenue int, loaded_at timestamp_ntz")
    facts = facts.withColumn("revenue", facts.revenue.cast("decimal(18,2)"))
    got = {r.age: (int(r.revenue_known), int(r.revenue_final), r.open_series) for r in ops.actuals_vintages(facts, days, months, 4).collect()}
    assert got == {1: (107, 82, 2), 2: (77, 82, 1), 3: (77, 82, 1)}


def test_the_latest_month_equals_the_current_run(spark, sf001):
    ctx = Context(spark, sf001)
    now = hindsight.segment_mix_history(spark, sf001).filter(F.col("asof_seq") == ctx.asof.seq).drop("asof_seq")
    mix = ctx.mix.select(*now.columns)
    assert now.exceptAll(mix).count() == mix.exceptAll(now).count() == 0
    verdicts = hindsight.eligibility_history(spark, sf001).filter(F.col("asof_seq") == ctx.asof.seq).select("unit", "is_eligible", "reasons")
    current = ctx.eligibility.select(*verdicts.columns)
    assert verdicts.exceptAll(current).count() == current.exceptAll(verdicts).count() == 0


def test_a_blend_leans_on_the_side_that_erred_less(spark):
    # Made-up series: revenue 100 a month; the champion errs by 30 and last year's month by 10, until month 15.
    money = lambda df, c: df.withColumn(c, F.col(c).cast("decimal(18,2)"))
    actuals = spark.createDataFrame([("1", "A", seq, 90.0 if seq < 8 else 100.0) for seq in range(1, 20)],
                                    "unit string, category string, seq int, revenue double")
    preds = spark.createDataFrame([("1", "A", a, 1, a + 1, None if a == 17 else 130.0) for a in range(12, 19)],
                                  "unit_code string, category string, anchor_seq int, horizon int, target_seq int, y_pred double")
    got = {r.anchor_seq: (r.weight, r.blend) for r in ops.blend_with_baseline(money(preds, "y_pred"), money(actuals, "revenue")).collect()}
    assert got[12] == (0.5, 110) and got[13] == got[14] == (0.25, 100)
    assert got[17] == (pytest.approx(10 / 40), 90)
