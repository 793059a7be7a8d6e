"""Snapshots, month close, safe deletes and family retirement.

Each folder is a private copy of the project tables, so the engine tables these
jobs change are not shared with other tests.
"""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from monthcast.operators import snapshots
from monthcast.plans import lifecycle as lc
from monthcast.plans.context import Context
from tests.conftest import data_root
from tests.oracle import assert_matches, duckdb_frame

TABLES = ["revenue_facts", "fiscal_days", "forecast_settings", "unit_exclusions", "model_runs",
          "backtest_predictions", "published_forecast"]


def _copy(src: str, dst: str) -> str:
    os.makedirs(dst)
    for t in TABLES:
        shutil.copy(os.path.join(src, f"{t}.parquet"), dst)
    return dst


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, tmp_path_factory):
    src = os.path.join(data_root(), request.param)
    if not os.path.isdir(src):
        pytest.skip(f"no {request.param} tables")
    return _copy(src, str(tmp_path_factory.mktemp("lifecycle") / request.param))


def test_snapshot_is_frozen_once(spark, folder):
    assert_matches(lc.snapshot_forecast(spark, folder), folder, lc.SNAPSHOT_FORECAST_SQL)
    with pytest.raises(lc.StampInUse):
        lc.snapshot_forecast(spark, folder)


def test_verify_and_restore_match_reference_sql(spark, folder):
    assert_matches(lc.verify_snapshot(spark, folder), folder, lc.VERIFY_SNAPSHOT_SQL)
    assert_matches(lc.restore_snapshot(spark, folder), folder, lc.RESTORE_SNAPSHOT_SQL)
    # Restoring again replaces the restored run instead of adding to it.
    assert_matches(lc.restore_snapshot(spark, folder), folder, lc.RESTORE_SNAPSHOT_SQL)


def test_close_matches_reference_sql(spark, folder):
    assert lc.close_reconciliation(spark, folder).count() > 0
    assert_matches(lc.close_reconciliation(spark, folder), folder, lc.CLOSE_RECONCILIATION_SQL)
    assert_matches(lc.close_accuracy(spark, folder), folder, lc.CLOSE_ACCURACY_SQL)


def test_close_of_a_made_up_month(spark):
    # Made-up snapshot and actuals of one closed month, with known gaps.
    snap = spark.createDataFrame([("1", "A", 1, 202601, 100.0), ("2", "A", 1, 202601, 200.0), ("3", "A", 1, 202601, 0.0),
                                  ("4", "A", 1, 202601, 50.0), ("1", "A", 2, 202602, 100.0), ("5", "A", 1, 202601, 70.0)],
                                 "unit_code string, category string, horizon int, target_period int, forecast double")
    actuals = spark.createDataFrame([("1", "A", 202601, 104.0), ("2", "A", 202601, 186.0), ("3", "A", 202601, 7.0), ("4", "A", 202601, 30.0),
                                     ("1", "A", 202602, 999.0)], "unit string, category string, period int, revenue double")
    money = lambda df, c: df.withColumn(c, F.col(c).cast("decimal(18,2)"))
    snap, actuals = money(snap, "forecast"), money(actuals, "revenue")
    rows = snapshots.close_reconciliation(snap, actuals).collect()
    assert [(r.unit_code, float(r.gap), r.gap_pct and round(r.gap_pct, 9), r.band) for r in rows] == [
        ("4", -20, -40, "OVER_10"), ("2", -14, -7, "UNDER_10"), ("3", 7, None, "OVER_10"), ("1", 4, 4, "UNDER_5")]
    [total] = snapshots.close_accuracy(snap, actuals).collect()
    assert (float(total.forecast), float(total.actual)) == (350, 327)
    assert total.bias_pct == pytest.approx(100 * 23 / 327) and total.wape_pct == pytest.approx(100 * 45 / 327)


def test_archive_keeps_every_row_and_empties_the_live_snapshot(spark, folder):
    ctx = Context(spark, folder)
    before = lc.snapshot_rows(ctx).count()
    assert_matches(lc.archive_snapshot(spark, folder), folder, lc.ARCHIVE_SNAPSHOT_SQL)
    live = lc.sinks.read_stamped(spark, ctx.path("snapshots"), lc.SNAPSHOT_DDL, lc.default_stamp(ctx))
    assert live.count() == 0
    assert lc.snapshot_rows(ctx).count() == before
    # Archiving again reads the archive back.
    assert lc.archive_snapshot(spark, folder).count() == before


def test_inventory_tiers(spark, folder):
    ctx = Context(spark, folder)
    lc.freeze(ctx, "20240101-old")
    lc.freeze(ctx, "20250101-old")
    rows = {(r["kind"], r["stamp"]): r for r in lc.snapshot_inventory(spark, folder).collect()}
    assert rows[("SNAPSHOT", "20240101-old")]["tier"] == "COLD"
    assert rows[("SNAPSHOT", "20240101-old")]["age_days"] == 771
    assert rows[("SNAPSHOT", "20250101-old")]["tier"] == "WARM"
    # An archived snapshot stays in the list.
    assert rows[("SNAPSHOT", lc.default_stamp(ctx))]["rows"] == lc.snapshot_rows(ctx).count()


def test_failed_archive_is_not_served(spark, folder):
    ctx = Context(spark, folder)
    stamp = lc.freeze(ctx, "20260101-cut")
    rows = lc.snapshot_rows(ctx, stamp).count()
    # An archive that lost rows on the way.
    lc.sinks.write_stamp_once(lc.snapshot_rows(ctx, stamp).limit(1), ctx.path("snapshot_archive"), stamp)
    assert lc.snapshot_rows(ctx, stamp).count() == rows
    assert lc.archive_snapshot(spark, folder, stamp).count() == rows


def test_safe_delete_needs_a_predicate(spark, folder):
    with pytest.raises(ValueError):
        lc.safe_delete(Context(spark, folder), None)
    with pytest.raises(ValueError):
        lc.safe_delete(Context(spark, folder), "  ")


def test_safe_delete_keeps_null_predicate_rows_and_can_be_undone(spark, folder):
    ctx = Context(spark, folder)
    store = lc.prediction_store(ctx)
    total = lc.sinks.read_table(spark, store).count()
    # NULL for every row of horizon 1: those rows must stay.
    pred = "CASE WHEN horizon = 1 THEN NULL ELSE horizon > 10 END"
    info = lc.safe_delete(ctx, pred, "2026021001")
    expected = duckdb_frame(folder, f"SELECT count(*) AS n FROM backtest_predictions WHERE {pred}")["n"][0]
    assert info["backed_up"] == info["deleted"] == expected
    assert info["remaining"] == total - expected
    # A finished delete rerun under its stamp changes nothing.
    assert lc.safe_delete(ctx, pred, "2026021001")["deleted"] == 0
    assert lc.undo_delete(ctx, "2026021001") == expected
    assert lc.sinks.read_table(spark, store).count() == total
    rows = {(r["kind"], r["stamp"]): r for r in lc.snapshot_inventory(spark, folder).collect()}
    assert rows[("BACKUP", "2026021001")]["rows"] == expected
    assert rows[("BACKUP", "2026021001")]["tier"] == "HOT"


def test_purge_of_unregistered_predictions(spark, folder):
    assert_matches(lc.purge_unregistered_predictions(spark, folder), folder, lc.SAFE_DELETE_PREDICTIONS_SQL)


def test_retire_family_archives_deletes_and_restores(spark, folder):
    ctx = Context(spark, folder)
    out = {r["table_name"]: r for r in lc.retire_model_family(spark, folder).collect()}
    assert list(out) == lc.RETIRE_ORDER
    assert all(r["archived"] == r["deleted"] for r in out.values())
    runs = duckdb_frame(folder, "SELECT count(*) AS n FROM model_runs WHERE family = 'ridge'")["n"][0]
    assert out["MODEL_RUNS"]["archived"] == runs
    preds = duckdb_frame(folder, """
        SELECT count(*) AS n FROM backtest_predictions WHERE model_run_id IN (
          SELECT model_run_id FROM model_runs WHERE family = 'ridge' AND status <> 'FAILED')""")["n"][0]
    assert out["PREDICTIONS"]["archived"] == preds
    store = lc.sinks.read_table(spark, lc.prediction_store(ctx))
    reg = lc.sinks.read_table(spark, lc.registry_store(ctx))
    assert reg.filter(F.col("family") == "ridge").count() == 0
    ridge = [r[0] for r in duckdb_frame(folder, "SELECT model_run_id FROM model_runs WHERE family = 'ridge'")
             .itertuples(index=False)]
    assert store.filter(F.col("model_run_id").isin(ridge)).count() == 0
    # Rerunning finds nothing left and reports the same counts.
    again = {r["table_name"]: r for r in lc.retire_model_family(spark, folder).collect()}
    assert again == out
    lc.restore_family(ctx, f"{ctx.today:%Y%m%d}-ridge")
    reg = lc.sinks.read_table(spark, lc.registry_store(ctx))
    assert reg.filter(F.col("family") == "ridge").count() == runs
