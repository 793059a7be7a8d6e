"""Snapshots, month close, safe deletes, family retirement and retention.

Stamped tables (snapshots, backups, archives) are partitioned by a text stamp
that starts with its date.  A stamp is written once: freezing, backing up or
archiving under a used stamp is refused, never overwritten.  Deletes work on
the engine's managed copies (predictions, champions, registry), which start as
the delivered tables, and always back the rows up first.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.operators import series, snapshots
from monthcast.plans import modelling
from monthcast.plans.context import HISTORY, HORIZON, Context
from monthcast.plans.sql_common import with_ctes
from monthcast.sources import sinks

SNAPSHOT_DDL = ("unit_code string, category string, horizon int, target_period int, target_seq int, "
                "model_run_id string, candidate string, family string, forecast decimal(18,2), lo decimal(18,2), "
                "hi decimal(18,2), asof_period int, forecast_run_id string, frozen_at timestamp_ntz")
PREDICTION_DDL = ("model_run_id string, unit_code string, category string, anchor_period int, anchor_seq int, "
                  "horizon int, target_period int, target_seq int, y_true decimal(18,2), y_pred decimal(18,2), "
                  "lo decimal(18,2), hi decimal(18,2), created_at timestamp_ntz")

_STAMP = re.compile(r"^[0-9]{8}[A-Za-z0-9_-]*$")


class StampInUse(ValueError):
    """A stamped write was asked to reuse a stamp."""


def _check_stamp(stamp: str) -> str:
    if not _STAMP.match(stamp):
        raise ValueError(f"stamp {stamp!r} must start with a YYYYMMDD date and use letters, digits, '-' or '_'")
    return stamp


def default_stamp(ctx: Context) -> str:
    return ctx.today.strftime("%Y%m%d")


def backup_stamp(ctx: Context) -> str:
    return ctx.now.strftime("%Y%m%d%H")


def _log(ctx: Context, event: str, stamp: str, rows: int, detail: str = "") -> None:
    ev = ctx.spark.createDataFrame([(event, stamp, int(rows), detail, ctx.now)],
                                   "event string, stamp string, rows bigint, detail string, at timestamp_ntz")
    sinks.append_aligned(ev, ctx.path("lifecycle_log"))


# -- snapshots ---------------------------------------------------------------------------------------

def _snapshot_path(ctx: Context) -> str:
    return ctx.path("snapshots")


def _archive_path(ctx: Context) -> str:
    return ctx.path("snapshot_archive")


def freeze(ctx: Context, stamp: str | None = None, forecast_run_id: str | None = None) -> str:
    """Freeze the global champion's rows of the latest forecast run for the as-of month under ``stamp``."""
    stamp = _check_stamp(stamp or default_stamp(ctx))
    path = _snapshot_path(ctx)
    if sinks.exists(ctx.spark, f"{path}/stamp={stamp}"):
        raise StampInUse(f"snapshot {stamp} exists and is immutable")
    champion = modelling.champion_model_run(ctx)
    fc = ctx.forecast_rows(forecast_run_id)
    rows = snapshots.freeze_rows(fc, ctx.model_runs, champion, ctx.asof.period, HORIZON, stamp, ctx.now)
    sinks.write_stamp_once(rows.withColumn("target_seq", F.col("target_seq").cast("int")), path, stamp)
    n = sinks.read_stamped(ctx.spark, path, SNAPSHOT_DDL, stamp).count()
    _log(ctx, "SNAPSHOT", stamp, n, champion)
    return stamp


def stored_snapshot(ctx: Context, stamp: str) -> DataFrame | None:
    """Rows of a snapshot: the live ones, from its archive once those are gone; None if never frozen."""
    if not sinks.exists(ctx.spark, f"{_snapshot_path(ctx)}/stamp={stamp}"):
        return None
    live = sinks.read_stamped(ctx.spark, _snapshot_path(ctx), SNAPSHOT_DDL, stamp)
    if live.isEmpty() and sinks.exists(ctx.spark, f"{_archive_path(ctx)}/stamp={stamp}"):
        return sinks.read_stamped(ctx.spark, _archive_path(ctx), SNAPSHOT_DDL, stamp)
    return live


def all_snapshots(ctx: Context) -> DataFrame | None:
    """Rows of all snapshots, live and archived; an archive counts once its live rows are gone."""
    live = sinks.read_stamped(ctx.spark, _snapshot_path(ctx), SNAPSHOT_DDL)
    archived = sinks.read_stamped(ctx.spark, _archive_path(ctx), SNAPSHOT_DDL)
    if archived is None:
        return live
    return live.unionByName(archived.join(live.select("stamp").distinct(), "stamp", "left_anti"))


def snapshot_rows(ctx: Context, stamp: str | None = None) -> DataFrame:
    """Rows of a snapshot, frozen first when the stamp has never been used."""
    stamp = _check_stamp(stamp or default_stamp(ctx))
    rows = stored_snapshot(ctx, stamp)
    if rows is None:
        freeze(ctx, stamp)
        rows = stored_snapshot(ctx, stamp)
    return rows


def snapshot_forecast(spark: SparkSession, folder: str, stamp: str | None = None) -> DataFrame:
    """Freeze the champion's published forecast for the as-of month as an immutable stamped snapshot.

    The stamp defaults to the run date; writing a used stamp raises :class:`StampInUse`.
    """
    ctx = Context(spark, folder)
    s = freeze(ctx, stamp)
    return sinks.read_stamped(spark, _snapshot_path(ctx), SNAPSHOT_DDL, s).select(*snapshots.SNAPSHOT_COLUMNS)


_SNAP_CTE = """
snap AS (
  SELECT DISTINCT '{stamp}' AS stamp, unit_code, category, horizon, target_period, target_seq, model_run_id,
         CAST(round(CAST(forecast AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS forecast,
         CAST(round(CAST(lo AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS lo,
         CAST(round(CAST(hi AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS hi
  FROM fc WHERE model_run_id = (SELECT model_run_id FROM champion)
    AND asof_period = (SELECT period FROM asof_m) AND horizon BETWEEN 1 AND 12)"""
_SNAP = ["months", "asof_m", "preds", "errs", "champion_run", "micro", "champion", "fc"]
_STAMP_SQL = "20260210"

SNAPSHOT_FORECAST_SQL = with_ctes(_SNAP, f"SELECT {', '.join(snapshots.SNAPSHOT_COLUMNS)} FROM snap",
                                  _SNAP_CTE.format(stamp=_STAMP_SQL))


def verify_snapshot(spark: SparkSession, folder: str, stamp: str | None = None) -> DataFrame:
    """Rows, keys, month span and total of a snapshot, and whether rows equal series x 12."""
    return snapshots.verify(snapshot_rows(Context(spark, folder), stamp), HORIZON)


VERIFY_SNAPSHOT_SQL = with_ctes(_SNAP, """
SELECT count(*) AS rows, count(DISTINCT (unit_code, category, horizon)) AS keys,
       min(target_period) AS min_period, max(target_period) AS max_period,
       CAST(sum(forecast) AS DECIMAL(18,2)) AS total,
       count(DISTINCT (unit_code, category)) * 12 AS expected,
       count(*) = count(DISTINCT (unit_code, category)) * 12 AS matches
FROM snap
""", _SNAP_CTE.format(stamp=_STAMP_SQL))


def restore_snapshot(spark: SparkSession, folder: str, stamp: str | None = None,
                     restore_id: str | None = None) -> DataFrame:
    """Append a snapshot to the forecast table under a new forecast run id (rerunning replaces that run)."""
    ctx = Context(spark, folder)
    stamp = _check_stamp(stamp or default_stamp(ctx))
    run = restore_id or f"restore-{stamp}"
    rows = snapshots.restore_rows(snapshot_rows(ctx, stamp), run, ctx.now)
    cal = ctx.months.select(F.col("period").alias("target_period"), F.col("fiscal_year").alias("target_year"),
                            F.col("fiscal_month").alias("target_month"), F.col("month_start").alias("target_start"),
                            F.col("month_end").alias("target_end"))
    full = (rows.join(F.broadcast(cal), "target_period", "left")
            .withColumn("forecast_raw", F.col("forecast").cast("double")))
    path = ctx.path("forecast")
    current = sinks.read_table(spark, path)
    if current is not None:
        cols = [c for c in current.columns if c != "forecast_run_id"]
        full = sinks.align_to(full, cols, {f.name: f.dataType for f in current.schema.fields}).withColumn(
            "forecast_run_id", F.lit(run))
    sinks.replace_slice(full.drop("forecast_run_id"), path, {"forecast_run_id": run})
    _log(ctx, "RESTORE", stamp, sinks.read_slice(spark, path, {"forecast_run_id": run}).count(), run)
    return sinks.read_slice(spark, path, {"forecast_run_id": run}).select(
        "forecast_run_id", "unit_code", "category", "horizon", "forecast", "lo", "hi")


RESTORE_SNAPSHOT_SQL = with_ctes(_SNAP, f"""
SELECT 'restore-{_STAMP_SQL}' AS forecast_run_id, unit_code, category, horizon, forecast, lo, hi FROM snap
""", _SNAP_CTE.format(stamp=_STAMP_SQL))


def archive_snapshot(spark: SparkSession, folder: str, stamp: str | None = None) -> DataFrame:
    """Export a snapshot to zstd-compressed Parquet, verify every row, then empty the live snapshot.

    An archived snapshot still answers :func:`snapshot_rows`.  Verification
    compares the two as multisets, so a lost or changed row stops the drop.  The
    live rows are served until they are dropped, and a failed archive is written
    anew by the next call.
    """
    ctx = Context(spark, folder)
    stamp = _check_stamp(stamp or default_stamp(ctx))
    snapshot_rows(ctx, stamp)
    live = sinks.read_stamped(spark, _snapshot_path(ctx), SNAPSHOT_DDL, stamp)
    apath = _archive_path(ctx)
    if not live.isEmpty() or not sinks.exists(spark, f"{apath}/stamp={stamp}"):
        frozen = live.checkpoint(eager=True)
        (frozen.drop("stamp").withColumn(sinks.LIVE, F.lit(True)).write.mode("overwrite")
         .option("compression", "zstd").parquet(f"{apath}/stamp={stamp}"))
        archived = sinks.read_stamped(spark, apath, SNAPSHOT_DDL, stamp)
        cols = [c for c in frozen.columns]
        a, b = archived.select(*cols), frozen.select(*cols)
        if a.exceptAll(b).take(1) or b.exceptAll(a).take(1):
            raise RuntimeError(f"archive of snapshot {stamp} differs from the snapshot; the snapshot is kept")
        sinks.clear_stamp(frozen, _snapshot_path(ctx), stamp)
        _log(ctx, "ARCHIVE", stamp, archived.count(), apath)
    out = sinks.read_stamped(spark, apath, SNAPSHOT_DDL, stamp)
    return out.select("stamp", "unit_code", "category", "horizon", "forecast")


ARCHIVE_SNAPSHOT_SQL = with_ctes(_SNAP, "SELECT stamp, unit_code, category, horizon, forecast FROM snap",
                                 _SNAP_CTE.format(stamp=_STAMP_SQL))


# -- month close -------------------------------------------------------------------------------------

def _close_inputs(ctx: Context, stamp: str | None) -> tuple[DataFrame, DataFrame]:
    """Horizon-one forecasts of the as-of month, and actuals up to the month that is closing, the one after it.

    Forecasts are those last published, whichever model made them, or those of a
    named snapshot.  A series that repeats counts with its largest forecast.
    """
    rows = ctx.forecast_rows().filter(F.col("asof_period") == ctx.asof.period) if stamp is None else snapshot_rows(ctx, stamp)
    forecasts = rows.filter(F.col("horizon") == 1).groupBy("unit_code", "category", "horizon", "target_period").agg(
        F.max("forecast").alias("forecast"))
    return forecasts, series.monthly_actuals(ctx.cube, ctx.months, ctx.asof.seq + 1, HISTORY)


def close_reconciliation(spark: SparkSession, folder: str, stamp: str | None = None, n: int = 50) -> DataFrame:
    """Horizon-one forecasts against the closing month's actuals, banded by gap % of forecast."""
    forecasts, actuals = _close_inputs(Context(spark, folder), stamp)
    return snapshots.close_reconciliation(forecasts, actuals, n)


_CLOSE_CTE = """
h1 AS (
  SELECT unit_code, category, target_period, max(forecast) AS forecast FROM fc
  WHERE asof_period = (SELECT period FROM asof_m) AND horizon = 1 GROUP BY ALL),
act AS (
  SELECT c.unit AS unit_code, c.category, c.period AS target_period, CAST(sum(c.net) AS DECIMAL(18,2)) AS actual
  FROM cube c WHERE c.seq <= (SELECT seq FROM asof_m) + 1 GROUP BY ALL),
j AS (SELECT h1.*, act.actual FROM h1 JOIN act USING (unit_code, category, target_period))"""
_CLOSE = ["months", "asof_m", "facts", "cube", "fc"]

CLOSE_RECONCILIATION_SQL = with_ctes(_CLOSE, """
SELECT unit_code, category, forecast, actual, gap, gap_pct,
       CASE WHEN abs(gap_pct) < 5 THEN 'UNDER_5' WHEN abs(gap_pct) < 10 THEN 'UNDER_10' ELSE 'OVER_10' END AS band
FROM (SELECT *, CAST(actual - forecast AS DECIMAL(18,2)) AS gap,
             CASE WHEN forecast <> 0 THEN CAST(actual - forecast AS DOUBLE) / CAST(forecast AS DOUBLE) * 100 END
               AS gap_pct FROM j)
ORDER BY abs(gap) DESC, unit_code, category LIMIT 50
""", _CLOSE_CTE)


def close_accuracy(spark: SparkSession, folder: str, stamp: str | None = None) -> DataFrame:
    """Per target month at horizon one: forecast and actual totals, bias % and WAPE % over the signed actual."""
    forecasts, actuals = _close_inputs(Context(spark, folder), stamp)
    return snapshots.close_accuracy(forecasts, actuals)


CLOSE_ACCURACY_SQL = with_ctes(_CLOSE, """
SELECT target_period, CAST(sum(forecast) AS DECIMAL(18,2)) AS forecast, CAST(sum(actual) AS DECIMAL(18,2)) AS actual,
       CAST(sum(forecast) - sum(actual) AS DOUBLE) / nullif(CAST(sum(actual) AS DOUBLE), 0) * 100 AS bias_pct,
       CAST(sum(abs(forecast - actual)) AS DOUBLE) / nullif(CAST(sum(actual) AS DOUBLE), 0) * 100 AS wape_pct
FROM j GROUP BY target_period
""", _CLOSE_CTE)


# -- managed tables and safe deletes ------------------------------------------------------------------

def prediction_store(ctx: Context) -> str:
    """Path of the engine's predictions table, stored by model run; the first use adopts the delivered predictions."""
    path = ctx.path("prediction_store")
    if sinks.read_table(ctx.spark, path) is None:
        sinks.replace_slices(ctx.predictions, path, "model_run_id")
    return path


def stored_predictions(ctx: Context) -> DataFrame:
    """The rows of the predictions table, with its columns in the order of the delivered ones."""
    return sinks.read_table(ctx.spark, prediction_store(ctx)).select(
        *[F.col(f.name).cast(f.dataType) for f in ctx.predictions.schema.fields])


def registry_store(ctx: Context) -> str:
    """Path of the engine's model registry; the first use adopts the delivered model runs."""
    path = ctx.path("model_registry")
    if sinks.read_table(ctx.spark, path) is None:
        sinks.overwrite_current(ctx.model_runs.withColumn("experiment_id", F.lit(None).cast("string")), path)
    return path


def champion_store(ctx: Context) -> str:
    """Path of the champions table; when absent, the as-of month's champions are chosen and stored first."""
    path = ctx.path("champions")
    if sinks.read_table(ctx.spark, path) is None:
        modelling.global_champion(ctx.spark, ctx.folder)
        modelling.series_overrides(ctx.spark, ctx.folder)
    return path


def _backup_path(ctx: Context) -> str:
    return ctx.path("prediction_backups")


def _delete_from_runs(store: DataFrame, hit: Column, path: str) -> None:
    """Write the predictions of those model runs again that lose rows; all others stay as they are."""
    touched = store.filter(hit).select("model_run_id").distinct().checkpoint(eager=True)
    kept = store.join(touched, "model_run_id", "left_semi").filter(~hit).checkpoint(eager=True)
    sinks.replace_slices(kept, path, "model_run_id", touched)


def safe_delete(ctx: Context, predicate: Column | str | None, stamp: str | None = None) -> dict:
    """Delete prediction rows where ``predicate`` is true, after a verified stamped backup.

    Rows where the predicate is false or NULL stay, repeats included.  The
    backup must hold exactly the matching rows before anything is deleted, and
    no matching row may remain afterwards.  Rerunning a finished delete under
    its stamp changes nothing; :func:`undo_delete` puts the rows back.
    """
    if predicate is None or (isinstance(predicate, str) and not predicate.strip()):
        raise ValueError("safe_delete needs a predicate; deleting every row is not allowed")
    pred = F.expr(predicate) if isinstance(predicate, str) else predicate
    hit = F.coalesce(pred, F.lit(False))
    spark = ctx.spark
    store_path = prediction_store(ctx)
    stamp = _check_stamp(stamp or backup_stamp(ctx))
    bpath = _backup_path(ctx)
    store = stored_predictions(ctx)
    matching = store.filter(hit)
    to_delete = matching.count()
    if sinks.exists(spark, f"{bpath}/stamp={stamp}"):
        if to_delete:
            raise StampInUse(f"backup {stamp} exists; choose a new stamp for another delete")
        backed = sinks.read_stamped(spark, bpath, PREDICTION_DDL, stamp).count()
        return {"stamp": stamp, "backed_up": backed, "deleted": 0, "remaining": store.count()}
    sinks.write_stamp_once(sinks.align_to(matching, [c.split(" ")[0] for c in PREDICTION_DDL.split(", ")]),
                           bpath, stamp)
    backed = sinks.read_stamped(spark, bpath, PREDICTION_DDL, stamp).count()
    if backed != to_delete:
        raise RuntimeError(f"backup {stamp} holds {backed} rows but {to_delete} match; nothing was deleted")
    _delete_from_runs(store, hit, store_path)
    after = stored_predictions(ctx)
    left = after.filter(hit).count()
    if left:
        raise RuntimeError(f"{left} matching rows remain after the delete; restore from backup {stamp}")
    _log(ctx, "DELETE", stamp, to_delete, str(predicate))
    return {"stamp": stamp, "backed_up": backed, "deleted": to_delete, "remaining": after.count()}


def undo_delete(ctx: Context, stamp: str) -> int:
    """Put the rows of a delete's backup back into the predictions table; returns their count."""
    rows = sinks.read_stamped(ctx.spark, _backup_path(ctx), PREDICTION_DDL, _check_stamp(stamp))
    if rows is None:
        raise ValueError(f"no backup {stamp}")
    sinks.append_aligned(rows.drop("stamp"), prediction_store(ctx))
    n = rows.count()
    _log(ctx, "UNDO_DELETE", stamp, n)
    return n


def unregistered_or_failed(ctx: Context) -> Column:
    """Predicate: the row's model run is missing from the registry or its run FAILED."""
    store = sinks.read_table(ctx.spark, prediction_store(ctx))
    reg = modelling.registry_with_status(ctx).filter(F.col("status") != "FAILED").select("model_run_id")
    # One id per model run, not per row: a short list, pruned at the scan.
    ids = [r[0] for r in store.select("model_run_id").distinct().join(reg, "model_run_id", "left_anti").collect()]
    return F.col("model_run_id").isin(ids)


def delete_predictions(spark: SparkSession, folder: str, predicate: Column | str, stamp: str | None = None) -> DataFrame:
    """Safe delete of the predictions where ``predicate`` is true; returns the table after it."""
    ctx = Context(spark, folder)
    safe_delete(ctx, predicate, stamp)
    return stored_predictions(ctx)


def purge_unregistered_predictions(spark: SparkSession, folder: str, stamp: str | None = None) -> DataFrame:
    """Safe delete of predictions whose model run is unregistered or failed; returns the table after it."""
    return delete_predictions(spark, folder, unregistered_or_failed(Context(spark, folder)), stamp)


SAFE_DELETE_PREDICTIONS_SQL = """
SELECT * FROM backtest_predictions
WHERE model_run_id IN (SELECT model_run_id FROM model_runs WHERE status <> 'FAILED')
"""


# -- retiring a model family --------------------------------------------------------------------------

RETIRE_ORDER = ["PREDICTIONS", "CHAMPIONS", "MODEL_RUNS"]


def _retire_path(ctx: Context, table: str) -> str:
    return ctx.path(f"retired_{table.lower()}")


def retire_family(ctx: Context, family: str = "ridge", stamp: str | None = None) -> DataFrame:
    """Archive, then delete, a family's predictions, champions and registry rows, in that order.

    Each table's rows are archived once under the stamp before any is deleted;
    a rerun after an interruption finishes the remaining deletes.  Predictions
    of runs missing from the registry are not the family's and stay.
    """
    spark = ctx.spark
    stamp = _check_stamp(stamp or f"{ctx.today:%Y%m%d}-{family}")
    stores = {"PREDICTIONS": prediction_store(ctx), "CHAMPIONS": champion_store(ctx),
              "MODEL_RUNS": registry_store(ctx)}
    reg = sinks.read_table(spark, stores["MODEL_RUNS"])
    ids = {r[0] for r in reg.filter(F.col("family") == family).select("model_run_id").collect()}
    prior = sinks.read_table(spark, _retire_path(ctx, "MODEL_RUNS"))
    if prior is not None:
        ids |= {r[0] for r in prior.filter(F.col("stamp") == stamp).select("model_run_id").collect()}
    hit = F.col("model_run_id").isin(sorted(ids))
    out = []
    for table in RETIRE_ORDER:
        store = sinks.read_table(spark, stores[table])
        rows = store.filter(hit)
        apath = _retire_path(ctx, table)
        ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in store.schema.fields)
        if not sinks.exists(spark, f"{apath}/stamp={stamp}"):
            sinks.write_stamp_once(rows, apath, stamp)
        archive = sinks.read_stamped(spark, apath, ddl, stamp)
        if rows.exceptAll(archive.drop("stamp")).take(1):
            raise RuntimeError(f"{table} rows of {family} are missing from archive {stamp}; nothing more deleted")
        if rows.take(1):
            if table == "PREDICTIONS":
                _delete_from_runs(store, hit, stores[table])
            else:
                sinks.overwrite_current(store.filter(~hit), stores[table])
        archived = archive.count()
        remaining = sinks.read_table(spark, stores[table]).filter(hit).count()
        out.append((table, archived, archived - remaining))
    _log(ctx, "RETIRE", stamp, sum(r[1] for r in out), family)
    return spark.createDataFrame(out, "table_name string, archived bigint, deleted bigint")


def restore_family(ctx: Context, stamp: str) -> None:
    """Put a retired family back: registry rows first, then champions, then predictions."""
    stores = {"MODEL_RUNS": registry_store(ctx), "CHAMPIONS": champion_store(ctx),
              "PREDICTIONS": prediction_store(ctx)}
    for table in reversed(RETIRE_ORDER):
        current = sinks.read_table(ctx.spark, stores[table])
        ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in current.schema.fields)
        rows = sinks.read_stamped(ctx.spark, _retire_path(ctx, table), ddl, _check_stamp(stamp))
        if rows is not None:
            sinks.append_aligned(rows.drop("stamp"), stores[table])
    _log(ctx, "RESTORE_FAMILY", stamp, 0)


def retire_model_family(spark: SparkSession, folder: str, family: str = "ridge",
                        stamp: str | None = None) -> DataFrame:
    """Archive and remove a model family's predictions, champions and model runs; counts per table."""
    return retire_family(Context(spark, folder), family, stamp)


# -- retention -----------------------------------------------------------------------------------------

def snapshot_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots and backups with rows, age in days and retention tier (the run's snapshot is taken if absent)."""
    ctx = Context(spark, folder)
    snapshot_rows(ctx)
    snaps = all_snapshots(ctx)
    backups = sinks.read_stamped(spark, _backup_path(ctx), PREDICTION_DDL)
    return snapshots.inventory(snaps, backups, ctx.today)
