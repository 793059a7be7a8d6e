"""Scoring and publishing jobs, and the monthly preparation run with its run record.

Champions for the as-of month come from the prediction history: the global
champion by pooled WAPE and the per-series overrides.  Scoring is one plan from
grid to bands, checkpointed once and written to the forecast table and, split by
segment, to the segment forecast table.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.operators import metrics, scoring
from monthcast.plans import modelling, preparation
from monthcast.plans.context import HORIZON, Context
from monthcast.plans.sql_common import with_ctes
from monthcast.sources import sinks


def champions_frame(ctx: Context) -> DataFrame:
    """The as-of month's GLOBAL champion and SERIES overrides, computed from the prediction history."""
    run = ctx.model_run_of_asof()
    glob = metrics.global_champion(modelling.metrics_long_frame(ctx, run), ctx.model_runs, run, ctx.now)
    champ = glob.select("model_run_id").collect()[0][0]
    over = metrics.series_overrides(modelling._errors(ctx), champ, modelling._challengers(ctx, champ))
    series = over.select(F.col("unit_code").alias("unit"), "category",
                         F.lit(ctx.asof.period).cast("int").alias("asof_period"), F.lit("SERIES").alias("scope"),
                         "model_run_id")
    return glob.select("unit", "category", "asof_period", "scope", "model_run_id").unionByName(series)


def grid(ctx: Context) -> DataFrame:
    return scoring.score_grid(ctx.eligible, ctx.actuals, ctx.months, ctx.asof.seq, HORIZON)


def assigned(ctx: Context) -> DataFrame:
    return scoring.assign_champions(grid(ctx), champions_frame(ctx), ctx.model_runs, ctx.asof.period)


def scored(ctx: Context) -> DataFrame:
    """Point forecasts from the backtests of the model runs that compete for this as-of month."""
    runs = ctx.model_runs.filter(F.col("run_id") == ctx.model_run_of_asof()).select("model_run_id").collect()
    history = ctx.predictions.filter(F.col("model_run_id").isin([r[0] for r in runs]))
    stats = scoring.backtest_stats(history, ctx.asof.seq)
    return scoring.point_forecast(assigned(ctx), ctx.actuals, stats, ctx.asof.seq)


def banded(ctx: Context) -> DataFrame:
    return scoring.forecast_intervals(scored(ctx))


def score_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Series of eligible units times horizons 1..12 with the target fiscal month."""
    return grid(Context(spark, folder)).select(
        "unit", "category", "horizon", "target_seq", "target_period", "target_start", "target_end")


_GRID_CTE = """
grid_series AS (
  SELECT DISTINCT a.unit, a.category FROM actuals a WHERE a.unit IN (SELECT unit FROM eligible)
  UNION ALL
  SELECT e.unit, 'TOTAL' FROM eligible e WHERE e.unit NOT IN (SELECT unit FROM actuals)),
grid AS (
  SELECT g.unit, g.category, CAST(h.h AS INTEGER) AS horizon, m.seq AS target_seq, m.period AS target_period,
         m.month_start AS target_start, m.month_end AS target_end
  FROM grid_series g CROSS JOIN range(1, 13) h(h) JOIN months m ON m.seq = (SELECT seq FROM asof_m) + h.h)"""

_BASE = ["months", "asof_m", "facts", "cube", "unit_monthly", "cfg", "stats", "excl", "elig", "eligible", "actuals",
         "preds", "errs", "champion_run", "micro", "champion"]

SCORE_GRID_SQL = with_ctes(_BASE, "SELECT * FROM grid", _GRID_CTE)

_ASSIGN_CTE = _GRID_CTE + """,
sw AS (
  SELECT model_run_id, unit_code, category,
         CAST(sum(abs_e) AS DOUBLE) / nullif(CAST(sum(abs_y) AS DOUBLE), 0) AS wape,
         CAST(sum(e) AS DOUBLE) / nullif(CAST(sum(abs_y) AS DOUBLE), 0) AS bias
  FROM errs GROUP BY ALL),
overrides AS (
  SELECT unit_code, category, model_run_id FROM (
    SELECT s.unit_code, s.category, s.model_run_id,
           row_number() OVER (PARTITION BY s.unit_code, s.category ORDER BY s.wape, s.model_run_id) AS rn
    FROM sw s JOIN sw c ON c.unit_code = s.unit_code AND c.category = s.category
         AND c.model_run_id = (SELECT model_run_id FROM champion)
    WHERE s.model_run_id IN (SELECT r.model_run_id FROM model_runs r JOIN champion_run cr ON r.run_id = cr.run_id
                             WHERE r.status = 'SUCCEEDED')
      AND s.model_run_id <> (SELECT model_run_id FROM champion)
      AND c.wape > 0 AND (c.wape - s.wape) / c.wape >= 0.05 AND abs(s.bias) <= 0.02)
  WHERE rn = 1),
assigned AS (
  SELECT g.*, x.model_run_id, x.scope, r.family FROM (
    SELECT g.unit, g.category, g.horizon, coalesce(o.model_run_id, (SELECT model_run_id FROM champion)) AS model_run_id,
           CASE WHEN o.model_run_id IS NOT NULL THEN 'SERIES' ELSE 'GLOBAL' END AS scope
    FROM grid g LEFT JOIN overrides o ON o.unit_code = g.unit AND o.category = g.category) x
  JOIN grid g ON g.unit = x.unit AND g.category = x.category AND g.horizon = x.horizon
  JOIN model_runs r ON r.model_run_id = x.model_run_id),
bstats AS (
  SELECT model_run_id, unit_code, category, horizon,
         avg(CASE WHEN anchor_seq >= (SELECT seq FROM asof_m) - 6 THEN CAST(y_pred AS DOUBLE) END) AS recent_pred,
         avg(CASE WHEN anchor_seq >= (SELECT seq FROM asof_m) - 6 THEN CAST(y_true AS DOUBLE) END) AS recent_true,
         avg(CAST(y_pred AS DOUBLE)) AS all_pred,
         quantile_cont(abs(CAST(y_pred AS DOUBLE) - CAST(y_true AS DOUBLE)), 0.9) AS err_q
  FROM (SELECT DISTINCT * FROM backtest_predictions) GROUP BY ALL),
pf AS (
  SELECT a.*, b.err_q,
         CASE WHEN a.family IN ('gbr', 'ridge', 'rolling_mean')
              THEN coalesce(b.recent_pred * CAST(aa.revenue AS DOUBLE) / nullif(b.recent_true, 0), b.all_pred,
                            CAST(s.revenue AS DOUBLE), 0)
              ELSE coalesce(CAST(s.revenue AS DOUBLE), 0) END AS forecast
  FROM assigned a
  LEFT JOIN actuals aa ON aa.unit = a.unit AND aa.category = a.category AND aa.seq = (SELECT seq FROM asof_m)
  LEFT JOIN actuals s ON s.unit = a.unit AND s.category = a.category AND s.seq = a.target_seq - 12
  LEFT JOIN bstats b ON b.model_run_id = a.model_run_id AND b.unit_code = a.unit AND b.category = a.category
       AND b.horizon = a.horizon),
bands AS (
  SELECT *, greatest(0, forecast - coalesce(err_q, 0.2 * abs(forecast))) AS lo,
         forecast + coalesce(err_q, 0.2 * abs(forecast)) AS hi
  FROM pf)"""


def champion_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Each grid series with its model run: the series override for this as-of, else the global champion."""
    return assigned(Context(spark, folder)).select("unit", "category", "horizon", "model_run_id", "family", "scope")


CHAMPION_ASSIGNMENT_SQL = with_ctes(_BASE, "SELECT unit, category, horizon, model_run_id, family, scope FROM assigned",
                                    _ASSIGN_CTE)


def point_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded point forecast per series and horizon from rescaled recent backtests."""
    return scored(Context(spark, folder)).select("unit", "category", "horizon", "forecast")


POINT_FORECAST_SQL = with_ctes(_BASE, "SELECT unit, category, horizon, forecast FROM pf", _ASSIGN_CTE)


def forecast_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Point forecast with a band from the 90th percentile of backtest absolute errors."""
    return banded(Context(spark, folder)).select("unit", "category", "horizon", "forecast", "lo", "hi")


FORECAST_INTERVALS_SQL = with_ctes(_BASE, "SELECT unit, category, horizon, forecast, lo, hi FROM bands",
                                   _ASSIGN_CTE)

PUBLISH_COLUMNS = ["forecast_run_id", "unit", "category", "horizon", "target_period", "model_run_id", "family",
                   "forecast", "lo", "hi"]


def publish_rows(ctx: Context, banded_rows: DataFrame, run: str) -> dict:
    """Store banded forecasts and their split by segment under one forecast run id, replacing its rows.

    Returns the row counts, which are stored as well.
    """
    rows = scoring.publishable(banded_rows, run, ctx.asof.period, ctx.now).checkpoint(eager=True)
    sinks.replace_slice(rows.drop("forecast_run_id"), ctx.path("forecast"), {"forecast_run_id": run})
    seg = scoring.disaggregate(rows, ctx.mix).select(
        "unit_code", "category", "asof_period", "horizon", "target_period", "target_seq",
        "segment", "level", "share", F.col("forecast_seg").alias("forecast"), "published_at").checkpoint(eager=True)
    sinks.replace_slice(seg, ctx.path("segment_forecast"), {"forecast_run_id": run})
    counts = {"forecast_rows": rows.count(), "segment_rows": seg.count()}
    log = ctx.spark.createDataFrame([(run, ctx.asof.period, json.dumps(counts), ctx.now)],
                                    "forecast_run_id string, asof_period int, counts string, published_at timestamp_ntz")
    sinks.replace_slice(log.drop("forecast_run_id"), ctx.path("forecast_runs"), {"forecast_run_id": run})
    return {"forecast_run_id": run, **counts}


def publish(ctx: Context, forecast_run_id: str | None = None) -> dict:
    """Score and publish one forecast run, a new one by default; rerunning an id replaces its rows.  Returns row counts."""
    return publish_rows(ctx, banded(ctx), forecast_run_id or f"forecast-{ctx.asof.period}-{uuid.uuid4().hex}")


def publish_forecast(spark: SparkSession, folder: str, forecast_run_id: str | None = None) -> DataFrame:
    """Score and publish the monthly forecast run; returns its stored rows.

    The rows are returned as a checkpointed copy of the published slice: a
    later rerun of the same run id replaces the slice's files, and the copy
    stays readable.
    """
    ctx = Context(spark, folder)
    info = publish(ctx, forecast_run_id)
    out = sinks.read_slice(spark, ctx.path("forecast"), {"forecast_run_id": info["forecast_run_id"]})
    return out.select("forecast_run_id", F.col("unit_code").alias("unit"), "category", "horizon", "target_period",
                      "model_run_id", "family", "forecast", "lo", "hi").checkpoint(eager=True)


PUBLISH_FORECAST_SQL = with_ctes(_BASE, """
SELECT 'forecast-' || (SELECT period FROM asof_m) AS forecast_run_id, unit, category, horizon, target_period,
       model_run_id, family,
       CAST(round(CAST(forecast AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS forecast,
       CAST(round(CAST(lo AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS lo,
       CAST(round(CAST(hi AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS hi
FROM bands
""", _ASSIGN_CTE)


def segment_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Published series forecasts split across segments by the stored mix shares."""
    ctx = Context(spark, folder)
    seg = scoring.disaggregate(ctx.tables.published_forecast, ctx.mix)
    return seg.select("forecast_run_id", F.col("unit_code").alias("unit"), "category", "horizon", "segment", "level",
                      "share", F.col("forecast_seg").alias("forecast"))


SEGMENT_FORECAST_SQL = with_ctes(preparation._MIX_CTES, """
SELECT p.forecast_run_id, p.unit_code AS unit, p.category, p.horizon, x.segment, x.level, x.share,
       CAST(round(p.forecast * x.share, 2) AS DECIMAL(18,2)) AS forecast
FROM published_forecast p JOIN mix x ON x.unit = p.unit_code AND x.category = p.category
""", preparation._mix_sql())


# -- the monthly preparation run -------------------------------------------------------------------

STAGES = ["ELIGIBILITY", "ACTUALS", "MIX", "BUDGET", "TRAINING_SET"]


def _stage_rows(ctx: Context, stage: str) -> int:
    spark = ctx.spark
    slice_ = {"run_id": ctx.run_id}
    if stage == "ELIGIBILITY":
        preparation.write_eligibility(ctx)
        return sinks.read_slice(spark, ctx.path("eligibility"), slice_).count()
    if stage == "ACTUALS":
        preparation.store_series_table(ctx, ctx.actuals.checkpoint(eager=True), "actuals", "loaded_at")
        return sinks.read_slice(spark, ctx.path("actuals_by_run"), slice_).count()
    if stage == "BUDGET":
        preparation.store_series_table(ctx, ctx.budget.checkpoint(eager=True), "budget", "loaded_at")
        return sinks.read_slice(spark, ctx.path("budget_by_run"), slice_).count()
    if stage == "MIX":
        return preparation.store_mix(ctx).count()
    if stage == "TRAINING_SET":
        return modelling.store_training_set(ctx).count()
    raise ValueError(stage)


def log_run(ctx: Context, status: str, message: str | None, run_type: str) -> None:
    """Append an event (STARTED, SUCCEEDED or FAILED) of the context's run to the run log."""
    ev = ctx.spark.createDataFrame(
        [(ctx.run_id, run_type, status, message, ctx.asof.period, "monthcast", ctx.now, dt.datetime.now())],
        "run_id string, run_type string, status string, message string, asof_period int, triggered_by string, "
        "triggered_at timestamp_ntz, updated_at timestamp_ntz")
    sinks.append_aligned(ev, ctx.path("run_log"))


def finished_at(ctx: Context) -> dt.datetime | None:
    """When this run id last finished all its stages; None if it never did."""
    log = sinks.read_table(ctx.spark, ctx.path("run_log"))
    if log is None:
        return None
    return log.filter((F.col("run_id") == ctx.run_id) & (F.col("status") == "SUCCEEDED")).agg(F.max("updated_at")).first()[0]


def run_monthly(ctx: Context, run_type: str = "MONTHLY", resume: bool = True) -> DataFrame:
    """Eligibility, actuals, mix, budget and training set for one run id, with a run record.

    Each finished stage is recorded with its row count.  A run that stopped
    midway goes on after its last finished stage; one that had finished is built
    anew, so restated facts count.  A stage rerun replaces its slices rather than
    adding to them.  A failing stage records the
    run as FAILED with the error and re-raises.
    """
    spark = ctx.spark
    stage_path = ctx.path("run_stages")
    done: dict[str, int] = {}
    if resume:
        prior = sinks.read_table(spark, stage_path)
        if prior is not None:
            since = finished_at(ctx) or dt.datetime(1970, 1, 1)
            own = (F.col("run_id") == ctx.run_id) & (F.col("status") == "SUCCEEDED") & (F.col("updated_at") > F.lit(since))
            for r in prior.filter(own).collect():
                done[r["stage"]] = int(r["rows"])
    log_run(ctx, "STARTED", None, run_type)
    try:
        for stage in STAGES:
            if stage in done:
                continue
            n = _stage_rows(ctx, stage)
            done[stage] = n
            rec = spark.createDataFrame([(ctx.run_id, stage, n, "SUCCEEDED", dt.datetime.now())],
                                        "run_id string, stage string, rows bigint, status string, "
                                        "updated_at timestamp_ntz")
            sinks.append_aligned(rec, stage_path)
    except Exception as err:
        log_run(ctx, "FAILED", f"{type(err).__name__}: {err}", run_type)
        raise
    log_run(ctx, "SUCCEEDED", json.dumps({s.lower(): {"rows": done[s]} for s in STAGES}), run_type)
    return spark.createDataFrame([(ctx.run_id, s, done[s], "SUCCEEDED") for s in STAGES],
                                 "run_id string, stage string, rows bigint, status string")


def monthly_forecast_run(spark: SparkSession, folder: str) -> DataFrame:
    """Prepare the monthly run end to end and return one row per stage with its row count."""
    return run_monthly(Context(spark, folder))


def backtest_and_select(spark: SparkSession, folder: str,
                        candidates: tuple[str, ...] = ("SEASONAL_NAIVE_LAG12", "ROLLING_MEAN_12", "GBR_OHE")
                        ) -> DataFrame:
    """Register candidates, backtest them on rolling origins, store metrics and choose the global champion.

    Returns one row per candidate run with its overall pooled WAPE and whether it won.
    """
    ctx = Context(spark, folder)
    for c in candidates:
        modelling.run_backtest(ctx, c)
    runs = [modelling.model_run_id_for(ctx.run_id, c) for c in candidates]
    preds = sinks.read_table(spark, ctx.path("predictions")).filter(F.col("model_run_id").isin(runs))
    registry = modelling.registry_with_status(ctx).filter(F.col("model_run_id").isin(runs))
    errors = metrics.prediction_errors(preds, registry)
    m = metrics.metrics_long(metrics.metrics_micro(errors), metrics.metrics_macro(errors), ctx.now)
    m = m.checkpoint(eager=True)
    sinks.replace_slices(m, ctx.path("metrics"), "model_run_id")
    champ = metrics.global_champion(m, registry, ctx.run_id, ctx.now)
    sinks.upsert(ctx.path("champions"), champ, ["asof_period", "scope", "unit", "category"], update_matches=True)
    winner = champ.select("model_run_id").collect()[0][0]
    w = metrics.overall_wape(m)
    return (registry.select("model_run_id", "candidate", "family").join(w, "model_run_id", "left")
            .withColumn("is_champion", F.col("model_run_id") == F.lit(winner))
            .orderBy(F.col("wape").asc_nulls_last(), "model_run_id"))
