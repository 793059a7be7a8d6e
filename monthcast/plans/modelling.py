"""Modelling jobs: training set, rolling-origin backtests, metrics and model selection.

Backtests of this library's own candidates are registered under the run id of
the as-of month and stored as predictions partitioned by model run.  Metric and
selection jobs over the given prediction history read ``backtest_predictions``
and ``model_runs`` as delivered.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.functions.columns import signed_exp, signed_log, signed_log10
from monthcast.operators import backtest as bt
from monthcast.operators import features, metrics
from monthcast.plans.context import Context
from monthcast.plans.sql_common import with_ctes
from monthcast.sources import sinks

# Candidate models: name -> (family, feature set, parameters).
CANDIDATES = {
    "SEASONAL_NAIVE_LAG12": ("baseline", "lags_rolls_calendar_budget", {"kind": "seasonal_naive_lag12"}),
    "GBR_OHE": ("gbr", "lags_rolls_calendar_budget",
                {"target_transform": "signed_log1p", "learning_rate": 0.1, "n_estimators": 50, "max_depth": 8,
                 "random_state": 42}),
    "RIDGE_LOG": ("ridge", "lags_rolls_calendar_budget", {"target_transform": "signed_log1p", "alpha": 1.0}),
    "ROLLING_MEAN_12": ("rolling_mean", "lags_rolls_calendar_budget", {"window": 12}),
}
# Candidates made from other models' predictions; they are registered when they are built.
DERIVED = {"BLEND_NAIVE": ("blend", "champion_and_seasonal_naive", {"weights": "errors_known_at_anchor"})}
DEFAULT_EXPERIMENT = "monthly_global_backtest"

_TS = ["months", "asof_m", "facts", "cube", "unit_monthly", "cfg", "stats", "excl", "elig", "eligible",
       "actuals", "budget"]

_TRAINING_CTE = """
series_rows AS (
  SELECT a.unit, a.category, a.seq, a.fiscal_month, a.revenue,
         lag(a.revenue, 1) OVER w AS lag_1, lag(a.revenue, 12) OVER w AS lag_12,
         avg(CAST(a.revenue AS DOUBLE)) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS roll_mean_12,
         stddev_samp(CAST(a.revenue AS DOUBLE)) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS roll_std_12
  FROM actuals a WHERE a.unit IN (SELECT unit FROM eligible)
  WINDOW w AS (PARTITION BY a.unit, a.category ORDER BY a.seq)),
ts AS (
  SELECT x.unit, x.category, x.seq AS anchor_seq, CAST(h.h AS INTEGER) AS horizon, t.seq AS target_seq,
         t.revenue AS y, x.lag_1, x.lag_12, x.roll_mean_12, x.roll_std_12,
         sin(2 * pi() * x.fiscal_month / 12.0) AS month_sin, cos(2 * pi() * x.fiscal_month / 12.0) AS month_cos,
         CAST(x.revenue - x.lag_12 AS DOUBLE) / nullif(CAST(x.lag_12 AS DOUBLE), 0) AS yoy_pct,
         bt.budget AS budget_target
  FROM series_rows x CROSS JOIN range(1, 13) h(h)
  JOIN actuals t ON t.unit = x.unit AND t.category = x.category AND t.seq = x.seq + h.h
  LEFT JOIN budget bt ON bt.unit = x.unit AND bt.category = x.category AND bt.seq = x.seq + h.h
  WHERE x.seq BETWEEN 13 AND (SELECT seq FROM asof_m) - 1 AND x.lag_12 IS NOT NULL)"""

TRAINING_COLUMNS = ["unit", "category", "anchor_seq", "horizon", "target_seq", "y", "lag_1", "lag_12",
                    "roll_mean_12", "roll_std_12", "month_sin", "month_cos", "yoy_pct", "budget_target"]


def store_training_set(ctx: Context) -> DataFrame:
    """Upsert the training set (hash over keys and values) and replace the run's per-run copy."""
    rows = ctx.stored_training
    keys = ["unit", "category", "anchor_seq", "horizon"]
    sinks.upsert_changed(ctx.path("training_set"), rows.drop("built_at"), keys, "row_hash", "built_at", ctx.now, "anchor_seq")
    sinks.replace_slice(rows.withColumn("asof_period", F.lit(ctx.asof.period)), ctx.path("training_set_by_run"),
                        {"run_id": ctx.run_id})
    return sinks.read_slice(ctx.spark, ctx.path("training_set_by_run"), {"run_id": ctx.run_id})


def training_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Horizon-expanded training rows of eligible series with lag, rolling, calendar, yoy and budget features."""
    return store_training_set(Context(spark, folder)).select(*TRAINING_COLUMNS)


TRAINING_DATASET_SQL = with_ctes(_TS, f"SELECT {', '.join(TRAINING_COLUMNS)} FROM ts", _TRAINING_CTE)


def model_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Model features of the training set: categorical series keys, numbers with NULL as 0."""
    return features.model_inputs(Context(spark, folder).stored_training).select(
        "unit", "category", "anchor_seq", "horizon", "lag_1", "lag_12", "budget_target", "y")


MODEL_INPUTS_SQL = with_ctes(_TS, """
SELECT coalesce(unit, 'UNKNOWN') AS unit, coalesce(category, 'UNKNOWN') AS category, anchor_seq, horizon,
       coalesce(CAST(lag_1 AS DOUBLE), 0) AS lag_1, coalesce(CAST(lag_12 AS DOUBLE), 0) AS lag_12,
       coalesce(CAST(budget_target AS DOUBLE), 0) AS budget_target, y
FROM ts
""", _TRAINING_CTE)


def encoded_features(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows of every fold as an encoder fitted on that fold's train side gives them.

    Median imputation, standardisation and one-hot series keys (unseen keys encode
    as zeros).  One row per test row with the assembled vector.  It stays sparse:
    written out, each row would hold a zero for nearly every unit.
    """
    from functools import reduce

    ctx = Context(spark, folder)
    ds = features.model_inputs(ctx.stored_training)

    def fold(a: int) -> DataFrame:
        model = bt.encoder(features.feature_columns()).fit(ds.filter(F.col("target_seq") <= a))
        return model.transform(ds.filter(F.col("anchor_seq") == a)).select(
            "unit", "category", "anchor_seq", "horizon", F.lit(a).alias("fold_anchor"), "features")

    return reduce(DataFrame.unionByName, map(fold, bt.fold_anchors(ctx.stored_training)))


def rolling_origin_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling-origin folds: train rows with target at or before each anchor, test rows at that anchor."""
    ctx = Context(spark, folder)
    anchors = bt.fold_anchors(ctx.stored_training)
    return bt.rolling_splits(ctx.stored_training, anchors).select(
        "fold_anchor", "side", "unit", "category", "anchor_seq", "horizon")


_FOLDS_CTE = """
folds AS (
  SELECT anchor_seq AS fold_anchor FROM (SELECT DISTINCT anchor_seq FROM ts WHERE y IS NOT NULL)
  ORDER BY anchor_seq DESC LIMIT 12),
live_folds AS (
  SELECT fold_anchor FROM folds WHERE fold_anchor >= (SELECT min(target_seq) FROM ts WHERE y IS NOT NULL))"""

ROLLING_ORIGIN_SPLITS_SQL = with_ctes(_TS, """
SELECT f.fold_anchor, 'train' AS side, t.unit, t.category, t.anchor_seq, t.horizon
FROM live_folds f JOIN ts t ON t.target_seq <= f.fold_anchor WHERE t.y IS NOT NULL
UNION ALL
SELECT f.fold_anchor, 'test', t.unit, t.category, t.anchor_seq, t.horizon
FROM live_folds f JOIN ts t ON t.anchor_seq = f.fold_anchor WHERE t.y IS NOT NULL
""", _TRAINING_CTE + "," + _FOLDS_CTE)


# -- registry ---------------------------------------------------------------------------------------

def model_run_id_for(run_id: str, candidate: str) -> str:
    return f"{run_id}:{candidate}"


def register_models(ctx: Context, run_id: str, candidates: list[str], experiment: str = DEFAULT_EXPERIMENT,
                    now: dt.datetime | None = None) -> DataFrame:
    """Add the experiment if absent and one registry row per candidate not yet registered for ``run_id``.

    The registry starts as the delivered ``model_runs``; rows are never changed
    after registration (a model run's later status is an event, see
    :func:`record_model_run_status`).
    """
    spark = ctx.spark
    now = now or ctx.now
    exp = spark.createDataFrame([(experiment, experiment, now)],
                                "experiment_id string, name string, created_at timestamp_ntz")
    sinks.upsert(ctx.path("experiments"), exp, ["experiment_id"], update_matches=False)
    path = ctx.path("model_registry")
    if sinks.read_table(spark, path) is None:
        sinks.overwrite_current(ctx.model_runs.withColumn("experiment_id", F.lit(None).cast("string")), path)
    known = CANDIDATES | DERIVED
    rows = [(model_run_id_for(run_id, c), run_id, ctx.asof.period, c, "GLOBAL", known[c][0],
             known[c][1], json.dumps(known[c][2], sort_keys=True), "STARTED", 12, now, None, experiment)
            for c in candidates]
    new = spark.createDataFrame(rows, (
        "model_run_id string, run_id string, asof_period int, candidate string, scope string, family string, "
        "feature_set string, params string, status string, max_horizon int, started_at timestamp_ntz, "
        "ended_at timestamp_ntz, experiment_id string"))
    current = sinks.read_table(spark, path)
    fresh = new.join(current.select("run_id", "candidate"), ["run_id", "candidate"], "left_anti")
    merged = current.unionByName(sinks.align_to(fresh, current.columns,
                                                {f.name: f.dataType for f in current.schema.fields}))
    return sinks.overwrite_current(merged, path)


def record_model_run_status(ctx: Context, model_run_id: str, status: str, at: dt.datetime | None = None) -> None:
    """Append a status event (SUCCEEDED or FAILED) for a model run."""
    ev = ctx.spark.createDataFrame([(model_run_id, status, at or ctx.now)],
                                   "model_run_id string, status string, updated_at timestamp_ntz")
    sinks.append_aligned(ev, ctx.path("model_run_events"))


def registry_with_status(ctx: Context) -> DataFrame:
    """Registry rows with each run's latest recorded status."""
    from pyspark.sql import Window

    reg = sinks.read_table(ctx.spark, ctx.path("model_registry"))
    if reg is None:
        return ctx.model_runs
    ev = sinks.read_table(ctx.spark, ctx.path("model_run_events"))
    if ev is None:
        return reg
    last = (ev.withColumn("_rn", F.row_number().over(
        Window.partitionBy("model_run_id").orderBy(F.col("updated_at").desc(), F.col("status").desc())))
        .filter("_rn = 1").select("model_run_id", F.col("status").alias("_status"),
                                  F.col("updated_at").alias("_ended")))
    return (reg.join(last, "model_run_id", "left")
            .withColumn("status", F.coalesce("_status", "status"))
            .withColumn("ended_at", F.coalesce(F.col("ended_at"), F.col("_ended")))
            .drop("_status", "_ended"))


def model_registration(spark: SparkSession, folder: str, run_id: str | None = None,
                       candidates: list[str] | None = None) -> DataFrame:
    """The registry after registering the candidates of a run (rerunning adds nothing)."""
    ctx = Context(spark, folder)
    reg = register_models(ctx, run_id or ctx.run_id, candidates or list(CANDIDATES))
    return reg.select("model_run_id", "run_id", "candidate", "family", "scope", "status")


MODEL_REGISTRATION_SQL = with_ctes(["months", "asof_m"], """
SELECT model_run_id, run_id, candidate, family, scope, status FROM model_runs
UNION ALL
SELECT 'monthly-' || a.period || ':' || c.candidate, 'monthly-' || a.period, c.candidate, c.family, 'GLOBAL',
       'STARTED'
FROM asof_m a, (VALUES ('SEASONAL_NAIVE_LAG12', 'baseline'), ('GBR_OHE', 'gbr'), ('RIDGE_LOG', 'ridge'),
                       ('ROLLING_MEAN_12', 'rolling_mean')) c(candidate, family)
""")


# -- backtests --------------------------------------------------------------------------------------

PREDICTION_OUT = ["unit", "category", "anchor_seq", "horizon", "target_seq", "y_true", "y_pred"]


def run_backtest(ctx: Context, candidate: str, **fit_params) -> DataFrame:
    """Register, backtest and store one candidate for the context's run; returns its stored predictions."""
    mrid = model_run_id_for(ctx.run_id, candidate)
    register_models(ctx, ctx.run_id, [candidate])
    ds = ctx.stored_training
    anchors = bt.fold_anchors(ds)
    family = CANDIDATES[candidate][0]
    try:
        if candidate == "SEASONAL_NAIVE_LAG12":
            preds = bt.backtest_naive(ds, ctx.actuals, anchors, mrid, ctx.now)
        elif candidate == "ROLLING_MEAN_12":
            preds = bt.backtest_rolling_mean(ds, anchors, mrid, ctx.now)
        elif family == "gbr":
            preds = bt.backtest_model(ds, anchors, bt.gbt_fit_predict(**fit_params), mrid, ctx.now)
        elif candidate == "RIDGE_LOG":
            preds = bt.backtest_model(ds, anchors, bt.ridge_log_fit_predict(**fit_params), mrid, ctx.now)
        else:
            raise ValueError(f"unknown candidate {candidate}")
        sinks.replace_slice(preds.drop("model_run_id"), ctx.path("predictions"), {"model_run_id": mrid})
    except Exception:
        record_model_run_status(ctx, mrid, "FAILED")
        raise
    record_model_run_status(ctx, mrid, "SUCCEEDED")
    return sinks.read_slice(ctx.spark, ctx.path("predictions"), {"model_run_id": mrid})


def _prediction_rows(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    return df.select(F.col("unit_code").alias("unit"), "category", "anchor_seq", "horizon", "target_seq",
                     "y_true", "y_pred", *(extra or []))


def backtest_seasonal_naive(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonal-naive backtest on the rolling-origin anchors: the actual 12 months before the target."""
    return _prediction_rows(run_backtest(Context(spark, folder), "SEASONAL_NAIVE_LAG12"))


BACKTEST_SEASONAL_NAIVE_SQL = with_ctes(_TS, """
SELECT t.unit, t.category, t.anchor_seq, t.horizon, t.target_seq, t.y AS y_true, p.revenue AS y_pred
FROM ts t JOIN live_folds f ON t.anchor_seq = f.fold_anchor
LEFT JOIN actuals p ON p.unit = t.unit AND p.category = t.category AND p.seq = t.target_seq - 12
""", _TRAINING_CTE + "," + _FOLDS_CTE)


def backtest_gbt_global(spark: SparkSession, folder: str) -> DataFrame:
    """One boosted-tree model per fold across all series and horizons on the signed-log target."""
    p = run_backtest(Context(spark, folder), "GBR_OHE")
    return p.select(F.col("unit_code").alias("unit"), "category", "anchor_seq", "horizon", "y_true", "y_pred",
                    "lo", "hi")


def backtest_ridge_log(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge on the signed-log target with clipped predictions (the retired candidate)."""
    p = run_backtest(Context(spark, folder), "RIDGE_LOG")
    return p.select(F.col("unit_code").alias("unit"), "category", "anchor_seq", "horizon", "y_true", "y_pred")


def backtest_ridge_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge on the raw target without calendar, seq or horizon features, on rolling-origin folds."""
    ctx = Context(spark, folder)
    ds = ctx.stored_training
    anchors = bt.fold_anchors(ds)
    mrid = model_run_id_for(ctx.run_id, "RIDGE_RAW")
    preds = bt.backtest_model(ds, anchors, bt.ridge_raw_fit_predict(), mrid, ctx.now)
    sinks.replace_slice(preds.drop("model_run_id"), ctx.path("predictions"), {"model_run_id": mrid})
    p = sinks.read_slice(spark, ctx.path("predictions"), {"model_run_id": mrid})
    return p.select(F.col("unit_code").alias("unit"), "category", "anchor_seq", "horizon", "y_true", "y_pred")


def signed_log_target(spark: SparkSession, folder: str, eps: float = 100.0) -> DataFrame:
    """Signed log (natural and base 10) of backtest actuals and the natural inverse, per row."""
    p = Context(spark, folder).predictions.filter(F.col("y_true").isNotNull())
    t = signed_log("y_true", eps)
    return p.select("model_run_id", "unit_code", "category", "anchor_seq", "horizon", t.alias("t"),
                    signed_log10("y_true", eps).alias("t10"), signed_exp(t, eps).alias("back"))


SIGNED_LOG_TARGET_SQL = """
SELECT model_run_id, unit_code, category, anchor_seq, horizon,
       sign(CAST(y_true AS DOUBLE)) * ln(1 + abs(CAST(y_true AS DOUBLE)) / 100) AS t,
       sign(CAST(y_true AS DOUBLE)) * log10(1 + abs(CAST(y_true AS DOUBLE)) / 100) AS t10,
       CAST(y_true AS DOUBLE) AS back
FROM backtest_predictions WHERE y_true IS NOT NULL
"""


# -- metrics over the prediction history ---------------------------------------------------------

def _errors(ctx: Context) -> DataFrame:
    return ctx.errors


def prediction_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct prediction of a registered run: signed and absolute errors and the baseline's abs error."""
    return _errors(Context(spark, folder)).select(
        "model_run_id", "unit_code", "category", "anchor_seq", "horizon", "resid", "e", "abs_e", "abs_y",
        "base_abs_e")


PREDICTION_ERRORS_SQL = with_ctes(["preds", "errs"], """
SELECT model_run_id, unit_code, category, anchor_seq, horizon, resid, e, abs_e, abs_y, base_abs_e FROM errs
""")


def recent_trend(spark: SparkSession, folder: str, model_run_id: str | None = None) -> DataFrame:
    """Per series and anchor of one model run at horizon 1: slope of the last six actuals."""
    ctx = Context(spark, folder)
    run = model_run_id or champion_model_run(ctx)
    p = (ctx.predictions.filter((F.col("model_run_id") == run) & (F.col("horizon") == 1))
         .select("unit_code", "category", "anchor_seq", "y_true").distinct())
    return features.recent_trend(p)


def champion_model_run(ctx: Context) -> str:
    """The global champion model run of the as-of month's run, over the given predictions."""
    run = ctx.model_run_of_asof()
    row = metrics.global_champion(metrics_long_frame(ctx, run), ctx.model_runs, run).collect()
    if not row:
        raise ValueError("no successful model run to choose a champion from")
    return row[0]["model_run_id"]


_CHAMPION = ["months", "asof_m", "preds", "errs", "champion_run", "micro", "champion"]

RECENT_TREND_SQL = with_ctes(_CHAMPION, """
SELECT unit_code, category, anchor_seq,
       CASE WHEN count(*) OVER w = 6 AND count(y_true) OVER w = 6
            THEN coalesce(regr_slope(CAST(y_true AS DOUBLE), CAST(i AS DOUBLE)) OVER w, 0) ELSE 0 END AS trend
FROM (SELECT *, row_number() OVER (PARTITION BY unit_code, category ORDER BY anchor_seq) AS i
      FROM (SELECT DISTINCT unit_code, category, anchor_seq, y_true FROM backtest_predictions
            WHERE horizon = 1 AND model_run_id = (SELECT model_run_id FROM champion)))
WINDOW w AS (PARTITION BY unit_code, category ORDER BY anchor_seq ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
""")


def metrics_micro(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled accuracy per model run, overall (horizon NULL) and per horizon."""
    return metrics.metrics_micro(_errors(Context(spark, folder)))


METRICS_MICRO_SQL = with_ctes(["preds", "errs", "micro"], "SELECT * FROM micro")


def metrics_macro(spark: SparkSession, folder: str) -> DataFrame:
    """Series-averaged accuracy per model run, overall and per horizon."""
    return metrics.metrics_macro(_errors(Context(spark, folder)))


_MACRO_CTE = """
per_series AS (
  SELECT model_run_id, horizon, unit_code, category,
         avg(CAST(abs_e AS DOUBLE)) AS mae, sqrt(avg(CAST(e AS DOUBLE) * CAST(e AS DOUBLE))) AS rmse,
         CAST(sum(abs_e) AS DOUBLE) / nullif(CAST(sum(abs_y) AS DOUBLE), 0) AS wape,
         avg(CASE WHEN abs_y >= 100 THEN CAST(abs_e AS DOUBLE) / nullif(CAST(abs_y AS DOUBLE), 0) END) AS mape_eps,
         avg(CAST(abs_e AS DOUBLE)) / nullif(avg(CAST(base_abs_e AS DOUBLE)), 0) AS mase,
         CAST(sum(e) AS DOUBLE) / nullif(CAST(sum(abs_y) AS DOUBLE), 0) AS bias
  FROM errs GROUP BY GROUPING SETS ((model_run_id, unit_code, category), (model_run_id, horizon, unit_code, category))),
macro AS (
  SELECT model_run_id, CAST(horizon AS INTEGER) AS horizon, avg(mae) AS mae, avg(rmse) AS rmse, avg(wape) AS wape,
         avg(mape_eps) AS mape_eps, avg(mase) AS mase, avg(bias) AS bias
  FROM per_series GROUP BY model_run_id, horizon)"""

METRICS_MACRO_SQL = with_ctes(["preds", "errs"], "SELECT * FROM macro", _MACRO_CTE)


def metrics_long_frame(ctx: Context, run_id: str | None = None) -> DataFrame:
    """Long metrics of all registered model runs, or only of those that belong to ``run_id``."""
    e = _errors(ctx)
    if run_id is not None:
        e = e.filter(F.col("run_id") == run_id)
    return metrics.metrics_long(metrics.metrics_micro(e), metrics.metrics_macro(e), ctx.now)


def metrics_long(spark: SparkSession, folder: str) -> DataFrame:
    """Micro and macro metrics as long rows, replacing each model run's rows in the metrics table."""
    ctx = Context(spark, folder)
    rows = metrics_long_frame(ctx).checkpoint(eager=True)
    path = ctx.path("metrics")
    sinks.replace_slices(rows, path, "model_run_id")
    stored = sinks.read_table(spark, path).join(rows.select("model_run_id").distinct(), "model_run_id", "left_semi")
    return stored.select("model_run_id", "scope", "metric", "horizon", "series_agg", "value")


METRICS_LONG_SQL = with_ctes(["preds", "errs", "micro"], """
SELECT model_run_id, CASE WHEN horizon IS NULL THEN 'OVERALL' ELSE 'BY_HORIZON' END AS scope, upper(metric) AS metric,
       horizon, series_agg, value
FROM (
  SELECT model_run_id, horizon, 'MICRO' AS series_agg, UNNEST(['MAE', 'RMSE', 'WAPE', 'MAPE_EPS', 'MASE', 'BIAS']) AS metric,
         UNNEST([mae, rmse, wape, mape_eps, mase, bias]) AS value FROM micro
  UNION ALL
  SELECT model_run_id, horizon, 'MACRO', UNNEST(['MAE', 'RMSE', 'WAPE', 'MAPE_EPS', 'MASE', 'BIAS']),
         UNNEST([mae, rmse, wape, mape_eps, mase, bias]) FROM macro)
""", _MACRO_CTE)


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Best run of each candidate by overall pooled WAPE, best first."""
    ctx = Context(spark, folder)
    return metrics.leaderboard(metrics_long_frame(ctx), ctx.model_runs)


MODEL_LEADERBOARD_SQL = with_ctes(["preds", "errs", "micro"], """
SELECT candidate, model_run_id, family, wape, started_at FROM (
  SELECT r.candidate, r.model_run_id, r.family, m.wape, r.started_at,
         row_number() OVER (PARTITION BY r.candidate ORDER BY m.wape, r.started_at DESC, r.model_run_id) AS rn
  FROM micro m JOIN model_runs r ON r.model_run_id = m.model_run_id
  WHERE m.horizon IS NULL AND m.wape IS NOT NULL)
WHERE rn = 1 ORDER BY wape, candidate
""")


def global_champion(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """The run's champion by lowest overall pooled WAPE, upserted into the champions table."""
    ctx = Context(spark, folder)
    run = run_id or ctx.model_run_of_asof()
    champ = metrics.global_champion(metrics_long_frame(ctx, run), ctx.model_runs, run, ctx.now)
    keys = ["asof_period", "scope", "unit", "category"]
    sinks.upsert(ctx.path("champions"), champ, keys, update_matches=True)
    return champ.select("unit", "category", "asof_period", "scope", "model_run_id", "metric", "evidence")


GLOBAL_CHAMPION_KEYS_SQL = with_ctes(_CHAMPION, """
SELECT '__ALL__' AS unit, '__ALL__' AS category, (SELECT period FROM asof_m) AS asof_period, 'GLOBAL' AS scope,
       model_run_id, 'WAPE' AS metric FROM champion
""")


def override_champions(ctx: Context, overrides: DataFrame) -> DataFrame:
    """Series overrides as rows of the champions table."""
    return overrides.select(
        F.col("unit_code").alias("unit"), "category", F.lit(ctx.asof.period).cast("int").alias("asof_period"),
        F.lit("SERIES").alias("scope"), "model_run_id", F.lit("WAPE").alias("metric"),
        F.to_json(F.struct("wape", "champion_wape", "gain")).alias("evidence"),
        F.lit("series_override").alias("selected_by"), F.lit(ctx.now).cast("timestamp_ntz").alias("selected_at"))


def _challengers(ctx: Context, champion_run: str) -> list[str]:
    run = ctx.model_run_of_asof()
    rows = (ctx.model_runs.filter((F.col("run_id") == run) & (F.col("status") == "SUCCEEDED")
                                  & (F.col("model_run_id") != champion_run)).select("model_run_id").collect())
    return sorted(r[0] for r in rows)


def series_overrides(spark: SparkSession, folder: str, min_gain: float = 0.05,
                     max_bias: float | None = 0.02) -> DataFrame:
    """Series handed to a challenger that beats the global champion there; upserted as SERIES champions."""
    ctx = Context(spark, folder)
    champ = champion_model_run(ctx)
    out = metrics.series_overrides(_errors(ctx), champ, _challengers(ctx, champ), min_gain, max_bias)
    sinks.upsert(ctx.path("champions"), override_champions(ctx, out), ["asof_period", "scope", "unit", "category"], update_matches=True)
    return out


SERIES_OVERRIDES_SQL = with_ctes(_CHAMPION, """
SELECT unit_code, category, model_run_id, wape, champion_wape, gain FROM (
  SELECT s.unit_code, s.category, s.model_run_id, s.wape, c.wape AS champion_wape,
         (c.wape - s.wape) / c.wape AS gain,
         row_number() OVER (PARTITION BY s.unit_code, s.category ORDER BY s.wape, s.model_run_id) AS rn
  FROM sw s JOIN sw c ON c.unit_code = s.unit_code AND c.category = s.category
       AND c.model_run_id = (SELECT model_run_id FROM champion)
  WHERE s.model_run_id IN (SELECT r.model_run_id FROM model_runs r JOIN champion_run cr ON r.run_id = cr.run_id
                           WHERE r.status = 'SUCCEEDED')
    AND s.model_run_id <> (SELECT model_run_id FROM champion)
    AND c.wape > 0 AND (c.wape - s.wape) / c.wape >= 0.05 AND abs(s.bias) <= 0.02)
WHERE rn = 1
""", """
sw AS (
  SELECT model_run_id, unit_code, category,
         CAST(sum(abs_e) AS DOUBLE) / nullif(CAST(sum(abs_y) AS DOUBLE), 0) AS wape,
         CAST(sum(e) AS DOUBLE) / nullif(CAST(sum(abs_y) AS DOUBLE), 0) AS bias
  FROM errs GROUP BY ALL)""")


def model_scorecard(spark: SparkSession, folder: str, n: int = 20, series_agg: str = "MICRO") -> DataFrame:
    """Latest model runs with their six overall metrics as columns and the best WAPE marked."""
    ctx = Context(spark, folder)
    return metrics.model_scorecard(metrics_long_frame(ctx), ctx.model_runs, n, series_agg)


MODEL_SCORECARD_SQL = with_ctes(["preds", "errs", "micro"], """
SELECT model_run_id, candidate, status, mae, rmse, wape_pct, mape_pct, mase, bias_pct,
       coalesce(wape_pct = min(wape_pct) OVER (), false) AS is_best
FROM (
  SELECT r.model_run_id, r.candidate, r.status, round(m.mae, 2) AS mae, round(m.rmse, 2) AS rmse,
         round(m.wape * 100, 2) AS wape_pct, round(m.mape_eps * 100, 2) AS mape_pct, round(m.mase, 2) AS mase,
         round(m.bias * 100, 2) AS bias_pct, r.started_at
  FROM (SELECT * FROM model_runs ORDER BY started_at DESC, model_run_id LIMIT 20) r
  LEFT JOIN micro m ON m.model_run_id = r.model_run_id AND m.horizon IS NULL)
ORDER BY started_at DESC, model_run_id
""")


def champion_vs_challenger(spark: SparkSession, folder: str, champion: str | None = None,
                           challenger: str | None = None, threshold: float = 0.10) -> DataFrame:
    """Paired comparison of two model runs; by default the global champion against the runner-up."""
    ctx = Context(spark, folder)
    if champion is None or challenger is None:
        ranked = (metrics.champion_choice(metrics_long_frame(ctx), ctx.model_runs, ctx.model_run_of_asof())
                  .orderBy("_rank").select("model_run_id").limit(2).collect())
        champion = champion or ranked[0][0]
        challenger = challenger or ranked[1][0]
    return metrics.compare_runs(_errors(ctx), champion, challenger, threshold)


CHAMPION_VS_CHALLENGER_SQL = with_ctes(_CHAMPION, """
SELECT count(*) AS pairs,
       CAST(sum(c.abs_e) AS DOUBLE) / nullif(CAST(sum(c.abs_y) AS DOUBLE), 0) AS champion_wape,
       CAST(sum(x.abs_e) AS DOUBLE) / nullif(CAST(sum(c.abs_y) AS DOUBLE), 0) AS challenger_wape,
       avg(CAST(c.abs_e AS DOUBLE)) AS champion_mae, avg(CAST(x.abs_e AS DOUBLE)) AS challenger_mae,
       CAST(sum(c.e) AS DOUBLE) / nullif(CAST(sum(c.abs_y) AS DOUBLE), 0) AS champion_bias,
       CAST(sum(x.e) AS DOUBLE) / nullif(CAST(sum(c.abs_y) AS DOUBLE), 0) AS challenger_bias,
       (champion_wape - challenger_wape) / nullif(champion_wape, 0) AS wape_gain,
       (champion_mae - challenger_mae) / nullif(champion_mae, 0) AS mae_gain,
       coalesce((champion_wape - challenger_wape) / nullif(champion_wape, 0) > 0.10, false) AS success
FROM errs c JOIN errs x ON x.unit_code = c.unit_code AND x.category = c.category AND x.anchor_seq = c.anchor_seq
     AND x.horizon = c.horizon
WHERE c.model_run_id = (SELECT model_run_id FROM champion) AND x.model_run_id = (SELECT model_run_id FROM runner_up)
  AND c.y_pred IS NOT NULL AND x.y_pred IS NOT NULL
""", """
runner_up AS (
  SELECT r.model_run_id FROM model_runs r JOIN champion_run c ON r.run_id = c.run_id
  LEFT JOIN micro m ON m.model_run_id = r.model_run_id AND m.horizon IS NULL
  WHERE r.status = 'SUCCEEDED'
  ORDER BY m.wape ASC NULLS LAST, r.model_run_id ASC LIMIT 1 OFFSET 1)""")
