"""Diagnostic, data-check and run-record jobs.

Model-run diagnostics default to the global champion of the as-of month's run,
chosen from the prediction history as in model selection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.operators import checks, diagnostics
from monthcast.plans import publishing
from monthcast.plans.context import Context
from monthcast.plans.modelling import champion_model_run
from monthcast.plans.sql_common import with_ctes
from monthcast.sources import sinks

_CH = ["months", "asof_m", "preds", "errs", "champion_run", "micro", "champion"]
_CHAMP_ROWS = "(SELECT * FROM errs WHERE model_run_id = (SELECT model_run_id FROM champion))"


def accuracy_by_family(spark: SparkSession, folder: str, asof_period: int | None = None) -> DataFrame:
    """Accuracy per model family at one as-of month."""
    ctx = Context(spark, folder)
    return diagnostics.accuracy_by_family(ctx.errors, ctx.model_runs, asof_period or ctx.asof.period)


ACCURACY_BY_FAMILY_SQL = with_ctes(_CH, """
SELECT family, count(*) AS rows, count(DISTINCT unit_code) AS units, avg(CAST(abs_e AS DOUBLE)) AS mae,
       avg(CASE WHEN y_true <> 0 THEN CAST(abs_e AS DOUBLE) / CAST(abs_y AS DOUBLE) END) * 100 AS mape_pct,
       CAST(sum(abs_e) AS DOUBLE) / nullif(CAST(sum(abs_y) AS DOUBLE), 0) * 100 AS wape_pct,
       sqrt(avg(CAST(e AS DOUBLE) * CAST(e AS DOUBLE))) AS rmse,
       covar_samp(CAST(y_pred AS DOUBLE), CAST(y_true AS DOUBLE))
         / nullif(stddev_samp(CAST(y_pred AS DOUBLE)) * stddev_samp(CAST(y_true AS DOUBLE)), 0) AS corr
FROM errs WHERE y_pred IS NOT NULL AND y_true IS NOT NULL
  AND model_run_id IN (SELECT model_run_id FROM model_runs WHERE asof_period = (SELECT period FROM asof_m))
GROUP BY family
""")


def accuracy_by_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """The champion's accuracy per horizon."""
    ctx = Context(spark, folder)
    return diagnostics.accuracy_by_horizon(ctx.errors, champion_model_run(ctx))


ACCURACY_BY_HORIZON_SQL = with_ctes(_CH, f"""
SELECT horizon, count(*) AS rows, avg(CAST(abs_e AS DOUBLE)) AS mae,
       CAST(sum(abs_e) AS DOUBLE) / nullif(CAST(sum(abs_y) AS DOUBLE), 0) * 100 AS wape_pct,
       avg(CAST(y_pred AS DOUBLE)) AS mean_pred, avg(CAST(y_true AS DOUBLE)) AS mean_true
FROM {_CHAMP_ROWS} WHERE y_pred IS NOT NULL GROUP BY horizon
""")


def champion_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """The global champion's pooled accuracy with bias over the signed actual total."""
    ctx = Context(spark, folder)
    return diagnostics.champion_accuracy(ctx.errors, champion_model_run(ctx))


CHAMPION_ACCURACY_SQL = with_ctes(_CH, f"""
SELECT count(*) AS rows, avg(CAST(abs_e AS DOUBLE)) AS mae,
       CAST(sum(abs_e) AS DOUBLE) / nullif(CAST(sum(abs_y) AS DOUBLE), 0) * 100 AS wape_pct,
       CAST(sum(y_pred) AS DECIMAL(18,2)) AS sum_pred, CAST(sum(y_true) AS DECIMAL(18,2)) AS sum_true,
       CAST(sum(y_pred) - sum(y_true) AS DOUBLE) / nullif(CAST(sum(y_true) AS DOUBLE), 0) * 100 AS bias_pct
FROM {_CHAMP_ROWS} WHERE y_pred IS NOT NULL
""")


def worst_series(spark: SparkSession, folder: str, model_run_id: str | None = None) -> DataFrame:
    """Series with the highest WAPE among those with material actual revenue."""
    ctx = Context(spark, folder)
    return diagnostics.worst_series(ctx.errors, model_run_id or champion_model_run(ctx))


WORST_SERIES_SQL = with_ctes(_CH, f"""
SELECT unit_code, category, count(*) AS rows,
       CAST(sum(abs_e) AS DOUBLE) / nullif(CAST(sum(abs_y) AS DOUBLE), 0) AS wape,
       avg(CAST(abs_y AS DOUBLE)) AS mean_abs_y
FROM {_CHAMP_ROWS} GROUP BY unit_code, category HAVING sum(abs_y) > 50000
ORDER BY wape DESC NULLS LAST, unit_code, category LIMIT 20
""")


def worst_predictions(spark: SparkSession, folder: str, by: str = "ABS", model_run_id: str | None = None) -> DataFrame:
    """Largest single backtest errors of a model run, by absolute or percentage error."""
    ctx = Context(spark, folder)
    return diagnostics.worst_predictions(ctx.errors, model_run_id or champion_model_run(ctx), by)


WORST_PREDICTIONS_SQL = with_ctes(_CH, f"""
SELECT unit_code, category, anchor_seq, horizon, y_true, y_pred, abs_e FROM {_CHAMP_ROWS}
ORDER BY abs_e DESC NULLS LAST, unit_code, category, anchor_seq, horizon LIMIT 30
""")


def prediction_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per model run, value ranges of actuals and predictions."""
    return diagnostics.prediction_profile(Context(spark, folder).errors)


PREDICTION_PROFILE_SQL = with_ctes(["preds", "errs"], """
SELECT model_run_id, count(*) AS rows, min(CAST(y_true AS DOUBLE)) AS min_true, avg(CAST(y_true AS DOUBLE)) AS mean_true,
       max(CAST(y_true AS DOUBLE)) AS max_true, min(CAST(y_pred AS DOUBLE)) AS min_pred,
       avg(CAST(y_pred AS DOUBLE)) AS mean_pred, max(CAST(y_pred AS DOUBLE)) AS max_pred,
       stddev_samp(CAST(y_pred AS DOUBLE)) AS std_pred,
       CAST(sum(abs_e) AS DOUBLE) / nullif(CAST(sum(abs_y) AS DOUBLE), 0) AS wape
FROM errs GROUP BY model_run_id
""")


def scale_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each run's predictions sit on the raw or the signed-log scale."""
    return diagnostics.scale_check(Context(spark, folder).errors)


SCALE_CHECK_SQL = with_ctes(["preds", "errs"], """
SELECT model_run_id, avg(abs(p - y)) AS mae_raw, avg(abs(p - t)) AS mae_log,
       covar_samp(p, y) / nullif(stddev_samp(p) * stddev_samp(y), 0) AS corr_raw,
       covar_samp(p, t) / nullif(stddev_samp(p) * stddev_samp(t), 0) AS corr_log
FROM (SELECT model_run_id, CAST(y_pred AS DOUBLE) AS p, CAST(y_true AS DOUBLE) AS y,
             sign(CAST(y_true AS DOUBLE)) * ln(1 + abs(CAST(y_true AS DOUBLE)) / 100) AS t
      FROM errs WHERE y_pred IS NOT NULL AND y_true IS NOT NULL)
GROUP BY model_run_id
""")


def residual_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Per series, the spread of the champion's signed backtest errors."""
    ctx = Context(spark, folder)
    return diagnostics.residual_distribution(ctx.errors, champion_model_run(ctx))


RESIDUAL_DISTRIBUTION_SQL = with_ctes(_CH, f"""
SELECT unit_code, category, count(*) AS rows, avg(CAST(abs_e AS DOUBLE)) AS mae,
       stddev_samp(CAST(e AS DOUBLE)) AS std_e, quantile_cont(CAST(e AS DOUBLE), 0.1) AS p10,
       quantile_cont(CAST(e AS DOUBLE), 0.9) AS p90,
       quantile_cont(CAST(e AS DOUBLE), 0.9) - quantile_cont(CAST(e AS DOUBLE), 0.1) AS spread
FROM {_CHAMP_ROWS} WHERE e IS NOT NULL GROUP BY unit_code, category
""")


def _series_errors(ctx: Context, model_run_id: str | None = None, horizon: int = 1) -> DataFrame:
    return diagnostics.series_errors(ctx.errors, model_run_id or champion_model_run(ctx), horizon)


def series_errors(spark: SparkSession, folder: str, model_run_id: str | None = None, horizon: int = 1) -> DataFrame:
    """Per series accuracy and volatility of a model run at one horizon."""
    return _series_errors(Context(spark, folder), model_run_id, horizon)


_SERIES_ERRORS_CTE = f"""
se AS (
  SELECT unit_code, category, count(*) AS months, avg(CAST(y_true AS DOUBLE)) AS mean_y,
         sum(CAST(abs_e AS DOUBLE)) AS sum_abs_e, sum(CAST(abs_y AS DOUBLE)) AS sum_abs_y,
         CAST(sum(abs_e) AS DOUBLE) / nullif(CAST(sum(abs_y) AS DOUBLE), 0) AS wape,
         avg(CAST(abs_e AS DOUBLE)) AS mae, CAST(sum(e) AS DOUBLE) / nullif(CAST(sum(abs_y) AS DOUBLE), 0) AS bias,
         stddev_samp(CAST(y_true AS DOUBLE)) AS std_y,
         count(*) FILTER (WHERE y_true = 0) / count(*) AS zero_share,
         stddev_samp(CAST(y_true AS DOUBLE)) / nullif(abs(avg(CAST(y_true AS DOUBLE))), 0) AS cv
  FROM {_CHAMP_ROWS} WHERE horizon = 1 GROUP BY unit_code, category)"""

SERIES_ERRORS_SQL = with_ctes(_CH, "SELECT * FROM se", _SERIES_ERRORS_CTE)


def overall_accuracy(spark: SparkSession, folder: str, model_run_id: str | None = None) -> DataFrame:
    """One-line accuracy of a model run at horizon one."""
    ctx = Context(spark, folder)
    return diagnostics.overall_accuracy(ctx.errors, model_run_id or champion_model_run(ctx))


OVERALL_ACCURACY_SQL = with_ctes(_CH, f"""
SELECT CAST(sum(abs_e) AS DOUBLE) / nullif(CAST(sum(abs_y) AS DOUBLE), 0) AS wape, avg(CAST(abs_e AS DOUBLE)) AS mae,
       CAST(sum(e) AS DOUBLE) / nullif(CAST(sum(y_true) AS DOUBLE), 0) AS bias,
       count(DISTINCT (unit_code, category)) AS series, avg(CAST(y_true AS DOUBLE)) AS mean_y
FROM {_CHAMP_ROWS} WHERE horizon = 1
""")


def errors_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Series errors pooled per category."""
    return diagnostics.errors_by_group(_series_errors(Context(spark, folder)), "category")


ERRORS_BY_GROUP_SQL = with_ctes(_CH, """
SELECT category, count(*) AS series, sum(mean_y * months) AS sum_y, sum(sum_abs_e) AS sum_abs_e,
       avg(wape) AS mean_wape, avg(cv) AS mean_cv, avg(zero_share) AS mean_zero_share,
       sum(sum_abs_e) / nullif(sum(sum_abs_y), 0) AS pooled_wape
FROM se GROUP BY category
""", _SERIES_ERRORS_CTE)


def top_series_by_error(spark: SparkSession, folder: str, by: str = "ERROR", n: int = 50) -> DataFrame:
    """Top series by mean revenue or total error, with shares and the running combined share."""
    return diagnostics.top_series(_series_errors(Context(spark, folder)), by, n)


TOP_SERIES_BY_ERROR_SQL = with_ctes(_CH, """
SELECT unit_code, category, value, share, sum(share) OVER (ORDER BY value DESC NULLS LAST, unit_code, category
                                                          ROWS UNBOUNDED PRECEDING) AS cum_share
FROM (SELECT unit_code, category, sum_abs_e AS value, sum_abs_e / nullif((SELECT sum(sum_abs_e) FROM se), 0) AS share
      FROM se ORDER BY sum_abs_e DESC NULLS LAST, unit_code, category LIMIT 50)
""", _SERIES_ERRORS_CTE)


def priority_series(spark: SparkSession, folder: str) -> DataFrame:
    """Series in both the top 20 by revenue and the top 20 by error, labelled by error pattern."""
    return diagnostics.priority_series(_series_errors(Context(spark, folder)))


PRIORITY_SERIES_SQL = with_ctes(_CH, """
SELECT s.unit_code, s.category,
       CASE WHEN s.cv >= 1 THEN 'VOLATILE' WHEN s.zero_share >= 0.3 THEN 'INTERMITTENT'
            WHEN s.wape > 0.5 THEN 'STRUGGLING' ELSE 'STABLE' END AS label
FROM se s
JOIN (SELECT unit_code, category FROM se ORDER BY mean_y DESC NULLS LAST, unit_code, category LIMIT 20) a
  USING (unit_code, category)
JOIN (SELECT unit_code, category FROM se ORDER BY sum_abs_e DESC NULLS LAST, unit_code, category LIMIT 20) b
  USING (unit_code, category)
""", _SERIES_ERRORS_CTE)


def series_health(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and shares of volatile, stable and material series."""
    ctx = Context(spark, folder)
    run = champion_model_run(ctx)
    overall = diagnostics.overall_accuracy(ctx.errors, run).collect()[0]["mean_y"]
    return diagnostics.series_health(_series_errors(ctx, run), overall)


SERIES_HEALTH_SQL = with_ctes(_CH, """
SELECT c.class, c.series, c.series * 100.0 / t.n AS pct
FROM (SELECT count(*) AS n,
             count(*) FILTER (WHERE coalesce(cv >= 1, false) OR coalesce(zero_share >= 0.3, false)) AS v,
             count(*) FILTER (WHERE coalesce(cv < 0.5, false) AND coalesce(zero_share < 0.05, false)) AS s,
             count(*) FILTER (WHERE coalesce(mean_y >= 0.01 * (SELECT avg(CAST(y_true AS DOUBLE)) FROM ch1), false))
               AS m,
             count(*) FILTER (WHERE (coalesce(cv >= 1, false) OR coalesce(zero_share >= 0.3, false))
                              AND coalesce(mean_y >= 0.01 * (SELECT avg(CAST(y_true AS DOUBLE)) FROM ch1), false))
               AS vm
      FROM se) t,
     LATERAL (VALUES ('VOLATILE', t.v), ('STABLE', t.s), ('MATERIAL', t.m), ('VOLATILE_AND_MATERIAL', t.vm))
       c(class, series)
""", _SERIES_ERRORS_CTE + f""",
ch1 AS (SELECT * FROM {_CHAMP_ROWS} WHERE horizon = 1)""")


# -- data checks ---------------------------------------------------------------------------------

def orphan_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest rows whose model run is missing from the registry."""
    ctx = Context(spark, folder)
    return checks.orphan_predictions(ctx.predictions, ctx.model_runs).select(
        "model_run_id", "unit_code", "category", "anchor_seq", "horizon")


ORPHAN_PREDICTIONS_SQL = """
SELECT model_run_id, unit_code, category, anchor_seq, horizon FROM backtest_predictions
WHERE model_run_id NOT IN (SELECT model_run_id FROM model_runs)
"""


def backtest_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per model run and per anchor: rows, missing values, horizon and target spans."""
    return checks.backtest_coverage(Context(spark, folder).predictions)


BACKTEST_COVERAGE_SQL = """
SELECT model_run_id, CAST(anchor_seq AS INTEGER) AS anchor_seq, count(*) AS rows,
       count(*) FILTER (WHERE y_pred IS NULL) AS null_pred, count(*) FILTER (WHERE y_true IS NULL) AS null_true,
       count(DISTINCT horizon) AS horizons, min(horizon) AS min_h, max(horizon) AS max_h,
       min(target_seq) AS min_target, max(target_seq) AS max_target
FROM backtest_predictions GROUP BY GROUPING SETS ((model_run_id), (model_run_id, anchor_seq))
"""


def forecast_eligibility_check(spark: SparkSession, folder: str, forecast_run_id: str | None = None) -> DataFrame:
    """How many units of the forecast run are eligible and how many are not."""
    ctx = Context(spark, folder)
    return checks.forecast_eligibility_check(ctx.forecast_rows(forecast_run_id), ctx.eligibility)


FORECAST_ELIGIBILITY_CHECK_SQL = with_ctes(
    ["months", "asof_m", "facts", "cube", "unit_monthly", "cfg", "stats", "excl", "elig", "eligible", "fc"], """
SELECT count(*) AS units, count(*) FILTER (WHERE e.unit IS NOT NULL) AS eligible,
       count(*) FILTER (WHERE e.unit IS NULL) AS not_eligible
FROM (SELECT DISTINCT unit_code FROM fc) u LEFT JOIN eligible e ON e.unit = u.unit_code
""")


def negative_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Series whose lower bounds, rebuilt without the zero floor, fall below zero."""
    return checks.negative_bounds(Context(spark, folder).tables.published_forecast)


NEGATIVE_BOUNDS_SQL = """
SELECT unit_code, category, count(*) AS months, CAST(min(lo2) AS DECIMAL(18,2)) AS min_lo,
       avg(CAST(lo2 AS DOUBLE)) AS mean_lo, avg(CAST(forecast AS DOUBLE)) AS mean_forecast
FROM (SELECT *, forecast - (hi - forecast) AS lo2 FROM published_forecast) WHERE lo2 < 0
GROUP BY unit_code, category ORDER BY min_lo, unit_code, category LIMIT 20
"""


def forecast_profile(spark: SparkSession, folder: str, forecast_run_id: str | None = None) -> DataFrame:
    """Profile of a forecast run overall and by target month."""
    return checks.forecast_profile(Context(spark, folder).forecast_rows(forecast_run_id))


FORECAST_PROFILE_SQL = with_ctes(["fc"], """
SELECT CAST(target_period AS INTEGER) AS target_period, count(*) AS rows, count(DISTINCT unit_code) AS units,
       count(DISTINCT (unit_code, category)) AS series, CAST(sum(forecast) AS DECIMAL(18,2)) AS total,
       CAST(min(forecast) AS DECIMAL(18,2)) AS min, CAST(max(forecast) AS DECIMAL(18,2)) AS max,
       avg(horizon) AS mean_h
FROM fc GROUP BY GROUPING SETS ((), (target_period))
""")


def run_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts and spans of the run's built tables against the current tables.

    Prepares the run first if it has never finished.
    """
    ctx = Context(spark, folder)
    if publishing.finished_at(ctx) is None:
        publishing.run_monthly(ctx)
    slice_ = {"run_id": ctx.run_id}

    def span(name: str, period_col: str, current: str, per_run: str) -> DataFrame:
        cur = sinks.read_table(spark, ctx.path(current))
        run = sinks.read_slice(spark, ctx.path(per_run), slice_)
        if current == "mix":
            cur = cur.filter(F.col("asof_period") == ctx.asof.period)
        c = cur.agg(F.count(F.lit(1)).alias("current_rows"))
        r = run.agg(F.count(F.lit(1)).alias("run_rows"), F.min(period_col).cast("int").alias("min_period"),
                    F.max(period_col).cast("int").alias("max_period"),
                    *([F.countDistinct("unit", "category").alias("series"),
                       F.countDistinct("anchor_seq").alias("anchors"),
                       F.countDistinct("horizon").alias("horizons")] if name == "TRAINING_SET" else
                      [F.lit(None).cast("bigint").alias(x) for x in ("series", "anchors", "horizons")]))
        cv = c.collect()[0]["current_rows"]
        return r.select(F.lit(name).alias("table_name"), F.lit(cv).cast("bigint").alias("current_rows"), "run_rows",
                        "min_period", "max_period", "series", "anchors", "horizons")

    parts = [span("ACTUALS", "period", "actuals", "actuals_by_run"),
             span("BUDGET", "period", "budget", "budget_by_run"),
             span("MIX", "asof_period", "mix", "mix_by_run"),
             span("TRAINING_SET", "anchor_period", "training_set", "training_set_by_run")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- run records ---------------------------------------------------------------------------------

def latest_run(spark: SparkSession, folder: str, status: str | None = None) -> DataFrame:
    """The newest run from the run event log, optionally the newest with a given status."""
    return checks.latest_run(Context(spark, folder).tables.run_log, status)


LATEST_RUN_SQL = """
SELECT run_id, run_type, status, asof_period, triggered_at, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY updated_at DESC, status DESC) AS rn FROM run_log)
WHERE rn = 1 ORDER BY triggered_at DESC, run_id DESC LIMIT 1
"""


def model_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The model registry by scope, family and status with first and last start times."""
    return checks.model_run_summary(Context(spark, folder).model_runs)


MODEL_RUN_SUMMARY_SQL = """
SELECT scope, family, status, count(*) AS runs, min(started_at) AS first_started, max(started_at) AS last_started
FROM model_runs GROUP BY scope, family, status
"""
