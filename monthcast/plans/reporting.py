"""Report jobs over the latest published forecast run, actuals, budget and backtests."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.operators import reports, scoring
from monthcast.plans import preparation
from monthcast.plans.context import Context
from monthcast.plans.sql_common import with_ctes
from monthcast.sources import files, sinks

_FC = ["months", "asof_m", "fc"]
_ACT = ["months", "asof_m", "facts", "cube", "actuals", "fc"]
_BUD = ["months", "asof_m", "facts", "cube", "budget", "fc"]
_W = "CAST(round({x}, 0) AS DECIMAL(18,0))"


def monthly_forecast_summary(spark: SparkSession, folder: str, forecast_run_id: str | None = None) -> DataFrame:
    """Per target month: units forecast, summed forecast and bounds, and band width."""
    return reports.monthly_summary(Context(spark, folder).forecast_rows(forecast_run_id))


MONTHLY_FORECAST_SUMMARY_SQL = with_ctes(_FC, f"""
SELECT target_period, units, forecast, lo, hi, CAST(hi - lo AS DECIMAL(18,0)) AS width FROM (
  SELECT target_period, count(DISTINCT unit_code) AS units, {_W.format(x='sum(forecast)')} AS forecast,
         {_W.format(x='sum(lo)')} AS lo, {_W.format(x='sum(hi)')} AS hi
  FROM fc GROUP BY target_period)
""")


def series_forecast_summary(spark: SparkSession, folder: str, forecast_run_id: str | None = None) -> DataFrame:
    """Per series: months, total, mean, min and max forecast, largest first."""
    return reports.series_summary(Context(spark, folder).forecast_rows(forecast_run_id))


SERIES_FORECAST_SUMMARY_SQL = with_ctes(_FC, f"""
SELECT unit_code, category, count(*) AS months, {_W.format(x='sum(forecast)')} AS total,
       {_W.format(x='CAST(avg(CAST(forecast AS DOUBLE)) AS DECIMAL(38,6))')} AS mean,
       {_W.format(x='min(forecast)')} AS min, {_W.format(x='max(forecast)')} AS max
FROM fc GROUP BY unit_code, category ORDER BY total DESC, unit_code, category
""")


def forecast_yoy(spark: SparkSession, folder: str, prior_year: int = 2025,
                 forecast_run_id: str | None = None) -> DataFrame:
    """Forecast per fiscal month number against the prior year's actual revenue."""
    ctx = Context(spark, folder)
    return reports.yoy_comparison(ctx.forecast_rows(forecast_run_id), ctx.actuals, prior_year)


FORECAST_YOY_SQL = with_ctes(_ACT, f"""
SELECT f.fiscal_month, {_W.format(x='f.f')} AS forecast, {_W.format(x='p.p')} AS prior,
       {_W.format(x='f.f - p.p')} AS diff, round(CAST(f.f - p.p AS DOUBLE) / nullif(CAST(p.p AS DOUBLE), 0) * 100, 2)
         AS growth_pct
FROM (SELECT CAST(target_period % 100 AS INTEGER) AS fiscal_month, sum(forecast) AS f FROM fc GROUP BY 1) f
LEFT JOIN (SELECT fiscal_month, sum(revenue) AS p FROM actuals WHERE fiscal_year = 2025 GROUP BY 1) p
  ON p.fiscal_month = f.fiscal_month
""")


def annual_forecast_vs_budget(spark: SparkSession, folder: str, year: int = 2026,
                              forecast_run_id: str | None = None) -> DataFrame:
    """A fiscal year's forecast and bounds against that year's budget of all units."""
    ctx = Context(spark, folder)
    return reports.annual_vs_budget(ctx.forecast_rows(forecast_run_id), ctx.budget, year)


ANNUAL_FORECAST_VS_BUDGET_SQL = with_ctes(_BUD, f"""
SELECT {_W.format(x='f.f')} AS forecast, {_W.format(x='f.l')} AS lo, {_W.format(x='f.h')} AS hi,
       {_W.format(x='b.b')} AS budget, {_W.format(x='f.f - b.b')} AS diff,
       round(CAST(f.f AS DOUBLE) / nullif(CAST(b.b AS DOUBLE), 0) * 100, 2) AS pct_of_budget
FROM (SELECT coalesce(sum(forecast), 0) AS f, coalesce(sum(lo), 0) AS l, coalesce(sum(hi), 0) AS h
      FROM fc WHERE target_period // 100 = 2026) f,
     (SELECT coalesce(sum(budget), 0) AS b FROM budget WHERE period // 100 = 2026) b
""")


def top_contributors(spark: SparkSession, folder: str, n: int = 20, forecast_run_id: str | None = None) -> DataFrame:
    """Largest forecast series and their share of the grand total."""
    return reports.top_contributors(Context(spark, folder).forecast_rows(forecast_run_id), n)


TOP_CONTRIBUTORS_SQL = with_ctes(_FC, f"""
SELECT unit_code, category, {_W.format(x='t')} AS total,
       round(CAST(t AS DOUBLE) / nullif(CAST((SELECT sum(forecast) FROM fc) AS DOUBLE), 0) * 100, 2) AS pct
FROM (SELECT unit_code, category, sum(forecast) AS t FROM fc GROUP BY ALL)
ORDER BY t DESC, unit_code, category LIMIT 20
""")


def _segments_of_run(ctx: Context, forecast_run_id: str | None) -> DataFrame:
    seg = scoring.disaggregate(ctx.forecast_rows(forecast_run_id), ctx.mix)
    return seg.select(F.col("unit_code").alias("unit"), "category", "horizon", "segment", "share",
                      F.col("forecast_seg").alias("forecast"))


def top_segments(spark: SparkSession, folder: str, n: int = 50, forecast_run_id: str | None = None) -> DataFrame:
    """Largest unit and segment combinations of the run's segment forecast."""
    ctx = Context(spark, folder)
    return reports.top_segments(_segments_of_run(ctx, forecast_run_id), n)


TOP_SEGMENTS_SQL = with_ctes(preparation._MIX_CTES + ["fc"], f"""
SELECT unit, segment, months, {_W.format(x='t')} AS total, mean_share_pct FROM (
  SELECT p.unit_code AS unit, x.segment, count(DISTINCT p.horizon) AS months,
         sum(CAST(round(p.forecast * x.share, 2) AS DECIMAL(18,2))) AS t,
         round(avg(CAST(x.share AS DOUBLE)) * 100, 2) AS mean_share_pct
  FROM fc p JOIN mix x ON x.unit = p.unit_code AND x.category = p.category GROUP BY ALL)
ORDER BY t DESC, unit, segment LIMIT 50
""", preparation._mix_sql())


def forecast_export_csv(spark: SparkSession, folder: str, forecast_run_id: str | None = None,
                        path: str | None = None) -> DataFrame:
    """Flat, rounded forecast extract written as one CSV file with a header; returns the rows."""
    ctx = Context(spark, folder)
    out = reports.forecast_export(ctx.forecast_rows(forecast_run_id), ctx.tables.unit_names)
    target = path or os.path.join(ctx.warehouse, "exports", "forecast_export")
    files.write_csv(out, target)
    return files.read_csv(spark, target, out.schema).orderBy("unit_code", "category", "target_period")


FORECAST_EXPORT_CSV_SQL = with_ctes(_FC, """
SELECT f.unit_code, n.unit_name, f.category, f.target_period, f.horizon, f.forecast, f.lo, f.hi
FROM fc f LEFT JOIN unit_names n ON n.unit_code = f.unit_code
ORDER BY f.unit_code, f.category, f.target_period
""")


def monthly_forecast_vs_budget(spark: SparkSession, folder: str, forecast_run_id: str | None = None) -> DataFrame:
    """Per target month, forecast against the budget of the forecast series."""
    ctx = Context(spark, folder)
    return reports.monthly_vs_budget(ctx.forecast_rows(forecast_run_id), ctx.budget)


MONTHLY_FORECAST_VS_BUDGET_SQL = with_ctes(_BUD, """
SELECT target_period, CAST(f AS DECIMAL(18,2)) AS forecast, CAST(b AS DECIMAL(18,2)) AS budget,
       CAST(f - b AS DECIMAL(18,2)) AS diff, round(CAST(f - b AS DOUBLE) / nullif(CAST(b AS DOUBLE), 0) * 100, 2) AS pct,
       units
FROM (SELECT p.target_period, sum(p.forecast) AS f, sum(coalesce(b.budget, 0)) AS b,
             count(DISTINCT p.unit_code) AS units
      FROM fc p LEFT JOIN budget b ON b.unit = p.unit_code AND b.category = p.category AND b.period = p.target_period
      GROUP BY p.target_period)
""")


def actual_forecast_trend(spark: SparkSession, folder: str, forecast_run_id: str | None = None) -> DataFrame:
    """The last twelve monthly actual totals followed by the forecast totals."""
    ctx = Context(spark, folder)
    return reports.actual_forecast_trend(ctx.actuals, ctx.forecast_rows(forecast_run_id), ctx.asof.seq)


ACTUAL_FORECAST_TREND_SQL = with_ctes(_ACT, """
SELECT 'ACTUAL' AS kind, period, CAST(sum(revenue) AS DECIMAL(18,2)) AS total, CAST(NULL AS DECIMAL(18,2)) AS lo,
       CAST(NULL AS DECIMAL(18,2)) AS hi
FROM actuals WHERE seq BETWEEN (SELECT seq FROM asof_m) - 11 AND (SELECT seq FROM asof_m) GROUP BY period
UNION ALL
SELECT 'FORECAST', target_period, CAST(sum(forecast) AS DECIMAL(18,2)), CAST(sum(lo) AS DECIMAL(18,2)),
       CAST(sum(hi) AS DECIMAL(18,2))
FROM fc GROUP BY target_period
""")


def what_if_scenario(spark: SparkSession, folder: str, forecast_run_id: str | None = None) -> DataFrame:
    """Totals per target month with chosen series replaced by scenario values."""
    ctx = Context(spark, folder)
    return reports.what_if(ctx.forecast_rows(forecast_run_id), ctx.tables.scenario_forecasts)


WHAT_IF_SCENARIO_SQL = with_ctes(_FC, """
SELECT f.target_period, CAST(sum(f.forecast) AS DECIMAL(18,2)) AS base,
       CAST(sum(coalesce(s.v, f.forecast)) AS DECIMAL(18,2)) AS scenario,
       CAST(sum(coalesce(s.v, f.forecast)) - sum(f.forecast) AS DECIMAL(18,2)) AS change, count(s.v) AS replaced
FROM fc f LEFT JOIN (SELECT unit_code, category, target_period, max(forecast) AS v FROM scenario_forecasts
                     WHERE category IS NOT NULL GROUP BY ALL) s
  ON s.unit_code = f.unit_code AND s.category = f.category AND s.target_period = f.target_period
GROUP BY f.target_period
""")


def forecast_revisions(spark: SparkSession, folder: str, latest_run: str | None = None,
                       previous_run: str | None = None) -> DataFrame:
    """How much a re-run moved the forecast: per series and target month, previous against latest run.

    By default the two most recently published forecast runs are compared.
    """
    ctx = Context(spark, folder)
    if latest_run is None or previous_run is None:
        recent = ctx.recent_forecast_runs(2)
        if len(recent) < 2:
            raise ValueError("need two published forecast runs to compare")
        latest_run, previous_run = latest_run or recent[0], previous_run or recent[1]
    return reports.forecast_revisions(ctx.tables.published_forecast, latest_run, previous_run)


FORECAST_REVISIONS_SQL = """
WITH pf AS (SELECT DISTINCT * FROM published_forecast),
runs AS (
  SELECT forecast_run_id, row_number() OVER (ORDER BY max(published_at) DESC, forecast_run_id DESC) AS r
  FROM pf GROUP BY forecast_run_id),
prev AS (
  SELECT unit_code, category, target_period, CAST(sum(forecast) AS DECIMAL(18,2)) AS previous
  FROM pf WHERE forecast_run_id = (SELECT forecast_run_id FROM runs WHERE r = 2) GROUP BY ALL),
last AS (
  SELECT unit_code, category, target_period, CAST(sum(forecast) AS DECIMAL(18,2)) AS latest
  FROM pf WHERE forecast_run_id = (SELECT forecast_run_id FROM runs WHERE r = 1) GROUP BY ALL)
SELECT coalesce(p.unit_code, l.unit_code) AS unit_code, coalesce(p.category, l.category) AS category,
       coalesce(p.target_period, l.target_period) AS target_period,
       (SELECT forecast_run_id FROM runs WHERE r = 2) AS previous_run,
       (SELECT forecast_run_id FROM runs WHERE r = 1) AS latest_run,
       p.previous, l.latest, CAST(l.latest - p.previous AS DECIMAL(18,2)) AS change,
       CAST(l.latest - p.previous AS DOUBLE) / nullif(abs(CAST(p.previous AS DOUBLE)), 0) AS pct_change,
       CASE WHEN p.previous IS NULL THEN 'NEW' WHEN l.latest IS NULL THEN 'DROPPED' ELSE 'BOTH' END AS status
FROM prev p FULL OUTER JOIN last l
  ON p.unit_code = l.unit_code AND p.category = l.category AND p.target_period = l.target_period
"""


def forecast_breakdown(spark: SparkSession, folder: str, by: str = "UNIT",
                       forecast_run_id: str | None = None) -> DataFrame:
    """Total forecast and share of the total by unit (top 15), category, or month and category."""
    return reports.forecast_breakdown(Context(spark, folder).forecast_rows(forecast_run_id), by)


FORECAST_BREAKDOWN_SQL = with_ctes(_FC, """
SELECT unit_code AS group_key, CAST(sum(forecast) AS DECIMAL(18,2)) AS total,
       CAST(sum(forecast) AS DOUBLE) / CAST((SELECT sum(forecast) FROM fc) AS DOUBLE) * 100 AS pct
FROM fc GROUP BY unit_code ORDER BY sum(forecast) DESC, unit_code LIMIT 15
""")


def dimension_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct units with names, categories and target years of the published forecasts."""
    ctx = Context(spark, folder)
    return reports.dimension_values(ctx.tables.published_forecast, ctx.tables.unit_names)


DIMENSION_VALUES_SQL = """
SELECT 'UNIT' AS dimension, u.unit_code AS value, n.unit_name AS label
FROM (SELECT DISTINCT unit_code FROM published_forecast WHERE unit_code IS NOT NULL) u
LEFT JOIN unit_names n ON n.unit_code = u.unit_code
UNION ALL
SELECT DISTINCT 'CATEGORY', category, CAST(NULL AS VARCHAR) FROM published_forecast WHERE category IS NOT NULL
UNION ALL
SELECT DISTINCT 'YEAR', CAST(target_period // 100 AS VARCHAR), CAST(NULL AS VARCHAR) FROM published_forecast
WHERE target_period IS NOT NULL
"""


def report_slice(spark: SparkSession, folder: str, model_run_id: str | None = None, unit: str | None = None,
                 category: str | None = None, year: int | None = None) -> DataFrame:
    """Monthly sums of one model's horizon-one predictions, bounds and actuals (default: the champion)."""
    from monthcast.plans.modelling import champion_model_run

    ctx = Context(spark, folder)
    run = model_run_id or champion_model_run(ctx)
    return reports.report_slice(ctx.predictions, ctx.tables.unit_names, run, unit, category, year)


_CHAMP = ["months", "asof_m", "preds", "errs", "champion_run", "micro", "champion"]

REPORT_SLICE_SQL = with_ctes(_CHAMP, """
SELECT target_period, CAST(sum(y_pred) AS DECIMAL(18,2)) AS forecast, CAST(sum(lo) AS DECIMAL(18,2)) AS lo,
       CAST(sum(hi) AS DECIMAL(18,2)) AS hi, CAST(sum(y_true) AS DECIMAL(18,2)) AS actual
FROM (SELECT DISTINCT * FROM backtest_predictions
      WHERE horizon = 1 AND model_run_id = (SELECT model_run_id FROM champion))
GROUP BY target_period
""")


def budget_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Per anchor at horizon one: the champion's forecast, actual and budget, WAPE and met-budget flag."""
    from monthcast.plans.modelling import champion_model_run

    ctx = Context(spark, folder)
    return reports.budget_backtest(ctx.predictions, ctx.budget, champion_model_run(ctx))


BUDGET_BACKTEST_SQL = with_ctes(_CHAMP + ["facts", "cube", "budget"], """
SELECT anchor_seq, CAST(f AS DECIMAL(18,2)) AS forecast, CAST(a AS DECIMAL(18,2)) AS actual,
       CAST(b AS DECIMAL(18,2)) AS budget, wape, a >= b AS met_budget
FROM (SELECT p.anchor_seq, sum(p.y_pred) AS f, sum(p.y_true) AS a, sum(b.budget) AS b,
             CAST(sum(abs(p.y_pred - p.y_true)) AS DOUBLE) / nullif(CAST(sum(abs(p.y_true)) AS DOUBLE), 0) AS wape
      FROM (SELECT DISTINCT * FROM backtest_predictions
            WHERE horizon = 1 AND model_run_id = (SELECT model_run_id FROM champion)) p
      LEFT JOIN budget b ON b.unit = p.unit_code AND b.category = p.category AND b.seq = p.target_seq
      GROUP BY p.anchor_seq)
""")


MART_COLUMNS = ["model_run_id", "unit_code", "unit_name", "category", "segment", "anchor_seq", "horizon", "target_period",
                "target_year", "target_month", "share", "forecast", "lo", "hi", "actual"]


def build_report_mart(ctx: Context, model_runs: list[str] | None = None) -> DataFrame:
    """Store the report mart of all (or the named) model runs, replacing their rows; returns what was stored."""
    preds = ctx.predictions
    if model_runs is not None:
        preds = preds.filter(F.col("model_run_id").isin(model_runs))
    rows = reports.report_mart(preds, ctx.mix, ctx.tables.unit_names).checkpoint(eager=True)
    sinks.replace_slices(rows, ctx.path("report_mart"), "model_run_id")
    stored = sinks.read_table(ctx.spark, ctx.path("report_mart")).withColumn("model_run_id", F.col("model_run_id").cast("string"))
    # The runs are few: sent to every task, they leave the mart's rows where they are.
    return stored.join(F.broadcast(rows.select("model_run_id").distinct()), "model_run_id", "left_semi").select(*MART_COLUMNS)


def forecast_report_mart(spark: SparkSession, folder: str, model_runs: list[str] | None = None) -> DataFrame:
    """The table behind the reports: every backtest prediction split by customer segment, with names and calendar columns."""
    return build_report_mart(Context(spark, folder), model_runs)


FORECAST_REPORT_MART_SQL = with_ctes(preparation._MIX_CTES, """
SELECT p.model_run_id, p.unit_code, n.unit_name, p.category, coalesce(x.segment, 'UNKNOWN') AS segment, p.anchor_seq, p.horizon,
       p.target_period, CAST(p.target_period // 100 AS INTEGER) AS target_year, p.target_period % 100 AS target_month,
       CAST(coalesce(x.share, 1) AS DECIMAL(18,8)) AS share,
       CAST(round(p.y_pred * coalesce(x.share, 1), 2) AS DECIMAL(18,2)) AS forecast,
       CAST(round(p.lo * coalesce(x.share, 1), 2) AS DECIMAL(18,2)) AS lo,
       CAST(round(p.hi * coalesce(x.share, 1), 2) AS DECIMAL(18,2)) AS hi,
       CAST(round(p.y_true * coalesce(x.share, 1), 2) AS DECIMAL(18,2)) AS actual
FROM (SELECT DISTINCT * FROM backtest_predictions) p
LEFT JOIN mix x ON x.unit = p.unit_code AND x.category = p.category
LEFT JOIN unit_names n ON n.unit_code = p.unit_code
""", preparation._mix_sql())


def segment_accuracy(spark: SparkSession, folder: str, by: str = "segment") -> DataFrame:
    """Horizon-one forecast, actual and WAPE per model run and segment (or another column), read from the report mart."""
    ctx = Context(spark, folder)
    if sinks.read_table(spark, ctx.path("report_mart")) is None:
        build_report_mart(ctx)
    mart = sinks.read_table(spark, ctx.path("report_mart"))
    return reports.mart_accuracy(mart, by)
