"""Jobs that judge forecasts and revenue by what was known at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.functions.columns import MONEY
from monthcast.operators import diagnostics, eligibility, hindsight, metrics, mix
from monthcast.plans import modelling
from monthcast.plans.context import Context
from monthcast.plans.sql_common import with_ctes
from monthcast.sources import sinks

_COMPLETE_CTE = """
complete AS (
  SELECT DISTINCT * FROM backtest_predictions
  WHERE model_run_id IN (SELECT model_run_id FROM model_runs) AND y_true IS NOT NULL AND y_pred IS NOT NULL),
numbered AS (
  SELECT *, CAST(y_true AS DOUBLE) AS y, CAST(y_pred AS DOUBLE) AS p, row_number() OVER () AS id FROM complete)"""


def interval_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How often the actual fell inside the forecast band, had the band been drawn at the forecast's own anchor month."""
    ctx = Context(spark, folder)
    return hindsight.interval_coverage(ctx.predictions, ctx.model_runs)


INTERVAL_COVERAGE_SQL = with_ctes([], """
SELECT model_run_id, horizon, count(*) AS rows, count(w) AS from_errors,
       count(*) FILTER (WHERE y >= greatest(0, p - coalesce(w, 0.2 * abs(p))) AND y <= p + coalesce(w, 0.2 * abs(p))) AS inside,
       inside / rows AS coverage,
       avg(p + coalesce(w, 0.2 * abs(p)) - greatest(0, p - coalesce(w, 0.2 * abs(p)))) AS mean_width
FROM banded GROUP BY model_run_id, horizon
""", _COMPLETE_CTE + """,
banded AS (
  SELECT n.id, any_value(n.model_run_id) AS model_run_id, any_value(n.horizon) AS horizon, any_value(n.y) AS y,
         any_value(n.p) AS p, quantile_cont(abs(k.p - k.y), 0.9) AS w
  FROM numbered n LEFT JOIN numbered k
    ON k.model_run_id = n.model_run_id AND k.unit_code = n.unit_code AND k.category = n.category AND k.horizon = n.horizon
       AND k.target_seq <= n.anchor_seq
  GROUP BY n.id)""")


def bias_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Whether scaling each model's forecasts by its known bias would have helped, and the factor for the next forecast."""
    ctx = Context(spark, folder)
    return hindsight.bias_calibration(ctx.predictions, ctx.model_runs)


BIAS_CALIBRATION_SQL = with_ctes([], """
SELECT n.model_run_id, count(*) AS rows,
       sum(abs(p - y)) / nullif(sum(abs(y)), 0) AS raw_wape, sum(p - y) / nullif(sum(abs(y)), 0) AS raw_bias,
       sum(abs(p * factor - y)) / nullif(sum(abs(y)), 0) AS calibrated_wape,
       sum(p * factor - y) / nullif(sum(abs(y)), 0) AS calibrated_bias, any_value(next_factor) AS next_factor
FROM numbered n
JOIN (SELECT a.model_run_id, a.anchor_seq, coalesce(sum(k.y) / nullif(sum(k.p), 0), 1) AS factor
      FROM (SELECT DISTINCT model_run_id, anchor_seq FROM numbered) a
      LEFT JOIN numbered k ON k.model_run_id = a.model_run_id AND k.target_seq <= a.anchor_seq
      GROUP BY ALL) f ON f.model_run_id = n.model_run_id AND f.anchor_seq = n.anchor_seq
JOIN (SELECT model_run_id, coalesce(sum(y) / nullif(sum(p), 0), 1) AS next_factor FROM numbered GROUP BY model_run_id) x
  ON x.model_run_id = n.model_run_id
GROUP BY n.model_run_id
""", _COMPLETE_CTE)


def actuals_vintages(spark: SparkSession, folder: str) -> DataFrame:
    """How complete each month's revenue was one to twelve months after it closed."""
    ctx = Context(spark, folder)
    return hindsight.actuals_vintages(ctx.facts, ctx.tables.fiscal_days, ctx.months, ctx.asof.seq)


ACTUALS_VINTAGES_SQL = with_ctes(["months", "asof_m", "facts"], """
SELECT period, CAST(age AS INTEGER) AS age, CAST(sum(known) AS DECIMAL(18,2)) AS revenue_known,
       CAST(sum(final) AS DECIMAL(18,2)) AS revenue_final,
       CAST(revenue_known AS DOUBLE) / nullif(CAST(revenue_final AS DOUBLE), 0) AS share,
       count(*) FILTER (WHERE known <> final) AS open_series
FROM (
  SELECT f.unit, coalesce(f.category, 'UNKNOWN') AS category, m.period, k.seq - m.seq AS age, sum(f.revenue) AS final,
         coalesce(sum(f.revenue) FILTER (WHERE f.loaded_at < k.month_end + INTERVAL 1 DAY), 0) AS known
  FROM facts f JOIN months m ON m.period = f.period JOIN months k ON k.seq BETWEEN m.seq + 1 AND m.seq + 12
  WHERE k.seq <= (SELECT seq FROM asof_m)
  GROUP BY ALL)
GROUP BY period, age
""")


def _eligible_then(ctx: Context, first_seq: int) -> DataFrame:
    return eligibility.eligibility_history(ctx.unit_monthly, ctx.tables.unit_exclusions, ctx.months, ctx.settings, first_seq, ctx.asof.seq)


def eligibility_history(spark: SparkSession, folder: str, first_seq: int = 12) -> DataFrame:
    """Which units were eligible at each past month, by that month's own window, and whether they were a month before."""
    return _eligible_then(Context(spark, folder), first_seq)


_ELIGIBLE_THEN_CTE = """
asofs AS (SELECT seq, month_end FROM months WHERE seq BETWEEN 12 AND (SELECT seq FROM asof_m)),
then_stats AS (
  SELECT a.seq AS asof_seq, a.month_end, u.unit,
         count(*) FILTER (WHERE u.seq > a.seq - c.lookback) AS present,
         count(*) FILTER (WHERE u.seq > a.seq - c.lookback AND u.revenue <> 0) AS nonzero,
         min(u.seq) FILTER (WHERE u.revenue <> 0) AS first_nonzero,
         coalesce(sum(abs(u.revenue)) FILTER (WHERE u.seq > a.seq - c.lookback), 0) AS total_abs
  FROM asofs a JOIN unit_monthly u ON u.seq <= a.seq CROSS JOIN cfg c
  GROUP BY ALL HAVING present > 0),
verdicts AS (
  SELECT s.asof_seq, s.unit, list_filter([
           CASE WHEN NOT s.present >= c.min_months_present THEN 'INSUFFICIENT_MONTHS_PRESENT' END,
           CASE WHEN NOT coalesce(s.first_nonzero <= s.asof_seq - (c.min_history - 1), false) THEN 'INSUFFICIENT_HISTORY' END,
           CASE WHEN NOT s.nonzero >= c.min_nonzero THEN 'INSUFFICIENT_NONZERO_MONTHS' END,
           CASE WHEN NOT CAST(s.total_abs AS DOUBLE) / c.lookback >= c.min_avg_abs THEN 'LOW_AVG_ABS_REVENUE' END,
           CASE WHEN EXISTS (SELECT 1 FROM unit_exclusions x WHERE x.unit_code = s.unit AND x.effective_start <= s.month_end
                             AND (x.effective_end IS NULL OR s.month_end <= x.effective_end)) THEN 'MANUAL_EXCLUDE' END],
           lambda r: r IS NOT NULL) AS reasons
  FROM then_stats s CROSS JOIN cfg c)"""

ELIGIBILITY_HISTORY_SQL = with_ctes(["months", "asof_m", "facts", "cube", "unit_monthly", "cfg"], """
SELECT CAST(v.asof_seq AS INTEGER) AS asof_seq, v.unit, len(v.reasons) = 0 AS is_eligible, v.reasons,
       len(b.reasons) = 0 AS was_eligible
FROM verdicts v LEFT JOIN verdicts b ON b.unit = v.unit AND b.asof_seq = v.asof_seq - 1
""", _ELIGIBLE_THEN_CTE)


def segment_mix_history(spark: SparkSession, folder: str, anchors: int = 12) -> DataFrame:
    """The segment mix as it stood at each of the last backtest anchors, and at the as-of month."""
    return _mix_then(Context(spark, folder), anchors)


def _mix_then(ctx: Context, anchors: int = 12) -> DataFrame:
    first = ctx.asof.seq - anchors
    eligible = _eligible_then(ctx, first).filter("is_eligible")
    shares = mix.segment_mix_history(ctx.cube, eligible, first, ctx.asof.seq, int(ctx.settings.mix_lookback), ctx.settings.mix_min_nonzero)
    return shares.select(F.col("asof_seq").cast("int"), "unit", "category", "segment", "level", "share")


_MIX_THEN_CTE = _ELIGIBLE_THEN_CTE + """,
base AS (
  SELECT v.asof_seq, u.unit, u.category, u.segment, u.seq, sum(u.gross) AS amount
  FROM verdicts v JOIN cube u ON u.unit = v.unit CROSS JOIN cfg c
  WHERE len(v.reasons) = 0 AND v.asof_seq >= (SELECT seq FROM asof_m) - 12 AND u.seq BETWEEN v.asof_seq - c.mix_lookback + 1 AND v.asof_seq
  GROUP BY ALL),
named AS (SELECT * FROM (VALUES (0, 'SERIES'), (1, 'UNIT'), (2, 'CATEGORY'), (3, 'GLOBAL')) n(gid, level)),
by_month AS (
  SELECT n.level, b.* FROM (
    SELECT asof_seq, unit, category, seq, sum(amount) AS total, GROUPING(unit, category) AS gid FROM base
    GROUP BY GROUPING SETS ((asof_seq, unit, category, seq), (asof_seq, unit, seq), (asof_seq, category, seq), (asof_seq, seq))) b
  JOIN named n ON n.gid = b.gid),
by_segment AS (
  SELECT n.level, b.* FROM (
    SELECT asof_seq, unit, category, segment, sum(amount) AS total, GROUPING(unit, category) AS gid FROM base
    GROUP BY GROUPING SETS ((asof_seq, unit, category, segment), (asof_seq, unit, segment), (asof_seq, category, segment),
                            (asof_seq, segment))) b
  JOIN named n ON n.gid = b.gid),
chosen AS (
  SELECT s.asof_seq, s.unit, s.category, m.level, sum(m.total) AS total
  FROM (SELECT DISTINCT asof_seq, unit, category FROM base) s JOIN by_month m ON m.asof_seq = s.asof_seq
       AND (m.unit = s.unit OR m.level IN ('CATEGORY', 'GLOBAL')) AND (m.category = s.category OR m.level IN ('UNIT', 'GLOBAL'))
  CROSS JOIN cfg c
  GROUP BY s.asof_seq, s.unit, s.category, m.level, c.mix_min_nonzero
  HAVING m.level = 'GLOBAL' OR (count(*) FILTER (WHERE m.total > 0) >= c.mix_min_nonzero AND sum(m.total) > 0)
  QUALIFY row_number() OVER (PARTITION BY s.asof_seq, s.unit, s.category
                             ORDER BY list_position(['SERIES', 'UNIT', 'CATEGORY', 'GLOBAL'], m.level)) = 1),
history AS (
  SELECT CAST(c.asof_seq AS INTEGER) AS asof_seq, c.unit, c.category, g.segment, c.level,
         CAST(CASE WHEN c.total = 0 THEN 0 ELSE round(CAST(coalesce(t.total, 0) AS DOUBLE) / CAST(c.total AS DOUBLE), 8) END
              AS DECIMAL(18,8)) AS share
  FROM chosen c JOIN (SELECT DISTINCT asof_seq, segment FROM base) g ON g.asof_seq = c.asof_seq
  LEFT JOIN by_segment t ON t.asof_seq = c.asof_seq AND t.segment = g.segment AND t.level = c.level
       AND (t.unit = c.unit OR c.level IN ('CATEGORY', 'GLOBAL')) AND (t.category = c.category OR c.level IN ('UNIT', 'GLOBAL')))"""
_THEN = ["months", "asof_m", "facts", "cube", "unit_monthly", "cfg"]

SEGMENT_MIX_HISTORY_SQL = with_ctes(_THEN, "SELECT * FROM history", _MIX_THEN_CTE)


def segment_backtest_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """How well the segment split holds: the champion's horizon-one backtests, split by the mix known at each anchor.

    Each prediction is compared with the segments' actual revenue in the target
    month, from the same monthly aggregate of the facts.
    """
    ctx = Context(spark, folder)
    preds = metrics.latest_predictions(ctx.tables.champion_backtests.filter(F.col("horizon") == 1)).filter(F.col("y_pred").isNotNull())
    mix_then = _mix_then(ctx).withColumnRenamed("unit", "unit_code").withColumnRenamed("asof_seq", "anchor_seq")
    split = preds.join(mix_then, ["unit_code", "category", "anchor_seq"]).withColumn(
        "forecast_seg", F.round(F.col("y_pred") * F.col("share"), 2).cast(MONEY))
    return diagnostics.segment_split_accuracy(split, ctx.cube)


SEGMENT_BACKTEST_ACCURACY_SQL = with_ctes(_THEN, """
SELECT segment, count(*) AS rows, CAST(sum(f) AS DECIMAL(18,2)) AS forecast, CAST(sum(a) AS DECIMAL(18,2)) AS actual,
       CAST(sum(abs(f - a)) AS DECIMAL(18,2)) AS abs_error,
       CAST(sum(abs(f - a)) AS DOUBLE) / nullif(CAST(sum(abs(a)) AS DOUBLE), 0) AS wape,
       CAST(sum(f - a) AS DOUBLE) / nullif(CAST(sum(abs(a)) AS DOUBLE), 0) AS bias
FROM (
  SELECT coalesce(s.segment, c.segment) AS segment, coalesce(s.f, 0) AS f, coalesce(c.net, 0) AS a
  FROM split s FULL OUTER JOIN (
    SELECT c.unit AS unit_code, c.category, c.segment, c.seq AS target_seq, c.net FROM cube c
    WHERE (c.unit, c.category, c.seq) IN (SELECT DISTINCT unit_code, category, target_seq FROM split)) c
  ON s.unit_code = c.unit_code AND s.category = c.category AND s.target_seq = c.target_seq AND s.segment = c.segment)
GROUP BY segment
""", _MIX_THEN_CTE + """,
split AS (
  SELECT p.unit_code, p.category, p.target_seq, h.segment, CAST(round(p.y_pred * h.share, 2) AS DECIMAL(18,2)) AS f
  FROM (SELECT * FROM champion_backtests WHERE horizon = 1
        QUALIFY row_number() OVER (PARTITION BY unit_code, category, anchor_seq ORDER BY prediction_id DESC) = 1) p
  JOIN history h ON h.unit = p.unit_code AND h.category = p.category AND h.asof_seq = p.anchor_seq
  WHERE p.y_pred IS NOT NULL)""")


_LATEST_CTE = """
latest AS (
  SELECT * FROM champion_backtests
  QUALIFY row_number() OVER (PARTITION BY unit_code, category, anchor_seq, horizon ORDER BY prediction_id DESC) = 1)"""


def blended_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """The champion blended with the seasonal baseline, registered and stored as a further candidate of the month's run."""
    ctx = Context(spark, folder)
    champion = metrics.latest_predictions(ctx.tables.champion_backtests)
    rows = hindsight.blend_with_baseline(champion, ctx.actuals).checkpoint(eager=True)
    [name] = modelling.DERIVED
    run = modelling.model_run_id_for(ctx.run_id, name)
    modelling.register_models(ctx, ctx.run_id, [name])
    period = lambda which: F.broadcast(ctx.months.select(F.col("seq").alias(f"{which}_seq"), F.col("period").alias(f"{which}_period")))
    none = F.lit(None).cast(MONEY)
    stored = rows.join(period("anchor"), "anchor_seq").join(period("target"), "target_seq").select(
        "unit_code", "category", "anchor_period", "anchor_seq", "horizon", "target_period", "target_seq", "y_true",
        F.round("blend", 2).cast(MONEY).alias("y_pred"), none.alias("lo"), none.alias("hi"), F.lit(ctx.now).cast("timestamp_ntz").alias("created_at"))
    sinks.replace_slice(stored, ctx.path("predictions"), {"model_run_id": run})
    modelling.record_model_run_status(ctx, run, "SUCCEEDED")
    return rows.select("unit_code", "category", "anchor_seq", "horizon", "y_true", "champion", "naive", "weight", "blend")


BLENDED_BACKTEST_SQL = with_ctes(["months", "asof_m", "facts", "cube", "actuals"], """
SELECT r.unit_code, r.category, r.anchor_seq, r.horizon, r.y_true, r.champion, r.naive,
       coalesce(avg(abs(k.naive - k.y_true)) / nullif(avg(abs(k.champion - k.y_true)) + avg(abs(k.naive - k.y_true)), 0), 0.5) AS weight,
       coalesce(weight * r.champion + (1 - weight) * r.naive, r.champion, r.naive) AS blend
FROM paired r LEFT JOIN paired k ON k.unit_code = r.unit_code AND k.category = r.category AND k.target_seq <= r.anchor_seq
     AND k.champion IS NOT NULL AND k.naive IS NOT NULL
GROUP BY r.unit_code, r.category, r.anchor_seq, r.horizon, r.y_true, r.champion, r.naive
""", _LATEST_CTE + """,
paired AS (
  SELECT l.unit_code, l.category, l.anchor_seq, l.horizon, l.target_seq, a.revenue AS y_true, l.y_pred AS champion, n.revenue AS naive
  FROM latest l JOIN actuals a ON a.unit = l.unit_code AND a.category = l.category AND a.seq = l.target_seq
  LEFT JOIN actuals n ON n.unit = l.unit_code AND n.category = l.category AND n.seq = l.target_seq - 12)""")


def year_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """How early the champion's forecasts told where the last closed fiscal year would land, against its budget."""
    ctx = Context(spark, folder)
    years = ctx.months.groupBy("fiscal_year").agg(F.min("seq").alias("first"), F.max("seq").alias("last"))
    year = years.filter(F.col("last") <= ctx.asof.seq).orderBy(F.desc("last")).first()
    champion = metrics.latest_predictions(ctx.tables.champion_backtests)
    return hindsight.year_outlook(champion, ctx.actuals, ctx.budget, year["first"], year["last"]).select(
        F.col("anchor_seq").cast("int"), "unit", "booked", "remaining", "outlook", "final", "budget", "right_call")


YEAR_OUTLOOK_SQL = with_ctes(["months", "asof_m", "facts", "cube", "actuals", "budget"], """
SELECT CAST(anchor_seq AS INTEGER) AS anchor_seq, coalesce(unit_code, '__ALL__') AS unit, CAST(coalesce(sum(booked), 0) AS DECIMAL(18,2)) AS booked,
       CAST(coalesce(sum(ahead), 0) AS DECIMAL(18,2)) AS remaining,
       CAST(coalesce(sum(booked), 0) + coalesce(sum(ahead), 0) AS DECIMAL(18,2)) AS outlook,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(18,2)) AS final, CAST(coalesce(sum(budget), 0) AS DECIMAL(18,2)) AS budget,
       (coalesce(sum(booked), 0) + coalesce(sum(ahead), 0) >= coalesce(sum(budget), 0)) = (coalesce(sum(revenue), 0) >= coalesce(sum(budget), 0))
         AS right_call
FROM (
  SELECT s.unit_code, a.anchor_seq, t.revenue, b.budget, CASE WHEN m.target_seq <= a.anchor_seq THEN t.revenue END AS booked,
         CASE WHEN m.target_seq > a.anchor_seq THEN coalesce(l.y_pred, p.revenue, 0) END AS ahead
  FROM (SELECT DISTINCT unit_code, category FROM champion_backtests) s
  CROSS JOIN range(72, 84) a(anchor_seq) CROSS JOIN range(73, 85) m(target_seq)
  LEFT JOIN actuals t ON t.unit = s.unit_code AND t.category = s.category AND t.seq = m.target_seq
  LEFT JOIN actuals p ON p.unit = s.unit_code AND p.category = s.category AND p.seq = m.target_seq - 12
  LEFT JOIN budget b ON b.unit = s.unit_code AND b.category = s.category AND b.seq = m.target_seq
  LEFT JOIN latest l ON l.unit_code = s.unit_code AND l.category = s.category AND l.anchor_seq = a.anchor_seq AND l.target_seq = m.target_seq)
GROUP BY GROUPING SETS ((anchor_seq, unit_code), (anchor_seq))
""", _LATEST_CTE)
