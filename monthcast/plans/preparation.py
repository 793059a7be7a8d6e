"""Preparation jobs: calendar, settings, fact checks, eligibility, actuals, budget and mix.

Each function takes ``(spark, folder)``, reads the input tables of that folder,
performs the stage (including its table writes) and returns the stage's rows.
``*_SQL`` constants state the same result in DuckDB SQL over the input tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.operators import calendar, eligibility, facts, settings
from monthcast.plans.context import HISTORY, NOW, Context
from monthcast.plans.sql_common import with_ctes
from monthcast.sources import sinks


# -- calendar and settings ---------------------------------------------------------------------

def fiscal_month_table(spark: SparkSession, folder: str) -> DataFrame:
    """One row per fiscal month: period, bounds, length and dense index."""
    return Context(spark, folder).months.select(
        "period", "fiscal_year", "fiscal_month", "seq", "days_in_month", "month_start", "month_end")


FISCAL_MONTH_TABLE_SQL = with_ctes(["months"], "SELECT * FROM months")


def asof_month(spark: SparkSession, folder: str, period: int | None = None,
               today: dt.date | None = None) -> DataFrame:
    """The as-of month: the named period, else the latest month that ended before ``today``."""
    ctx = Context(spark, folder, asof_period=period, today=today or dt.date(2026, 2, 10))
    return calendar.asof_frame(ctx.months, ctx.asof)


ASOF_MONTH_SQL = with_ctes(["months", "asof_m"], "SELECT period, seq, month_start, month_end FROM asof_m")


def seeded_settings(spark: SparkSession, folder: str, now: dt.datetime = NOW) -> DataFrame:
    """Upsert the five eligibility defaults and write the settings table back."""
    ctx = Context(spark, folder)
    current = sinks.read_table(spark, ctx.path("settings")) or ctx.tables.forecast_settings
    out = settings.seeded_settings(current, now)
    return sinks.overwrite_current(out, ctx.path("settings"))


SEEDED_SETTINGS_SQL = """
SELECT setting_key, value_number, value_string, updated_at FROM forecast_settings
WHERE setting_key NOT IN ('LOOKBACK_MONTHS', 'MIN_MONTHS_PRESENT', 'MIN_NONZERO_MONTHS',
                          'MIN_AVG_ABS_REV_PER_MONTH', 'MIN_HISTORY_MONTHS_SINCE_FIRST_NONZERO')
UNION ALL
SELECT k, v, CAST(NULL AS VARCHAR), TIMESTAMP '2026-02-10 06:00:00'
FROM (VALUES ('LOOKBACK_MONTHS', 12.0), ('MIN_MONTHS_PRESENT', 12.0), ('MIN_NONZERO_MONTHS', 3.0),
             ('MIN_AVG_ABS_REV_PER_MONTH', 5000.0), ('MIN_HISTORY_MONTHS_SINCE_FIRST_NONZERO', 12.0)) t(k, v)
"""


def resolved_settings(spark: SparkSession, folder: str) -> DataFrame:
    """One record of eligibility and mix thresholds by key precedence and defaults."""
    return settings.resolved_settings(Context(spark, folder).tables.forecast_settings)


RESOLVED_SETTINGS_SQL = with_ctes(["cfg"], "SELECT * FROM cfg")


# -- facts ---------------------------------------------------------------------------------------

FACT_COLUMNS = ["fact_id", "period", "unit", "category", "segment", "revenue", "budget", "is_current_month"]


def facts_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines with fiscal period, text keys and NULL money as 0; repeated lines kept."""
    return Context(spark, folder).facts.select(*FACT_COLUMNS)


FACTS_NORMALIZED_SQL = with_ctes(["facts"], f"SELECT {', '.join(FACT_COLUMNS)} FROM facts")


def fact_load_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Problem lines of the fact load; writes them to a quarantine table and the counts per problem."""
    ctx = Context(spark, folder)
    problems = facts.fact_problems(ctx.tables.revenue_facts, ctx.months, ctx.asof.seq + 1)
    path = ctx.path("fact_quarantine")
    sinks.replace_slice(problems.withColumn("checked_at", F.lit(ctx.now).cast("timestamp_ntz")), path,
                        {"run_id": ctx.run_id})
    quarantined = sinks.read_slice(spark, path, {"run_id": ctx.run_id})
    counts = quarantined.groupBy("problem").agg(F.count(F.lit(1)).alias("lines"))
    sinks.replace_slice(counts, ctx.path("fact_quarantine_counts"), {"run_id": ctx.run_id})
    return quarantined.select("fact_id", "problem")


FACT_LOAD_VALIDATION_SQL = with_ctes(["months", "asof_m", "facts"], """
SELECT fact_id, problem FROM (
  SELECT f.fact_id, UNNEST([
    CASE WHEN f.period IS NULL THEN 'BAD_PERIOD' END,
    CASE WHEN f.period IS NOT NULL AND m.seq IS NULL THEN 'NOT_IN_CALENDAR' END,
    CASE WHEN f.category IS NULL THEN 'NULL_CATEGORY' END,
    CASE WHEN f.segment IS NULL THEN 'NULL_SEGMENT' END,
    CASE WHEN f.revenue_missing AND m.seq <= (SELECT seq FROM asof_m) + 1 THEN 'NULL_REVENUE' END]) AS problem
  FROM facts f LEFT JOIN months m ON f.period = m.period)
WHERE problem IS NOT NULL
UNION ALL
SELECT fact_id, 'REPEATED_ROW' FROM (
  SELECT fact_id, count(*) AS n FROM revenue_facts GROUP BY fact_id HAVING count(*) > 1), range(1, 1000) r(i)
WHERE r.i < n
""")


def source_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Months the fact source covers, how many are closed, and the open month."""
    f = Context(spark, folder).facts.filter(F.col("period").isNotNull())
    return f.agg(
        F.countDistinct("period").alias("months"),
        F.countDistinct(F.when(~F.col("is_current_month"), F.col("period"))).alias("closed_months"),
        F.max(F.when(F.col("is_current_month"), F.col("period"))).cast("int").alias("open_period"))


SOURCE_COVERAGE_SQL = with_ctes(["facts"], """
SELECT count(DISTINCT period) AS months,
       count(DISTINCT CASE WHEN NOT is_current_month THEN period END) AS closed_months,
       CAST(max(CASE WHEN is_current_month THEN period END) AS INTEGER) AS open_period
FROM facts WHERE period IS NOT NULL
""")


# -- eligibility ---------------------------------------------------------------------------------

def active_unit_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """Units manually excluded at the as-of month end, latest revision per unit."""
    return Context(spark, folder).exclusions


ACTIVE_UNIT_EXCLUSIONS_SQL = with_ctes(["months", "asof_m", "excl"], "SELECT * FROM excl")


def unit_monthly_net(spark: SparkSession, folder: str) -> DataFrame:
    """Net revenue per unit and fiscal month over the whole history."""
    return Context(spark, folder).unit_monthly.select("unit", "period", F.col("seq").cast("int"), "revenue")


UNIT_MONTHLY_NET_SQL = with_ctes(["months", "facts", "cube", "unit_monthly"], """
SELECT unit, period, seq, CAST(revenue AS DECIMAL(18,2)) AS revenue FROM unit_monthly
""")


def unit_lookback_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per unit, the lookback statistics the eligibility rules test."""
    return Context(spark, folder).lookback_stats.select(
        "unit", "months_present", "nonzero_months", "first_nonzero_seq", "total", "total_abs", "avg", "avg_abs")


UNIT_LOOKBACK_STATS_SQL = with_ctes(["months", "asof_m", "facts", "cube", "unit_monthly", "cfg", "stats"], """
SELECT unit, months_present, nonzero_months, first_nonzero_seq, total, total_abs,
       CAST(total AS DOUBLE) / lookback AS avg, CAST(total_abs AS DOUBLE) / lookback AS avg_abs
FROM stats
""")

ELIGIBILITY_COLUMNS = ["run_id", "unit", "asof_month_end", "months_present", "nonzero_months",
                       "first_nonzero_seq", "avg_abs", "is_eligible", "reasons"]


def write_eligibility(ctx: Context) -> DataFrame:
    """Replace this run's eligibility and rule rows; returns the stored verdicts."""
    evaluated = ctx.eligibility.checkpoint(eager=True)
    sinks.replace_slice(evaluated.drop("run_id"), ctx.path("eligibility"), {"run_id": ctx.run_id})
    rules = eligibility.eligibility_rules(evaluated)
    sinks.replace_slice(rules.drop("run_id"), ctx.path("eligibility_rules"), {"run_id": ctx.run_id})
    return evaluated


def unit_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    """Eligibility verdict per unit with ordered failure reasons, stored for the run."""
    ctx = Context(spark, folder)
    write_eligibility(ctx)
    return sinks.read_slice(spark, ctx.path("eligibility"), {"run_id": ctx.run_id}).select(*ELIGIBILITY_COLUMNS)


UNIT_ELIGIBILITY_SQL = with_ctes(
    ["months", "asof_m", "facts", "cube", "unit_monthly", "cfg", "stats", "excl", "elig"], """
SELECT 'monthly-' || (SELECT period FROM asof_m) AS run_id, unit, asof_month_end, months_present, nonzero_months,
       first_nonzero_seq, avg_abs,
       ok_present AND ok_history AND ok_nonzero AND ok_avg AND ok_manual AS is_eligible,
       list_filter([CASE WHEN NOT ok_present THEN 'INSUFFICIENT_MONTHS_PRESENT' END,
                    CASE WHEN NOT ok_history THEN 'INSUFFICIENT_HISTORY' END,
                    CASE WHEN NOT ok_nonzero THEN 'INSUFFICIENT_NONZERO_MONTHS' END,
                    CASE WHEN NOT ok_avg THEN 'LOW_AVG_ABS_REVENUE' END,
                    CASE WHEN NOT ok_manual THEN 'MANUAL_EXCLUDE' END], lambda x: x IS NOT NULL) AS reasons
FROM elig
""")


def eligibility_rule_results(spark: SparkSession, folder: str) -> DataFrame:
    """Five rule rows per unit with observed and threshold values as JSON, stored for the run."""
    ctx = Context(spark, folder)
    write_eligibility(ctx)
    return sinks.read_slice(spark, ctx.path("eligibility_rules"), {"run_id": ctx.run_id}).select(
        "run_id", "unit", "rule", "passed", "observed", "threshold")


ELIGIBILITY_RULE_RESULTS_SQL = with_ctes(
    ["months", "asof_m", "facts", "cube", "unit_monthly", "cfg", "stats", "excl", "elig"], """
SELECT 'monthly-' || (SELECT period FROM asof_m) AS run_id, unit, rule, passed
FROM (
  SELECT unit, UNNEST(['MIN_MONTHS_PRESENT', 'HISTORY_12M', 'MIN_NONZERO_MONTHS', 'MIN_AVG_ABS_REV_PER_MONTH',
                       'MANUAL_EXCLUDE']) AS rule,
         UNNEST([ok_present, ok_history, ok_nonzero, ok_avg, ok_manual]) AS passed
  FROM elig)
""")


def eligibility_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Units by verdict and rule rows by rule and outcome for the run."""
    ctx = Context(spark, folder)
    write_eligibility(ctx)
    ev = sinks.read_slice(spark, ctx.path("eligibility"), {"run_id": ctx.run_id})
    rules = sinks.read_slice(spark, ctx.path("eligibility_rules"), {"run_id": ctx.run_id})
    verdicts = ev.groupBy("is_eligible").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("VERDICT").alias("kind"),
        F.when(F.col("is_eligible"), F.lit("ELIGIBLE")).otherwise(F.lit("NOT_ELIGIBLE")).alias("name"),
        F.col("is_eligible").alias("passed"), "n")
    by_rule = rules.groupBy("rule", "passed").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("RULE").alias("kind"), F.col("rule").alias("name"), "passed", "n")
    return verdicts.unionByName(by_rule)


ELIGIBILITY_COUNTS_SQL = with_ctes(
    ["months", "asof_m", "facts", "cube", "unit_monthly", "cfg", "stats", "excl", "elig"], """
SELECT 'VERDICT' AS kind, CASE WHEN e THEN 'ELIGIBLE' ELSE 'NOT_ELIGIBLE' END AS name, e AS passed,
       count(*) AS n FROM v GROUP BY e
UNION ALL
SELECT 'RULE', rule, passed, count(*) FROM r GROUP BY rule, passed
""", """
v AS (SELECT ok_present AND ok_history AND ok_nonzero AND ok_avg AND ok_manual AS e FROM elig),
r AS (SELECT UNNEST(['MIN_MONTHS_PRESENT', 'HISTORY_12M', 'MIN_NONZERO_MONTHS', 'MIN_AVG_ABS_REV_PER_MONTH',
                     'MANUAL_EXCLUDE']) AS rule,
             UNNEST([ok_present, ok_history, ok_nonzero, ok_avg, ok_manual]) AS passed FROM elig)""")


def excluded_units_report(spark: SparkSession, folder: str, units: list[str] | None = None) -> DataFrame:
    """Failed (or named) units with reasons and lookback statistics, largest revenue first."""
    ctx = Context(spark, folder)
    ev = ctx.eligibility
    chosen = ev.filter(F.col("unit").isin(units)) if units else ev.filter(~F.col("is_eligible"))
    return chosen.select(
        "unit", "is_eligible", "reasons", "months_present", "nonzero_months", "total_abs", "avg_abs",
        F.size("reasons").cast("int").alias("failed_rules"),
    ).orderBy(F.col("total_abs").desc_nulls_last(), "unit")


EXCLUDED_UNITS_REPORT_SQL = with_ctes(
    ["months", "asof_m", "facts", "cube", "unit_monthly", "cfg", "stats", "excl", "elig"], """
SELECT unit, false AS is_eligible,
       list_filter([CASE WHEN NOT ok_present THEN 'INSUFFICIENT_MONTHS_PRESENT' END,
                    CASE WHEN NOT ok_history THEN 'INSUFFICIENT_HISTORY' END,
                    CASE WHEN NOT ok_nonzero THEN 'INSUFFICIENT_NONZERO_MONTHS' END,
                    CASE WHEN NOT ok_avg THEN 'LOW_AVG_ABS_REVENUE' END,
                    CASE WHEN NOT ok_manual THEN 'MANUAL_EXCLUDE' END], lambda x: x IS NOT NULL) AS reasons,
       months_present, nonzero_months, total_abs, avg_abs,
       CAST((NOT ok_present)::INT + (NOT ok_history)::INT + (NOT ok_nonzero)::INT + (NOT ok_avg)::INT
            + (NOT ok_manual)::INT AS INTEGER) AS failed_rules
FROM elig WHERE NOT (ok_present AND ok_history AND ok_nonzero AND ok_avg AND ok_manual)
ORDER BY total_abs DESC NULLS LAST, unit
""")


def unit_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Per unit, spread of monthly net revenue over the twelve months ending at as-of."""
    ctx = Context(spark, folder)
    lo = ctx.asof.seq - 11
    r = F.col("revenue").cast("double")
    s = (ctx.unit_monthly.filter(F.col("seq").between(lo, ctx.asof.seq)).groupBy("unit")
         .agg(F.count(F.lit(1)).alias("n"), F.avg(r).alias("mean"), F.stddev_samp(r).alias("std"),
              F.min(r).alias("min"), F.max(r).alias("max")))
    return s.select("unit", "n", "mean", "std", "min", "max", (F.col("max") - F.col("min")).alias("range"),
                    F.try_divide(F.col("std"), F.when(F.col("mean") != 0, F.abs("mean"))).alias("cv"))


UNIT_VOLATILITY_SQL = with_ctes(["months", "asof_m", "facts", "cube", "unit_monthly"], """
SELECT unit, count(*) AS n, avg(CAST(revenue AS DOUBLE)) AS mean, stddev_samp(CAST(revenue AS DOUBLE)) AS std,
       min(CAST(revenue AS DOUBLE)) AS min, max(CAST(revenue AS DOUBLE)) AS max,
       max(CAST(revenue AS DOUBLE)) - min(CAST(revenue AS DOUBLE)) AS range,
       stddev_samp(CAST(revenue AS DOUBLE)) / nullif(abs(avg(CAST(revenue AS DOUBLE))), 0) AS cv
FROM unit_monthly WHERE seq BETWEEN (SELECT seq FROM asof_m) - 11 AND (SELECT seq FROM asof_m)
GROUP BY unit
""")


# -- actuals, budget and mix ----------------------------------------------------------------------

ACTUALS_COLUMNS = ["unit", "category", "period", "seq", "fiscal_year", "fiscal_month", "month_start",
                   "month_end", "revenue", "row_hash"]
BUDGET_COLUMNS = ["unit", "category", "period", "seq", "month_start", "month_end", "budget", "row_hash"]


def store_series_table(ctx: Context, rows: DataFrame, name: str, stamp: str) -> None:
    """Upsert into the current table by key (only changed hashes) and replace the run's per-run copy."""
    key = ["unit", "category", "period"]
    sinks.upsert_changed(ctx.path(name), rows, key, "row_hash", stamp, ctx.now, "period")
    per_run = rows.withColumn("asof_period", F.lit(ctx.asof.period)).withColumn(
        stamp, F.lit(ctx.now).cast("timestamp_ntz"))
    sinks.replace_slice(per_run, ctx.path(f"{name}_by_run"), {"run_id": ctx.run_id})


def monthly_actuals(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue per series for the history window, merged into current and per-run tables."""
    ctx = Context(spark, folder)
    rows = ctx.actuals.checkpoint(eager=True)
    store_series_table(ctx, rows, "actuals", "loaded_at")
    return sinks.read_slice(spark, ctx.path("actuals_by_run"), {"run_id": ctx.run_id}).select(*ACTUALS_COLUMNS)


MONTHLY_ACTUALS_SQL = with_ctes(["months", "asof_m", "facts", "cube", "actuals"], """
SELECT unit, category, period, seq, fiscal_year, fiscal_month, month_start, month_end, revenue,
       md5(concat_ws('|', coalesce(CAST(period AS VARCHAR), ''), coalesce(unit, ''), coalesce(category, ''),
                     coalesce(CAST(revenue AS VARCHAR), ''))) AS row_hash
FROM actuals
""")


def monthly_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly budget per series for the history window and 12 months ahead, merged like actuals."""
    ctx = Context(spark, folder)
    rows = ctx.budget.checkpoint(eager=True)
    store_series_table(ctx, rows, "budget", "loaded_at")
    return sinks.read_slice(spark, ctx.path("budget_by_run"), {"run_id": ctx.run_id}).select(*BUDGET_COLUMNS)


MONTHLY_BUDGET_SQL = with_ctes(["months", "asof_m", "facts", "cube", "budget"], """
SELECT unit, category, period, seq, month_start, month_end, budget,
       md5(concat_ws('|', coalesce(CAST(period AS VARCHAR), ''), coalesce(unit, ''), coalesce(category, ''),
                     coalesce(CAST(budget AS VARCHAR), ''))) AS row_hash
FROM budget
""")


def actuals_restatement_merge(spark: SparkSession, folder: str,
                              cutoff: dt.datetime = dt.datetime(2025, 6, 1),
                              now: dt.datetime = NOW) -> DataFrame:
    """Merge a later fact load into actuals built from lines loaded before ``cutoff``.

    New series-months come in stamped ``now``; changed ones take the new values
    and ``now``; unchanged ones keep their row and stamp; absent ones stay.
    """
    from monthcast.operators import series as series_ops

    ctx = Context(spark, folder)
    cols = ["unit", "category", "period", "revenue", "row_hash"]

    def actuals_from(f: DataFrame) -> DataFrame:
        cube = facts.monthly_cube(f, ctx.months)
        return series_ops.monthly_actuals(cube, ctx.months, ctx.asof.seq, HISTORY).select(*cols)

    before = actuals_from(ctx.facts.filter(F.col("loaded_at") < F.lit(cutoff)))
    path = ctx.path("actuals_restated")
    target = before.withColumn("loaded_at", F.lit(cutoff).cast("timestamp_ntz"))
    sinks.replace_slices(target, path, "period", sinks.read_table(spark, path))
    source = actuals_from(ctx.facts)
    return sinks.upsert_changed(path, source, ["unit", "category", "period"], "row_hash", "loaded_at", now, "period") \
        .select(*cols, "loaded_at")


ACTUALS_RESTATEMENT_MERGE_SQL = with_ctes(["months", "asof_m"], """
SELECT unit, category, period, revenue,
       md5(concat_ws('|', CAST(period AS VARCHAR), unit, category, CAST(revenue AS VARCHAR))) AS row_hash,
       CASE WHEN lines_before > 0 AND revenue_before = revenue THEN TIMESTAMP '2025-06-01'
            ELSE TIMESTAMP '2026-02-10 06:00:00' END AS loaded_at
FROM agg
""", """
f_all AS (
  SELECT try_cast(trim(fiscal_year_label) AS INTEGER) * 100 + try_cast(trim(fiscal_month_label) AS INTEGER) AS period,
         unit_code AS unit, coalesce(category, 'UNKNOWN') AS category, coalesce(revenue, 0) AS revenue, loaded_at
  FROM revenue_facts),
agg AS (
  SELECT f.unit, f.category, f.period, CAST(sum(f.revenue) AS DECIMAL(18,2)) AS revenue,
         CAST(sum(f.revenue) FILTER (WHERE f.loaded_at < TIMESTAMP '2025-06-01') AS DECIMAL(18,2)) AS revenue_before,
         count(*) FILTER (WHERE f.loaded_at < TIMESTAMP '2025-06-01') AS lines_before
  FROM f_all f JOIN months m ON f.period = m.period, asof_m a
  WHERE m.seq BETWEEN greatest(1, a.seq - 72 + 1) AND a.seq
  GROUP BY ALL)""")


def _mix_columns(df: DataFrame) -> DataFrame:
    return df.select("unit", "category", "segment", "level", "share", "numerator", "denominator")


def store_mix(ctx: Context) -> DataFrame:
    """Upsert the mix into the current table and replace the run's per-run copy; returns the stored rows."""
    rows = ctx.mix.withColumn("asof_period", F.lit(ctx.asof.period)).withColumn(
        "row_hash", F.md5(F.concat_ws("|", "unit", "category", "segment", "level",
                                      F.col("share").cast("string"))))
    rows = rows.checkpoint(eager=True)
    sinks.upsert_changed(ctx.path("mix"), rows, ["asof_period", "unit", "category", "segment"], "row_hash",
                         "computed_at", ctx.now, "asof_period")
    sinks.replace_slice(rows.withColumn("computed_at", F.lit(ctx.now).cast("timestamp_ntz")),
                        ctx.path("mix_by_run"), {"run_id": ctx.run_id})
    return sinks.read_slice(ctx.spark, ctx.path("mix_by_run"), {"run_id": ctx.run_id})


def segment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Segment shares per series with hierarchical fallback, merged into current and per-run tables."""
    return _mix_columns(store_mix(Context(spark, folder)))


def _mix_sql(segment_filter: str = "") -> str:
    return f"""
base AS (
  SELECT c.unit, c.category, c.segment, c.seq, sum(c.gross) AS amount
  FROM cube c, asof_m a, cfg g
  WHERE c.seq BETWEEN a.seq - g.mix_lookback + 1 AND a.seq AND c.unit IN (SELECT unit FROM eligible)
  GROUP BY ALL),
lvl_month AS (
  SELECT unit, category, seq, sum(amount) AS total, GROUPING(unit, category) AS gid
  FROM base GROUP BY GROUPING SETS ((unit, category, seq), (unit, seq), (category, seq), (seq))),
lvl AS (
  SELECT gid, unit, category, count(*) AS months_present, count(*) FILTER (WHERE total > 0) AS nonzero_months,
         sum(total) AS total
  FROM lvl_month GROUP BY gid, unit, category),
series AS (SELECT DISTINCT unit, category FROM base),
choice AS (
  SELECT s.unit, s.category,
    CASE WHEN ls.nonzero_months >= g.mix_min_nonzero AND ls.total > 0 THEN 'SERIES'
         WHEN lu.nonzero_months >= g.mix_min_nonzero AND lu.total > 0 THEN 'UNIT'
         WHEN lc.nonzero_months >= g.mix_min_nonzero AND lc.total > 0 THEN 'CATEGORY'
         ELSE 'GLOBAL' END AS level,
    CASE WHEN ls.nonzero_months >= g.mix_min_nonzero AND ls.total > 0 THEN ls.total
         WHEN lu.nonzero_months >= g.mix_min_nonzero AND lu.total > 0 THEN lu.total
         WHEN lc.nonzero_months >= g.mix_min_nonzero AND lc.total > 0 THEN lc.total
         ELSE lg.total END AS denominator
  FROM series s CROSS JOIN cfg g
  LEFT JOIN lvl ls ON ls.gid = 0 AND ls.unit = s.unit AND ls.category = s.category
  LEFT JOIN lvl lu ON lu.gid = 1 AND lu.unit = s.unit
  LEFT JOIN lvl lc ON lc.gid = 2 AND lc.category = s.category
  LEFT JOIN lvl lg ON lg.gid = 3),
seg_tot AS (
  SELECT unit, category, segment, sum(amount) AS seg_total, GROUPING(unit, category) AS gid
  FROM base GROUP BY GROUPING SETS ((unit, category, segment), (unit, segment), (category, segment), (segment))),
segs AS (SELECT DISTINCT segment FROM base {segment_filter}),
shares AS (
  SELECT c.unit, c.category, sg.segment, c.level,
         CAST(coalesce(t.seg_total, 0) AS DECIMAL(18,2)) AS numerator,
         CAST(c.denominator AS DECIMAL(18,2)) AS denominator
  FROM choice c CROSS JOIN segs sg
  LEFT JOIN seg_tot t ON t.segment = sg.segment AND t.gid = CASE c.level WHEN 'SERIES' THEN 0 WHEN 'UNIT' THEN 1
                                                               WHEN 'CATEGORY' THEN 2 ELSE 3 END
       AND (t.unit = c.unit OR c.level IN ('CATEGORY', 'GLOBAL'))
       AND (t.category = c.category OR c.level IN ('UNIT', 'GLOBAL'))),
mix AS (
  SELECT unit, category, segment, level,
         CAST(CASE WHEN denominator = 0 THEN 0
                   ELSE round(CAST(numerator AS DOUBLE) / CAST(denominator AS DOUBLE), 8) END AS DECIMAL(18,8))
           AS share,
         numerator, denominator
  FROM shares)"""


_MIX_CTES = ["months", "asof_m", "facts", "cube", "unit_monthly", "cfg", "stats", "excl", "elig", "eligible"]

SEGMENT_MIX_SQL = with_ctes(_MIX_CTES, "SELECT * FROM mix", _mix_sql())


def mix_level_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct series per chosen fallback level of the segment mix."""
    m = Context(spark, folder).mix
    return m.groupBy("level").agg(F.countDistinct("unit", "category").alias("series"))


MIX_LEVEL_COUNTS_SQL = with_ctes(_MIX_CTES, """
SELECT level, count(DISTINCT (unit, category)) AS series FROM mix GROUP BY level
""", _mix_sql())

# The fixed customer-group list of the share check: partners, employees and unknowns left off.
SHARE_CHECK_SEGMENTS = ["ENTERPRISE", "COMMERCIAL", "SMB", "PUBLIC"]


def share_violations(spark: SparkSession, folder: str, tol: float = 1e-4, n: int = 25) -> DataFrame:
    """Series whose shares miss one by more than ``tol``, on a mix built from a fixed segment list."""
    from monthcast.operators.checks import share_violations as check

    m = Context(spark, folder).segment_mix(SHARE_CHECK_SEGMENTS)
    return check(m, tol, n)


SHARE_VIOLATIONS_SQL = with_ctes(_MIX_CTES, """
SELECT unit, category, level, share_sum, CAST(share_sum - 1 AS DECIMAL(18,8)) AS gap FROM sums
WHERE abs(share_sum - 1) > 0.0001
ORDER BY abs(share_sum - 1) DESC, unit, category LIMIT 25
""", _mix_sql("WHERE segment IN ('ENTERPRISE', 'COMMERCIAL', 'SMB', 'PUBLIC')") + """,
sums AS (SELECT unit, category, any_value(level) AS level, CAST(sum(share) AS DECIMAL(18,8)) AS share_sum
         FROM mix WHERE denominator > 0 GROUP BY unit, category)""")
