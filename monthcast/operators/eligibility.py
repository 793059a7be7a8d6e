"""Unit eligibility: which profit centres have enough history and revenue to forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthcast.functions.columns import MONEY
from monthcast.operators.calendar import AsOf
from monthcast.operators.settings import Settings

# Failure reasons in the order the rules are tested.
REASONS = [
    "INSUFFICIENT_MONTHS_PRESENT",
    "INSUFFICIENT_HISTORY",
    "INSUFFICIENT_NONZERO_MONTHS",
    "LOW_AVG_ABS_REVENUE",
    "MANUAL_EXCLUDE",
]
# Rule names of the per-rule evidence rows, in the same order.
RULES = [
    "MIN_MONTHS_PRESENT",
    "HISTORY_12M",
    "MIN_NONZERO_MONTHS",
    "MIN_AVG_ABS_REV_PER_MONTH",
    "MANUAL_EXCLUDE",
]


def unit_monthly(cube: DataFrame) -> DataFrame:
    """Net revenue per unit and fiscal month, every category and segment pooled."""
    return (cube.groupBy("unit", "period", "seq")
            .agg(F.sum("net").cast(MONEY).alias("revenue")))


def lookback_stats(unit_monthly: DataFrame, asof_seq: int, lookback: int = 12) -> DataFrame:
    """Per unit, the statistics the rules test, over seq A-L+1..A, in one aggregate.

    Averages divide by L, not by months present.  The first non-zero month looks
    at all history up to A.  Units with no month in the window get no row.
    """
    lo = asof_seq - lookback + 1
    in_win = F.col("seq").between(lo, asof_seq)
    nonzero = F.col("revenue") != 0
    stats = unit_monthly.groupBy("unit").agg(
        F.count_if(in_win).alias("months_present"),
        F.count_if(in_win & nonzero).alias("nonzero_months"),
        F.min(F.when((F.col("seq") <= asof_seq) & nonzero, F.col("seq"))).cast("int").alias("first_nonzero_seq"),
        F.sum(F.when(in_win, F.col("revenue"))).cast(MONEY).alias("total"),
        F.sum(F.when(in_win, F.abs("revenue"))).cast(MONEY).alias("total_abs"),
    )
    return (stats.filter(F.col("months_present") > 0)
            .withColumn("avg", F.col("total").cast("double") / F.lit(float(lookback)))
            .withColumn("avg_abs", F.col("total_abs").cast("double") / F.lit(float(lookback))))


def active_exclusions(exclusions: DataFrame, on: dt.date) -> DataFrame:
    """Exclusions in force on ``on`` (an end on that very day still applies), latest revision per unit."""
    d = F.lit(on).cast("date")
    active = exclusions.filter((F.col("effective_start") <= d)
                               & (F.col("effective_end").isNull() | (d <= F.col("effective_end"))))
    w = Window.partitionBy("unit_code").orderBy(
        F.col("updated_at").desc(), F.col("effective_start").desc(), F.col("reason").asc_nulls_last())
    return (active.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
            .select(F.col("unit_code").alias("unit"), "effective_start", "effective_end",
                    F.col("updated_at").cast("timestamp_ntz").alias("updated_at"), "reason"))


def thresholds_struct(settings: Settings, asof_seq: int) -> F.Column:
    return F.struct(
        F.lit(settings.min_months_present).alias("min_months_present"),
        F.lit(settings.min_history).alias("min_history"),
        F.lit(int(asof_seq - (settings.min_history - 1))).alias("max_first_nonzero_seq"),
        F.lit(settings.min_nonzero).alias("min_nonzero"),
        F.lit(settings.min_avg_abs).alias("min_avg_abs"),
        F.lit(settings.lookback).alias("lookback"),
    )


def rule_outcomes(settings: Settings, asof_seq: int | Column) -> list[Column]:
    """Whether a unit passes each rule, in the order of RULES, from its statistics and ``is_excluded``."""
    latest_first = F.lit(asof_seq) - F.lit(settings.min_history - 1)
    ok = [
        F.col("months_present") >= F.lit(settings.min_months_present),
        F.col("first_nonzero_seq").isNotNull() & (F.col("first_nonzero_seq") <= latest_first),
        F.col("nonzero_months") >= F.lit(settings.min_nonzero),
        F.col("avg_abs") >= F.lit(settings.min_avg_abs),
        ~F.col("is_excluded"),
    ]
    return [F.coalesce(c, F.lit(False)) for c in ok]


def failure_reasons(outcomes: list[Column]) -> Column:
    """The names of the failed rules' reasons, in order."""
    return F.array_compact(F.array(*[F.when(~c, F.lit(r)) for c, r in zip(outcomes, REASONS)]))


def evaluate_eligibility(stats: DataFrame, excluded: DataFrame, settings: Settings, asof: AsOf,
                         run_id: str, evaluated_at=None) -> DataFrame:
    """Verdict per unit with ordered failure reasons; thresholds travel with the row."""
    ex = excluded.select("unit").distinct().withColumn("is_excluded", F.lit(True))
    s = stats.join(ex, "unit", "left").withColumn("is_excluded", F.coalesce("is_excluded", F.lit(False)))
    ok = rule_outcomes(settings, asof.seq)
    out = s.select(
        F.lit(run_id).alias("run_id"), "unit",
        F.lit(asof.month_end).cast("date").alias("asof_month_end"),
        "months_present", "nonzero_months", "first_nonzero_seq", "total", "total_abs", "avg", "avg_abs",
        "is_excluded",
        *[c.alias(f"_ok{i}") for i, c in enumerate(ok)],
        failure_reasons(ok).alias("reasons"),
        thresholds_struct(settings, asof.seq).alias("thresholds"),
        F.lit(evaluated_at).cast("timestamp_ntz").alias("evaluated_at"),
    )
    return out.withColumn("is_eligible", F.size("reasons") == 0)


def eligibility_rules(evaluated: DataFrame) -> DataFrame:
    """Five evidence rows per unit: rule, outcome, and the compared values as JSON."""
    t = F.col("thresholds")
    rows = F.array(
        F.struct(F.lit(RULES[0]).alias("rule"), F.col("_ok0").alias("passed"),
                 F.to_json(F.struct(F.col("months_present"))).alias("observed"),
                 F.to_json(F.struct(t["min_months_present"].alias("min_months_present"))).alias("threshold")),
        F.struct(F.lit(RULES[1]).alias("rule"), F.col("_ok1").alias("passed"),
                 F.to_json(F.struct(F.col("first_nonzero_seq"))).alias("observed"),
                 F.to_json(F.struct(t["max_first_nonzero_seq"].alias("max_first_nonzero_seq"),
                                    t["min_history"].alias("min_history"))).alias("threshold")),
        F.struct(F.lit(RULES[2]).alias("rule"), F.col("_ok2").alias("passed"),
                 F.to_json(F.struct(F.col("nonzero_months"))).alias("observed"),
                 F.to_json(F.struct(t["min_nonzero"].alias("min_nonzero"))).alias("threshold")),
        F.struct(F.lit(RULES[3]).alias("rule"), F.col("_ok3").alias("passed"),
                 F.to_json(F.struct(F.col("avg_abs"))).alias("observed"),
                 F.to_json(F.struct(t["min_avg_abs"].alias("min_avg_abs"))).alias("threshold")),
        F.struct(F.lit(RULES[4]).alias("rule"), F.col("_ok4").alias("passed"),
                 F.to_json(F.struct(F.col("is_excluded"))).alias("observed"),
                 F.to_json(F.struct(F.lit(False).alias("is_excluded"))).alias("threshold")),
    )
    return evaluated.select("run_id", "unit", "asof_month_end", "evaluated_at",
                            F.inline(rows))


def eligible_units(evaluated: DataFrame) -> DataFrame:
    return evaluated.filter("is_eligible").select("unit")


def excluded_asofs(exclusions: DataFrame, months: DataFrame, first_seq: int, last_seq: int) -> DataFrame:
    """Units and as-of months (``asof_seq``) at whose last day an exclusion was in force.

    The months are a fixed calendar, so each exclusion filters a short list of them instead of joining it.
    """
    ends = months.filter(F.col("seq").between(first_seq, last_seq)).select("seq", "month_end").orderBy("seq").collect()
    calendar = F.array(*[F.struct(F.lit(r["seq"]).alias("seq"), F.lit(r["month_end"]).alias("day")) for r in ends])
    in_force = F.filter(calendar, lambda m: (F.col("effective_start") <= m["day"])
                        & (F.col("effective_end").isNull() | (m["day"] <= F.col("effective_end"))))
    return exclusions.select(F.col("unit_code").alias("unit"), F.explode(in_force.getField("seq")).alias("asof_seq")).distinct()


def eligibility_history(unit_monthly: DataFrame, exclusions: DataFrame, months: DataFrame, settings: Settings,
                        first_seq: int, last_seq: int) -> DataFrame:
    """The verdict per unit at every as-of month from ``first_seq`` to ``last_seq``, and the one a month earlier.

    Each month of a unit counts in as many windows as the lookback is long, so one
    aggregate gives the statistics of all as-ofs.
    """
    lookback = int(settings.lookback)
    nonzero = F.col("revenue") != 0
    earliest = F.min(F.when(nonzero, F.col("seq"))).over(Window.partitionBy("unit")).cast("int")
    windows = F.sequence(F.greatest("seq", F.lit(first_seq)), F.least(F.col("seq") + lookback - 1, F.lit(last_seq)))
    counted = unit_monthly.withColumn("earliest", earliest).filter(
        F.col("seq").between(first_seq - lookback + 1, last_seq)).select("*", F.explode(windows).alias("asof_seq"))
    stats = counted.groupBy("asof_seq", "unit").agg(
        F.count("*").alias("months_present"), F.count_if(nonzero).alias("nonzero_months"),
        F.first(F.when(F.col("earliest") <= F.col("asof_seq"), F.col("earliest"))).alias("first_nonzero_seq"),
        (F.sum(F.abs("revenue")).cast(MONEY).cast("double") / F.lit(float(lookback))).alias("avg_abs"))
    excluded = excluded_asofs(exclusions, months, first_seq, last_seq).withColumn("is_excluded", F.lit(True))
    judged = stats.join(excluded, ["asof_seq", "unit"], "left").fillna(False, "is_excluded").select(
        F.col("asof_seq").cast("int"), "unit", failure_reasons(rule_outcomes(settings, F.col("asof_seq"))).alias("reasons")).withColumn(
        "is_eligible", F.size("reasons") == 0)
    before = Window.partitionBy("unit").orderBy("asof_seq").rangeBetween(-1, -1)
    return judged.select("asof_seq", "unit", "is_eligible", "reasons", F.max("is_eligible").over(before).alias("was_eligible"))
