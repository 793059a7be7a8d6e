"""Revenue fact lines: normalisation, and the one monthly aggregate every stage shares.

The fact table is the only large input.  It is scanned once per job and folded
into :func:`monthly_cube`, one row per (unit, category, segment, month) holding
the net, absolute and budget sums.  Eligibility, actuals, budget and the segment
mix all read that cube, so the fact scan and its shuffle happen once; the
aggregate is partial (map-side) first, so a unit holding a large share of the
lines costs no more than its share of the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.functions.columns import MONEY, period_from_labels, unknown_if_null
from monthcast.sources.tables import require_columns

# Accepted source names of each normalised column, first match wins.
FACT_ALIASES = {
    "fact_id": ["fact_id", "line_id"],
    "year": ["fiscal_year_label", "fiscal_year", "year"],
    "month": ["fiscal_month_label", "fiscal_month", "month"],
    "unit": ["unit_code", "unit"],
    "category": ["category"],
    "segment": ["segment"],
    "revenue": ["revenue", "total_revenue"],
    "budget": ["budget", "budget_revenue", "total_budget"],
    "is_current_month": ["is_current_month"],
    "loaded_at": ["loaded_at"],
}
REQUIRED = ["year", "month", "unit", "category", "segment", "revenue", "budget", "is_current_month"]


def _pick(df: DataFrame, name: str) -> str | None:
    lower = {c.lower(): c for c in df.columns}
    for alias in FACT_ALIASES[name]:
        if alias.lower() in lower:
            return lower[alias.lower()]
    return None


def normalize_facts(raw: DataFrame) -> DataFrame:
    """One row per input line, repeats kept.

    ``period`` = year x 100 + month from the trimmed labels (NULL if either fails to
    parse); ``unit`` keeps its text and leading zeros; NULL money becomes 0.00.
    """
    picked = {n: _pick(raw, n) for n in FACT_ALIASES}
    missing = [FACT_ALIASES[n][0] for n in REQUIRED if picked[n] is None]
    if missing:
        require_columns(raw, missing, "revenue facts")

    def c(n):
        return F.col(picked[n]) if picked[n] else F.lit(None)

    return raw.select(
        c("fact_id").cast("bigint").alias("fact_id"),
        period_from_labels(c("year"), c("month")).alias("period"),
        c("unit").cast("string").alias("unit"),
        c("category").cast("string").alias("category"),
        c("segment").cast("string").alias("segment"),
        F.coalesce(c("revenue").cast(MONEY), F.lit(0).cast(MONEY)).alias("revenue"),
        F.coalesce(c("budget").cast(MONEY), F.lit(0).cast(MONEY)).alias("budget"),
        c("is_current_month").cast("boolean").alias("is_current_month"),
        c("loaded_at").cast("timestamp_ntz").alias("loaded_at"),
        c("revenue").isNull().alias("revenue_missing"),
    )


def monthly_cube(facts: DataFrame, months: DataFrame, min_seq: int | None = None,
                 max_seq: int | None = None) -> DataFrame:
    """Per (unit, category, segment, fiscal month): net, absolute and budget sums and line count.

    NULL category and segment become ``UNKNOWN``.  Periods outside the calendar
    drop out at the (broadcast) calendar join.  Optional seq bounds are turned
    into period bounds so that they also prune the fact scan.
    """
    cal = months.select("period", "seq")
    f = facts
    if min_seq is not None or max_seq is not None:
        lo = months.filter(F.col("seq") >= (min_seq or 1)) if min_seq is not None else months
        hi = lo.filter(F.col("seq") <= max_seq) if max_seq is not None else lo
        bounds = hi.agg(F.min("period").alias("lo"), F.max("period").alias("hi")).collect()[0]
        if bounds["lo"] is None:
            return _empty_cube(facts)
        f = f.filter(F.col("period").between(int(bounds["lo"]), int(bounds["hi"])))
        cal = hi.select("period", "seq")
    agg = (f.groupBy("unit", unknown_if_null("category").alias("category"),
                     unknown_if_null("segment").alias("segment"), "period")
           .agg(F.sum("revenue").cast(MONEY).alias("net"),
                F.sum(F.abs("revenue")).cast(MONEY).alias("gross"),
                F.sum("budget").cast(MONEY).alias("budget"),
                F.count(F.lit(1)).alias("lines")))
    return agg.join(F.broadcast(cal), "period")


def _empty_cube(facts: DataFrame) -> DataFrame:
    return facts.limit(0).select(
        "unit", "category", "segment", "period",
        F.lit(None).cast(MONEY).alias("net"), F.lit(None).cast(MONEY).alias("gross"),
        F.lit(None).cast(MONEY).alias("budget"), F.lit(0).cast("bigint").alias("lines"),
        F.lit(None).cast("int").alias("seq"))


def fact_problems(raw: DataFrame, months: DataFrame, open_seq: int) -> DataFrame:
    """One row per problem line and problem: ``fact_id``, ``problem`` and the line's other columns.

    Line-local checks are a narrow projection.  Repeats are found by counting
    lines per ``fact_id`` (a partial aggregate that shuffles ids and counts, not
    whole lines); a fact loaded c times yields c - 1 ``REPEATED_ROW`` rows.
    These carry the id alone, since one of the identical copies stays in use.
    """
    facts = normalize_facts(raw)
    cal = F.broadcast(months.select("period", "seq"))
    tagged = facts.join(cal, "period", "left")
    checks = F.array(
        F.when(F.col("period").isNull(), F.lit("BAD_PERIOD")),
        F.when(F.col("period").isNotNull() & F.col("seq").isNull(), F.lit("NOT_IN_CALENDAR")),
        F.when(F.col("category").isNull(), F.lit("NULL_CATEGORY")),
        F.when(F.col("segment").isNull(), F.lit("NULL_SEGMENT")),
        F.when(F.col("revenue_missing") & (F.col("seq") <= F.lit(open_seq)), F.lit("NULL_REVENUE")),
    )
    local = tagged.select(*facts.columns, F.explode(F.array_compact(checks)).alias("problem"))
    repeats = (facts.groupBy("fact_id").count().filter(F.col("count") > 1)
               .select("fact_id", F.explode(F.sequence(F.lit(2), F.col("count").cast("int"))).alias("_n"))
               .select("fact_id", F.lit("REPEATED_ROW").alias("problem")))
    return local.unionByName(repeats, allowMissingColumns=True)
