"""Business reports over a forecast run, actuals, budget and backtests.

Totals that a report compares against (a grand total, a year's budget) are
aggregated once and combined by a union and a second aggregate, or read back as
a single scalar, never by joining every row to a one-row table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.functions.columns import MONEY, SHARE, pct, safe_div, whole


def monthly_summary(fc: DataFrame) -> DataFrame:
    """Per target month: units forecast, summed forecast and bounds (whole units) and the band width."""
    s = fc.groupBy("target_period").agg(
        F.countDistinct("unit_code").alias("units"),
        whole(F.sum("forecast")).alias("forecast"), whole(F.sum("lo")).alias("lo"), whole(F.sum("hi")).alias("hi"))
    return s.withColumn("width", (F.col("hi") - F.col("lo")).cast("decimal(18,0)"))


def series_summary(fc: DataFrame) -> DataFrame:
    """Per series: months, total, mean, min and max forecast in whole units, largest first."""
    return (fc.groupBy("unit_code", "category").agg(
        F.count(F.lit(1)).alias("months"), whole(F.sum("forecast")).alias("total"),
        whole(F.avg(F.col("forecast").cast("double"))).alias("mean"),
        whole(F.min("forecast")).alias("min"), whole(F.max("forecast")).alias("max"))
        .orderBy(F.col("total").desc(), "unit_code", "category"))


def yoy_comparison(fc: DataFrame, actuals: DataFrame, prior_year: int) -> DataFrame:
    """Forecast per fiscal month number against the prior year's actual revenue of all units."""
    f = fc.groupBy((F.col("target_period") % 100).cast("int").alias("fiscal_month")).agg(
        F.sum("forecast").alias("_f"))
    p = (actuals.filter(F.col("fiscal_year") == prior_year).groupBy("fiscal_month")
         .agg(F.sum("revenue").alias("_p")))
    j = f.join(p, "fiscal_month", "left")
    return j.select("fiscal_month", whole("_f").alias("forecast"), whole("_p").alias("prior"),
                    whole(F.col("_f") - F.col("_p")).alias("diff"),
                    pct(F.col("_f") - F.col("_p"), "_p").alias("growth_pct"))


def annual_vs_budget(fc: DataFrame, budget: DataFrame, year: int) -> DataFrame:
    """Year totals of forecast and bounds against the year's budget of all units; one row."""
    zero = F.lit(0).cast(MONEY)
    f = fc.filter((F.col("target_period") / 100).cast("int") == year).select(
        F.col("forecast").alias("f"), F.col("lo").alias("l"), F.col("hi").alias("h"), zero.alias("b"))
    b = budget.filter((F.col("period") / 100).cast("int") == year).select(
        zero.alias("f"), zero.alias("l"), zero.alias("h"), F.col("budget").alias("b"))
    s = f.unionByName(b).agg(F.sum("f").alias("f"), F.sum("l").alias("l"), F.sum("h").alias("h"),
                             F.sum("b").alias("b"))
    return s.select(whole("f").alias("forecast"), whole("l").alias("lo"), whole("h").alias("hi"),
                    whole("b").alias("budget"), whole(F.col("f") - F.col("b")).alias("diff"),
                    pct("f", "b").alias("pct_of_budget"))


def top_contributors(fc: DataFrame, n: int = 20) -> DataFrame:
    """The n largest series by total forecast with their share of the grand total."""
    per = fc.groupBy("unit_code", "category").agg(F.sum("forecast").alias("_t"))
    grand = fc.agg(F.sum("forecast")).collect()[0][0]
    return (per.orderBy(F.col("_t").desc(), "unit_code", "category").limit(n)
            .select("unit_code", "category", whole("_t").alias("total"),
                    pct("_t", F.lit(grand).cast("double")).alias("pct")))


def top_segments(seg: DataFrame, n: int = 50) -> DataFrame:
    """Largest unit and segment combinations of a segment forecast."""
    per = seg.groupBy("unit", "segment").agg(
        F.countDistinct("horizon").alias("months"), F.sum("forecast").alias("_t"),
        F.round(F.avg(F.col("share").cast("double")) * 100, 2).alias("mean_share_pct"))
    return (per.orderBy(F.col("_t").desc(), "unit", "segment").limit(n)
            .select("unit", "segment", "months", whole("_t").alias("total"), "mean_share_pct"))


def forecast_export(fc: DataFrame, unit_names: DataFrame) -> DataFrame:
    """Flat, rounded extract with unit names, sorted by series and month."""
    names = unit_names.select("unit_code", "unit_name")
    return (fc.join(names, "unit_code", "left")
            .select("unit_code", "unit_name", "category", "target_period", "horizon",
                    F.col("forecast").cast(MONEY).alias("forecast"), F.col("lo").cast(MONEY).alias("lo"),
                    F.col("hi").cast(MONEY).alias("hi"))
            .orderBy("unit_code", "category", "target_period"))


def monthly_vs_budget(fc: DataFrame, budget: DataFrame) -> DataFrame:
    """Per target month: forecast against the budget of the forecast series (absent budget as 0)."""
    b = budget.select(F.col("unit").alias("unit_code"), "category", F.col("period").alias("target_period"),
                      "budget")
    j = fc.join(b, ["unit_code", "category", "target_period"], "left")
    s = j.groupBy("target_period").agg(
        F.sum("forecast").alias("_f"), F.sum(F.coalesce("budget", F.lit(0).cast(MONEY))).alias("_b"),
        F.countDistinct("unit_code").alias("units"))
    return s.select("target_period", F.col("_f").cast(MONEY).alias("forecast"), F.col("_b").cast(MONEY).alias("budget"),
                    (F.col("_f") - F.col("_b")).cast(MONEY).alias("diff"),
                    pct(F.col("_f") - F.col("_b"), "_b").alias("pct"), "units")


def actual_forecast_trend(actuals: DataFrame, fc: DataFrame, asof_seq: int, n: int = 12) -> DataFrame:
    """The last n monthly actual totals (no bounds) followed by forecast totals with bounds."""
    act = (actuals.filter(F.col("seq").between(asof_seq - n + 1, asof_seq)).groupBy("period")
           .agg(F.sum("revenue").cast(MONEY).alias("total"))
           .select(F.lit("ACTUAL").alias("kind"), "period", "total",
                   F.lit(None).cast(MONEY).alias("lo"), F.lit(None).cast(MONEY).alias("hi")))
    f = fc.groupBy(F.col("target_period").alias("period")).agg(
        F.sum("forecast").cast(MONEY).alias("total"), F.sum("lo").cast(MONEY).alias("lo"),
        F.sum("hi").cast(MONEY).alias("hi")).select(F.lit("FORECAST").alias("kind"), "period", "total", "lo", "hi")
    return act.unionByName(f).orderBy("kind", "period")


def what_if(fc: DataFrame, scenario: DataFrame) -> DataFrame:
    """Totals per target month with chosen series replaced by scenario values (largest on a repeated key)."""
    sc = (scenario.filter(F.col("category").isNotNull())
          .groupBy("unit_code", "category", "target_period").agg(F.max("forecast").alias("_s")))
    j = fc.join(sc, ["unit_code", "category", "target_period"], "left")
    s = j.groupBy("target_period").agg(
        F.sum("forecast").alias("_b"), F.sum(F.coalesce("_s", "forecast")).alias("_x"),
        F.count("_s").alias("replaced"))
    return s.select("target_period", F.col("_b").cast(MONEY).alias("base"), F.col("_x").cast(MONEY).alias("scenario"),
                    (F.col("_x") - F.col("_b")).cast(MONEY).alias("change"), "replaced")


def report_slice(preds: DataFrame, unit_names: DataFrame, model_run_id: str, unit: str | None = None,
                 category: str | None = None, year: int | None = None) -> DataFrame:
    """Monthly sums of one model's horizon-one predictions, bounds and actuals, optionally narrowed."""
    mart = (preds.filter((F.col("model_run_id") == model_run_id) & (F.col("horizon") == 1)).distinct()
            .join(unit_names.select("unit_code", "unit_name"), "unit_code", "left"))
    if unit is not None:
        mart = mart.filter(F.col("unit_code") == unit)
    if category is not None:
        mart = mart.filter(F.col("category") == category)
    if year is not None:
        mart = mart.filter((F.col("target_period") / 100).cast("int") == year)
    return mart.groupBy("target_period").agg(
        F.sum("y_pred").cast(MONEY).alias("forecast"), F.sum("lo").cast(MONEY).alias("lo"),
        F.sum("hi").cast(MONEY).alias("hi"), F.sum("y_true").cast(MONEY).alias("actual"))


BREAKDOWNS = ("UNIT", "CATEGORY", "MONTH_CATEGORY")


def forecast_breakdown(fc: DataFrame, by: str = "UNIT", n: int = 15) -> DataFrame:
    """Total forecast and % of the grand total by unit (top n), category, or month and category."""
    if by not in BREAKDOWNS:
        raise ValueError(f"by must be one of {BREAKDOWNS}")
    key = {"UNIT": F.col("unit_code"), "CATEGORY": F.col("category"),
           "MONTH_CATEGORY": F.concat_ws("|", F.col("target_period").cast("string"), F.col("category"))}[by]
    grand = fc.agg(F.sum("forecast")).collect()[0][0]
    per = fc.groupBy(key.alias("group_key")).agg(F.sum("forecast").alias("_t"))
    if by == "UNIT":
        per = per.orderBy(F.col("_t").desc(), "group_key").limit(n)
    return per.select("group_key", F.col("_t").cast(MONEY).alias("total"),
                      (safe_div("_t", F.lit(grand)) * 100).alias("pct"))


def dimension_values(fc: DataFrame, unit_names: DataFrame) -> DataFrame:
    """Distinct non-NULL units (with names), categories and target years for report filters."""
    units = (fc.select("unit_code").filter(F.col("unit_code").isNotNull()).distinct()
             .join(unit_names.select("unit_code", "unit_name"), "unit_code", "left")
             .select(F.lit("UNIT").alias("dimension"), F.col("unit_code").alias("value"),
                     F.col("unit_name").alias("label")))
    cats = (fc.select("category").filter(F.col("category").isNotNull()).distinct()
            .select(F.lit("CATEGORY").alias("dimension"), F.col("category").alias("value"),
                    F.lit(None).cast("string").alias("label")))
    years = (fc.select((F.col("target_period") / 100).cast("int").cast("string").alias("value"))
             .filter(F.col("value").isNotNull()).distinct()
             .select(F.lit("YEAR").alias("dimension"), "value", F.lit(None).cast("string").alias("label")))
    return units.unionByName(cats).unionByName(years)


def budget_backtest(preds: DataFrame, budget: DataFrame, model_run_id: str) -> DataFrame:
    """Per anchor at horizon one: forecast, actual and budget totals, WAPE and whether actual met budget."""
    p = preds.filter((F.col("model_run_id") == model_run_id) & (F.col("horizon") == 1)).distinct()
    b = budget.select(F.col("unit").alias("unit_code"), "category", F.col("seq").alias("target_seq"), "budget")
    j = p.join(b, ["unit_code", "category", "target_seq"], "left")
    s = j.groupBy("anchor_seq").agg(
        F.sum("y_pred").alias("_f"), F.sum("y_true").alias("_a"), F.sum("budget").alias("_b"),
        safe_div(F.sum(F.abs(F.col("y_pred") - F.col("y_true"))), F.sum(F.abs("y_true"))).alias("wape"))
    return s.select("anchor_seq", F.col("_f").cast(MONEY).alias("forecast"), F.col("_a").cast(MONEY).alias("actual"),
                    F.col("_b").cast(MONEY).alias("budget"), "wape", (F.col("_a") >= F.col("_b")).alias("met_budget"))


def selected(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*columns)


def forecast_revisions(forecasts: DataFrame, latest_run: str, previous_run: str) -> DataFrame:
    """Per series and target month: the previous and the latest run's forecast, the change and its status.

    A series-month present in only one run is ``NEW`` (latest only) or
    ``DROPPED`` (previous only); ``pct_change`` is over the previous absolute
    forecast and NULL when that is zero or missing.  An exact copy of a
    published row counts once.
    """
    key = ["unit_code", "category", "target_period"]

    def run(rid: str, name: str) -> DataFrame:
        return forecasts.filter(F.col("forecast_run_id") == rid).distinct().groupBy(*key).agg(
            F.sum("forecast").cast(MONEY).alias(name))

    j = run(previous_run, "previous").join(run(latest_run, "latest"), key, "full_outer")
    change = (F.col("latest") - F.col("previous")).cast(MONEY)
    status = (F.when(F.col("previous").isNull(), "NEW").when(F.col("latest").isNull(), "DROPPED")
              .otherwise("BOTH"))
    return j.select(*key, F.lit(previous_run).alias("previous_run"), F.lit(latest_run).alias("latest_run"),
                    "previous", "latest", change.alias("change"),
                    F.try_divide(change.cast("double"), F.abs(F.col("previous").cast("double"))).alias("pct_change"),
                    status.alias("status"))


def report_mart(preds: DataFrame, mix: DataFrame, unit_names: DataFrame) -> DataFrame:
    """Every backtest prediction split by customer segment, each exact row once, with names and calendar columns.

    A series without a mix keeps one row, segment ``UNKNOWN``.  Shares multiply the
    cents exactly and round half up, so the parts add up to the prediction within a
    cent each.
    """
    shares = mix.select(F.col("unit").alias("unit_code"), "category", "segment", "share")
    split = (preds.distinct().join(shares, ["unit_code", "category"], "left")
             .fillna("UNKNOWN", "segment").withColumn("share", F.coalesce("share", F.lit(1)).cast(SHARE))
             .join(unit_names.groupBy("unit_code").agg(F.min("unit_name").alias("unit_name")), "unit_code", "left"))
    part = lambda amount: F.round(F.col(amount) * F.col("share"), 2).cast(MONEY)
    return split.select(
        "model_run_id", "unit_code", "unit_name", "category", "segment", "anchor_seq", "horizon", "target_period",
        F.floor(F.col("target_period") / 100).cast("int").alias("target_year"), (F.col("target_period") % 100).alias("target_month"),
        "share", part("y_pred").alias("forecast"), part("lo").alias("lo"), part("hi").alias("hi"), part("y_true").alias("actual"))


def mart_accuracy(mart: DataFrame, by: str, horizon: int = 1) -> DataFrame:
    """Forecast, actual and error of report mart rows at one horizon, per model run and value of column ``by``."""
    rows = mart.filter((F.col("horizon") == horizon) & F.col("forecast").isNotNull() & F.col("actual").isNotNull())
    error = F.sum(F.abs(F.col("forecast") - F.col("actual")))
    return rows.groupBy("model_run_id", by).agg(
        F.sum("forecast").cast(MONEY).alias("forecast"), F.sum("actual").cast(MONEY).alias("actual"),
        safe_div(error, F.sum(F.abs("actual"))).alias("wape"))
