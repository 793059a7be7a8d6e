"""What was known when: forecast quality and revenue judged by the information of their own time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthcast.functions.columns import MONEY, dbl, safe_div

SERIES = ["model_run_id", "unit_code", "category", "horizon"]


def complete_predictions(preds: DataFrame, model_runs: DataFrame) -> DataFrame:
    """Predictions of registered model runs that have both values, each row once."""
    return (preds.distinct().join(model_runs.select("model_run_id"), "model_run_id", "left_semi")
            .filter(F.col("y_true").isNotNull() & F.col("y_pred").isNotNull()))


def quantile(values: Column, q: float) -> Column:
    """The linearly interpolated ``q``-quantile of an array of numbers; NULL for an empty one."""
    ordered = F.array_sort(values)
    place = F.lit(q) * (F.size(values) - 1)
    below = F.get(ordered, F.floor(place).cast("int"))
    above = F.get(ordered, F.ceil(place).cast("int"))
    return F.when(F.size(values) > 0, below + (place - F.floor(place)) * (above - below))


def interval_coverage(preds: DataFrame, model_runs: DataFrame, q: float = 0.9, fallback: float = 0.2) -> DataFrame:
    """Per model run and horizon: how often the actual fell inside the band that its anchor month could have drawn.

    The band is that of :func:`monthcast.operators.scoring.forecast_intervals`, from
    the errors of the same series and horizon whose target month was closed at the
    anchor.  A series has one row per anchor, so its errors fit in an array and one
    shuffle is enough.
    """
    rows = complete_predictions(preds, model_runs)
    own = F.struct("anchor_seq", "target_seq", dbl("y_true").alias("y"), dbl("y_pred").alias("p"))
    series = rows.groupBy(*SERIES).agg(F.collect_list(own).alias("all"))
    known = F.transform(F.filter("all", lambda e: e["target_seq"] <= F.col("anchor_seq")), lambda e: F.abs(e["p"] - e["y"]))
    one = series.select(*SERIES, "all", F.inline("all")).select("*", quantile(known, q).alias("w_errors"))
    w = F.coalesce(F.col("w_errors"), F.lit(fallback) * F.abs("p"))
    lo, hi = F.greatest(F.lit(0.0), F.col("p") - w), F.col("p") + w
    return one.groupBy("model_run_id", "horizon").agg(
        F.count("*").alias("rows"), F.count("w_errors").alias("from_errors"),
        F.count_if(F.col("y").between(lo, hi)).alias("inside"), F.avg(hi - lo).alias("mean_width")).select(
        "model_run_id", "horizon", "rows", "from_errors", "inside", safe_div("inside", "rows").alias("coverage"), "mean_width")


def known_at_anchor(rows: DataFrame, keys: list[str], **sums: Column) -> DataFrame:
    """Sums over the rows whose target month was closed, per ``keys`` and month (``seq``) that is an anchor or target of any.

    Rows are summed per month first, so the running sums are over months and not over
    rows.  A month before any closed target has NULL sums.
    """
    targets = rows.groupBy(*keys, F.col("target_seq").alias("seq")).agg(*[F.sum(c).alias(name) for name, c in sums.items()])
    anchors = rows.select(*keys, F.col("anchor_seq").alias("seq")).distinct()
    so_far = Window.partitionBy(*keys).orderBy("seq")
    return anchors.join(targets, [*keys, "seq"], "full").select(*keys, "seq", *[F.sum(name).over(so_far).alias(name) for name in sums])


def bias_factors(rows: DataFrame) -> DataFrame:
    """Per model run and month: actual over predicted revenue of all targets up to that month, 1 if there is none."""
    known = known_at_anchor(rows, ["model_run_id"], y=F.col("y_true"), p=F.col("y_pred"))
    return known.select("model_run_id", "seq", F.coalesce(safe_div("y", "p"), F.lit(1.0)).alias("factor"))


def bias_calibration(preds: DataFrame, model_runs: DataFrame) -> DataFrame:
    """Per model run: accuracy as predicted, and after scaling by the bias known at each anchor; the factor for the next forecast."""
    rows = complete_predictions(preds, model_runs)
    factors = bias_factors(rows)
    scaled = rows.join(factors.withColumnRenamed("seq", "anchor_seq"), ["model_run_id", "anchor_seq"])
    total = F.sum(F.abs(dbl("y_true")))
    raw = dbl("y_pred") - dbl("y_true")
    calibrated = dbl("y_pred") * F.col("factor") - dbl("y_true")
    scores = scaled.groupBy("model_run_id").agg(
        F.count("*").alias("rows"),
        F.try_divide(F.sum(F.abs(raw)), total).alias("raw_wape"), F.try_divide(F.sum(raw), total).alias("raw_bias"),
        F.try_divide(F.sum(F.abs(calibrated)), total).alias("calibrated_wape"),
        F.try_divide(F.sum(calibrated), total).alias("calibrated_bias"))
    latest = factors.groupBy("model_run_id").agg(F.max_by("factor", "seq").alias("next_factor"))
    return scores.join(latest, "model_run_id")


def actuals_vintages(facts: DataFrame, days: DataFrame, months: DataFrame, asof_seq: int, ages: int = 12) -> DataFrame:
    """Per month and age: revenue known that many months after the month, against its final revenue.

    A line counts from the age at which it had been loaded when that month ended.
    The facts are scanned once and summed per series and month, with one sum for each age.
    """
    cal = months.select("period", "seq", "fiscal_year", "fiscal_month")
    first_day = days.agg(F.min("calendar_date")).first()[0]
    loads = F.broadcast(days.join(F.broadcast(cal), ["fiscal_year", "fiscal_month"]).select(
        F.col("calendar_date").alias("load_date"), F.col("seq").alias("load_seq")))
    lines = (facts.join(F.broadcast(cal.filter(F.col("seq") <= asof_seq).select("period", "seq")), "period")
             .withColumn("load_date", F.col("loaded_at").cast("date")).join(loads, "load_date", "left"))
    # Loads before the calendar's first day are always known, those after its last day never.
    delay = F.when(F.col("load_date") < F.lit(first_day), F.lit(0)).otherwise(F.col("load_seq") - F.col("seq"))
    known = [F.coalesce(F.sum(F.when(delay <= k, F.col("revenue"))), F.lit(0)).cast(MONEY) for k in range(1, ages + 1)]
    series = lines.groupBy("unit", F.coalesce("category", F.lit("UNKNOWN")).alias("category"), "period", "seq").agg(
        F.sum("revenue").cast(MONEY).alias("final"), F.array(*known).alias("known"))
    return (series.select("period", "seq", "final", F.posexplode("known").alias("age", "revenue"))
            .withColumn("age", F.col("age") + 1).filter(F.col("seq") + F.col("age") <= asof_seq)
            .groupBy("period", "age").agg(
                F.sum("revenue").cast(MONEY).alias("revenue_known"), F.sum("final").cast(MONEY).alias("revenue_final"),
                F.count_if(F.col("revenue") != F.col("final")).alias("open_series"))
            .select("period", "age", "revenue_known", "revenue_final", safe_div("revenue_known", "revenue_final").alias("share"),
                    "open_series"))


def blend_with_baseline(champion: DataFrame, actuals: DataFrame, season: int = 12) -> DataFrame:
    """The champion's predictions blended with the actual a year before the target, by their errors known at each anchor.

    Keeps predictions whose target month has an actual.  ``weight`` is the
    champion's share: large where the baseline erred more on the series.
    """
    keys = ["unit_code", "category"]
    revenue = actuals.select(F.col("unit").alias("unit_code"), "category", F.col("seq").alias("target_seq"), F.col("revenue").alias("y_true"))
    last_year = revenue.withColumns({"target_seq": F.col("target_seq") + season}).withColumnRenamed("y_true", "naive")
    rows = champion.withColumnRenamed("y_pred", "champion").join(revenue, [*keys, "target_seq"]).join(
        last_year, [*keys, "target_seq"], "left")
    both = F.col("champion").isNotNull() & F.col("naive").isNotNull()
    off = lambda side: F.when(both, F.abs(F.col(side) - F.col("y_true")))
    known = known_at_anchor(rows, keys, c=off("champion"), n=off("naive")).withColumnRenamed("seq", "anchor_seq")
    # Both errors are means over the same rows, so their sums weigh alike.
    weight = F.coalesce(safe_div("n", F.col("c") + F.col("n")), F.lit(0.5))
    blend = F.coalesce(F.col("weight") * dbl("champion") + (1 - F.col("weight")) * dbl("naive"), dbl("champion"), dbl("naive"))
    return rows.join(known, [*keys, "anchor_seq"]).withColumn("weight", weight).withColumn("blend", blend).drop("c", "n")


def year_outlook(champion: DataFrame, actuals: DataFrame, budget: DataFrame, first_seq: int, last_seq: int) -> DataFrame:
    """Where a fiscal year seemed to land at each month before and in it: revenue booked so far plus forecast for the rest.

    One row per anchor and unit, and one with unit ``__ALL__``.  A month without a
    forecast counts with the actual of a year before, else 0.
    """
    keys = ["unit", "category"]
    champion = champion.withColumnRenamed("unit_code", "unit")
    months = lambda lo, hi: F.explode(F.sequence(F.lit(lo), F.lit(hi)))
    grid = champion.select(*keys).distinct().select(*keys, months(first_seq, last_seq).alias("target_seq")).join(
        actuals.select(*keys, F.col("seq").alias("target_seq"), "revenue"), [*keys, "target_seq"], "left").join(
        actuals.select(*keys, (F.col("seq") + 12).alias("target_seq"), F.col("revenue").alias("year_before")), [*keys, "target_seq"], "left").join(
        budget.select(*keys, F.col("seq").alias("target_seq"), "budget"), [*keys, "target_seq"], "left")
    rows = grid.select("*", months(first_seq - 1, last_seq - 1).alias("anchor_seq")).join(
        champion.select(*keys, "anchor_seq", "target_seq", "y_pred"), [*keys, "anchor_seq", "target_seq"], "left")
    closed = F.col("target_seq") <= F.col("anchor_seq")
    total = lambda amount: F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY)
    out = rows.groupingSets([["anchor_seq", "unit"], ["anchor_seq"]], "anchor_seq", "unit").agg(
        total(F.when(closed, F.col("revenue"))).alias("booked"),
        total(F.when(~closed, F.coalesce("y_pred", "year_before"))).alias("remaining"),
        total("revenue").alias("final"), total("budget").alias("budget"))
    outlook = (F.col("booked") + F.col("remaining")).cast(MONEY)
    return out.select("anchor_seq", F.coalesce("unit", F.lit("__ALL__")).alias("unit"), "booked", "remaining", outlook.alias("outlook"),
                      "final", "budget", ((outlook >= F.col("budget")) == (F.col("final") >= F.col("budget"))).alias("right_call"))
