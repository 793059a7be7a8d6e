"""Accuracy diagnostics over backtest errors (see :func:`monthcast.operators.metrics.prediction_errors`).

Every function is one or two aggregates over the error rows; rankings end with
their key columns so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthcast.functions.columns import MONEY, dbl, safe_corr, safe_div, signed_log

SERIES = ["unit_code", "category"]


def accuracy_by_family(errors: DataFrame, model_runs: DataFrame, asof_period: int) -> DataFrame:
    """Per model family at one as-of: rows, units, MAE, MAPE % (zero actuals skipped), WAPE %, RMSE, correlation."""
    runs = model_runs.filter(F.col("asof_period") == asof_period).select("model_run_id")
    e = errors.join(runs, "model_run_id", "left_semi").filter(F.col("y_pred").isNotNull() & F.col("y_true").isNotNull())
    return e.groupBy("family").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("unit_code").alias("units"),
        F.avg(dbl("abs_e")).alias("mae"),
        (F.avg(F.when(F.col("y_true") != 0, safe_div("abs_e", "abs_y"))) * 100).alias("mape_pct"),
        (safe_div(F.sum("abs_e"), F.sum("abs_y")) * 100).alias("wape_pct"),
        F.sqrt(F.avg(dbl("e") * dbl("e"))).alias("rmse"),
        safe_corr("y_pred", "y_true").alias("corr"))


def accuracy_by_horizon(errors: DataFrame, champion_run: str) -> DataFrame:
    """The champion's accuracy per horizon (rows without a prediction skipped)."""
    e = errors.filter((F.col("model_run_id") == champion_run) & F.col("y_pred").isNotNull())
    return e.groupBy("horizon").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(dbl("abs_e")).alias("mae"),
        (safe_div(F.sum("abs_e"), F.sum("abs_y")) * 100).alias("wape_pct"),
        F.avg(dbl("y_pred")).alias("mean_pred"), F.avg(dbl("y_true")).alias("mean_true"))


def champion_accuracy(errors: DataFrame, champion_run: str) -> DataFrame:
    """The champion's pooled accuracy, with bias over the signed actual total."""
    e = errors.filter((F.col("model_run_id") == champion_run) & F.col("y_pred").isNotNull())
    s = e.agg(F.count(F.lit(1)).alias("rows"), F.avg(dbl("abs_e")).alias("mae"),
              (safe_div(F.sum("abs_e"), F.sum("abs_y")) * 100).alias("wape_pct"),
              F.sum("y_pred").cast(MONEY).alias("sum_pred"), F.sum("y_true").cast(MONEY).alias("sum_true"))
    return s.withColumn("bias_pct", safe_div(F.col("sum_pred") - F.col("sum_true"), "sum_true") * 100)


def worst_series(errors: DataFrame, model_run_id: str, min_abs: float = 50000, n: int = 20) -> DataFrame:
    """Series with the highest WAPE among those whose summed absolute actuals exceed ``min_abs``."""
    e = errors.filter(F.col("model_run_id") == model_run_id)
    s = e.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("rows"), safe_div(F.sum("abs_e"), F.sum("abs_y")).alias("wape"),
        F.avg(dbl("abs_y")).alias("mean_abs_y"), F.sum("abs_y").alias("_sum_abs_y"))
    return (s.filter(F.col("_sum_abs_y") > min_abs).orderBy(F.col("wape").desc_nulls_last(), *SERIES).limit(n)
            .drop("_sum_abs_y"))


def worst_predictions(errors: DataFrame, model_run_id: str, by: str = "ABS", n: int | None = None) -> DataFrame:
    """Largest single errors of a model run: top 30 by absolute error, or top 15 by percentage error."""
    e = errors.filter(F.col("model_run_id") == model_run_id)
    if by == "ABS":
        key, n = F.col("abs_e"), n or 30
    elif by == "PCT":
        key, n = F.try_divide(dbl("abs_e"), F.when(F.col("y_true") != 0, dbl("abs_y"))), n or 15
    else:
        raise ValueError("by must be ABS or PCT")
    return (e.orderBy(key.desc_nulls_last(), "unit_code", "category", "anchor_seq", "horizon").limit(n)
            .select("unit_code", "category", "anchor_seq", "horizon", "y_true", "y_pred", "abs_e"))


def prediction_profile(errors: DataFrame) -> DataFrame:
    """Per model run: value ranges of actuals and predictions, prediction deviation and WAPE."""
    return errors.groupBy("model_run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(dbl("y_true")).alias("min_true"), F.avg(dbl("y_true")).alias("mean_true"),
        F.max(dbl("y_true")).alias("max_true"),
        F.min(dbl("y_pred")).alias("min_pred"), F.avg(dbl("y_pred")).alias("mean_pred"),
        F.max(dbl("y_pred")).alias("max_pred"), F.stddev_samp(dbl("y_pred")).alias("std_pred"),
        safe_div(F.sum("abs_e"), F.sum("abs_y")).alias("wape"))


def scale_check(errors: DataFrame, eps: float = 100.0) -> DataFrame:
    """MAE and correlation of predictions against actuals and against signed_log(actuals)."""
    e = errors.filter(F.col("y_pred").isNotNull() & F.col("y_true").isNotNull())
    t = signed_log("y_true", eps)
    return e.groupBy("model_run_id").agg(
        F.avg(F.abs(dbl("y_pred") - dbl("y_true"))).alias("mae_raw"),
        F.avg(F.abs(dbl("y_pred") - t)).alias("mae_log"),
        safe_corr("y_pred", "y_true").alias("corr_raw"), safe_corr(dbl("y_pred"), t).alias("corr_log"))


def residual_distribution(errors: DataFrame, champion_run: str) -> DataFrame:
    """Per series: spread of the champion's signed errors (deviation, p10, p90 and their gap)."""
    e = errors.filter((F.col("model_run_id") == champion_run) & F.col("e").isNotNull())
    s = e.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(dbl("abs_e")).alias("mae"), F.stddev_samp(dbl("e")).alias("std_e"),
        F.percentile(dbl("e"), [0.1, 0.9]).alias("_p"))
    return s.select(*SERIES, "rows", "mae", "std_e", F.col("_p")[0].alias("p10"), F.col("_p")[1].alias("p90"),
                    (F.col("_p")[1] - F.col("_p")[0]).alias("spread"))


def series_errors(errors: DataFrame, model_run_id: str, horizon: int = 1) -> DataFrame:
    """Per series at one horizon: accuracy, revenue level and volatility (series grain only)."""
    e = errors.filter((F.col("model_run_id") == model_run_id) & (F.col("horizon") == horizon))
    s = e.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("months"), F.avg(dbl("y_true")).alias("mean_y"),
        F.sum(dbl("abs_e")).alias("sum_abs_e"), F.sum(dbl("abs_y")).alias("sum_abs_y"),
        safe_div(F.sum("abs_e"), F.sum("abs_y")).alias("wape"), F.avg(dbl("abs_e")).alias("mae"),
        safe_div(F.sum("e"), F.sum("abs_y")).alias("bias"), F.stddev_samp(dbl("y_true")).alias("std_y"),
        (F.count_if(F.col("y_true") == 0) / F.count(F.lit(1))).alias("zero_share"))
    return s.withColumn("cv", F.try_divide(F.col("std_y"), F.when(F.col("mean_y") != 0, F.abs("mean_y"))))


def overall_accuracy(errors: DataFrame, model_run_id: str, horizon: int = 1) -> DataFrame:
    """One row at one horizon: WAPE, MAE, bias over the signed actual total, series count, mean actual."""
    e = errors.filter((F.col("model_run_id") == model_run_id) & (F.col("horizon") == horizon))
    return e.agg(safe_div(F.sum("abs_e"), F.sum("abs_y")).alias("wape"), F.avg(dbl("abs_e")).alias("mae"),
                 safe_div(F.sum("e"), F.sum("y_true")).alias("bias"),
                 F.countDistinct("unit_code", "category").alias("series"), F.avg(dbl("y_true")).alias("mean_y"))


def errors_by_group(series: DataFrame, by: str = "category") -> DataFrame:
    """Series errors pooled per group: counts, sums, mean ratios and the pooled WAPE."""
    return series.groupBy(by).agg(
        F.count(F.lit(1)).alias("series"), F.sum(F.col("mean_y") * F.col("months")).alias("sum_y"),
        F.sum("sum_abs_e").alias("sum_abs_e"), F.avg("wape").alias("mean_wape"), F.avg("cv").alias("mean_cv"),
        F.avg("zero_share").alias("mean_zero_share"),
        safe_div(F.sum("sum_abs_e"), F.sum("sum_abs_y")).alias("pooled_wape"))


def top_series(series: DataFrame, by: str = "REVENUE", n: int = 50) -> DataFrame:
    """Top n series by mean revenue or total error, each one's share of the total and the running share.

    The running share is a window over the n chosen rows only.
    """
    col = {"REVENUE": "mean_y", "ERROR": "sum_abs_e"}[by]
    total = series.agg(F.sum(col)).collect()[0][0]
    top = series.orderBy(F.col(col).desc_nulls_last(), *SERIES).limit(n).select(
        *SERIES, F.col(col).alias("value"), safe_div(F.col(col), F.lit(total)).alias("share"),
        F.lit(by).alias("_by"))
    run = Window.partitionBy("_by").orderBy(F.col("value").desc_nulls_last(), *SERIES).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return top.withColumn("cum_share", F.sum("share").over(run)).drop("_by")


def priority_series(series: DataFrame, n: int = 20) -> DataFrame:
    """Series in both the top n by revenue and the top n by error, labelled by their error pattern."""
    by_rev = series.orderBy(F.col("mean_y").desc_nulls_last(), *SERIES).limit(n).select(*SERIES)
    by_err = series.orderBy(F.col("sum_abs_e").desc_nulls_last(), *SERIES).limit(n).select(*SERIES)
    both = by_rev.intersect(by_err).join(series, SERIES)
    label = (F.when(F.col("cv") >= 1, "VOLATILE").when(F.col("zero_share") >= 0.3, "INTERMITTENT")
             .when(F.col("wape") > 0.5, "STRUGGLING").otherwise("STABLE"))
    return both.select(*SERIES, label.alias("label"))


def series_health(series: DataFrame, overall_mean_y: float | None) -> DataFrame:
    """Counts and shares of volatile, stable and material series (a comparison with NULL is false)."""
    def t(c):
        return F.coalesce(c, F.lit(False))

    volatile = t(F.col("cv") >= 1) | t(F.col("zero_share") >= 0.3)
    stable = t(F.col("cv") < 0.5) & t(F.col("zero_share") < 0.05)
    material = t(F.col("mean_y") >= F.lit(0.01) * F.lit(overall_mean_y).cast("double"))
    s = series.agg(F.count(F.lit(1)).alias("n"), F.count_if(volatile).alias("VOLATILE"),
                   F.count_if(stable).alias("STABLE"), F.count_if(material).alias("MATERIAL"),
                   F.count_if(volatile & material).alias("VOLATILE_AND_MATERIAL"))
    classes = ["VOLATILE", "STABLE", "MATERIAL", "VOLATILE_AND_MATERIAL"]
    return s.unpivot(["n"], classes, "class", "series").select(
        "class", "series", (safe_div("series", "n") * 100).alias("pct"))


def segment_split_accuracy(split: DataFrame, cube: DataFrame) -> DataFrame:
    """Per customer segment: split backtest forecasts against the segment's actual revenue.

    ``split`` holds one row per series, target month and segment with the split
    forecast ``forecast_seg``.  Every segment that booked revenue in a forecast
    series-month counts, also when the mix gave it no share (forecast 0), and a
    mixed segment without revenue that month counts with actual 0.
    """
    key = ["unit_code", "category", "target_seq"]
    s = split.select(*key, "segment", F.col("forecast_seg").alias("f"))
    actual = (cube.select(F.col("unit").alias("unit_code"), "category", "segment",
                          F.col("seq").alias("target_seq"), F.col("net").alias("a"))
              .join(s.select(*key).distinct(), key, "left_semi"))
    j = s.join(actual, [*key, "segment"], "full_outer")
    f, a = F.coalesce("f", F.lit(0)), F.coalesce("a", F.lit(0))
    return j.groupBy("segment").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(f).cast(MONEY).alias("forecast"), F.sum(a).cast(MONEY).alias("actual"),
        F.sum(F.abs(f - a)).cast(MONEY).alias("abs_error"),
        safe_div(F.sum(F.abs(f - a)), F.sum(F.abs(a))).alias("wape"),
        safe_div(F.sum(f - a), F.sum(F.abs(a))).alias("bias"))
