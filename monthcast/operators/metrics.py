"""Backtest accuracy: per-row errors, pooled and series-averaged metrics, and model selection.

Predictions are de-duplicated on every column first (a load appended twice is
one prediction).  All sums of money stay decimal and are cast to double only
before a division, so pooled ratios do not lose cents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthcast.functions.columns import MONEY, dbl, safe_div

METRICS = ["MAE", "RMSE", "WAPE", "MAPE_EPS", "MASE", "BIAS"]
PRED_KEY = ["unit_code", "category", "anchor_seq", "horizon"]


def distinct_predictions(preds: DataFrame) -> DataFrame:
    return preds.distinct()


def latest_predictions(preds: DataFrame) -> DataFrame:
    """The champion's last prediction of each series, anchor and horizon; later ones have a higher ``prediction_id``."""
    return preds.groupBy(*PRED_KEY, "target_seq").agg(F.max_by("y_pred", "prediction_id").alias("y_pred"))


def registered(preds: DataFrame, model_runs: DataFrame) -> DataFrame:
    """Predictions of registered model runs, each row once, with run id and family.

    The registry grows by a few rows per run; the join leaves the choice of a
    broadcast to Spark's size estimate, so a large registry falls back to a
    shuffle join.
    """
    reg = model_runs.select("model_run_id", "run_id", "family", "candidate", "status")
    return distinct_predictions(preds).join(reg, "model_run_id")


def prediction_errors(preds: DataFrame, model_runs: DataFrame) -> DataFrame:
    """Per row: resid = y - y_hat, e = y_hat - y, abs(e), abs(y), and the baseline run's abs(e).

    A model run's baseline is the ``baseline``-family run of the same ``run_id``.
    """
    p = registered(preds, model_runs)
    e = (F.col("y_pred") - F.col("y_true")).cast(MONEY)
    rows = p.select(
        "model_run_id", "run_id", "family", *PRED_KEY, "anchor_period", "target_period", "target_seq",
        "y_true", "y_pred",
        (F.col("y_true") - F.col("y_pred")).cast(MONEY).alias("resid"),
        e.alias("e"), F.abs(e).cast(MONEY).alias("abs_e"), F.abs("y_true").cast(MONEY).alias("abs_y"))
    base = (rows.filter(F.col("family") == "baseline")
            .select("run_id", *PRED_KEY, F.col("abs_e").alias("base_abs_e")))
    # One baseline row per key and run: duplicates with differing values would be a registry fault.
    base = base.groupBy("run_id", *PRED_KEY).agg(F.max("base_abs_e").alias("base_abs_e"))
    return rows.join(base, ["run_id", *PRED_KEY], "left")


def _metric_aggs(eps: float) -> list:
    return [
        F.avg(dbl("abs_e")).alias("mae"),
        F.sqrt(F.avg(dbl("e") * dbl("e"))).alias("rmse"),
        safe_div(F.sum("abs_e"), F.sum("abs_y")).alias("wape"),
        F.avg(F.when(F.col("abs_y") >= eps, safe_div("abs_e", "abs_y"))).alias("mape_eps"),
        safe_div(F.avg(dbl("abs_e")), F.avg(dbl("base_abs_e"))).alias("mase"),
        safe_div(F.sum("e"), F.sum("abs_y")).alias("bias"),
    ]


def metrics_micro(errors: DataFrame, eps: float = 100.0) -> DataFrame:
    """Pooled metrics per model run: overall (horizon NULL) and per horizon, in one grouping-sets pass."""
    return (errors.groupingSets([["model_run_id"], ["model_run_id", "horizon"]], "model_run_id", "horizon")
            .agg(*_metric_aggs(eps))
            .select("model_run_id", F.col("horizon").cast("int"), "mae", "rmse", "wape", "mape_eps", "mase",
                    "bias"))


def metrics_macro(errors: DataFrame, eps: float = 100.0) -> DataFrame:
    """The six metrics per series, then their plain mean across series (NULLs skipped)."""
    per_series = (errors.groupingSets([["model_run_id", "unit_code", "category"],
                                       ["model_run_id", "horizon", "unit_code", "category"]],
                                      "model_run_id", "horizon", "unit_code", "category")
                  .agg(*_metric_aggs(eps)))
    names = ["mae", "rmse", "wape", "mape_eps", "mase", "bias"]
    return (per_series.groupBy("model_run_id", "horizon").agg(*[F.avg(n).alias(n) for n in names])
            .select("model_run_id", F.col("horizon").cast("int"), *names))


def metrics_long(micro: DataFrame, macro: DataFrame, computed_at=None) -> DataFrame:
    """Long rows (model run, scope, metric, horizon, aggregation, value); NULL values keep their row."""
    def longify(df: DataFrame, agg: str) -> DataFrame:
        return (df.unpivot(["model_run_id", "horizon"], ["mae", "rmse", "wape", "mape_eps", "mase", "bias"],
                           "metric", "value")
                .select("model_run_id",
                        F.when(F.col("horizon").isNull(), F.lit("OVERALL")).otherwise(F.lit("BY_HORIZON"))
                        .alias("scope"),
                        F.upper("metric").alias("metric"), "horizon", F.lit(agg).alias("series_agg"),
                        F.col("value").cast("double").alias("value")))
    return (longify(micro, "MICRO").unionByName(longify(macro, "MACRO"))
            .withColumn("computed_at", F.lit(computed_at).cast("timestamp_ntz")))


def overall_wape(metrics: DataFrame, series_agg: str = "MICRO") -> DataFrame:
    return (metrics.filter((F.col("scope") == "OVERALL") & (F.col("metric") == "WAPE")
                           & (F.col("series_agg") == series_agg))
            .select("model_run_id", F.col("value").alias("wape")))


def leaderboard(metrics: DataFrame, model_runs: DataFrame) -> DataFrame:
    """Best run of each candidate by overall pooled WAPE (newest on a tie), best first."""
    w = overall_wape(metrics).filter(F.col("wape").isNotNull())
    j = w.join(model_runs.select("model_run_id", "candidate", "family", "started_at"), "model_run_id")
    rank = Window.partitionBy("candidate").orderBy(F.col("wape").asc(), F.col("started_at").desc(),
                                                   F.col("model_run_id").asc())
    return (j.withColumn("_rn", F.row_number().over(rank)).filter("_rn = 1")
            .select("candidate", "model_run_id", "family", "wape",
                    F.col("started_at").cast("timestamp_ntz").alias("started_at"))
            .orderBy("wape", "candidate"))


def champion_choice(metrics: DataFrame, model_runs: DataFrame, run_id: str) -> DataFrame:
    """The run's successful model runs ranked by overall pooled WAPE (NULL last, then model_run_id)."""
    runs = model_runs.filter((F.col("run_id") == run_id) & (F.col("status") == "SUCCEEDED")) \
        .select("run_id", "model_run_id", "asof_period")
    j = runs.join(overall_wape(metrics), "model_run_id", "left")
    return j.withColumn("_rank", F.row_number().over(
        Window.partitionBy("run_id").orderBy(F.col("wape").asc_nulls_last(), F.col("model_run_id").asc())))


def global_champion(metrics: DataFrame, model_runs: DataFrame, run_id: str, selected_at=None) -> DataFrame:
    """One GLOBAL champion row (series keys ``__ALL__``) with the compared WAPEs as evidence."""
    ranked = champion_choice(metrics, model_runs, run_id)
    evidence = ranked.groupBy("run_id").agg(F.to_json(F.array_sort(F.collect_list(
        F.struct(F.col("_rank").alias("rank"), "model_run_id", "wape")))).alias("evidence"))
    best = ranked.filter("_rank = 1")
    return best.join(evidence, "run_id").select(
        F.lit("__ALL__").alias("unit"), F.lit("__ALL__").alias("category"),
        F.col("asof_period").cast("int"), F.lit("GLOBAL").alias("scope"), "model_run_id",
        F.lit("WAPE").alias("metric"), "evidence", F.lit("lowest_overall_micro_wape").alias("selected_by"),
        F.lit(selected_at).cast("timestamp_ntz").alias("selected_at"))


def series_wape_bias(errors: DataFrame) -> DataFrame:
    return errors.groupBy("model_run_id", "unit_code", "category").agg(
        safe_div(F.sum("abs_e"), F.sum("abs_y")).alias("wape"),
        safe_div(F.sum("e"), F.sum("abs_y")).alias("bias"))


def series_overrides(errors: DataFrame, champion_run: str, challengers: list[str], min_gain: float = 0.05,
                     max_bias: float | None = 0.02) -> DataFrame:
    """Per series, the lowest-WAPE challenger beating the champion by ``min_gain`` with small bias."""
    per = series_wape_bias(errors.filter(F.col("model_run_id").isin([champion_run, *challengers])))
    champ = per.filter(F.col("model_run_id") == champion_run).select(
        "unit_code", "category", F.col("wape").alias("champion_wape"))
    ch = per.filter(F.col("model_run_id").isin(challengers)).join(champ, ["unit_code", "category"])
    gain = F.try_divide(F.col("champion_wape") - F.col("wape"), F.col("champion_wape"))
    ok = (F.col("champion_wape") > 0) & (gain >= F.lit(min_gain))
    if max_bias is not None:
        ok = ok & (F.abs("bias") <= F.lit(max_bias))
    q = ch.withColumn("gain", gain).filter(ok)
    w = Window.partitionBy("unit_code", "category").orderBy(F.col("wape").asc(), F.col("model_run_id").asc())
    return (q.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
            .select("unit_code", "category", "model_run_id", "wape", "champion_wape", "gain"))


def model_scorecard(metrics: DataFrame, model_runs: DataFrame, n: int = 20, series_agg: str = "MICRO") -> DataFrame:
    """Latest n model runs with six overall metrics as columns, percentages for WAPE, BIAS and MAPE."""
    latest = model_runs.orderBy(F.col("started_at").desc(), F.col("model_run_id").asc()).limit(n)
    m = (metrics.filter((F.col("scope") == "OVERALL") & (F.col("series_agg") == series_agg))
         .groupBy("model_run_id").pivot("metric", METRICS).agg(F.first("value")))
    j = latest.select("model_run_id", "candidate", "status", "started_at").join(m, "model_run_id", "left")
    out = j.select(
        "model_run_id", "candidate", "status",
        F.round("MAE", 2).alias("mae"), F.round("RMSE", 2).alias("rmse"),
        F.round(F.col("WAPE") * 100, 2).alias("wape_pct"), F.round(F.col("MAPE_EPS") * 100, 2).alias("mape_pct"),
        F.round("MASE", 2).alias("mase"), F.round(F.col("BIAS") * 100, 2).alias("bias_pct"), "started_at")
    best = out.agg(F.min("wape_pct")).collect()[0][0]
    flag = F.coalesce(F.col("wape_pct") == F.lit(best), F.lit(False)) if best is not None else F.lit(False)
    return out.withColumn("is_best", flag).orderBy(F.col("started_at").desc(), "model_run_id").drop("started_at")


def compare_runs(errors: DataFrame, champion: str, challenger: str, threshold: float = 0.10) -> DataFrame:
    """Paired rows of two model runs (both predicted): WAPE, MAE and bias of each, gains, success."""
    def side(run: str, tag: str) -> DataFrame:
        return errors.filter((F.col("model_run_id") == run) & F.col("y_pred").isNotNull()).select(
            *PRED_KEY, F.col("abs_e").alias(f"{tag}_abs_e"), F.col("e").alias(f"{tag}_e"), "abs_y")
    a = side(champion, "c")
    b = side(challenger, "x").drop("abs_y")
    j = a.join(b, PRED_KEY)
    r = j.agg(
        F.count(F.lit(1)).alias("pairs"),
        safe_div(F.sum("c_abs_e"), F.sum("abs_y")).alias("champion_wape"),
        safe_div(F.sum("x_abs_e"), F.sum("abs_y")).alias("challenger_wape"),
        F.avg(dbl("c_abs_e")).alias("champion_mae"), F.avg(dbl("x_abs_e")).alias("challenger_mae"),
        safe_div(F.sum("c_e"), F.sum("abs_y")).alias("champion_bias"),
        safe_div(F.sum("x_e"), F.sum("abs_y")).alias("challenger_bias"))
    r = r.withColumn("wape_gain", F.try_divide(F.col("champion_wape") - F.col("challenger_wape"),
                                               F.col("champion_wape")))
    r = r.withColumn("mae_gain", F.try_divide(F.col("champion_mae") - F.col("challenger_mae"),
                                              F.col("champion_mae")))
    return r.withColumn("success", F.coalesce(F.col("wape_gain") > F.lit(threshold), F.lit(False)))
