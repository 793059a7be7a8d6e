"""Data checks over the engine's tables: each returns the offending or summarising rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthcast.functions.columns import MONEY, SHARE


def share_violations(mix: DataFrame, tol: float = 1e-4, n: int = 25) -> DataFrame:
    """Series with a positive total whose shares miss one by more than ``tol``, worst first."""
    sums = (mix.filter(F.col("denominator") > 0).groupBy("unit", "category")
            .agg(F.first("level").alias("level"), F.sum("share").cast(SHARE).alias("share_sum")))
    gap = (F.col("share_sum") - F.lit(1)).cast(SHARE)
    return (sums.withColumn("gap", gap).filter(F.abs("gap") > F.lit(tol))
            .orderBy(F.abs("gap").desc(), "unit", "category").limit(n)
            .select("unit", "category", "level", "share_sum", "gap"))


def orphan_predictions(preds: DataFrame, model_runs: DataFrame) -> DataFrame:
    """Prediction rows whose model run is missing from the registry (every row, repeats kept)."""
    reg = model_runs.select("model_run_id")
    return preds.join(reg, "model_run_id", "left_anti")


def backtest_coverage(preds: DataFrame) -> DataFrame:
    """Per model run (anchor NULL) and per model run and anchor: rows, missing values, horizon and target spans."""
    return (preds.groupingSets([["model_run_id"], ["model_run_id", "anchor_seq"]], "model_run_id", "anchor_seq")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("y_pred").isNull()).alias("null_pred"),
                 F.count_if(F.col("y_true").isNull()).alias("null_true"),
                 F.countDistinct("horizon").alias("horizons"),
                 F.min("horizon").alias("min_h"), F.max("horizon").alias("max_h"),
                 F.min("target_seq").alias("min_target"), F.max("target_seq").alias("max_target"))
            .select("model_run_id", F.col("anchor_seq").cast("int"), "rows", "null_pred", "null_true", "horizons",
                    "min_h", "max_h", "min_target", "max_target"))


def forecast_eligibility_check(forecast: DataFrame, eligibility: DataFrame) -> DataFrame:
    """Units forecast, and how many of them are eligible or not (no verdict counts as not eligible)."""
    units = forecast.select("unit_code").distinct()
    ev = eligibility.select(F.col("unit").alias("unit_code"), "is_eligible")
    j = units.join(ev, "unit_code", "left")
    return j.agg(F.count(F.lit(1)).alias("units"),
                 F.count_if(F.coalesce("is_eligible", F.lit(False))).alias("eligible"),
                 F.count_if(~F.coalesce("is_eligible", F.lit(False))).alias("not_eligible"))


def negative_bounds(forecast: DataFrame, n: int = 20) -> DataFrame:
    """Series whose lower bound, rebuilt without the zero floor (forecast - half-width), is below zero."""
    lo2 = (F.col("forecast") - (F.col("hi") - F.col("forecast"))).cast(MONEY)
    neg = forecast.withColumn("_lo", lo2).filter(F.col("_lo") < 0)
    s = neg.groupBy("unit_code", "category").agg(
        F.count(F.lit(1)).alias("months"), F.min("_lo").cast(MONEY).alias("min_lo"),
        F.avg(F.col("_lo").cast("double")).alias("mean_lo"),
        F.avg(F.col("forecast").cast("double")).alias("mean_forecast"))
    return s.orderBy("min_lo", "unit_code", "category").limit(n)


def forecast_profile(forecast: DataFrame) -> DataFrame:
    """Per target month and overall (target NULL): rows, units, series, total, min, max and mean horizon."""
    return (forecast.groupingSets([[], ["target_period"]], "target_period")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("unit_code").alias("units"),
                 F.countDistinct("unit_code", "category").alias("series"),
                 F.sum("forecast").cast(MONEY).alias("total"), F.min("forecast").cast(MONEY).alias("min"),
                 F.max("forecast").cast(MONEY).alias("max"), F.avg("horizon").alias("mean_h"))
            .select(F.col("target_period").cast("int"), "rows", "units", "series", "total", "min", "max", "mean_h"))


def latest_run(run_log: DataFrame, status: str | None = None) -> DataFrame:
    """The newest run by trigger time (ties to the larger id); a run's state is its latest event."""
    w = Window.partitionBy("run_id").orderBy(F.col("updated_at").desc(), F.col("status").desc())
    state = run_log.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
    if status is not None:
        state = state.filter(F.col("status") == status)
    return (state.orderBy(F.col("triggered_at").desc(), F.col("run_id").desc()).limit(1)
            .select("run_id", "run_type", "status", "asof_period",
                    F.col("triggered_at").cast("timestamp_ntz").alias("triggered_at"),
                    F.col("updated_at").cast("timestamp_ntz").alias("updated_at")))


def model_run_summary(model_runs: DataFrame) -> DataFrame:
    """Registry runs by scope, family and status with first and last start."""
    return model_runs.groupBy("scope", "family", "status").agg(
        F.count(F.lit(1)).alias("runs"),
        F.min("started_at").cast("timestamp_ntz").alias("first_started"),
        F.max("started_at").cast("timestamp_ntz").alias("last_started"))
