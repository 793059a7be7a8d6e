"""Model features: the horizon-expanded training set and the model input matrix.

The training set is built in one window pass per series.  Actual revenue and
budget sit side by side in a per-series monthly panel; after one shuffle by
series every feature is a window expression:

* lags and rolling frames count *actual rows* (a month without facts is
  skipped, so after a gap lag 12 is not a year back).  They use a range frame
  over the running count of actual rows, so months that only carry budget do
  not shift them;
* targets count *months*: a range frame of 1..H months ahead on ``seq``
  collects (seq, revenue, budget) for every later month, and each anchor is
  exploded into its horizons from that array.  No self-join is needed.

Only the fixed fiscal calendar is joined, by broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthcast.functions.columns import MONEY, row_hash

LAGS = (1, 2, 3, 6, 12)
ROLL_MEANS = (3, 6, 12)

# Numeric model features of the training set, in model-matrix order.
NUMERIC_FEATURES = [
    "lag_1", "lag_2", "lag_3", "lag_6", "lag_12",
    "roll_mean_3", "roll_mean_6", "roll_mean_12", "roll_std_12",
    "month_sin", "month_cos", "yoy_diff", "yoy_pct",
    "budget_target", "budget_anchor", "budget_lag_12",
    "anchor_year", "anchor_month", "anchor_seq", "target_seq", "horizon",
]
CATEGORICAL_FEATURES = ["unit", "category"]
# Calendar and horizon columns that the raw-target ridge leaves out.
TIME_COLUMNS = ["anchor_year", "anchor_month", "anchor_seq", "target_seq", "horizon"]

TRAINING_COLUMNS = [
    "unit", "category", "anchor_period", "anchor_seq", "anchor_year", "anchor_month",
    "horizon", "target_period", "target_seq", "y",
    "lag_1", "lag_2", "lag_3", "lag_6", "lag_12", "budget_target", "budget_anchor", "budget_lag_12",
    "month_sin", "month_cos", "roll_mean_3", "roll_mean_6", "roll_mean_12", "roll_std_12",
    "yoy_diff", "yoy_pct",
]


def training_set(panel: DataFrame, eligible: DataFrame, months: DataFrame, asof_seq: int,
                 horizon: int = 12, built_at=None) -> DataFrame:
    """Anchors 13 <= seq <= A-1 of eligible series with lag 12 set, times h = 1..H with an actual at seq + h."""
    p = panel.join(eligible.select("unit"), "unit", "left_semi")
    series = ["unit", "category"]
    by_seq = Window.partitionBy(*series).orderBy("seq")
    p = p.withColumn("_arank", F.count("revenue").over(
        by_seq.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    by_rank = Window.partitionBy(*series).orderBy("_arank")
    feats = [F.max("revenue").over(by_rank.rangeBetween(-k, -k)).cast(MONEY).alias(f"lag_{k}") for k in LAGS]
    feats += [F.avg(F.col("revenue").cast("double")).over(by_rank.rangeBetween(1 - k, 0)).alias(f"roll_mean_{k}")
              for k in ROLL_MEANS]
    feats.append(F.stddev_samp(F.col("revenue").cast("double")).over(by_rank.rangeBetween(-11, 0))
                 .alias("roll_std_12"))
    feats.append(F.max("budget").over(by_seq.rangeBetween(-12, -12)).cast(MONEY).alias("budget_lag_12"))
    feats.append(F.collect_list(F.struct("seq", "revenue", "budget"))
                 .over(by_seq.rangeBetween(1, horizon)).alias("_ahead"))
    w = p.select("unit", "category", "seq", "revenue", F.col("budget").alias("budget_anchor"), *feats)
    anchors = w.filter(F.col("revenue").isNotNull()
                       & F.col("seq").between(13, asof_seq - 1)
                       & F.col("lag_12").isNotNull())
    targets = F.filter("_ahead", lambda t: t["revenue"].isNotNull() & (t["seq"] <= asof_seq))
    x = anchors.select("*", F.inline(targets).alias("t_seq", "t_revenue", "t_budget")).drop("_ahead")
    cal = months.select("seq", "period", "fiscal_year", "fiscal_month")
    a_cal = F.broadcast(cal.select(F.col("seq").alias("anchor_seq"), F.col("period").alias("anchor_period"),
                                   F.col("fiscal_year").alias("anchor_year"),
                                   F.col("fiscal_month").alias("anchor_month")))
    t_cal = F.broadcast(cal.select(F.col("seq").alias("target_seq"), F.col("period").alias("target_period")))
    x = (x.withColumnRenamed("seq", "anchor_seq").withColumnRenamed("t_seq", "target_seq")
         .join(a_cal, "anchor_seq").join(t_cal, "target_seq"))
    angle = F.lit(2 * math.pi) * F.col("anchor_month").cast("double") / F.lit(12.0)
    yoy = (F.col("revenue") - F.col("lag_12")).cast(MONEY)
    out = x.select(
        "unit", "category", "anchor_period", F.col("anchor_seq").cast("int"), "anchor_year", "anchor_month",
        (F.col("target_seq") - F.col("anchor_seq")).cast("int").alias("horizon"),
        "target_period", F.col("target_seq").cast("int"),
        F.col("t_revenue").cast(MONEY).alias("y"),
        *[f"lag_{k}" for k in LAGS],
        F.col("t_budget").cast(MONEY).alias("budget_target"),
        F.col("budget_anchor").cast(MONEY).alias("budget_anchor"),
        "budget_lag_12",
        F.sin(angle).alias("month_sin"), F.cos(angle).alias("month_cos"),
        *[f"roll_mean_{k}" for k in ROLL_MEANS], "roll_std_12",
        yoy.alias("yoy_diff"),
        F.try_divide(yoy.cast("double"), F.col("lag_12").cast("double")).alias("yoy_pct"),
    )
    return out.withColumn("built_at", F.lit(built_at).cast("timestamp_ntz")).withColumn(
        "row_hash", row_hash(*TRAINING_COLUMNS))


def model_inputs(dataset: DataFrame, use_budget_target: bool = True) -> DataFrame:
    """Keys, label and model features; numeric NULL as 0, categorical NULL as ``UNKNOWN``.

    ``anchor_seq``, ``target_seq`` and ``horizon`` are both keys and (integer) features.
    """
    keys = {"anchor_seq", "target_seq", "horizon"}
    numeric = [c for c in NUMERIC_FEATURES if (use_budget_target or c != "budget_target") and c not in keys]
    return dataset.select(
        F.coalesce(F.col("unit"), F.lit("UNKNOWN")).alias("unit"),
        F.coalesce(F.col("category"), F.lit("UNKNOWN")).alias("category"),
        "anchor_seq", "horizon", "target_seq", "anchor_period", "target_period",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in numeric],
        "y",
    )


def feature_columns(use_budget_target: bool = True, with_time: bool = True) -> list[str]:
    return [c for c in NUMERIC_FEATURES
            if (use_budget_target or c != "budget_target") and (with_time or c not in TIME_COLUMNS)]


def recent_trend(preds: DataFrame, n: int = 6) -> DataFrame:
    """Least-squares slope of the current and n-1 preceding ``y_true`` by anchor; 0 if short or any NULL.

    A diagnostic only: it includes the current target, so it must never be a model input.
    """
    series = ["unit_code", "category"]
    w = Window.partitionBy(*series).orderBy("anchor_seq").rowsBetween(-(n - 1), 0)
    idx = F.row_number().over(Window.partitionBy(*series).orderBy("anchor_seq")).cast("double")
    x = preds.withColumn("_i", idx)
    slope = F.regr_slope(F.col("y_true").cast("double"), F.col("_i")).over(w)
    full = (F.count(F.lit(1)).over(w) == n) & (F.count("y_true").over(w) == n)
    return x.select(*series, "anchor_seq", F.when(full, F.coalesce(slope, F.lit(0.0))).otherwise(F.lit(0.0))
                    .alias("trend"))
