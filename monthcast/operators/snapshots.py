"""Snapshot, month-close and retention transforms (pure DataFrame functions).

A snapshot freezes the champion's published forecast of one as-of month under a
text stamp that starts with its date (``YYYYMMDD``); backups of deleted rows are
stamped ``YYYYMMDDHH``.  Storage lives in :mod:`monthcast.plans.lifecycle`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthcast.functions.columns import MONEY

SNAPSHOT_COLUMNS = ["stamp", "unit_code", "category", "horizon", "target_period", "model_run_id", "forecast", "lo",
                    "hi"]

# Retention tiers by age: snapshots are HOT under 90 days, WARM under 2 years,
# COLD under 7 years; backups are HOT under 7 days, WARM under 30, COLD under 90.
SNAPSHOT_TIERS = [("HOT", "days", 90), ("WARM", "years", 2), ("COLD", "years", 7)]
BACKUP_TIERS = [("HOT", "days", 7), ("WARM", "days", 30), ("COLD", "days", 90)]


def cents(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c.cast("decimal(38,10)"), 2).cast(MONEY)


def freeze_rows(forecast: DataFrame, registry: DataFrame, champion_run: str, asof_period: int, horizon: int,
                stamp: str, frozen_at: dt.datetime) -> DataFrame:
    """The champion's rows of one forecast run for ``asof_period`` and horizons 1..``horizon``.

    Candidate and family come from the registry row of the champion; money is
    rounded to cents.  Exact copies of a published row count once.
    """
    model = F.broadcast(registry.filter(F.col("model_run_id") == champion_run)
                        .select("model_run_id", "candidate", F.col("family").alias("model_family")))
    rows = (forecast.filter((F.col("model_run_id") == champion_run) & (F.col("asof_period") == asof_period)
                            & F.col("horizon").between(1, horizon))
            .select("forecast_run_id", "unit_code", "category", "asof_period", "horizon", "target_period",
                    "target_seq", "model_run_id", cents("forecast").alias("forecast"), cents("lo").alias("lo"),
                    cents("hi").alias("hi"))
            .distinct())
    return rows.join(model, "model_run_id", "left").select(
        F.lit(stamp).alias("stamp"), "unit_code", "category", F.col("horizon").cast("int").alias("horizon"),
        F.col("target_period").cast("int").alias("target_period"), "target_seq", "model_run_id", "candidate",
        F.col("model_family").alias("family"), "forecast", "lo", "hi", F.col("asof_period").cast("int"),
        "forecast_run_id", F.lit(frozen_at).cast("timestamp_ntz").alias("frozen_at"))


def verify(snap: DataFrame, horizon: int = 12) -> DataFrame:
    """One row: rows, distinct keys, month span, total and expected rows (series x horizon)."""
    return snap.agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("unit_code", "category", "horizon").alias("keys"),
        F.min("target_period").cast("int").alias("min_period"),
        F.max("target_period").cast("int").alias("max_period"),
        F.sum("forecast").cast(MONEY).alias("total"),
        (F.countDistinct("unit_code", "category") * F.lit(horizon)).cast("bigint").alias("expected"),
    ).withColumn("matches", F.col("rows") == F.col("expected"))


def restore_rows(snap: DataFrame, restore_id: str, restored_at: dt.datetime) -> DataFrame:
    """Snapshot rows as forecast-table rows under ``restore_id``; the snapshot's as-of is kept."""
    return snap.select(
        F.lit(restore_id).alias("forecast_run_id"), "model_run_id", "family", F.lit("GLOBAL").alias("scope"),
        "unit_code", "category", "asof_period", "horizon", "target_period", "target_seq", "forecast", "lo", "hi",
        F.lit(restored_at).cast("timestamp_ntz").alias("published_at"))


def _h1_against_actuals(snap: DataFrame, actuals: DataFrame) -> DataFrame:
    a = actuals.select(F.col("unit").alias("unit_code"), "category", F.col("period").alias("target_period"),
                       F.col("revenue").alias("actual"))
    return snap.filter(F.col("horizon") == 1).join(a, ["unit_code", "category", "target_period"])


def close_reconciliation(snap: DataFrame, actuals: DataFrame, n: int = 50) -> DataFrame:
    """Horizon-one forecasts against actuals: gap, gap as % of the forecast and its band; largest gaps first."""
    j = _h1_against_actuals(snap, actuals)
    gap = (F.col("actual") - F.col("forecast")).cast(MONEY)
    pct = F.when(F.col("forecast") != 0,
                 F.col("gap").cast("double") / F.col("forecast").cast("double") * 100)
    band = (F.when(F.abs("gap_pct") < 5, "UNDER_5").when(F.abs("gap_pct") < 10, "UNDER_10").otherwise("OVER_10"))
    out = (j.withColumn("gap", gap).withColumn("gap_pct", pct).withColumn("band", band)
           .select("unit_code", "category", "forecast", "actual", "gap", "gap_pct", "band"))
    # A top-n report: a global sort-limit keeps only n rows per partition before the final merge.
    return out.orderBy(F.abs("gap").desc(), "unit_code", "category").limit(n)


def close_accuracy(snap: DataFrame, actuals: DataFrame) -> DataFrame:
    """Per target month at horizon one: totals, bias % and WAPE % over the signed actual total."""
    j = _h1_against_actuals(snap, actuals)
    g = j.groupBy("target_period").agg(
        F.sum("forecast").alias("f"), F.sum("actual").alias("a"),
        F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("abs_gap"))
    return g.select(
        F.col("target_period").cast("int"), F.col("f").cast(MONEY).alias("forecast"),
        F.col("a").cast(MONEY).alias("actual"),
        ((F.col("f") - F.col("a")).cast("double") / F.nullif(F.col("a").cast("double"), F.lit(0.0)) * 100)
        .alias("bias_pct"),
        (F.col("abs_gap").cast("double") / F.nullif(F.col("a").cast("double"), F.lit(0.0)) * 100).alias("wape_pct"))


def stamp_date(stamp: Column | str) -> Column:
    s = F.col(stamp) if isinstance(stamp, str) else stamp
    return F.to_date(F.substring(s, 1, 8), "yyyyMMdd")


def _tier(born: Column, today: dt.date, tiers) -> Column:
    t = F.lit(today)
    expr = None
    for name, unit, n in tiers:
        limit = F.date_add(born, n) if unit == "days" else F.add_months(born, 12 * n)
        cond = t < limit
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise("EXPIRED")


def inventory(snapshot_rows: DataFrame | None, backup_rows: DataFrame | None, today: dt.date) -> DataFrame | None:
    """One row per stamp of snapshots and backups: kind, rows, age in days and retention tier."""
    parts = []
    for kind, rows, tiers in (("SNAPSHOT", snapshot_rows, SNAPSHOT_TIERS), ("BACKUP", backup_rows, BACKUP_TIERS)):
        if rows is None:
            continue
        born = stamp_date("stamp")
        parts.append(rows.groupBy("stamp").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(kind).alias("kind"), "stamp", "rows",
            F.datediff(F.lit(today), born).cast("int").alias("age_days"), _tier(born, today, tiers).alias("tier")))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
