"""Forecast settings: seeding defaults and resolving keys into one record."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The five eligibility defaults written by seeding, as (key, value).
SEED_DEFAULTS = [
    ("LOOKBACK_MONTHS", 12.0),
    ("MIN_MONTHS_PRESENT", 12.0),
    ("MIN_NONZERO_MONTHS", 3.0),
    ("MIN_AVG_ABS_REV_PER_MONTH", 5000.0),
    ("MIN_HISTORY_MONTHS_SINCE_FIRST_NONZERO", 12.0),
]

# Each resolved setting: its keys in order of precedence, then its default.
SETTING_KEYS = {
    "lookback": (["LOOKBACK_MONTHS"], 12.0),
    "min_months_present": (["MIN_MONTHS_PRESENT", "MIN_MONTHS_PRESENT_LAST12"], 12.0),
    "min_nonzero": (["MIN_NONZERO_MONTHS"], 3.0),
    "min_avg_abs": (["MIN_AVG_ABS_REV_PER_MONTH", "MIN_AVG_ABS_REVENUE_LAST12", "MIN_AVG_REV_PER_MONTH"], 5000.0),
    "min_history": (["MIN_HISTORY_MONTHS_SINCE_FIRST_NONZERO"], 12.0),
    "mix_lookback": (["MIX_LOOKBACK_MONTHS", "LOOKBACK_MONTHS"], 12.0),
    "mix_min_nonzero": (["MIX_MIN_NONZERO_MONTHS", "MIN_NONZERO_MONTHS"], 3.0),
}


@dataclass(frozen=True)
class Settings:
    lookback: float = 12.0
    min_months_present: float = 12.0
    min_nonzero: float = 3.0
    min_avg_abs: float = 5000.0
    min_history: float = 12.0
    mix_lookback: float = 12.0
    mix_min_nonzero: float = 3.0

    def as_dict(self) -> dict:
        return asdict(self)


def resolved_settings(settings: DataFrame) -> DataFrame:
    """One row: each setting is the first non-NULL ``value_number`` of its keys, else its default.

    A value given only as text counts as missing.  This is one aggregate over the
    (small) settings table, so it never leaves the cluster until collected.
    """
    exprs = []
    for name, (keys, default) in SETTING_KEYS.items():
        parts = [F.max(F.when(F.col("setting_key") == k, F.col("value_number"))) for k in keys]
        exprs.append(F.coalesce(*parts, F.lit(default)).cast("double").alias(name))
    return settings.agg(*exprs)


def resolve_settings(settings: DataFrame) -> Settings:
    row = resolved_settings(settings).collect()[0]
    return Settings(**{k: float(row[k]) for k in SETTING_KEYS})


def seeded_settings(settings: DataFrame, now) -> DataFrame:
    """The settings table after upserting the five defaults (other keys unchanged)."""
    spark: SparkSession = settings.sparkSession
    seeds = spark.createDataFrame(
        [(k, v) for k, v in SEED_DEFAULTS], "setting_key string, value_number double"
    ).select(
        "setting_key", "value_number",
        F.lit(None).cast("string").alias("value_string"),
        F.lit(now).cast("timestamp_ntz").alias("updated_at"),
    )
    kept = settings.join(F.broadcast(seeds.select("setting_key")), "setting_key", "left_anti")
    return kept.select("setting_key", "value_number", "value_string",
                       F.col("updated_at").cast("timestamp_ntz").alias("updated_at")).unionByName(seeds)
