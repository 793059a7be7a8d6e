"""Input tables and the working folder where the engine keeps its own tables."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Project tables with the columns each stage relies on.
REQUIRED_COLUMNS = {
    "revenue_facts": [
        "fact_id", "fiscal_year_label", "fiscal_month_label", "unit_code", "category",
        "segment", "revenue", "budget", "is_current_month", "loaded_at",
    ],
    "fiscal_days": ["calendar_date", "fiscal_year", "fiscal_month", "days_in_month"],
    "forecast_settings": ["setting_key", "value_number", "value_string", "updated_at"],
    "unit_exclusions": ["unit_code", "effective_start", "effective_end", "updated_at", "reason"],
    "unit_names": ["unit_code", "unit_name"],
    "scenario_forecasts": ["unit_code", "category", "target_period", "forecast"],
    "model_runs": [
        "model_run_id", "run_id", "asof_period", "candidate", "scope", "family",
        "feature_set", "params", "status", "max_horizon", "started_at", "ended_at",
    ],
    "backtest_predictions": [
        "model_run_id", "unit_code", "category", "anchor_period", "anchor_seq", "horizon",
        "target_period", "target_seq", "y_true", "y_pred", "lo", "hi", "created_at",
    ],
    "champion_backtests": [
        "prediction_id", "unit_code", "category", "anchor_seq", "horizon", "target_seq", "y_pred",
    ],
    "published_forecast": [
        "forecast_run_id", "model_run_id", "family", "scope", "unit_code", "category",
        "asof_period", "horizon", "target_period", "target_seq", "forecast", "lo", "hi",
        "published_at",
    ],
    "run_log": [
        "run_id", "run_type", "status", "message", "asof_period", "triggered_by",
        "triggered_at", "updated_at",
    ],
}


def require_columns(df: DataFrame, columns: list[str], what: str = "input") -> DataFrame:
    """Fail early, naming the missing columns, instead of deep inside a plan."""
    have = {c.lower() for c in df.columns}
    missing = [c for c in columns if c.lower() not in have]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")
    return df


class Tables:
    """Lazy access to the Parquet tables of one folder (``<folder>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            df = self.spark.read.parquet(f"{self.folder}/{name}.parquet")
            if name in REQUIRED_COLUMNS:
                require_columns(df, REQUIRED_COLUMNS[name], name)
            self._cache[name] = df
        return self._cache[name]


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When a local session (as in tests) names none, a fresh folder is made and
    registered, so that ``checkpoint()`` and the engine's own tables work; a
    cluster session without one is an error, since a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if not folder and current:
        # setCheckpointDir(base) registers "<base>/<uuid>"; the tables go beside it.
        folder = current.rstrip("/").rsplit("/", 1)[0]
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that every executor shares")
        folder = tempfile.mkdtemp(prefix="monthcast-")
    if current is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def warehouse_for(spark: SparkSession, source_folder: str) -> str:
    """Folder for the engine's tables built from one input folder, under the shared folder."""
    source = source_folder.rstrip("/") if "://" in source_folder else os.path.abspath(source_folder)
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{shared_folder(spark)}/monthcast_warehouse/{tag}"
