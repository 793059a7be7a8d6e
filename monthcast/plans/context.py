"""A job's view of one input folder: tables, calendar, as-of, settings and shared intermediates.

Every query function of the library takes ``(spark, folder)`` and builds a
:class:`Context`.  The context resolves the scalars a run needs once (as-of
month, settings, fold anchors) and memoises the lazy DataFrames that several
stages share, so one job scans the fact table once.  The engine's own tables
(eligibility, actuals, mix, predictions, forecasts...) live in a warehouse
folder under the cluster's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.operators import calendar, eligibility, facts, mix, series, settings
from monthcast.operators.features import training_set
from monthcast.sources.tables import Tables, warehouse_for

# Defaults of a monthly run: the day it runs, its clock, and its ids.
TODAY = dt.date(2026, 2, 10)
NOW = dt.datetime(2026, 2, 10, 6, 0, 0)
HISTORY = 72
HORIZON = 12
RUN_TYPE = "MONTHLY"


# Stored aggregates that depend only on an input folder, reused by later jobs of the same application.
_SHARED: dict[tuple, DataFrame] = {}


def _fingerprint(folder: str, tables: list[str]) -> tuple | None:
    """Sizes and modification times of the tables' files; None if the folder is not on a local file system."""
    parts = []
    for table in tables:
        path = os.path.join(folder, f"{table}.parquet")
        if not os.path.exists(path):
            return None
        files = [path] if os.path.isfile(path) else sorted(
            os.path.join(d, f) for d, _, names in os.walk(path) for f in names)
        for f in files:
            st = os.stat(f)
            parts.append((f, st.st_size, st.st_mtime_ns))
    return tuple(parts)


def default_run_id(asof_period: int, run_type: str = RUN_TYPE) -> str:
    return f"{run_type.lower()}-{asof_period}"


class Context:
    def __init__(self, spark: SparkSession, folder: str, asof_period: int | None = None,
                 today: dt.date = TODAY, now: dt.datetime = NOW, run_id: str | None = None):
        self.spark = spark
        self.folder = folder
        self.tables = Tables(spark, folder)
        self._asof_period = asof_period
        self.today = today
        self.now = now
        self._run_id = run_id

    # -- scalars ---------------------------------------------------------------
    @cached_property
    def months(self) -> DataFrame:
        # One row per fiscal month: small and reused by every stage.
        return calendar.fiscal_months(self.tables.fiscal_days).cache()

    @cached_property
    def asof(self) -> calendar.AsOf:
        return calendar.resolve_asof(self.months, self._asof_period, self.today)

    @property
    def run_id(self) -> str:
        return self._run_id or default_run_id(self.asof.period)

    @cached_property
    def settings(self) -> settings.Settings:
        return settings.resolve_settings(self.tables.forecast_settings)

    @cached_property
    def warehouse(self) -> str:
        return warehouse_for(self.spark, self.folder)

    def path(self, table: str) -> str:
        return f"{self.warehouse}/{table}"

    # -- shared intermediates -------------------------------------------------
    def shared(self, name: str, tables: list[str], build: Callable[[], DataFrame], extra: tuple = ()) -> DataFrame:
        """``build()`` once per application, set of input files and ``extra`` run parameters.

        It is rebuilt whenever an input file changes.
        """
        fingerprint = _fingerprint(self.folder, tables)
        if fingerprint is None:
            return build()
        key = (self.spark.sparkContext.applicationId, os.path.abspath(self.folder), name, fingerprint, extra)
        if key not in _SHARED:
            _SHARED[key] = build()
        return _SHARED[key]

    @cached_property
    def facts(self) -> DataFrame:
        return facts.normalize_facts(self.tables.revenue_facts)

    @cached_property
    def cube(self) -> DataFrame:
        """The one monthly aggregate of the facts that all preparation stages read.

        It is checkpointed into the shared folder: the fact scan runs once per job
        (and once per application while the fact files are unchanged), and later
        stages restart from the stored aggregate if an executor is lost.
        """
        self.warehouse  # registers the shared folder as the checkpoint folder
        return self.shared("cube", ["revenue_facts", "fiscal_days"],
                            lambda: facts.monthly_cube(self.facts, self.months).checkpoint(eager=True))

    @cached_property
    def unit_monthly(self) -> DataFrame:
        return eligibility.unit_monthly(self.cube)

    @cached_property
    def lookback_stats(self) -> DataFrame:
        return eligibility.lookback_stats(self.unit_monthly, self.asof.seq, int(self.settings.lookback))

    @cached_property
    def exclusions(self) -> DataFrame:
        return eligibility.active_exclusions(self.tables.unit_exclusions, self.asof.month_end)

    @cached_property
    def eligibility(self) -> DataFrame:
        self.warehouse  # registers the shared folder as the checkpoint folder
        return self.shared(
            "eligibility", ["revenue_facts", "fiscal_days", "forecast_settings", "unit_exclusions"],
            lambda: eligibility.evaluate_eligibility(self.lookback_stats, self.exclusions, self.settings, self.asof,
                                                     self.run_id, self.now).checkpoint(eager=True),
            (self.asof.period, self.run_id, self.now))

    @cached_property
    def eligible(self) -> DataFrame:
        return eligibility.eligible_units(self.eligibility)

    @cached_property
    def actuals(self) -> DataFrame:
        return series.monthly_actuals(self.cube, self.months, self.asof.seq, HISTORY)

    @cached_property
    def budget(self) -> DataFrame:
        return series.monthly_budget(self.cube, self.months, self.asof.seq, HISTORY, HORIZON)

    def segment_mix(self, segments=None) -> DataFrame:
        return mix.segment_mix(self.cube, self.eligible, self.asof.seq, int(self.settings.mix_lookback),
                               self.settings.mix_min_nonzero, segments)

    @cached_property
    def mix(self) -> DataFrame:
        return self.segment_mix()

    @cached_property
    def training(self) -> DataFrame:
        panel = series.series_panel(self.cube, self.asof.seq, HISTORY, HORIZON)
        return training_set(panel, self.eligible, self.months, self.asof.seq, HORIZON, self.now)

    @cached_property
    def stored_training(self) -> DataFrame:
        """The training set materialised in the shared folder, for jobs that read it several times."""
        self.warehouse  # registers the shared folder as the checkpoint folder
        return self.shared(
            "training", ["revenue_facts", "fiscal_days", "forecast_settings", "unit_exclusions"],
            lambda: self.training.checkpoint(eager=True), (self.asof.period, self.run_id, self.now))

    # -- given model records ----------------------------------------------------
    @cached_property
    def model_runs(self) -> DataFrame:
        return self.tables.model_runs

    @cached_property
    def predictions(self) -> DataFrame:
        return self.tables.backtest_predictions

    @cached_property
    def errors(self) -> DataFrame:
        """Per-row backtest errors of registered runs, materialised once for selection and scoring."""
        from monthcast.operators.metrics import prediction_errors

        self.warehouse  # registers the shared folder as the checkpoint folder
        return self.shared("errors", ["backtest_predictions", "model_runs"],
                            lambda: prediction_errors(self.predictions, self.model_runs).checkpoint(eager=True))

    def model_run_of_asof(self, asof_period: int | None = None) -> str:
        """The monthly run id whose model runs are for the as-of month (latest start wins)."""
        period = asof_period or self.asof.period
        rows = (self.model_runs.filter(F.col("asof_period") == period)
                .groupBy("run_id").agg(F.max("started_at").alias("s"))
                .orderBy(F.col("s").desc(), F.col("run_id").desc()).limit(1).collect())
        if not rows:
            raise ValueError(f"no registered model runs for as-of {period}")
        return rows[0]["run_id"]

    def recent_forecast_runs(self, n: int) -> list[str]:
        """Ids of the ``n`` most recently published forecast runs, newest first."""
        rows = (self.tables.published_forecast.groupBy("forecast_run_id")
                .agg(F.max("published_at").alias("p"))
                .orderBy(F.col("p").desc(), F.col("forecast_run_id").desc()).limit(n).collect())
        return [r["forecast_run_id"] for r in rows]

    def latest_forecast_run(self) -> str:
        rows = (self.tables.published_forecast.groupBy("forecast_run_id")
                .agg(F.max("published_at").alias("p"))
                .orderBy(F.col("p").desc(), F.col("forecast_run_id").desc()).limit(1).collect())
        if not rows:
            raise ValueError("no published forecast run")
        return rows[0]["forecast_run_id"]

    def forecast_rows(self, forecast_run_id: str | None = None) -> DataFrame:
        run = forecast_run_id or self.latest_forecast_run()
        return self.tables.published_forecast.filter(F.col("forecast_run_id") == run)
