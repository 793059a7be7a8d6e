"""Fiscal calendar: months from days, and the as-of month of a run.

Fiscal months need not be Gregorian (a 4-4-5 calendar has 28, 35 and 42 day
months), so every month offset in the engine is an integer sum on ``seq``, the
dense month index, and never ``add_months``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fiscal_months(days: DataFrame) -> DataFrame:
    """One row per fiscal (year, month): period, bounds, length and dense index ``seq``.

    The calendar is small and fixed (one row per month), so the global window
    that numbers the months runs on a few hundred rows only.
    """
    months = (days.groupBy("fiscal_year", "fiscal_month")
              .agg(F.min("calendar_date").alias("month_start"),
                   F.max("calendar_date").alias("month_end"),
                   F.max("days_in_month").alias("days_in_month")))
    return months.select(
        (F.col("fiscal_year") * 100 + F.col("fiscal_month")).cast("int").alias("period"),
        F.col("fiscal_year").cast("int").alias("fiscal_year"),
        F.col("fiscal_month").cast("int").alias("fiscal_month"),
        F.dense_rank().over(Window.orderBy("month_start")).cast("int").alias("seq"),
        F.col("days_in_month").cast("int").alias("days_in_month"),
        "month_start", "month_end",
    )


@dataclass(frozen=True)
class AsOf:
    """The last closed month of a run."""

    period: int
    seq: int
    month_start: dt.date
    month_end: dt.date


def resolve_asof(months: DataFrame, period: int | None = None,
                 today: dt.date | None = None) -> AsOf:
    """The named month, else the latest month whose end is strictly before ``today``.

    A month ending on ``today`` is still open.  No matching month is an error.
    """
    if period is not None:
        rows = months.filter(F.col("period") == int(period)).limit(1).collect()
        what = f"period {period}"
    else:
        today = today or dt.date.today()
        rows = (months.filter(F.col("month_end") < F.lit(today))
                .orderBy(F.col("seq").desc()).limit(1).collect())
        what = f"a month ending before {today}"
    if not rows:
        raise ValueError(f"the fiscal calendar has no {what}")
    r = rows[0]
    return AsOf(int(r["period"]), int(r["seq"]), r["month_start"], r["month_end"])


def asof_frame(months: DataFrame, asof: AsOf) -> DataFrame:
    """The as-of month as a one-row DataFrame."""
    return months.filter(F.col("seq") == asof.seq).select("period", "seq", "month_start", "month_end")
