"""Monthly actuals and budget per series (unit, category), from the shared monthly cube."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.functions.columns import MONEY, row_hash


def _series_month(cube: DataFrame, months: DataFrame, measure: str, name: str,
                  lo_seq: int, hi_seq: int) -> DataFrame:
    agg = (cube.filter(F.col("seq").between(lo_seq, hi_seq))
           .groupBy("unit", "category", "period")
           .agg(F.sum(measure).cast(MONEY).alias(name)))
    cal = F.broadcast(months.select("period", "seq", "fiscal_year", "fiscal_month", "month_start", "month_end"))
    out = agg.join(cal, "period")
    return out.withColumn("row_hash", row_hash("period", "unit", "category", name))


def monthly_actuals(cube: DataFrame, months: DataFrame, asof_seq: int, history: int = 72) -> DataFrame:
    """Revenue per series and month for seq max(1, A-history+1)..A; all units; no gap filling."""
    lo = max(1, asof_seq - history + 1)
    return _series_month(cube, months, "net", "revenue", lo, asof_seq).select(
        "unit", "category", "period", "seq", "fiscal_year", "fiscal_month", "month_start", "month_end",
        "revenue", "row_hash")


def monthly_budget(cube: DataFrame, months: DataFrame, asof_seq: int, history: int = 72,
                   ahead: int = 0) -> DataFrame:
    """Budget per series and month for seq max(1, A-history+1)..A+ahead."""
    lo = max(1, asof_seq - history + 1)
    return _series_month(cube, months, "budget", "budget", lo, asof_seq + ahead).select(
        "unit", "category", "period", "seq", "fiscal_year", "fiscal_month", "month_start", "month_end",
        "budget", "row_hash")


def series_panel(cube: DataFrame, asof_seq: int, history: int = 72, ahead: int = 12) -> DataFrame:
    """Actual revenue and budget side by side per series and month, from one aggregate.

    ``revenue`` is set on months of the actuals window (up to A) and NULL after it;
    ``budget`` covers the window and ``ahead`` months beyond A.
    """
    lo = max(1, asof_seq - history + 1)
    return (cube.filter(F.col("seq").between(lo, asof_seq + ahead))
            .groupBy("unit", "category", "seq")
            .agg(F.sum(F.when(F.col("seq") <= asof_seq, F.col("net"))).cast(MONEY).alias("revenue"),
                 F.sum("budget").cast(MONEY).alias("budget")))


def panel_from_tables(actuals: DataFrame, budget: DataFrame) -> DataFrame:
    """The same panel from stored actuals and budget tables (full outer join on series and seq)."""
    a = actuals.select("unit", "category", "seq", "revenue")
    b = budget.select("unit", "category", "seq", "budget")
    return a.join(b, ["unit", "category", "seq"], "full_outer")
