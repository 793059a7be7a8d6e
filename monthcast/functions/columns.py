"""Column expressions shared by every stage.

All helpers return ``Column`` objects built from ``pyspark.sql.functions`` so
they stay inside whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
SHARE = DecimalType(18, 8)
WHOLE = DecimalType(18, 0)


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int_label(label: str | Column) -> Column:
    """A text label read as an integer after trimming blanks; NULL if it does not parse."""
    return F.trim(col_(label)).try_cast("int")


def period_from_labels(year: str | Column, month: str | Column) -> Column:
    """yyyymm from year and month labels; NULL when either label is NULL, not a number or too large."""
    return F.try_add(F.try_multiply(parse_int_label(year), F.lit(100)), parse_int_label(month))


def money(c: str | Column) -> Column:
    """Round half-up to cents and type as decimal(18,2)."""
    return F.round(col_(c).cast("decimal(38,6)"), 2).cast(MONEY)


def whole(c: str | Column) -> Column:
    """Round half-up to whole currency units as decimal(18,0)."""
    return F.round(col_(c).cast("decimal(38,6)"), 0).cast(WHOLE)


def dbl(c: str | Column) -> Column:
    return col_(c).cast("double")


def safe_div(num: str | Column, den: str | Column) -> Column:
    """num / den as a double; NULL when den is 0 or NULL."""
    return F.try_divide(dbl(num), dbl(den))


def pct(num: str | Column, den: str | Column, places: int = 2) -> Column:
    """100 x num / den rounded to ``places``; NULL when den is 0."""
    return F.round(safe_div(num, den) * F.lit(100.0), places)


def safe_corr(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation that is NULL (not an error) when either side is constant."""
    x, y = dbl(x), dbl(y)
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def row_hash(*cols: str | Column) -> Column:
    """MD5 hex of the values as text joined by '|', NULL as empty text."""
    parts = [F.coalesce(col_(c).cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat_ws("|", *parts))


def unknown_if_null(c: str | Column) -> Column:
    return F.coalesce(col_(c), F.lit("UNKNOWN"))


def _check_eps(eps: float) -> float:
    if eps is None or not (eps > 0) or math.isnan(eps):
        raise ValueError(f"eps must be a positive number, got {eps!r}")
    return float(eps)


def signed_log(x: str | Column, eps: float = 100.0) -> Column:
    """sign(x) * ln(1 + |x| / eps): the model target transform."""
    eps = _check_eps(eps)
    v = dbl(x)
    return F.signum(v) * F.log1p(F.abs(v) / F.lit(eps))


def signed_exp(t: str | Column, eps: float = 100.0) -> Column:
    """Inverse of :func:`signed_log`: sign(t) * eps * (exp(|t|) - 1)."""
    eps = _check_eps(eps)
    v = dbl(t)
    return F.signum(v) * F.lit(eps) * F.expm1(F.abs(v))


def signed_log10(x: str | Column, eps: float = 100.0) -> Column:
    """sign(x) * log10(1 + |x| / eps)."""
    eps = _check_eps(eps)
    v = dbl(x)
    return F.signum(v) * F.log10(F.lit(1.0) + F.abs(v) / F.lit(eps))


def signed_exp10(t: str | Column, eps: float = 100.0) -> Column:
    """Inverse of :func:`signed_log10`: sign(t) * eps * (10^|t| - 1)."""
    eps = _check_eps(eps)
    v = dbl(t)
    return F.signum(v) * F.lit(eps) * (F.pow(F.lit(10.0), F.abs(v)) - F.lit(1.0))
