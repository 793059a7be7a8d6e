"""Customer-segment mix per series with a hierarchical fallback, at one or many as-of months.

A series with too little recent revenue borrows the segment mix of its unit,
then of its category, then of the whole book.  All four levels, for all as-of
months, come from one ``groupingSets`` pass over the (small) lookback base.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.functions.columns import MONEY, SHARE

# Levels in order of preference, with their bits of grouping_id over (unit, category): a set bit marks a rolled-up key.
LEVELS = {"SERIES": 0, "UNIT": 1, "CATEGORY": 2, "GLOBAL": 3}
# Rows up to which the category and book-wide levels are sent to every task; beyond that they are joined by shuffle.
BROADCAST_ROWS = 100_000


def mix_base(cube: DataFrame, eligible: DataFrame, first_seq: int, last_seq: int, lookback: int = 12) -> DataFrame:
    """Sum of abs(each line) per as-of month, series, segment and month of its lookback.

    ``eligible`` has the units (``asof_seq``, ``unit``) that count at each as-of
    month.  A month lies in the lookback of as many as-of months as it is long.
    """
    asofs = F.sequence(F.greatest("seq", F.lit(first_seq)), F.least(F.col("seq") + lookback - 1, F.lit(last_seq)))
    return (cube.filter(F.col("seq").between(first_seq - lookback + 1, last_seq))
            .select("unit", "category", "segment", "seq", F.col("gross").alias("amount"), F.explode(asofs).alias("asof_seq"))
            .join(eligible.select("asof_seq", "unit"), ["asof_seq", "unit"], "left_semi"))


def mix_levels(base: DataFrame) -> DataFrame:
    """At each of the four levels: months present, months with a positive total, total, and totals by segment."""
    keys = [["unit", "category"], ["unit"], ["category"], []]
    sums = (base.groupingSets([["asof_seq", *k, part] for k in keys for part in ("seq", "segment")],
                              "asof_seq", "unit", "category", "segment", "seq")
            .agg(F.sum("amount").cast(MONEY).alias("total"), F.grouping_id().alias("bits")))
    monthly = F.col("seq").isNotNull()
    return sums.groupBy("asof_seq", F.shiftright("bits", 2).cast("int").alias("level"), "unit", "category").agg(
        F.count_if(monthly).alias("months_present"), F.count_if(monthly & (F.col("total") > 0)).alias("nonzero_months"),
        F.sum(F.when(monthly, F.col("total"))).cast(MONEY).alias("total"),
        F.map_from_entries(F.collect_list(F.when(~monthly, F.struct("segment", "total")))).alias("by_segment"))


def mix_level_choice(levels: DataFrame, min_nonzero: float = 3) -> DataFrame:
    """Per series, the first of SERIES, UNIT, CATEGORY with enough positive months and total > 0, else GLOBAL.

    ``chosen`` holds that level's figures and ``segments`` those seen at the as-of
    month.  Many series share a category, so that side is broadcast once its rows
    are counted, and no task gets all series of one.
    """
    def level(name: str, *keys: str) -> DataFrame:
        return levels.filter(F.col("level") == LEVELS[name]).select(
            "asof_seq", *keys, F.struct("months_present", "nonzero_months", "total", "by_segment").alias(f"at_{name}"))

    few = levels.filter(F.col("level") >= LEVELS["CATEGORY"]).count() <= BROADCAST_ROWS
    shared = F.broadcast if few else (lambda side: side)
    joined = (level("SERIES", "unit", "category").join(level("UNIT", "unit"), ["asof_seq", "unit"])
              .join(shared(level("CATEGORY", "category")), ["asof_seq", "category"])
              .join(shared(level("GLOBAL")), "asof_seq"))
    name, chosen = F.lit("GLOBAL"), F.col("at_GLOBAL")
    for tried in ("CATEGORY", "UNIT", "SERIES"):
        enough = (F.col(f"at_{tried}.nonzero_months") >= F.lit(float(min_nonzero))) & (F.col(f"at_{tried}.total") > 0)
        name, chosen = F.when(enough, F.lit(tried)).otherwise(name), F.when(enough, F.col(f"at_{tried}")).otherwise(chosen)
    return joined.select("asof_seq", "unit", "category", name.alias("level"), chosen.alias("chosen"),
                         F.map_keys("at_GLOBAL.by_segment").alias("segments"))


def segment_shares(choice: DataFrame, segments: Sequence[str] | None = None) -> DataFrame:
    """One row per as-of month, series and segment: the chosen level's segment total over its total, 8 places.

    Segments default to those seen at the as-of month (``UNKNOWN`` included), so the
    shares of a series sum to one; an explicit list keeps only its segments.
    """
    wanted = F.col("segments") if segments is None else F.array(*[F.lit(s) for s in segments])
    rows = choice.select("asof_seq", "unit", "category", "level", "chosen", F.explode(wanted).alias("segment"))
    numerator = F.coalesce(F.try_element_at("chosen.by_segment", F.col("segment")), F.lit(0)).cast(MONEY)
    total = F.col("chosen.total")
    share = F.when(total == 0, F.lit(0.0)).otherwise(F.round(numerator.cast("double") / total.cast("double"), 8))
    return rows.select("asof_seq", "unit", "category", "segment", "level", share.cast(SHARE).alias("share"),
                       numerator.alias("numerator"), total.alias("denominator"),
                       F.col("chosen.months_present").alias("months_present"), F.col("chosen.nonzero_months").alias("nonzero_months"))


def segment_mix_history(cube: DataFrame, eligible: DataFrame, first_seq: int, last_seq: int, lookback: int = 12,
                        min_nonzero: float = 3, segments: Sequence[str] | None = None) -> DataFrame:
    """The mix at every as-of month from ``first_seq`` to ``last_seq``; ``eligible`` has ``asof_seq`` and ``unit``."""
    # Every level reads the sums; materialise them once.
    levels = mix_levels(mix_base(cube, eligible, first_seq, last_seq, lookback)).checkpoint(eager=True)
    return segment_shares(mix_level_choice(levels, min_nonzero), segments)


def segment_mix(cube: DataFrame, eligible: DataFrame, asof_seq: int, lookback: int = 12,
                min_nonzero: float = 3, segments: Sequence[str] | None = None) -> DataFrame:
    """The mix at one as-of month, for the units in ``eligible``."""
    now = eligible.select(F.lit(asof_seq).alias("asof_seq"), "unit")
    return segment_mix_history(cube, now, asof_seq, asof_seq, lookback, min_nonzero, segments).drop("asof_seq")
