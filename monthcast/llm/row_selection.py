"""Pick documents by a list of ids without moving the texts of all others.

The ids are condensed into a static filter of bounded size that every task
applies while it reads.  Only rows that pass meet the exact list in a join, so
the result is exact for any number of ids; with very many, more rows pass.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthcast.llm import fuse_filter

#: Ids fall into so many slots; the filter holds the used ones, about a byte each.
SLOTS = 1 << 22


def _slot(column: str) -> Column:
    return F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(SLOTS))


def _screen(ids: DataFrame) -> Callable[[Column], Column]:
    """A test of slots that is true for every id in ``ids`` and for few others."""
    slots = ids.select(_slot("doc_id").alias("slot")).distinct().toArrow()["slot"].to_numpy().astype(np.uint64)
    known = ids.sparkSession.sparkContext.broadcast(fuse_filter.build(slots))

    @F.pandas_udf("boolean")
    def perhaps(slot: pd.Series) -> pd.Series:
        return pd.Series(fuse_filter.holds(known.value, slot.to_numpy().astype(np.uint64)))

    return perhaps


def rows_perhaps_in(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """All rows whose doc_id is in ``ids``, and a few others."""
    return docs.where(_screen(ids)(_slot("doc_id")))


def rows_not_in(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose doc_id is not in ``ids``; rows without a doc_id stay."""
    perhaps = _screen(ids)(_slot("doc_id"))
    return docs.where(~perhaps).unionByName(docs.where(perhaps).join(ids, "doc_id", "left_anti").select(*docs.columns))
