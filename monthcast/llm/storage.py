"""Intermediate tables in the folder that every executor shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from monthcast.sources.tables import shared_folder

#: Rows that Python tasks take at once; texts are long, so fewer than Spark's 10,000.
ROWS_AT_ONCE = 1000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def new_folder(df: DataFrame, name: str) -> str:
    """A path under the shared folder that no other run uses."""
    return f"{shared_folder(df.sparkSession)}/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it from there.

    Later stages restart from these files when an executor is lost, and work
    that several stages share runs once.
    """
    path, settings = new_folder(df, name), df.sparkSession.conf
    before = settings.get(_BATCH_SETTING)
    settings.set(_BATCH_SETTING, str(min(int(before), ROWS_AT_ONCE)) if int(before) > 0 else str(ROWS_AT_ONCE))
    try:
        df.write.parquet(path)
    finally:
        settings.set(_BATCH_SETTING, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
