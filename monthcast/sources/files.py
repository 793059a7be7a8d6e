"""CSV exchange files: reports out, forecast, backtest and scenario tables in.

Writes keep Spark's one-file-per-partition layout (each part with a header), so
an export is written by all executors rather than funnelled through one task;
a sorted DataFrame is range-partitioned, so the parts are in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write text as it is: blanks at its ends and line breaks stay."""
    (df.write.mode(mode).option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV with a header and an explicit schema (keys such as unit codes stay text)."""
    return spark.read.option("header", True).option("multiLine", True).schema(schema).csv(path)
