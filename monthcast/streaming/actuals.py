"""Monthly actuals kept current from a stream of fact lines.

Fact files land in a folder as they are loaded; a Structured Streaming query
reads them (oldest file first) and, per micro-batch:

1. folds the batch into one revenue delta per (unit, category, period) and
   stores it in a delta log partitioned by period and batch id (a rerun of the
   same batch id overwrites exactly its own partitions, so a replay after a
   failure adds nothing twice);
2. recomputes the totals of the months the batch touched from those months'
   partitions of the log (partition pruning keeps the read to the touched
   months) and merges them into the actuals table, rewriting only those months'
   partitions and restamping only rows whose hash changed.

A late line therefore updates its month whenever it arrives, and a restart
from the query's checkpoint resumes with the next unprocessed file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from monthcast.functions.columns import MONEY, row_hash
from monthcast.operators.facts import monthly_cube, normalize_facts
from monthcast.sources import sinks

ACTUAL_COLUMNS = ["unit", "category", "period", "seq", "fiscal_year", "fiscal_month", "month_start", "month_end",
                  "revenue", "row_hash", "loaded_at"]


def batch_delta(lines: DataFrame, months: DataFrame) -> DataFrame:
    """Revenue sum and line count per (unit, category, period) of one batch of raw fact lines."""
    cube = monthly_cube(normalize_facts(lines), months)
    return (cube.groupBy("unit", "category", "period")
            .agg(F.sum("net").cast(MONEY).alias("revenue"), F.sum("lines").alias("lines")))


def _totals(deltas: DataFrame, months: DataFrame, periods: list[int]) -> DataFrame:
    cal = F.broadcast(months.select("period", "seq", "fiscal_year", "fiscal_month", "month_start", "month_end"))
    tot = (deltas.filter(F.col("period").isin(periods))
           .groupBy("unit", "category", "period").agg(F.sum("revenue").cast(MONEY).alias("revenue")))
    return tot.join(cal, "period").withColumn("row_hash", row_hash("period", "unit", "category", "revenue"))


def apply_batch(lines: DataFrame, batch_id: int, months: DataFrame, store: str,
                now: dt.datetime | None = None) -> None:
    """Fold one micro-batch into the delta log and upsert the months it touched (idempotent per batch id)."""
    spark = lines.sparkSession
    delta_path, actuals_path = f"{store}/deltas", f"{store}/actuals"
    delta = batch_delta(lines, months).withColumn("batch_id", F.lit(str(batch_id))).checkpoint(eager=True)
    # The months a batch touches: at most the calendar's length.
    periods = sorted(r[0] for r in delta.select("period").distinct().collect())
    if not periods:
        return
    (delta.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("period", "batch_id").parquet(delta_path))
    deltas = spark.read.parquet(delta_path).filter(F.col("period").isin(periods))
    source = _totals(deltas, months, periods)
    current = sinks.read_table(spark, actuals_path)
    target = current.filter(F.col("period").isin(periods)) if current is not None else None
    merged = sinks.merge_changed(target, source, ["unit", "category", "period"], "row_hash", "loaded_at",
                                 now or dt.datetime.now())
    frozen = merged.select(*ACTUAL_COLUMNS).checkpoint(eager=True)
    (frozen.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("period").parquet(actuals_path))


def start(spark: SparkSession, landing: str, months: DataFrame, store: str, checkpoint: str,
          schema=None, files_per_batch: int = 1000, available_now: bool = True) -> StreamingQuery:
    """Start the stream from ``landing`` into the actuals table under ``store``.

    ``available_now`` processes every file present and stops (a scheduled
    catch-up); otherwise the query keeps running and picks up new files.
    Files are taken oldest first, at most ``files_per_batch`` at a time: enough that
    a catch-up adds few small files to the delta log, and few enough to finish soon.
    """
    schema = schema or spark.read.parquet(landing).schema
    cal = months.select("period", "seq", "fiscal_year", "fiscal_month", "month_start", "month_end").cache()
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .option("latestFirst", "false").parquet(landing))
    writer = (stream.writeStream
              .foreachBatch(lambda df, batch_id: apply_batch(df, batch_id, cal, store))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_actuals(spark: SparkSession, store: str, asof_seq: int, history: int = 72) -> DataFrame | None:
    """The stream's actuals for seq max(1, A-history+1)..A."""
    actuals = sinks.read_table(spark, f"{store}/actuals")
    if actuals is None:
        return None
    lo = max(1, asof_seq - history + 1)
    return actuals.filter(F.col("seq").between(lo, asof_seq)).select(
        "unit", "category", F.col("period").cast("int"), "revenue")
