"""Table changes on plain Parquet folders: slice replacement, keyed upserts and appends.

Parquet has no MERGE or DELETE, so each change computes the new contents as a
DataFrame and writes it with Spark's own write modes:

* a *sliced* table is partitioned by its slice columns (run id, model run id...)
  and replaced one slice at a time with dynamic partition overwrite.  Every slice
  carries one marker row, so replacing a slice with no rows still clears it;
  :func:`read_table` hides the markers.
* a *current* table is merged by key.  If it is partitioned (by month, by model run),
  only partitions with changed rows are written again; otherwise it is one partition.

Spark writes the new files of a partition in full before it removes the old ones, so
a failed write leaves the table as it was.  New contents are checkpointed into the
shared folder first, which cuts their lineage to the files that they replace.

These assume one writer per table, as a scheduled monthly job has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

LIVE = "_live"
# The one partition of tables that are always replaced as a whole.
WHOLE = "_whole"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """Rows of an engine table, or None when it has never been written."""
    if not _exists(spark, path):
        return None
    try:
        df = spark.read.parquet(path)
    except AnalysisException:
        return None
    if LIVE in df.columns:
        df = df.filter(F.col(LIVE)).drop(LIVE, WHOLE)
    return df


def replace_slice(df: DataFrame, path: str, slice_values: dict[str, object]) -> None:
    """Rerunnable write: the slice's old rows go, ``df``'s rows come in; other slices stay.

    ``df`` is stamped with the slice values, so its rows always land in that slice.
    An empty ``df`` leaves the slice empty rather than untouched.
    """
    spark = df.sparkSession
    keys = list(slice_values)
    stamped = df
    for k, v in slice_values.items():
        stamped = stamped.withColumn(k, F.lit(v).cast("string"))
    body = stamped.select(*[c for c in stamped.columns if c not in keys], *keys)
    marker = spark.range(1).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in body.schema.fields if f.name not in keys],
        *[F.lit(slice_values[k]).cast("string").alias(k) for k in keys],
    )
    out = body.withColumn(LIVE, F.lit(True)).unionByName(marker.withColumn(LIVE, F.lit(False)))
    (out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .parquet(path))


def replace_slices(df: DataFrame, path: str, key: str, touched: DataFrame | None = None) -> None:
    """Replace, in one write, the slices of every ``key`` value in ``df``; slices without rows in it stay.

    ``touched`` may list further values (column ``key``); their slices are emptied if ``df`` has no rows for them.
    """
    others = [c for c in df.columns if c != key]
    body = df.select(*others, F.lit(True).alias(LIVE), key)
    if touched is not None:
        types = {f.name: f.dataType for f in df.schema.fields}
        emptied = touched.select(key).distinct().checkpoint(eager=True)
        body = body.unionByName(emptied.select(
            *[F.lit(None).cast(types[c]).alias(c) for c in others], F.lit(False).alias(LIVE), key))
    # Gather each slice's rows in few files; Spark splits a slice that is larger than a partition should be.
    (body.hint("rebalance", key).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(key).parquet(path))


def read_slice(spark: SparkSession, path: str, slice_values: dict[str, object]) -> DataFrame:
    df = read_table(spark, path)
    if df is None:
        raise ValueError(f"table {path} has not been written")
    for k, v in slice_values.items():
        df = df.filter(F.col(k) == F.lit(v))
    return df


def _null_safe_join(keys: Sequence[str], left: str = "t", right: str = "s") -> Column:
    cond = None
    for k in keys:
        c = F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
        cond = c if cond is None else cond & c
    return cond


def reject_duplicate_keys(df: DataFrame, keys: Sequence[str], what: str) -> None:
    dup = df.groupBy(*keys).count().filter("count > 1").limit(1).collect()
    if dup:
        raise ValueError(f"{what} repeats the key {dict(dup[0].asDict())}")


def merge_changed(target: DataFrame | None, source: DataFrame, keys: Sequence[str],
                  hash_col: str, stamp_col: str, now) -> DataFrame:
    """Keyed merge that skips unchanged rows.

    New keys are inserted stamped ``now``; a match is replaced, and restamped, only
    when its hash differs; target rows absent from the source stay as they are.
    Keys compare null-safely, so a NULL key matches itself on the next run.
    """
    src = source.withColumn(stamp_col, F.lit(now).cast("timestamp_ntz"))
    if target is None:
        return src
    cols = src.columns
    t = target.select(*cols).withColumn("_in_t", F.lit(True)).alias("t")
    s = src.withColumn("_in_s", F.lit(True)).alias("s")
    joined = t.join(s, _null_safe_join(keys), "full_outer")
    in_s = F.col("s._in_s").isNotNull()
    in_t = F.col("t._in_t").isNotNull()
    changed = in_s & (~in_t | ~F.col(f"t.{hash_col}").eqNullSafe(F.col(f"s.{hash_col}")))
    return joined.select(*[F.when(changed, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in cols])


def overwrite_current(df: DataFrame, path: str) -> DataFrame:
    """Replace a whole current table with ``df`` (which may read the old files); returns the written table."""
    replace_slice(df.checkpoint(eager=True), path, {WHOLE: "0"})
    return read_table(df.sparkSession, path)


def upsert_changed(path: str, source: DataFrame, keys: Sequence[str], hash_col: str, stamp_col: str, now,
                   partition: str) -> DataFrame:
    """Upsert ``source`` into the current table at ``path`` by ``keys`` (see :func:`merge_changed`).

    ``partition`` is the key column by which the table is stored.  Only partitions
    with new or changed rows are merged and written.
    """
    spark = source.sparkSession
    reject_duplicate_keys(source, keys, "upsert source")
    target = read_table(spark, path)
    if target is None:
        replace_slices(merge_changed(None, source, keys, hash_col, stamp_col, now), path, partition)
        return read_table(spark, path)
    # Hashes cover the keys, so a row is new or changed if the table does not have its key with this hash.
    same = _null_safe_join([*keys, hash_col], "s", "t")
    touched = source.alias("s").join(target.select(*keys, hash_col).alias("t"), same, "left_anti").select(partition).distinct()
    touched = touched.checkpoint(eager=True)
    part = lambda df: df.join(touched, partition, "left_semi")
    merged = merge_changed(part(target), part(source), keys, hash_col, stamp_col, now)
    replace_slices(merged.checkpoint(eager=True), path, partition)
    return read_table(spark, path)


def upsert(path: str, source: DataFrame, keys: Sequence[str], update_matches: bool = True) -> DataFrame:
    """Insert new keys and either replace matching rows (settings, champions) or keep them (registries)."""
    spark = source.sparkSession
    target = read_table(spark, path)
    if target is None:
        return overwrite_current(source, path)
    aligned = align_to(source, target.columns, {f.name: f.dataType for f in target.schema.fields})
    if update_matches:
        keep = target.alias("t").join(aligned.select(*keys).alias("s"), _null_safe_join(keys), "left_anti")
        merged = keep.unionByName(aligned)
    else:
        new = aligned.alias("s").join(target.select(*keys).alias("t"), _null_safe_join(keys), "left_anti")
        merged = target.unionByName(new)
    return overwrite_current(merged, path)


def align_to(df: DataFrame, columns: Sequence[str], types: dict | None = None) -> DataFrame:
    """Select ``columns`` from ``df`` matching names without regard to case; absent ones are NULL."""
    by_lower = {c.lower(): c for c in df.columns}
    out = []
    for c in columns:
        src = by_lower.get(c.lower())
        expr = F.col(src) if src is not None else F.lit(None)
        if types and c in types:
            expr = expr.cast(types[c])
        out.append(expr.alias(c))
    return df.select(*out)


def append_aligned(df: DataFrame, path: str) -> None:
    """Append by column name, ignoring case: extra columns drop, missing ones are NULL."""
    spark = df.sparkSession
    target = read_table(spark, path)
    if target is None:
        df.write.mode("append").parquet(path)
        return
    rows = align_to(df, target.columns, {f.name: f.dataType for f in target.schema.fields})
    stored = spark.read.parquet(path).columns
    if LIVE in stored:
        rows = rows.withColumn(LIVE, F.lit(True))
    # Partition columns come last when a partitioned table is read.
    partition = [WHOLE] if WHOLE in stored else stored[stored.index(LIVE) + 1:] if LIVE in stored else []
    rows = rows.withColumn(WHOLE, F.lit("0")) if WHOLE in stored else rows
    rows.write.mode("append").partitionBy(*partition).parquet(path)


def write_once(df: DataFrame, path: str) -> None:
    """Create a table that must not exist yet (immutable snapshots and backups)."""
    df.write.mode("errorifexists").parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a table or slice folder has been written."""
    return _exists(spark, path)


def read_stamped(spark: SparkSession, path: str, ddl: str, stamp: str | None = None) -> DataFrame | None:
    """Live rows of a table partitioned by a text ``stamp``, read with its declared schema.

    The schema keeps stamps as text (partition discovery would read ``20260210``
    as a number); ``stamp`` selects one partition, pruned at the scan.
    """
    if not _exists(spark, path):
        return None
    df = spark.read.schema(f"{ddl}, {LIVE} boolean, stamp string").parquet(path)
    if stamp is not None:
        df = df.filter(F.col("stamp") == F.lit(stamp))
    return df.filter(F.col(LIVE)).drop(LIVE)


def write_stamp_once(df: DataFrame, path: str, stamp: str) -> None:
    """Write one stamp of a stamped table; an existing stamp is an error, never overwritten."""
    body = df.drop("stamp") if "stamp" in df.columns else df
    write_once(body.withColumn(LIVE, F.lit(True)), f"{path}/stamp={stamp}")


def clear_stamp(df_like: DataFrame, path: str, stamp: str) -> None:
    """Empty one stamp of a stamped table in place (its marker remains, so the stamp stays used)."""
    body = df_like.drop("stamp") if "stamp" in df_like.columns else df_like
    replace_slice(body.limit(0), path, {"stamp": stamp})
