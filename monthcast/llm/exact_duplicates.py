"""Exact duplicates across deliveries of documents.

Each delivery becomes an immutable snapshot: a row per distinct text with its
digest and first document, and a static filter per bucket of digests.  A new
delivery is first grouped within itself.  Its digests then pass the older
snapshots' filters; only those that may be there already are joined to the exact
buckets, and the two texts behind each match are compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm import fuse_filter
from monthcast.llm.row_selection import rows_perhaps_in
from monthcast.llm.storage import stored

#: Distinct texts that one filter covers, about; the number of buckets follows from it.
KEYS_PER_FILTER = 100_000


@dataclass
class Snapshot:
    """``docs``: the delivery; ``texts``: digest and first_id per distinct text; ``filters``: bucket and filter."""

    docs: DataFrame
    texts: DataFrame
    filters: DataFrame
    buckets: int


def normalised(text: str = "text") -> F.Column:
    """The text with each run of white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _keys(digests: pa.Array) -> np.ndarray:
    """The first 8 bytes of each 32-byte digest as a number."""
    whole = np.frombuffer(b"".join(digests.to_pylist()), dtype=np.uint8).reshape(-1, 32)
    return np.ascontiguousarray(whole[:, :8]).view("<u8").ravel()


def _bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int")


def snapshot(docs: DataFrame, texts: DataFrame) -> Snapshot:
    """Freeze a delivery's distinct texts (digest, first_id) with a filter per bucket of digests."""
    buckets = max(32, -(-texts.count() // KEYS_PER_FILTER))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            numbers, keys = batch.column(0).to_numpy(), _keys(batch.column(1))
            for b in np.unique(numbers):
                held.setdefault(int(b), []).append(keys[numbers == b])
        for b, keys in held.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([b], pa.int32()), pa.array([fuse_filter.build(np.concatenate(keys))], pa.binary())],
                names=["bucket", "filter"])

    filters = texts.select(_bucket(buckets).alias("bucket"), "digest").repartition("bucket").mapInArrow(
        build, "bucket int, filter binary")
    return Snapshot(docs, texts, stored(filters, "filters"), buckets)


def screened(digests: DataFrame, old: Snapshot) -> DataFrame:
    """The rows of ``digests`` (column digest) that the snapshot's filters let pass."""

    def screen(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return left.iloc[:0][["digest"]]
        return left.loc[fuse_filter.holds(right["filter"].iloc[0], _keys(pa.array(left["digest"]))), ["digest"]]

    numbered = digests.select("digest", _bucket(old.buckets).alias("bucket"))
    return numbered.groupBy("bucket").cogroup(old.filters.groupBy("bucket")).applyInPandas(screen, "digest binary")


def grouped(delivery: DataFrame) -> DataFrame:
    """Distinct texts of one delivery: digest, first_id (smallest doc_id) and copies."""
    return delivery.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))


def confirmed(pairs: DataFrame, new: DataFrame, old: DataFrame) -> DataFrame:
    """The digests of ``pairs`` (digest, new_id, old_id) whose two texts are the same bytes."""

    def texts(docs: DataFrame, name: str) -> DataFrame:
        own = pairs.select("digest", F.col(f"{name}_id").alias("doc_id"))
        return rows_perhaps_in(docs.select("doc_id", "text"), own).join(own, "doc_id").select("digest", normalised().alias(f"{name}_text"))

    return texts(new, "new").join(texts(old, "old"), "digest").where("new_text = old_text").select("digest").distinct()


def exact_duplicates(deliveries: list[DataFrame]) -> DataFrame:
    """Find equal texts within and across deliveries of ``doc_id`` and ``text``.

    Texts are equal when they are identical after each run of white space has
    become one space; null equals empty.  Returns one row per document:
    ``doc_id``, ``keep_id`` (smallest doc_id of its group), ``group_size``,
    ``kept`` and ``text_sha256`` (lower-case hex of the normalised text).
    ``doc_id`` must be unique and not null; other columns are ignored.
    """
    rows, groups, olds = [], [], []
    for docs in deliveries:
        slim = stored(docs.select(F.col("doc_id").cast("long"), F.unhex(F.sha2(normalised(), 256)).alias("digest")), "digests")
        own = stored(grouped(slim), "groups")
        for old in olds:
            pairs = stored(screened(own, old).join(own, "digest").join(
                old.texts.select("digest", F.col("first_id").alias("old_id")), "digest").select(
                "digest", F.col("first_id").alias("new_id"), "old_id"), "matches")
            same = stored(confirmed(pairs, docs, old.docs), "copies")
            groups.append(own.join(same, "digest", "left_semi"))
            own = stored(own.join(same, "digest", "left_anti"), "groups")
        rows.append(slim)
        groups.append(own)
        if len(rows) < len(deliveries):
            olds.append(snapshot(docs, own))
    union = lambda tables: reduce(DataFrame.unionByName, tables)
    total = union(groups).groupBy("digest").agg(F.min("first_id").alias("keep_id"), F.sum("copies").alias("group_size"))
    return union(rows).join(total.where("group_size > 1"), "digest", "left").select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
