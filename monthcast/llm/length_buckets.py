"""Batches of texts of like length, with as little padding as a number of buckets allows.

Texts longer than the context are cut into windows.  From the histogram of all
window lengths, dynamic programming finds the bucket lengths with the least
padding; each bucket then fills batches up to a budget of padded tokens.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthcast.llm.storage import stored

#: Windows that are numbered together, about.
ROWS_PER_SLICE = 100_000


def word_count(text: str = "text") -> Column:
    """Words of a text (runs without white space) and one end token; null and empty texts have that alone."""
    return (F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)) + 1).cast("long")


def best_lengths(histogram: dict[int, int], buckets: int) -> list[int]:
    """At most ``buckets`` bucket lengths that pad all sequences with the fewest tokens.

    ``histogram`` has the number of sequences of each length.  Every sequence
    goes to the shortest bucket that holds it.
    """
    if not histogram:
        return []
    lengths = np.array(sorted(histogram))
    rows = np.concatenate([[0], np.cumsum([histogram[n] for n in lengths.tolist()], dtype=np.float64)])
    # padded[i, j]: tokens of the lengths i..j-1 in a bucket of length j-1's.
    padded = np.where(np.tri(len(rows), dtype=bool).T, (rows[None] - rows[:, None]) * np.append(0, lengths)[None], np.inf)
    cost, steps = padded[0], []
    for _ in range(min(buckets, len(lengths)) - 1):
        total = cost[:, None] + padded
        steps.append(total.argmin(axis=0))
        cost = total.min(axis=0)
    ends, at = [], len(lengths)
    for step in reversed(steps):
        if at:
            ends.append(at)
            at = int(step[at])
    if at:
        ends.append(at)
    return sorted({int(lengths[end - 1]) for end in ends})


def packed(docs: DataFrame, context: int = 2048, buckets: int = 16, batch_tokens: int = 65_536) -> DataFrame:
    """Assign every text of ``doc_id`` and ``text`` to batches.

    Returns a row per window of at most ``context`` tokens: ``doc_id``,
    ``window`` (from 0), ``start`` (its first token), ``n_tokens``,
    ``padded_length``, ``batch`` (numbered within a padded length) and ``slot``.
    A batch has at most ``batch_tokens`` padded tokens, or one window.  Tokens
    are words and one end token per text, so a null or empty text has a window
    of one token.  Repeated rows are packed each; other columns are ignored.
    """
    lengths = docs.select(F.col("doc_id").cast("long"), word_count().alias("total"))
    windows = lengths.withColumn("window", F.explode(F.sequence(F.lit(0), ((F.col("total") - 1) / context).cast("int"))))
    start = F.col("window").cast("long") * context
    windows = stored(windows.select("doc_id", "window", start.alias("start"),
                                    F.least(F.lit(context).cast("long"), F.col("total") - start).alias("n_tokens")), "windows")
    histogram = {r["n_tokens"]: r["count"] for r in windows.groupBy("n_tokens").count().collect()}
    padded = F.lit(context).cast("long")
    for length in reversed(best_lengths(histogram, buckets)):
        padded = F.when(F.col("n_tokens") <= length, F.lit(length).cast("long")).otherwise(padded)

    # Windows are numbered within slices of a bucket, and slices are put behind each other.
    slices = max(1, sum(histogram.values()) // ROWS_PER_SLICE)
    windows = windows.withColumn("padded_length", padded).withColumn(
        "slice", F.pmod(F.xxhash64("doc_id", "window"), F.lit(slices)))
    before = Window.partitionBy("padded_length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = windows.groupBy("padded_length", "slice").count().select(
        "padded_length", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("padded_length", "slice").orderBy("doc_id", "window")
    place = F.col("offset") + F.row_number().over(inside) - 1
    rows = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("padded_length")))
    return (windows.join(offsets, ["padded_length", "slice"]).withColumn("place", place)
            .select("doc_id", "window", "start", "n_tokens", "padded_length", F.floor(F.col("place") / rows).alias("batch"),
                    (F.col("place") % rows).cast("int").alias("slot")))
