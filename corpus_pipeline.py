"""Prepare a training corpus from a table of documents, stage by stage.

Each stage takes ``(spark, docs, folder)``; its result is written to the shared
folder and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.llm.exact_duplicates import exact_duplicates
from monthcast.llm.length_buckets import packed
from monthcast.llm.near_duplicates import near_duplicates
from monthcast.llm.queries import source_mix
from monthcast.llm.row_selection import rows_not_in
from monthcast.llm.storage import stored
from monthcast.llm.toxicity import fit, toxicity


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a detector, trained on the labelled ones, finds toxic for their language."""
    detector = fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity(docs, detector).where("not toxic").select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the smallest doc_id, of each group of equal texts.

    The documents are taken in as two deliveries, so that the second is checked
    against the first one's snapshot; together they hold every row.
    """
    later = F.xxhash64("doc_id") % 2 == 0
    copies = exact_duplicates([docs.where(~later), docs.where(later)]).where("not kept").select("doc_id")
    return rows_not_in(docs, stored(copies, "copies"))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    copies = near_duplicates(docs).where("not kept").select("doc_id")
    return rows_not_in(docs, stored(copies, "copies"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring domains, languages and sources closer to their target weights by leaving out a tenth of the tokens."""
    return source_mix(docs, share=0.9).select(*docs.columns)


def in_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Assign all texts to batches of like length."""
    return packed(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("source mix", mixed),
    ("packing", in_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
