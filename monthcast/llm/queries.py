"""Training-data jobs over a folder of Parquet tables: each takes ``(spark, folder)`` and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.llm.exact_duplicates import exact_duplicates
from monthcast.llm.fill_in_middle import fill_in_middle, restored
from monthcast.llm.length_buckets import packed
from monthcast.llm.mixing import mixed_sources
from monthcast.llm.near_duplicates import near_duplicates
from monthcast.llm.recurrent_model import document_scores
from monthcast.llm.repeated_passages import without_repeated_passages
from monthcast.llm.token_counts import token_counts
from monthcast.llm.toxicity import fit, toxicity
from monthcast.llm.vector_tree import nearest_neighbours
from monthcast.llm.web_archives import archived

#: Sources that hold edited texts; all others are crawled.
EDITED = [f"src{i}" for i in range(10, 20)]
#: Weights among siblings of the tree domain, language, source; sources weigh alike.
MIX = {("crawled",): 0.6, ("edited",): 0.4} | {
    (domain, lang): weight for domain in ("crawled", "edited")
    for lang, weight in (("en", 0.5), ("de", 0.2), ("fr", 0.2), ("es", 0.1))}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _share(modulus: int) -> F.Column:
    """The remainder by which rows are held out from training: CRC-32 of the doc_id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from two thirds of the labelled ones.

    ``held_out`` marks the third that no label was learned from; ``predicted``
    is 1 from a score of 0.7, ``rejected`` follows the language's own threshold.
    """
    docs = _table(spark, folder, "documents").withColumn("held_out", _share(3) == 1)
    detector = fit(docs, _table(spark, folder, "labels").where(_share(3) != 1))
    return toxicity(docs, detector).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), F.col("toxic").alias("rejected"))


def document_token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document under a BPE vocabulary file, and whether they exceed a window of 512.

    ``vocabulary`` defaults to ``byte_bpe_50k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(_table(spark, folder, "documents"), vocabulary)


def document_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays.

    The table is taken in as two deliveries, so that the second is checked
    against the first one's snapshot; together they hold every row.
    """
    docs = _table(spark, folder, "documents")
    later = F.xxhash64("doc_id") % 2 == 0
    return exact_duplicates([docs.where(~later), docs.where(later)])


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"), k=3, percent=85)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a recurrent model, learned from six sevenths of them.

    ``held_out`` marks the documents that it has not learned from.
    """
    docs = _table(spark, folder, "documents").withColumn("held_out", _share(7) == 2)
    scores = document_scores(docs.withColumn("learn", ~F.col("held_out")), "learn")
    return scores.withColumn("held_out", _share(7) == 2).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding among all others."""
    vectors = _table(spark, folder, "embeddings").withColumn("is_query", F.col("vec_id") % 100 == 0)
    return nearest_neighbours(vectors, "is_query")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What web archives written from all pages hold: length, digest and kind of each page's record."""
    return archived(_table(spark, folder, "pages"))


def source_mix(docs: DataFrame, share: float, epochs: int = 1) -> DataFrame:
    """Mix documents over domain, language and source to the weights of MIX; adds ``domain`` and ``epoch``."""
    domain = F.when(F.col("source").isin(EDITED), "edited").otherwise("crawled")
    return mixed_sources(docs.withColumn("domain", domain), ["domain", "lang", "source"], MIX, share, epochs)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a training mix as large as the corpus, in which scarce sources are read twice."""
    docs = _table(spark, folder, "documents")
    return source_mix(docs, share=1.0, epochs=2).select("doc_id", "domain", "lang", "source", "epoch")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Batches of all documents in buckets of like length."""
    return packed(_table(spark, folder, "documents"))


def gap_filling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rewritten to teach filling in the middle, as digests of the result and of the text read back from it."""
    examples = fill_in_middle(_table(spark, folder, "documents"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
                           digest(restored(F.col("output"), F.col("form"))).alias("restored_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when strings of 50 bytes that an earlier one has are removed, with a digest of the rest."""
    return without_repeated_passages(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
