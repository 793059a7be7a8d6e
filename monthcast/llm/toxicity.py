"""Toxicity of texts by a small convolutional network.

Words are embedded by hashing: one part for the whole word, one for its first
four bytes and one for its first six, so that an inflected form shares what its
stem has learned and a collision in one part gives no more than a third of the
evidence.  Filters one, two and three words wide run over the text, each keeps
its strongest response, and a logistic layer turns these into a score.

Every labelled text counts.  The texts are spread over tasks, each trains a copy of
the same first network on its share, and the copies are averaged.  Part of the texts
is kept back to scale the scores and to set a threshold for each language.
"""

from __future__ import annotations

import copy
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from monthcast.llm.words import NOT_ALPHANUMERIC, blocks, split_words, text_bytes

#: Texts that a task holds at a time while it learns, and tasks that learn side by side, at most.
CHUNK, LEARNERS = 8000, 32
#: Labels that are sent to every task; with more of them, texts and labels are brought together by doc_id.
SENT_LABELS = 1_000_000
#: Bytes of a word that each embedding part sees; None: all.
PARTS = (None, 4, 6)
BUCKETS = 1 << 18
DIMENSIONS = 4
WIDTHS = (1, 2, 3)
FILTERS = 4
#: Batches that a network learns from in each chunk, and texts in each; small chunks are gone through more often.
STEPS, BATCH = 600, 64
RATE = 0.05
#: Share of the labelled texts that scales scores and sets thresholds.
KEPT_BACK = 0.2
#: Clean texts that a language's threshold may reject.
FALSE_ALARMS = 0.002

_END = max(WIDTHS)


def word_ids(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per block of texts: index of the first, bucket of each word in each part, and the texts' bounds in them."""
    data, bounds = text_bytes(column)
    for i, j in blocks(bounds):
        words = split_words(data, bounds[i:j + 1], NOT_ALPHANUMERIC)
        ids = np.stack([(words.hashes(part) >> np.uint64(46)).astype(np.int32) for part in PARTS])
        yield i, ids, words.first


@dataclass
class Network:
    """``table``: embedding parts (part, bucket, dimension), an all-zero last bucket for what follows a text's end."""

    table: np.ndarray
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: float
    scale: float = 1.0
    shift: float = 0.0

    def embedded(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows of word embeddings with empty rows after each text, their ids, and where each text starts."""
        n = np.diff(bounds)
        starts = np.concatenate([[0], np.cumsum(n + _END)])
        padded = np.full((len(PARTS), starts[-1]), BUCKETS, dtype=np.int32)
        padded[:, np.arange(bounds[-1] - bounds[0]) + np.repeat(starts[:-1] - (bounds[:-1] - bounds[0]), n)] = (
            ids[:, bounds[0]:bounds[-1]])
        rows = np.concatenate([part[own] for part, own in zip(self.table, padded, strict=True)], axis=1)
        return rows, padded, starts

    def responses(self, rows: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
        """For each width, responses (filter, position); a text's last rows but one count for no text."""
        past = (starts[1:, None] - np.arange(1, _END)).ravel()
        for width, filters in zip(WIDTHS, self.filters, strict=True):
            taps = [filters[i] @ rows.T for i in range(width)]
            out = taps[0]
            for i in range(1, width):
                out[:, :-i] += taps[i][:, i:]
            out[:, past] = -np.inf
            yield out

    def logits(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        rows, _, starts = self.embedded(ids, bounds)
        strongest = np.concatenate([np.maximum.reduceat(out, starts[:-1], axis=1) for out in self.responses(rows, starts)])
        return np.maximum(strongest, 0).T @ self.weights + self.bias

    def scores(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return sigmoid(self.scale * self.logits(ids, bounds).astype(np.float64) + self.shift)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _first_guess(found: np.ndarray, texts: tuple[int, int], rng: np.random.Generator) -> Network:
    """A network whose first dimension holds how much more often a bucket occurs in toxic texts.

    ``found``: clean and toxic texts with each bucket (class, part, bucket), of ``texts`` in all.
    """
    table = np.zeros((len(PARTS), BUCKETS + 1, DIMENSIONS), dtype=np.float32)
    for part in range(len(PARTS)):
        clean, toxic = found[:, part]
        odds = np.log((toxic + 0.5) / (texts[1] + 1)) - np.log((clean + 0.5) / (texts[0] + 1))
        met = clean + toxic
        table[part, :, 0] = odds * (met / (met + 5))
        table[part, met > 0, 1:] = rng.normal(0, 0.05, (int((met > 0).sum()), DIMENSIONS - 1))
    filters = [rng.normal(0, 0.05, (width, FILTERS, len(PARTS) * DIMENSIONS)).astype(np.float32) for width in WIDTHS]
    for group in filters:
        group[:, :, ::DIMENSIONS] += 1 / (len(PARTS) * len(group))
        for part in range(min(len(PARTS), FILTERS - 1)):
            group[:, part, part * DIMENSIONS] += 0.5 / len(group)
    return Network(table, filters, np.full(len(WIDTHS) * FILTERS, 0.2, dtype=np.float32), -4.0)


def train(net: Network, chunks: Iterator[tuple[list[np.ndarray], np.ndarray]], passes: int, seed: int = 7) -> Network:
    """Fit ``net`` to chunks of texts (buckets by part and word) and labels with Adagrad on the logistic loss."""
    rng = np.random.default_rng(seed)
    seen = [np.full(x.shape, 1e-2, dtype=np.float32) for x in (net.table, *net.filters, net.weights)]
    seen_bias = 1e-2

    def step(values: np.ndarray, sums: np.ndarray, gradient: np.ndarray, at: object = ...) -> None:
        sums[at] += gradient ** 2
        values[at] -= RATE * gradient / np.sqrt(sums[at])

    for texts, toxic in (chunk for chunk in chunks for _ in range(passes)):
        order = rng.permutation(len(texts))
        for i in range(0, len(order), BATCH):
            own = order[i:i + BATCH]
            bounds = np.concatenate([[0], np.cumsum([texts[x].shape[1] for x in own])])
            rows, padded, starts = net.embedded(np.concatenate([texts[x] for x in own], axis=1), bounds)
            top, peaks = [], []
            for out in net.responses(rows, starts):
                at = np.array([a + out[:, a:b].argmax(axis=1) for a, b in zip(starts[:-1], starts[1:], strict=True)])
                peaks.append(at)
                top.append(out[np.arange(FILTERS), at])
            strongest = np.concatenate(top, axis=1)
            error = (sigmoid(np.maximum(strongest, 0) @ net.weights + net.bias) - toxic[own]).astype(np.float32) / len(own)
            back = error[:, None] * net.weights * (strongest > 0)
            to_rows = np.zeros_like(rows)
            filter_steps = []
            for w, (width, filters) in enumerate(zip(WIDTHS, net.filters, strict=True)):
                mine = back[:, w * FILTERS:(w + 1) * FILTERS]
                gradient = np.zeros_like(filters)
                for tap in range(width):
                    at = peaks[w] + tap
                    gradient[tap] = np.einsum("nf,nfd->fd", mine, rows[at])
                    np.add.at(to_rows, at, mine[:, :, None] * filters[tap])
                filter_steps.append(gradient)
            moved = np.flatnonzero(to_rows.any(axis=1))
            for part in range(len(PARTS)):
                ids, where = np.unique(padded[part, moved], return_inverse=True)
                gradient = np.zeros((len(ids), DIMENSIONS), dtype=np.float32)
                np.add.at(gradient, where, to_rows[moved, part * DIMENSIONS:(part + 1) * DIMENSIONS])
                gradient[ids == BUCKETS] = 0
                step(net.table[part], seen[0][part], gradient, ids)
            for filters, sums, gradient in zip(net.filters, seen[1:-1], filter_steps, strict=True):
                step(filters, sums, gradient)
            step(net.weights, seen[-1], np.maximum(strongest, 0).T @ error)
            seen_bias += float(error.sum()) ** 2
            net.bias -= RATE * float(error.sum()) / np.sqrt(seen_bias)
    return net


@dataclass
class Detector:
    """A trained network with the score from which a text of each language counts as toxic."""

    network: Network
    thresholds: dict[str | None, float]
    default: float


def _quantile(scores: np.ndarray, counts: np.ndarray, share: float) -> float:
    return float(np.quantile(scores, share, weights=counts, method="inverted_cdf"))


def _threshold(scores: np.ndarray, toxic: np.ndarray, counts: np.ndarray) -> float:
    """Halfway between the clean scores' upper end and the toxic scores above it; each score counts ``counts`` times."""
    low = _quantile(scores[~toxic], counts[~toxic], 1 - FALSE_ALARMS) if not toxic.all() else 0.0
    above = toxic & (scores > low)
    return min(0.95, max(0.05, (low + _quantile(scores[above], counts[above], 0.02)) / 2)) if above.any() else max(0.5, low)


def _bucket_counts(rows: DataFrame) -> np.ndarray:
    """Clean and toxic texts of ``rows`` (toxic, text) that hold each bucket (class, part, bucket)."""
    shape = (2, len(PARTS), BUCKETS + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(shape, dtype=np.int64)
        for batch in batches:
            toxic = batch.column(0).to_numpy()
            for i, ids, bounds in word_ids(batch.column(1)):
                for label, a, b in zip(toxic[i:], bounds[:-1], bounds[1:], strict=False):
                    for part in range(len(PARTS)):
                        found[label, part, np.unique(ids[part, a:b])] += 1
        cells = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(found.ravel()[cells])], names=["cell", "n"])

    sums = rows.select("toxic", "text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(shape, dtype=np.int64)
    found.ravel()[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    return found


def _trained(rows: DataFrame, first: Network, passes: int) -> Network:
    """The average of the networks that the partitions of ``rows`` (toxic, text) make of ``first``.

    What a bucket has learned is averaged over the partitions that met it.
    """
    shared = rows.sparkSession.sparkContext.broadcast(first)

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
        texts, labels = [], []
        for batch in batches:
            toxic = batch.column(0).to_numpy() == 1
            for i, ids, bounds in word_ids(batch.column(1)):
                texts += [np.ascontiguousarray(ids[:, a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                labels += toxic[i:i + len(bounds) - 1].tolist()
                while len(texts) >= CHUNK:
                    yield texts[:CHUNK], np.array(labels[:CHUNK])
                    texts, labels = texts[CHUNK:], labels[CHUNK:]
        if texts:
            yield texts, np.array(labels)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = shared.value
        net = train(copy.deepcopy(start), chunks(batches), passes)
        moved = (net.table - start.table).reshape(-1, DIMENSIONS)
        met = np.flatnonzero(moved.any(axis=1))
        dense = np.concatenate([x.ravel() for x in (*net.filters, net.weights, np.array([net.bias]))])
        dense = np.pad(dense, (0, -len(dense) % DIMENSIONS)).reshape(-1, DIMENSIONS)
        # Numbers that belong to no bucket follow the buckets.
        cells, values = np.concatenate([met, len(moved) + np.arange(len(dense))]), np.concatenate([moved[met], dense]).astype(np.float64)
        for i in range(0, len(cells), 1 << 16):
            part = slice(i, i + (1 << 16))
            yield pa.RecordBatch.from_arrays([pa.array(cells[part]), *map(pa.array, values[part].T.copy())], names=["cell", *names])

    names = [f"d{i}" for i in range(DIMENSIONS)]
    means = rows.select("toxic", "text").mapInArrow(learn, f"cell long, {', '.join(f'{n} double' for n in names)}").groupBy("cell").agg(
        *[F.avg(n).alias(n) for n in names]).orderBy("cell").toArrow()
    cells, values = means["cell"].to_numpy(), np.stack([means[n].to_numpy() for n in names], axis=1).astype(np.float32)
    table = first.table.reshape(-1, DIMENSIONS).copy()
    of_bucket = cells < len(table)
    table[cells[of_bucket]] += values[of_bucket]
    *filters, weights, rest = np.split(values[~of_bucket].ravel(), np.cumsum([*[x.size for x in first.filters], first.weights.size]))
    return Network(table.reshape(first.table.shape), [x.reshape(old.shape) for x, old in zip(filters, first.filters, strict=True)], weights, float(rest[0]))


def fit(docs: DataFrame, labels: DataFrame) -> Detector | None:
    """Train on all ``docs`` (doc_id, text, lang) that ``labels`` (doc_id, toxic) call toxic (1) or clean (0).

    Labels with another value are left out.  Returns None when a class has no row.
    """
    labelled = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    n = labelled.count()
    learners = max(1, min(LEARNERS, -(-n // CHUNK)))
    back = F.pmod(F.xxhash64("doc_id", F.lit("kept back")), F.lit(1000)) < KEPT_BACK * 1000
    texts = docs.select("doc_id", "lang", "text")
    if n <= SENT_LABELS:
        # Sorted, so that the same rows always make the same network.
        rows = texts.join(F.broadcast(labelled), "doc_id").repartition(learners, "doc_id").sortWithinPartitions("doc_id", "toxic", "text")
    else:
        rows = texts.join(labelled, "doc_id").coalesce(learners)
    rows = rows.withColumn("back", back).persist(StorageLevel.DISK_ONLY)
    try:
        sizes = {(r["toxic"], r["back"]): r["count"] for r in rows.groupBy("toxic", "back").count().collect()}
        if len({toxic for toxic, _ in sizes}) < 2:
            return None
        learned, held = rows, rows
        if len(sizes) == 4:
            learned, held = rows.where("not back"), rows.where("back")
            sizes = {key: n for key, n in sizes.items() if not key[1]}
        totals = tuple(sum(n for (toxic, _), n in sizes.items() if toxic == label) for label in (0, 1))
        first = _first_guess(_bucket_counts(learned), totals, np.random.default_rng(7))
        net = _trained(learned, first, -(-STEPS * BATCH // min(sum(totals), CHUNK)))
        # Equal logits are counted together, so what is collected does not grow with the texts.
        found = held.select("lang", "toxic", F.round(_per_text(net, "logits")("text"), 3).alias("logit")).groupBy(
            "lang", "toxic", "logit").count().orderBy("lang", "toxic", "logit").toArrow()
    finally:
        rows.unpersist()
    logits, truth, counts = found["logit"].to_numpy(), found["toxic"].to_numpy() == 1, found["count"].to_numpy()
    langs = np.array(found["lang"].to_pylist(), dtype=object)
    for _ in range(2000):
        error = counts / counts.sum() * (sigmoid(net.scale * logits + net.shift) - truth)
        net.scale = max(0.1, net.scale - 0.5 * float(error @ logits))
        net.shift -= 0.5 * float(error.sum())
    scores = sigmoid(net.scale * logits + net.shift)
    thresholds = {}
    for lang in set(langs) - {None}:
        own = langs == lang
        if min(counts[own & truth].sum(), counts[own & ~truth].sum()) >= 10:
            thresholds[lang] = _threshold(scores[own], truth[own], counts[own])
    return Detector(net, thresholds, _threshold(scores, truth, counts))


def _per_text(network: Network, method: str) -> Callable[[str], Column]:
    """A column function that applies ``method`` of the network to texts."""
    shared = SparkSession.active().sparkContext.broadcast(network)

    @F.arrow_udf("double")
    def value(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts))
        for i, ids, bounds in word_ids(texts):
            out[i:i + len(bounds) - 1] = getattr(shared.value, method)(ids, bounds)
        return pa.array(out)

    return value


def toxicity(docs: DataFrame, detector: Detector | None) -> DataFrame:
    """Add ``score`` (0 to 1, from the text alone) and ``toxic`` (score at or above the threshold of ``lang``).

    A null text counts as empty; an unknown or null language takes the common
    threshold; without a detector every score is 0.  Repeated rows and other
    columns stay; existing columns ``score`` and ``toxic`` are replaced.
    """
    if detector is None:
        return docs.withColumns({"score": F.lit(0.0), "toxic": F.lit(False)})
    limit = F.lit(detector.default)
    for lang, value in detector.thresholds.items():
        limit = F.when(F.col("lang") == lang, F.lit(value)).otherwise(limit)
    return docs.withColumn("score", _per_text(detector.network, "scores")("text")).withColumn("toxic", F.col("score") >= limit)
