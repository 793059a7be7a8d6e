"""Near-duplicate documents by compressed MinHash sketches and exact checks.

A document's set holds its distinct word shingles.  Its sketch keeps, for each
of ``BANDS * ROWS`` hash functions, the smallest hash as a count of leading
zeros and ten mantissa bits (two bytes a register).  Documents that agree in
all registers of a band become candidates; the sketches then estimate their
similarity, corrected for registers that agree by chance, and every candidate
that may reach the threshold is confirmed on the full sets.

A pair at the threshold of 0.8 is missed by all bands with a probability below
1 in 25,000, at 0.85 below 1 in 2 million.

Large groups never yield all their pairs.  Documents with the same set are one
from the start.  Each band's bucket then links its members to one of them, and
what has grown together is not compared again.  Only members of one bucket that
are still apart are held against each other, by one bit from each of DIGEST_BITS
further hash functions.  This finds the documents, not the pairs, that may have a
partner; only they get a digest of FINE_BITS, precise enough that documents just
below the threshold hardly make a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.components import smallest_reachable
from monthcast.llm.row_selection import rows_perhaps_in
from monthcast.llm.storage import stored
from monthcast.llm.words import blocks, mixed, split_words, text_bytes

BANDS, ROWS = 26, 5
MANTISSA_BITS = 10
#: Candidates whose estimate lies this many standard errors below the threshold are not confirmed.
MARGIN = 4.0
#: Rounds of linking bucket members to a centre before the rest is compared directly.
CENTRE_ROUNDS = 3
#: Bits of the digest that tells apart documents near the threshold.
DIGEST_BITS = 2048
#: Bits of the digest for documents that the shorter one leaves open.
FINE_BITS = 8 * DIGEST_BITS
#: Members of a bucket that are held against each other in one task; a fuller bucket is compared in pairs of blocks.
BLOCK = 1000

_SKETCH_TYPE = "doc_id long, n_shingles long, set_a long, set_b long, sketch binary"


def shingle_hashes(column: pa.Array, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per block of texts: index of the first text, sorted distinct shingle hashes, and each text's bounds in them.

    A text with fewer than ``k`` words has one shingle, the whole sequence; a
    text without words has none.
    """
    data, bounds = text_bytes(column)
    for i, j in blocks(bounds):
        words = split_words(data, bounds[i:j + 1])
        h, first = words.hashes(), words.first
        n = np.diff(first)
        count = np.where(n >= k, n - k + 1, np.minimum(n, 1))
        at = np.concatenate([[0], np.cumsum(count)])
        start = np.arange(at[-1]) + np.repeat(first[:-1] - at[:-1], count)
        length = np.repeat(np.minimum(n, k), count)
        shingles = length.astype(np.uint64)
        for step in range(k):
            use = length > step
            shingles[use] = mixed(shingles[use] * np.uint64(0x9FB21C651E98DF25) + h[start[use] + step])
        for a, b in zip(at[:-1], at[1:], strict=True):
            shingles[a:b].sort()
        new = np.ones(len(shingles), dtype=bool)
        new[1:] = shingles[1:] != shingles[:-1]
        new[at[:-1][count > 0]] = True
        yield i, shingles[new], np.concatenate([[0], np.cumsum(new)])[at]


def least_hashes(shingles: np.ndarray, at: np.ndarray, functions: int, seed: int) -> np.ndarray:
    """The smallest of each non-empty set's hashes under several functions: (function, set)."""
    rng = np.random.default_rng(seed)
    shift = rng.integers(0, 1 << 32, functions, dtype=np.uint32)
    factor = rng.integers(0, 1 << 32, functions, dtype=np.uint32) | np.uint32(1)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.empty((functions, len(at) - 1), dtype=np.uint32)
    for i in range(functions):
        least[i] = np.minimum.reduceat((short + shift[i]) * factor[i], at[:-1])
    return least


def registers(shingles: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sketches of non-empty sets: a row of two-byte registers each."""
    least = least_hashes(shingles, at, BANDS * ROWS, seed=20)
    # The exponent of a float counts leading zeros; its highest fraction bits are the mantissa.
    bits = (least.T.astype(np.float64) + 1).view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)
    return (bits - np.uint64(1023 << MANTISSA_BITS)).astype("<u2")


def sketches(docs: DataFrame, k: int) -> DataFrame:
    """Set size, two hashes that name the set, and its sketch (null for an empty set) per document."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, shingles, at in shingle_hashes(batch.column(1), k):
                n = np.diff(at)
                full = n > 0
                names = np.zeros((2, len(n)), dtype=np.uint64)
                values: list[bytes | None] = [None] * len(n)
                if full.any():
                    ends = np.append(at[:-1][full], at[-1])
                    names[0, full] = np.add.reduceat(shingles, ends[:-1])
                    names[1, full] = np.add.reduceat(mixed(shingles ^ np.uint64(0xA5A5A5A5)), ends[:-1])
                    rows = registers(shingles, ends)
                    for where, row in zip(np.flatnonzero(full), rows, strict=True):
                        values[where] = row.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, len(n)), pa.array(n.astype(np.int64)),
                     *(pa.array(x.view(np.int64)) for x in names), pa.array(values, pa.binary())],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, _SKETCH_TYPE)


def band_keys(sets: DataFrame) -> DataFrame:
    """A row (key, band, doc_id) per band of each sketch; keys of different bands differ."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype="<u2")
            rows = rows.reshape(-1, BANDS, ROWS).astype(np.uint64)
            key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), rows.shape[:2])
            for i in range(ROWS):
                key = mixed(key * np.uint64(0x9FB21C651E98DF25) + rows[:, :, i])
            ids = np.repeat(batch.column(0).to_numpy(), BANDS)
            bands = np.tile(np.arange(BANDS, dtype=np.int32), len(rows))
            yield pa.RecordBatch.from_arrays([pa.array(key.ravel().view(np.int64)), pa.array(bands), pa.array(ids)],
                                             ["key", "band", "doc_id"])

    return sets.select("doc_id", "sketch").mapInArrow(keys, "key long, band int, doc_id long")


def digests(docs: DataFrame, k: int, bits: int) -> DataFrame:
    """``doc_id`` and ``digest``: one bit of the smallest hash under each of ``bits`` functions, for texts with words.

    ``bits`` is a multiple of DIGEST_BITS.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, shingles, at in shingle_hashes(batch.column(1), k):
                full = np.flatnonzero(np.diff(at))
                if len(full):
                    ends, parts = np.append(at[:-1][full], at[-1]), []
                    for part in range(bits // DIGEST_BITS):
                        least = least_hashes(shingles, ends, DIGEST_BITS, seed=21 + part)
                        parts.append(np.packbits((mixed(least.astype(np.uint64)) & np.uint64(1)).astype(np.uint8), axis=0))
                    values = [row.tobytes() for row in np.concatenate(parts).T]
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(full + i)), pa.array(values, pa.binary())],
                                                     names=["doc_id", "digest"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, "doc_id long, digest binary")


def digest_limit(threshold: float, bits: int) -> int:
    """Most bits in which digests of a pair at ``threshold`` differ, MARGIN standard errors above the mean."""
    unlike = (1 - threshold) / 2
    return int(bits * unlike + MARGIN * np.sqrt(bits * unlike * (1 - unlike))) + 1


def close_pairs(band: int, ids: np.ndarray, components: np.ndarray, digests: np.ndarray, sketches: np.ndarray,
                sizes: np.ndarray, second: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a bucket's members that are apart and may reach ``threshold`` by digest and by sketch.

    With both false and true in ``second``, one of each makes a pair.  A pair
    that shares several bands counts in the first of them.
    """
    rows = np.flatnonzero(~second) if second.any() and not second.all() else np.arange(len(ids))
    columns = np.flatnonzero(second) if len(rows) < len(ids) else rows
    limit = digest_limit(threshold, 64 * digests.shape[1])
    step = max(1, 1024 // digests.shape[1])
    left, right = [], []
    for i in range(0, len(rows), step):
        some = rows[i:i + step]
        apart = np.bitwise_count(digests[some, None] ^ digests[None, columns]).sum(axis=2, dtype=np.int64) <= limit
        apart &= components[some, None] != components[None, columns]
        if columns is rows:
            apart &= ids[some, None] < ids[None, columns]
        x, y = np.nonzero(apart)
        x, y = some[x], columns[y]
        shared = (sketches[x] == sketches[y]).reshape(-1, BANDS, ROWS).all(axis=2)
        fits = (shared.argmax(axis=1) == band) & may_reach(threshold, sketches[x], sketches[y], sizes[x], sizes[y])
        left.append(x[fits])
        right.append(y[fits])
    a, b = ids[np.concatenate(left)], ids[np.concatenate(right)]
    return np.minimum(a, b), np.maximum(a, b)


def pairs_apart(members: DataFrame, threshold: float, ends_only: bool = False) -> DataFrame:
    """Pairs (a, b) in one bucket but not in one component that may reach ``threshold``.

    ``members`` has key, band, doc_id, component, digest, sketch and n_shingles.
    ``ends_only`` gives the ``doc_id`` of documents in such pairs instead, once for
    each block that finds them.
    """
    blocks = members.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    dealt = (members.join(blocks, "key").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}))
    group = ["key", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def found(rows: pa.Table) -> pa.RecordBatch:
            rows = rows.combine_chunks()
            number = lambda name: rows[name].to_numpy()
            bits = lambda name, kind: np.frombuffer(b"".join(rows[name].to_pylist()), dtype=kind).reshape(len(rows), -1)
            marks = np.stack([number(name) for name in group])
            ends = np.flatnonzero(np.append(True, (marks[:, 1:] != marks[:, :-1]).any(axis=0)))
            ids, components, second = number("doc_id"), number("component"), (number("own") == marks[2]) & (marks[1] != marks[2])
            digests, sketches, band = bits("digest", "<u8"), bits("sketch", "<u2"), number("band")
            sizes = number("n_shingles").astype(float)
            out = [close_pairs(int(band[x]), ids[x:y], components[x:y], digests[x:y], sketches[x:y], sizes[x:y], second[x:y],
                               threshold)
                   for x, y in zip(ends, np.append(ends[1:], len(rows)), strict=True) if y - x > 1]
            columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 2
            if ends_only:
                return pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate(columns)))], names=["doc_id"])
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            # The last group of a batch may go on in the next one.
            marks = np.stack([batch.column(name).to_numpy() for name in group])
            end = int(np.flatnonzero((marks != marks[:, -1:]).any(axis=0)).max(initial=-1)) + 1
            if end:
                yield found(pa.Table.from_batches([*held, batch.slice(0, end)]))
                held = []
            elif held and any(held[-1].column(name)[-1] != batch.column(name)[0] for name in group):
                yield found(pa.Table.from_batches(held))
                held = []
            held.append(batch.slice(end))
        if held:
            yield found(pa.Table.from_batches(held))

    ordered = dealt.repartition(*group).sortWithinPartitions(*group)
    return ordered.select(*group, "own", "band", "doc_id", "component", "digest", "sketch", "n_shingles").mapInArrow(
        compare, "doc_id long" if ends_only else "a long, b long")


def estimated_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from two-byte registers, less the share that agrees by chance.

    Two smallest hashes of unlike sets fall into the same cell of width
    2**-MANTISSA_BITS (relative) with the probability taken off here.
    """
    agree = (a == b).mean(axis=1)
    chance = 0.7213 * 2.0 ** -MANTISSA_BITS * n_a * n_b / np.square(n_a + n_b)
    return (agree - chance) / (1 - chance)


def may_reach(threshold: float, a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Whether set sizes and the estimate from sketches leave room for a similarity of ``threshold``."""
    slack = MARGIN * np.sqrt(threshold * (1 - threshold) / (BANDS * ROWS))
    fits = np.minimum(n_a, n_b) >= threshold * np.maximum(n_a, n_b)
    return fits & (estimated_similarity(a, b, n_a, n_b) >= threshold - slack)


def likely(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose estimate leaves room for a similarity of ``threshold``."""

    @F.pandas_udf("boolean")
    def near(a: pd.Series, b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
        if a.empty:
            return pd.Series([], dtype=bool)
        x, y = (np.frombuffer(b"".join(s), dtype="<u2").reshape(len(s), -1) for s in (a, b))
        return pd.Series(may_reach(threshold, x, y, n_a.to_numpy(float), n_b.to_numpy(float)))

    def side(name: str) -> DataFrame:
        return sets.select(F.col("doc_id").alias(name), F.col("sketch").alias(f"sketch_{name}"),
                           F.col("n_shingles").alias(f"n_{name}"))

    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return both.where(near("sketch_a", "sketch_b", "n_a", "n_b")).select("a", "b")


def confirmed(pairs: DataFrame, docs: DataFrame, k: int, percent: int) -> DataFrame:
    """The pairs with 100 * intersection >= percent * union on their full shingle sets."""

    @F.arrow_udf("boolean")
    def linked(a: pa.Array, b: pa.Array) -> pa.Array:
        out = np.zeros(len(a), dtype=bool)
        step = 64
        for i in range(0, len(a), step):
            # One text's shingles serve the neighbouring rows that repeat it.
            texts, codes = {}, []
            for text in [*a.slice(i, step).to_pylist(), *b.slice(i, step).to_pylist()]:
                codes.append(texts.setdefault(text, len(texts)))
            sets: list[np.ndarray] = []
            for _, shingles, at in shingle_hashes(pa.array(list(texts), pa.large_string()), k):
                sets += [shingles[x:y] for x, y in zip(at[:-1], at[1:], strict=True)]
            half = len(codes) // 2
            for row, (x, y) in enumerate(zip(codes[:half], codes[half:], strict=True)):
                small, large = sorted((sets[x], sets[y]), key=len)
                where = np.minimum(np.searchsorted(large, small), len(large) - 1)
                common = int((large[where] == small).sum())
                out[i + row] = 100 * common >= percent * (len(small) + len(large) - common)
        return pa.array(out)

    def side(name: str) -> DataFrame:
        return texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))

    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    texts = stored(rows_perhaps_in(docs.select(F.col("doc_id").cast("long"), "text"), ids), "texts")
    return pairs.join(side("b"), "b").join(side("a"), "a").where(linked("text_a", "text_b")).select("a", "b")


def near_duplicates(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``k``-word shingles are alike.

    Two documents are linked when 100 * intersection >= percent * union.
    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest doc_id reachable over links, itself included) and ``kept``
    (true for that document).  Null, empty and blank texts have no shingles and
    are linked with nothing.  ``doc_id`` must be unique; rows without one have no
    result, and other columns are ignored.
    """
    docs = docs.where("doc_id is not null")
    all_sets = stored(sketches(docs, k), "sketches")
    classes = (all_sets.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles")
               .agg(F.min(F.struct("doc_id", "sketch")).alias("least"), F.count("*").alias("copies"))
               .select("set_a", "set_b", "copies", "n_shingles", "least.*"))
    classes = stored(classes, "sets")
    keys = band_keys(classes)
    shared = keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    buckets = stored(keys.join(shared.select("key"), "key"), "buckets")

    label = None
    tested = None
    for turn in range(CENTRE_ROUNDS + 1):
        members = buckets if label is None else (
            buckets.join(label, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")))
        if label is None:
            members = members.withColumn("component", F.col("doc_id"))
        else:
            apart = members.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y"))
            members = members.join(apart.where("x < y").select("key"), "key")
        if turn < CENTRE_ROUNDS:
            order = F.xxhash64("doc_id", F.lit(turn))
            centre = members.groupBy("key").agg(
                F.min_by(F.struct(F.col("doc_id").alias("centre"), F.col("component").alias("centre_component")),
                         order).alias("c")).select("key", "c.*")
            pairs = members.join(centre, "key").where("component != centre_component").select(
                F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b"))
        else:
            members = stored(members.join(classes.select("doc_id", "sketch", "n_shingles"), "doc_id"), "members")
            texts, ids = docs.select("doc_id", "text"), members.select("doc_id").distinct()
            for bits in (DIGEST_BITS, FINE_BITS):
                texts = stored(rows_perhaps_in(texts, stored(ids, "open")), "texts")
                marked = members.join(stored(digests(texts, k, bits), "digests"), "doc_id")
                ids = pairs_apart(marked, percent / 100, ends_only=True).distinct()
            pairs = pairs_apart(marked, percent / 100)
        pairs = pairs.distinct()
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        if turn < CENTRE_ROUNDS:
            pairs = likely(pairs, classes, percent / 100)
        pairs = stored(pairs, "candidates")
        found = stored(confirmed(pairs, docs, k, percent), "links")
        tested = pairs if tested is None else tested.unionByName(pairs)
        if label is None:
            label = smallest_reachable(found)
        elif not found.isEmpty():
            label = smallest_reachable(found.unionByName(label.toDF("a", "b")))

    named = classes.join(label, "doc_id", "left").select(
        "set_a", "set_b", "n_shingles", "copies", F.coalesce("component", "doc_id").alias("component"), "doc_id")
    grouped = named.where("copies > 1 or component != doc_id").select("set_a", "set_b", "n_shingles", "component")
    return (all_sets.select("doc_id", "n_shingles", "set_a", "set_b")
            .join(grouped, ["set_a", "set_b", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("component_id") == F.col("doc_id")))
