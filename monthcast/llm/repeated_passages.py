"""Remove passages that an earlier document already has, byte for byte.

Two documents share a string of ``length`` bytes only if they share the piece of
text around its anchor, the shorter string inside it with the smallest hash.  So
pieces are gathered by anchor.  A piece that an earlier document has word for word
is repeated as a whole.  Where pieces around one anchor differ, as at the edges of
a repeated passage, their texts go into a run-length index (see
``run_length_index``), against which each of them is then matched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.run_length_index import BETWEEN, RunLengthIndex
from monthcast.llm.storage import stored
from monthcast.llm.words import blocks, mixed, text_bytes

#: Bytes of an anchor.
ANCHOR = 20
#: A piece begins ``length`` bytes at up to so many places.
PLACES = 64
#: Text that one index covers, about; pieces around one anchor are never parted.
INDEX_BYTES = 1 << 18
#: Different pieces around one anchor from which each of their strings is gathered by itself.
CROWD = 50_000

_BASE = 0x9E3779B97F4A7C15
_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


class _Hashes:
    """Hashes of any strings of ``text`` that depend on their bytes alone."""

    def __init__(self, text: np.ndarray):
        self.sums = np.zeros(len(text) + 1, dtype=np.uint64)
        np.cumsum(_VALUES[text] * self._powers(_BASE, len(text)), out=self.sums[1:])
        self.undo = self._powers(pow(_BASE, -1, 1 << 64), len(text) + 1)

    @staticmethod
    def _powers(base: int, size: int) -> np.ndarray:
        steps = np.full(size, base, dtype=np.uint64)
        steps[:1] = 1
        return np.cumprod(steps, dtype=np.uint64)

    def between(self, starts: np.ndarray | slice, stops: np.ndarray | slice) -> np.ndarray:
        return mixed((self.sums[stops] - self.sums[starts]) * self.undo[starts])


def _smallest_of_each(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    span = 1
    while span * 2 <= width:
        values, span = np.minimum(values[:-span], values[span:]), span * 2
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def _pieces(text: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cut texts into pieces around one anchor each: index of the text, anchor, hash, start in ``text`` and places."""
    if len(text) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.uint64, np.uint64, np.int64, np.int64))
    hashes = _Hashes(text)
    anchors = _smallest_of_each(hashes.between(slice(0, len(text) - ANCHOR + 1), slice(ANCHOR, None)), length - ANCHOR + 1)
    place = np.arange(len(anchors))
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(anchors)]
    inside = place + length <= bounds[owner + 1]
    new = np.ones(len(anchors), dtype=bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1])
    new |= (place - np.maximum.accumulate(np.where(new, place, 0))) % PLACES == 0
    starts = np.flatnonzero(new)
    places = np.diff(starts, append=len(anchors))
    keep = inside[starts]
    starts, places = starts[keep], places[keep]
    return owner[starts], anchors[starts], hashes.between(starts, starts + places + length - 1), starts, places


_PIECE = "anchor int, piece long, doc_id long, place long"


def _piece_rows(anchors: np.ndarray, pieces: np.ndarray, docs: np.ndarray, starts: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([
        pa.array((anchors & np.uint64(0x7FFFFFFF)).astype(np.int32)), pa.array(pieces.view(np.int64)), pa.array(docs),
        pa.array(starts * PLACES + places - 1)], names=["anchor", "piece", "doc_id", "place"])


def _all_pieces(docs: DataFrame, length: int) -> DataFrame:
    """The pieces of all texts: ``anchor``, ``piece`` (hash), ``doc_id`` and ``place`` (first byte and number of places)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column(1))
            ids = batch.column(0).to_numpy()
            for i, j in blocks(bounds, 1 << 20):
                own = bounds[i:j + 1] - bounds[i]
                owner, anchors, pieces, starts, places = _pieces(data[bounds[i]:bounds[j]], own, length)
                yield _piece_rows(anchors, pieces, ids[i:j][owner], starts - own[owner], places)

    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECE)


def _compared(pieces: DataFrame, length: int) -> DataFrame:
    """What comparing hashes tells: ranges ``[start, stop)`` of documents that are repeated, and others still open.

    Open ranges have an ``anchor``; they belong to the first document with that
    piece, while other documents have other pieces around the same anchor.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, t) for t in (np.int32, np.int64, np.int64, np.int64)]
        done, several = np.zeros(0, bool), False
        for batch in batches:
            rows = [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns, strict=True)]
            anchor, piece, doc, place = rows
            if not len(anchor):
                continue
            done = np.append(done, np.zeros(len(anchor) - len(done), bool))
            next_anchor = np.append(True, anchor[1:] != anchor[:-1])
            next_piece = next_anchor | np.append(True, piece[1:] != piece[:-1])
            group = np.cumsum(next_anchor) - 1
            kinds = np.bincount(group, weights=next_piece)
            kinds[0] += several
            repeated = doc > doc[np.flatnonzero(next_piece)][np.cumsum(next_piece) - 1]
            undecided = ~repeated & (kinds[group] > 1)
            out = np.flatnonzero((repeated | undecided) & ~done)
            start = place[out] // PLACES
            yield pa.RecordBatch.from_arrays([
                pa.array(doc[out]), pa.array(start), pa.array(start + place[out] % PLACES + length),
                pa.array(anchor[out], mask=repeated[out])], names=["doc_id", "start", "stop", "anchor"])
            # The last anchor may go on in the next batch: keep what its first documents are and what is not decided yet.
            several = bool(kinds[-1] > 1)
            keep = np.flatnonzero((group == group[-1]) & ~repeated)
            if several:
                keep = keep[piece[keep] == piece[-1]][:1]
            held, done = [r[keep] for r in rows], np.full(len(keep), several)

    ordered = pieces.repartition("anchor").sortWithinPartitions("anchor", "piece", "doc_id")
    return ordered.mapInArrow(compare, "doc_id long, start long, stop long, anchor int")


def _texts(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """The bytes of open ranges: ``anchor``, ``doc_id``, ``start`` and ``part``."""
    wanted = ranges.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "stop")).alias("ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column(1))
            lists = batch.column(2)
            owner = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
            anchor, start, stop = lists.flatten().flatten()
            first, sizes = bounds[owner] + start.to_numpy(), stop.to_numpy() - start.to_numpy()
            ends = np.append(0, np.cumsum(sizes))
            parts = data[np.repeat(first - ends[:-1], sizes) + np.arange(ends[-1])]
            part = pa.Array.from_buffers(pa.binary(), len(owner), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(parts)])
            whole = pa.RecordBatch.from_arrays([anchor, batch.column(0).take(pa.array(owner)), start, part],
                                               names=["anchor", "doc_id", "start", "part"])
            for i in range(0, len(owner), 10_000):
                yield whole.slice(i, 10_000)

    return docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id").select("doc_id", "text", "ranges").mapInArrow(
        cut, "anchor int, doc_id long, start long, part binary")


def _strings(texts: DataFrame, length: int) -> DataFrame:
    """Every string of ``length`` bytes in ``texts`` as a piece around itself."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = b"".join(batch.column(3).to_pylist()), np.cumsum([len(p.as_py()) for p in batch.column(3)])
            text = np.frombuffer(data, dtype=np.uint8)
            owner = np.repeat(np.arange(batch.num_rows), np.diff(ends, prepend=0))
            at = np.flatnonzero(np.arange(len(text)) + length <= ends[owner])
            owner = owner[at]
            strings = _Hashes(text).between(at, at + length)
            first = np.append(0, ends)[owner]
            yield _piece_rows(strings >> np.uint64(32), strings, batch.column(1).to_numpy()[owner],
                              batch.column(2).to_numpy()[owner] + at - first, np.ones(len(at), np.int64))

    return texts.mapInArrow(cut, _PIECE)


def _matched(texts: DataFrame, length: int) -> DataFrame:
    """The ranges of ``texts`` that a smaller document has too, found through indexes of all pieces with the same anchors."""

    def search(anchors: list[np.ndarray], docs: list[np.ndarray], starts: list[np.ndarray], parts: list[bytes]) -> pa.RecordBatch:
        text = np.frombuffer(bytes([BETWEEN]).join(parts) + bytes([BETWEEN]), dtype=np.uint8)
        doc, start = np.concatenate(docs), np.concatenate(starts)
        sizes = np.array([len(p) for p in parts])
        stops = np.cumsum(sizes + 1) - 1
        firsts = stops - sizes
        smallest = RunLengthIndex(text, doc, length).smallest_labels(text, firsts, stops)
        owner = np.repeat(np.arange(len(parts)), sizes + 1)
        hit = (smallest >= 0) & (smallest < doc[owner])
        begins = np.flatnonzero(hit & ~np.append(False, hit[:-1]))
        ends = np.flatnonzero(hit & ~np.append(hit[1:], False)) + length
        own = owner[begins]
        offset = start[own] - firsts[own]
        return pa.RecordBatch.from_arrays([pa.array(doc[own]), pa.array(begins + offset), pa.array(ends + offset)],
                                          names=["doc_id", "start", "stop"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[list, ...] = ([], [], [], [])
        size = 0
        for batch in batches:
            anchor = batch.column(0).to_numpy()
            cuts = np.append(np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])), len(anchor))
            parts = batch.column(3).to_pylist()
            sizes = np.append(0, np.cumsum([len(p) for p in parts]))
            i = 0
            while i < len(anchor):
                if size >= INDEX_BYTES and (not held[0] or held[0][-1][-1] != anchor[i]):
                    yield search(*held)
                    held, size = ([], [], [], []), 0
                # Take in whole anchors until the index is full; one that is already begun goes on.
                enough = np.searchsorted(sizes, sizes[i] + max(INDEX_BYTES - size, 1))
                j = int(cuts[np.searchsorted(cuts, max(min(enough, len(anchor)), i + 1))])
                for kept, column in zip(held, (anchor, batch.column(1).to_numpy(), batch.column(2).to_numpy()), strict=False):
                    kept.append(column[i:j])
                held[3].extend(parts[i:j])
                size += int(sizes[j] - sizes[i])
                i = j
        if held[3]:
            yield search(*held)

    return texts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(match, "doc_id long, start long, stop long")


def _edges(docs: DataFrame, ranges: DataFrame, length: int) -> DataFrame:
    """The parts of open ranges that are repeated.

    Around an anchor of a very common passage there may be as many different pieces
    as documents.  Their strings are told apart by hashes, which are compared as a
    stream, so that no index has to hold them together.
    """
    crowded = stored(ranges.groupBy("anchor").count().where(F.col("count") > CROWD).select("anchor"), "crowded-anchors")
    if crowded.isEmpty():
        return _matched(_texts(docs, ranges), length)
    alike = _strings(_texts(docs, ranges.join(crowded, "anchor", "left_semi")), length)
    return _matched(_texts(docs, ranges.join(crowded, "anchor", "left_anti")), length).unionByName(
        _compared(alike, length).where("anchor is null").drop("anchor"))


def without_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove from every text each byte covered by a string of ``length`` bytes that an earlier document has too.

    A document is earlier if its ``doc_id`` is smaller.  Texts are UTF-8 bytes, null
    is empty, and all are judged as they were given, so a passage stays in the first
    document that has it even if that one loses other parts.  Strings may overlap
    and end within a character.

    Returns, for every row of ``docs``, ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (separate stretches removed) and ``kept`` (the remaining bytes).
    ``doc_id`` should be unique; repeated rows count as one document, and a row
    without one keeps its text.  Other columns are ignored.  ``length`` is 28 or more.
    """
    ranges = stored(_compared(_all_pieces(docs, length), length), "repeated-ranges")
    spans = ranges.where("anchor is null").select("doc_id", "start", "stop").unionByName(
        _edges(docs, ranges.where("anchor is not null"), length)).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "stop")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            data, bounds = text_bytes(batch.column(1))
            for i, spans in enumerate(batch.column(2)):
                text = data[bounds[i]:bounds[i + 1]]
                if not spans.is_valid:
                    rows.append((len(text), 0, 0, text.tobytes()))
                    continue
                start, stop = (c.to_numpy() for c in spans.values.flatten())
                edge = np.zeros(len(text) + 1, dtype=np.int64)
                np.add.at(edge, start, 1)
                np.add.at(edge, stop, -1)
                gone = np.cumsum(edge)[:-1] > 0
                runs = int((gone & ~np.append(False, gone[:-1])).sum())
                rows.append((len(text), int(gone.sum()), runs, text[~gone].tobytes()))
            n_bytes, n_removed, n_spans, kept = zip(*rows, strict=True) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(n_spans, pa.int64()),
                pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.select(F.col("doc_id").cast("long"), "text").join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
