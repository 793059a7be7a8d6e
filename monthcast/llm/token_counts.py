"""Token counts of whole texts under a byte-level BPE vocabulary.

Texts are cut into pre-tokens; each batch's new pre-tokens lie in one ragged
array of symbols, and every round merges the lowest-ranked pair of all of them
at once.  The symbols that survive are the tokens.  Counts equal those of the
``tokenizers`` library for the same file.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern of byte-level BPE: contractions, words, numbers, other signs, white space.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pre-tokens looked at together; bounds a task's memory, also within one long text.
FLUSH_AT = 400_000
#: Pre-tokens whose counts a process remembers before it starts anew.
REMEMBERED = 1_000_000

_NO_RANK = np.iinfo(np.int64).max


def byte_symbols() -> dict[int, str]:
    """The printable character that byte-level BPE files write for each byte."""
    shown = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class Merges:
    """The merge table of a vocabulary file as sorted arrays."""

    def __init__(self, tokenizer: dict):
        model = tokenizer["model"]
        pre = tokenizer.get("pre_tokenizer") or {}
        if (model["type"] != "BPE" or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space")
                or not pre.get("use_regex", True) or tokenizer.get("normalizer") or model.get("ignore_merges")):
            raise ValueError("only plain byte-level BPE files are counted")
        vocab = model["vocab"]
        self.size = max(vocab.values()) + 1
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right, made = (np.array([vocab[x] for x in side], dtype=np.int64) for side in
                             ([a for a, _ in pairs], [b for _, b in pairs], [a + b for a, b in pairs]))
        keys = left * self.size + right
        order = np.argsort(keys)
        self.keys, self.ranks, self.made = keys[order], order, made
        first_use = np.full(self.size, _NO_RANK)
        np.minimum.at(first_use, left, np.arange(len(left)))
        np.minimum.at(first_use, right, np.arange(len(right)))
        #: Merging all places at once equals merging them one by one if no earlier merge takes the new symbol.
        self.at_once = first_use[made] > np.arange(len(made))
        symbols = byte_symbols()
        self.of_byte = np.array([vocab[symbols[b]] for b in range(256)], dtype=np.int64)
        self.whole = [t["content"] for t in tokenizer.get("added_tokens", [])]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], _NO_RANK)

    def count(self, pieces: list[bytes]) -> np.ndarray:
        """Surviving symbols of each non-empty piece."""
        lengths = np.array([len(p) for p in pieces], dtype=np.int64)
        symbols = self.of_byte[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), lengths)
        counts = lengths.copy()
        ranks = np.full(len(symbols), _NO_RANK)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        ranks[inner] = self.rank(symbols[inner], symbols[inner + 1])
        while len(symbols):
            starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            lengths = np.diff(np.append(starts, len(owner)))
            lowest = np.minimum.reduceat(ranks, starts)
            live = np.repeat(lowest < _NO_RANK, lengths)
            if not live.all():
                counts[owner[starts]] = lengths
                symbols, owner, ranks = symbols[live], owner[live], ranks[live]
                lengths, lowest = lengths[lowest < _NO_RANK], lowest[lowest < _NO_RANK]
                if not len(symbols):
                    break
                starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
            hits = np.flatnonzero(ranks == np.repeat(lowest, lengths))
            # In a run of overlapping places every second one merges, from the left.
            run = np.concatenate([[True], hits[1:] != hits[:-1] + 1])
            run_start = hits[np.maximum.accumulate(np.where(run, np.arange(len(hits)), 0))]
            first = np.concatenate([[True], owner[hits[1:]] != owner[hits[:-1]]])
            hits = hits[first | (((hits - run_start) % 2 == 0) & self.at_once[ranks[hits]])]
            symbols[hits] = self.made[ranks[hits]]
            keep = np.ones(len(symbols), dtype=bool)
            keep[hits + 1] = False
            place = np.cumsum(keep) - 1
            symbols, owner, ranks, hits = symbols[keep], owner[keep], ranks[keep], place[hits]
            for at in (hits, hits[hits > 0] - 1):
                inside = at + 1 < len(owner)
                inside[inside] = owner[at[inside]] == owner[at[inside] + 1]
                ranks[at] = _NO_RANK
                ranks[at[inside]] = self.rank(symbols[at[inside]], symbols[at[inside] + 1])
        return counts


class Counter:
    """Counts tokens of texts; remembers what pre-tokens it has met."""

    def __init__(self, merges: Merges):
        self.merges = merges
        self.known: dict[str, int] = {}
        self.split = regex.compile(PRE_TOKENS)
        self.special = regex.compile("|".join(map(regex.escape, merges.whole))) if merges.whole else None

    def _pieces(self, texts: list[str | None], counts: np.ndarray) -> Iterator[tuple[int, list[str]]]:
        """Pre-tokens by text, a long text in several lists; special strings are counted here, one token each."""
        for i, text in enumerate(texts):
            if not text:
                continue
            parts = [text]
            if self.special and self.special.search(text):
                parts = self.special.split(text)
                counts[i] += len(parts) - 1
            for part in parts:
                if len(part) < FLUSH_AT:
                    yield i, self.split.findall(part)
                else:
                    found = (m.group() for m in self.split.finditer(part))
                    while some := list(islice(found, FLUSH_AT)):
                        yield i, some

    def _flush(self, waiting: list[tuple[int, list[str]]], counts: np.ndarray) -> None:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set().union(*(pieces for _, pieces in waiting)) - self.known.keys())
        if new:
            self.known.update(zip(new, self.merges.count([p.encode() for p in new]).tolist(), strict=True))
        for i, pieces in waiting:
            counts[i] += sum(map(self.known.__getitem__, pieces))

    def count(self, texts: list[str | None]) -> np.ndarray:
        counts = np.zeros(len(texts), dtype=np.int64)
        waiting, size = [], 0
        for item in self._pieces(texts, counts):
            waiting.append(item)
            size += len(item[1])
            if size >= FLUSH_AT:
                self._flush(waiting, counts)
                waiting, size = [], 0
        if waiting:
            self._flush(waiting, counts)
        return counts


@lru_cache(maxsize=2)
def counter(path: str) -> Counter:
    """The counter for a vocabulary file, one per process."""
    with open(path, encoding="utf-8") as f:
        return Counter(Merges(json.load(f)))


def token_counts(docs: DataFrame, vocabulary: str, limit: int = 512) -> DataFrame:
    """Count the tokens of every whole text.

    ``vocabulary`` is the path of a byte-level BPE ``.json`` file that every
    executor can open.  Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``
    and ``over_limit`` (more than ``limit`` tokens) for every row, repeated rows
    included.  Null and empty texts have 0 bytes and 0 tokens.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                part = batch.slice(i, 1000)
                tokens = counter(vocabulary).count(part.column(2).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(tokens)],
                                                 names=["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       "text")
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit)
