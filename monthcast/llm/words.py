"""Words of UTF-8 texts as NumPy arrays.

Whole Arrow columns are split and hashed with array operations on their byte
buffers, so no Python string is made per word.  A word's 64-bit hash depends on
its bytes alone (A-Z count as a-z) and is the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = b" \t\n\v\f\r"
#: Every ASCII character that is neither a letter nor a digit.
NOT_ALPHANUMERIC = bytes(c for c in range(128) if not chr(c).isalnum())
#: Texts are worked on in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _letter_values() -> np.ndarray:
    lower = np.arange(256, dtype=np.uint64)
    lower[ord("A"):ord("Z") + 1] += np.uint64(32)
    return mixed(lower + np.uint64(1))


_LETTERS = _letter_values()


def _power(base: int, size: int) -> np.ndarray:
    """``base ** 0 .. base ** (size - 1)`` modulo 2**64; kept for the process."""
    have = _powers.get(str(base))
    if have is None or len(have) < size:
        steps = np.full(max(size, BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[str(base)] = np.cumprod(steps, dtype=np.uint64)
    return have[:size]


@dataclass
class Words:
    """The words of one block of texts.

    ``starts`` and ``stops`` are byte positions in the block, ``first`` has the
    index of each text's first word and, last, the number of words.
    """

    starts: np.ndarray
    stops: np.ndarray
    first: np.ndarray
    sums: np.ndarray

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """A hash per word, or of each word's first ``prefix`` bytes."""
        stops = self.stops if prefix is None else np.minimum(self.stops, self.starts + prefix)
        undo = _power(pow(_BASE, -1, 1 << 64), len(self.sums))
        return mixed((self.sums[stops] - self.sums[self.starts]) * undo[self.starts])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's bounds in them; a null text is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8), bounds


def blocks(bounds: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut texts into runs ``[i, j)`` of at most ``size`` bytes, a longer text alone."""
    i, n = 0, len(bounds) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + size, side="right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


def split_words(data: np.ndarray, bounds: np.ndarray, separators: bytes = WHITE_SPACE) -> Words:
    """Find the words of the texts that ``bounds`` marks in ``data``."""
    text = data[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    apart = np.zeros(256, dtype=bool)
    apart[list(separators)] = True
    inside = ~apart[text]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(text))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(len(text) + 1, dtype=np.uint64)
    np.cumsum(_LETTERS[text] * _power(_BASE, len(text)), out=sums[1:])
    return Words(starts, stops, np.searchsorted(starts, bounds), sums)
