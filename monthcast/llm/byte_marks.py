"""Find and count marked bytes of UTF-8 text, eight at a time.

Text is viewed as 64-bit words.  A mark is the high bit of a byte, set with a few
arithmetic operations on the whole word, so no byte is looked at by itself.
"""

from __future__ import annotations

import numpy as np

_ONES = np.uint64(0x0101010101010101)
_HIGH = np.uint64(0x8080808080808080)
_LOW = np.uint64(0x7F7F7F7F7F7F7F7F)


def as_words(text: np.ndarray) -> np.ndarray:
    """Bytes as little-endian 64-bit words, with at least one zero byte after them."""
    padded = np.zeros((len(text) // 8 + 1) * 8, dtype=np.uint8)
    padded[:len(text)] = text
    return padded.view("<u8")


def equal_bytes(words: np.ndarray, byte: int) -> np.ndarray:
    """Marks on every byte that equals ``byte``."""
    differs = words ^ (_ONES * np.uint64(byte))
    return ~(((differs & _LOW) + _LOW) | differs | _LOW)


def first_bytes(words: np.ndarray) -> np.ndarray:
    """Marks on the first byte of every character."""
    return ~(words & ~(words << np.uint64(1))) & _HIGH


class Marks:
    """Marked bytes with the two questions that cutting needs: how many before, and where is the k-th."""

    def __init__(self, marks: np.ndarray):
        self.marks = marks
        self.before = np.zeros(len(marks) + 1, dtype=np.int64)
        np.cumsum(np.bitwise_count(marks), out=self.before[1:])

    def count(self, position: np.ndarray) -> np.ndarray:
        """Number of marks before each byte position."""
        word, byte = position >> 3, (position & 7).astype(np.uint64)
        below = (np.uint64(1) << (byte << np.uint64(3))) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.marks[word] & below)

    def find(self, k: np.ndarray) -> np.ndarray:
        """Byte position of mark number ``k``, from 0; it must exist."""
        word = np.searchsorted(self.before, k, side="right") - 1
        rest = (k - self.before[word]).astype(np.uint64)
        # Each byte of the product counts the marks up to it; those with at most ``rest`` lie before the one sought.
        up_to = (self.marks[word] >> np.uint64(7)) * _ONES
        return 8 * word + np.bitwise_count(((rest * _ONES | _HIGH) - up_to) & _HIGH)
