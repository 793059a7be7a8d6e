"""Static binary-fuse filters: compact sets of 64-bit keys that answer "surely not" or "perhaps".

A filter takes about nine bits a key and lets one in 256 foreign keys pass.  It
is built once from all keys and never changed.
"""

from __future__ import annotations

import struct

import numpy as np

from monthcast.llm.words import mixed


def _shape(n: int) -> tuple[int, int]:
    """Segment length (a power of two) and number of start segments for ``n`` keys."""
    length = 1 << min(18, max(2, int(np.floor(np.log(max(n, 2)) / np.log(3.33) + 2.25))))
    spare = max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(n, 2)))
    return length, max(1, int(np.ceil(max(n, 2) * spare / length)) - 2)


def _places(keys: np.ndarray, seed: int, length: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Three slots in neighbouring segments, and a one-byte fingerprint, per key."""
    h = mixed(keys + np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15))
    start = ((h >> np.uint64(32)) * np.uint64(segments * length)) >> np.uint64(32)
    mask = np.uint64(length - 1)
    second = (start + np.uint64(length)) ^ ((h >> np.uint64(18)) & mask)
    third = (start + np.uint64(2 * length)) ^ (h & mask)
    return np.stack([start, second, third]).astype(np.int64), (mixed(h) & np.uint64(255)).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """A filter that holds every one of ``keys`` (uint64; repeats count once)."""
    keys = np.unique(keys)
    length, segments = _shape(len(keys))
    for seed in range(1, 1000):
        slots, prints = _places(keys, seed, length, segments)
        size = (segments + 2) * length
        count = np.bincount(slots.ravel(), minlength=size)
        # The sum of the key numbers in a slot names the key once it is alone there.
        held = np.zeros(size, dtype=np.int64)
        np.add.at(held, slots.ravel(), np.tile(np.arange(len(keys)), 3))
        rounds, alone = [], np.flatnonzero(count == 1)
        while len(alone):
            key, where = np.unique(held[alone], return_index=True)
            rounds.append((key, alone[where]))
            touched = slots[:, key].ravel()
            np.subtract.at(count, touched, 1)
            np.subtract.at(held, touched, np.tile(key, 3))
            alone = np.unique(touched)
            alone = alone[count[alone] == 1]
        if sum(len(key) for key, _ in rounds) == len(keys):
            table = np.zeros(size, dtype=np.uint8)
            for key, own in reversed(rounds):
                table[own] = 0
                table[own] = prints[key] ^ np.bitwise_xor.reduce(table[slots[:, key]], axis=0)
            return struct.pack("<III", seed, length, segments) + table.tobytes()
    raise RuntimeError("no seed separates the keys")


def holds(stored: bytes, keys: np.ndarray) -> np.ndarray:
    """For each key, whether the filter may hold it; always true for keys it was built from."""
    seed, length, segments = struct.unpack_from("<III", stored)
    table = np.frombuffer(stored, dtype=np.uint8, offset=12)
    slots, prints = _places(keys, seed, length, segments)
    return np.bitwise_xor.reduce(table[slots], axis=0) == prints
