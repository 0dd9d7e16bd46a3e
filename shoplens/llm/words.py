"""Words of many texts at once, as positions in one byte buffer, and hashes of their letters."""

from __future__ import annotations

import numpy as np

# White space that ends a word: space, tab and the line characters up to carriage return.
SPACES = np.zeros(256, bool)
SPACES[[32, *range(9, 14)]] = True

# Odd 64-bit multipliers that spread letters over hash tables.
SPREAD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in ``data``, and each row's offsets into the words."""
    if not data.size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    space = SPACES[data]
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:], after[:-1] = space[:-1], space[1:]
    before[offsets[:-1][offsets[:-1] < len(data)]] = True
    after[offsets[1:][offsets[1:] > 0] - 1] = True
    starts = np.flatnonzero(~space & before)
    return starts, np.flatnonzero(~space & after) + 1, np.searchsorted(starts, offsets)


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """At every position the next eight bytes as one number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))


def first_bytes(numbers: np.ndarray, count: np.ndarray | int) -> np.ndarray:
    """The first ``count`` bytes, 0 to 8, of each eight-byte number."""
    masks = np.array([(1 << (8 * k)) - 1 for k in range(9)], np.uint64)
    return numbers & masks[count]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word from its first 24 bytes, its last eight and its length."""
    view, size = eight_bytes(data), ends - starts
    out = size.astype(np.uint64) * SPREAD[3]
    for k in range(3):
        at = np.minimum(starts + 8 * k, len(data))
        out ^= first_bytes(view[at], np.clip(size - 8 * k, 0, 8)) * SPREAD[k]
        out ^= out >> np.uint64(29)
    last = np.maximum(ends - 8, starts)
    out = (out ^ first_bytes(view[last], ends - last)) * SPREAD[0]
    return out ^ (out >> np.uint64(32))
