"""Hashing the words, windows and characters of many texts at once with numpy.

All functions work on the bytes of a column of texts as Arrow holds them: one buffer and
the offset at which each text starts. A null text is an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time, so that the working arrays stay small; a longer text is one piece.
PIECE = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(2024).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Random odd factors, one for each minhash.
FACTORS = np.random.default_rng(2025).integers(0, 2**31, 128, dtype=np.uint32) * np.uint32(2) + np.uint32(1)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def pieces(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, bytes, offsets) for runs of texts of about PIECE bytes."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(ends, ends[at] + PIECE, "right")) - 1)
        yield at, data[ends[at] : ends[upto]], ends[at : upto + 1] - ends[at]
        at = upto


@cache
def _all_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_STEP), -1, 2**64))
    with np.errstate(over="ignore"):
        return np.cumprod(np.full(n, _STEP)), np.cumprod(np.full(n, inverse))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd step and of its inverse, for sums from which any range can be cut."""
    up, down = _all_powers(1 << max(20, n.bit_length()))
    return up[:n], down[: n + 1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all output bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges; equal ranges hash alike wherever they stand."""
    up, down = powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * up, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_spans(data: np.ndarray, offsets: np.ndarray, gap: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of words, and for every text the number of its first word."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~gap[data]
    first = inside[1:] & ~inside[:-1]
    last = inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    both = cuts[inside[cuts] & inside[cuts + 1]]  # a text ends and the next begins within a run
    first[both] = last[both] = True
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    return starts, ends, np.searchsorted(starts, offsets)


def joined_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, text: np.ndarray, n: int) -> pa.Array:
    """n texts of the given words, joined by single spaces; text numbers the one that each word goes to."""
    last = np.concatenate([text[1:] != text[:-1], [True]])[: len(text)]
    lengths = ends - starts + ~last
    upto = np.cumsum(lengths)
    at = np.arange(upto[-1] if len(upto) else 0) + np.repeat(starts - upto + lengths, lengths)
    out = data[np.minimum(at, max(0, len(data) - 1))]
    out[upto[~last] - 1] = 32
    offsets = np.concatenate([[0], upto])[np.searchsorted(text, np.arange(n + 1))].astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), n, [None, pa.py_buffer(offsets), pa.py_buffer(out)]).cast(pa.string())


def word_shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of `size` words, A-Z in lower case, and each text's first window.

    A text with fewer words has one window of all its words.
    """
    data = LOWER[data]
    starts, ends, of = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    count = np.diff(of)
    windows = np.where(count > 0, np.maximum(count - size + 1, 1), 0)
    begin = np.concatenate([[0], np.cumsum(windows)])
    at = np.arange(begin[-1]) - np.repeat(begin[:-1] - of[:-1], windows)
    upto = np.repeat(of[1:], windows)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    h = np.zeros(len(at), np.uint64)
    for k in range(size):
        h = h * _STEP + np.where(at + k < upto, padded[at + k], np.uint64(k))
    return mix(h), begin


def char_shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of `size` code points; a shorter text has one window."""
    chars = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    of = np.searchsorted(chars[:-1], offsets)
    count = np.diff(of)
    windows = np.where(count > 0, np.maximum(count - size + 1, 1), 0)
    begin = np.concatenate([[0], np.cumsum(windows)])
    at = np.arange(begin[-1]) - np.repeat(begin[:-1] - of[:-1], windows)
    upto = np.minimum(at + size, np.repeat(of[1:], windows))
    return span_hashes(data, chars[at], chars[upto]), begin


def min_hashes(shingles: np.ndarray, begin: np.ndarray, n: int) -> np.ndarray:
    """(texts, n) minima of the shingles' hashes, one for each of n factors; 0 for a text without any.

    Multiplying by another random factor puts the hashes in another order, so that two
    texts' minima agree as often as their sets do, whatever the other minima are.
    """
    out = np.zeros((len(begin) - 1, n), np.uint64)
    full = np.flatnonzero(np.diff(begin))
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    for k in range(n if len(full) else 0):
        out[full, k] = np.minimum.reduceat(high * FACTORS[k], begin[:-1][full])
    return out


def joined(columns: np.ndarray, salt: int) -> np.ndarray:
    """One key for each row of hashes."""
    h = np.full(len(columns), salt + 1, np.uint64)
    for k in range(columns.shape[1]):
        h = mix(h * _STEP + columns[:, k])
    return h.view(np.int64)


def packed(columns: np.ndarray) -> np.ndarray:
    """Four bits of each of up to 16 hashes, side by side in one number for each row."""
    h = np.zeros(len(columns), np.uint64)
    for k in range(columns.shape[1]):
        h = (h << np.uint64(4)) | (mix(columns[:, k]) >> np.uint64(60))
    return h.view(np.int64)
