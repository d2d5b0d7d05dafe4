"""Finding stretches of text in which the same words come round again and again.

A run is a stretch of words that repeats itself with some period at least twice. Two places
`period` words apart then agree over at least `period` words, so some group of words that
starts at a multiple of a fixed step stands at both places. Such groups are indexed, pairs of
equal ones within a document are the seeds, and every seed is extended along its diagonal
(places the same number of words apart) as far as the words agree. Seeds that an extension
of the same diagonal has covered are not extended again.

Long periods guarantee long agreements, so they are sought by long groups. That keeps the
number of seeds in proportion to the text even where one word fills a whole document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staymart.llm import hashing

#: Words that a run must have at least; it must also hold its period twice.
MIN_WORDS = 12
#: Pairs of places handled at a time.
SEEDS = 2_000_000


class _Words(NamedTuple):
    """Words of several texts in a row: names[k][i] tells apart the groups of 2**k words from i."""

    names: list[np.ndarray]
    text: np.ndarray
    begin: np.ndarray
    end: np.ndarray


def _named(words: np.ndarray, of: np.ndarray) -> _Words:
    sizes = np.diff(of)
    names, reach = [words], 1
    while 2 * reach <= sizes.max(initial=0):
        last = names[-1]
        names.append(hashing.mix(last * np.uint64(0x9E3779B97F4A7C15) + np.concatenate([last[reach:], np.zeros(reach, np.uint64)])))
        reach *= 2
    return _Words(names, np.repeat(np.arange(len(sizes)), sizes), np.repeat(of[:-1], sizes), np.repeat(of[1:], sizes))


def _agree(w: _Words, a: np.ndarray, b: np.ndarray, back: bool) -> np.ndarray:
    """How many words agree from places a < b of the same text on, or before them."""
    n = np.zeros(len(a), np.int64)
    for k in range(len(w.names) - 1, -1, -1):
        size = 1 << k
        x, y = (a - n - size, b - n - size) if back else (a + n, b + n)
        inside = x >= w.begin[a] if back else y + size <= w.end[b]
        at = np.flatnonzero(inside)
        n[at[w.names[k][x[at]] == w.names[k][y[at]]]] += size
    return n


def _seeds(w: _Words, level: int, step: int, low: int, high: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, lags) of equal groups of 2**level words, low to high - 1 words apart, the first at a multiple of step."""
    size, n = 1 << level, len(w.text)
    at = np.arange(n)
    at = at[(at + size <= w.end) & (w.end - w.begin >= 2 * low)]
    order = at[np.argsort(w.names[level][at], kind="stable")]
    name = w.names[level][order]
    group = np.cumsum(np.concatenate([[0], name[1:] != name[:-1]])) if len(name) else name
    index = group * n + order
    # A group of words that does not come again in the text seeds nothing.
    again = np.concatenate([(name[1:] == name[:-1]) & (w.text[order[1:]] == w.text[order[:-1]]), [False]]) if len(name) else name > 0
    first = again & (order % step == 0)
    place, base = order[first], group[first] * n
    wide = max(1, SEEDS // max(1, len(place)))
    for lag in range(low, high, wide):
        begin = np.searchsorted(index, base + np.minimum(place + lag, w.end[place]))
        count = np.searchsorted(index, base + np.minimum(place + min(high, lag + wide), w.end[place])) - begin
        k = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - begin, count)
        a = np.repeat(place, count)
        yield a, order[k] - a


def _runs(w: _Words, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, period) of every run, in that order, as word numbers over all texts."""
    found = [np.zeros((0, 3), np.int64)]
    # Places `lag` words apart agree over max(min_words - lag, lag) words at least, so over half.
    # Such a stretch holds a whole group that starts at a multiple of step, and as no group is
    # shorter than a step, neighbouring seeds of a diagonal leave no word between them.
    half = max(1, (min_words + 1) // 2)
    level = half.bit_length() - 1
    step, low = half - (1 << level) + 1, 1
    longest = int((w.end - w.begin).max(initial=0))
    while 2 * low <= longest:
        high = (4 << level) - 1
        for place, lag in _seeds(w, level, step, low, high):
            order = np.lexsort((place, lag))
            place, lag = place[order], lag[order]
            # Up to where the seed before has covered this diagonal.
            covered = np.concatenate([[-1], np.where((lag[1:] == lag[:-1]) & (w.text[place[1:]] == w.text[place[:-1]]), place[:-1] + step, -1)])[: len(place)]
            place, lag = place[place > covered], lag[place > covered]
            start = place - _agree(w, place, place + lag, back=True)
            end = place + lag + _agree(w, place, place + lag, back=False)
            long = end - start >= np.maximum(min_words, 2 * lag)
            found.append(np.stack([start[long], end[long], lag[long]], 1))
        low, level = max(low, high), level + 1
        step = 1 << level
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # Multiples of a period give the same stretch again.
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    start, end, period = runs[new].T
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _scan(min_words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in hashing.pieces(batch["text"]):
            starts, ends, of = hashing.word_spans(data, offsets)
            w, n = _named(hashing.span_hashes(data, starts, ends), of), len(offsets) - 1
            start, end, period = _runs(w, min_words)
            change = np.zeros(len(starts) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, end, -1)
            kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
            text = w.text[start]
            rows = pa.StructArray.from_arrays([pa.array(start - of[text]), pa.array(end - start), pa.array(period)], fields=list(_RUN))
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(n + 1)), pa.int32()), rows)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(first, n), pa.array(np.diff(of)), lists, hashing.joined_words(data, starts[kept], ends[kept], w.text[kept], n)],
                ["doc_id", "n_words", "runs", "collapsed"],
            )


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per document: doc_id, n_words, runs, collapsed.

    runs lists (start, length, period), in words from 0, of every run in the order of start
    and period. A run is as long as it can be, has at least min_words words and at least
    twice its period, which is its smallest one. collapsed is the text's words joined by
    single spaces, less those that a run repeats after its first period. Case and marks
    count. Null, empty and blank texts have no words, no runs and an empty collapsed text.
    Repeated rows are treated one by one. Words are told apart by 64-bit hashes.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(partial(_scan, min_words), schema)
