"""Removing passages that repeat across documents, by hashing sentences, lines and word windows.

Every unit (a sentence, or the rest of a line) and every window of as many words as a
passage needs is normalised to its words in lower case and hashed. Of equal ones in the
whole corpus the earliest stays; the others are removed where they form a passage.

A first pass finds what can repeat at all. It takes few hashes of a text: those of its
units, and from each window the least hash of the word groups within, which equal windows
share and neighbouring ones mostly do. A bitmap of the hashes met more than once then tells
the second pass which units and windows to compare.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staymart.llm import hashing

#: Words that a repeated passage needs for its removal.
MIN_WORDS = 25
#: The bitmap has 2 ** MAP_BITS bits. The fuller it is, the more is compared in vain; nothing is missed.
MAP_BITS = 28

_STOPS = np.zeros(256, bool)
_STOPS[[ord(c) for c in ".!?"]] = True


class _Hashed(NamedTuple):
    """Words of some texts, with the first word and the hash of each unit, group and window."""

    first: int
    offsets: np.ndarray
    raw: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    of: np.ndarray
    unit: np.ndarray
    unit_words: np.ndarray
    unit_hash: np.ndarray
    group_hash: np.ndarray
    window: np.ndarray
    window_hash: np.ndarray
    least: np.ndarray


def _sliding(reduce: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """reduce over each `size` neighbouring values, by doubling the reach."""
    reach = 1
    while reach < size:
        step = min(reach, size - reach)
        values = reduce(values[:-step], values[step:])
        reach += step
    return values


def _hashed(texts: pa.Array, size: int) -> Iterator[_Hashed]:
    group = (size + 1) // 2
    for first, raw, offsets in hashing.pieces(texts):
        data = hashing.LOWER[raw]
        starts, ends, of = hashing.word_spans(data, offsets)
        if not len(starts):
            continue
        # A unit ends with a word that ends a sentence, a line or the text.
        newlines = np.concatenate([[0], np.cumsum(data == 10)])
        last = _STOPS[data[ends - 1]]
        last[:-1] |= newlines[starts[1:]] > newlines[ends[:-1]]
        last[of[1:][of[1:] > 0] - 1] = True
        stop = np.flatnonzero(last)
        unit = np.concatenate([[0], stop[:-1] + 1])
        up, down = hashing.powers(len(starts))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashing.span_hashes(data, starts, ends) * up)])

        def digest(at: np.ndarray, upto: np.ndarray, sums: np.ndarray = sums, down: np.ndarray = down) -> np.ndarray:
            return hashing.mix((sums[upto] - sums[at]) * down[at])

        at = np.arange(max(0, len(starts) - group + 1))
        groups = digest(at, at + group)
        text_end = np.repeat(of[1:], np.diff(of))
        window = np.flatnonzero(np.arange(len(starts)) + size <= text_end)
        least = _sliding(np.minimum, groups, size - group + 1)[window] if len(window) else groups[:0]
        yield _Hashed(first, offsets, raw, starts, ends, of, unit, stop - unit + 1, digest(unit, stop + 1), groups, window, digest(window, window + size), least)


def _marks(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of all units, and of the groups that are the least of a window."""
    for batch in batches:
        for h in _hashed(batch["text"], size):
            reach = size - (size + 1) // 2
            # A group is the least of a window if it equals the greatest least of all windows around it.
            most = np.zeros(len(h.group_hash) + reach, np.uint64)
            most[h.window + reach] = h.least
            most = _sliding(np.maximum, most, reach + 1)
            chosen = h.group_hash[most == h.group_hash] if len(h.window) else h.group_hash[:0]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([h.unit_hash, chosen]).view(np.int64))], ["digest"])


def _bitmap(docs: DataFrame, size: int) -> Broadcast:
    """Bits of all hashes that occur more than once."""
    again = docs.select("text").mapInArrow(partial(_marks, size), "digest long").groupBy("digest").count().where("count > 1")
    bit = F.shiftrightunsigned("digest", 64 - MAP_BITS)
    cells = again.groupBy(F.shiftright(bit, 6).alias("cell")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(digest, {64 - MAP_BITS}) & 63 as int))")).alias("bits"))
    found = cells.toArrow()
    bits = np.zeros(1 << (MAP_BITS - 6), np.int64)
    bits[found["cell"].to_numpy()] = found["bits"].to_numpy()
    return docs.sparkSession.sparkContext.broadcast(bits.view(np.uint64))


def _repeats(size: int, bitmap: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Units and windows that may occur more than once."""
    bits = bitmap.value

    def known(hashes: np.ndarray) -> np.ndarray:
        bit = hashes >> np.uint64(64 - MAP_BITS)
        return (bits[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) > 0

    for batch in batches:
        for h in _hashed(batch["text"], size):
            units, windows = known(h.unit_hash), known(h.least)
            word = np.concatenate([h.unit[units], h.window[windows]])
            n_words = np.concatenate([h.unit_words[units], np.full(windows.sum(), size)])
            digest = np.concatenate([h.unit_hash[units], h.window_hash[windows]])
            chars = np.concatenate([[0], np.cumsum((h.raw & 0xC0) != 0x80)])
            text = np.searchsorted(h.of, word, "right") - 1
            base = chars[h.offsets[text]]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(pa.array(text + h.first)),
                    pa.array(word - h.of[text]), pa.array(n_words),
                    pa.array(chars[h.starts[word]] - base), pa.array(chars[h.ends[word + n_words - 1]] - base), pa.array(digest.view(np.int64)),
                ],
                ["doc_id", "word", "n_words", "start", "end", "digest"],
            )


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per passage to remove: doc_id, start, end, n_words, kept_doc_id, kept_start.

    Every run of min_words or more words that also stands earlier in the corpus is removed,
    wherever it starts and ends; so are shorter repeated sentences and lines that together
    have as many words. An occurrence that overlaps the earliest one stays. start and end
    are character offsets in the original text; kept_doc_id and kept_start say where the
    passage's beginning stays, which is its earliest occurrence by doc_id and offset. Null,
    blank and unrepeated texts give no row. Rows that share a doc_id count as one document.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, word long, n_words long, start long, end long, digest long"
    units = docs.select("doc_id", "text").mapInArrow(partial(_repeats, min_words, _bitmap(docs, min_words)), schema)
    place = F.struct("doc_id", "start", "end")
    first = units.groupBy("digest").agg(F.min(place).alias("kept"), F.max(place).alias("last")).where("kept != last")
    elsewhere = ~F.col("doc_id").eqNullSafe(F.col("kept.doc_id")) | (F.col("kept.end") <= F.col("start"))
    again = units.join(first.select("digest", "kept"), "digest").where(elsewhere)
    order = Window.partitionBy("doc_id").orderBy("word", "n_words")
    before = F.max(F.col("word") + F.col("n_words")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        again.withColumn("apart", F.coalesce(F.col("word") > before, F.lit(True)).cast("int"))
        .withColumn("run", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "run")
        .agg(
            F.min("start").alias("start"), F.max("end").alias("end"),
            (F.max(F.col("word") + F.col("n_words")) - F.min("word")).alias("n_words"), F.min_by("kept", F.struct("word", -F.col("n_words"))).alias("kept"),
        )
        .where(F.col("n_words") >= min_words)
        .select("doc_id", "start", "end", "n_words", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.start").alias("kept_start"))
    )
