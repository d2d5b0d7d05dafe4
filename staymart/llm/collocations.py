"""Mining phrases whose words stand together far more often than chance would have it.

Counts come from suffix trees that are never built whole. A suffix is the text from one word
on, cut after as many words as a phrase may have and before the first pair or triple of words
that is too rare to be part of any result. Suffixes are split vertically: those that start with the
same prefix go to the same group, a prefix being one word, or more where one word alone would
exceed the memory budget of a group. Each group builds its subtree from the counted suffixes,
its leaves, and adds up their totals towards the root: a node's total is the count of its phrase.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymart.llm import hashing
from staymart.session import cut_lineage

#: Suffixes that a group may hold.
BUDGET = 1_000_000
#: Longest phrase in words, and the times that a phrase must occur.
MAX_WORDS, MIN_COUNT = 5, 100
#: Hashes counted at a time in a task.
MERGED = 1_000_000
#: Phrases returned for each language.
TOP = 2000
#: The filter of frequent words, pairs and triples has 2 ** FILTER_BITS bits. The fuller it is, the
#: longer are the suffixes that travel; no phrase is missed.
FILTER_BITS = 26

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAP = _BREAK.copy()
_GAP[[0x20, 0x09]] = True


class _Text(NamedTuple):
    """Words of some texts: their hashes, and for how many words on the piece of text goes on."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    of: np.ndarray
    words: np.ndarray
    left: np.ndarray


class _Plan(NamedTuple):
    """What may be frequent, which prefixes are too frequent for one group, and how many groups there are."""

    bits: np.ndarray
    hot: np.ndarray
    groups: int

    def frequent(self, hashes: np.ndarray) -> np.ndarray:
        bit = hashes >> np.uint64(64 - FILTER_BITS)
        return (self.bits[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) > 0

    def too_large(self, hashes: np.ndarray) -> np.ndarray:
        return np.isin(_short(hashes), self.hot)

    def pairs(self, t: _Text) -> np.ndarray:
        """Whether a word and the next may be part of a frequent phrase."""
        own = self.frequent(t.words)
        return own & _later(own, 1) & (t.left > 1) & self.frequent(_longer(t.words, t.words, 2))


def _short(hashes: np.ndarray) -> np.ndarray:
    """What counts are kept for: the upper half of the hash, as they only serve to rule phrases out."""
    return (hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _later(flags: np.ndarray, places: int) -> np.ndarray:
    return np.concatenate([flags[places:], np.zeros(places, bool)])[: len(flags)]


def _texts(batch: pa.RecordBatch) -> Iterator[_Text]:
    """Words between breaks, with the language mixed into their hashes."""
    salts = batch["salt"].to_numpy().view(np.uint64)
    for first, raw, offsets in hashing.pieces(batch["text"]):
        data = hashing.LOWER[raw]
        starts, ends, of = hashing.word_spans(data, offsets, _GAP)
        if not len(starts):
            continue
        words = hashing.mix(hashing.span_hashes(data, starts, ends) ^ np.repeat(salts[first : first + len(of) - 1], np.diff(of)))
        breaks = np.concatenate([[0], np.cumsum(_BREAK[data])])
        last = np.concatenate([breaks[starts[1:]] > breaks[ends[:-1]], [True]])
        last[of[1:][of[1:] > 0] - 1] = True
        stops = np.flatnonzero(last)
        left = stops[np.searchsorted(stops, np.arange(len(starts)))] + 1 - np.arange(len(starts))
        yield _Text(first, data, starts, ends, of, words, left)


def _longer(hashes: np.ndarray, words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of `size` words from each place, from those of one word less."""
    following = np.concatenate([words[size - 1 :], np.zeros(size - 1, np.uint64)])[: len(words)]
    return hashing.mix(hashes * _STEP + following)


def _counted(found: Iterator[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct hashes with their counts, for some MERGED hashes at a time."""
    held: list[np.ndarray] = []
    for hashes in found:
        held.append(hashes)
        if sum(map(len, held)) >= MERGED:
            yield np.unique(np.concatenate(held), return_counts=True)
            held = []
    if held:
        yield np.unique(np.concatenate(held), return_counts=True)


_COUNTS = pa.schema([("lang", pa.string()), ("key", pa.int32()), ("n", pa.int64())])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and pairs by hash, and rows without hash with the words of each language."""
    for batch in batches:
        totals = np.zeros(len(batch), np.int64)

        def found(batch: pa.RecordBatch = batch, totals: np.ndarray = totals) -> Iterator[np.ndarray]:
            for t in _texts(batch):
                totals[t.first : t.first + len(t.of) - 1] = np.diff(t.of)
                yield _short(t.words)
                yield _short(_longer(t.words, t.words, 2)[t.left > 1])

        for key, n in _counted(found()):
            yield pa.RecordBatch.from_arrays([pa.nulls(len(key), pa.string()), pa.array(key), pa.array(n)], schema=_COUNTS)
        langs = pa.table({"lang": batch["lang"], "n": totals}).group_by("lang").aggregate([("n", "sum")]).combine_chunks()
        yield from pa.table([langs["lang"], pa.nulls(len(langs), pa.int32()), langs["n_sum"]], schema=_COUNTS).to_batches()


def _count_triples(plan: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of three words in a row of which both pairs may be frequent."""

    def found(t: _Text) -> np.ndarray:
        pair = plan.value.pairs(t)
        return _short(_longer(_longer(t.words, t.words, 2), t.words, 3)[pair & _later(pair, 1)])

    for key, n in _counted(found(t) for batch in batches for t in _texts(batch)):
        yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(n)], ["key", "n"])


def _merged(found: Iterator[tuple[np.ndarray, pa.RecordBatch]]) -> Iterator[pa.RecordBatch]:
    """Rows with equal hashes added up, for about MERGED / 2 rows at a time."""
    keys, rows = [], []

    def merge() -> Iterator[pa.RecordBatch]:
        _, first, which = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        table = pa.Table.from_batches(rows)
        n = np.bincount(which, table["n"].to_numpy(), len(first)).astype(np.int64)
        yield from table.take(pa.array(first)).set_column(4, "n", pa.array(n)).combine_chunks().to_batches()

    for key, row in found:
        keys.append(key)
        rows.append(row)
        if sum(map(len, keys)) >= MERGED // 2:
            yield from merge()
            keys, rows = [], []
    if keys:
        yield from merge()


def _suffixes(plan: Broadcast, max_words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counted suffixes with the group that their prefix belongs to; equal ones may come in several rows."""
    return _merged(_each_suffix(plan.value, max_words, batches))


def _each_suffix(p: _Plan, max_words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
    for batch in batches:
        for t in _texts(batch):
            pair, length = p.pairs(t), p.frequent(t.words).astype(np.int64)
            triple = pair & _later(pair, 1) & p.frequent(_longer(_longer(t.words, t.words, 2), t.words, 3))
            h, prefix, hot = t.words, t.words, p.too_large(t.words)
            root, goes_on = 1 + hot, pair
            for size in range(2, max_words + 1):
                h = np.where(goes_on, _longer(h, t.words, size), h)
                length += goes_on
                prefix = np.where(hot & goes_on, h, prefix)
                hot = hot & goes_on & p.too_large(h)
                root += hot
                goes_on = goes_on & _later(triple, size - 2)
            at = np.flatnonzero(length)
            key, first, n = np.unique(h[at], return_index=True, return_counts=True)
            at = at[first]
            which = np.repeat(np.arange(len(at)), length[at])
            word = at[which] + np.arange(len(which)) - np.repeat(np.cumsum(length[at]) - length[at], length[at])
            text = np.searchsorted(t.of, at, "right") - 1 + t.first
            group = ((prefix[at] >> np.uint64(32)) * np.uint64(p.groups)) >> np.uint64(32)
            yield key, pa.RecordBatch.from_arrays(
                [
                    pa.array(group.astype(np.int32)), batch["lang"].take(pa.array(text)),
                    hashing.joined_words(t.data, t.starts[word], t.ends[word], which, len(at)), pa.array(root[at].astype(np.int32)), pa.array(n),
                ],
                ["group", "lang", "phrase", "root", "n"],
            )


def _subtree(min_count: int, max_words: int) -> Callable[[pa.Table], pa.Table]:
    """Frequent nodes of a group's subtree, and those above its prefixes, whose totals are only a part."""

    def build(leaves: pa.Table) -> pa.Table:
        leaves = leaves.select(["lang", "phrase", "root", "n"])
        depth = pc.add(pc.count_substring(leaves["phrase"], " "), 1)
        level, out = leaves.slice(0, 0), []
        for size in range(max_words, 0, -1):
            nodes = pa.concat_tables([level, leaves.filter(pc.equal(depth, size))])
            nodes = nodes.group_by(["lang", "phrase"]).aggregate([("root", "max"), ("n", "sum")])
            nodes = nodes.select(["lang", "phrase", "root_max", "n_sum"]).rename_columns(leaves.column_names)
            out.append(nodes.filter(pc.or_(pc.greater_equal(nodes["n"], min_count), pc.greater(nodes["root"], size))))
            level = nodes.set_column(1, "phrase", pc.replace_substring_regex(nodes["phrase"], r" [^ ]*$", ""))
        return pa.concat_tables(out).select(["lang", "phrase", "n"])

    return build


def _bits(keys: DataFrame) -> np.ndarray:
    """A bit for every key; at most 2 ** FILTER_BITS / 64 rows reach the driver."""
    bit = F.shiftrightunsigned("key", 32 - FILTER_BITS)
    one = F.expr(f"shiftleft(1L, shiftrightunsigned(key, {32 - FILTER_BITS}) & 63)")
    found = keys.groupBy(F.shiftright(bit, 6).alias("cell")).agg(F.bit_or(one).alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bits[found["cell"].to_numpy()] = found["bits"].to_numpy()
    return bits.view(np.uint64)


def phrase_counts(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, budget: int = BUDGET) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, n) of all phrases with min_count occurrences or more, single words
    included, and (lang, n) with all words of each language.

    See `collocations` for what words are. No more than about `budget` suffixes meet in a
    group, however frequent a word is.
    """
    sc = docs.sparkSession.sparkContext
    lang = F.coalesce(docs["lang"], F.lit("und"))
    rows = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("salt"), docs["text"].alias("text"))
    counts = rows.mapInArrow(_count, "lang string, key int, n long").groupBy("lang", "key").agg(F.sum("n").alias("n"))
    counts = cut_lineage(counts.where((F.col("n") >= min_count) | F.col("key").isNull()))
    totals, frequent = counts.where("key is null").select("lang", "n"), counts.where("key is not null")

    n = totals.agg(F.sum("n")).first()[0] or 0
    limit = max(budget // 8, n // 100_000)

    def hot(found: DataFrame) -> np.ndarray:
        """Prefixes that are dealt out by one word more: 100,000 of each length at most."""
        return found.where(F.col("n") > limit).select("key").toArrow()["key"].to_numpy()

    plan = _Plan(_bits(frequent), hot(frequent), 1 + 2 * n // budget)
    triples = rows.mapInArrow(partial(_count_triples, sc.broadcast(plan)), "key int, n long").groupBy("key").agg(F.sum("n").alias("n"))
    triples = cut_lineage(triples.where(F.col("n") >= min_count))
    plan = sc.broadcast(plan._replace(bits=plan.bits | _bits(triples), hot=np.concatenate([plan.hot, hot(triples)])))

    schema = "group int, lang string, phrase string, root int, n long"
    leaves = rows.mapInArrow(partial(_suffixes, plan, max_words), schema)
    nodes = leaves.groupBy("group").applyInArrow(_subtree(min_count, max_words), "lang string, phrase string, n long")
    return nodes.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count), totals


def _part(words: str, start: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(
    docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, top: int = TOP, budget: int = BUDGET
) -> DataFrame:
    """The top phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase has 2 to max_words words that stand in a row at least min_count times (a), A-Z in
    lower case, without a mark `.,;:!?` or line break between them; words end at spaces and
    tabs. Cut in two, its parts occur l and r times; with n words in the language, a * n /
    (l * r) says how much more often than by chance they meet. score is a thousand times
    that, rounded down, for the cut where it is least (of equal ones, the first). Phrases that
    only ever occur within one longer phrase are left out. Ties rank by a, then by phrase.
    Texts without language count as `und`; null and empty texts have no words; repeated rows
    count each time.
    """
    counts, totals = phrase_counts(docs, max_words, min_count, budget)
    counts = cut_lineage(counts)
    phrases = counts.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1)
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select(
        "lang", "phrase", "a", "k", F.size("words").alias("size"),
        _part("words", 1, F.col("k")).alias("left"), _part("words", F.col("k") + 1, F.size("words")).alias("right"),
    )
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cut_lineage(cuts.join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]))

    # A phrase within a longer one that is as frequent is also within one a single word longer.
    within = cuts.where("k = size - 1 and l = a").select("lang", F.col("left").alias("phrase"))
    within = within.unionByName(cuts.where("k = 1 and r = a").select("lang", F.col("right").alias("phrase"))).distinct()
    score = F.expr("(1000 * cast(a as decimal(18, 0)) * cast(n as decimal(16, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    scored = cuts.join(totals, "lang").withColumn("score", score)
    best = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("best")).join(within, ["lang", "phrase"], "left_anti")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.select("lang", "phrase", "best.*").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
