"""Finding benchmark questions in documents, also with other numbers, names or units.

Texts are reduced to templates: numbers, units and names become typed placeholders. A
capitalised word that starts a sentence may be a name or not, so such texts have two
templates, one for each reading. Windows of template words are hashed and joined to those of the benchmark;
for documents that hit, the replaced values are then checked for consistency. Items shorter
than a window are looked for as a whole.

Few documents are reduced to templates: a first pass finds those that hold two neighbouring
words of a window, which stay as they are in any template.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymart.llm.tables import bind, window_hashes
from staymart.operators.joins import bounded_broadcast
from staymart.session import cut_lineage

#: Template words in a window, and how many of them must be plain words for other values to count.
WINDOW, PLAIN = 12, 6
#: Items of fewer words are everyday phrases that any text may hold; they match nothing.
SHORTEST = 5
#: Units that may follow a number.
UNITS = "km|cm|mm|m|mi|miles|ft|feet|kg|g|lb|lbs|mph|kmh|s|sec|min|minutes|h|hours|days|years|l|ml|usd|eur|dollars|euros|percent"
#: Marks (private-use characters) that start a name, a unit, or a word that may be a name.
NAME, UNIT, MAYBE = "\ue000", "\ue001", "\ue002"


def _words(text: Column) -> Column:
    """Lower-case words without punctuation; names, units and possible names start with their mark."""
    text = F.regexp_replace(F.coalesce(text, F.lit("")), r"(\d)[.,:](?=\d)", "$1")
    text = F.regexp_replace(text, rf"(\d) ?({UNITS})(?![\p{{L}}\p{{N}}])", f"$1 {UNIT}$2")
    text = F.regexp_replace(text, r"([\p{Ll},;] )(\p{Lu}\p{Ll})", f"$1{NAME}$2")
    text = F.regexp_replace(text, rf"(?<![\p{{L}}\p{{N}}{NAME}{UNIT}])(\p{{Lu}}\p{{Ll}})", f"{MAYBE}$1")
    return F.array_remove(F.split(F.lower(text), rf"[^\p{{L}}\p{{N}}{NAME}{UNIT}{MAYBE}]+", -1), "")


def _readings(text: Column) -> Column:
    """The words of a text with possible names as plain words, and with them as names."""

    def reading(mark: str) -> Callable[[Column], Column]:
        return lambda words: F.transform(words, lambda w: F.when(w >= MAYBE, F.concat(F.lit(mark), F.substring(w, 2, 1 << 30))).otherwise(w))

    return bind(_words(text), lambda words: F.array_distinct(F.array(reading("")(words), reading(NAME)(words))))


def _template(word: Column) -> Column:
    return F.when(word < ":", "0").when(word >= NAME, F.substring(word, 1, 1)).otherwise(word)


def _hashed(texts: DataFrame, key: str, kinds: list[tuple[int, bool]]) -> DataFrame:
    """(key, reading, words, size, exact, windows): windows[i] hashes the `size` words from i,
    as they are if exact, else their template."""
    out = texts.select(key, F.posexplode_outer(_readings(F.col("text"))).alias("reading", "words"))

    def table(size: int, exact: bool) -> Column:
        hashes = F.transform("words", lambda w: F.xxhash64(w if exact else _template(w)))
        return F.struct(F.lit(size).alias("size"), F.lit(exact).alias("exact"), window_hashes(hashes, size).alias("windows"))

    return out.select("*", F.inline(F.array(*[table(*kind) for kind in kinds])))


def _slots(words: Column) -> Column:
    return F.filter(words, lambda w: (w < ":") | (w >= NAME))


def _pairs(words: str | Column) -> Column:
    """Hashes of each word with the next."""
    return F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1)))


def _telling_pair(words: Column) -> Column:
    """The hash of the longest two neighbouring words that any text with this window holds; null without any.

    Words with a sigma are left out, as its lower case depends on what follows the word.
    """

    def longest(words: Column) -> Column:
        fixed = lambda i: F.coalesce(F.get(words, i).rlike(r"^[\p{L}&&[^σς]]+$"), F.lit(False))
        pairs = F.transform(_pairs(words), lambda h, i: F.when(fixed(i) & fixed(i + 1), F.struct(F.length(F.get(words, i)) + F.length(F.get(words, i + 1)), h.alias("pair"))))
        return F.array_max(pairs)["pair"]

    return bind(words, longest)


def _item_windows(benchmark: DataFrame) -> DataFrame:
    """(item_id, size, exact, hash, slots, pair) of all windows to look for.

    exact: the window has too few plain words to be told by its template, so its values
    must be the same. Such windows are used for items that have no others.
    """
    kinds = [(size, exact) for size in range(SHORTEST, WINDOW + 1) for exact in (False, True)]
    windows = _hashed(benchmark.select("item_id", "text"), "item_id", kinds).where(F.col("size") == F.least(F.size("words"), F.lit(WINDOW)))
    windows = windows.select("item_id", "words", "size", "exact", F.posexplode("windows").alias("at", "hash")).where(F.col("at") <= F.size("words") - F.col("size"))
    own = F.slice("words", F.col("at") + 1, F.col("size"))
    windows = windows.withColumn("slots", _slots(own)).withColumn("pair", _telling_pair(own))
    windows = windows.where(F.col("exact") == (F.col("size") - F.size("slots") < PLAIN))
    least = F.min("exact").over(Window.partitionBy("item_id"))
    return windows.withColumn("least", least).where(F.col("exact") == F.col("least")).select("item_id", "size", "exact", "hash", "slots", "pair").distinct()


def _holding(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The documents that hold one of the pairs of neighbouring words."""
    plain = F.split(F.lower("text"), r"[^\p{L}\p{N}]+", -1)
    met = docs.select("doc_id", F.explode(bind(plain, _pairs)).alias("pair")).join(bounded_broadcast(pairs), "pair", "left_semi")
    return docs.join(bounded_broadcast(cut_lineage(met.select("doc_id").distinct())), "doc_id", "left_semi")


def _hits(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """(doc_id, reading, size, exact, at, hash) where a document has the hash of one of the windows."""
    # At most two rows for each size up to WINDOW.
    kinds = sorted(map(tuple, windows.select("size", "exact").distinct().collect())) or [(WINDOW, False)]
    hashes = bounded_broadcast(windows.select("size", "exact", "hash").distinct())
    starts = _hashed(docs, "doc_id", kinds).select("doc_id", "reading", "size", "exact", F.posexplode_outer("windows").alias("at", "hash"))
    return starts.join(hashes, ["size", "exact", "hash"], "left_semi")


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, n_windows,
    first_word, changed.

    A window counts if it matches the item's template and its values are consistent: equal
    values of the item are equal in the document and different ones differ. changed says
    that every match has other values than the item: the question was re-parameterised.
    Items of SHORTEST words or more are found, those shorter than a window as a whole; an
    item with few plain words is found only with its own values. Null texts match nothing;
    item texts that are alike all match. Repeated rows count once, other columns are ignored.
    """
    windows = cut_lineage(_item_windows(benchmark))
    texts, told, others = docs.select("doc_id", "text"), windows.where("pair is not null"), windows.where("pair is null")
    hits = _hits(_holding(texts, told.select("pair").distinct()), told)
    if not others.isEmpty():
        hits = hits.unionByName(_hits(texts, others))
    hits = cut_lineage(hits)
    # Only documents that hit are read again for the values behind their placeholders.
    texts = texts.join(bounded_broadcast(hits.select("doc_id").distinct()), "doc_id", "left_semi")
    places = hits.groupBy("doc_id").agg(F.collect_set(F.struct("reading", "size", "exact", "at", "hash")).alias("places"))

    def value(readings: Column) -> Callable[[Column], Column]:
        words = lambda p: F.slice(F.get(readings, p["reading"]), p["at"] + 1, p["size"])
        return lambda p: F.struct(p["size"], p["exact"], p["hash"], p["at"], _slots(words(p)).alias("values"))

    found = bind(_readings(F.col("text")), lambda readings: F.transform("places", value(readings)))
    values = texts.join(places, "doc_id").select("doc_id", F.inline(found).alias("size", "exact", "hash", "at", "values"))
    met = values.join(bounded_broadcast(windows), ["size", "exact", "hash"]).where(F.size("values") == F.size("slots"))
    same_pattern = F.transform("slots", lambda v: F.array_position("slots", v)) == F.transform("values", lambda v: F.array_position("values", v))
    return (
        met.where(F.when(F.col("exact"), F.col("slots") == F.col("values")).otherwise(same_pattern))
        .groupBy("doc_id", "item_id")
        .agg(
            F.countDistinct("at").alias("n_windows"),
            F.min("at").cast("long").alias("first_word"),
            F.min(F.col("slots") != F.col("values")).alias("changed"),
        )
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item was found."""
    found = cut_lineage(leaks(docs, benchmark).select("doc_id").distinct())
    return docs.join(bounded_broadcast(found), "doc_id", "left_anti").select(*docs.columns)
