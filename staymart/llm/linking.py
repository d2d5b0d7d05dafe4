"""Grouping near-duplicate texts that share hash buckets.

Buckets only say which texts may be alike. Texts connected through buckets form a cluster,
whose members meet in one task, or in several of bounded size, and are compared on their
full sets of shingles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymart.llm import hashing
from staymart.operators.graph import connected_components
from staymart.operators.joins import bounded_broadcast
from staymart.session import cut_lineage

#: Characters that meet in one task; the members of a larger cluster meet block by block.
BLOCK_CHARS = 8_000_000
#: Minhashes of 32 that may differ between signatures that are alike. Texts of similarity 0.8 that
#: share a bucket differ in more once in a million pairs, texts of similarity 0.1 in no more once in 2,000.
MOST_UNLIKE = 16

Shingler = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def similar_links(sets: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Pairs that connect all sets linked by a Jaccard similarity of at least `similarity`.

    The sets similar to the most central one join it first, so that many near copies need no
    comparison with each other. Every other set meets all sets through an index of their
    elements; of the pairs that are similar, only those that join two groups are returned.
    """
    sizes = np.array([len(s) for s in sets])
    values, flat = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(flat, kind="stable")
    lists = np.searchsorted(flat[order], np.arange(len(values) + 1))
    owner, begin = owner[order], np.cumsum(sizes) - sizes
    group, out = np.arange(len(sets)), []

    def similar(common: np.ndarray, k: int) -> np.ndarray:
        return np.flatnonzero((common > 0) & (common * 100 >= round(similarity * 100) * (sizes + sizes[k] - common)))

    spread = np.concatenate([[0], np.cumsum(np.diff(lists)[flat])])
    centre = int(np.argmax((spread[begin + sizes] - spread[begin]) / np.maximum(sizes, 1)))
    inside = np.zeros(len(values), bool)
    inside[flat[begin[centre] : begin[centre] + sizes[centre]]] = True
    shared = np.concatenate([[0], np.cumsum(inside[flat])])
    near = similar(shared[begin + sizes] - shared[begin], centre)
    out += [(centre, int(j)) for j in near if j != centre]
    group[near] = group[centre]
    for k in np.flatnonzero(group != group[centre]):
        own = flat[begin[k] : begin[k] + sizes[k]]
        # Positions of all owners of the elements of set k.
        lengths = lists[own + 1] - lists[own]
        at = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths - lists[own], lengths)
        for j in similar(np.bincount(owner[at], minlength=len(sets)), k):
            if group[j] != group[k]:
                out.append((int(j), int(k)))
                group[group == group[k]] = group[j]
    return out


def _compare(shingler: Shingler, similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def links(rows: list[tuple[int, np.ndarray]]) -> Iterator[tuple[int, int]]:
        rows = list(dict(rows).items())
        if len(rows) > 1:
            for j, k in similar_links([s for _, s in rows], similarity):
                yield rows[j][0], rows[k][0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, rows, out = None, [], []
        for batch in batches:
            places, ids = batch["place"].to_pylist(), batch["id"].to_pylist()
            for first, data, offsets in hashing.pieces(batch["text"]):
                shingles, begin = shingler(data, offsets)
                for k in range(len(offsets) - 1):
                    if places[first + k] != place:
                        out += links(rows)
                        place, rows = places[first + k], []
                    rows.append((ids[first + k], np.unique(shingles[begin[k] : begin[k + 1]])))
            yield pa.RecordBatch.from_pydict({"a": [a for a, _ in out], "b": [b for _, b in out]}, pa.schema([("a", pa.int64()), ("b", pa.int64())]))
            out = []
        out += links(rows)
        yield pa.RecordBatch.from_pydict({"a": [a for a, _ in out], "b": [b for _, b in out]}, pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    return run


def _shared_buckets(tables: DataFrame) -> DataFrame:
    """(key, low) of the buckets with several texts; low is the smallest id."""
    least = tables.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low != high")
    return bounded_broadcast(cut_lineage(least.select("key", "low")))


def sharing(tables: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect all texts of a bucket; `tables` has (key, id)."""
    return tables.join(_shared_buckets(tables), "key").where("id != low").select(F.col("low").alias("a"), F.col("id").alias("b"))


def _unlike(one: str, other: str) -> Column:
    """How many of the minhashes in two signatures differ."""

    def count(name: str) -> str:
        x = f"({one}.{name} ^ {other}.{name})"
        # The lowest of each four bits is set where any of them differs.
        return f"bit_count(({x} | shiftright({x}, 1) | shiftright({x}, 2) | shiftright({x}, 3)) & 1229782938247303441L)"

    return F.expr(f"{count('s')} + {count('t')}")


def alike(sketches: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect the texts of each bucket whose signatures are alike.

    `sketches` has (id, s, t, keys): a signature in two numbers and the text's buckets. Texts
    that meet by chance are not connected, so clusters do not grow together as the corpus
    grows. Those unlike the first of their bucket are compared with all others in it.
    """
    tables = sketches.select("id", "s", "t", F.explode("keys").alias("key"))
    met = cut_lineage(tables.join(_shared_buckets(tables), "key").distinct())
    first, rest = met.where("id = low"), met.where("id != low")
    near = _unlike("x", "y") <= MOST_UNLIKE
    starred = rest.alias("x").join(first.alias("y"), F.expr("x.key = y.key")).select("x.*", near.alias("near"))
    starred = cut_lineage(starred)
    others = starred.where("not near").alias("x").join(starred.alias("y"), F.expr("x.key = y.key and x.id != y.id")).where(near)
    pairs = starred.where("near").select(F.col("low").alias("a"), F.col("id").alias("b"))
    return pairs.unionByName(others.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")))


def link(pairs: DataFrame, texts: DataFrame, shingler: Shingler, similarity: float) -> DataFrame:
    """(node, component) over the ids whose texts are similar; others are not returned.

    `pairs` has (a, b), ids that may be similar; `texts` has (id, text) and may repeat an id.
    Texts connected through pairs form a cluster, in which every similar pair counts,
    whatever the cluster's size.
    """
    clusters = connected_components(pairs, "a", "b").withColumnRenamed("node", "id")
    found = texts.join(bounded_broadcast(cut_lineage(clusters)), "id")
    members = cut_lineage(found.groupBy("id", "component").agg(F.max("text").alias("text")))
    sizes = members.groupBy("component").agg(F.ceil(F.sum(F.length("text")) / BLOCK_CHARS).cast("int").alias("blocks"))
    mine, other = F.pmod("id", "blocks"), F.explode(F.sequence(F.lit(0), F.greatest(F.col("blocks") - 1, F.lit(0))))
    met = (
        members.join(bounded_broadcast(sizes), "component")
        .select("id", "text", "component", mine.alias("mine"), other.alias("other"))
        .select("id", "text", F.xxhash64("component", F.least("mine", "other"), F.greatest("mine", "other")).alias("place"))
        .repartition("place")
        .sortWithinPartitions("place")
    )
    links = met.mapInArrow(_compare(shingler, similarity), "a long, b long")
    return connected_components(links, "a", "b")
