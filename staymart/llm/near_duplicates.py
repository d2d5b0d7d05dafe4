"""Near-duplicate documents by MinHash with tensored banding.

A table key joins one partial key from each of two small collections, so SIDE partial keys
a collection give SIDE * SIDE tables: only 2 * SIDE * ROWS minhashes are computed where
plain banding needs SIDE * SIDE * 2 * ROWS.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.llm import hashing
from staymart.llm.linking import link, sharing
from staymart.session import cut_lineage

#: Partial keys in a collection, and minhashes in a partial key. A pair of similarity 0.8
#: shares a table with probability 1 - 2 * 0.36^12, over 0.99999.
SIDE, ROWS = 12, 2
WORDS = 5
SIMILARITY = 0.8


def _sketch(words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys = [], []
        for _, data, offsets in hashing.pieces(batch["text"]):
            shingles, begin = hashing.word_shingles(data, offsets, words)
            sizes += [len(np.unique(shingles[a:b])) for a, b in zip(begin, begin[1:], strict=False)]
            low = hashing.min_hashes(shingles, begin, 2 * SIDE * ROWS)
            keys.append(np.stack([hashing.joined(low[:, k * ROWS : (k + 1) * ROWS], k) for k in range(2 * SIDE)], 1))
        flat = pa.array(np.concatenate(keys).ravel()) if keys else pa.array([], pa.int64())
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * 2 * SIDE, pa.int32()), flat)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["id"], pa.array(sizes, pa.int64()), lists], ["doc_id", "id", "n_shingles", "keys"])


def near_duplicates(docs: DataFrame, words: int = WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Two documents are linked when the sets of their windows of `words` words (A-Z in lower
    case) have at least the given Jaccard similarity; a document with fewer words has one
    window. component_id is the smallest doc_id reachable by links. Null and blank texts
    have no windows and are linked with nothing. Repeated rows are linked like any copies.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("id"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, id long, n_shingles long, keys array<long>"
    sketches = cut_lineage(texts.mapInArrow(partial(_sketch, words), schema))

    partial_keys = sketches.where("n_shingles > 0").select("id", F.posexplode("keys").alias("k", "part"))
    shared = partial_keys.groupBy("part").agg(F.min("id").alias("x"), F.max("id").alias("y")).where("x != y").select("part")
    both = (
        partial_keys.join(shared, "part")
        .groupBy("id")
        .agg(*[F.collect_set(F.when(side, F.col("part"))).alias(name) for name, side in (("left", F.col("k") < SIDE), ("right", F.col("k") >= SIDE))])
    )
    tables = both.withColumn("l", F.explode("left")).select("id", "l", F.explode("right").alias("r")).select("id", F.xxhash64("l", "r").alias("key"))
    shingler = partial(hashing.word_shingles, size=words)
    groups = link(sharing(cut_lineage(tables)), texts.select("id", "text"), shingler, similarity)

    of = sketches.join(groups.withColumnRenamed("node", "id"), "id", "left")
    lone = F.when(F.col("n_shingles") == 0, F.struct(F.lit(1), F.xxhash64("doc_id"))).otherwise(F.struct(F.lit(0), F.coalesce("component", "id")))
    of = of.select("doc_id", "n_shingles", lone.alias("set"))
    first = of.groupBy("set").agg(F.min("doc_id").alias("component_id"))
    return of.join(first, "set").select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
