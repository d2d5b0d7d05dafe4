"""Removing lines that nearly repeat another line, by MinHash over character shingles.

Distinct lines get a MinHash signature, banding finds candidates, those whose signatures are
alike are compared on their full sets of shingles, and of each connected group one line stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.llm import hashing
from staymart.llm.linking import alike, link
from staymart.session import cut_lineage

#: Characters in a shingle.
SHINGLE = 8
#: Keys of a signature and minhashes in a key: a pair of similarity 0.8 meets with probability 0.995.
BANDS, ROWS = 10, 4
SIMILARITY = 0.8
#: Shorter lines have too few shingles to be similar and only count as copies when equal.
MIN_CHARS = 20


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in hashing.pieces(batch["line"]):
            shingles, begin = hashing.char_shingles(data, offsets, SHINGLE)
            low = hashing.min_hashes(shingles, begin, BANDS * ROWS)
            keys = np.stack([hashing.joined(low[:, k * ROWS : (k + 1) * ROWS], k) for k in range(BANDS)], 1)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(begin)) * BANDS, pa.int32()), pa.array(keys.ravel()))
            marks = [pa.array(hashing.packed(low[:, k : k + 16])) for k in (0, 16)]
            yield pa.RecordBatch.from_arrays([batch["id"].slice(first, len(begin) - 1), *marks, lists], ["id", "s", "t", "keys"])


def duplicate_lines(docs: DataFrame, similarity: float = SIMILARITY, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row per line to remove: doc_id, line_no, kept_doc_id, kept_line_no.

    Equal lines and lines linked by a chain of similar ones form a group, of which the
    first line by doc_id and line number stays. Similar: Jaccard similarity of the sets of
    8-character shingles. Lines under min_chars are grouped only with equal ones, and those
    without a letter or digit (blank lines, brackets, rules) are layout and stay. Null texts
    and empty tables give no rows.
    Repeated rows of one doc_id count as one document. Lines are told apart by 64-bit hashes.
    """
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line"))
    long = F.length("line") >= min_chars
    lines = lines.where(long | F.col("line").rlike(r"[\p{L}\p{N}]")).withColumn("id", F.xxhash64("line"))
    sketches = cut_lineage(lines.where(long).select("id", "line").mapInArrow(_sketch, "id long, s long, t long, keys array<long>"))
    texts = lines.where(long).select("id", F.col("line").alias("text"))
    groups = link(alike(sketches), texts, partial(hashing.char_shingles, size=SHINGLE), similarity)

    of = lines.select("id", "doc_id", "line_no").join(groups.withColumnRenamed("node", "id"), "id", "left")
    of = of.select("doc_id", "line_no", F.coalesce("component", "id").alias("group"))
    first = of.groupBy("group").agg(F.min(F.struct("doc_id", "line_no")).alias("kept"), F.count("*").alias("n")).where("n > 1")
    return (
        of.join(first, "group")
        .where(F.struct("doc_id", "line_no") != F.col("kept"))
        .select("doc_id", "line_no", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.line_no").alias("kept_line_no"))
    )


def without_lines(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """Documents less the lines listed in `removed` (doc_id, line_no); documents left blank go.

    Documents without a removed line keep their text byte for byte; n_chars follows the
    text where the table has it.
    """
    gone = removed.groupBy("doc_id").agg(F.collect_set("line_no").alias("_gone")).withColumnRenamed("doc_id", "_of")
    joined = docs.join(gone, F.col("doc_id") == F.col("_of"), "left")
    flags = F.map_from_arrays("_gone", F.transform("_gone", lambda _: F.lit(True)))
    left = F.filter(F.split("text", "\n", -1), lambda _, i: F.coalesce(F.element_at(flags, i), F.lit(False)) == F.lit(False))
    text = F.when(F.col("_of").isNull(), F.col("text")).otherwise(F.concat_ws("\n", left))
    out = joined.withColumn("text", text).where(F.col("_of").isNull() | F.col("text").rlike(r"[^ \t-\r]"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_of").isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return out.select(*docs.columns)
