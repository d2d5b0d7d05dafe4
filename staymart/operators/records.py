"""Reassembly of multi-line records from numbered lines.

A record opens at a header line and runs over the following lines of the same file
up to the next header. The owning header of each line is the latest header at or
before it. Lines are cut into fixed blocks of line numbers per file. A small summary,
one row per block, tells in which block the record lies that is open where a block
begins; so each line goes straight to the block of its header, and the lines' text is
shuffled once. No task needs more than the records that open in one block, however
large a file is, and the result depends only on the line numbers, not on how the input
was split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staymart.config import REVIEW_BLOCK_LINES


def owning_header(lines: DataFrame, header_flag: str, block_lines: int = REVIEW_BLOCK_LINES) -> DataFrame:
    """Add ``header_no``, the line number of the header owning each line, and ``block``, that header's block.

    ``lines`` needs ``file``, ``line_no`` and the boolean column ``header_flag``. Before a
    file's first header, ``header_no`` is NULL and ``block`` the line's own. The result is
    partitioned by file and block.
    """
    blocked = lines.withColumn("_own", F.floor(F.col("line_no") / F.lit(block_lines)).cast("long")).withColumn(
        "_hdr", F.when(F.col(header_flag), F.col("line_no"))
    )
    summary = blocked.groupBy("file", "_own").agg(F.min("_hdr").alias("_first"), F.max("_hdr").alias("_last"))
    earlier = Window.partitionBy("file").orderBy("_own").rowsBetween(Window.unboundedPreceding, -1)
    opened = F.floor(F.max("_last").over(earlier) / F.lit(block_lines)).cast("long")
    summary = summary.select(F.col("file").alias("_file"), F.col("_own").alias("_block"), "_first", opened.alias("_opened"))
    # One row per block of thousands of lines: small beside the lines.
    joined = blocked.join(
        F.broadcast(summary), (blocked["file"] == summary["_file"]) & (blocked["_own"] == summary["_block"]), "left"
    )
    home = F.when(F.col("line_no") >= F.col("_first"), F.col("_own")).otherwise(F.coalesce("_opened", "_own"))
    within = Window.partitionBy("file", "block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    placed = joined.withColumn("block", home).drop("_own", "_file", "_block", "_first", "_opened")
    return placed.withColumn("header_no", F.last("_hdr", ignorenulls=True).over(within)).drop("_hdr")


def assemble(lines: DataFrame, text: str, header_flag: str, block_lines: int = REVIEW_BLOCK_LINES) -> DataFrame:
    """One row per header: ``file``, ``block``, ``line_no`` of the header, ``header`` text and ``body`` lines.

    ``body`` holds the texts of the following lines in line order. Lines owned by no
    header are dropped. The result is partitioned by file and block: grouping it by file,
    block and line number needs no shuffle.
    """
    owned = owning_header(lines.select("file", "line_no", text, header_flag), header_flag, block_lines)
    owned = owned.where(F.col("header_no").isNotNull())
    grouped = owned.groupBy("file", "block", "header_no").agg(
        F.array_sort(F.collect_list(F.struct(F.col("line_no"), F.col(text).alias("t")))).alias("_parts")
    )
    return grouped.select(
        "file",
        "block",
        F.col("header_no").alias("line_no"),
        F.col("_parts")[0]["t"].alias("header"),
        F.transform(F.slice("_parts", 2, F.greatest(F.size("_parts") - 1, F.lit(0))), lambda p: p["t"]).alias("body"),
    )
