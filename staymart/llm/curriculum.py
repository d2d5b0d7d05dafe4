"""Mixing sources to target weights along a time-varying curriculum.

Each source gets a token target. Its documents, in a fixed pseudo-random order, are taken
whole until the target is met, a second time where the target exceeds the source. The
source's weight rises or falls during training; inverting the integral of that schedule
turns a token offset within the source into a training position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Slices of each source's pseudo-random order, so that no task sorts a whole source.
ORDER_BITS = 12


def token_count(text: Column) -> Column:
    """Number of white-space separated words; null texts have none."""
    after_gap = F.regexp_count(text, F.lit(r"[ \t-\r][^ \t-\r]"))
    return F.coalesce(after_gap + text.rlike(r"^[^ \t-\r]").cast("int"), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: Sequence[float], slopes: Sequence[float], budget: float, cap: float) -> DataFrame:
    """Token target of each source; `sizes` has one row per source (source, source_size).

    Weights and slopes repeat over the sources in code point order, null last. The sources
    share budget times all tokens by weight. None gets more than cap times its own size:
    the level at which the rest share the excess is found by ranking sources by the
    level that fills them. Runs in one task over one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    by_fill = Window.orderBy("fill", F.col("source").asc_nulls_last())

    def pick(values: Sequence[float]) -> Column:
        return F.get(F.array(*[F.lit(float(v)) for v in values]), F.pmod(F.row_number().over(order) - 1, F.lit(len(values))))

    ranked = (
        sizes.withColumns({"weight": pick(weights), "slope": pick(slopes)})
        .withColumn("fill", cap * F.col("source_size") / F.col("weight"))
        .withColumns(
            {
                # Were this source and all after it left unfilled, they would share at this level.
                "level": (
                    F.sum("source_size").over(Window.partitionBy()) * budget
                    - F.coalesce(F.sum(cap * F.col("source_size")).over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
                )
                / F.sum("weight").over(by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)),
            }
        )
    )
    filled = F.max(F.when(F.col("level") > F.col("fill"), F.col("fill"))).over(Window.partitionBy())
    level = F.max(F.when(filled.isNull() | (F.col("fill") > filled), F.col("level"))).over(Window.partitionBy())
    return ranked.select(
        "source", "source_size", "slope",
        F.least(cap * F.col("source_size"), F.coalesce(level, F.lit(float("inf"))) * F.col("weight")).alias("target"),
    )


def position_at(share: Column, slope: Column) -> Column:
    """Time in [0, 1] by which a source has supplied `share` of its tokens.

    The source's weight runs linearly from 1 - slope to 1 + slope, so by time t it has
    supplied t + slope * (t^2 - t); this is the root of that in t.
    """
    start = 1 - slope
    return F.when(F.abs(slope) < 1e-9, share).otherwise((F.sqrt(start * start + 4 * slope * share) - start) / (2 * slope))


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    slopes: Sequence[float] = (-0.5, 0.0, 0.5),
    budget: float = 1.5,
    cap: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """Adds size, source_size, target, taken and positions to every document.

    taken counts the tokens that the mix takes: the size times the number of training
    positions, which is 0, 1 or more but never above cap. positions lists when in
    training, from 0 to 1, each copy comes. Empty and null texts have size 0 and are
    never taken; a null source is a source of its own; repeated rows are taken one by one.
    Columns of docs named like an added one are replaced. Reruns agree.
    """
    added = ("size", "source_size", "target", "taken", "positions")
    row = F.struct(*[docs[c] for c in docs.columns if c not in added])
    mark = F.xxhash64(F.lit(seed), docs["doc_id"])
    sized = docs.select(
        row.alias("row"), docs["source"].alias("source"), token_count(docs["text"]).alias("size"), mark.alias("mark"),
        F.shiftrightunsigned(mark, 64 - ORDER_BITS).cast("int").alias("slice"),
    )
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    plan = targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, slopes, budget, cap)
    starts = slices.withColumn("slice_start", F.coalesce(F.sum("slice_size").over(before), F.lit(0))).alias("s")
    plan = starts.join(plan.alias("p"), F.expr("s.source <=> p.source")).select(
        F.col("s.source").alias("of"), F.col("slice").alias("at"), "slice_start", "source_size", "slope", "target"
    )
    within = Window.partitionBy("source", "slice").orderBy("mark", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (
        sized.withColumn("upto", F.sum("size").over(within))
        .join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("at")))
        .withColumn("middle", F.col("slice_start") + F.col("upto") - F.col("size") / 2)
    )
    total = F.col("source_size")
    passes = F.when(total > 0, F.floor(F.col("target") / total)).otherwise(0).cast("int")
    copies = F.when(F.col("size") > 0, passes + (F.col("middle") < F.col("target") - passes * total).cast("int")).otherwise(0)


    def position(copy: Column) -> Column:
        share = F.least(F.lit(1.0), (copy * total + F.col("middle")) / F.col("target"))
        return position_at(share, F.col("slope"))

    positions = F.when(copies > 0, F.transform(F.sequence(F.lit(0), copies - 1), position))
    return placed.select(
        "row.*", "size", "source_size", "target",
        (F.col("size") * copies).alias("taken"),
        F.coalesce(positions, F.array().cast("array<double>")).alias("positions"),
    )


def in_training_order(mixed: DataFrame) -> DataFrame:
    """One row per taken copy, range-sorted by its training position."""
    return mixed.withColumn("position", F.explode("positions")).drop("positions").orderBy("position", "doc_id")


def by_first_position(mixed: DataFrame) -> DataFrame:
    """The documents range-sorted by when training first meets them; those not taken come last."""
    return mixed.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")
