"""Near-duplicate vectors by descent along a neighbour graph.

Vectors that are almost equal first collapse into cells, so that a large group of copies
costs one node. Every cell then keeps a list of its nearest cells. Each round, the cells on
one list or pointing to the same cell are compared with each other, as neighbours of
neighbours are likely neighbours, and closer ones replace farther ones. A list that holds
nothing but near duplicates may hide more of them: it grows to twice its length. Distances
during the descent are estimated from 256-bit sketches; links are checked on the vectors.
When the lists settle, a sample is compared with all cells, and if too many links were
missed, the descent goes on with longer lists.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymart.operators.graph import connected_components
from staymart.operators.joins import bounded_broadcast
from staymart.session import cut_lineage

SIMILARITY = 0.9
#: Cells on a list at first.
NEIGHBOURS = 8
#: Vectors within this angle of a cell's own are part of it; any two of them are linked.
RADIUS = 0.1
#: Cells that are compared with all others to measure recall, and the least share of links to be found.
AUDITED, RECALL = 1000, 0.95
#: Rows compared with each other in a sorted run, and members of a cell or list that meet at a time.
RUN, MET = 512, 64
BITS = 256
_SKETCH = ["s0", "s1", "s2", "s3"]


def _unit(column: pa.Array) -> np.ndarray:
    """Vectors of equal length, scaled to length 1 in double precision."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _sketched(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    planes = np.random.default_rng(7).standard_normal((size, BITS))
    for batch in batches:
        if len(batch):
            bits = np.packbits(_unit(batch["v"]) @ planes > 0, axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, bits.T.copy())], [*batch.schema.names, *_SKETCH])


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to each cell the one it joins, itself if none; radius covers all that a cell has taken in."""
    for whole in batches:
        for start in range(0, len(whole), RUN):
            batch = whole.slice(start, RUN)
            unit, radius, ids = _unit(batch["v"]), batch["radius"].to_numpy().copy(), batch["id"].to_numpy()
            angles = np.arccos(np.clip(unit @ unit.T, -1, 1))
            free, cell = np.ones(len(ids), bool), ids.copy()
            for i in np.flatnonzero((angles + radius <= RADIUS).sum(1) > 1):
                if free[i]:
                    free[i] = False
                    near = free & (angles[i] + radius <= RADIUS)
                    cell[near], free[near] = ids[i], False
                    radius[i] = max(radius[i], (angles[i] + radius)[near].max(initial=0))
            names = batch.schema.names
            columns = [pa.array(radius) if n == "radius" else pa.array(cell) if n == "cell" else batch[n] for n in names]
            yield pa.RecordBatch.from_arrays(columns, names)


def _closest(ids: np.ndarray, sketches: np.ndarray, k: np.ndarray, worst: np.ndarray, fresh: np.ndarray) -> tuple[np.ndarray, ...]:
    """(row, other row, distance) of those at most k others that are nearer to a row than its worst neighbour."""
    bits = sketches.view(np.uint64)
    far = np.bitwise_count(bits[:, None] ^ bits[None]).sum(2, dtype=np.int32)
    far[(ids[:, None] == ids[None]) | ~(fresh[:, None] | fresh[None])] = BITS + 1
    order = np.argsort(far, axis=1, kind="stable")
    found = np.take_along_axis(far, order, 1)
    row, place = np.nonzero((found < worst[:, None]) & (np.arange(len(ids)) < k[:, None]))
    return row, order[row, place], found[row, place]


_ENTRY = "id long, near long, far int, k int"


def _first_lists(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nearest rows within short runs of sorted sketches."""
    for whole in batches:
        for start in range(0, len(whole), RUN // 4):
            batch = whole.slice(start, RUN // 4)
            ids, n = batch["id"].to_numpy(), len(batch)
            sketches = np.stack([batch[s].to_numpy() for s in _SKETCH], 1)
            row, other, far = _closest(ids, sketches, np.full(n, k), np.full(n, BITS + 1), np.ones(n, bool))
            yield pa.RecordBatch.from_arrays([ids[row], ids[other], far, np.full(len(row), k, np.int32)], ["id", "near", "far", "k"])


def _local_join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares those that meet at a cell with each other."""
    for batch in batches:
        lists = batch["met"]
        flat, ends, out = lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py(), []
        fields = {f: flat.field(f).to_numpy(zero_copy_only=False) for f in ("id", "k", "worst", "fresh")}
        sketches = np.stack([flat.field(s).to_numpy() for s in _SKETCH], 1)
        for a, b in zip(ends, ends[1:], strict=False):
            ids, k = fields["id"][a:b], fields["k"][a:b]
            row, other, far = _closest(ids, sketches[a:b], k, fields["worst"][a:b], fields["fresh"][a:b])
            out.append((ids[row], ids[other], far, k[row]))
        if out:
            yield pa.RecordBatch.from_arrays([np.concatenate(x) for x in zip(*out, strict=True)], ["id", "near", "far", "k"])


def _ranked(entries: DataFrame, limit: int) -> DataFrame:
    """The k nearest of every list; lists full of near duplicates grow."""
    entries = entries.groupBy("id", "near").agg(F.min("far").alias("far"), F.max("k").alias("k"), F.min("fresh").alias("fresh"))
    own = Window.partitionBy("id")
    placed = entries.withColumns({"k": F.max("k").over(own), "place": F.row_number().over(own.orderBy("far", "near"))}).where("place <= k")
    close = F.count_if(F.col("far") <= limit).over(own)
    return placed.withColumns({"full": close >= F.col("k")}).withColumn("k", F.when(F.col("full"), 2 * F.col("k")).otherwise(F.col("k"))).drop("place")


def _descend(cells: DataFrame, entries: DataFrame, limit: int) -> DataFrame:
    """Lists that hardly change any more by comparing neighbours of neighbours."""
    while True:
        entries = cut_lineage(_ranked(entries, limit))
        rows, fresh, full = entries.agg(F.count("*"), F.count_if("fresh"), F.count_if("full")).first()
        if not fresh or (not full and 50 * fresh < rows):
            return entries
        lists = entries.groupBy("id").agg(F.max("k").alias("k"), F.when(F.count("*") >= F.max("k"), F.max("far")).otherwise(BITS + 1).alias("worst"))
        both = entries.select(F.col("id").alias("at"), F.col("near").alias("id"), "fresh")
        both = both.unionByName(entries.select(F.col("near").alias("at"), "id", "fresh")).groupBy("at", "id").agg(F.max("fresh").alias("fresh"))
        # Whoever stands on very many lists is met by some of them at a time.
        crowds = bounded_broadcast(both.groupBy("at").agg(F.ceil(F.count("*") / MET).alias("parts")).where("parts > 1"))
        part = F.pmod(F.xxhash64("id", F.lit(fresh)), F.coalesce("parts", F.lit(1)))
        met = both.join(crowds, "at", "left").select("id", "fresh", F.xxhash64("at", part).alias("place"))
        met = met.join(cells.select("id", *_SKETCH).join(lists, "id"), "id")
        met = met.groupBy("place").agg(F.collect_list(F.struct("id", "k", "worst", "fresh", *_SKETCH)).alias("met")).where(F.size("met") > 1)
        found = met.select("met").mapInArrow(_local_join, _ENTRY).withColumn("fresh", F.lit(True))
        entries = entries.select("id", "near", "far", "k", F.lit(False).alias("fresh")).unionByName(found)


def _distance(angle: float, deviations: int) -> int:
    """Differing bits in the sketches of vectors at this angle, so many standard deviations above the mean."""
    share = angle / math.pi
    return round(BITS * share + deviations * math.sqrt(BITS * share * (1 - share)))


def _cosine(a: str, b: str) -> Column:
    def dot(x: str, y: str) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p.cast("double") * q.cast("double")), F.lit(0.0), lambda total, z: total + z)

    return dot(a, b) / (F.sqrt(dot(a, a)) * F.sqrt(dot(b, b)))


def _against(sample: np.ndarray, ids: np.ndarray, similarity: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own = batch["id"].to_numpy()
        row, k = np.nonzero(_unit(batch["v"]) @ sample.T >= similarity) if len(batch) else (own, own)
        apart = own[row] != ids[k]
        yield pa.RecordBatch.from_arrays([own[row][apart], ids[k][apart]], ["id", "near"])


def recall(cells: DataFrame, entries: DataFrame, similarity: float) -> float:
    """Share of the links of AUDITED cells, chosen by a hash, that the lists hold; 1 without links."""
    sample = cells.select("id", "v").orderBy(F.xxhash64("id")).limit(AUDITED).toArrow().combine_chunks()
    if not len(sample):
        return 1.0
    of, ids = _unit(sample["v"].combine_chunks()), sample["id"].to_numpy()
    true = cells.select("id", "v").mapInArrow(partial(_against, of, ids, similarity), "id long, near long")
    true = true.select(F.least("id", "near").alias("id"), F.greatest("id", "near").alias("near")).distinct()
    held = entries.select(F.least("id", "near").alias("id"), F.greatest("id", "near").alias("near"), F.lit(1).alias("held")).distinct()
    total, found = true.join(held, ["id", "near"], "left").agg(F.count("*"), F.count("held")).first()
    return found / total if total else 1.0


def _compared(similarity: float) -> object:
    """Links between some members of two cells: (id, n, a, b)."""

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        left = rows["left"].to_numpy(zero_copy_only=False).astype(bool)
        ids, unit = rows["id"].to_numpy(), _unit(rows["v"].combine_chunks())
        linked = unit[left] @ unit[~left].T >= similarity
        ids = np.concatenate([ids[left], ids[~left]])
        n = np.concatenate([linked.sum(1), linked.sum(0)])
        return pa.table({"id": ids[n > 0], "n": n[n > 0], "a": np.full((n > 0).sum(), rows["a"][0].as_py()), "b": np.full((n > 0).sum(), rows["b"][0].as_py())})

    compare.__annotations__ = {"rows": pa.Table, "return": pa.Table}
    return compare


def near_duplicate_vectors(vectors: DataFrame, similarity: float = SIMILARITY, neighbours: int = NEIGHBOURS) -> DataFrame:
    """One row per vector (vec_id, embedding): vec_id, n_links, component_id, kept.

    Two vectors are linked when the cosine of the angle between them, in double precision, is
    at least `similarity` (over 0.8). n_links counts the others that a vector is linked with,
    and component_id is the smallest vec_id that links reach. No link is false; a few may be
    missed, at most 5 percent of those of the audited sample. Vectors that are null, empty,
    zero or hold null or non-finite components link with nothing, nor do those shorter than
    the longest vector. Repeated rows are linked like any copies.
    """
    v = F.col("embedding")
    sound = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    size = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    sound = F.coalesce(sound & (F.size(v) == size), F.lit(False))
    rows = cut_lineage(vectors.select(F.monotonically_increasing_id().alias("id"), "vec_id", F.when(sound, v).alias("v")))
    kind = rows.schema["v"].dataType.simpleString()
    columns = f"id long, v {kind}, radius double, cell long, {', '.join(s + ' long' for s in _SKETCH)}"
    cells = rows.where("v is not null").select("id", "v", F.lit(0.0).alias("radius"), F.col("id").alias("cell")).mapInArrow(partial(_sketched, size), columns)

    members = None
    for key in _SKETCH[:3]:  # almost equal vectors are neighbours in the order of most sketches
        merged = cut_lineage(cells.repartitionByRange(key, "id").sortWithinPartitions(key, "id").mapInArrow(_collapsed, columns))
        step = merged.select(F.col("id").alias("was"), F.col("cell"))
        members = step.withColumnRenamed("was", "id") if members is None else members.withColumnRenamed("cell", "was").join(step, "was").select("id", "cell")
        cells = merged.where("cell = id")
    members = cut_lineage(members)

    # Up to `near` most links lie in the sketches, and up to `limit` all but one in a thousand.
    near, limit = _distance(math.acos(similarity), 1), _distance(math.acos(similarity) + 2 * RADIUS, 3)
    entries = None
    for key in _SKETCH[1:]:
        run = cells.select("id", *_SKETCH).repartitionByRange(key, "id").sortWithinPartitions(key, "id").mapInArrow(partial(_first_lists, neighbours), _ENTRY)
        entries = run if entries is None else entries.unionByName(run)
    entries = _descend(cells, entries.withColumn("fresh", F.lit(True)), near)
    while recall(cells, entries, similarity) < RECALL:
        entries = _descend(cells, entries.select("id", "near", "far", (2 * F.col("k")).alias("k"), F.lit(True).alias("fresh")), near)

    sizes = members.groupBy("cell").agg(F.count("*").alias("size"))
    full = cells.select("id", "v", "radius").join(sizes.withColumnRenamed("cell", "id"), "id")
    pairs = entries.where(F.col("far") <= limit).select(F.least("id", "near").alias("a"), F.greatest("id", "near").alias("b")).distinct()
    for side in "ab":
        pairs = pairs.join(full.select(*[F.col(c).alias(c + "_" + side if c != "id" else side) for c in full.columns]), side)
    angle, reach, most = F.acos(F.least(F.lit(1.0), "cosine")), F.col("radius_a") + F.col("radius_b"), math.acos(similarity)
    pairs = pairs.withColumn("cosine", _cosine("v_a", "v_b")).withColumn("all", F.when(reach == 0, F.col("cosine") >= similarity).otherwise(angle + reach <= most - 1e-7))
    pairs = cut_lineage(pairs.where(F.col("all") | ((reach > 0) & (angle - reach <= most + 1e-7))).select("a", "b", "size_a", "size_b", "all"))

    # Cells that are linked only in part are compared member by member, some of each at a time.
    unsure = pairs.where("not all").withColumns({"parts_a": F.ceil(F.col("size_a") / RUN), "parts_b": F.ceil(F.col("size_b") / RUN)})
    sides = []
    for own, other in ("ab", "ba"):
        part = F.pmod(F.xxhash64("id"), F.col(f"parts_{own}")).alias(f"part_{own}")
        each = F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"parts_{other}") - 1)).alias(f"part_{other}")
        sides.append(unsure.join(members.withColumnRenamed("cell", own), own).select("a", "b", "id", F.lit(own == "a").alias("left"), part, each))
    met = sides[0].unionByName(sides[1]).join(rows.select("id", "v"), "id")
    partly = cut_lineage(met.groupBy("a", "b", "part_a", "part_b").applyInArrow(_compared(similarity), "id long, n long, a long, b long"))

    sure = pairs.where("all")
    more = sure.select(F.col("a").alias("cell"), F.col("size_b").alias("n")).unionByName(sure.select(F.col("b").alias("cell"), F.col("size_a").alias("n")))
    more = sizes.select("cell", (F.col("size") - 1).alias("n")).unionByName(more).groupBy("cell").agg(F.sum("n").alias("n_cell"))
    groups = connected_components(sure.select("a", "b").unionByName(partly.select("a", "b").distinct()), "a", "b")
    more = more.join(groups.withColumnRenamed("node", "cell"), "cell", "left").withColumn("component", F.coalesce("component", "cell"))
    out = rows.select("id", "vec_id").join(members.join(more, "cell"), "id", "left").join(partly.groupBy("id").agg(F.sum("n").alias("n_own")), "id", "left")
    out = cut_lineage(out.select("vec_id", (F.coalesce("n_cell", F.lit(0)) + F.coalesce("n_own", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component")))
    first = out.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return out.join(first, "component").select("vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
