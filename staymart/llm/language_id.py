"""Language identification in two levels with linear support vector machines.

One-versus-one machines first tell language families apart, then the languages within the
family. All work on the relative frequencies of hashed letter trigrams of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staymart.llm import hashing
from staymart.operators.joins import bounded_broadcast
from staymart.session import cut_lineage

#: Families of related languages; any other language is a family of its own.
FAMILIES = {
    **dict.fromkeys(("en", "de", "nl", "sv", "da", "no"), "germanic"),
    **dict.fromkeys(("fr", "es", "it", "pt", "ca", "ro"), "romance"),
    **dict.fromkeys(("ru", "uk", "pl", "cs", "bg", "sr"), "slavic"),
}
#: Buckets for trigrams.
SIZE = 4096
#: Documents per language that the machines learn from.
PER_LANGUAGE = 300
#: Weight of the penalty on large weights, and gradient steps in training.
PENALTY, STEPS = 0.01, 200

_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The bucket of the trigram that starts at each byte; letters in lower case, the rest as spaces.

    Spaces follow the end of every text, so that no text has a part in another's trigrams.
    """
    x = _LETTERS[data]
    accented = np.concatenate([[False], data[:-1] == 0xC3]) & (data >= 0x80) & (data < 0x9F)
    x = np.concatenate([x + 32 * accented.astype(np.uint8), [32, 32]]).astype(np.uint32)
    second, third = x[1:-1].copy(), x[2:].copy()
    ends = offsets[1:][np.diff(offsets) > 0]
    second[ends - 1] = third[ends - 1] = 32
    third[np.maximum(ends - 2, 0)] = 32
    return ((x[:-2] * 65537 + second * 8191 + third * 131) * np.uint32(2654435761)) >> np.uint32(20)


def _features(texts: pa.Array) -> np.ndarray:
    """Relative frequencies of the trigrams of each text."""
    rows = []
    for _, data, offsets in hashing.pieces(texts):
        grams = _trigrams(data, offsets)
        rows += [np.bincount(grams[a:b], minlength=SIZE) / max(1, b - a) for a, b in zip(offsets, offsets[1:], strict=False)]
    return np.array(rows)


def _separated(x: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and intercept of the linear support vector machine that tells the sides 1 and -1 apart.

    Minimises the squared hinge loss by accelerated gradient steps on features of equal spread.
    """
    spread = x.std(0)
    scale = np.divide(1, spread, out=np.zeros_like(spread), where=spread > 0)
    z = np.hstack([x * scale, np.ones((len(x), 1))])
    share = np.where(side > 0, 0.5 / max(1, (side > 0).sum()), 0.5 / max(1, (side < 0).sum()))
    v = np.ones(z.shape[1])
    for _ in range(20):  # the largest curvature sets the length of a step
        v = z.T @ (share * (z @ v))
        v /= np.linalg.norm(v)
    step = 1 / (2.2 * np.linalg.norm(z.T @ (share * (z @ v))) + PENALTY)
    w = ahead = np.zeros(z.shape[1])
    for k in range(STEPS):
        short = np.maximum(0, 1 - side * (z @ ahead))
        new = ahead - step * (PENALTY * ahead - 2 * z.T @ (share * side * short))
        ahead, w = new + k / (k + 3) * (new - w), new
    return w[:-1] * scale, float(w[-1])


def _fit(rows: pa.Table) -> pa.Table:
    """One machine from its texts, in an order that does not depend on how they arrived."""
    rows = rows.sort_by([("h", "ascending"), ("text", "ascending")]).combine_chunks()
    weights, intercept = _separated(_features(rows["text"].combine_chunks()), rows["side"].to_numpy().astype(float))
    return pa.table({"machine": rows["machine"].slice(0, 1), "weights": [weights.tolist()], "intercept": [intercept]})


def train(labelled: DataFrame, per_language: int = PER_LANGUAGE, families: dict = FAMILIES) -> list[tuple[str, str, bool, np.ndarray, float]]:
    """The machines as (positive class, negative class, between families, weights, intercept).

    Learns from at most per_language texts of each language, chosen by a hash of doc_id.
    """
    known = labelled.where("text is not null and lang is not null").select("doc_id", "lang", F.xxhash64("doc_id").alias("h"))
    order = Window.partitionBy("lang").orderBy("h")
    chosen = known.withColumn("k", F.row_number().over(order)).where(F.col("k") <= per_language).select("doc_id")
    texts = labelled.join(bounded_broadcast(cut_lineage(chosen)), "doc_id", "left_semi").where("text is not null and lang is not null")
    texts = cut_lineage(texts.select("lang", "text", F.xxhash64("doc_id").alias("h")))
    langs = sorted(r[0] for r in texts.select("lang").distinct().collect())
    family = {lang: families.get(lang, lang) for lang in langs}
    for lang in langs:  # a family with one language here goes by that language's name
        if list(family.values()).count(family[lang]) == 1:
            family[lang] = lang

    tasks = [(yes, no, family, True) for yes, no in combinations(sorted(set(family.values())), 2)]
    tasks += [(yes, no, {x: x for x in langs}, False) for yes, no in combinations(langs, 2) if family[yes] == family[no]]
    sides = [(k, lang, 1 if of[lang] == yes else -1) for k, (yes, no, of, _) in enumerate(tasks) for lang in langs if of[lang] in (yes, no)]
    if not tasks:
        return [(x, x, False, np.zeros(SIZE), 1.0) for x in langs[:1]]
    # Every machine is fitted in a task of its own; the sides have a row per machine and language.
    sides = labelled.sparkSession.createDataFrame(sides, "machine int, lang string, side int")
    fitted = texts.join(F.broadcast(sides), "lang").groupBy("machine").applyInArrow(_fit, "machine int, weights array<double>, intercept double")
    return [(*tasks[r["machine"]][:2], tasks[r["machine"]][3], np.array(r["weights"]), r["intercept"]) for r in fitted.orderBy("machine").collect()]


def _winner(classes: list[str], margins: dict[tuple[str, str], np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
    """The class with most confidence against all others, and its least confidence against one."""
    least = np.ones((len(classes), n))
    for (yes, no), margin in margins.items():
        sure = 1 / (1 + np.exp(-2 * np.clip(margin, -20, 20)))
        for name, p in ((yes, sure), (no, 1 - sure)):
            k = classes.index(name)
            least[k] = np.minimum(least[k], p)
    return least.argmax(0), least.max(0)


def _predict(machines: list, families: dict, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    langs = sorted({x for yes, no, between, *_ in machines for x in (yes, no) if not between})
    groups = sorted({x for yes, no, between, *_ in machines for x in (yes, no) if between} | {families.get(x, x) for x in langs})
    members = {g: [x for x in langs if families.get(x, x) == g] or [g] for g in groups}
    for batch in batches:
        for at, data, offsets in hashing.pieces(batch["text"]):
            n, sizes = len(offsets) - 1, np.diff(offsets)
            grams, full = _trigrams(data, offsets), np.flatnonzero(sizes)
            margins = []
            for *_, weights, intercept in machines:
                margin = np.zeros(n)
                if len(full):
                    margin[full] = np.add.reduceat(weights[grams], offsets[:-1][full]) / sizes[full] + intercept
                margins.append(margin)
            named = {level: {(m[0], m[1]): x for m, x in zip(machines, margins, strict=True) if m[2] == level and m[0] != m[1]} for level in (True, False)}
            family, sure = _winner(groups, named[True], n)
            lang, score = np.empty(n, object), np.zeros(n)
            for k, group in enumerate(groups):
                own = members[group]
                best, within = _winner(own, {p: x for p, x in named[False].items() if p[0] in own}, n)
                mine = family == k
                lang[mine] = np.array(own, object)[best[mine]]
                score[mine] = sure[mine] * within[mine]
            unknown = ~batch["letters"].slice(at, n).to_numpy(zero_copy_only=False).astype(bool)
            lang[unknown], score[unknown] = "und", 0.0
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(at, n), pa.array(lang, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])


def identify(docs: DataFrame, machines: list, families: dict = FAMILIES) -> DataFrame:
    """One row per document: doc_id, lang_pred, score between 0 and 1.

    Null texts and texts without a letter are `und` with score 0, and so is every text if
    there was nothing to learn from.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(machines))
    rows = docs.select("doc_id", "text", letters.alias("letters"))
    if not machines:
        return rows.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    return rows.mapInArrow(partial(_predict, machines, families), f"doc_id {kind}, lang_pred string, score double")
