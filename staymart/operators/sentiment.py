"""Rule-based compound polarity of review texts against a lexicon table.

The method follows Hutto and Gilbert, "VADER: A Parsimonious Rule-based Model for
Sentiment Analysis of Social Media Text" (ICWSM 2014), restricted to its lexical
rules: word valences, all-capitals emphasis, boosters and dampeners up to three
tokens back, negation, the contrastive "but", and exclamation and question mark
amplification, normalised to [-1, 1]. Idioms and emoticons are not scored.

Each review is scored by one native expression over its token array; the valences
come from a hash join of the exploded tokens with the lexicon table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymart import config as C
from staymart.functions.review_text import raw_tokens
from staymart.operators.joins import bounded_broadcast
from staymart.session import cut_lineage

LEXICON_BROADCAST_MAX_ROWS = 1_000_000


def _scoring_sql(arr: str, has_lower: str, but: str) -> str:
    """SQL of the summed token valences of one review.

    ``arr`` is array<struct<pos: place in the review, t: token as written, v: valence (0 if
    none), k: kind>> in order, where tokens outside the lexicon may be missing; ``has_lower``
    tells whether the review text holds a lower-case letter; ``but`` is the place of the
    first token "but" (NULL if none). Each token is weighed once from its own entry and the
    three entries before it (``get`` gives NULL before the start) as far as these lie within
    three places, so the cost is linear in the number of tokens.
    """
    d1, d2, d3 = C.SENTIMENT_BOOSTER_DECAY
    step = C.SENTIMENT_BOOSTER_STEP
    before, after = C.SENTIMENT_BUT_WEIGHTS

    def kind(back: int) -> str:
        return f"get({arr}, j - {back}).k"

    def places(back: int) -> str:
        return f"(x.pos - get({arr}, j - {back}).pos)"

    def boost(back: int) -> str:
        decay = f"(CASE {places(back)} WHEN 1 THEN {d1} WHEN 2 THEN {d2} WHEN 3 THEN {d3} ELSE 0D END)"
        return (
            f"(CASE WHEN {kind(back)} = 'booster' THEN signum(x.v) * {step} * {decay} "
            f"WHEN {kind(back)} = 'dampener' THEN -signum(x.v) * {step} * {decay} ELSE 0D END)"
        )

    def negator(back: int) -> str:
        return f"(CASE WHEN {kind(back)} = 'negator' AND {places(back)} <= 3 THEN 1 ELSE 0 END)"

    caps = (
        f"CASE WHEN {has_lower} AND x.t = upper(x.t) AND x.t <> lower(x.t) "
        f"THEN signum(x.v) * {C.SENTIMENT_CAPS_INCREMENT} ELSE 0D END"
    )
    weight = (
        f"CASE WHEN {but} IS NULL THEN 1D WHEN x.pos < {but} THEN {before} "
        f"WHEN x.pos > {but} THEN {after} ELSE 1D END"
    )
    term = (
        f"(x.v + {caps} + {boost(1)} + {boost(2)} + {boost(3)})"
        f" * pow({C.SENTIMENT_NEGATION_FACTOR}, {negator(1)} + {negator(2)} + {negator(3)})"
        f" * ({weight})"
    )
    per_token = f"transform({arr}, (x, j) -> CASE WHEN x.v = 0 THEN 0D ELSE {term} END)"
    return f"aggregate({per_token}, 0D, (acc, y) -> acc + y)"


def _final_sql(total: str, text: str) -> str:
    """SQL of the compound score from the summed valences ``total`` and the review text.

    Each intermediate is bound once through a one-element ``aggregate`` so that the
    optimizer never copies the costly token sum into several places.
    """
    t = f"coalesce({text}, '')"
    bangs = f"(length({t}) - length(replace({t}, '!', '')))"
    quests = f"(length({t}) - length(replace({t}, '?', '')))"
    ep = f"least({bangs}, {C.SENTIMENT_EXCLAMATION_MAX}) * {C.SENTIMENT_EXCLAMATION_STEP}"
    qm = (
        f"CASE WHEN {quests} > 3 THEN {C.SENTIMENT_QUESTION_MANY} "
        f"WHEN {quests} > 1 THEN {quests} * {C.SENTIMENT_QUESTION_STEP} ELSE 0D END"
    )
    amplified = f"IF(s = 0, 0D, s + signum(s) * ({ep} + {qm}))"
    compound = f"round(a / sqrt(a * a + {C.SENTIMENT_ALPHA}), 4)"
    return (
        f"aggregate(array({total}), 0D, (_acc, s) -> "
        f"aggregate(array({amplified}), 0D, (_acc2, a) -> {compound}))"
    )


def lexicon_side(lexicon: DataFrame) -> DataFrame:
    """The lexicon as a join side: token, word valence (NULL for modifiers) and kind.

    Broadcast after a size check: lexicons hold hundreds to a few thousand tokens.
    """
    return bounded_broadcast(
        lexicon.select(
            F.col("token").alias("_tok"),
            F.when(F.col("kind") == "word", F.col("valence")).alias("_val"),
            F.col("kind").alias("_kind"),
        ),
        LEXICON_BROADCAST_MAX_ROWS,
    )


def compound_from_tokens(arr: str, text: str) -> Column:
    """Compound score of ``text`` from ``arr``: structs with pos, t, v and k, in order.

    Only tokens of the lexicon and "but" count; others may be missing.
    """
    # Review-level facts are bound once per review, never re-evaluated per token.
    context = (
        f"named_struct('but', get(filter({arr}, x -> lower(x.t) = 'but'), 0).pos, "
        f"'low', coalesce({text}, '') RLIKE '\\\\p{{Ll}}')"
    )
    total = f"aggregate(array({context}), 0D, (_acc0, _c) -> {_scoring_sql(arr, '_c.low', '_c.but')})"
    return F.expr(_final_sql(total, text))


def score(
    reviews: DataFrame,
    lexicon: DataFrame,
    keys: list[str] | None = None,
    text: str = "review",
    out: str = "sentiment",
) -> DataFrame:
    """Add column ``out``: the compound polarity of ``text``, 0 for empty text or no match.

    ``keys`` must identify a review (for parsed dumps: file and header line). Tokens
    are exploded with their position and hash-joined to the lexicon, which is
    broadcast after a size check, then regrouped per review in token order. When the
    reviews are already partitioned by ``keys`` (as parsed dumps are), the regroup and
    the join back need no further shuffle. Without ``keys``, reviews get a generated id
    and are materialised first so that the id is stable.
    """
    if keys is None:
        reviews = cut_lineage(reviews.withColumn("_rid", F.monotonically_increasing_id()))
        keys = ["_rid"]
    lex = lexicon_side(lexicon)
    toks = reviews.select(*keys, F.posexplode(raw_tokens(F.col(text))).alias("_pos", "_t"))
    j = toks.join(lex, F.lower(toks["_t"]) == lex["_tok"], "left")
    entry = F.struct(
        F.col("_pos").alias("pos"),
        F.col("_t").alias("t"),
        F.coalesce(F.col("_val"), F.lit(0.0)).alias("v"),
        F.col("_kind").alias("k"),
    )
    arrs = j.groupBy(*keys).agg(F.array_sort(F.collect_list(entry)).alias("_arr"))
    scored = reviews.join(arrs, list(keys), "left").withColumn(
        "_arr", F.coalesce(F.col("_arr"), F.array().cast(arrs.schema["_arr"].dataType))
    )
    return scored.withColumn(out, compound_from_tokens("_arr", f"`{text}`")).drop("_arr", "_rid")
