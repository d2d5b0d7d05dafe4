"""Rule-based document quality: a table of thresholds becomes one Spark projection.

Every measure is a built-in expression over the words and lines of one document, so the
whole operator is a single scan without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymart.llm.tables import pair_hashes, window_steps, words

#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"
#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "with", "for", "was",
    "le", "la", "les", "de", "des", "et", "un", "une", "que", "pour", "du", "en",
    "der", "die", "und", "das", "von", "den", "ein", "eine", "ist", "mit", "zu",
    "el", "los", "las", "del", "se", "por", "una", "no", "con",
)


@dataclass(frozen=True)
class Rule:
    """A measure that must lie in [low, high]; a missing bound is open."""

    measure: str
    low: float | None = None
    high: float | None = None


#: Defaults in the spirit of the published heuristics for web text (Rae et al., 2021).
RULES = (
    Rule("n_words", low=20),
    Rule("mean_word_chars", low=2, high=15),
    Rule("symbols_per_word", high=0.25),
    Rule("distinct_stop_words", low=1),
    Rule("stop_word_share", low=0.02),
    Rule("dup_line_share", high=0.5),
    Rule("ellipsis_line_share", high=0.5),
    Rule("bullet_line_share", high=0.9),
)


def _repeated_window_words(hashes: Column, size: int) -> Column:
    """Words that lie in windows found twice or more, given each start's window hash."""
    tagged = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated_starts(tags: Column) -> Column:
        flagged = F.transform(
            tags,
            lambda t, k: F.when(
                F.coalesce(F.get(tags, k - 1)["h"] == t["h"], F.lit(False))
                | F.coalesce(F.get(tags, k + 1)["h"] == t["h"], F.lit(False)),
                t["i"],
            ),
        )
        return F.sort_array(F.array_compact(flagged))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, k: F.least(F.lit(size), F.coalesce(F.get(starts, k + 1) - s, F.lit(size))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def bind(value: Column, body) -> Column:  # evaluates value once and hands it to body
        return F.get(F.transform(F.array(value), body), F.lit(0))

    return bind(tagged, lambda tags: bind(repeated_starts(tags), covered))


def measure(docs: DataFrame, window: int = 8) -> DataFrame:
    """Adds the counts that rules refer to, for every whole text.

    Null and blank texts have zero words and zero in every count. Counts: n_words,
    word_chars (code points in words), n_symbols, n_dup_lines (lines with a word that
    repeat an earlier line), n_repeat_words (words in windows of `window` words that
    occur at least twice in the text, the first occurrence included).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^ \t\n\x0B\f\r]"))
    split = docs.select(
        "*",
        words(F.col("text")).alias("_words"),
        lines.alias("_lines"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        (F.length(text) - F.regexp_count(text, F.lit(r"[ \t\n\x0B\f\r]"))).cast("long").alias("word_chars"),
    )
    hashed = split.withColumns(
        {
            "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
            "_stops": F.filter("_words", lambda w: w.isin(*STOP_WORDS)),
        }
    )
    for step in window_steps(window):
        hashed = hashed.withColumn("_hashes", pair_hashes("_hashes", step))
    hashed = hashed.withColumnRenamed("_hashes", "_windows")
    has_repeat = F.size(F.array_distinct("_windows")) < F.size("_windows")
    n_lines = F.size("_lines")

    def share(pattern: str) -> Column:
        return F.when(n_lines > 0, F.size(F.filter("_lines", lambda x: x.rlike(pattern))) / n_lines).otherwise(0.0)

    return hashed.select(
        *docs.columns,
        "word_chars",
        "n_symbols",
        F.size("_words").cast("long").alias("n_words"),
        n_lines.cast("long").alias("n_lines"),
        (n_lines - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(has_repeat, _repeated_window_words(F.col("_windows"), window)).otherwise(0).cast("long").alias("n_repeat_words"),
        F.size(F.array_distinct("_stops")).cast("long").alias("distinct_stop_words"),
        F.size("_stops").cast("long").alias("n_stop_words"),
        share(r"(\.\.\.|…)\s*$").alias("ellipsis_line_share"),
        share(r"^\s*[-*•]\s").alias("bullet_line_share"),
    )


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document with its measures, base_failed, failed_rules and kept.

    base_failed: fewer than 20 words, or over 30 percent of the words in repeated
    windows. kept: not base_failed and every rule holds. Null texts fail. Input columns
    other than doc_id are not carried, so clashing names do no harm.
    """
    m = measure(docs.select("doc_id", "text"))
    n = F.col("n_words")

    def per_word(count: str) -> Column:
        return F.when(n > 0, F.col(count) / n).otherwise(0.0)

    known = {
        "n_words": n,
        "mean_word_chars": per_word("word_chars"),
        "symbols_per_word": per_word("n_symbols"),
        "distinct_stop_words": F.col("distinct_stop_words"),
        "stop_word_share": per_word("n_stop_words"),
        "dup_line_share": F.when(F.col("n_lines") > 0, F.col("n_dup_lines") / F.col("n_lines")).otherwise(0.0),
        "ellipsis_line_share": F.col("ellipsis_line_share"),
        "bullet_line_share": F.col("bullet_line_share"),
    }
    broken = []
    for rule in rules:
        outside = F.lit(False)
        if rule.low is not None:
            outside |= known[rule.measure] < rule.low
        if rule.high is not None:
            outside |= known[rule.measure] > rule.high
        broken.append(F.when(outside, F.lit(rule.measure)))
    base_failed = (n < 20) | (100 * F.col("n_repeat_words") > 30 * n)
    failed = F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")
    return m.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), failed.alias("failed_rules"),
    ).withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
