"""Phrase counts and scores against plain Python, on invented texts."""

import random
import re
from collections import Counter

import pytest

from staymart.llm.collocations import collocations, phrase_counts

SCHEMA = "doc_id long, text string, lang string, n long, phrase string"


def invented():
    """Texts of few words, so that many phrases repeat, with marks, breaks and odd rows among them."""
    rng = random.Random(3)
    words = ["a", "B", "b", "cat", "é", "x y", "ab", "ab\x01", "-"]
    weights = [30, 5, 8, 5, 5, 2, 4, 2, 1]
    texts = [None, "", " \t ", "...", "alone", "of the cat " * 400]
    for _ in range(300):
        parts = [w + rng.choice([" ", " ", " ", " ", "  ", "\t", ", ", "\n", "! "]) for w in rng.choices(words, weights, k=rng.randint(1, 60))]
        texts.append("".join(parts))
    rows = [(i, t, rng.choice(["en", "de", None]), 1, "clash") for i, t in enumerate(texts)]
    return [*rows, rows[-1]]


def counted(rows, max_words):
    counts, totals = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\f\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                for i in range(len(words) - size + 1):
                    counts[lang, " ".join(words[i : i + size])] += 1
    return counts, totals


def best_phrases(counts, totals, max_words, least, top):
    frequent = {k: n for k, n in counts.items() if n >= least}
    out = {}
    for (lang, phrase), a in frequent.items():
        words = phrase.split(" ")
        if len(words) < 2:
            continue
        longer = [p for (other, p), n in frequent.items() if other == lang and n >= a and len(p) > len(phrase) and f" {phrase} " in f" {p} "]
        if longer:
            continue
        cuts = []
        for k in range(1, len(words)):
            l, r = counts[lang, " ".join(words[:k])], counts[lang, " ".join(words[k:])]
            cuts.append((1000 * a * totals[lang] // (l * r), k, l, r))
        score, _, l, r = min(cuts)
        out.setdefault(lang, []).append((-score, -a, phrase.encode(), l, r))
    return sorted(
        (lang, i + 1, phrase.decode(), -a, l, r, totals[lang], -score)
        for lang, rows in out.items() for i, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top])
    )


@pytest.mark.parametrize(("budget", "least"), [(4_000_000, 5), (400, 3)])
def test_equals_brute_force(spark, budget, least):
    rows = invented()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    counts, totals = counted(rows, 5)
    got, words = phrase_counts(docs, 5, least, budget)
    assert {(r["lang"], r["phrase"]): r["n"] for r in got.collect()} == {k: n for k, n in counts.items() if n >= least}
    assert {r["lang"]: r["n"] for r in words.collect()} == dict(totals)
    ranked = collocations(docs, 5, least, 40, budget)
    assert sorted(tuple(r) for r in ranked.collect()) == best_phrases(counts, totals, 5, least, 40)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
