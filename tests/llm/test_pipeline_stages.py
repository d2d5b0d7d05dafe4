"""Each stage of the corpus pipeline on made-up documents: what goes, what stays and what changes."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"en": "th wh ing er ou st".split(), "de": "sch ei ü cht en pf".split(), "fr": "eau é oi qu ille ç".split()}
QUESTION = "Anna buys 12 pears and gives 5 of them to her brother before lunch. How many pears are left for the evening soup now?"


def text(seed, lang="en", n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(n))


@pytest.fixture
def source(spark, tmp_path):
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def docs_of(spark, rows):
    return spark.createDataFrame([(i, t, lang, f"s{i % 3}", len(t or "")) for i, t, lang in rows], SCHEMA)


def test_languages_are_filled_in(spark, source):
    known = [(i, text(i, lang), lang) for i, lang in enumerate(["en", "de", "fr"] * 30)]
    unknown = [(100, text(100, "de"), None), (101, text(101, "fr"), None), (102, None, "en"), (103, "12 34 !", "en"), (104, "", None)]
    kept = {r["doc_id"]: r["lang"] for r in pipeline.identify_languages(spark, docs_of(spark, known + unknown), source).collect()}
    assert kept == {**{i: lang for i, _, lang in known}, 100: "de", 101: "fr"}


def test_repeated_lines_and_copies_go(spark, source):
    line = text(1, n=12)
    docs = docs_of(spark, [(1, f"{line}\n{text(2)}", "en"), (2, f"{text(3)}\n{line}x", "en"), (3, line, "en"), (4, text(4), "en")])
    kept = {r["doc_id"]: r["text"] for r in pipeline.drop_repeated_lines(spark, docs, source).collect()}
    assert kept == {1: f"{line}\n{text(2)}", 2: text(3), 4: text(4)}
    near = docs_of(spark, [(5, text(5, n=200), "en"), (6, text(5, n=200) + " more", "en"), (7, text(7), "en"), (8, text(7), "en")])
    assert sorted(r["doc_id"] for r in pipeline.drop_near_duplicates(spark, near, source).collect()) == [5, 7]


def test_benchmark_questions_go(spark, source):
    changed = QUESTION.replace("Anna", "Berta").replace("12", "31").replace("5", "9")
    docs = docs_of(spark, [(1, f"{text(1)}. {QUESTION}", "en"), (2, f"{text(2)}. {changed}", "en"), (3, text(3), "en")])
    assert [r["doc_id"] for r in pipeline.drop_benchmark_leaks(spark, docs, source).collect()] == [3]


def test_mixture_is_in_training_order(spark, source):
    mixed = pipeline.mix_sources(spark, docs_of(spark, [(i, text(i), "en") for i in range(60)]), source).collect()
    positions = [r["position"] for r in mixed]
    assert positions == sorted(positions)
    words = {s: sum(60 for r in mixed if r["source"] == s) for s in ("s0", "s1", "s2")}
    assert abs(words["s0"] - 2400) <= 60 and abs(words["s1"] - 1000) <= 60 and abs(words["s2"] - 2000) <= 60
