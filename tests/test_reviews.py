"""Review parsing and scoring against brute-force Python statements of the same rules."""

import os
import re
import tempfile

import pytest

from staymart.operators.records import assemble
from staymart.operators.sentiment import score
from staymart.plans import reviews as R

from .reference_python import compound, parse, tokens


def dump_rows(text: str, file: str):
    return [(file, i + 1, line.encode("iso-8859-1")) for i, line in enumerate(text.split("\n"))]


# Made-up dump for the test: a preamble, a quoted header text with colons, a body line
# that looks like a header but is not, an empty review, a header without an id, and a
# last review that ends the file.
GOLDEN = """preamble, ignored
Review 1 of listing 10 : Très "good": check-in 14:00
second line: colon kept
Review of the flat follows
Review 2 of listing 11 :
Review 3 broken
stray text
Review 4 of listing 12 : last one"""


@pytest.fixture()
def golden(spark):
    return spark.createDataFrame(dump_rows(GOLDEN, "ParisReviews_1.txt"), "file string, line_no long, line binary")


def test_golden_dump(golden):
    got = sorted(tuple(r) for r in R.parse_dumps(golden).select("line_no", "listing_id", "review").collect())
    assert got == [
        (2, 10, "Très good check-in 1400 second line: colon kept Review of the flat follows"),
        (5, 11, ""),
        (6, None, "stray text"),
        (8, 12, "last one"),
    ]


@pytest.mark.parametrize("block", [1, 2, 3, 1 << 16])
def test_parse_does_not_depend_on_blocks(golden, block):
    d = R.decoded_lines(golden)
    got = sorted((r["line_no"], r["header"], tuple(r["body"])) for r in assemble(d, "text", "is_header", block).collect())
    ref = sorted((r["line_no"], r["header"], tuple(r["body"])) for r in assemble(d, "text", "is_header").collect())
    assert got == ref


def test_scoring_shuffles_the_lines_once(spark, golden):
    lexicon = spark.createDataFrame(LEXICON, "token string, valence double, kind string")
    plan = R.parse_and_score(golden, lexicon)._jdf.queryExecution().executedPlan().toString()
    keys = [re.sub(r"#\d+L?", "", k) for k in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)]
    # The lines go to their header's block; the other two belong to the summary per block.
    assert sorted(keys) == ["file", "file, _own", "file, block"]


def test_token_frequency_reads_each_review_once(spark):
    # Made-up reviews: one repeats a word.
    parsed = spark.createDataFrame([("Good good bed",), ("good view",)], "review string")
    counted = R.token_frequency(parsed, top=2)
    assert [tuple(r) for r in counted.collect()] == [(1, "good", 3, 2), (2, "bed", 1, 1)]
    assert counted._jdf.queryExecution().optimizedPlan().toString().count("Generate explode") == 1


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_parse_matches_python(spark, request, tables):
    lines = spark.read.parquet(os.path.join(request.getfixturevalue(tables), "review_lines.parquet"))
    raw = [(r["file"], r["line_no"], bytes(r["line"])) for r in lines.collect()]
    ref = sorted(parse(raw), key=repr)
    got = sorted((tuple(r) for r in R.parse_dumps(lines).select("file", "line_no", "listing_id", "review").collect()), key=repr)
    assert got == ref


def test_header_reports(spark, golden):
    q = sorted(tuple(r) for r in R.header_quarantine(golden).select("line_no", "reason").collect())
    assert q == [(6, "short")]
    pre = [tuple(r) for r in R.preamble_lines(golden).select("line_no", "line").collect()]
    assert pre == [(1, "preamble, ignored")]


def test_encoding_anomalies(spark):
    # Made-up lines: one Latin-1 accented line, one UTF-8 encoded line, one plain ASCII line.
    rows = [("BerlinReviews_1.txt", 1, "café".encode("iso-8859-1")),
            ("BerlinReviews_1.txt", 2, "café".encode("utf-8")),
            ("BerlinReviews_1.txt", 3, b"plain")]
    df = spark.createDataFrame(rows, "file string, line_no long, line binary")
    got = [tuple(r) for r in R.encoding_anomalies(df).select("line_no", "latin1", "utf8").collect()]
    assert got == [(2, "cafÃ©", "café")]


LEXICON = [
    ("good", 1.9, "word"), ("great", 3.1, "word"), ("bad", -2.5, "word"), ("dirty", -1.9, "word"),
    ("very", None, "booster"), ("slightly", None, "dampener"), ("not", None, "negator"), ("isn't", None, "negator"),
]


def lexicon_dict():
    return {t: (v, k) for t, v, k in LEXICON}


# Made-up review texts covering emphasis, boosters, dampeners, negation, "but",
# punctuation amplifiers, empty and NULL text.
TEXTS = [
    "good", "GOOD place", "very good", "slightly good", "not good", "not very good",
    "good but bad", "Good, but GREAT!!!", "bad??", "bad????", "", None, "nothing here",
    "It isn't dirty. It is great!", "a b good c d", "GOOD BAD",
]


def test_score_properties_and_reference(spark):
    lex = spark.createDataFrame(LEXICON, "token string, valence double, kind string")
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "id long, review string")
    got = {r["id"]: r["sentiment"] for r in score(df, lex, keys=["id"]).collect()}
    for i, t in enumerate(TEXTS):
        assert -1 <= got[i] <= 1
        assert got[i] == pytest.approx(round(compound(t, lexicon_dict()), 4), abs=1e-4), t
    assert got[11] == 0 and got[10] == 0 and got[12] == 0
    assert got[4] < 0 < got[0]
    assert got[1] > got[0] and got[2] > got[0] > got[3]


def test_score_on_tables_matches_python(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "review_lines.parquet"))
    lexicon = spark.read.parquet(os.path.join(sf001, "lexicon.parquet"))
    lex = {r["token"]: (r["valence"], r["kind"]) for r in lexicon.collect()}
    scored = R.scored_reviews(lines, lexicon).select("file", "line_no", "review", "sentiment").collect()
    assert scored
    for r in scored:
        assert r["sentiment"] == pytest.approx(round(compound(r["review"], lex), 4), abs=1.01e-4)


def test_token_frequency_matches_python(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "review_lines.parquet"))
    parsed = R.parse_dumps(lines)
    occ, revs = {}, {}
    for r in parsed.select("review").collect():
        toks = [t.lower() for t in tokens(r["review"])]
        for t in toks:
            occ[t] = occ.get(t, 0) + 1
        for t in set(toks):
            revs[t] = revs.get(t, 0) + 1
    ranked = sorted(occ, key=lambda t: (-occ[t], t.encode("utf-8")))[:100]
    got = [tuple(r) for r in R.token_frequency(parsed).orderBy("rank").collect()]
    assert got == [(i + 1, t, occ[t], revs[t]) for i, t in enumerate(ranked)]


def test_review_csv_round_trip(spark, golden):
    from staymart.sources import csv_files

    parsed = R.parse_dumps(golden).select("listing_id", "review")
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "reviews")
    csv_files.write_reviews(parsed, folder)
    back = csv_files.read_reviews(spark, folder)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, parsed.collect()), key=repr)


def test_parse_and_score_do_not_depend_on_input_partitioning(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "review_lines.parquet"))
    lexicon = spark.read.parquet(os.path.join(sf001, "lexicon.parquet"))
    folder = os.path.join(tempfile.mkdtemp(prefix="split-"), "lines")
    # The same lines stored as many small, shuffled files.
    lines.repartition(13).write.parquet(folder)
    scattered = spark.read.parquet(folder)
    assert scattered.rdd.getNumPartitions() > 1
    cols = ["file", "line_no", "listing_id", "review", "sentiment"]
    a = R.parse_and_score(lines, lexicon).select(*cols)
    b = R.parse_and_score(scattered, lexicon).select(*cols)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_review_gaps_match_python(spark, request, tables):
    import datetime as dt
    import re as _re

    lines = spark.read.parquet(os.path.join(request.getfixturevalue(tables), "review_lines.parquet"))
    per_listing = {}
    for r in lines.collect():
        text = bytes(r["line"]).decode("iso-8859-1")
        if not _re.match(r"^Review\s\d", text):
            continue
        f = text.split(" ")
        if len(f) < 7 or not _re.fullmatch(r"[0-9]+", f[4]) or not _re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", f[6]):
            continue
        try:
            day = dt.date.fromisoformat(f[6])
        except ValueError:
            continue
        per_listing.setdefault(int(f[4]), []).append(day)
    want = {}
    for lid, days in per_listing.items():
        distinct = sorted(set(days))
        if len(distinct) < 2:
            continue
        gaps = [(b - a).days for a, b in zip(distinct, distinct[1:])]
        mean = (distinct[-1] - distinct[0]).days / (len(distinct) - 1)
        want[lid] = (len(days), len(distinct), distinct[0], distinct[-1], mean, max(gaps))
    got = {r["listing_id"]: tuple(r)[1:] for r in R.review_gaps(lines).collect()}
    assert set(got) == set(want)
    for lid, w in want.items():
        g = got[lid]
        assert g[:4] == w[:4] and g[5] == w[5]
        assert g[4] == pytest.approx(w[4], abs=1e-9)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_language_mix_matches_python(spark, request, tables):
    lines = spark.read.parquet(os.path.join(request.getfixturevalue(tables), "review_lines.parquet"))
    parsed = R.parse_dumps(lines)
    counts = {}
    for r in parsed.select("file", "review").collect():
        city = r["file"].split("Reviews")[0]
        toks = [t.lower() for t in tokens(r["review"])]
        hits = [(lang, sum(t in ws for t in toks)) for lang, ws in R.LANGUAGE_WORDS.items()]
        best = max(h for _, h in hits)
        lang = "unknown" if best == 0 else next(lg for lg, h in hits if h == best)
        counts[(city, lang)] = counts.get((city, lang), 0) + 1
    got = {(r["city"], r["language"]): (r["reviews"], r["share"]) for r in R.language_mix(parsed).collect()}
    assert {k: v[0] for k, v in got.items()} == counts
    for (city, _), (n, share) in got.items():
        total = sum(v for (c, _), v in counts.items() if c == city)
        assert share == pytest.approx(n / total)


def test_dominant_language_on_made_up_texts(spark):
    # Made-up review texts in three languages and one without function words.
    texts = ["The flat was great and very clean", "Très bien, nous avons adoré la vue", "Muy limpio y el anfitrión es amable", "Superb!!"]
    df = spark.createDataFrame([(t,) for t in texts], "review string")
    from staymart.functions.review_text import tokens as tok

    got = [r[0] for r in df.select(R.dominant_language(tok(df["review"]))).collect()]
    assert got == ["english", "french", "spanish", "unknown"]
