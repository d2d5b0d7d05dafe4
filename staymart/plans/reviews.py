"""Review dumps: parsing, quality reports, text analytics and sentiment.

The dumps arrive as numbered lines (``review_lines``: file, line_no, raw bytes in
ISO-8859-1). Parsing reassembles each review from its header line and the lines
that follow it, then every text job works on the parsed reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymart.config import NEGATIVE_THRESHOLD, POSITIVE_THRESHOLD
from staymart.functions import review_text as rt
from staymart.functions.dates import month_start
from staymart.operators.joins import bounded_broadcast
from staymart.operators.records import assemble
from staymart.operators.sentiment import compound_from_tokens, lexicon_side
from staymart.plans.facts import listing_sentiment
from staymart.session import cut_lineage, run_folder
from staymart.sources import csv_files, text_dumps
from staymart.sources.tables import Inputs


def decoded_lines(review_lines: DataFrame) -> DataFrame:
    """Dump lines decoded from ISO-8859-1, with the header flag."""
    text = rt.decode_latin1(F.col("line"))
    return review_lines.select("file", "line_no", text.alias("text")).withColumn("is_header", rt.is_header(F.col("text")))


def parse_dumps(review_lines: DataFrame) -> DataFrame:
    """One row per review: file, header line_no, listing_id, review_date, review.

    The review text is the header after its first colon (later colons deleted), then
    each following line of the same file up to the next header, joined by newlines;
    double quotes are deleted, newlines become spaces and outer whitespace is
    stripped. Lines before a file's first header belong to no review.
    """
    return _parsed_by_block(review_lines).drop("block")


def _parsed_by_block(review_lines: DataFrame) -> DataFrame:
    """``parse_dumps`` with the block of each header line, by which the reviews are partitioned."""
    records = assemble(decoded_lines(review_lines), "text", "is_header")
    joined = F.array_join(F.concat(F.array(rt.header_text(F.col("header"))), F.col("body")), "\n")
    return records.select(
        "file",
        "block",
        "line_no",
        rt.header_listing_id(F.col("header")).alias("listing_id"),
        rt.header_date(F.col("header")).alias("review_date"),
        rt.clean_review(joined).alias("review"),
    )


def parse_and_score(review_lines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Parsed reviews with their sentiment."""
    return parse_score_and_cover(review_lines, lexicon).drop("covered")


def parse_score_and_cover(review_lines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Parsed reviews with their sentiment and whether the lexicon covers them (has one of their words).

    Each review becomes one row for itself and one per token; tokens are looked up in the
    broadcast lexicon, and those that the score does not depend on go at once. The reviews
    are already partitioned by file and block, so collecting their tokens again needs no
    further shuffle, and a long review's text is never copied per token.
    """
    parsed = _parsed_by_block(review_lines)
    kept = F.struct("listing_id", "review_date", "review")
    nothing = F.lit(None).cast(parsed.select(kept.alias("r")).schema["r"].dataType)
    entries = F.concat(
        F.array(F.struct(F.lit(-1).alias("pos"), F.lit("").alias("t"), kept.alias("r"))),
        F.transform(rt.raw_tokens(F.col("review")), lambda t, i: F.struct(i.alias("pos"), t.alias("t"), nothing.alias("r"))),
    )
    rows = parsed.select("file", "block", "line_no", F.explode(entries).alias("e")).select("file", "block", "line_no", "e.*")
    lex = lexicon_side(lexicon)
    rows = rows.join(lex, (F.col("pos") >= 0) & (F.lower("t") == lex["_tok"]), "left")
    rows = rows.where((F.col("pos") < 0) | F.col("_tok").isNotNull() | (F.lower("t") == "but"))
    token = F.when(F.col("pos") >= 0, F.struct("pos", "t", F.coalesce("_val", F.lit(0.0)).alias("v"), F.col("_kind").alias("k")))
    grouped = rows.groupBy("file", "block", "line_no").agg(
        F.first("r", ignorenulls=True).alias("r"), F.array_sort(F.collect_list(token)).alias("_toks")
    )
    out = grouped.select("file", "line_no", "r.*", "_toks")
    covered = F.coalesce(F.exists("_toks", lambda t: t["k"] == "word"), F.lit(False))
    return out.withColumn("sentiment", compound_from_tokens("_toks", "review")).withColumn("covered", covered).drop("_toks")


def headers(review_lines: DataFrame) -> DataFrame:
    """Header lines only, with file, line_no, city, listing_id and review_date."""
    d = decoded_lines(review_lines).where(F.col("is_header"))
    return d.select(
        "file", "line_no", "text",
        rt.city_of_file(F.col("file")).alias("city"),
        rt.header_listing_id(F.col("text")).alias("listing_id"),
        rt.header_date(F.col("text")).alias("review_date"),
    )


def header_quarantine(review_lines: DataFrame) -> DataFrame:
    """Header lines whose listing id cannot be read, with the reason."""
    h = headers(review_lines).where(F.col("listing_id").isNull())
    reason = F.when(F.size(rt.header_fields(F.col("text"))) < 5, "short").otherwise("not_numeric")
    return h.select("file", "line_no", F.col("text").alias("header"), reason.alias("reason"))


def preamble_lines(review_lines: DataFrame) -> DataFrame:
    """Lines before the first header of their file, or in a file without any header.

    The first header per file is a one-row-per-file summary computed from the same
    scan; adaptive execution broadcasts it at run time when it is small, so no
    separate counting pass over the lines is needed.
    """
    d = decoded_lines(review_lines)
    first = d.groupBy("file").agg(F.min(F.when(F.col("is_header"), F.col("line_no"))).alias("_first"))
    first = first.withColumnRenamed("file", "_file")
    j = d.join(first, d["file"] == first["_file"], "inner")
    return j.where(F.col("_first").isNull() | (F.col("line_no") < F.col("_first"))).select(
        "file", "line_no", F.col("text").alias("line")
    )


def encoding_anomalies(review_lines: DataFrame) -> DataFrame:
    """Lines with a byte of 0x80 or above that form valid UTF-8: likely UTF-8 text in a Latin-1 dump."""
    latin1 = rt.decode_latin1(F.col("line"))
    as_text = F.col("line").cast("string")
    return review_lines.where(latin1.rlike("[\\x{80}-\\x{ff}]") & F.is_valid_utf8(as_text)).select(
        "file", "line_no", latin1.alias("latin1"), F.decode(F.col("line"), "UTF-8").alias("utf8")
    )


def review_recency(review_lines: DataFrame) -> DataFrame:
    """Per listing: headers, first and last review date."""
    h = headers(review_lines).where(F.col("listing_id").isNotNull())
    return h.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.min("review_date").alias("first_review"),
        F.max("review_date").alias("last_review"),
    )


def review_volume(review_lines: DataFrame) -> DataFrame:
    """Reviews and distinct listings per city and month of the header date."""
    h = headers(review_lines).where(F.col("listing_id").isNotNull() & F.col("review_date").isNotNull())
    return h.groupBy("city", month_start(F.col("review_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count_distinct("listing_id").alias("listings")
    )


def with_city(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("city", rt.city_of_file(F.col("file")))


def length_distribution(parsed: DataFrame) -> DataFrame:
    """Reviews and mean length per city and length bucket."""
    n = F.length("review")
    bucket = (
        F.when(n == 0, "0").when(n <= 99, "1-99").when(n <= 499, "100-499").when(n <= 1999, "500-1999").otherwise("2000+")
    )
    return with_city(parsed).groupBy("city", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("reviews"), F.avg(n).alias("avg_length")
    )


def duplicate_texts(parsed: DataFrame) -> DataFrame:
    """Non-empty review texts posted at least twice, with copies and distinct listings."""
    return (
        parsed.where(F.col("review") != "")
        .groupBy("review")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("listing_id").alias("listings"))
        .where(F.col("copies") >= 2)
    )


def token_frequency(parsed: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` most frequent lower-cased tokens with occurrences and reviews holding them.

    Occurrences and per-review presence are exploded together and summed in one aggregate,
    so reviews are split into tokens once, and a very common token is combined on each task
    before the shuffle.
    """
    def entries(found, occurrence: int, review: int):
        return F.transform(found, lambda t: F.struct(t.alias("token"), F.lit(occurrence).alias("o"), F.lit(review).alias("r")))

    toks = parsed.select(rt.tokens(F.col("review")).alias("tok"))
    both = toks.select(F.explode(F.concat(entries(F.col("tok"), 1, 0), entries(F.array_distinct("tok"), 0, 1))).alias("e"))
    counts = both.select("e.*").groupBy("token").agg(
        F.sum("o").cast("long").alias("occurrences"), F.sum("r").cast("long").alias("reviews")
    )
    best = counts.orderBy(F.col("occurrences").desc(), F.col("token").asc()).limit(top)
    w = Window.orderBy(F.col("occurrences").desc(), F.col("token").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "token", "occurrences", "reviews")


def lexicon_words(lexicon: DataFrame) -> DataFrame:
    return lexicon.where(F.col("kind") == "word").select(F.col("token").alias("_word"))


def lexicon_coverage(parsed: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Token occurrences, those matching a lexicon word, and reviews with no match, per city.

    Tokens are exploded with their review's id and city and joined to the lexicon words
    (a broadcast after a size check); per-review counts then roll up to cities.
    """
    toks = with_city(parsed).select(
        "city", "file", "line_no", F.explode_outer(rt.tokens(F.col("review"))).alias("token")
    )
    words = bounded_broadcast(lexicon_words(lexicon))
    j = toks.join(words, toks["token"] == words["_word"], "left")
    per_review = j.groupBy("city", "file", "line_no").agg(
        F.count("token").alias("n"), F.count("_word").alias("c")
    )
    out = per_review.groupBy("city").agg(
        F.sum("n").cast("long").alias("tokens"),
        F.sum("c").cast("long").alias("covered"),
        F.count_if(F.col("c") == 0).alias("reviews_without_match"),
    )
    return out.select("city", "tokens", "covered", (F.col("covered") / F.col("tokens")).alias("coverage"), "reviews_without_match")


def keyword_search(parsed: DataFrame, keyword: str = "noisy") -> DataFrame:
    """Reviews holding ``keyword`` as a whole token, case-insensitively, with the hit count."""
    kw = keyword.lower()
    hits = F.size(F.filter(rt.tokens(F.col("review")), lambda t: t == F.lit(kw)))
    return parsed.select("listing_id", "review", hits.cast("int").alias("hits")).where(F.col("hits") > 0)


def top_reviewed(parsed: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` listings with most reviews per dump city; ties to the smaller listing id."""
    counts = with_city(parsed).where(F.col("listing_id").isNotNull()).groupBy("city", "listing_id").agg(
        F.count(F.lit(1)).alias("reviews")
    )
    w = Window.partitionBy("city").orderBy(F.col("reviews").desc(), F.col("listing_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("city", F.col("rank").cast("int").alias("rank"), "listing_id", "reviews")


def scored_reviews(review_lines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Parsed reviews with their compound sentiment."""
    return parse_and_score(review_lines, lexicon)


def sentiment_trend(scored: DataFrame, positive: float = POSITIVE_THRESHOLD, negative: float = NEGATIVE_THRESHOLD) -> DataFrame:
    """Reviews, mean score and polar shares per city and month of the header date."""
    s = with_city(scored).where(F.col("listing_id").isNotNull() & F.col("review_date").isNotNull())
    return s.groupBy("city", month_start(F.col("review_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("sentiment").alias("avg_sentiment"),
        F.avg(F.when(F.col("sentiment") >= positive, 1.0).otherwise(0.0)).alias("positive_share"),
        F.avg(F.when(F.col("sentiment") <= negative, 1.0).otherwise(0.0)).alias("negative_share"),
    )


# Jobs over a source folder --------------------------------------------------------


def _lines(spark: SparkSession, source: str) -> DataFrame:
    return Inputs(spark, source).review_lines()


def _parsed(spark: SparkSession, source: str) -> DataFrame:
    return parse_dumps(_lines(spark, source))


def parse_review_dumps(spark: SparkSession, source: str) -> DataFrame:
    return _parsed(spark, source).select("listing_id", "review")


def review_header_quarantine(spark: SparkSession, source: str) -> DataFrame:
    return header_quarantine(_lines(spark, source))


def review_preamble_lines(spark: SparkSession, source: str) -> DataFrame:
    return preamble_lines(_lines(spark, source))


def review_encoding_anomalies(spark: SparkSession, source: str) -> DataFrame:
    return encoding_anomalies(_lines(spark, source))


def listing_review_recency(spark: SparkSession, source: str) -> DataFrame:
    return review_recency(_lines(spark, source))


def review_volume_by_city_month(spark: SparkSession, source: str) -> DataFrame:
    return review_volume(_lines(spark, source))


def review_length_distribution(spark: SparkSession, source: str) -> DataFrame:
    return length_distribution(_parsed(spark, source))


def duplicate_review_texts(spark: SparkSession, source: str) -> DataFrame:
    return duplicate_texts(_parsed(spark, source)).select("review", "copies", "listings")


def review_token_frequency(spark: SparkSession, source: str) -> DataFrame:
    return token_frequency(_parsed(spark, source))


def lexicon_coverage_by_city(spark: SparkSession, source: str) -> DataFrame:
    return lexicon_coverage(_parsed(spark, source), Inputs(spark, source).lexicon())


def review_keyword_search(spark: SparkSession, source: str, keyword: str = "noisy") -> DataFrame:
    return keyword_search(_parsed(spark, source), keyword)


def top_reviewed_listings_per_city(spark: SparkSession, source: str) -> DataFrame:
    return top_reviewed(_parsed(spark, source))


def score_reviews(spark: SparkSession, source: str) -> DataFrame:
    """Score every parsed review, write the score file (listing id and score) and return it."""
    i = Inputs(spark, source)
    scored = scored_reviews(i.review_lines(), i.lexicon()).select("listing_id", "sentiment")
    folder = run_folder(spark, "review-scores")
    csv_files.write_scores(scored, folder)
    return csv_files.read_scores(spark, folder)


def reviews_to_listing_sentiment(spark: SparkSession, source: str) -> DataFrame:
    i = Inputs(spark, source)
    return listing_sentiment(scored_reviews(i.review_lines(), i.lexicon()))


def monthly_sentiment_trend(spark: SparkSession, source: str) -> DataFrame:
    i = Inputs(spark, source)
    return sentiment_trend(scored_reviews(i.review_lines(), i.lexicon()))


def load_with_reviews(spark: SparkSession, listings: DataFrame, calendar: DataFrame, review_lines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Write parsed reviews, score them, write scores, then rebuild the warehouse; returns the facts."""
    from staymart.plans.warehouse import fresh_warehouse, rebuild

    reviews_folder = run_folder(spark, "parsed-reviews")
    scored = cut_lineage(parse_and_score(review_lines, lexicon))
    csv_files.write_reviews(scored.select("listing_id", "review"), reviews_folder)
    scores_folder = run_folder(spark, "review-scores")
    csv_files.write_scores(scored, scores_folder)
    scores = csv_files.read_scores(spark, scores_folder)
    return rebuild(fresh_warehouse(spark), listings, calendar, scores=scores)


def reviews_to_facts(spark: SparkSession, source: str) -> DataFrame:
    """The warehouse from the raw tables, with the dumps' reviews scored on the way."""
    i = Inputs(spark, source)
    return load_with_reviews(spark, i.listings(), i.calendar(), i.review_lines(), i.lexicon())


def load_raw_files(spark: SparkSession, feeds: str, dumps: str, lexicon: DataFrame) -> DataFrame:
    """The warehouse from its raw files: the cities' CSVs in `feeds` and the review dumps in `dumps`."""
    listings = cut_lineage(csv_files.read_listings_files(spark, feeds))
    return load_with_reviews(spark, listings, csv_files.read_calendar_files(spark, feeds), text_dumps.read_dumps(spark, dumps), lexicon)


def review_csv_export(spark: SparkSession, source: str) -> DataFrame:
    """Write parsed reviews as an ISO-8859-1 CSV folder and read it back."""
    folder = run_folder(spark, "parsed-reviews")
    csv_files.write_reviews(_parsed(spark, source).select("listing_id", "review"), folder)
    return csv_files.read_reviews(spark, folder)


def review_dump_text_roundtrip(spark: SparkSession, source: str) -> DataFrame:
    """Write the dumps as ISO-8859-1 text files, read them back as numbered, decoded lines."""
    folder = run_folder(spark, "review-dumps")
    text_dumps.write_dumps(_lines(spark, source), folder)
    back = text_dumps.read_dumps(spark, folder)
    return back.select("file", "line_no", rt.decode_latin1(F.col("line")).alias("line"))


def near_duplicates(parsed: DataFrame, threshold: float = 0.8, min_tokens: int = 5) -> DataFrame:
    """Pairs of reviews, by (file, header line), whose distinct token sets are at least ``threshold`` alike."""
    from staymart.operators.similarity import similar_pairs

    items = parsed.select("file", "line_no", F.array_distinct(rt.tokens(F.col("review"))).alias("toks")).where(
        F.size("toks") >= min_tokens
    )
    return similar_pairs(items, ["file", "line_no"], "toks", threshold)


def recycled_text_components(parsed: DataFrame) -> DataFrame:
    """Listings linked by identical non-empty review texts, with the smallest listing id of their group.

    Each text links its listings to the smallest of them (a star, not all pairs), and
    connected components join stars that share a listing.
    """
    from staymart.operators.graph import connected_components

    posts = parsed.where(F.col("listing_id").isNotNull() & (F.col("review") != "")).select(
        F.xxhash64("review").alias("h"), "review", "listing_id"
    ).distinct()
    hub = posts.groupBy("h", "review").agg(F.min("listing_id").alias("hub"))
    edges = posts.join(hub, ["h", "review"]).where(F.col("listing_id") != F.col("hub")).select(
        F.col("listing_id").alias("src"), F.col("hub").alias("dst")
    )
    comp = connected_components(edges)
    return comp.select(F.col("node").alias("listing_id"), "component")


def near_duplicate_reviews(spark: SparkSession, source: str) -> DataFrame:
    return near_duplicates(_parsed(spark, source))


def review_similarity_components(spark: SparkSession, source: str) -> DataFrame:
    return recycled_text_components(_parsed(spark, source))


def review_gaps(review_lines: DataFrame) -> DataFrame:
    """Per listing with reviews on at least two days: review count, days, mean and longest gap.

    Headers are first reduced to distinct (listing, review date) pairs, so even a listing
    holding a large share of all reviews has at most one row per calendar day before the
    per-listing window orders its days.
    """
    h = headers(review_lines).where(F.col("listing_id").isNotNull() & F.col("review_date").isNotNull())
    per_day = h.groupBy("listing_id", "review_date").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("listing_id").orderBy("review_date")
    gaps = per_day.withColumn("_gap", F.datediff("review_date", F.lag("review_date").over(w)))
    out = gaps.groupBy("listing_id").agg(
        F.sum("_n").alias("reviews"),
        F.count(F.lit(1)).alias("review_days"),
        F.min("review_date").alias("first_review"),
        F.max("review_date").alias("last_review"),
        F.max("_gap").alias("longest_gap_days"),
    )
    out = out.where(F.col("review_days") >= 2)
    mean_gap = F.datediff("last_review", "first_review") / (F.col("review_days") - 1)
    return out.select(
        "listing_id", "reviews", "review_days", "first_review", "last_review",
        mean_gap.alias("mean_gap_days"), F.col("longest_gap_days").cast("int").alias("longest_gap_days"),
    )


def listing_review_gap(spark: SparkSession, source: str) -> DataFrame:
    return review_gaps(_lines(spark, source))


# Common function words per language, used to guess a review's dominant language.
LANGUAGE_WORDS = {
    "english": ["the", "and", "was", "with", "very", "we", "is", "it", "for", "of"],
    "french": ["le", "la", "les", "et", "est", "très", "nous", "avec", "pour", "une"],
    "spanish": ["el", "los", "las", "y", "es", "muy", "con", "para", "una", "por"],
    "german": ["der", "die", "das", "und", "ist", "sehr", "wir", "mit", "für", "eine"],
}


def dominant_language(tokens_col, words=None):
    """The language whose function words occur most among the lower-cased tokens.

    Ties go to the earlier language in ``words``; a review without any function word
    is 'unknown'.
    """
    words = words or LANGUAGE_WORDS
    def member_of(ws):
        return lambda t: t.isin(ws)

    counts = [(lang, F.size(F.filter(tokens_col, member_of(ws)))) for lang, ws in words.items()]
    best = F.greatest(*[c for _, c in counts])
    expr = F.when(best == 0, F.lit("unknown"))
    for lang, c in counts:
        expr = expr.when(c == best, F.lit(lang))
    return expr


def language_mix(parsed: DataFrame) -> DataFrame:
    """Reviews and their share per dominant language in each dump city."""
    per = with_city(parsed).groupBy("city", dominant_language(rt.tokens(F.col("review"))).alias("language")).agg(
        F.count(F.lit(1)).alias("reviews")
    )
    return per.withColumn("share", F.col("reviews") / F.sum("reviews").over(Window.partitionBy("city")))


def review_language_mix(spark: SparkSession, source: str) -> DataFrame:
    return language_mix(_parsed(spark, source))
