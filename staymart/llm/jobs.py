"""The text operators as jobs over a source folder: each takes (spark, source)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.llm import (
    collocations,
    curriculum,
    fuzzy_lines,
    language_id,
    license_notices,
    near_duplicates,
    neighbour_graph,
    quality_rules,
    repeated_units,
    template_leaks,
    token_attribution,
    warc_archive,
)
from staymart.llm.tables import read
from staymart.session import run_folder


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Counts and the verdict of the quality rules for every document."""
    return quality_rules.apply_rules(read(spark, source, "documents"))


def _page(field: str) -> Column:
    return F.regexp_extract(field, r"<urn:page:(-?\d+)>", 1).cast("long")


def archive_pages(spark: SparkSession, source: str) -> DataFrame:
    """Writes all pages as WARC archives under the shared folder and lists what they hold."""
    folder = run_folder(spark, "warc")
    warc_archive.write_archive(read(spark, source, "pages"), folder)
    records = warc_archive.read_archive(spark, folder).where("record_type != 'quarantined'")
    return records.select(
        _page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("refers_to").isNotNull(), _page("refers_to")).alias("refers_to"),
    )


def held_out() -> Column:
    """Documents kept from training: a quarter, by a checksum of the id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """The language of every document, learnt from those that are not held out."""
    docs = read(spark, source, "documents")
    machines = language_id.train(docs.where(~held_out()))
    return language_id.identify(docs, machines).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def section_token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Tokens of every line of every document."""
    return token_attribution.token_counts(read(spark, source, "documents"))


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return license_notices.license_notices(read(spark, source, "documents"))


def fuzzy_duplicate_lines(spark: SparkSession, source: str) -> DataFrame:
    """Lines that nearly repeat an earlier line of the corpus."""
    return fuzzy_lines.duplicate_lines(read(spark, source, "documents"))


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Passages that repeat an earlier passage of the corpus."""
    return repeated_units.repeated_passages(read(spark, source, "documents"))


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Groups of near-duplicate documents on windows of four words."""
    return near_duplicates.near_duplicates(read(spark, source, "documents"), words=4)


def source_mixture(spark: SparkSession, source: str) -> DataFrame:
    """How often and when in training the mixture takes each document, in training order."""
    docs = read(spark, source, "documents").select("doc_id", "source", "text")
    return curriculum.by_first_position(curriculum.mix(docs).drop("text"))


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Benchmark items found in documents, re-parameterised ones included."""
    return template_leaks.leaks(read(spark, source, "documents"), read(spark, source, "benchmark"))


def telling_phrases(spark: SparkSession, source: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(read(spark, source, "documents"))


def near_duplicate_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Groups of near-duplicate vectors and how many others each is linked with."""
    return neighbour_graph.near_duplicate_vectors(read(spark, source, "embeddings").select("vec_id", "embedding"))
