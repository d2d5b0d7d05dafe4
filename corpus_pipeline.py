"""From raw documents to an ordered training mixture, one stage after another.

Each stage takes (spark, docs, source folder) and returns the documents it keeps; stages
are written as Parquet in the shared folder, so a lost executor never repeats an earlier
stage. All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.llm import curriculum, fuzzy_lines, language_id, near_duplicates, template_leaks
from staymart.llm.tables import read
from staymart.session import cut_lineage, run_folder

#: Score from which a predicted language is taken for a document that has none.
LANGUAGE_SCORE = 0.5


def identify_languages(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Fills in missing languages; documents whose language cannot be told go.

    These are null texts, texts without a letter, and, of the documents without a known
    language, those that the model finds less likely than not to be in any it has learnt.
    """
    found = language_id.identify(docs, language_id.train(docs)).where("lang_pred != 'und'")
    found = cut_lineage(found.groupBy(F.col("doc_id").alias("_of")).agg(F.max_by("lang_pred", "score").alias("_lang"), F.max("score").alias("_score")))
    told = docs.where("text is not null").join(found, F.col("doc_id") == F.col("_of"))
    sure = told.where(F.col("lang").isNotNull() | (F.col("_score") >= LANGUAGE_SCORE))
    return sure.withColumn("lang", F.coalesce("lang", "_lang")).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Cuts lines that nearly repeat an earlier one; documents left without words go."""
    return fuzzy_lines.without_lines(docs, fuzzy_lines.duplicate_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keeps the first document of each group of near-duplicates."""
    kept = cut_lineage(near_duplicates.near_duplicates(docs).where("kept").select("doc_id").distinct())
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keeps the documents that hold no benchmark item."""
    return template_leaks.without_leaks(docs, read(spark, source, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """The copies that the mixture takes, in training order."""
    return curriculum.in_training_order(curriculum.mix(docs))


STAGES = [
    ("language ID", identify_languages),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source mixture", mix_sources),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """All stages over the documents of the source folder."""
    docs, folder = read(spark, source, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
