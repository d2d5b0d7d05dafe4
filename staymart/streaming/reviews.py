"""Streams of review dumps and review scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.functions import review_text as rt
from staymart.plans.reviews import parse_dumps
from staymart.session import run_folder
from staymart.streaming.common import PartitionedState, run_until_caught_up, stream_table

LISTING_BUCKETS = 64


def listing_buckets(spark: SparkSession, path: str) -> PartitionedState:
    """State partitioned by a hash bucket of the listing id."""
    return PartitionedState(spark, path, "bucket", lambda df: F.pmod(F.xxhash64("listing_id"), F.lit(LISTING_BUCKETS)))


def parse_arriving_dumps(stream: DataFrame, folder: str, checkpoint: str) -> None:
    """Parse each batch of complete dump files and append its reviews under ``folder``.

    Every batch is written to its own ``batch=<id>`` folder, overwriting what a
    replay of the same batch may have left, so a restart neither loses nor repeats a
    file's reviews. The source must deliver whole files per batch (one file per dump).
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        reviews = parse_dumps(batch).select("file", "listing_id", "review")
        reviews.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")

    run_until_caught_up(stream, checkpoint, on_batch)


def read_parsed(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("file string, listing_id bigint, review string").parquet(folder).select(
        "file", "listing_id", "review"
    )


def maintain_listing_sentiment(stream: DataFrame, totals: PartitionedState, checkpoint: str) -> None:
    """Running positive and negative counts per listing from streamed score rows.

    The stream aggregates per listing in Spark's state store (update mode); each
    batch's updated totals replace the listings' rows in ``totals`` (partitioned by a
    hash bucket of the listing id), so a replayed batch writes the same totals again
    instead of adding them.
    """
    counts = stream.where(F.col("listing_id").isNotNull()).groupBy("listing_id").agg(
        F.count_if(F.col("sentiment") >= 0.05).alias("sentiment_positive"),
        F.count_if(F.col("sentiment") <= -0.05).alias("sentiment_negative"),
    )

    def replace_listings(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
        if current is None:
            return incoming
        return current.join(incoming.select("listing_id"), "listing_id", "left_anti").unionByName(incoming)

    def on_batch(batch: DataFrame, _batch_id: int) -> None:
        totals.upsert(batch, replace_listings)

    run_until_caught_up(counts, checkpoint, on_batch, output_mode="update")


def weekly_review_volume(stream: DataFrame, watermark: str = "30 days") -> DataFrame:
    """Reviews per city and review week from streamed dump lines.

    Only header lines matter, so the count needs no record reassembly. The state has one
    row per city and week. Write it in complete mode: then the watermark on the review date
    only reports progress, and reviews that arrive late still count.
    """
    text = rt.decode_latin1(F.col("line"))
    h = stream.select(
        rt.city_of_file(F.col("file")).alias("city"),
        rt.is_header(text).alias("is_header"),
        rt.header_listing_id(text).alias("listing_id"),
        rt.header_date(text).cast("timestamp").alias("review_ts"),
    ).where(F.col("is_header") & F.col("listing_id").isNotNull() & F.col("review_ts").isNotNull())
    return (
        h.withWatermark("review_ts", watermark)
        .groupBy("city", F.window("review_ts", "7 days", startTime="4 days").alias("week"))
        .agg(F.count(F.lit(1)).alias("reviews"))
        .select("city", F.to_date(F.col("week.start")).alias("week_start"), "reviews")
    )


# Jobs over a source folder --------------------------------------------------------


def stream_review_dump_parse(spark: SparkSession, source: str) -> DataFrame:
    folder = run_folder(spark, "stream-reviews")
    parse_arriving_dumps(
        stream_table(spark, source, "review_lines"), folder, run_folder(spark, "stream-checkpoint")
    )
    return read_parsed(spark, folder)


def stream_listing_sentiment_counts(spark: SparkSession, source: str) -> DataFrame:
    totals = listing_buckets(spark, run_folder(spark, "stream-listing-sentiment"))
    stream = stream_table(spark, source, "review_scores")
    maintain_listing_sentiment(stream, totals, run_folder(spark, "stream-checkpoint"))
    state = totals.rows()
    return state.where((F.col("sentiment_positive") > 0) | (F.col("sentiment_negative") > 0))


def start_weekly_review_volume(stream: DataFrame, folder: str, checkpoint: str, every: str | None = "1 hour"):
    """Start writing the counts of ``weekly_review_volume`` to Parquet under ``folder``.

    Every batch writes all weeks as a new version, ``batch=<number>``, that a replay of the
    batch overwrites; the latest version is current (``latest_weekly_volume``).

    With ``every`` (a processing-time interval) the query keeps running and updates on
    that schedule; with ``every=None`` it processes what is available and stops.
    """

    def write_version(weeks: DataFrame, batch: int) -> None:
        weeks.write.mode("overwrite").parquet(f"{folder}/batch={batch}")

    writer = (
        weekly_review_volume(stream)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_version)
    )
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def latest_weekly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """The counts that the last finished batch wrote."""
    versions = spark.read.schema("city string, week_start date, reviews bigint, batch int").parquet(folder)
    last = versions.agg(F.max("batch")).first()[0]
    return versions.where(F.col("batch") == F.lit(last)).drop("batch")


def stream_review_volume_windows(spark: SparkSession, source: str) -> DataFrame:
    """Weekly review counts per city, updated with every batch of dumps whatever their order."""
    folder = run_folder(spark, "stream-review-weeks")
    stream = stream_table(spark, source, "review_lines")
    start_weekly_review_volume(stream, folder, run_folder(spark, "stream-checkpoint"), every=None).awaitTermination()
    return latest_weekly_volume(spark, folder)
