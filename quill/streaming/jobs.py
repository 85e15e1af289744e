"""Streaming jobs over the delivery tables.

Each job is a stateful Structured Streaming aggregation whose state is one
row per key (article, or day x status x article), upserted into a parquet
target per micro-batch (``quill.streaming.upsert``).  Restarting with the
same checkpoint resumes from the last committed batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.functions.text import usable_payload
from quill.sources.tables import SCHEMAS
from quill.streaming.upsert import merged_view, run_to_end, upsert_writer

RECORD_KINDS = ("text", "keywords", "summary")
DEFAULT_LATENESS = "2 days"


def read_stream(spark: SparkSession, path: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet files of ``path`` with the table's fixed schema.

    ``path`` is a folder of parquet files (new files are picked up as they
    land), or a single local parquet file, streamed from its folder with a
    file-name filter.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


# ---- Current page records ----------------------------------------------------

def latest_record_per_kind(records: DataFrame) -> DataFrame:
    """Per article: for each kind the latest (written_at, record_id) record, and the latest time.

    ``max`` of a struct is order-independent and idempotent, so late rows
    and repeated rows cannot change a settled value.
    """
    aggs = [F.max(F.when(F.col("kind") == k, F.struct("written_at", "record_id", "payload"))).alias(k)
            for k in RECORD_KINDS]
    return records.groupBy("article_id").agg(*aggs, F.max("written_at").alias("updated_at"))


def current_records_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                           files_per_trigger: int | None = None) -> None:
    """Consume every record file under ``source`` and upsert current rows into ``target``."""
    state = latest_record_per_kind(read_stream(spark, source, "page_records", files_per_trigger))
    writer = state.writeStream.outputMode("update").foreachBatch(upsert_writer(target))
    run_to_end(writer, checkpoint)


CURRENT_RECORDS_SCHEMA = ("article_id bigint, text struct<written_at: timestamp, record_id: bigint, payload: string>, "
                          "keywords struct<written_at: timestamp, record_id: bigint, payload: string>, "
                          "summary struct<written_at: timestamp, record_id: bigint, payload: string>, "
                          "updated_at timestamp")


def current_records_table(spark: SparkSession, target: str) -> DataFrame:
    """(article_id, text, keywords, summary, updated_at) from the upserted target."""
    merged = merged_view(spark, target, ["article_id"], CURRENT_RECORDS_SCHEMA)
    return merged.select("article_id", *[usable_payload(F.col(f"{k}.payload")).alias(k) for k in RECORD_KINDS],
                         "updated_at")


# ---- Daily fetch status counts ---------------------------------------------------

def fetch_attempts_per_article(fetches: DataFrame, lateness: str) -> DataFrame:
    """Attempts per (UTC day, status, article); rows later than ``lateness`` behind the
    largest fetch time seen are dropped and their state is released."""
    return (fetches.withWatermark("fetched_at", lateness)
            .groupBy(F.window("fetched_at", "1 day").alias("w"), "status", "article_id")
            .agg(F.count("*").alias("attempts"))
            .select(F.to_date(F.col("w.start")).alias("day"), "status", "article_id", "attempts"))


def fetch_status_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                        lateness: str = DEFAULT_LATENESS, files_per_trigger: int | None = None) -> None:
    counts = fetch_attempts_per_article(read_stream(spark, source, "page_fetches", files_per_trigger), lateness)
    writer = counts.writeStream.outputMode("update").foreachBatch(upsert_writer(target))
    run_to_end(writer, checkpoint)


def daily_status_table(spark: SparkSession, target: str) -> DataFrame:
    """(day, status, attempts, articles) from the per-article counts in ``target``."""
    per_article = merged_view(spark, target, ["day", "status", "article_id"],
                              "day date, status string, article_id bigint, attempts bigint")
    return per_article.groupBy("day", "status").agg(
        F.sum("attempts").cast("bigint").alias("attempts"), F.count("*").cast("bigint").alias("articles"))
