"""Streams resumed after a stop, the restartable run, and the prediction export file."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from quill.plans import batch_run, streams
from quill.sources.tables import Tables
from quill.streaming import jobs
from tests.conftest import data_root
from tests.oracle import spark_rows, sql_rows


def split_into_files(spark, root, name, folder, parts, order_col):
    """Write the table as ``parts`` files, rows dealt out of order (latest first)."""
    df = Tables(spark, root).__getattr__(name)
    dealt = df.withColumn("_f", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part{i}")
        dealt.filter(F.col("_f") == i).drop("_f").orderBy(F.col(order_col).desc()).coalesce(1) \
            .write.parquet(path)
        paths.append(path)
    return paths


def move_files(paths, dest):
    os.makedirs(dest, exist_ok=True)
    for p in paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(dest, os.path.basename(p) + "-" + f))


def test_current_records_stream_resumes_without_loss_or_double_apply(spark, scratch_dir):
    root = data_root("odd")
    parts = split_into_files(spark, root, "page_records", os.path.join(scratch_dir, "src"), 4, "written_at")
    source = os.path.join(scratch_dir, "stream-in")
    target, checkpoint = os.path.join(scratch_dir, "target"), os.path.join(scratch_dir, "ck")
    move_files(parts[:2], source)
    jobs.current_records_stream(spark, source, target, checkpoint, files_per_trigger=1)
    move_files(parts[2:], source)
    jobs.current_records_stream(spark, source, target, checkpoint, files_per_trigger=1)
    # A rerun with nothing new changes nothing.
    jobs.current_records_stream(spark, source, target, checkpoint, files_per_trigger=1)
    got = spark_rows(jobs.current_records_table(spark, target))
    assert got == sql_rows(root, streams.STREAM_CURRENT_PAGE_RECORDS_SQL)


def test_fetch_status_stream_resumes_without_double_counts(spark, scratch_dir):
    root = data_root("sf0.01")
    source = os.path.join(scratch_dir, "stream-in")
    target, checkpoint = os.path.join(scratch_dir, "target"), os.path.join(scratch_dir, "ck")
    # Files in event-time order: nothing is later than the allowed lateness.
    ordered = Tables(spark, root).page_fetches.withColumn(
        "_b", F.ntile(3).over(Window.orderBy("fetched_at", "fetch_id")))
    for i in range(1, 4):
        ordered.filter(F.col("_b") == i).drop("_b").coalesce(1).write.parquet(
            os.path.join(scratch_dir, "ordered", f"b{i}"))
    move_files([os.path.join(scratch_dir, "ordered", "b1")], source)
    jobs.fetch_status_stream(spark, source, target, checkpoint)
    move_files([os.path.join(scratch_dir, "ordered", f"b{i}") for i in (2, 3)], source)
    jobs.fetch_status_stream(spark, source, target, checkpoint, files_per_trigger=1)
    got = spark_rows(jobs.daily_status_table(spark, target))
    assert got == sql_rows(root, streams.STREAM_FETCH_STATUS_DAILY_SQL)


def test_a_new_delivery_in_the_same_folder_starts_a_new_run(spark, scratch_dir):
    given = Tables(spark, data_root("sf0.001"))
    for name in batch_run.INPUTS:
        getattr(given, name).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    before = batch_run.run_folder(spark, scratch_dir)
    assert batch_run.run_folder(spark, scratch_dir) == before
    first = batch_run.classify_articles_end_to_end(spark, scratch_dir).count()
    # Made-up ids: the test articles come again as new ones.
    late = given.articles.where("split = 'test'").withColumn("article_id", F.col("article_id") + 10**9)
    late.write.mode("append").parquet(os.path.join(scratch_dir, "articles.parquet"))
    assert batch_run.run_folder(spark, scratch_dir) != before
    assert batch_run.classify_articles_end_to_end(spark, scratch_dir).count() == 2 * first > 0
