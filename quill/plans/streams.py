"""Streaming queries run over a table folder: the table is replayed as a stream.

Each call consumes the whole table with a fresh checkpoint and target in
the session's shared folder and returns the merged target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quill.session import fresh_dir
from quill.sources.tables import Tables, table_path
from quill.streaming import jobs, knn


def stream_current_page_records(spark: SparkSession, root: str) -> DataFrame:
    """Current text, keywords and summary per article, kept while records stream in."""
    run = fresh_dir(spark, "stream-records")
    jobs.current_records_stream(spark, table_path(root, "page_records"), run + "/target", run + "/checkpoint")
    return jobs.current_records_table(spark, run + "/target")


def stream_fetch_status_daily(spark: SparkSession, root: str, lateness: str = jobs.DEFAULT_LATENESS) -> DataFrame:
    """Attempts and distinct articles per UTC day and status, kept while attempts stream in."""
    run = fresh_dir(spark, "stream-fetches")
    jobs.fetch_status_stream(spark, table_path(root, "page_fetches"), run + "/target", run + "/checkpoint",
                             lateness)
    return jobs.daily_status_table(spark, run + "/target")


def stream_knn_predictions(spark: SparkSession, root: str) -> DataFrame:
    """kNN category of each test article as deliveries stream in, against a fixed train model."""
    t = Tables(spark, root)
    run = fresh_dir(spark, "stream-knn")
    knn.write_training_model(t, run + "/model")
    knn.knn_prediction_stream(t, table_path(root, "articles"), run + "/model", run + "/target",
                              run + "/checkpoint")
    return knn.streamed_predictions(spark, run + "/target")


# Equivalent DuckDB statements: once the stream has consumed the whole table,
# the merged targets equal these batch results.
STREAM_CURRENT_PAGE_RECORDS_SQL = r"""
WITH c AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY article_id, kind ORDER BY written_at DESC, record_id DESC,
           payload DESC NULLS LAST) AS rn FROM page_records) WHERE rn = 1),
v AS (SELECT article_id, kind,
             CASE WHEN payload IS NULL OR regexp_replace(payload, '^\s+|\s+$', '', 'g') IN ('', 'Empty')
                  THEN NULL ELSE payload END AS val FROM c),
u AS (SELECT article_id, max(written_at) AS updated_at FROM page_records GROUP BY 1)
SELECT u.article_id,
       max(val) FILTER (WHERE kind = 'text') AS text,
       max(val) FILTER (WHERE kind = 'keywords') AS keywords,
       max(val) FILTER (WHERE kind = 'summary') AS summary,
       u.updated_at
FROM u LEFT JOIN v USING (article_id) GROUP BY u.article_id, u.updated_at
"""

STREAM_FETCH_STATUS_DAILY_SQL = r"""
SELECT CAST(fetched_at AS DATE) AS day, status, count(*) AS attempts, count(DISTINCT article_id) AS articles
FROM page_fetches GROUP BY 1, 2
"""
