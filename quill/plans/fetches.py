"""Page fetch attempts and extracted page records: counters and current views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.functions.text import blank_to_null, trim_ws, usable_payload
from quill.operators.ranking import distributed_row_number
from quill.plans.articles import FETCH_SLICES_SQL, fetch_slices
from quill.session import fresh_dir
from quill.sources.outputs import written
from quill.sources.store import KeyedStore
from quill.sources.tables import Tables

RECORD_KINDS = ("text", "keywords", "summary")


def fetch_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Attempts, distinct articles, pages without html and http codes per fetch status."""
    f = Tables(spark, root).page_fetches
    no_html = F.col("html").isNull() | (trim_ws("html") == "")
    return f.groupBy("status").agg(
        F.count("*").alias("attempts"),
        F.countDistinct("article_id").alias("articles"),
        F.count_if(no_html).alias("no_html"),
        F.array_sort(F.collect_set("http_code")).alias("http_codes"))


def fetch_retry_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per article: attempts, good fetches, first/last time, latest good fetch, latest status."""
    f = Tables(spark, root).page_fetches
    ok = (F.col("status") == "ok") & F.col("html").isNotNull() & (trim_ws("html") != "")
    return f.groupBy("article_id").agg(
        F.count("*").alias("attempts"),
        F.count_if(ok).alias("ok"),
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
        F.max(F.when(ok, F.struct("fetched_at", "fetch_id"))).alias("_ok"),
        F.max(F.struct("fetched_at", "fetch_id", "status")).alias("_last"),
    ).select("article_id", "attempts", "ok", "first_at", "last_at",
             F.col("_ok.fetch_id").alias("last_ok_fetch"), F.col("_last.status").alias("last_status"))


def fetch_latency_by_host(spark: SparkSession, root: str) -> DataFrame:
    """Per url host: attempts, failures, and the delay from delivery to an article's first good page.

    The delay runs in seconds from the article's earliest delivery and counts
    for the host that served the page.  Medians are read off one distributed
    numbering of all delays, so a host with most of the pages needs no task of its own.
    """
    t = Tables(spark, root)
    good = F.coalesce((F.col("status") == "ok") & (trim_ws("html") != ""), F.lit(False))
    fetches = t.page_fetches.select(
        "article_id", "fetch_id", "fetched_at", good.alias("good"),
        F.lower(blank_to_null(F.regexp_extract("url", "//([^/?#]*)", 1))).alias("host"))
    hosts = fetches.groupBy("host").agg(F.count("*").alias("attempts"), F.count_if(~F.col("good")).alias("failures"))

    first = fetches.where("good").groupBy("article_id").agg(F.min(F.struct("fetched_at", "fetch_id", "host")).alias("first"))
    delivered = t.articles.groupBy("article_id").agg(F.min("loaded_at").alias("loaded_at"))
    micros = F.unix_micros("first.fetched_at") - F.unix_micros("loaded_at")
    delays = first.join(delivered, "article_id").select("article_id", "first.host", (micros / 1e6).alias("delay"))
    numbered = distributed_row_number(delays, ["host", "delay", "article_id"], out="number")
    served = numbered.groupBy("host").agg(F.count("*").alias("first_pages"), F.min("number").alias("start"))
    middle = F.array(F.expr("start + (first_pages - 1) div 2"), F.expr("start + first_pages div 2"))
    medians = (served.select("host", "first_pages", F.explode(middle).alias("number"))
               .join(numbered.select("number", "delay"), "number")
               .groupBy("host", "first_pages").agg(F.avg("delay").alias("median_delay")))
    return (hosts.alias("h").join(medians.alias("m"), F.col("h.host").eqNullSafe(F.col("m.host")), "left")
            .select("h.host", "attempts", "failures", (F.col("failures") / F.col("attempts")).alias("failure_share"),
                    F.coalesce("first_pages", F.lit(0)).cast("bigint").alias("first_pages"), "median_delay"))


def record_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per record kind: rows, repeated rows, empty pages, articles and superseded records."""
    r = Tables(spark, root).page_records
    rows = r.groupBy("kind").agg(F.count("*").alias("rows"))
    distinct = r.distinct()
    per_kind = distinct.groupBy("kind").agg(
        F.count("*").alias("_distinct"),
        F.count_if(usable_payload("payload").isNull()).alias("empty"),
        F.countDistinct("article_id").alias("articles"))
    # One current record per (article, kind): the rest are superseded.
    return rows.join(per_kind, "kind").select(
        "kind", "rows", (F.col("rows") - F.col("_distinct")).alias("repeated"), "empty", "articles",
        (F.col("_distinct") - F.col("articles")).alias("superseded"))


def current_record_table(page_records: DataFrame) -> DataFrame:
    """One row per article: current text, keywords and summary, status and last write time.

    A single aggregation per article picks the latest record of each kind
    (written_at, then record_id), so late rows are applied by event time.
    """
    def latest(kind):
        return F.max(F.when(F.col("kind") == kind, F.struct("written_at", "record_id", "payload"))).alias(kind)

    agg = page_records.groupBy("article_id").agg(
        *[latest(k) for k in RECORD_KINDS], F.max("written_at").alias("updated_at"))
    text = usable_payload("text.payload")
    status = (F.when(text.isNotNull(), "ok")
              .when(F.col("text").isNotNull(), "empty").otherwise("missing"))
    return agg.select(
        "article_id", text.alias("text"),
        usable_payload("keywords.payload").alias("keywords"),
        usable_payload("summary.payload").alias("summary"),
        status.alias("status"), "updated_at")


def page_record_store(spark: SparkSession, path: str) -> KeyedStore:
    """The lasting table of page records at ``path``: the latest record per article and kind."""
    columns = {"article_id": "bigint", "kind": "string", "payload": "string", "record_id": "bigint", "written_at": "timestamp"}
    return KeyedStore(spark, path, columns, ["article_id", "kind"], ["written_at", "record_id"])


def current_page_records(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Latest extracted text, keywords and summary per article with a status.

    The records are merged into the record store at ``store`` (a new one by
    default), so that each further delivery adds to what earlier ones brought.
    """
    records = page_record_store(spark, store or fresh_dir(spark, "page-records"))
    records.merge(Tables(spark, root).page_records)
    return current_record_table(records.read())


def record_store_loads(spark: SparkSession, root: str) -> DataFrame:
    """What each fetch worker's records change when they are loaded into one record store, worker by worker."""
    loads = written(Tables(spark, root).page_records, "worker-loads", by=("worker",))
    store = page_record_store(spark, fresh_dir(spark, "page-records"))
    report = []
    for load in loads.groupBy("worker").agg(F.countDistinct("record_id").alias("records")).orderBy("worker").collect():
        changes = store.merge(loads.where(F.col("worker") == load["worker"]))
        report.append((load["worker"], load["records"], changes.inserted, changes.replaced, changes.ignored, changes.rows))
    return spark.createDataFrame(report, "worker int, records bigint, inserted bigint, replaced bigint, ignored bigint, "
                                         "store_rows bigint")


def fetch_backlog(spark: SparkSession, root: str, n: int = 16) -> DataFrame:
    """Urls that still lack a good page, in the worker slices of the whole download, with their last attempt."""
    good = F.coalesce((F.col("status") == "ok") & (trim_ws("html") != ""), F.lit(False))
    tried = Tables(spark, root).page_fetches.groupBy("article_id").agg(
        F.count("*").alias("attempts"), F.max(good).alias("good"),
        F.max(F.struct("fetched_at", "fetch_id", "status", "http_code")).alias("last"))
    open_ = (fetch_slices(spark, root, n).drop("position").join(tried, "article_id", "left")
             .where(~F.coalesce("good", F.lit(False))))
    return distributed_row_number(open_, ["article_id"], ["slice"], out="position").select(
        "article_id", "url", "slice", F.col("position").cast("int"), F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        F.col("last.status").alias("last_status"), F.col("last.http_code").alias("last_code"))


FETCH_STATUS_COUNTS_SQL = r"""
SELECT status, count(*) AS attempts, count(DISTINCT article_id) AS articles,
       count(*) FILTER (WHERE html IS NULL OR regexp_replace(html, '^\s+|\s+$', '', 'g') = '') AS no_html,
       coalesce(list_sort(list(DISTINCT http_code) FILTER (WHERE http_code IS NOT NULL)), []) AS http_codes
FROM page_fetches GROUP BY status
"""

FETCH_RETRY_SUMMARY_SQL = r"""
WITH f AS (SELECT *, status = 'ok' AND html IS NOT NULL AND regexp_replace(html, '^\s+|\s+$', '', 'g') <> '' AS good
           FROM page_fetches)
SELECT article_id, count(*) AS attempts, count(*) FILTER (WHERE good) AS ok,
       min(fetched_at) AS first_at, max(fetched_at) AS last_at,
       arg_max(fetch_id, (fetched_at, fetch_id)) FILTER (WHERE good) AS last_ok_fetch,
       arg_max(status, (fetched_at, fetch_id)) AS last_status
FROM f GROUP BY article_id
"""

FETCH_LATENCY_BY_HOST_SQL = r"""
WITH f AS (SELECT *, coalesce(status = 'ok' AND regexp_replace(html, '^\s+|\s+$', '', 'g') <> '', false) AS good,
                  nullif(lower(regexp_replace(regexp_extract(url, '//([^/?#]*)', 1), '^\s+|\s+$', '', 'g')), '') AS host
           FROM page_fetches),
p AS (SELECT article_id, host, fetched_at FROM f WHERE good
      QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY fetched_at, fetch_id) = 1),
a AS (SELECT article_id, min(loaded_at) AS loaded_at FROM articles GROUP BY 1),
d AS (SELECT host, count(*) AS first_pages, median((epoch_us(fetched_at) - epoch_us(loaded_at)) / 1e6) AS median_delay
      FROM p JOIN a USING (article_id) GROUP BY host),
h AS (SELECT host, count(*) AS attempts, count(*) FILTER (WHERE NOT good) AS failures FROM f GROUP BY host)
SELECT h.host, attempts, failures, failures / attempts AS failure_share,
       coalesce(first_pages, 0) AS first_pages, median_delay
FROM h LEFT JOIN d ON h.host IS NOT DISTINCT FROM d.host
"""

RECORD_STATUS_COUNTS_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM page_records),
r AS (SELECT kind, count(*) AS rows FROM page_records GROUP BY kind),
k AS (SELECT kind, count(*) AS n,
             count(*) FILTER (WHERE payload IS NULL OR regexp_replace(payload, '^\s+|\s+$', '', 'g') IN ('', 'Empty')) AS empty,
             count(DISTINCT article_id) AS articles
      FROM d GROUP BY kind)
SELECT kind, rows, rows - n AS repeated, empty, articles, n - articles AS superseded FROM r JOIN k USING (kind)
"""

CURRENT_PAGE_RECORDS_SQL = r"""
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
       CASE WHEN max(val) FILTER (WHERE kind = 'text') IS NOT NULL THEN 'ok'
            WHEN count(*) FILTER (WHERE kind = 'text') > 0 THEN 'empty' ELSE 'missing' END AS status,
       u.updated_at
FROM u LEFT JOIN v USING (article_id) GROUP BY u.article_id, u.updated_at
"""

RECORD_STORE_LOADS_SQL = r"""
WITH c AS (SELECT worker, article_id, kind, max(row(written_at, record_id)) AS latest FROM page_records GROUP BY ALL),
b AS (SELECT *, max(latest) OVER (PARTITION BY article_id, kind ORDER BY worker ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stored
      FROM c),
o AS (SELECT worker, count(*) FILTER (WHERE stored IS NULL) AS inserted, count(*) FILTER (WHERE latest > stored) AS replaced,
             count(*) FILTER (WHERE latest <= stored) AS ignored FROM b GROUP BY worker),
r AS (SELECT worker, count(DISTINCT record_id) AS records FROM page_records GROUP BY worker)
SELECT worker, records, inserted, replaced, ignored, CAST(sum(inserted) OVER (ORDER BY worker) AS BIGINT) AS store_rows
FROM r JOIN o USING (worker)
"""

FETCH_BACKLOG_SQL = "WITH slices AS (" + FETCH_SLICES_SQL + r"""),
f AS (SELECT article_id, count(*) AS attempts, arg_max(status, (fetched_at, fetch_id)) AS last_status,
             max(row(fetched_at, fetch_id, http_code)) AS last,
             bool_or(coalesce(status = 'ok' AND regexp_replace(html, '^\s+|\s+$', '', 'g') <> '', false)) AS good
      FROM page_fetches GROUP BY article_id)
SELECT article_id, url, slice, CAST(row_number() OVER (PARTITION BY slice ORDER BY article_id) AS INTEGER) AS position,
       coalesce(attempts, 0) AS attempts, last_status, last[3] AS last_code
FROM slices LEFT JOIN f USING (article_id) WHERE NOT coalesce(good, false)
"""
