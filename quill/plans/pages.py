"""Page text, keywords and record dump parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quill.functions.text import trim_ws, word_tokens
from quill.operators.dictionary import bounded_broadcast, stop_word_set
from quill.operators.summary import line_array, summaries
from quill.sources.pages import visible_text
from quill.sources.records import parse_records
from quill.sources.outputs import written
from quill.sources.tables import Tables

KEYWORDS_PER_PAGE = 10


def page_text_from_html(spark: SparkSession, root: str) -> DataFrame:
    """Visible text of every fetched page (NULL when there is no html)."""
    f = Tables(spark, root).page_fetches
    return f.select("fetch_id", "article_id", visible_text("html").alias("text"))


def keyword_lists(pages: DataFrame, key: str, stop: DataFrame, k: int = KEYWORDS_PER_PAGE) -> DataFrame:
    """``key`` and its k most frequent ``tokens`` that are no stop words, comma-joined; ties by term."""
    terms = pages.select(key, F.explode("tokens").alias("term"))
    terms = terms.join(stop, terms["term"] == stop["word"], "left_anti")
    counts = terms.groupBy(key, "term").agg(F.count("*").alias("n"))
    w = Window.partitionBy(key).orderBy(F.col("n").desc(), F.col("term"))
    top = counts.withColumn("r", F.row_number().over(w)).filter(F.col("r") <= k)
    return top.groupBy(key).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("r", "term"))),
                                 lambda x: x["term"]), ",").alias("keywords"))


def page_keywords(spark: SparkSession, root: str, k: int = KEYWORDS_PER_PAGE) -> DataFrame:
    """The k most frequent non-stop-word terms of every good fetch, comma-joined."""
    t = Tables(spark, root)
    pages = t.page_fetches.filter(F.col("status") == "ok").select(
        "fetch_id", "article_id", word_tokens(F.lower(visible_text("html"))).alias("tokens"))
    joined = keyword_lists(pages, "fetch_id", bounded_broadcast(stop_word_set(t.stop_words)), k)
    return (pages.select("fetch_id", "article_id").join(joined, "fetch_id", "left")
            .select("fetch_id", "article_id", F.coalesce("keywords", F.lit("")).alias("keywords")))


def extracted_records(fetches: DataFrame, stop_words: DataFrame) -> DataFrame:
    """One row per fetched article: text, keywords and summary of its latest page with visible text.

    Later attempts without visible text change nothing.  An article without
    any such page has the status ``empty`` and nulls.
    """
    text = visible_text("html")
    usable = (F.col("status") == "ok") & (trim_ws("text") != "")
    latest = F.max(F.when(usable, F.struct("fetched_at", "fetch_id", "text"))).alias("page")
    pages = written(fetches.withColumn("text", text).groupBy("article_id").agg(latest)
                    .select("article_id", "page.fetch_id", "page.text"), "latest-pages")
    found = pages.where("text is not null").select("article_id", F.lower("text").alias("text"))
    stop = bounded_broadcast(stop_word_set(stop_words))
    keywords = keyword_lists(found.select("article_id", word_tokens("text").alias("tokens")), "article_id", stop)
    when_found = lambda c: F.when(F.col("text").isNotNull(), F.coalesce(c, F.lit(""))).alias(c)
    return (pages.join(keywords, "article_id", "left").join(summaries(found, stop, split=line_array), "article_id", "left")
            .select("article_id", "fetch_id", F.when(F.col("text").isNull(), "empty").otherwise("ok").alias("status"),
                    "text", when_found("keywords"), when_found("summary")))


def page_records_from_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Text, keywords and summary of each article's latest usable page (written as a table)."""
    t = Tables(spark, root)
    return written(extracted_records(t.page_fetches, t.stop_words), "extracted-records")


def parse_record_dumps(spark: SparkSession, root: str, layouts: dict | None = None) -> DataFrame:
    """One row per well-formed record of every dump file.

    ``layouts`` maps a layout name to its (record, field) separators.  The
    malformed records are written to a quarantine table, with the rows of
    ``record_dump_quarantine``.
    """
    good, bad = parse_records(Tables(spark, root).record_dumps, layouts)
    written(bad, "record-dump-quarantine")
    return good


def record_dump_quarantine(spark: SparkSession, root: str, layouts: dict | None = None) -> DataFrame:
    """The malformed records of every dump file, raw, with the reason each was rejected.

    ``no_separator``: the record holds no field separator.  ``bad_id``: what
    stands before it is not a 64-bit number.  ``unknown_layout``: the whole
    file could not be split.
    """
    return parse_records(Tables(spark, root).record_dumps, layouts)[1]


VISIBLE_TEXT_SQL = r"""
array_to_string(list_transform(list_filter(list_transform(
  flatten(list_transform(string_split(
    replace(replace(replace(replace(replace(
      regexp_replace(regexp_replace(regexp_replace(regexp_replace({x},
        '(?is)<script\b[^>]*>.*?</script\s*>', '', 'g'), '(?is)<style\b[^>]*>.*?</style\s*>', '', 'g'),
        '(?s)<!--.*?-->', '', 'g'), '<[^>]*>', '', 'g'),
      '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&'),
    chr(10)), lambda l: string_split_regex(l, ' {2,}'))),
  lambda p: regexp_replace(p, '^\s+|\s+$', '', 'g')),
  lambda p: p <> '' AND len(string_split(p, ' ')) >= 8 AND NOT contains(p, '<')),
  lambda p: regexp_replace(p, '[^a-zA-Z]', ' ', 'g')), chr(10))"""

PAGE_TEXT_FROM_HTML_SQL = ("SELECT fetch_id, article_id, " + VISIBLE_TEXT_SQL.replace("{x}", "html")
                           + " AS text FROM page_fetches")

PAGE_KEYWORDS_SQL = r"""
WITH stop AS (SELECT DISTINCT lower(regexp_replace(word, '^\s+|\s+$', '', 'g')) AS word FROM stop_words),
p AS (SELECT fetch_id, article_id, lower(""" + VISIBLE_TEXT_SQL.replace("{x}", "html") + r""") AS txt
      FROM page_fetches WHERE status = 'ok'),
t AS (SELECT fetch_id, unnest(list_filter(string_split(regexp_replace(regexp_replace(coalesce(txt, ''),
        '[^\p{L}\p{N}_]+', ' ', 'g'), '[\p{L}\p{N}_]*\p{Nd}[\p{L}\p{N}_]*', '', 'g'), ' '), lambda x: x <> '')) AS term FROM p),
c AS (SELECT fetch_id, term, count(*) AS n FROM t WHERE term NOT IN (SELECT word FROM stop) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY fetch_id ORDER BY n DESC, term) AS rk FROM c),
k AS (SELECT fetch_id, string_agg(term, ',' ORDER BY rk) AS keywords FROM r WHERE rk <= 10 GROUP BY 1)
SELECT p.fetch_id, p.article_id, coalesce(k.keywords, '') AS keywords FROM p LEFT JOIN k USING (fetch_id)
"""

DUMP_RECORDS = r"""
WITH d AS (
  SELECT dump_id, path, kind, CASE layout WHEN 'new' THEN '###' WHEN 'old' THEN '##' END AS rs,
         CASE layout WHEN 'new' THEN '||' WHEN 'old' THEN '|' END AS fs, content FROM record_dumps),
p AS (SELECT dump_id, path, kind, fs,
             list_filter(string_split(content, rs), lambda r: regexp_replace(r, '^\s+|\s+$', '', 'g') <> '') AS recs
      FROM d),
e AS (SELECT dump_id, path, kind, fs, unnest(recs) AS record, generate_subscripts(recs, 1) AS position FROM p),
g AS (SELECT dump_id, path, CAST(position AS INTEGER) AS position, kind, record, instr(record, fs) AS sep_at,
             regexp_replace(substr(record, 1, instr(record, fs) - 1), '^\s+|\s+$', '', 'g') AS raw_id,
             replace(substr(record, instr(record, fs) + length(fs)), fs, ' ') AS rest FROM e)"""

PARSE_RECORD_DUMPS_SQL = DUMP_RECORDS + r"""
SELECT dump_id, position, kind, CAST(raw_id AS BIGINT) AS article_id,
       CASE WHEN regexp_replace(rest, '^\s+|\s+$', '', 'g') IN ('', 'Empty') THEN NULL ELSE rest END AS text
FROM g WHERE sep_at > 0 AND regexp_full_match(raw_id, '[0-9]+') AND TRY_CAST(raw_id AS BIGINT) IS NOT NULL
"""

RECORD_DUMP_QUARANTINE_SQL = DUMP_RECORDS + r"""
SELECT dump_id, path, kind, position, CASE WHEN sep_at > 0 THEN 'bad_id' ELSE 'no_separator' END AS reason, record
FROM g WHERE sep_at = 0 OR NOT regexp_full_match(raw_id, '[0-9]+') OR TRY_CAST(raw_id AS BIGINT) IS NULL
UNION ALL
SELECT dump_id, path, kind, NULL, 'unknown_layout', content
FROM record_dumps WHERE layout IS NULL OR layout NOT IN ('new', 'old')
"""
