"""Article deliveries: the current table, lookups, splits, numbering, slices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quill.functions.text import blank_to_null, trim_ws, usable_payload, word_tokens
from quill.operators.current import (clean_current, current_articles, current_records,
                                     is_valid_row, latest_by, lower_title)
from quill.operators.learn import HOLDOUT_SEED, holdout_part
from quill.operators.ranking import distributed_row_number
from quill.plans.documents_sql import CURRENT_ARTICLES, CURRENT_RECORDS
from quill.session import fresh_dir
from quill.sources.outputs import written
from quill.sources.tables import Tables, read_checked


def merged_articles(articles: DataFrame) -> DataFrame:
    """One current row per article with validity and delivery counters.

    Exact repeated rows count once.  ``valid`` marks train rows with a
    category 0-4 and test rows without one; other rows keep their category
    as delivered and belong in quarantine.
    """
    distinct_rows = articles.distinct()
    order = ["loaded_at", "batch", "title", "url", "category", "split"]
    merged = distinct_rows.groupBy("article_id").agg(
        F.max(F.struct(*order)).alias("_row"),
        F.count("*").alias("n_rows"),
        F.countDistinct("batch").cast("int").alias("n_batches"))
    return merged.select(
        "article_id",
        blank_to_null("_row.title").alias("title"),
        blank_to_null("_row.url").alias("url"),
        F.col("_row.category").alias("category"),
        F.col("_row.split").alias("split"),
        is_valid_row("_row.split", "_row.category").alias("valid"),
        F.col("_row.loaded_at").alias("loaded_at"),
        "n_rows", "n_batches")


def ingest_articles(spark: SparkSession, root: str) -> DataFrame:
    """Merge all deliveries into one validated current row per article.

    The schema is checked at the read; the merged table is written, and its
    rows that are not valid are written to a quarantine table beside it.
    """
    merged = written(merged_articles(read_checked(spark, root, "articles")), "current-articles")
    written(merged.filter(~F.col("valid")), "quarantined-articles")
    return merged


def article_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of an article's title, url and label with the time it was valid (written).

    Deliveries that repeat the state before them make no version of their own.
    """
    state = ["title", "url", "category", "split"]
    rows = latest_by(Tables(spark, root).articles, ["article_id", "loaded_at"], ["batch", *state])
    by_time = Window.partitionBy("article_id").orderBy("loaded_at")
    starts = rows.withColumn("_new", ~F.struct(*state).eqNullSafe(F.lag(F.struct(*state)).over(by_time))).where("_new")
    versions = starts.select("article_id", F.row_number().over(by_time).alias("version"), *state,
                             F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(by_time).alias("valid_to"))
    return written(versions, "article-versions")


def split_fields(current: DataFrame) -> DataFrame:
    """Long form of the id->title, id->url and id->category tables."""
    cur = clean_current(current)
    titles = cur.select("article_id", F.lit("title").alias("field"), F.col("title").alias("value"))
    urls = cur.select("article_id", F.lit("url").alias("field"), F.col("url").alias("value"))
    cats = cur.filter(F.col("label").isNotNull()).select(
        "article_id", F.lit("category").alias("field"), F.col("label").cast("string").alias("value"))
    return titles.unionByName(urls).unionByName(cats)


def split_article_files(spark: SparkSession, root: str) -> DataFrame:
    """The current articles as three key-value tables, told apart by ``field``.

    Each table is also exported as tab-separated text (id, value) in its own folder.
    """
    fields = written(split_fields(current_articles(Tables(spark, root).articles)), "article-fields")
    export = fresh_dir(spark, "article-files")
    for field in ("title", "url", "category"):
        (fields.filter(F.col("field") == field).select("article_id", "value")
         .write.option("sep", "\t").csv(f"{export}/{field}"))
    return fields


def title_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased, trimmed current title per article (NULL stays NULL)."""
    cur = current_articles(Tables(spark, root).articles)
    return cur.select("article_id", lower_title("title").alias("title"))


def train_labels(articles: DataFrame) -> DataFrame:
    """(article_id, label) of current train articles with a valid category."""
    cur = clean_current(current_articles(articles))
    return cur.filter(F.col("label").isNotNull()).select("article_id", "label")


def label_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Category of every current train article whose category is 0-4."""
    return train_labels(Tables(spark, root).articles).withColumnRenamed("label", "category")


def class_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Train articles per category, share of all, and the majority-versus-rest label."""
    counts = (train_labels(Tables(spark, root).articles)
              .groupBy(F.col("label").alias("category")).agg(F.count("*").alias("articles")))
    # At most five rows: the window over all of them is free.
    total = F.sum("articles").over(Window.partitionBy())
    return counts.select("category", "articles", (F.col("articles") / total).alias("share"),
                         F.when(F.col("category") == 4, 0).otherwise(1).alias("binary"))


def holdout_split(spark: SparkSession, root: str, seed: int = HOLDOUT_SEED) -> DataFrame:
    """Train articles with a repeatable part: 'train' (about 80 %) or 'valid'."""
    labels = train_labels(Tables(spark, root).articles)
    return labels.select("article_id", "label", holdout_part("article_id", seed).alias("part"))


def sample_fraction(df: DataFrame, fraction: float, seed: int, id_col: str = "article_id") -> DataFrame:
    """Exactly round(fraction * n) distinct rows, chosen by a seeded hash of the id."""
    n = df.count()
    k = int(round(fraction * n))
    keyed = df.withColumn("_h", F.xxhash64(F.col(id_col), F.lit(seed)))
    numbered = distributed_row_number(keyed, ["_h", id_col], out="_rn")
    return numbered.filter(F.col("_rn") <= k).drop("_h", "_rn")


def sample_20pct(spark: SparkSession, root: str, seed: int = 7) -> DataFrame:
    """A repeatable fifth of the current train articles, without replacement."""
    return sample_fraction(train_labels(Tables(spark, root).articles), 0.2, seed)


def dense_article_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Delivery/article pairs numbered 1..n by batch, then article_id."""
    pairs = Tables(spark, root).articles.select("batch", "article_id").distinct()
    return distributed_row_number(pairs, ["batch", "article_id"], out="number")


def batch_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per article: deliveries it came in and whether its title or label changed."""
    a = Tables(spark, root).articles
    title = F.coalesce(trim_ws("title"), F.lit(""))
    out = a.groupBy("article_id").agg(
        F.array_sort(F.collect_set("batch")).alias("batches"),
        F.count("*").alias("rows"),
        F.countDistinct(title).cast("int").alias("titles"),
        F.countDistinct(F.struct("category")).cast("int").alias("labels"))
    return out.withColumn("changed", (F.col("titles") > 1) | (F.col("labels") > 1))


def fetch_slices(spark: SparkSession, root: str, n: int = 16) -> DataFrame:
    """Urls of current articles in id order cut into n contiguous slices (as ntile)."""
    cur = clean_current(current_articles(Tables(spark, root).articles))
    urls = cur.filter(F.col("url").isNotNull()).select("article_id", "url")
    m = urls.count()
    q, r = divmod(m, n)
    numbered = distributed_row_number(urls, ["article_id"], out="_rn")
    rn = F.col("_rn")
    big = r * (q + 1)
    slice_ = F.when(rn <= big, F.floor((rn - 1) / (q + 1)) + 1)
    start = F.when(rn <= big, (slice_ - 1) * (q + 1))
    if q > 0:
        slice_ = slice_.otherwise(F.floor((rn - big - 1) / q) + r + 1)
        start = start.otherwise(big + (F.floor((rn - big - 1) / q)) * q)
    return numbered.select("article_id", "url", slice_.cast("int").alias("slice"),
                           (rn - start).cast("int").alias("position"))


def text_status(articles: DataFrame, page_records: DataFrame) -> DataFrame:
    """Current articles with their current text record (if any) and its usable body."""
    cur = clean_current(current_articles(articles))
    text = current_records(page_records.filter(F.col("kind") == "text")).select(
        "article_id", F.lit(True).alias("has_record"), "payload",
        usable_payload("payload").alias("body"))
    return cur.join(text, "article_id", "left")


def title_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Articles that share a cleaned title, with the labels they carry.

    ``conflict`` marks titles that occur under more than one label; these are
    worth a look before training.  Titles without words form no group.
    """
    current = clean_current(current_articles(Tables(spark, root).articles))
    titles = current.select("article_id", "label", F.array_join(word_tokens("title"), " ").alias("title"))
    per_label = (titles.where("title != ''").groupBy("title", "label")
                 .agg(F.count("*").alias("n"), F.collect_list("article_id").alias("ids")))
    groups = per_label.groupBy("title").agg(
        F.sum("n").alias("articles"), F.array_sort(F.flatten(F.collect_list("ids"))).alias("article_ids"),
        F.array_sort(F.collect_list(F.when(F.col("label").isNotNull(), F.struct("label", "n")))).alias("labelled"))
    return groups.where("articles > 1").select(
        "title", "articles", "article_ids", F.col("labelled.label").alias("labels"),
        F.col("labelled.n").alias("label_counts"), (F.size("labelled") > 1).alias("conflict"))


def missing_pages(spark: SparkSession, root: str) -> DataFrame:
    """Current articles without usable page text, with the reason."""
    t = Tables(spark, root)
    s = text_status(t.articles, t.page_records)
    return s.filter(F.col("body").isNull()).select(
        "article_id", "split",
        F.when(F.col("has_record").isNull(), "no_record").otherwise("empty").alias("reason"))


def augment_with_title(spark: SparkSession, root: str) -> DataFrame:
    """A text for every current article: its page text, else its trimmed title."""
    t = Tables(spark, root)
    s = text_status(t.articles, t.page_records)
    return s.select(
        "article_id",
        F.coalesce("body", "title", F.lit("")).alias("text"),
        F.when(F.col("body").isNotNull(), "page").otherwise("title").alias("source"))


INGEST_ARTICLES_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM articles),
agg AS (SELECT article_id, count(*) AS n_rows, CAST(count(DISTINCT batch) AS INTEGER) AS n_batches FROM d GROUP BY 1),
pick AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY loaded_at DESC,
         batch DESC, title DESC NULLS LAST, url DESC NULLS LAST, category DESC NULLS LAST, split DESC NULLS LAST) rn FROM d) WHERE rn = 1)
SELECT p.article_id, nullif(regexp_replace(title, '^\s+|\s+$', '', 'g'), '') AS title,
       nullif(regexp_replace(url, '^\s+|\s+$', '', 'g'), '') AS url, category, split,
       coalesce((split = 'train' AND category IN (0,1,2,3,4)) OR (split = 'test' AND category IS NULL), false) AS valid,
       loaded_at, n_rows, n_batches
FROM pick p JOIN agg USING (article_id)
"""

SPLIT_ARTICLE_FILES_SQL = "WITH " + CURRENT_ARTICLES + r"""
SELECT article_id, 'title' AS field, title AS value FROM cur
UNION ALL SELECT article_id, 'url', url FROM cur
UNION ALL SELECT article_id, 'category', CAST(label AS VARCHAR) FROM cur WHERE label IS NOT NULL
"""

TITLE_LOOKUP_SQL = "WITH " + CURRENT_ARTICLES + "\nSELECT article_id, title_key AS title FROM cur"

LABEL_LOOKUP_SQL = "WITH " + CURRENT_ARTICLES + "\nSELECT article_id, label AS category FROM cur WHERE label IS NOT NULL"

CLASS_HISTOGRAM_SQL = "WITH " + CURRENT_ARTICLES + r""",
c AS (SELECT label AS category, count(*) AS articles FROM cur WHERE label IS NOT NULL GROUP BY 1)
SELECT category, articles, articles / sum(articles) OVER () AS share,
       CASE WHEN category = 4 THEN 0 ELSE 1 END AS binary
FROM c
"""

DENSE_ARTICLE_NUMBERS_SQL = r"""
SELECT batch, article_id, row_number() OVER (ORDER BY batch, article_id) AS number
FROM (SELECT DISTINCT batch, article_id FROM articles)
"""

BATCH_OVERLAP_SQL = r"""
SELECT article_id, list_sort(list(DISTINCT batch)) AS batches, count(*) AS rows,
       CAST(count(DISTINCT coalesce(regexp_replace(title, '^\s+|\s+$', '', 'g'), '')) AS INTEGER) AS titles,
       CAST(count(DISTINCT coalesce(CAST(category AS VARCHAR), 'null')) AS INTEGER) AS labels,
       count(DISTINCT coalesce(regexp_replace(title, '^\s+|\s+$', '', 'g'), '')) > 1
         OR count(DISTINCT coalesce(CAST(category AS VARCHAR), 'null')) > 1 AS changed
FROM articles GROUP BY article_id
"""

FETCH_SLICES_SQL = "WITH " + CURRENT_ARTICLES + r"""
SELECT article_id, url, CAST(s AS INTEGER) AS slice,
       CAST(row_number() OVER (PARTITION BY s ORDER BY article_id) AS INTEGER) AS position
FROM (SELECT article_id, url, ntile(16) OVER (ORDER BY article_id) AS s FROM cur WHERE url IS NOT NULL)
"""

MISSING_PAGES_SQL = "WITH " + CURRENT_ARTICLES + "," + CURRENT_RECORDS + r"""
SELECT c.article_id, c.split, CASE WHEN r.article_id IS NULL THEN 'no_record' ELSE 'empty' END AS reason
FROM cur c LEFT JOIN (SELECT article_id FROM rec_cur WHERE kind = 'text') r USING (article_id)
LEFT JOIN body b USING (article_id)
WHERE b.body IS NULL
"""

AUGMENT_WITH_TITLE_SQL = "WITH " + CURRENT_ARTICLES + "," + CURRENT_RECORDS + r"""
SELECT c.article_id, coalesce(b.body, c.title, '') AS text,
       CASE WHEN b.body IS NOT NULL THEN 'page' ELSE 'title' END AS source
FROM cur c LEFT JOIN body b USING (article_id)
"""

TITLE_DUPLICATE_GROUPS_SQL = "WITH " + CURRENT_ARTICLES + r""",
w AS (SELECT article_id, label, array_to_string(list_filter(string_split(regexp_replace(regexp_replace(lower(title),
        '[^\p{L}\p{N}_]+', ' ', 'g'), '[\p{L}\p{N}_]*\p{Nd}[\p{L}\p{N}_]*', '', 'g'), ' '), lambda x: x <> ''), ' ') AS title
      FROM cur)
SELECT title, count(*) AS articles, list(article_id ORDER BY article_id) AS article_ids,
       coalesce(list_sort(list(DISTINCT label) FILTER (WHERE label IS NOT NULL)), []) AS labels,
       list_transform(coalesce(list_sort(list(DISTINCT label) FILTER (WHERE label IS NOT NULL)), []),
                      lambda l: len(list_filter(list(label), lambda x: x = l))) AS label_counts,
       count(DISTINCT label) > 1 AS conflict
FROM w WHERE title <> '' GROUP BY title HAVING count(*) > 1
"""

ARTICLE_HISTORY_SQL = r"""
WITH d AS (SELECT * FROM articles QUALIFY row_number() OVER (PARTITION BY article_id, loaded_at ORDER BY batch DESC,
             title DESC NULLS LAST, url DESC NULLS LAST, category DESC NULLS LAST, split DESC NULLS LAST) = 1),
s AS (SELECT * FROM d WINDOW w AS (PARTITION BY article_id ORDER BY loaded_at)
      QUALIFY row_number() OVER w = 1 OR title IS DISTINCT FROM lag(title) OVER w OR url IS DISTINCT FROM lag(url) OVER w
        OR category IS DISTINCT FROM lag(category) OVER w OR split IS DISTINCT FROM lag(split) OVER w)
SELECT article_id, CAST(row_number() OVER w AS INTEGER) AS version, title, url, category, split, loaded_at AS valid_from,
       lead(loaded_at) OVER w AS valid_to
FROM s WINDOW w AS (PARTITION BY article_id ORDER BY loaded_at)
"""
