"""Classify articles from their title and page keywords, the largest category first.

Category 4 holds nearly half of all articles and would drown the others, so
one model tells it from the rest, and a second one, trained without it, tells
the rest apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.operators.documents import article_documents
from quill.operators.features import vectorize
from quill.operators.models import class_counts, fit_model, predictions, training_rows
from quill.plans.documents_sql import TOKENS
from quill.plans.models import TFIDF_TERMS, tfidf_features
from quill.sources.outputs import written
from quill.sources.tables import Tables

MAJORITY = 4


def bayes_on_weights(docs: DataFrame, label) -> DataFrame | None:
    """(article_id, category) of the test articles by naive Bayes on TF-IDF weights.

    ``label`` replaces the articles' own; those without one are not trained
    on and do not count for the vocabulary.  None if nothing is left to train on.
    """
    features = tfidf_features("keywords", docs.withColumn("label", label), TFIDF_TERMS)
    vectors = vectorize(features)
    train = training_rows(vectors.where(F.col("label").isNotNull()))
    counts = class_counts(train)
    out = None
    if counts:
        predict = fit_model("naive_bayes", train, features.size, counts)
        out = written(predictions(predict, vectors.where(F.col("split") == "test")), "keyword-predictions")
    train.unpersist()
    features.terms.unpersist()
    return out


def two_stage_keyword_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Per test article: ``binary`` (0 for the majority category), ``rest_category`` and ``category``.

    ``rest_category`` is given for every article, and NULL if all train
    articles are of the majority category.  Without train articles there are no rows.
    """
    t = Tables(spark, root)
    docs = written(article_documents(t.articles, t.page_records, t.stop_words, t.lemmas, "keywords")
                   .withColumnRenamed("tokens", "terms"), "keyword-documents")
    binary = bayes_on_weights(docs, (F.col("label") != MAJORITY).cast("int"))
    if binary is None:
        return spark.createDataFrame([], "article_id bigint, binary int, rest_category int, category int")
    rest = bayes_on_weights(docs, F.when(F.col("label") != MAJORITY, F.col("label")))
    if rest is None:
        rest = binary.select("article_id", F.lit(None).cast("int").alias("category"))
    return (binary.withColumnRenamed("category", "binary").join(rest.withColumnRenamed("category", "rest_category"), "article_id")
            .withColumn("category", F.when(F.col("binary") == 0, MAJORITY).otherwise(F.col("rest_category"))))


def _stage_sql(s: str, label: str) -> str:
    return f"""
{s}_y AS (SELECT article_id, {label} AS c FROM docs WHERE {label} IS NOT NULL),
{s}_v AS (SELECT term, count(*) AS df FROM terms JOIN {s}_y USING (article_id) GROUP BY 1 ORDER BY df DESC, term LIMIT 5000),
{s}_i AS (SELECT article_id, term, ln((1 + (SELECT count(*) FROM {s}_y)) / (1.0 + df)) + 1 AS x FROM terms JOIN {s}_v USING (term)),
{s}_w AS (SELECT article_id, term, x / sqrt(sum(x * x) OVER (PARTITION BY article_id)) AS w FROM {s}_i),
{s}_n AS (SELECT c, count(*) AS n FROM {s}_y GROUP BY 1),
{s}_ct AS (SELECT c, term, sum(w) AS held FROM {s}_w JOIN {s}_y USING (article_id) GROUP BY 1, 2),
{s}_all AS (SELECT c, sum(held) AS total FROM {s}_ct GROUP BY 1),
{s}_score AS (
  SELECT d.article_id, n.c, any_value(ln(n.n / (SELECT sum(n) FROM {s}_n)))
         + coalesce(sum(w.w * ln((coalesce(ct.held, 0) + 1) / (coalesce(a.total, 0) + (SELECT count(*) FROM {s}_v)))), 0) AS score
  FROM docs d CROSS JOIN {s}_n n LEFT JOIN {s}_all a ON a.c = n.c LEFT JOIN {s}_w w ON w.article_id = d.article_id
  LEFT JOIN {s}_ct ct ON ct.c = n.c AND ct.term = w.term
  WHERE d.split = 'test' GROUP BY 1, 2),
{s} AS (SELECT article_id, c FROM {s}_score QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY round(score, 9) DESC, c) = 1)"""


# The documents are those of the page texts, with the records of the other kind.
TWO_STAGE_KEYWORD_PREDICTIONS_SQL = (
    "WITH " + TOKENS.replace("kind = 'text'", "kind = 'keywords'").lstrip() + """,
terms AS (SELECT DISTINCT article_id, token AS term FROM tok),"""
    + _stage_sql("first", "CAST(label <> 4 AS INTEGER)") + "," + _stage_sql("second", "CASE WHEN label <> 4 THEN label END") + """
SELECT f.article_id, f.c AS "binary", s.c AS rest_category, CASE WHEN f.c = 0 THEN 4 ELSE s.c END AS category
FROM first f LEFT JOIN second s USING (article_id)
""")
