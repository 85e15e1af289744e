"""Token-level views of the current articles and term statistics over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quill.operators.current import clean_current, current_articles
from quill.operators.dictionary import bounded_broadcast
from quill.operators.documents import (Dictionaries, article_texts, distinct_tokens, ordered_tokens,
                                       token_rows)
from quill.operators.terms import numbered_terms, smooth_idf, term_stats
from quill.plans.documents_sql import CURRENT_ARTICLES, DICTIONARIES, TOKENS, word_list
from quill.sources.outputs import written
from quill.sources.tables import Tables

DOC_KEYS = ["article_id", "split", "label"]


def lemma_rows(t: Tables, keys=None) -> DataFrame:
    """Lemmatized, stop-word-free token rows of every current article document."""
    docs = article_texts(t.articles, t.page_records)
    return token_rows(docs, "doc", Dictionaries(t.stop_words, t.lemmas), True, keys or DOC_KEYS)


def raw_rows(t: Tables, keys=None, lemmas=True) -> DataFrame:
    """Stop-word-free token rows before lemmatizing."""
    docs = article_texts(t.articles, t.page_records)
    dicts = Dictionaries(t.stop_words, t.lemmas if lemmas else None)
    return token_rows(docs, "doc", dicts, False, keys or DOC_KEYS), dicts


def article_documents(spark: SparkSession, root: str) -> DataFrame:
    """Distinct lemmatized tokens of title plus page text per current article (written for reuse)."""
    t = Tables(spark, root)
    keys = DOC_KEYS + ["has_body"]
    return written(distinct_tokens(lemma_rows(t, keys), keys), "article-documents")


def title_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned current title tokens in order, stop words dropped."""
    t = Tables(spark, root)
    cur = clean_current(current_articles(t.articles))
    rows = token_rows(cur, "title", Dictionaries(t.stop_words), False, ["article_id"])
    return ordered_tokens(rows, ["article_id"])


def term_frequency_rows(t: Tables) -> DataFrame:
    rows = lemma_rows(t).filter(F.col("token").isNotNull())
    return rows.groupBy("article_id", "split", "label", F.col("token").alias("term")).agg(
        F.count("*").alias("tf"))


def term_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each lemmatized term in each current article document."""
    return term_frequency_rows(Tables(spark, root)).select("article_id", "term", "tf")


def max_normalized_tf(spark: SparkSession, root: str) -> DataFrame:
    """Term frequency over the largest term frequency of the same document."""
    tf = term_frequency_rows(Tables(spark, root))
    top = F.max("tf").over(Window.partitionBy("article_id"))
    return tf.select("article_id", "term", "tf", (F.col("tf") / top).alias("weight"))


def train_vocabulary(t: Tables) -> DataFrame:
    """(term, df, cf) over the train documents."""
    tf = term_frequency_rows(t).filter(F.col("label").isNotNull())
    return tf.groupBy("term").agg(F.count("*").alias("df"), F.sum("tf").alias("cf"))


def vocabulary_stats(spark: SparkSession, root: str) -> DataFrame:
    """Train term dictionary: index by corpus frequency, document and corpus frequency."""
    vocab = numbered_terms(train_vocabulary(Tables(spark, root)))
    return written(vocab.select("term", "term_id", "df", "cf"), "vocabulary")


def class_term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per category and term: occurrences and train documents holding it."""
    tf = term_frequency_rows(Tables(spark, root)).filter(F.col("label").isNotNull())
    return tf.groupBy(F.col("label").alias("category"), "term").agg(
        F.sum("tf").alias("count"), F.count("*").alias("docs"))


def n_train_articles(t: Tables) -> int:
    return clean_current(current_articles(t.articles)).filter(F.col("label").isNotNull()).count()


def top_idf_terms(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The n train terms of highest smoothed idf (ties: term ascending)."""
    t = Tables(spark, root)
    n_train = n_train_articles(t)
    vocab = train_vocabulary(t).select("term", smooth_idf(n_train, "df").alias("idf"))
    top = vocab.orderBy(F.col("idf").desc(), F.col("term")).limit(n)
    w = Window.orderBy(F.col("idf").desc(), F.col("term"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "term", "idf")


def lemmatize_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Chosen part of speech, base form and senses of every distinct document token."""
    t = Tables(spark, root)
    rows, dicts = raw_rows(t, ["article_id"])
    terms = (rows.filter(F.col("token").isNotNull())
             .groupBy(F.col("token").alias("term")).agg(F.countDistinct("article_id").alias("docs")))
    return (terms.join(dicts.lemmas, "term", "left")
            .select("term", "pos", F.coalesce("lemma", "term").alias("lemma"), "senses", "docs"))


def term_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per article, its tokens counted by part of speech (n, v, a, r, none)."""
    t = Tables(spark, root)
    rows, dicts = raw_rows(t, ["article_id"])
    tags = dicts.lemmas.select(F.col("term").alias("token"), F.col("pos").alias("tag"))
    tagged = rows.join(tags, "token", "left")
    real = F.col("token").isNotNull()
    counts = [F.count_if(real & (F.col("tag") == p)).alias(p) for p in ("n", "v", "a", "r")]
    return tagged.groupBy("article_id").agg(*counts, F.count_if(real & F.col("tag").isNull()).alias("none"))


def bag_of_words(spark: SparkSession, root: str) -> DataFrame:
    """Dense count vector per current article in dictionary (term_id) order."""
    t = Tables(spark, root)
    vocab = numbered_terms(train_vocabulary(t)).select("term", "term_id")
    size = vocab.count()
    tf = term_frequency_rows(t)
    ids = bounded_broadcast(vocab)
    hits = tf.join(ids, "term").groupBy("article_id").agg(
        F.map_from_entries(F.collect_list(F.struct("term_id", F.col("tf").cast("int")))).alias("m"))
    docs = clean_current(current_articles(t.articles)).select("article_id")
    dense = F.transform(F.sequence(F.lit(0), F.lit(size - 1)),
                        lambda i: F.coalesce(F.element_at(F.col("m"), i), F.lit(0)))
    counts = F.when(F.lit(size) > 0, dense).otherwise(F.array().cast("array<int>"))
    return docs.join(hits, "article_id", "left").select(
        "article_id", F.when(F.col("m").isNull(), F.array_repeat(F.lit(0), size)).otherwise(counts)
        .alias("counts"))


SEQUENCE_LENGTH = 70


def sequence_encode_pad(spark: SparkSession, root: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Token ids by train frequency rank, last ``length`` kept, zeros in front."""
    t = Tables(spark, root)
    rows, _ = raw_rows(t, ["article_id", "label"], lemmas=False)
    real = rows.filter(F.col("token").isNotNull())
    stats = (real.filter(F.col("label").isNotNull()).groupBy(F.col("token").alias("term"))
             .agg(F.count("*").alias("cf")))
    ranks = numbered_terms(stats, out="rank", base=1).select(F.col("term").alias("token"), "rank")
    coded = rows.join(bounded_broadcast(ranks), "token", "left").withColumn(
        "token", F.when(F.col("token").isNotNull(), F.coalesce("rank", F.lit(0))))
    seq = ordered_tokens(coded, ["article_id"], out="seq")
    n = F.size("seq")
    tail = F.when(n > length, F.slice("seq", n - length + 1, length)).otherwise(F.col("seq"))
    padded = F.concat(F.array_repeat(F.lit(0), F.greatest(F.lit(0), F.lit(length) - n)), tail)
    return seq.select("article_id", padded.cast("array<int>").alias("ids"))


ARTICLE_DOCUMENTS_SQL = "WITH " + TOKENS + r"""
SELECT d.article_id, d.split, d.label, d.has_body,
       coalesce((SELECT list_sort(list(DISTINCT token)) FROM tok WHERE tok.article_id = d.article_id), []) AS tokens
FROM docs d
"""

TITLE_TOKENS_SQL = "WITH " + CURRENT_ARTICLES + "," + DICTIONARIES + r""",
l AS (SELECT article_id, """ + word_list("coalesce(title, '')") + r""" AS t FROM cur),
sw AS (SELECT list(word) AS words FROM stop)
SELECT article_id, list_filter(t, lambda x: NOT list_contains(sw.words, x)) AS tokens FROM l, sw
"""

TERM_FREQUENCIES_SQL = "WITH " + TOKENS + r"""
SELECT article_id, token AS term, count(*) AS tf FROM tok GROUP BY 1, 2
"""

MAX_NORMALIZED_TF_SQL = "WITH " + TOKENS + r""",
tf AS (SELECT article_id, token AS term, count(*) AS tf FROM tok GROUP BY 1, 2)
SELECT article_id, term, tf, tf / max(tf) OVER (PARTITION BY article_id) AS weight FROM tf
"""

TRAIN_VOCAB = "WITH " + TOKENS + r""",
tf AS (SELECT t.article_id, d.label, token AS term, count(*) AS tf FROM tok t JOIN docs d USING (article_id)
       WHERE d.label IS NOT NULL GROUP BY 1, 2, 3),
v AS (SELECT term, count(*) AS df, sum(tf) AS cf FROM tf GROUP BY 1)"""

VOCABULARY_STATS_SQL = TRAIN_VOCAB + r"""
SELECT term, CAST(row_number() OVER (ORDER BY cf DESC, term) - 1 AS INTEGER) AS term_id, df, cf FROM v
"""

CLASS_TERM_COUNTS_SQL = TRAIN_VOCAB + r"""
SELECT label AS category, term, sum(tf) AS count, count(*) AS docs FROM tf GROUP BY 1, 2
"""

TOP_IDF_TERMS_SQL = TRAIN_VOCAB + r""",
i AS (SELECT term, ln((1 + (SELECT count(*) FROM docs WHERE label IS NOT NULL)) / (1 + df)) + 1 AS idf FROM v)
SELECT CAST(row_number() OVER (ORDER BY idf DESC, term) AS INTEGER) AS rank, term, idf
FROM i ORDER BY idf DESC, term LIMIT 20
"""

LEMMATIZE_VOCABULARY_SQL = "WITH " + TOKENS + r""",
terms AS (SELECT token AS term, count(DISTINCT article_id) AS docs FROM tok_nostop GROUP BY 1)
SELECT t.term, l.pos, coalesce(l.lemma, t.term) AS lemma, l.senses, t.docs FROM terms t LEFT JOIN lem l USING (term)
"""

TERM_CLASS_COUNTS_SQL = "WITH " + TOKENS + r""",
tagged AS (SELECT r.article_id, l.pos FROM tok_nostop r LEFT JOIN lem l ON l.term = r.token)
SELECT d.article_id,
       count(t.article_id) FILTER (WHERE t.pos = 'n') AS n, count(t.article_id) FILTER (WHERE t.pos = 'v') AS v,
       count(t.article_id) FILTER (WHERE t.pos = 'a') AS a, count(t.article_id) FILTER (WHERE t.pos = 'r') AS r,
       count(t.article_id) FILTER (WHERE t.pos IS NULL) AS none
FROM docs d LEFT JOIN tagged t USING (article_id) GROUP BY d.article_id
"""

BAG_OF_WORDS_SQL = TRAIN_VOCAB + r""",
ids AS (SELECT term, row_number() OVER (ORDER BY cf DESC, term) - 1 AS term_id FROM v),
atf AS (SELECT article_id, token AS term, count(*) AS tf FROM tok GROUP BY 1, 2),
m AS (SELECT a.article_id, map(list(i.term_id), list(CAST(a.tf AS INTEGER))) AS m
      FROM atf a JOIN ids i USING (term) GROUP BY 1)
SELECT d.article_id,
       list_transform(range(0, (SELECT count(*) FROM ids)),
                      lambda i: CAST(coalesce(m.m[i], 0) AS INTEGER)) AS counts
FROM docs d LEFT JOIN m USING (article_id)
"""

SEQUENCE_ENCODE_PAD_SQL = "WITH " + TOKENS + r""",
ranks AS (SELECT token, row_number() OVER (ORDER BY count(*) DESC, token) AS rk
          FROM tok_nostop JOIN docs USING (article_id) WHERE label IS NOT NULL GROUP BY token),
seq AS (SELECT d.article_id,
               coalesce(list(coalesce(r.rk, 0) ORDER BY t.pos) FILTER (WHERE t.token IS NOT NULL), []) AS s
        FROM docs d LEFT JOIN tok_nostop t USING (article_id) LEFT JOIN ranks r ON r.token = t.token
        GROUP BY d.article_id)
SELECT article_id, CAST(CASE WHEN len(s) >= 70 THEN s[len(s) - 69:]
                    ELSE list_concat(list_transform(range(70 - len(s)), lambda x: 0), s) END AS INTEGER[]) AS ids
FROM seq
"""
