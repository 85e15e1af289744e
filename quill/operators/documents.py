"""Article documents and their token rows.

A document is the current title followed by the current page text (or the
title alone).  Tokens are produced in long form, one row per
``(article_id, pos, token)``, so that stop-word removal and lemmatizing are
broadcast hash joins against the dictionaries: the token rows never shuffle
for them, and the documents stay partitioned by ``article_id`` for the
per-article aggregations that follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quill.functions.text import strip_non_ascii, word_tokens
from quill.operators.current import clean_current, current_articles, current_text
from quill.operators.dictionary import bounded_broadcast, lemma_choice, stop_word_set



def article_texts(articles: DataFrame, page_records: DataFrame, kind: str = "text") -> DataFrame:
    """Current articles with their usable page text, or page record of another ``kind``.

    Columns: article_id, title (trimmed, blank -> NULL), title_key
    (lower-cased trimmed title, blank -> ''), url, category, split, label,
    body (NULL when none), has_body, doc (the title as delivered + ' ' + body,
    or that title).
    """
    cur = clean_current(current_articles(articles))
    body = current_text(page_records, kind)
    joined = cur.join(body, "article_id", "left")
    title = F.coalesce(F.col("raw_title"), F.lit(""))
    doc = F.when(F.col("body").isNotNull(), F.concat(title, F.lit(" "), F.col("body"))).otherwise(title)
    return joined.select(
        "article_id", "title", "title_key", "url", "category", "split", "label", "body",
        F.col("body").isNotNull().alias("has_body"), doc.alias("doc"))


def explode_tokens(docs: DataFrame, tokens, keep: list[str]) -> DataFrame:
    """One row per token with its position; a document without tokens keeps
    one row whose ``pos`` and ``token`` are NULL, so it is not lost."""
    return docs.select(*keep, F.posexplode_outer(tokens).alias("pos", "token"))


def drop_stop_words(rows: DataFrame, stop: DataFrame) -> DataFrame:
    """Leave out tokens that the (broadcast) stop-word table lists.

    A document's first row stays in any case, with a NULL token in place of a
    stop word, so that a document of stop words alone is not lost.
    """
    marked = rows.join(stop.select(F.col("word").alias("_stop")), F.col("token") == F.col("_stop"), "left")
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    return (marked.where(F.col("_stop").isNull() | first)
            .withColumn("token", F.when(F.col("_stop").isNull(), F.col("token"))).drop("_stop"))


def lemmatize_rows(rows: DataFrame, lemmas_choice: DataFrame) -> DataFrame:
    """Replace each token by its chosen base form; unlisted tokens stay."""
    lem = lemmas_choice.select(F.col("term").alias("_term"), F.col("lemma").alias("_lemma"))
    out = rows.join(lem, rows["token"] == lem["_term"], "left")
    return out.withColumn("token", F.coalesce("_lemma", "token")).drop("_term", "_lemma")


class Dictionaries:
    """Stop words and chosen base forms, broadcast when proven small."""

    def __init__(self, stop_words: DataFrame, lemmas: DataFrame | None = None):
        self.stop = bounded_broadcast(stop_word_set(stop_words))
        self.lemmas = bounded_broadcast(lemma_choice(lemmas)) if lemmas is not None else None


def token_rows(docs: DataFrame, text_col: str, dicts: Dictionaries, lemmatize: bool,
               keep: list[str], ascii_only: bool = False, tokenizer=word_tokens) -> DataFrame:
    """Cleaned tokens of ``text_col`` without stop words, optionally lemmatized.

    After lemmatizing, stop words are dropped a second time, since a base
    form can itself be a stop word.
    """
    text = F.col(text_col)
    if ascii_only:
        text = strip_non_ascii(text)
    rows = explode_tokens(docs, tokenizer(text), keep)
    rows = drop_stop_words(rows, dicts.stop)
    if lemmatize:
        rows = lemmatize_rows(rows, dicts.lemmas)
        rows = drop_stop_words(rows, dicts.stop)
    return rows


def ordered_tokens(rows: DataFrame, keys: list[str], out: str = "tokens") -> DataFrame:
    """Regroup token rows into arrays in text order, repeats kept."""
    item = F.when(F.col("token").isNotNull(), F.struct("pos", "token"))
    packed = F.array_sort(F.collect_list(item))
    return (rows.groupBy(*keys).agg(packed.alias("_t"))
            .select(*keys, F.transform("_t", lambda x: x["token"]).alias(out)))


def distinct_tokens(rows: DataFrame, keys: list[str], out: str = "tokens") -> DataFrame:
    """Regroup token rows into distinct tokens ascending by code point."""
    return rows.groupBy(*keys).agg(F.array_sort(F.collect_set("token")).alias(out))


def article_documents(articles: DataFrame, page_records: DataFrame, stop_words: DataFrame,
                      lemmas: DataFrame, kind: str = "text") -> DataFrame:
    """Per current article: split, label, has_body and its distinct lemmatized tokens."""
    docs = article_texts(articles, page_records, kind)
    dicts = Dictionaries(stop_words, lemmas)
    rows = token_rows(docs, "doc", dicts, True, ["article_id", "split", "label", "has_body"])
    return distinct_tokens(rows, ["article_id", "split", "label", "has_body"])


def term_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Occurrences per key and token (NULL placeholder rows left out)."""
    return (rows.filter(F.col("token").isNotNull())
            .groupBy(*keys, F.col("token").alias("term")).agg(F.count("*").alias("tf")))
