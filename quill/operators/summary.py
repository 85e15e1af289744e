"""Sentence splitting and extractive summaries by token-weight scoring.

Sentences and tokens are exploded to long form and scored with joins and
aggregations keyed by article; no text is handed to Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quill.functions.text import EDGE_SPACE, word_tokens

# A sentence ends after one of these marks followed by white space.
SENTENCE_BREAK = r"(?<=[.!?])\s+"
# Sentences made only of punctuation are dropped.
PUNCT_ONLY = r"^[\p{Punct}\p{P}]+$"
# Sentences of this many words or more are never chosen for a summary.
MAX_SUMMARY_WORDS = 70
SUMMARY_SENTENCES = 8
# Scores are rounded so that equal sums tie whatever the order of addition.
SCORE_DIGITS = 10


def sentence_array(text) -> Column:
    """Trimmed sentences in text order; newlines count as periods."""
    t = F.translate(F.col(text) if isinstance(text, str) else text, "\n", ".")
    parts = F.transform(F.split(t, SENTENCE_BREAK), lambda s: F.regexp_replace(s, EDGE_SPACE, ""))
    return F.filter(parts, lambda s: (s != "") & ~s.rlike(PUNCT_ONLY))


def line_array(text) -> Column:
    """Lines in text order without blank ones, white space inside and around them tidied."""
    lines = F.transform(F.split(text, "\n"), lambda s: F.trim(F.regexp_replace(s, r"\s+", " ")))
    return F.filter(lines, lambda s: s != "")


def word_count(s) -> Column:
    """Number of space-separated words."""
    return F.size(F.filter(F.split(s, " "), lambda w: w != ""))


def sentence_rows(texts: DataFrame) -> DataFrame:
    """(article_id, sentence_no, sentence) for every sentence, repeats kept."""
    return texts.select("article_id", F.posexplode(sentence_array("text")).alias("_i", "sentence")) \
        .select("article_id", (F.col("_i") + 1).cast("int").alias("sentence_no"), "sentence")


def first_sentences(texts: DataFrame, split=sentence_array) -> DataFrame:
    """Each distinct sentence text of an article once, at its first position."""
    arrays = texts.select("article_id", split("text").alias("arr"))
    arr = F.col("arr")
    firsts = F.filter(F.transform(arr, lambda s, i: F.struct((i + 1).alias("no"), s.alias("s"))),
                      lambda x: F.array_position(arr, x["s"]) == x["no"])
    return arrays.select("article_id", F.explode(firsts).alias("x")).select(
        "article_id", F.col("x.no").cast("int").alias("sentence_no"), F.col("x.s").alias("sentence"))


def token_weights(texts: DataFrame, stop: DataFrame) -> DataFrame:
    """(article_id, term, weight): count of the term over the largest count in its text."""
    toks = texts.select("article_id", F.explode(word_tokens("text")).alias("term"))
    toks = toks.join(stop, toks["term"] == stop["word"], "left_anti")
    counts = toks.groupBy("article_id", "term").agg(F.count("*").alias("n"))
    top = F.max("n").over(Window.partitionBy("article_id"))
    return counts.select("article_id", "term", (F.col("n") / top).alias("weight"))


def sentence_scores(texts: DataFrame, stop: DataFrame, split=sentence_array) -> DataFrame:
    """Per distinct sentence: words, candidate flag and summed token weight.

    ``texts`` must already be lower-cased.
    """
    sents = first_sentences(texts, split)
    weights = token_weights(texts, stop)
    toks = sents.select("article_id", "sentence_no", F.explode(word_tokens("sentence")).alias("term"))
    scored = (toks.join(weights, ["article_id", "term"])
              .groupBy("article_id", "sentence_no").agg(F.round(F.sum("weight"), SCORE_DIGITS).alias("score")))
    words = word_count(F.col("sentence"))
    return (sents.join(scored, ["article_id", "sentence_no"], "left")
            .select("article_id", "sentence_no", "sentence", words.cast("int").alias("words"),
                    (words < MAX_SUMMARY_WORDS).alias("candidate"),
                    F.coalesce("score", F.lit(0.0)).alias("score")))


def summaries(texts: DataFrame, stop: DataFrame, n: int = SUMMARY_SENTENCES, split=sentence_array) -> DataFrame:
    """The n best candidate sentences per text, best first, joined by a space.

    ``split`` turns the text column into an array of sentences.
    """
    scores = sentence_scores(texts, stop, split)
    weighted = token_weights(texts, stop).select("article_id").distinct()
    cand = scores.filter("candidate").join(weighted, "article_id", "left_semi")
    w = Window.partitionBy("article_id").orderBy(F.col("score").desc(), F.col("sentence_no"))
    top = cand.withColumn("r", F.row_number().over(w)).filter(F.col("r") <= n)
    joined = top.groupBy("article_id").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("r", "sentence"))), lambda x: x["sentence"]), " ").alias("summary"))
    return (texts.select("article_id").join(joined, "article_id", "left")
            .select("article_id", F.coalesce("summary", F.lit("")).alias("summary")))
