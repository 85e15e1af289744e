"""The operators of this package over whole tables of one folder: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.llm import alignment, archives, credentials, decontaminate, language_model, near_copies, perspectives, pieces, quality, repeats, urls, vectors


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in benchmark passages, and in which items."""
    found = decontaminate.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def credential_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, places and a digest of the credentials in each document."""
    found = credentials.secret_spans(_table(spark, folder, "documents"))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*credentials.BASE_KINDS))
    return found.select("doc_id", *map(of, credentials.BASE_KINDS), F.sha2(credentials.joined(base), 256).alias("base_sha256"),
                        credentials.joined(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is good, learnt from four of five folds of the labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = quality.train_quality(docs, labels.where(quality.fold("doc_id") != 0))
    return quality.quality_scores(docs, model).select(
        "doc_id", (quality.fold("doc_id") == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of each document, and whether they decode to its text.

    The vocabulary file is taken from the folder that TOKENIZER_DIR names.
    """
    coder = pieces.PieceCoder.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encode_texts(_table(spark, folder, "documents"), coder)


def near_copy_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of word pairs are alike to 80 per cent."""
    return near_copies.near_copy_groups(_table(spark, folder, "documents"), words=2, percent=80)


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from the view of each participant, with the spans to train on."""
    return perspectives.rotate_perspectives(_table(spark, folder, "conversations"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by its url."""
    return urls.judge_urls(_table(spark, folder, "pages"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors of one label with a cosine of 0.93 or more, linked into groups."""
    return vectors.near_vectors(_table(spark, folder, "embeddings"), cosine=0.93)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written as WARC bundles, as the records that are read back from them."""
    return archives.read_archives(archives.write_archives(_table(spark, folder, "pages")))


def text_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of each document, learnt from four of five folds."""
    held_out = quality.fold("doc_id") == 1
    scores = language_model.score_texts(_table(spark, folder, "documents"), held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one holds."""
    found = repeats.remove_repeats(_table(spark, folder, "documents"), least=50)
    removed = F.aggregate("repeats", F.lit(0).cast("bigint"), lambda n, of: n + of["end"] - of["start"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and of a SentencePiece vocabulary line up in each document.

    Both files are taken from the folder that TOKENIZER_DIR names.
    """
    vocabulary = lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
    found = alignment.align_texts(_table(spark, folder, "documents"), alignment.ByteTokens(vocabulary("byte_bpe_50k.json")),
                                  alignment.PieceTokens(vocabulary("piece_bpe_32k.model")))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return alignment.rate_links(found.withColumn("groups", digest)).withColumnRenamed("groups", "groups_sha256")
