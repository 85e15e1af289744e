"""Streaming kNN: predict test articles as their deliveries arrive.

The training side (vocabulary with idf, train documents with labels) is
built once from the batch tables and written to the shared folder; every
micro-batch reads that fixed model.  Deliveries are reduced to the current
row per article by a stateful aggregation, and each micro-batch predicts
the articles whose current row changed, upserting their predictions.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.operators.documents import Dictionaries
from quill.operators.neighbours import K_NEIGHBOURS, VOCABULARY_SIZE, cosine_top_k, doc_frequency_vocabulary, vote
from quill.plans.knn import documents_of, knn_documents, train_side
from quill.sources.tables import Tables
from quill.streaming.jobs import read_stream
from quill.streaming.upsert import merged_view, run_to_end

ARTICLE_FIELDS = ["loaded_at", "batch", "title", "url", "category", "split"]


def write_training_model(t: Tables, folder: str, vocabulary_size: int = VOCABULARY_SIZE) -> None:
    """Write the train documents and the vocabulary (term, df, idf) under ``folder``."""
    train = train_side(knn_documents(t))
    train.write.mode("errorifexists").parquet(os.path.join(folder, "train"))
    train = t.spark.read.parquet(os.path.join(folder, "train"))
    vocab = doc_frequency_vocabulary(train, vocabulary_size, train.count())
    vocab.write.mode("errorifexists").parquet(os.path.join(folder, "vocabulary"))


def current_deliveries(articles: DataFrame) -> DataFrame:
    """Latest delivery per article (loaded_at, then batch, then the other fields)."""
    return articles.groupBy("article_id").agg(F.max(F.struct(*ARTICLE_FIELDS)).alias("_r"))


def prediction_writer(t: Tables, model_folder: str, target: str, k: int = K_NEIGHBOURS):
    spark = t.spark
    train = spark.read.parquet(os.path.join(model_folder, "train"))
    vocab = F.broadcast(spark.read.parquet(os.path.join(model_folder, "vocabulary")))
    dicts = Dictionaries(t.stop_words, t.lemmas)
    page_records = t.page_records

    def write(batch: DataFrame, batch_id: int) -> None:
        current = batch.select("article_id", "_r.*")
        docs = documents_of(current, page_records, dicts)
        test = docs.filter(F.col("split") == "test").select("article_id", "tokens")
        pred = vote(cosine_top_k(test, train, vocab, k))
        out = (current.select("article_id", (F.col("split") == "test").alias("is_test"))
               .join(pred, "article_id", "left"))
        out.write.mode("overwrite").parquet(os.path.join(target, f"batch_id={batch_id}"))
    return write


def knn_prediction_stream(t: Tables, source: str, model_folder: str, target: str, checkpoint: str,
                          files_per_trigger: int | None = None) -> None:
    """Consume every delivery file under ``source``; upsert predictions into ``target``."""
    deliveries = read_stream(t.spark, source, "articles", files_per_trigger)
    writer = (current_deliveries(deliveries).writeStream.outputMode("update")
              .foreachBatch(prediction_writer(t, model_folder, target)))
    run_to_end(writer, checkpoint)


def streamed_predictions(spark: SparkSession, target: str) -> DataFrame:
    """(article_id, category) of the articles whose current delivery is a test row."""
    merged = merged_view(spark, target, ["article_id"], "article_id bigint, is_test boolean, category int")
    return merged.filter(F.col("is_test")).select("article_id", F.col("category").cast("int"))
