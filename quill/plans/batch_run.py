"""The whole classification run, restartable, and the prediction export.

``classify_articles_end_to_end`` reads the deliveries and extracted page
records with fixed, checked schemas and writes, one step after the other,
into a run folder under the session's shared checkpoint folder:

* ``current_articles`` / ``quarantine`` - one current row per article, and
  the delivered rows whose category is not valid for their split;
* ``titles``, ``urls``, ``categories`` - the id-to-value tables;
* ``page_records`` - the current text, keywords and summary per article;
* ``documents`` - distinct lemmatized tokens per current article;
* ``predictions.csv`` - cosine kNN category per test article, sorted by id.

The run folder is named after the input files, so a rerun or a restart after
a stop finds the completed steps and resumes from the written tables, while a
new delivery in the same input folder starts a new run.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.operators.current import current_articles
from quill.operators.documents import Dictionaries
from quill.plans.articles import merged_articles, split_fields
from quill.plans.fetches import current_record_table
from quill.plans.knn import documents_of, knn_cosine_predictions, predict, train_side
from quill.session import checkpoint_root, fresh_dir
from quill.sources.outputs import is_written, write_once, write_sorted_csv
from quill.sources.tables import Tables, read_checked, read_table

INPUTS = ("articles", "page_records", "stop_words", "lemmas")
PREDICTION_SCHEMA = "article_id bigint, category int"


def export_predictions(df: DataFrame, path: str) -> DataFrame:
    """Write (article_id, category) as one header-first CSV sorted by id; return the file's rows."""
    write_sorted_csv(df.select("article_id", "category"), path, ["article_id"])
    return df.sparkSession.read.schema(PREDICTION_SCHEMA).option("header", True).csv(path)


def write_submission(spark: SparkSession, root: str) -> DataFrame:
    """kNN predictions of all test articles exported as a sorted CSV with a header."""
    return export_predictions(knn_cosine_predictions(spark, root), fresh_dir(spark, "submission"))


def run_folder(spark: SparkSession, root: str) -> str:
    """Run folder for one state of the input: files of the same names, sizes and times find the same folder."""
    states = []
    for name in INPUTS:
        files = read_table(spark, root, name).select(
            "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        states.append(tuple(files.agg(F.count("*"), F.bit_xor(F.xxhash64(*files.columns))).first()))
    key = hashlib.sha1(repr((root, states)).encode()).hexdigest()[:16]
    return os.path.join(checkpoint_root(spark), f"classify-{key}")


def classify_articles_end_to_end(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Deliveries and page records in; validated tables and a sorted prediction file out."""
    run = run or run_folder(spark, root)
    articles = read_checked(spark, root, "articles")
    records = read_checked(spark, root, "page_records")
    t = Tables(spark, root)

    merged = write_once(merged_articles(articles), f"{run}/merged")
    write_once(merged.filter(~F.col("valid")), f"{run}/quarantine")
    current = write_once(current_articles(articles), f"{run}/current_articles")
    fields = split_fields(current)
    for name, field in (("titles", "title"), ("urls", "url"), ("categories", "category")):
        write_once(fields.filter(F.col("field") == field).select("article_id", F.col("value").alias(field)),
                   f"{run}/{name}")
    page = write_once(current_record_table(records), f"{run}/page_records")
    text_records = page.select("article_id", F.lit("text").alias("kind"), F.col("text").alias("payload"),
                               F.lit(0).alias("worker"), F.col("updated_at").alias("written_at"),
                               F.lit(0).cast("bigint").alias("record_id"))
    docs = write_once(documents_of(current, text_records, Dictionaries(t.stop_words, t.lemmas)),
                      f"{run}/documents")
    pred = predict(train_side(docs), docs.filter(F.col("split") == "test"))
    csv_path = f"{run}/predictions.csv"
    if not is_written(spark, csv_path):
        write_sorted_csv(pred, csv_path, ["article_id"])
    return spark.read.schema(PREDICTION_SCHEMA).option("header", True).csv(csv_path)
