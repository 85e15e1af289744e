"""Term statistics and TF-IDF weights in long form ``(article_id, term, value)``.

Long form keeps every step a join or an aggregation that Spark partitions
by key; dense or sparse vectors are built only at the end, per article.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quill.operators.ranking import distributed_row_number


def smooth_idf(n_docs, df) -> Column:
    """ln((1 + N) / (1 + df)) + 1."""
    return F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col(df) if isinstance(df, str) else df)) + 1.0


def gram_rows(docs: DataFrame, grams: Column, keep: list[str]) -> DataFrame:
    """Explode an array of terms to (keep..., term) rows."""
    return docs.select(*keep, F.explode(grams).alias("term"))


def term_stats(rows: DataFrame, id_col: str = "article_id") -> DataFrame:
    """Per term: document frequency and total count over the given rows."""
    return rows.groupBy("term").agg(F.countDistinct(id_col).alias("df"), F.count("*").alias("cf"))


def top_terms(stats: DataFrame, m: int) -> DataFrame:
    """The m terms of largest total count (ties: term ascending), with their index 0..m-1.

    Bounded by m rows, so it can be broadcast.
    """
    w = Window.orderBy(F.col("cf").desc(), F.col("term"))
    top = stats.orderBy(F.col("cf").desc(), F.col("term")).limit(m)
    return top.withColumn("term_index", (F.row_number().over(w) - 1).cast("int"))


def numbered_terms(stats: DataFrame, out: str = "term_id", base: int = 0) -> DataFrame:
    """Every term numbered by total count descending, then term ascending."""
    numbered = distributed_row_number(stats, [F.col("cf").desc(), F.col("term")], out="_n")
    return numbered.withColumn(out, (F.col("_n") - 1 + base).cast("int")).drop("_n")


def tf_rows(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """(keys..., term, tf) occurrences."""
    return rows.groupBy(*(keys or ["article_id"]), "term").agg(F.count("*").alias("tf"))


def array_stats(docs: DataFrame) -> DataFrame:
    """Per term of the arrays ``terms``: how many rows hold it, and how often it occurs.

    Both are plain sums, which are taken within each task first, so that only
    one row for a task and a term is shuffled.
    """
    occurring = F.transform("terms", lambda x: F.struct(x.alias("term"), F.lit(0).alias("df"), F.lit(1).alias("cf")))
    held = F.transform(F.array_distinct("terms"), lambda x: F.struct(x.alias("term"), F.lit(1).alias("df"), F.lit(0).alias("cf")))
    return (docs.select(F.explode(F.concat(held, occurring)).alias("t")).select("t.*")
            .groupBy("term").agg(F.sum("df").alias("df"), F.sum("cf").alias("cf")))


def capped_vectors(docs: DataFrame, m: int, n_docs: int) -> tuple[DataFrame, DataFrame]:
    """tf x smoothed idf of the m terms of largest count in the labelled rows of ``docs``, at length 1.

    ``docs``: (article_id, label, terms).  Returns (article_id, indices,
    weights), made where the documents are read, without a shuffle, and the
    vocabulary (term, df, cf, term_index), which has at most m rows.
    """
    top = top_terms(array_stats(docs.where("label IS NOT NULL")), m)
    listed = top.withColumn("idf", smooth_idf(n_docs, "df")).orderBy("term_index").collect()
    vocab = docs.sparkSession.createDataFrame([tuple(r)[:4] for r in listed], top.schema)
    idf = np.array([r["idf"] for r in listed], float)
    if not listed:
        return docs.sparkSession.createDataFrame([], "article_id bigint, indices array<int>, weights array<double>"), vocab

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch.column("counts")
            sizes = counts.field("values").value_lengths().to_numpy()
            index = counts.field("indices").flatten()
            x = counts.field("values").flatten().to_numpy() * idf[index.to_numpy()]
            row = np.repeat(np.arange(len(sizes)), sizes)
            weights = x / np.sqrt(np.bincount(row, x * x, len(sizes)))[row]
            ends = pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("article_id"), *(pa.ListArray.from_arrays(ends, v) for v in (index, pa.array(weights)))],
                ["article_id", "indices", "weights"])

    counter = CountVectorizerModel.from_vocabulary([r["term"] for r in listed], inputCol="terms", outputCol="counts")
    return (counter.transform(docs).select("article_id", "counts")
            .mapInArrow(weigh, "article_id bigint, indices array<int>, weights array<double>")), vocab
