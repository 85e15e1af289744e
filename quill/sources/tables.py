"""Typed readers for the article tables.

Every table is read with an explicit schema, so a file whose columns drift
in type fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "articles": T.StructType([
        T.StructField("article_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("category", T.IntegerType()),
        T.StructField("split", T.StringType()),
        T.StructField("batch", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]),
    "page_fetches": T.StructType([
        T.StructField("fetch_id", T.LongType()),
        T.StructField("article_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("http_code", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]),
    "page_records": T.StructType([
        T.StructField("record_id", T.LongType()),
        T.StructField("article_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("worker", T.IntegerType()),
        T.StructField("written_at", T.TimestampType()),
    ]),
    "record_dumps": T.StructType([
        T.StructField("dump_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("layout", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
    ]),
    "lemmas": T.StructType([
        T.StructField("term", T.StringType()),
        T.StructField("pos", T.StringType()),
        T.StructField("lemma", T.StringType()),
        T.StructField("senses", T.IntegerType()),
    ]),
    "stop_words": T.StructType([
        T.StructField("word", T.StringType()),
    ]),
    "word_vectors": T.StructType([
        T.StructField("term", T.StringType()),
        T.StructField("vector", T.ArrayType(T.FloatType())),
    ]),
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, root).articles``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def _same_instant(a: T.DataType, b: T.DataType) -> bool:
    """Timestamps with and without time zone both hold UTC microseconds here."""
    instants = (T.TimestampType, T.TimestampNTZType)
    return isinstance(a, instants) and isinstance(b, instants)


def check_schema(spark: SparkSession, root: str, name: str) -> None:
    """Fail when the stored table lacks a column of the fixed schema or stores it with another type.

    Only the file footers are read.
    """
    stored = {f.name: f.dataType for f in spark.read.parquet(table_path(root, name)).schema.fields}
    problems = []
    for field in SCHEMAS[name].fields:
        if field.name not in stored:
            problems.append(f"{field.name}: missing")
        elif stored[field.name] != field.dataType and not _same_instant(stored[field.name], field.dataType):
            problems.append(f"{field.name}: {stored[field.name].simpleString()} instead of "
                            f"{field.dataType.simpleString()}")
    if problems:
        raise ValueError(f"table {name} at {root} does not match its schema: " + "; ".join(problems))


def read_checked(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``read_table`` after ``check_schema``."""
    check_schema(spark, root, name)
    return read_table(spark, root, name)
