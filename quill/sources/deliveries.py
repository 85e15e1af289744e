"""Read article deliveries that come as delimited text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.sources.tables import SCHEMAS


def _delimited(spark: SparkSession, path: str, encoding: str, separator: str, **options):
    """Text as written: quotes are doubled inside quoted fields, backslashes and outer white space are kept.

    Quoted fields may hold line breaks, so each file is read by one task: a
    large delivery should come as many files.
    """
    return spark.read.csv(path, sep=separator, encoding=encoding, multiLine=True, escape='"', enforceSchema=False,
                          ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, mode="FAILFAST", **options)


def read_delivery(spark: SparkSession, path: str, batch: int | None, encoding: str = "UTF-8",
                  separator: str = ",") -> DataFrame:
    """One delivery as rows of the article table, numbered ``batch``.

    Each file starts with a header, and columns are found by its names; all
    files of a delivery share one header, and another one is an error.  Empty
    fields are NULL, and columns that the article table lacks are left out.
    """
    rows = _delimited(spark, path, encoding, separator, header=True)
    return rows.withColumn("batch", F.lit(batch)).select(
        *(F.col(field.name).cast(field.dataType) for field in SCHEMAS["articles"]))


def read_id_values(spark: SparkSession, path: str, value: str, kind: str = "string", encoding: str = "UTF-8",
                   separator: str = "\t") -> DataFrame:
    """``article_id`` and the column ``value`` of type ``kind`` from files of two columns without a header."""
    return _delimited(spark, path, encoding, separator, schema=f"article_id bigint, `{value}` {kind}")
