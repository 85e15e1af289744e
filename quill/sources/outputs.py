"""Writers for job outputs: tables written once per run folder, and sorted CSV exports."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

DONE_MARKER = "_SUCCESS"


def is_written(spark: SparkSession, path: str) -> bool:
    """True when a completed write (its success marker) exists at ``path``, on any file system."""
    try:
        spark.read.text(f"{path}/{DONE_MARKER}").schema
    except AnalysisException:
        return False
    return True


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet at ``path`` unless a completed write is there; read it back.

    A run stopped part way leaves no success marker, so the step is
    redone (overwriting its partial output) when the run is restarted;
    completed steps are read back instead of recomputed.
    """
    spark = df.sparkSession
    if not is_written(spark, path):
        df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def write_sorted_csv(df: DataFrame, path: str, order: list[str]) -> None:
    """One CSV file with a header line, rows sorted by ``order``.

    One task sorts and writes, because the format asks for one file; the
    sort spills to disk when it must.  The rows carry only what the export
    needs, and the work before them stays distributed.
    """
    df.repartition(1).sortWithinPartitions(*order).write.mode("overwrite").option("header", True).csv(path)


def written(df: DataFrame, name: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as a parquet table in a new folder under the shared checkpoint folder; read it back.

    Columns in ``by`` cut the table into folders.  Later jobs (and reruns) read the written table instead of recomputing it.
    """
    from quill.session import fresh_dir

    path = fresh_dir(df.sparkSession, name)
    df.write.mode("errorifexists").partitionBy(*by).parquet(path)
    return df.sparkSession.read.parquet(path)
