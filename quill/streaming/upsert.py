"""Keyed upserts from a streaming query into a parquet table, safe across restarts.

Every micro-batch writes the rows it changed into its own folder
``batch_id=N`` of the target, replacing that folder if it exists.  A batch
that is replayed after a failure (the checkpoint had not recorded it as
done) therefore overwrites its own earlier attempt instead of adding to
it.  Readers take, per key, the row of the highest batch id, which is the
merged table.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def upsert_writer(target: str):
    """A ``foreachBatch`` function writing each micro-batch's changed rows to ``target``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(target, f"batch_id={batch_id}"))
    return write


def merged_view(spark: SparkSession, target: str, keys: list[str], schema: str | None = None) -> DataFrame:
    """Per key the row written by the latest micro-batch (empty with ``schema`` when none yet)."""
    try:
        log = spark.read.parquet(target)
    except AnalysisException as error:
        # Only a target that no batch has written yet counts as empty.
        if schema is None or error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)
    cols = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = F.max(F.struct("batch_id", *cols)).alias("_r")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])


def run_to_end(writer, checkpoint: str) -> None:
    """Start ``writer`` (a DataStreamWriter) with a checkpoint, consume all input, stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
