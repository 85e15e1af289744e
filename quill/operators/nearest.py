"""Exact k nearest neighbours within each label, by blocked matrix products.

The rows of a label are dealt into cells of bounded size.  Each two cells of a
label meet in one task, where a matrix product gives all distances at once; only
the k nearest rows of the cell leave the task.  No table of pairs is formed, so
that memory and shuffled rows stay bounded however large a label is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quill.operators.blocks import first_k, near_best

#: Rows of a label that meet as many others in a task, and rows whose distances are computed at once.
CELL_SIZE = 16_384
CHUNK_SIZE = 64
PAIRS_AT_ONCE = 100_000
FOUND = pa.schema([("id", pa.int64()), ("nid", pa.int64()), ("d", pa.float64())])


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Euclidean distance of each row of ``x`` to the same row of ``y``."""
    total = np.zeros(len(x))
    for a, b in zip(x.T, y.T):
        total += (a - b) ** 2
    return np.sqrt(total)


def _nearest(table: pa.Table, others: pa.Table, k: int, chunk: int) -> pa.Table:
    others = others.sort_by("id")
    ids, nids = table.column("id").to_numpy(), others.column("id").to_numpy()
    x, y = _matrix(table.column("vector")), _matrix(others.column("vector"))
    x2, y2 = (x * x).sum(1), (y * y).sum(1)
    finite = np.isfinite(x2).all() and np.isfinite(y2).all()
    # Squared distances from products are wrong by less.
    slack = (x.shape[1] + 8) * 2.0**-50 * (x2.max() + y2.max()) if finite else 0.0
    found = [FOUND.empty_table()]
    for start in range(0, len(x), chunk):
        part = slice(start, start + chunk)
        near = x[part] @ (2 * y.T) - x2[part, None] - y2
        if not finite:
            near[np.isnan(near)] = -np.inf
        i, j = near_best(near, k + 1, slack)  # the row itself is one of them
        i += start
        other = ids[i] != nids[j]
        i, j = i[other], j[other]
        d = np.concatenate([np.zeros(0), *(distances(x[i[at:at + PAIRS_AT_ONCE]], y[j[at:at + PAIRS_AT_ONCE]])
                                           for at in range(0, len(i), PAIRS_AT_ONCE))])
        top = first_k(i, j, -d, k)
        found.append(pa.table([ids[i[top]], nids[j[top]], d[top]], schema=FOUND))
    return pa.concat_tables(found)


def label_knn(points: DataFrame, k: int = 5, cell_size: int = CELL_SIZE, chunk: int = CHUNK_SIZE,
              searching: DataFrame | None = None) -> DataFrame:
    """(id, rank, nid, d): the k nearest other rows of the same label, ties by id.

    ``points``: (id bigint, label int, vector array<double>), ids unique.
    Neighbours are found for the rows of ``searching`` (some of ``points``), or for all.
    """
    points = points.select("id", "label", "vector").where("id IS NOT NULL")
    searching = points if searching is None else searching.select(*points.columns).where("id IS NOT NULL")
    cells = (points.where("label IS NOT NULL").groupBy("label")
             .agg(F.ceil(F.count("*") / cell_size).cast("int").alias("cells")))
    meetings = cells.agg(F.sum(F.col("cells") * F.col("cells"))).first()[0] or 1

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        # A stated number of partitions: the rows are few bytes but much work, and would be merged into few tasks.
        # Columns are named anew, since both sides come from one table.
        own_rows = rows.select(*[F.col(c).alias(c) for c in rows.columns])
        return (own_rows.join(cells, "label").withColumn(own, F.pmod(F.xxhash64("id"), "cells").cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col("cells") - 1))).drop("cells")
                .select("id", F.col("label").alias("label"), "vector", F.col("i").alias("i"), F.col("j").alias("j"))
                .repartition(min(2 * meetings, 10_000), "label", "i", "j").groupBy("label", "i", "j"))

    def meet(table: pa.Table, others: pa.Table) -> pa.Table:
        return _nearest(table, others, k, chunk) if table.num_rows and others.num_rows else FOUND.empty_table()

    pairs = dealt(searching, "i", "j").cogroup(dealt(points, "j", "i")).applyInArrow(meet, "id bigint, nid bigint, d double")
    rank = F.row_number().over(Window.partitionBy("id").orderBy("d", "nid"))
    return pairs.withColumn("rank", rank).filter(F.col("rank") <= k).select(
        "id", F.col("rank").cast("int"), "nid", "d")
