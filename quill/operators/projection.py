"""Leading principal components of sparse long-form rows, by distributed subspace iteration.

Rows are ``(id, idx, w)`` entries of an n x d matrix X.  The covariance of
the centred rows is never formed: each pass multiplies it with a d x l
block, ``C Q = X^T (X Q - 1 mu^T Q)``, as two joins and two aggregations
over the non-zero entries, and only the d x l result comes to the driver,
where it is orthonormalized (Halko, Martinsson & Tropp, 2011).  Entries
of all-zero rows need no work: the centred products of those rows sum to
zero against every column.  A Rayleigh-Ritz step gives the leading
eigenvectors; iteration stops when they no longer move.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OVERSAMPLE = 10
MAX_PASSES = 200
TOLERANCE = 1e-11


def _block_frame(spark, block: np.ndarray, name: str) -> DataFrame:
    rows = [(int(i), [float(x) for x in block[i]]) for i in range(block.shape[0])]
    return F.broadcast(spark.createDataFrame(rows, f"idx int, {name} array<double>"))


def covariance_times(rows: DataFrame, mean: np.ndarray, block: np.ndarray) -> np.ndarray:
    """(n x covariance) @ block for the long-form rows; block is d x l (bounded by d)."""
    spark = rows.sparkSession
    d, l = block.shape
    q = _block_frame(spark, block, "q")
    shift = mean @ block
    y = (rows.join(q, "idx")
         .select("id", F.posexplode(F.transform("q", lambda x: x * F.col("w"))).alias("j", "v"))
         .groupBy("id", "j").agg(F.sum("v").alias("y")))
    shift_col = F.array(*[F.lit(float(s)) for s in shift])
    y = y.withColumn("y", F.col("y") - F.element_at(shift_col, F.col("j") + 1))
    z = (rows.join(y, "id").groupBy("idx", "j").agg(F.sum(F.col("w") * F.col("y")).alias("z")))
    out = np.zeros((d, l))
    for r in z.collect():
        out[r["idx"], r["j"]] = r["z"]
    return out


def _ritz(rows, mean, basis, k):
    cq = covariance_times(rows, mean, basis)
    t = basis.T @ cq
    vals, vecs = np.linalg.eigh((t + t.T) / 2)
    order = np.argsort(vals)[::-1]
    return basis @ vecs[:, order[:k]], cq


def leading_components(rows: DataFrame, n: int, d: int, k: int = 2, seed: int = 42,
                       max_passes: int = MAX_PASSES, tol: float = TOLERANCE) -> tuple[np.ndarray, np.ndarray]:
    """(mean of length d, components k x d) of the n rows (ids absent from ``rows`` are zero rows).

    Each component's sign makes its largest-magnitude loading positive.
    """
    rows = rows.select("id", F.col("idx").cast("int"), F.col("w").cast("double"))
    mean = np.zeros(d)
    for r in rows.groupBy("idx").agg(F.sum("w").alias("s")).collect():
        mean[r["idx"]] = r["s"] / n
    l = min(d, k + OVERSAMPLE)
    basis, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((d, l)))
    previous = None
    for _ in range(max_passes):
        vecs, cq = _ritz(rows, mean, basis, k)
        aligned = vecs * np.sign(np.sum(vecs, axis=0, keepdims=True) + 1e-300)
        if previous is not None and np.max(np.abs(aligned - previous)) < tol:
            break
        previous = aligned
        basis, _ = np.linalg.qr(cq)
    comps = vecs.T.copy()
    for c in comps:
        if c[np.argmax(np.abs(c))] < 0:
            c *= -1
    return mean, comps


def project(rows: DataFrame, ids: DataFrame, mean: np.ndarray, comps: np.ndarray) -> DataFrame:
    """(id, c0, c1, ...): coordinates of the centred rows on the components; ``ids`` lists all rows."""
    spark = rows.sparkSession
    k = comps.shape[0]
    block = _block_frame(spark, comps.T, "c")
    offset = comps @ mean
    sums = (rows.join(block, "idx")
            .groupBy("id").agg(*[F.sum(F.col("w") * F.col("c")[j]).alias(f"c{j}") for j in range(k)]))
    out = ids.join(sums, "id", "left")
    return out.select("id", *[(F.coalesce(F.col(f"c{j}"), F.lit(0.0)) - float(offset[j])).alias(f"c{j}")
                              for j in range(k)])
