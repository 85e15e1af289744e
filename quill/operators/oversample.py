"""Synthetic minority over-sampling (Chawla et al., 2002) of labelled vectors.

Every class smaller than the largest receives (largest - size) synthetic
rows.  The rows of a class are numbered 1..n_c by id; synthetic row g
(1-based within its class) starts from row x = ((g - 1) mod n_c) + 1 and
lies at x + u * (nb - x), where nb is one of x's five nearest rows of the
same class and u is in [0, 1].  The choice of nb and u comes from a
64-bit hash of (id of x, g, seed), so a rerun gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quill.operators.nearest import label_knn
from quill.operators.ranking import distributed_row_number

NEIGHBOURS = 5
SEED = 17
# 2^53: hashes are cut to 53 bits and scaled into [0, 1].
UNIT_SCALE = float(2 ** 53)


def oversample(points: DataFrame, k: int = NEIGHBOURS, seed: int = SEED) -> DataFrame:
    """(row_id, label, synthetic, source_id, vector) with every class at the largest class size.

    ``points``: (id bigint, label int, vector array<double>).  Real rows
    keep their id; the only row of a class is repeated as it is; synthetic ids are negative and unique:
    -(label * (largest + 1) + g).
    """
    sizes = points.groupBy("label").agg(F.count("*").alias("n_c"))
    largest = sizes.agg(F.max("n_c")).first()[0] or 0
    real = points.select(F.col("id").alias("row_id"), "label", F.lit(False).alias("synthetic"),
                         F.col("id").alias("source_id"), "vector")
    growing = points.join(F.broadcast(sizes.where(F.col("n_c") < largest)), "label")
    nbrs = (label_knn(points, k, searching=growing).groupBy("id")
            .agg(F.array_sort(F.collect_list(F.struct("rank", "nid"))).alias("nb")))
    numbered = distributed_row_number(points, ["id"], ["label"], out="pos").join(F.broadcast(sizes), "label")
    need = F.lit(largest) - F.col("n_c")
    # Row x at position p starts synthetic rows g = p, p + n_c, p + 2 n_c, ... up to need.
    count = F.when(need >= F.col("pos"), F.floor((need - F.col("pos")) / F.col("n_c")) + 1).otherwise(0)
    starts = (numbered.withColumn("_cnt", count).filter(F.col("_cnt") > 0)
              .join(nbrs, "id", "left")  # the only row of a class has no neighbour
              .select("id", "label", "vector", "nb", "pos", "n_c",
                      F.explode(F.sequence(F.lit(0), F.col("_cnt") - 1)).alias("_j")))
    g = F.col("pos") + F.col("_j") * F.col("n_c")
    h = F.xxhash64(F.col("id"), g, F.lit(seed))
    pick = F.pmod(h, F.size("nb")) + 1
    u = F.pmod(F.xxhash64(h, F.lit(seed + 1)), F.lit(2 ** 53)).cast("double") / UNIT_SCALE
    nb_vec = F.col("nbv")
    synth = (starts.withColumn("g", g).withColumn("nid", F.coalesce(
        F.element_at("nb", F.coalesce(pick, F.lit(1)).cast("int"))["nid"], F.col("id")))
             .withColumn("u", u)
             .join(points.select(F.col("id").alias("nid"), F.col("vector").alias("nbv")), "nid")
             .select((-(F.col("label").cast("bigint") * (largest + 1) + F.col("g"))).alias("row_id"),
                     "label", F.lit(True).alias("synthetic"), F.col("id").alias("source_id"),
                     F.zip_with("vector", nb_vec, lambda x, y: x + F.col("u") * (y - x)).alias("vector")))
    return real.unionByName(synth)
