"""Connected components of a table of links, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quill.sources.outputs import written


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component_id`` for every id in ``links`` (columns ``a, b``): the smallest id it reaches.

    Large-star and small-star steps alternate: each id hands its larger, then
    its smaller neighbours to the smallest one it knows.  Both keep components
    as they are and end in one star for each; the steps needed grow with the
    logarithm of the longest chain.  Each step is written to the shared
    folder, which cuts the lineage and outlives lost executors.
    """
    edges = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("to").alias("b"))
        large = large.where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("to"))
        small = (large.join(least, "a").where("b != to").select(F.col("b").alias("a"), F.col("to").alias("b"))
                 .unionByName(least.select("a", F.col("to").alias("b"))).distinct())
        edges = written(small, "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    return (edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
            .unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()))
