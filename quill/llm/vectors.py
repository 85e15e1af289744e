"""Link vectors that point nearly the same way, by learnt binary codes.

Iterative quantisation learns rotations under which the signs of a vector's
coordinates make balanced codes that keep its neighbours.  The code is cut into
several keys, and each key is one hash table: vectors that agree on any key
are candidates, and their original vectors decide.

The number of bits in a key follows the number of vectors, so that tables stay
sparse, and the number of tables follows from the wanted recall.  Vectors of a
key meet in blocks of bounded size inside tasks, which return counts and one
link for each vector, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quill.llm.components import connected_components
from quill.sources.outputs import written

#: Vectors that the rotations are learnt from, at most; every vector is indexed.
SAMPLE = 10_000
ROUNDS = 30
#: Of the pairs that lie right at the threshold, how many share a key.  Closer ones do so more often.
RECALL = 0.99
BLOCK = 2000


def learn_rotation(sample: np.ndarray, seed: int) -> np.ndarray:
    """An orthogonal matrix that brings ``sample`` close to the corners of a cube (iterative quantisation)."""
    size = sample.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0]
    for _ in range(ROUNDS):
        left, _, right = np.linalg.svd(sample.T @ np.where(sample @ rotation >= 0, 1.0, -1.0))
        rotation = left @ right
    return rotation


def table_plan(vectors: int, cosine: float, recall: float = RECALL) -> tuple[int, int]:
    """Bits in a key and number of tables for ``vectors`` vectors that may link with each other."""
    bits = min(24, max(8, math.ceil(math.log2(max(vectors, 2))) - 2))
    agree = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - agree))


def unit(vectors: list, size: int) -> np.ndarray:
    """Rows of length 1 in double precision; shorter vectors get zeros at their end."""
    if all(len(v) == size for v in vectors):
        out = np.array(vectors, np.float64).reshape(-1, size)
    else:
        out = np.array([np.pad(np.asarray(v, np.float64), (0, size - len(v))) for v in vectors])
    out /= np.abs(out).max(1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _keys(x: np.ndarray, rotations: np.ndarray, bits: int, tables: int) -> np.ndarray:
    signs = (x @ rotations >= 0)[:, :bits * tables].reshape(len(x), tables, bits)
    return signs @ (1 << np.arange(bits, dtype=np.int64))


def near_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """One row ``vec_id, n_links, component_id, kept`` for each row of ``vectors`` (``vec_id, embedding, label``).

    Two vectors of one label are linked if their cosine is ``cosine`` or more.
    Null labels, null, empty and zero vectors, and vectors with null or
    non-finite numbers link with nothing.  Equal vectors are compared as one.
    Rows without a vec_id come back alone and kept.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), "label")
    finite = F.forall("embedding", lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    sound = F.coalesce(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda v: v != 0), F.lit(False))
    firsts = written(rows.where(sound).groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")

    largest = firsts.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    size = firsts.agg(F.max(F.size("embedding"))).first()[0] or 1
    sample = firsts.select("embedding", "id").orderBy(F.xxhash64("id")).limit(SAMPLE).collect()
    bits, tables = table_plan(largest, cosine)
    learnt = unit([r["embedding"] for r in sample], size) if sample else np.zeros((1, size))
    rotations = np.hstack([learn_rotation(learnt, seed) for seed in range(-(-bits * tables // size))])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = _keys(unit(batch.column("embedding").to_pylist(), size), rotations, bits, tables)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(keys), pa.list_(pa.int64()))], [*batch.schema.names, "keys"])

    kind = vectors.schema["label"].dataType.simpleString()
    keyed = written(firsts.select("id", "copies", "label", "embedding").mapInArrow(
        index, f"id bigint, copies bigint, label {kind}, embedding array<double>, keys array<bigint>"), "vector-keys")
    members = keyed.select("id", "label", F.posexplode("keys").alias("tab", "key"))
    full = (members.groupBy("label", "tab", "key").count().where("count > 1")
            .withColumn("blocks", F.ceil(F.col("count") / BLOCK).cast("int")).drop("count"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    # Small buckets of a table share a task; large ones are dealt into blocks, and each two blocks meet.
    share = F.when(F.col("blocks") > 1, F.col("key")).otherwise(F.pmod(F.xxhash64("key"), F.lit(1 + largest // BLOCK)) - largest - 2)
    placed = (members.join(full, ["label", "tab", "key"])
              .select("id", "label", "tab", "key", share.alias("share"), own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
              .select("id", "tab", "key", "share", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
              .join(keyed, "id"))

    def compare(table: pa.Table) -> pa.Table:
        order = np.argsort(table.column("key").to_numpy(), kind="stable")
        ids, copies, own, key = (table.column(c).to_numpy()[order] for c in ("id", "copies", "own", "key"))
        x = unit(table.column("embedding").to_pylist(), size)[order]
        keys = np.array(table.column("keys").to_pylist())[order]
        tab, i, j = (table.column(c)[0].as_py() for c in ("tab", "i", "j"))
        links, to = np.zeros(len(ids), np.int64), ids.copy()
        for at in np.split(np.arange(len(ids)), np.flatnonzero(np.diff(key)) + 1):
            one, two = at[own[at] == i], at[own[at] == j]
            a, b = np.nonzero(x[one] @ x[two].T >= cosine)
            a, b = one[a], two[b]
            if i == j:
                a, b = a[a < b], b[a < b]
            new = ~(keys[a, :tab] == keys[b, :tab]).any(1)  # else an earlier table has counted the pair
            np.add.at(links, a[new], copies[b[new]])
            np.add.at(links, b[new], copies[a[new]])
            while len(a):  # hand the smallest id along the links of this bucket
                least = np.minimum(to[a], to[b])
                if (to[a] == least).all() and (to[b] == least).all():
                    break
                np.minimum.at(to, a, least)
                np.minimum.at(to, b, least)
        some = (links > 0) | (to != ids)
        return pa.table({"id": ids[some], "links": links[some], "to": to[some]})

    found = written(placed.groupBy("label", "tab", "share", "i", "j").applyInArrow(compare, "id bigint, links bigint, to bigint"), "vector-links")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("to").alias("b")))
    totals = (keyed.select("id", "copies").join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
              .join(groups, "id", "left")
              .select("id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")))
    named = firsts.select("label", "embedding", "id").join(totals, "id").drop("id")
    out = rows.where(sound).join(named, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~sound).select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return out.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
