"""A Merkle manifest of a dataset: one root for all rows, and a proof for each.

Rows are the leaves of one tree for each language; the roots of these trees are
the leaves of a last one.  At every level, each two neighbours are hashed into
their parent; one that is left over is hashed alone.

Leaves are numbered in order and cut into aligned blocks.  A block keeps each
of its levels as one string of hexadecimal digests, so that parents and
siblings are substrings of fixed width.  The roots of the blocks are the leaves
of the next tier, which is built in the same way.  No task holds more than a
block at once, however large the dataset is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quill.sources.outputs import written

#: Levels that a full block spans, and the leaves in it.
LEVELS = 8
BLOCK = 1 << LEVELS
#: Columns that a leaf covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

#: Levels to build above the leaves of a block: all in a tree of several blocks, else as many as lead to its root.
HEIGHT = f"CASE WHEN n > {BLOCK} THEN {LEVELS} WHEN n > 1 THEN length(bin(n - 1)) ELSE 0 END"
#: Left and right siblings of leaf ``i`` and of each of its parents in a block.
SIBLINGS = """transform(slice(sequence(0, {levels}), 1, size(levels) - 1), up -> named_struct(
    'left', substring(levels[up], shiftright(i, up + 1) * 128 + 1, 64 * (shiftright(i, up) & 1)),
    'right', substring(levels[up], (shiftright(i, up) + 1) * 64 + 1, 64 * (1 - (shiftright(i, up) & 1)))))"""


def row_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """SHA-256 of a row: each field as text behind its length in bytes and a colon, or ``-`` for a null."""
    def part(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(part, fields)), 256)


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with their place ``pos`` in their ``tree``, from 0, and the number ``n`` of its nodes.

    All tasks together sort the nodes by tree and ``order``; what a task has of
    a tree begins where the tasks before it end.
    """
    keys = [F.col(c).asc_nulls_first() for c in ("tree", *order)]
    placed = written(nodes.repartitionByRange(*keys).sortWithinPartitions(*keys)
                     .withColumn("at", F.monotonically_increasing_id()), "ordered-nodes")
    placed = placed.withColumn("task", F.shiftright("at", 33))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shares = (placed.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count("*").alias("size"))
              .select("tree", "task", (F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                      F.sum("size").over(tree).alias("n")))
    return placed.join(shares, ["tree", "task"]).withColumn("pos", F.col("at") + F.col("shift")).drop("at", "task", "shift")


def _above(levels: Column) -> Column:
    """``levels`` and the parents of the last one."""
    last = F.element_at(levels, -1)
    runs = F.sequence(F.lit(0), F.floor((F.length(last) - 1) / 128).cast("int"))
    parents = F.transform(runs, lambda run: F.sha2(F.substring(last, run * 128 + 1, F.lit(128)), 256))
    return F.concat(levels, F.array(F.array_join(parents, "")))


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """Tables ``tree, block, n, leaves, levels`` of the blocks over ``nodes`` (``tree, pos, n, node, item``) and of those above.

    The last table has one block for each tree, which ends with the tree's root.
    """
    tiers = []
    while not tiers or (tiers[-1].agg(F.max("n")).first()[0] or 0) > BLOCK:
        blocks = (nodes.groupBy("tree", F.expr(f"pos div {BLOCK}").alias("block"), "n")
                  .agg(F.array_sort(F.collect_list(F.struct("pos", "node", "item"))).alias("leaves"))
                  .withColumn("levels", F.aggregate(F.expr(f"slice(sequence(1, {LEVELS}), 1, {HEIGHT})"),
                                                    F.array(F.array_join("leaves.node", "")), lambda levels, _: _above(levels))))
        tiers.append(written(blocks, "node-blocks"))
        nodes = tiers[-1].select("tree", F.col("block").alias("pos"), F.expr(f"(n + {BLOCK - 1}) div {BLOCK}").alias("n"),
                                 F.element_at("levels", -1).alias("node"), F.lit(None).cast("string").alias("item"))
    return tiers


def _paths(tiers: list[DataFrame], roots: DataFrame) -> DataFrame:
    """``tree, pos, node, item, path, subroot, root`` for each leaf of the first tier.

    ``roots`` has ``tree, path, subroot, root``, where ``path`` leads from the
    root of a tree to that of all; each leaf's own path to the former is put before it.
    """
    over = roots.withColumn("block", F.lit(0).cast("bigint"))
    leaf = f"""transform(leaves, leaf -> named_struct('pos', leaf.pos, 'node', leaf.node, 'item', leaf.item, 'path', concat(
        {SIBLINGS.format(levels=LEVELS).replace('(i,', f'(int(leaf.pos % {BLOCK}),')}, path)))"""
    for blocks in reversed(tiers):
        rows = blocks.join(over, ["tree", "block"]).select("tree", "subroot", "root", F.inline(F.expr(leaf)))
        over = rows.select("tree", F.col("pos").alias("block"), "path", "subroot", "root")
    return rows


def dataset_manifest(docs: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """``doc_id, leaf, path, subroot, root, folded_root, verified`` for each row of ``docs``.

    ``path`` lists the siblings of the leaf and its parents up to ``root``.  Folding it with
    the digest of the row that ``current`` (``docs`` unless given) now has under
    the same doc_id gives ``folded_root``; a row is verified if that is the root.
    Rows that ``current`` lacks fold to null and are not verified.  Of several
    rows with one doc_id, the smallest digest in ``current`` counts.  Languages
    come in the order of their bytes, a null one first; within them, rows by
    doc_id (nulls first) and digest.  An empty table has an empty manifest.
    """
    leaves = docs.select("doc_id", row_digest().alias("node"),
                         F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit("")).alias("tree"))
    item = F.col("node")
    if current is not None:
        now = current.select(F.col("doc_id").alias("id"), row_digest().alias("now")).groupBy("id").agg(F.min("now").alias("now"))
        leaves, item = leaves.join(now, F.col("doc_id").eqNullSafe(F.col("id")), "left").drop("id"), F.col("now")
    leaves = written(leaves.select("tree", "node", F.struct("doc_id", item.alias("now")).alias("item"), "doc_id"), "leaves")
    trees = _tiers(_numbered(leaves, "doc_id", "node").drop("doc_id"))
    subroots = trees[-1].select(F.lit("").alias("tree"), F.element_at("levels", -1).alias("node"), F.col("tree").alias("item"))
    forest = _tiers(_numbered(subroots, "item"))
    top = forest[-1].select("tree", F.array().cast("array<struct<left:string,right:string>>").alias("path"),
                            F.lit(None).cast("string").alias("subroot"), F.element_at("levels", -1).alias("root"))
    roots = _paths(forest, top).select(F.col("item").alias("tree"), "path", F.col("node").alias("subroot"), "root")
    folded = F.aggregate("path", F.col("item.now"), lambda node, of: F.sha2(F.concat(of["left"], node, of["right"]), 256))
    return (_paths(trees, roots).withColumn("folded_root", folded)
            .select("item.doc_id", F.col("node").alias("leaf"), "path", "subroot", "root", "folded_root",
                    F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified")))


def joined_siblings(path: Column | str) -> Column:
    """The digests in ``path`` in one string, level by level, from left to right."""
    return F.array_join(F.transform(path, lambda of: F.concat(of["left"], of["right"])), "")
