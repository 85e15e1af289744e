"""Find documents with nearly the same text, by HyperMinHash sketches.

A document's set holds its distinct word shingles.  Its sketch has
``REGISTERS`` registers: the smallest of the set's hashes under as many hash
functions, each stored in 16 bits as the count of leading zeros and the ten
bits after the first one.  Documents that agree on a whole band of registers are
candidates; the share of equal registers, corrected for those that agree by
chance, estimates their similarity; what comes near the threshold is confirmed
on the full sets.

Groups of copies can be large, so candidates are never all pairs of a band.
First, equal sets become one.  Then each member of a band is compared with
the one most like it, which joins nearly all copies.  Only members of one band that are
still in different groups are compared further, in blocks of bounded size
inside tasks, which return links and not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from quill.llm.components import connected_components
from quill.llm.words import hash_words, small_parts, split_words
from quill.sources.outputs import written

BAND = 6
BANDS = 42
REGISTERS = BAND * BANDS
MANTISSA = 10
#: Estimates this far below the threshold are still confirmed: over four standard deviations.
MARGIN = 0.11
#: Members of a band that meet in one task, at most twice as many.
BLOCK = 1000
#: Members of one group in a band from which others meet the group instead of each member.
CROWD = 10

_FACTORS = np.random.default_rng(20).integers(1, 2**31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = np.random.default_rng(21).integers(0, 2**32, REGISTERS, dtype=np.uint32)


def shingle_set(hashes: np.ndarray, words: int) -> np.ndarray:
    """Sorted distinct hashes of ``words``-word shingles; fewer words are one shingle, none are none."""
    if not len(hashes):
        return np.zeros(0, np.uint64)
    length = min(words, len(hashes))
    h = hashes.view(np.uint64)
    out = np.full(len(h) - length + 1, length, np.uint64)
    for i in range(length):
        out = (out ^ h[i:len(h) - length + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return np.unique(out)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The registers of a set that is not empty."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    least = np.full(REGISTERS, 2**32 - 1, np.uint32)
    for at in range(0, len(short), 256):
        np.minimum(least, (short[at:at + 256] * _FACTORS + _SHIFTS).min(0), out=least)
    fraction, exponent = np.frexp(least.astype(np.float64) + 0.5)  # 0.5 <= fraction < 1
    zeros = (32 - np.maximum(exponent, 0)).astype(np.uint16)
    return zeros << np.uint16(MANTISSA) | ((fraction * 2 - 1) * 2**MANTISSA).astype(np.uint16)


def similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of sketches; registers that agree by chance are taken off."""
    equal = (a == b).mean(-1)
    chance = 2.0 ** -MANTISSA / 3
    return (equal - chance) / (1 - chance)


def _lists(column: pa.Array) -> list[np.ndarray]:
    return np.split(column.flatten().to_numpy(zero_copy_only=False), np.cumsum(column.value_lengths().to_numpy())[:-1])


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """``batches`` in small slices, each with the shingle sets of its texts."""
    for part in small_parts(batches):
        hashes, sizes = hash_words(split_words(part.column("text"), lower=True))
        yield part, [shingle_set(h, words) for h in np.split(hashes, np.cumsum(sizes)[:-1])]


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """``id`` and the sorted ``shingles`` of each document."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _sets(batches, words):
            sets = pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), sets], ["id", "shingles"])

    return (docs.select(F.col("doc_id").cast("bigint").alias("id"), "text")
            .mapInArrow(build, "id bigint, shingles array<bigint>"))


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """``id, size, same, sketch``: the size of each document's set, a 128-bit digest of it, its registers."""
    from hashlib import blake2b

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _sets(batches, words):
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                pa.array([sketch(s).tobytes() if len(s) else None for s in sets], pa.binary())],
                ["id", "size", "same", "sketch"])

    return (docs.select(F.col("doc_id").cast("bigint").alias("id"), "text")
            .mapInArrow(build, "id bigint, size bigint, same binary, sketch binary"))


def _band_keys(marks: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of each sketch."""
    rows = marks.reshape(-1, BANDS, BAND)
    key = np.zeros(rows.shape[:2], np.uint64)
    for i in range(BAND):
        key = (key ^ rows[:, :, i]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(31)
    return (key + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _bands(sets: DataFrame) -> DataFrame:
    """``id, band`` for each band of each sketch."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _band_keys(np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint16))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column("id").to_numpy(), BANDS)), pa.array(keys.ravel())], ["id", "band"])

    return sets.select("id", "sketch").mapInArrow(cut, "id bigint, band bigint")


@F.arrow_udf(DoubleType())
def _estimate(a: pa.Array, b: pa.Array) -> pa.Array:
    a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint16).reshape(-1, REGISTERS) for x in (a, b))
    return pa.array(similarity(a, b), pa.float64())


def _confirmed(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """The rows ``a, b`` of ``pairs`` with 100 * intersection >= percent * union on the full sets."""
    one = shingles.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    two = shingles.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(one, "a").join(two, "b")
            .where(100 * common >= percent * (F.size("of_a") + F.size("of_b") - common)).select("a", "b"))


def _mixed(bands: DataFrame, groups: DataFrame) -> DataFrame:
    """``id, band, grp, host, crowd`` for the members of bands that hold several groups.

    ``host`` is the group with most members in the band, ``crowd`` tells how many.
    """
    placed = bands.join(groups, "id", "left").select("id", "band", F.coalesce("component_id", "id").alias("grp"))
    hosts = (placed.groupBy("band", "grp").agg(F.count("*").alias("n"))
             .groupBy("band").agg(F.max_by("grp", F.struct("n", "grp")).alias("host"), F.max("n").alias("crowd"), F.sum("n").alias("all"))
             .where("crowd < all and all > 2").drop("all"))  # bands of two have been looked at already
    return placed.join(hosts, "band")


def _dealt(rows: DataFrame, n: str, name: str, other: str, across: str) -> DataFrame:
    """``rows`` with a block number ``name`` of ceil(n / BLOCK), once for each block number ``across`` of the other side."""
    count = lambda c: F.ceil(F.col(c) / BLOCK).cast("int")
    return (rows.withColumn(name, F.pmod(F.xxhash64("id", F.lit(1)), count(n)).cast("int"))
            .withColumn(across, F.explode(F.sequence(F.lit(0), count(other) - 1))))


def _guest_links(mixed: DataFrame, groups: DataFrame, sets_of: callable, percent: int) -> DataFrame:
    """Links ``a, b`` of documents that share a band with a crowd of another group.

    Such a guest meets the whole group, a block of guests and one of members
    at a time, on the full sets; tasks return one link for each guest at most.
    """
    guests = mixed.where((F.col("crowd") >= CROWD) & (F.col("grp") != F.col("host"))).select("id", "host").distinct()
    guests = written(guests, "guests")
    sizes = guests.groupBy("host").agg(F.count("*").alias("guests")).join(
        groups.groupBy(F.col("component_id").alias("host")).agg(F.count("*").alias("members")), "host")
    members = groups.select("id", F.col("component_id").alias("host")).join(sizes, "host")
    rows = (_dealt(members, "members", "i", "guests", "j").withColumn("guest", F.lit(False))
            .unionByName(_dealt(guests.join(sizes, "host"), "guests", "j", "members", "i").withColumn("guest", F.lit(True))))
    rows = rows.select("id", "host", "i", "j", "guest").join(sets_of(rows.select("id")), "id")

    def meet(table: pa.Table) -> pa.Table:
        ids, guest = table.column("id").to_numpy(), table.column("guest").to_numpy()
        sets = _lists(table.column("shingles").combine_chunks())
        at = np.flatnonzero(~guest)
        sizes = np.array([len(sets[i]) for i in at])
        found: list[tuple[int, int]] = []
        if len(at):
            flat, owner = np.concatenate([sets[i] for i in at]), np.repeat(np.arange(len(at)), sizes)
            order = np.argsort(flat, kind="stable")
            flat, owner = flat[order], owner[order]
            for i in np.flatnonzero(guest):
                low, high = np.searchsorted(flat, sets[i]), np.searchsorted(flat, sets[i], "right")
                n = high - low  # for each shingle of the guest, where its owners stand
                common = np.bincount(owner[np.repeat(high - np.cumsum(n), n) + np.arange(n.sum())], minlength=len(at))
                linked = np.flatnonzero(100 * common >= percent * (len(sets[i]) + sizes - common))
                found += [(ids[i], ids[at[linked[0]]])] if len(linked) else []
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return rows.groupBy("host", "i", "j").applyInArrow(meet, "a bigint, b bigint")


def _apart(mixed: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Pairs ``a, b`` that share a band, belong to different groups and look similar enough to confirm.

    Crowds are left to ``_guest_links``.  The other members of a band are dealt
    into blocks by a hash; each two blocks of a band meet in one task.
    """
    few = mixed.where((F.col("crowd") < CROWD) | (F.col("grp") != F.col("host"))).select("id", "band", "grp")
    blocks = few.groupBy("band").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("n")).where("n > 1").drop("n")
    own = F.pmod(F.xxhash64("id", F.lit(1)), F.col("blocks")).cast("int")
    meets = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rows = (few.join(blocks, "band").select("id", "band", "grp", own.alias("own"), meets.alias("other"))
            .select("id", "band", "grp", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
            .join(sets.select("id", "size", "sketch"), "id"))

    def compare(table: pa.Table) -> pa.Table:
        ids, grp, own, size = (table.column(c).to_numpy() for c in ("id", "grp", "own", "size"))
        marks = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint16).reshape(-1, REGISTERS)
        band, i, j = (table.column(c)[0].as_py() for c in ("band", "i", "j"))
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for at in range(len(ids)):
            rest = np.flatnonzero((ids > ids[at]) & (grp != grp[at]) & (own == i + j - own[at])
                                  & (np.minimum(size, size[at]) >= 0.79 * np.maximum(size, size[at])))
            rest = rest[similarity(marks[rest], marks[at]) >= least]
            if len(rest):
                # Only the first band that two sketches share reports them.
                shared = (marks[rest] == marks[at]).reshape(-1, BANDS, BAND).all(2)
                rest = rest[_band_keys(marks[at:at + 1])[0, shared.argmax(1)] == band]
            found.append((np.full(len(rest), ids[at]), ids[rest]))
        a, b = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (list(zip(*found)) or ([], [])))
        return pa.table({"a": pa.array(np.minimum(a, b), pa.int64()), "b": pa.array(np.maximum(a, b), pa.int64())})

    return rows.groupBy("band", "i", "j").applyInArrow(compare, "a bigint, b bigint")


def near_copy_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row ``doc_id, n_shingles, component_id, kept`` for each document.

    Two documents are linked if their sets of ``words``-word shingles have a
    similarity of ``percent`` per cent or more; ``component_id`` is the
    smallest doc_id that links lead to, and only that document is kept.  Null
    and empty texts, and texts without words, are linked with nothing.  Rows
    without a doc_id come back alone and kept.  Repeated rows stay repeated.
    """
    sets = written(sketches(docs, words), "sketches")
    classes = sets.where("size > 0 and id is not null").groupBy("same").agg(
        F.min("id").alias("first"), F.min_by("size", "id").alias("size"), F.min_by("sketch", "id").alias("sketch"))
    firsts = written(classes.select(F.col("first").alias("id"), "size", "sketch"), "sketch-classes")
    least = percent / 100 - MARGIN

    bands = written(_bands(firsts), "bands")
    centres = bands.groupBy("band").agg(F.min_by("id", F.xxhash64("id")).alias("centre"), F.count("*").alias("n")).where("n > 1")
    # Most bands have one member.  From here on, only the others are read, and only the texts in them.
    shared = written(bands.join(centres, "band").select("id", "band", "centre"), "shared-bands")
    alike = shared.select(F.col("id").alias("doc_id")).distinct()
    texts = written(docs.select("doc_id", "text").join(alike, "doc_id", "left_semi"), "shared-texts")
    stars = (shared.where("id != centre")
             .select(F.col("id").alias("a"), F.col("centre").alias("b")).distinct())
    rated = (stars.join(firsts.select(F.col("id").alias("a"), F.col("size").alias("size_a"), F.col("sketch").alias("sketch_a")), "a")
             .join(firsts.select(F.col("id").alias("b"), F.col("size").alias("size_b"), F.col("sketch").alias("sketch_b")), "b")
             .where(100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b"))
             .select("a", "b", _estimate("sketch_a", "sketch_b").alias("like")).where(F.col("like") >= least))
    likely = written(rated, "candidates")
    # Each member is held against the centre most like it, and against one that most of its group share.
    best = (likely.groupBy("a").agg(F.max_by("b", "like").alias("near"), F.min_by("b", F.xxhash64("b")).alias("shared"))
            .select("a", F.explode(F.array_distinct(F.array("near", "shared"))).alias("b")))

    def full_sets(ids: DataFrame) -> DataFrame:
        return written(shingle_sets(texts.join(ids.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi"), words), "shingles")

    def confirm(pairs: DataFrame) -> DataFrame:
        return written(_confirmed(pairs, full_sets(pairs.select(F.explode(F.array("a", "b")).alias("id"))), percent), "confirmed")

    links = confirm(best)
    groups = written(connected_components(links), "groups")
    mixed = written(_mixed(shared.drop("centre"), groups), "mixed")
    links = links.unionByName(written(_guest_links(mixed, groups, full_sets, percent), "confirmed"))
    of = lambda end: groups.select(F.col("id").alias(end), F.col("component_id").alias(f"group_{end}"))
    untried = (likely.select("a", "b").join(of("a"), "a", "left").join(of("b"), "b", "left")
               .where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select("a", "b"))
    links = links.unionByName(confirm(written(_apart(mixed, firsts, least).unionByName(untried).distinct(), "candidates")))
    groups = connected_components(links)

    named = (classes.select("same", F.col("first").alias("id")).join(groups, "id", "left")
             .select("same", F.coalesce("component_id", "id").alias("group_id")))
    component = F.when(F.col("size") > 0, F.coalesce("group_id", "id")).otherwise(F.col("id"))
    return (sets.join(named, "same", "left")
            .select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without the documents that repeat another one with a smaller doc_id."""
    copies = near_copy_groups(docs, words, percent).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")
