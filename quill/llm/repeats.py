"""Find and remove long passages that other documents hold already.

Seeds are chosen by winnowing: in each window of ``least`` words, the run of
half as many words that hashes lowest.  Equal windows have equal seeds, so
documents that share a passage meet at its seeds.  There the match is extended
to both sides in two steps.  First over all windows of a seed at once, which
settles the inside of long passages.  Where surroundings differ from document
to document, as at the ends of a passage, window by window.

At no step are pairs of documents formed: what counts is the first document
that holds something, and that is a minimum, however many hold it.  All hashes
that decide have 128 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quill.llm.words import hash_words, small_parts, split_words
from quill.sources.outputs import written

LEAST = 50
SEED_FACTOR, WINDOW_FACTOR = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def run_hashes(words: np.ndarray, length: int, factor: int) -> np.ndarray:
    """A hash of each run of ``length`` word hashes, put together from runs of 1, 2, 4, ... words."""
    power = lambda n: np.uint64(pow(factor, n, 1 << 64))
    piece, size, out, covered = words, 1, None, 0
    while covered < length:
        if length & size:
            out = piece if out is None else out[:max(0, len(words) - covered - size + 1)] * power(size) + piece[covered:]
            covered += size
        piece, size = piece[:-size] * power(size) + piece[size:], 2 * size
    return _mixed(out)


def least_at(values: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of each ``width`` neighbours stands, the first one on a tie."""
    at, size = np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        one, two = at[:-step], at[step:]
        at, size = np.where(values[two] < values[one], two, one), size + step
    return at


class Windows:
    """Hashes of all windows of ``least`` words in some texts, and of their seeds.

    ``at`` numbers the words of all texts on from each other; a window is
    named by its first word.
    """

    def __init__(self, words: list[list[bytes]], least: int):
        hashes, self.sizes = hash_words(words)
        self.begins = np.cumsum(self.sizes) - self.sizes
        ends = np.repeat(self.begins + self.sizes, self.sizes)
        self.at = np.flatnonzero(np.arange(len(hashes)) + least <= ends)
        self.hashes = self.seeds = np.zeros(0, np.uint64)
        if len(self.at):
            seed = max(1, least // 2)
            seeds = run_hashes(hashes, seed, SEED_FACTOR)
            self.hashes, self.where = run_hashes(hashes, least, WINDOW_FACTOR), least_at(seeds, least - seed + 1)
            self.seeds = seeds[self.where]

    def text_of(self, at: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.begins + self.sizes, at, "right")


def _merged(text: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Where in neighbouring rows a new text or a new key begins."""
    same = np.ones(max(0, len(text) - 1), bool)
    for key in (text, *keys):
        same &= key[1:] == key[:-1]
    return np.flatnonzero(np.r_[np.ones(min(1, len(text)), bool), ~same])


def _lists(counts: np.ndarray, *columns: np.ndarray) -> list[pa.ListArray]:
    ends = pa.array(np.r_[0, np.cumsum(counts)], pa.int32())
    return [pa.ListArray.from_arrays(ends, pa.array(c)) for c in columns]


def seed_matches(docs: DataFrame, least: int) -> DataFrame:
    """``doc_id, version, seed, reach, start, n`` for the seeds of each document.

    The windows that begin at the words ``start`` up to ``start + n`` have this
    seed; ``reach`` is a hash of all that they cover.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_parts(batches):
            of = Windows(split_words(part.column("text")), least)
            counts, columns = np.zeros(part.num_rows, np.int64), [np.zeros(0, np.int64)] * 2 + [np.zeros(0, np.int32)] * 2
            if len(of.at):
                first = np.flatnonzero(np.diff(of.where[of.at], prepend=-1))
                n = np.diff(first, append=len(of.at))
                start, last = of.at[first], of.at[first + n - 1]
                seed = of.seeds[start]
                reach = _mixed(of.hashes[start] * np.uint64(3) + _mixed(of.hashes[last]) + n.astype(np.uint64))
                text = of.text_of(start)
                # Where a text repeats itself word by word, neighbours are equal and make one row.
                head = _merged(text, seed, reach)
                n = np.add.reduceat(n, head)
                counts = np.bincount(text[head], minlength=part.num_rows)
                columns = [seed[head].view(np.int64), reach[head].view(np.int64),
                           (start - of.begins[text])[head].astype(np.int32), n.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("version"), *_lists(counts, *columns)],
                                             ["doc_id", "version", "seed", "reach", "start", "n"])

    found = docs.where("doc_id is not null").mapInArrow(
        build, "doc_id bigint, version bigint, seed array<bigint>, reach array<bigint>, start array<int>, n array<int>")
    return written(found, "seeds").select("doc_id", "version", F.inline(F.arrays_zip("seed", "reach", "start", "n")))


def _window_rows(docs: DataFrame, places: DataFrame, least: int) -> DataFrame:
    """``doc_id, version, seed, window, start, n`` for the windows at ``places`` (``doc_id, version, start, n``).

    ``n`` windows from ``start`` on are equal, one in most cases.
    """
    wanted = places.groupBy("doc_id", "version").agg(F.collect_list("start").alias("starts"), F.collect_list("n").alias("counts"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_parts(batches):
            of = Windows(split_words(part.column("text")), least)
            starts, n = (part.column(c).flatten().to_numpy().astype(np.int64) for c in ("starts", "counts"))
            row = np.repeat(np.arange(part.num_rows), part.column("starts").value_lengths().to_numpy())
            order = np.lexsort((starts, row))
            starts, n, row = starts[order], n[order], row[order]
            at = np.repeat(of.begins[row] + starts - (np.cumsum(n) - n), n) + np.arange(n.sum())
            row = np.repeat(row, n)
            head = _merged(row, of.seeds[at], of.hashes[at], at - np.arange(len(at)))
            size = np.diff(head, append=len(at))
            at, row = at[head], row[head]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(row)), part.column("version").take(pa.array(row)),
                 pa.array(of.seeds[at].view(np.int64)), pa.array(of.hashes[at].view(np.int64)),
                 pa.array((at - of.begins[row]).astype(np.int32)), pa.array(size.astype(np.int32))],
                ["doc_id", "version", "seed", "window", "start", "n"])

    return docs.join(wanted, ["doc_id", "version"]).mapInArrow(
        build, "doc_id bigint, version bigint, seed bigint, window bigint, start int, n int")


def _versions(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` and a hash of the text, which tells rows with one doc_id apart."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text"), F.xxhash64("text").alias("version"))


def repeated_windows(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """``doc_id, version, start, n``: windows of ``least`` words that a document with a smaller doc_id holds too.

    They begin at the words ``start`` up to ``start + n``, counted from 0.
    """
    docs = _versions(docs)
    seeds = seed_matches(docs, least)
    matches = seeds.groupBy("seed", "reach").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    # Seeds whose surroundings differ: only the first document of each kind has to be looked at more closely.
    mixed = matches.groupBy("seed").agg(F.count("*").alias("kinds")).where("kinds > 1").select("seed", F.lit(True).alias("mixed"))
    met = (matches.join(mixed, "seed", "left").where("mixed or last > first").drop("last"))
    marks = written(seeds.join(met, ["seed", "reach"]).where("doc_id > first or mixed")
                    .select("doc_id", "version", "start", "n", (F.col("doc_id") > F.col("first")).alias("repeated")), "matches")
    windows = written(_window_rows(docs, marks.where("not repeated"), least), "windows")
    firsts = windows.groupBy("seed", "window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("last > first")
    more = windows.join(firsts, ["seed", "window"]).where("doc_id > first")
    return marks.where("repeated").drop("repeated").unionByName(more.select("doc_id", "version", "start", "n"))


def remove_repeats(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """``doc_id, n_words, repeats, text`` for each row of ``docs``.

    ``repeats`` lists the stretches of words (``start`` and ``end``, counted
    from 0, end exclusive) that lie in windows which a document with a smaller
    doc_id holds too; ``text`` has the other words, joined by one blank.  Null
    and empty texts have no words.  Rows without a doc_id come before none and
    after none: they stay whole.  Rows that share a doc_id are not held against each other.
    """
    spans = repeated_windows(docs, least).groupBy("doc_id", "version").agg(
        F.collect_list("start").alias("starts"), F.collect_list("n").alias("counts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        for part in small_parts(batches):
            texts, sizes, repeats = [], [], []
            for words, starts, counts in zip(split_words(part.column("text")), *(part.column(c) for c in ("starts", "counts"))):
                found = []
                if starts.is_valid:
                    depth = np.zeros(len(words) + 1, np.int64)
                    start = starts.values.to_numpy()
                    np.add.at(depth, start, 1)
                    np.add.at(depth, start + counts.values.to_numpy() + least - 1, -1)
                    inside = np.cumsum(depth) > 0
                    edges = np.flatnonzero(np.diff(inside, prepend=False)).tolist()
                    found = [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])]
                    texts.append(b" ".join([w for w, skip in zip(words, inside.tolist()) if not skip]))
                else:
                    texts.append(b" ".join(words))
                sizes.append(len(words))
                repeats.append(found)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(repeats, pa.list_(span)), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "repeats", "text"])

    return (_versions(docs).join(spans, ["doc_id", "version"], "left")
            .mapInArrow(cut, "doc_id bigint, n_words bigint, repeats array<struct<start:int,end:int>>, text string"))
