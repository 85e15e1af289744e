"""Score texts with a word-pair model held in compact tries.

The chance of a word after another mixes the count of the pair with the chance
of the word alone, in Dirichlet's way:

    (pair + PRIOR * alone) / (count of the word before + PRIOR)

Upper and lower part need only what is known about one word, so all occurrences
of a word go to one task, whose trie answers for it.  Pairs are never joined
with a table of words, and no task sees the whole model.  Very frequent words are
spread over tasks by the word before them; their counts go along.  Very frequent
pairs are counted beforehand and summed up where their documents are read.

A trie has levels of ascending numbers in Elias-Fano form, and chances rounded
to steps of ``STEP``.  Levels lie in one memory-mapped file.
"""

from __future__ import annotations

import math
import mmap
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quill.llm.words import BETWEEN_SPACED, word_hashes

PRIOR = 500.0
STEP = 0.002
#: Word occurrences that one task answers for, about.
SHARD = 3_000_000
CHUNK = 1 << 16
#: Stand for the begin and the end of a text among the hashes of words.
BEGIN, END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
CONTEXT_BITS = 40


class Levels:
    """Arrays in one memory-mapped file without a name, which goes with the process."""

    def __init__(self):
        self._file = tempfile.TemporaryFile()
        self._map = None

    def add(self, values: np.ndarray) -> tuple[int, int, np.dtype]:
        at = self._file.seek(0, 2)
        self._file.write(values.tobytes())
        self._file.write(bytes(-values.nbytes % 8))
        return at, len(values), values.dtype

    def get(self, place: tuple[int, int, np.dtype]) -> np.ndarray:
        if self._map is None:
            self._file.flush()
            self._map = mmap.mmap(self._file.fileno(), 0, access=mmap.ACCESS_READ)
        at, count, kind = place
        return np.frombuffer(self._map, kind, count, at)


class Ascending:
    """Ascending whole numbers in Elias-Fano form, in chunks.

    Each number, less the first one of its chunk, is split: the low bits are stored as they are,
    the high bits as the distance between ones in a bit string.
    """

    def __init__(self, levels: Levels, values: np.ndarray):
        self.levels, self.count, self.chunks = levels, len(values), []
        for at in range(0, len(values), CHUNK):
            part = values[at:at + CHUNK].astype(np.uint64)
            first, part = part[0], part - part[0]
            low = max(0, (int(part[-1]) // len(part)).bit_length() - 1)
            ones = (part >> np.uint64(low)).astype(np.int64) + np.arange(len(part))
            high = np.zeros(int(ones[-1]) + 1, bool)
            high[ones] = True
            bits = np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")[:, :low]
            self.chunks.append((first, len(part), low, levels.add(np.packbits(high)), levels.add(np.packbits(bits))))

    def values(self) -> np.ndarray:
        out, at = np.zeros(self.count, np.uint64), 0
        for first, n, low, high_at, low_at in self.chunks:
            high = np.flatnonzero(np.unpackbits(self.levels.get(high_at)))[:n] - np.arange(n)
            bits = np.zeros((n, 64), np.uint8)
            bits[:, :low] = np.unpackbits(self.levels.get(low_at), count=n * low).reshape(n, low)
            rest = np.packbits(bits, axis=1, bitorder="little").view("<u8").ravel()
            out[at:at + n] = first + (high.astype(np.uint64) << np.uint64(low)) + rest
            at += n
        return out


def find(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted number, or else its successor, stands in ascending ``values``, and whether it is there."""
    at = np.searchsorted(values, wanted)
    inside = np.minimum(at, max(len(values) - 1, 0))
    return inside, (values[inside] == wanted) if len(values) else np.zeros(len(wanted), bool)


class PairTrie:
    """Words, and below each the words seen before it, with rounded chances.

    A word before another is stored by its rank among all such words of the
    trie, relative to the range of the word that follows it.
    """

    def __init__(self, words: np.ndarray, before: np.ndarray, chance_of: callable):
        """``words`` and ``before`` are training pairs; ``chance_of`` maps (pair counts, words) to log chances."""
        levels = Levels()
        names, ranks = np.unique(before, return_inverse=True)
        heads, which = np.unique(words, return_inverse=True)
        width = np.uint64(max(len(names), 1))
        pairs, counts = np.unique(which.astype(np.uint64) * width + ranks.astype(np.uint64), return_counts=True)
        owner = (pairs // width).astype(np.int64)
        self.width = width
        self.names, self.heads, self.pairs = (Ascending(levels, v) for v in (names, heads, pairs))
        self.begins = Ascending(levels, np.searchsorted(owner, np.arange(len(heads) + 1)))
        self.levels = levels
        self.steps = levels.add(np.round(chance_of(counts, heads[owner]) / -STEP).astype(np.uint16))

    def lookup(self, words: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The log chance of each pair, and whether the pair is known (else the chance is 0)."""
        head, known = find(self.heads.values(), words)
        rank, there = find(self.names.values(), before)
        known &= there
        pairs, begins = self.pairs.values(), self.begins.values()
        at, same = find(pairs, head.astype(np.uint64) * self.width + rank.astype(np.uint64))
        known &= same & (at < begins[head + 1] if len(pairs) else False)
        steps = self.levels.get(self.steps)
        return np.where(known, steps[at] * -STEP, 0.0) if len(pairs) else np.zeros(len(words)), known


def _pack(words: np.ndarray, before: np.ndarray, rows: np.ndarray, ids: np.ndarray, train: np.ndarray) -> bytes:
    """Occurrences in few bytes: distinct words with counts, five bytes of the word before, the document's place."""
    order = np.argsort(words, kind="stable")
    heads, counts = np.unique(words[order], return_counts=True)
    docs, place = np.unique(rows[order], return_inverse=True)
    context = before[order].view(np.uint8).reshape(-1, 8)[:, :CONTEXT_BITS // 8]
    kind = np.uint16 if len(docs) <= 2**16 else np.uint32
    sizes = np.array([len(heads), len(order), len(docs), kind(0).nbytes], np.int64)
    return b"".join(x.tobytes() for x in (sizes, heads, counts.astype(np.uint32), context, place.astype(kind), ids[docs], train[docs]))


def _unpack(blob: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words, words before and places of the occurrences; ids and training marks of the documents."""
    heads, n, docs, width = np.frombuffer(blob, np.int64, 4)
    at = 32

    def take(kind, count):
        nonlocal at
        out = np.frombuffer(blob, kind, count, at)
        at += out.nbytes
        return out

    words, counts = take(np.uint64, heads), take(np.uint32, heads)
    context = np.zeros((n, 8), np.uint8)
    context[:, :CONTEXT_BITS // 8] = take(np.uint8, n * CONTEXT_BITS // 8).reshape(-1, CONTEXT_BITS // 8)
    place = take(np.uint16 if width == 2 else np.uint32, n).astype(np.int64)
    return np.repeat(words, counts), context.view(np.uint64).ravel(), place, take(np.int64, docs), take(np.bool_, docs)


def score_texts(docs: DataFrame, held_out: Column, prior: float = PRIOR, shard: int = SHARD) -> DataFrame:
    """Log10 probability of every text of ``docs`` (``doc_id, text``), learnt from those that are not ``held_out``.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.
    Tokens are the words in lower case (A-Z) and one end.  ``base_score``
    takes each token alone, with half a count added, ``score`` is the
    word-pair model's.  A null text is an empty one: its only token is the end.
    Rows that share a doc_id are summed as one; a null doc_id counts as -1 inside and comes back null.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-1)).alias("doc_id"),
                       (~F.coalesce(held_out, F.lit(False))).alias("train"), word_hashes(F.col("text"), BETWEEN_SPACED).alias("h"))
    counts = (rows.select("train", F.explode("h").alias("word")).groupBy("word")
              .agg(F.count("*").alias("n"), F.count_if("train").alias("c")))
    # Fewer words than there are shards can be this frequent.
    hot = F.collect_list(F.when(F.col("n") > shard // 4, F.struct("word", "c")))
    total = counts.agg(F.sum("n").alias("n"), F.sum("c").alias("c"),
                       F.count_if(F.col("c") > 0).alias("v"), hot.alias("hot")).first()
    texts = rows.agg(F.count("*").alias("n"), F.count_if("train").alias("c")).first()
    train_tokens, kinds = (total["c"] or 0) + texts["c"], total["v"] + (texts["c"] > 0)
    below = train_tokens + 0.5 * (kinds + 1)
    shards = 1 + ((total["n"] or 0) + texts["n"]) // shard
    spread = {int(r["word"]) % 2**64: r["c"] for r in total["hot"]} | {int(END): texts["c"]}
    hot_words = np.array(sorted(spread), np.uint64)
    hot_counts = np.array([spread[int(w)] for w in hot_words], np.int64)

    # Both words of a very frequent pair are as frequent.
    hot_before = np.unique(np.append(hot_words, BEGIN) & np.uint64(2**CONTEXT_BITS - 1))

    def occurrences(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Words and ends of the texts, the words before them, their texts' places, whether they are frequent, and what deals them out."""
        h, sizes = batch.column("h"), batch.column("h").value_lengths().to_numpy()
        ends = np.cumsum(sizes + 1) - 1
        words = np.full(int(ends[-1]) + 1, END, np.uint64)
        inner = np.ones(len(words), bool)
        inner[ends] = False
        words[inner] = h.flatten().to_numpy().view(np.uint64)
        before = np.roll(words, 1)
        before[ends - sizes] = BEGIN
        before &= np.uint64(2**CONTEXT_BITS - 1)
        wide = find(hot_words, words)[1]
        mixed = words ^ np.where(wide, before * np.uint64(0x9E3779B97F4A7C15), np.uint64(0))
        return words, before, np.repeat(np.arange(len(sizes)), sizes + 1), wide, mixed

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, before, owner, wide, mixed = occurrences(batch)
                both = wide & find(hot_before, before)[1]
                pairs, place = np.unique(mixed[both], return_inverse=True)
                train = batch.column("train").to_numpy(zero_copy_only=False)[owner[both]]
                yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (
                    pairs.view(np.int64), np.bincount(place, minlength=len(pairs)), np.bincount(place, train, len(pairs)))], ["pair", "n", "c"])

    hot_pairs, pair_counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if total["hot"] or texts["n"] > shard // 4:
        # Fewer than four for each shard can be this frequent.
        often = (rows.mapInArrow(count_pairs, "pair bigint, n bigint, c bigint").groupBy("pair")
                 .agg(F.sum("n").alias("n"), F.sum("c").alias("c")).where(F.col("n") > shard // 4).collect())
        found = sorted((r["pair"] % 2**64, r["c"]) for r in often)
        hot_pairs, pair_counts = np.array([k for k, _ in found], np.uint64), np.array([c for _, c in found], np.int64)

    def sums_of(ids: np.ndarray, place: np.ndarray, words: np.ndarray, c: np.ndarray, upper: np.ndarray) -> np.ndarray:
        """For each text its id, tokens, known tokens, log chance of the words alone and of the pairs, and ends."""
        ends = words == END
        lower = np.where(ends, 0.0, np.log10(c + prior))  # each word is also the one before the next
        return np.column_stack([ids.view(np.float64), *(np.bincount(place, x, len(ids)) for x in (
            np.ones(len(words)), c > 0, np.log10((c + 0.5) / below), upper - lower, ends))])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, batch in enumerate(batches):
            if not batch.num_rows:
                continue
            words, before, owner, wide, mixed = occurrences(batch)
            ids, train = batch.column("doc_id").to_numpy(), batch.column("train").to_numpy(zero_copy_only=False)
            at, hot = find(hot_pairs, mixed)
            hot &= wide
            docs, place = np.unique(owner[hot], return_inverse=True)
            c = hot_counts[find(hot_words, words[hot])[0]]
            upper = np.log10((pair_counts[at[hot]] if len(hot_pairs) else 0) + prior * (c + 0.5) / below)
            to = ((mixed >> np.uint64(20)) % np.uint64(shards)).astype(np.int32)
            rest = np.flatnonzero(~hot)
            order = rest[np.argsort(to[rest], kind="stable")]
            parts = np.split(order, np.flatnonzero(np.diff(to[order])) + 1)
            # The sums of frequent pairs go with one part, another one for each batch.
            sums = [b""] * len(parts)
            sums[(task + number) % len(parts)] = sums_of(ids[docs], place, words[hot], c, upper).tobytes()
            yield pa.RecordBatch.from_arrays([
                pa.array([to[p[0]] if len(p) else (task + number) % shards for p in parts], pa.int32()),
                pa.array([(task << 32) + number] * len(parts), pa.int64()),
                pa.array([_pack(words[p], before[p], owner[p], ids, train) for p in parts], pa.binary()),
                pa.array(sums, pa.binary())], ["shard", "batch", "occurrences", "sums"])

    def answer(table: pa.Table) -> pa.Table:
        parts = list(map(_unpack, table.column("occurrences").to_pylist()))
        begins = np.cumsum([0, *(len(p[3]) for p in parts)])
        words, before, ids, marks = (np.concatenate([p[k] for p in parts]) for k in (0, 1, 3, 4))
        place = np.concatenate([p[2] + at for p, at in zip(parts, begins)])
        train = marks[place]
        own, own_counts = np.unique(words[train], return_counts=True)

        def count_of(w: np.ndarray) -> np.ndarray:
            at, there = find(own, w)
            far, wide = find(hot_words, w)
            return np.where(wide, hot_counts[far], np.where(there, own_counts[at], 0) if len(own) else 0)

        alone = lambda w: (count_of(w) + 0.5) / below
        # The lower part of the formula, left out here, can be below this: chances then stay above 1.
        scale = math.log10(train_tokens + prior)
        trie = PairTrie(words[train], before[train], lambda n, w: np.log10(n + prior * alone(w)) - scale)
        c = count_of(words)
        pair, known = trie.lookup(words, before)
        upper = np.where(known, pair + scale, np.log10(prior * (c + 0.5) / below))
        sums = np.split(sums_of(ids, place, words, c, upper), begins[1:-1])
        return pa.table({"batch": table.column("batch"), "sums": pa.array(
            [part.tobytes() + more for part, more in zip(sums, table.column("sums").to_pylist())], pa.binary())})

    def gather(table: pa.Table) -> pa.Table:
        sums = np.frombuffer(b"".join(table.column("sums").to_pylist())).reshape(-1, 6)
        docs, place = np.unique(np.ascontiguousarray(sums[:, 0]).view(np.int64), return_inverse=True)
        n, known, base, model, ends = (np.bincount(place, sums[:, k], len(docs)) for k in range(1, 6))
        return pa.table({"doc_id": docs, "n": n.astype(np.int64), "known": known.astype(np.int64), "base": base, "model": model, "texts": ends.astype(np.int64)})

    # Sums travel by the batch that a document came in: one row for a batch and a shard.
    parts = (rows.mapInArrow(deal, "shard int, batch bigint, occurrences binary, sums binary").groupBy("shard").applyInArrow(answer, "batch bigint, sums binary")
             .groupBy("batch").applyInArrow(gather, "doc_id bigint, n bigint, known bigint, base double, model double, texts bigint"))
    begin = math.log10(texts["c"] + prior)  # every text has one begin
    sums = parts.groupBy("doc_id").agg(
        F.sum("n").alias("n_tokens"), F.sum("known").alias("n_known"), F.sum("base").alias("base_score"),
        (F.sum("model") - begin * F.sum("texts")).alias("score"))
    return sums.select(F.when(F.col("doc_id") != -1, F.col("doc_id")).alias("doc_id"), "n_tokens", "n_known",
                       F.lit(train_tokens).cast("bigint").alias("train_tokens"), "base_score", "score")
