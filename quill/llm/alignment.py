"""Align the tokens that two tokenizers make of the same texts.

Both cut a text into tokens that cover its bytes, so each tokenizer is a rising
sequence of token ends.  Where both have an end, a group of tokens closes, and
the two tokens that end there are linked.  The common ends are found by merging
the sequences along a merge path: a binary search on evenly spaced diagonals
divides the merge into pieces with equal work, which are merged on their own;
groups that reach over the border of a piece are put together afterwards.

How often two tokens are linked is counted over the whole corpus.  Of two
linked tokens, the shorter one is an ending of the longer one.  The number of
different pairs is therefore bounded by the lengths of the tokens in both
vocabularies, whatever the size of the corpus, and the counts fit into a task.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quill.llm.words import small_parts
from quill.sources.outputs import written

#: How byte-level vocabularies of this kind split a text before they merge.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Token ends that one piece of a merge takes from both sequences together.
PIECE = 1 << 15

PAIRS = "array<struct<a:int,b:int,times:int>>"


class ByteTokens:
    """A byte-level BPE vocabulary in the JSON form of the ``tokenizers`` library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self.content = file.read()
        model = json.loads(self.content)
        special = {t["id"] for t in model["added_tokens"]}
        # Printable bytes stand for themselves, the others for the characters from 256 on, in order.
        plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = [b for b in range(256) if b not in plain]
        of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        self.raw = [b""] * (max(model["model"]["vocab"].values()) + 1)
        for token, i in model["model"]["vocab"].items():
            self.raw[i] = b"" if i in special else bytes(map(of.__getitem__, token))

    def encoder(self):
        """A function from a text to the ids of a blank and the text; special tokens in it are plain text."""
        import tiktoken

        ranks = {raw: i for i, raw in enumerate(self.raw) if raw}
        fast, exact = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), []

        def encode(text: str) -> np.ndarray:
            try:
                return fast.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64)
            except ValueError:  # its search gives up on very long runs of blanks
                from tokenizers import Tokenizer

                if not exact:
                    exact.append(Tokenizer.from_str(self.content))
                    exact[0].encode_special_tokens = True
                return np.array(exact[0].encode(" " + text, add_special_tokens=False).ids, np.int64)

        return encode


class PieceTokens:
    """A SentencePiece model that puts a blank before each text."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.content = file.read()
        model, self.raw = self._load(), []
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i)
            special = model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
            self.raw.append(b"" if special else bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode())

    def _load(self):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_proto=self.content)

    def encoder(self):
        """A function from a text to its ids."""
        model = self._load()
        return lambda text: np.array(model.encode(text, num_threads=1), np.int64)


def merge_pieces(a: np.ndarray, b: np.ndarray, work: int = PIECE) -> np.ndarray:
    """Borders ``(i, j)`` of pieces: each has up to ``work`` + 1 ends of both rising sequences, equal ones in one piece."""
    total = len(a) + len(b)
    steps = np.r_[np.arange(0, total, work), total]
    low, high = np.maximum(0, steps - len(b)), np.minimum(steps, len(a))
    while (open_ := low < high).any():
        middle = np.where(open_, (low + high) // 2, 0)
        first = np.zeros(len(steps), bool)  # a[middle] is merged before b[steps - 1 - middle]
        first[open_] = a[middle[open_]] <= b[(steps - 1 - middle)[open_]]
        low, high = np.where(open_ & first, middle + 1, low), np.where(open_ & ~first, middle, high)
    i, j = low, steps - low
    cut = np.flatnonzero((i > 0) & (j < len(b)))
    j[cut] += a[i[cut] - 1] == b[j[cut]]
    return np.column_stack([i, j])


def common_ends(a: np.ndarray, b: np.ndarray, work: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Where in ``a`` and in ``b`` the ends stand that both have, in rising order."""
    borders, at_a, at_b = merge_pieces(a, b, work).tolist(), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for (i, j), (next_i, next_j) in zip(borders, borders[1:]):
        if next_i > i and next_j > j:
            at = np.searchsorted(b[j:next_j], a[i:next_i])
            same = np.flatnonzero(b[j + np.minimum(at, next_j - j - 1)] == a[i:next_i])
            at_a.append(i + same)
            at_b.append(j + at[same])
    return np.concatenate(at_a), np.concatenate(at_b)


def _tokens(texts: list[str], encode, raw: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bool]]:
    """Ids and sizes in bytes of all tokens, their number for each text, and whether they spell a blank and the text."""
    ids = [encode(t) if t else np.zeros(0, np.int64) for t in texts]
    counts = np.fromiter(map(len, ids), np.int64, len(ids))
    ids = np.concatenate([np.zeros(0, np.int64), *ids])
    spelled = raw.take(pa.array(ids))
    ends = np.frombuffer(spelled.buffers()[1], np.int64, len(ids) + 1)
    content = memoryview(spelled.buffers()[2] or b"").cast("B")
    borders = ends[np.r_[0, np.cumsum(counts)]].tolist()
    spells = [bool(t) and content[i:j] == b" " + t.encode() for t, i, j in zip(texts, borders, borders[1:])]
    return ids, np.diff(ends), counts, spells


def _joined(groups: np.ndarray, values: pa.Array, by: str) -> pa.Array:
    """``values`` joined up to each of the ends ``groups``."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.r_[0, groups].astype(np.int32)), values), by)


def align_texts(docs: DataFrame, first: ByteTokens, second: PieceTokens) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, groups, pairs`` for each row of ``docs``.

    ``groups`` writes the ids of the tokens in each group as ``a1,a2|b1;a3|b2,b3``.
    ``pairs`` tells how often each two tokens are linked in the text.  Null and
    empty texts, and those that one of the tokenizers does not spell out byte
    for byte, have no tokens.  Repeated rows each get their own row.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = [(side.encoder(), pa.array(side.raw, pa.large_binary())) for side in (first, second)]
        names = [pa.array(map(str, range(len(side.raw))), pa.string()) for side in (first, second)]
        width = len(second.raw)
        pair = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int32())])
        for part in small_parts(batches):
            texts = part.column("text").to_pylist()
            found = [_tokens(texts, *side) for side in sides]
            good = np.array([x and y for x, y in zip(found[0][3], found[1][3])], bool)
            ids, ends, counts = [], [], []
            for token, size, count, _ in found:
                keep = np.repeat(good, count)
                ids.append(token[keep])
                ends.append(np.cumsum(size[keep]))
                counts.append(np.where(good, count, 0))
            # All texts make one merge, as both tokenizers end with each text.
            at = common_ends(*ends)
            groups = [_joined(i + 1, name.take(pa.array(of)), ",") for i, name, of in zip(at, names, ids)]
            borders = np.searchsorted(at[0], np.cumsum(counts[0]))  # groups before the end of each text
            n_groups = np.diff(borders, prepend=0)
            written_out = _joined(borders, pc.binary_join_element_wise(*groups, "|"), ";")
            key = (np.repeat(np.arange(len(texts)), n_groups) * len(first.raw) + ids[0][at[0]]) * width + ids[1][at[1]]
            key, times = np.unique(key, return_counts=True)
            b, rest = key % width, key // width
            pairs = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (rest % len(first.raw), b, times)], fields=list(pair))
            ends_of_pairs = np.searchsorted(rest // len(first.raw), np.arange(len(texts) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(counts[0]), pa.array(counts[1]), pa.array(n_groups), pa.array(n_groups),
                 written_out, pa.ListArray.from_arrays(pa.array(ends_of_pairs), pairs)],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        align, f"doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, pairs {PAIRS}")


def link_counts(aligned: DataFrame) -> DataFrame:
    """``a, b, times``: how many links of the whole table hold each two tokens."""
    return aligned.select(F.inline("pairs")).groupBy("a", "b").agg(F.sum("times").alias("times"))


def rate_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of ``pairs``.

    ``count_sum`` adds up the count of each link of a text; ``n_best`` tells how
    many of them hold the token of the first vocabulary that the one of the
    second is linked with most often, ties included.
    """
    aligned = written(aligned, "aligned")
    counts = link_counts(aligned).toPandas().sort_values(["a", "b"])  # as many rows as the vocabularies allow
    times, a, b = (counts[c].to_numpy(np.int64) for c in ("times", "a", "b"))
    key = a << 32 | b
    most = np.zeros(int(b.max(initial=0)) + 1, np.int64)
    np.maximum.at(most, b, times)
    best = times == most[b]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = batch.column("pairs").flatten()
            of_a, of_b, n = (pairs.field(c).to_numpy().astype(np.int64) for c in ("a", "b", "times"))
            at = np.searchsorted(key, of_a << 32 | of_b)
            ends = np.r_[0, np.cumsum(batch.column("pairs").value_lengths().to_numpy())]
            sums = [np.diff(np.r_[0, np.cumsum(x)][ends]) for x in (n * best[at], n * times[at])]
            kept = batch.drop_columns(["pairs"])
            yield pa.RecordBatch.from_arrays([*kept.columns, *map(pa.array, sums)], [*kept.schema.names, "n_best", "count_sum"])

    kept = [f for f in aligned.schema if f.name != "pairs"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept)
    return aligned.mapInArrow(rate, f"{schema}, n_best bigint, count_sum bigint")
