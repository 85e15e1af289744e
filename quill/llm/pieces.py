"""Encode texts into the pieces of a SentencePiece model, and decode them.

The model is a byte-pair vocabulary: pieces merge in the order of their scores.
The pieces of a word are found by a Viterbi pass over its characters.  A piece
may follow another only if the two, joined and merged anew, fall apart into the
same two; under that rule one path reaches each character, and it is the result
of the merges.  The distinct marked words of a batch take each step of the pass
together, on arrays.  Long words are walked one by one.  The forward table of a
prefix holds for all words that begin with it: these words are sorted, which is
the order of a depth-first walk over their trie, and each keeps the forward
table of the prefix that it shares with the word before.

A vocabulary is read once from its file, at the driver; tasks get the pieces.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quill.llm.words import small_parts

MARK = "▁"  # stands for a blank
#: A marked word: marks, then everything up to the next mark.  No piece has a mark after another character.
MARKED_WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
#: Bytes of text that are encoded at once, as their words and ids take many times as much.
BYTES_AT_ONCE = 1 << 19
#: Words that a task remembers between batches, and pairs of pieces in words that are walked one by one.
REMEMBERED = 170_000
PAIRS = 50_000
#: Characters of the longest word that is encoded together with others, and how many words are at a time.
SHORT = 32
WORDS = 1 << 14
#: Answers that are kept on whether a piece may follow another: 4 MB.
ANSWERS = 1 << 19


class PieceTables:
    """The pieces that merges can make, as arrays: how they end, what they were merged from, and which two make a third.

    The number after the last piece stands for every character outside the vocabulary.
    """

    def __init__(self, coder: PieceCoder):
        pieces = [p for p in coder.ids if coder._halves(p) is not None]
        number, n = {p: i for i, p in enumerate(pieces)}, len(pieces)
        self.strange, self.bytes_at = n, np.array(coder.bytes_at, np.int32)
        self.ids = np.array([*map(coder.ids.get, pieces), -1], np.int32)
        self.sizes = np.array([*map(len, pieces), 1], np.int32)
        #: When a piece is merged (lower: earlier); characters are there before all merges.
        self.turn = np.array([*(-coder.scores[coder.ids[p]] if len(p) > 1 else -1.0 for p in pieces), -1.0])
        self.halves = np.array([*([number.get(half, n) for half in coder._halves(p)] for p in pieces), [n, n]], np.int32).T.copy()
        letters = sorted(p for p in pieces if len(p) == 1)
        self.letters = np.array([*map(ord, letters), 0x110000], np.uint32)
        self.letter_pieces = np.array([*map(number.get, letters), n], np.int32)
        joins = sorted((number[p[:i]] * (n + 1) + number[p[i:]], -coder.scores[at]) for p, at in coder.ids.items()
                       for i in range(1, len(p)) if p[:i] in number and p[i:] in number)
        self.joins, self.join_turns = np.array([-1, *(j[0] for j in joins)], np.int64), np.array([0.0, *(j[1] for j in joins)])
        # A walk over the endings of all pieces, from the last character backwards.
        endings = {e: i for i, e in enumerate(sorted({p[i:] for p in pieces for i in range(len(p))}))}
        steps = sorted((endings[e[1:]] * (n + 1) + number[e[0]], i) for e, i in endings.items() if len(e) > 1 and e[0] in number)
        self.steps, self.step_to = np.array([-1, *(x[0] for x in steps)], np.int64), np.array([0, *(x[1] for x in steps)], np.int32)
        self.ending_pieces = np.array([*(number.get(e, -1) for e in endings), -1], np.int32)
        self.first_endings = np.array([*(endings[p] if len(p) == 1 else -1 for p in pieces), -1], np.int32)
        self.forget()

    def forget(self) -> None:
        """Free the answers that ``follows`` has kept."""
        self._answers = np.zeros(0, np.int64)

    def _find(self, table: np.ndarray, one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each pair in ``table``, and whether it is there."""
        keys = one.astype(np.int64) * (self.strange + 1) + other
        at = np.searchsorted(table, keys, "right") - 1
        return at, (table[at] == keys) & (one >= 0)

    def follows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each pair of pieces what ``PieceCoder._follows`` says; the last answer for each hash of a pair is kept."""
        if not len(self._answers):
            self._answers = np.full(ANSWERS, -1, np.int64)
        keys = left.astype(np.int64) * (self.strange + 1) + right
        slots = (keys * 0x9E3779B1 >> 12) % ANSWERS
        answers = self._answers[slots]
        new = np.flatnonzero(answers >> 1 != keys)
        if len(new):
            answers[new] = keys[new] * 2 + self._undo_merges(left[new], right[new])
            self._answers[slots[new]] = answers[new]
        return (answers & 1).astype(bool)

    def _undo_merges(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        fits, which = np.ones(len(left), bool), np.arange(len(left))
        limit, inclusive = np.full(len(left), np.inf), np.zeros(len(left), bool)
        while len(which):
            at, there = self._find(self.joins, left, right)
            turn = self.join_turns[at]
            early = there & ((turn < limit) | inclusive & (turn == limit))
            fits[which[early]] = False
            of_left, of_right = self.turn[left], self.turn[right]
            limit, inclusive = np.maximum(of_left, of_right), of_left <= of_right
            left, right = np.where(inclusive, left, self.halves[1][left]), np.where(inclusive, self.halves[0][right], right)
            more = ~early & (limit >= 0)
            which, left, right, limit, inclusive = (x[more] for x in (which, left, right, limit, inclusive))
        return fits

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and how many each word has."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        at = np.searchsorted(self.letters, codes)
        letters = np.where(self.letters[at] == codes, self.letter_pieces[at], self.strange)
        order = np.argsort(-sizes, kind="stable")  # so that the words that reach a place come first
        begins, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
        last = np.full((sizes[0] + 1, len(sizes)), -1, np.int32)  # last[n]: the piece that ends the one path over the first n characters
        for end in range(1, sizes[0] + 1):
            which = np.arange(np.searchsorted(-sizes, -end, "right"))
            piece = letters[begins[which] + end - 1]
            ending = self.first_endings[piece]
            for start in range(end - 1, -1, -1):
                if start < end - 1:
                    at, there = self._find(self.steps, ending, letters[begins[which] + start])
                    which, ending = which[there], self.step_to[at[there]]
                    piece = self.ending_pieces[ending]
                fits = piece >= 0
                if start:
                    some = np.flatnonzero(fits)
                    fits[some] = self.follows(last[start, which[some]], piece[some])
                last[end, which[fits]] = piece[fits]
                which, ending = which[~fits], ending[~fits]
                if not len(which):
                    break
        at, which, found = sizes.copy(), np.arange(len(sizes)), []
        while len(which):
            piece = last[at[which], which]
            if (piece < 0).any():
                raise ValueError("no path to the end of a word: the vocabulary lacks parts of its pieces")
            at[which] -= self.sizes[piece]
            found.append((begins[which] + at[which], order[which], piece))
            which = which[at[which] > 0]
        place, word, piece = (np.concatenate(x) for x in zip(*found))
        by_place = np.argsort(place)
        place, word, piece = place[by_place], word[by_place], piece[by_place]
        # A character outside the vocabulary has one id for each of its bytes.
        strange, count = piece == self.strange, np.ones(len(piece), np.int64)
        raw = [chr(c).encode() for c in codes[place[strange]]]
        count[strange] = list(map(len, raw))
        ids = np.repeat(self.ids[piece], count)
        ids[np.repeat(strange, count)] = self.bytes_at[np.frombuffer(b"".join(raw), np.uint8)]
        return ids, np.bincount(np.repeat(word, count), minlength=len(words))


class PieceCoder:
    """Pieces of a byte-pair SentencePiece vocabulary with byte fallback."""

    def __init__(self, ids: dict[str, int], scores: list[float], bytes_at: list[int], raw: list[bytes]):
        """``bytes_at``: the ids of the 256 byte pieces; ``raw``: what each id stands for."""
        self.ids, self.scores, self.bytes_at, self.raw = ids, scores, bytes_at, raw
        self.endings = {piece[i:] for piece in ids for i in range(len(piece))}
        self._made: dict[str, tuple[str, str] | None] = {}
        self._stable: dict[tuple[str, str], bool] = {}
        # The number of each known word; word n has the ids ``_flat[_ends[n]:_ends[n + 1]]``.
        self._known: dict[str, int] = {}
        self._flat, self._ends = array("i"), array("q", [0])
        self._tables = PieceTables(self)
        self._made.clear()

    @classmethod
    def load(cls, path: str) -> PieceCoder:
        """Read a model file.  Its vocabulary must be split at blanks and have all byte pieces."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids, raw, bytes_at = {}, [], [-1] * 256
        scores = [model.get_score(i) for i in range(model.vocab_size())]
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                bytes_at[int(piece[3:5], 16)] = i
                raw.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                raw.append(b"")
            else:
                ids[piece] = i
                raw.append(piece.replace(MARK, " ").encode())
        if -1 in bytes_at or any(MARK in p.lstrip(MARK) for p in ids):
            raise ValueError(f"{path} needs byte pieces, and pieces that do not reach across blanks")
        return cls(ids, scores, bytes_at, raw)

    def _halves(self, piece: str) -> tuple[str, str] | None:
        """The two parts whose merge made ``piece``; empty ones for a character, None if merges cannot make it."""
        if piece in self._made:
            return self._made[piece]
        parts, last = list(piece), ("", "")
        while len(parts) > 1:
            joins = [(-self.scores[i], at) for at, two in enumerate(zip(parts, parts[1:]))
                     if (i := self.ids.get(two[0] + two[1])) is not None]
            if not joins:
                break
            at = min(joins)[1]  # the best score, the first place on a tie
            last = parts[at], parts[at + 1]
            parts[at:at + 2] = ["".join(last)]
        self._made[piece] = last if len(parts) == 1 else None
        return self._made[piece]

    def _follows(self, left: str, right: str) -> bool:
        """True if the merges of ``left`` and ``right`` end before any merge across them would take place.

        Merges are undone from the last one backwards.  If the pieces that then
        face each other could have merged earlier than the one undone, they
        would have; on equal scores, the place further left comes first.
        """
        ids, scores = self.ids, self.scores
        order = lambda piece: -scores[ids[piece]] if len(piece) > 1 else -1.0
        limit, inclusive = float("inf"), False
        while True:
            across = ids.get(left + right)
            if across is not None and (-scores[across] < limit or inclusive and -scores[across] == limit):
                return False
            of_left, of_right = order(left), order(right)
            if of_left < 0 and of_right < 0:
                return True
            if of_left > of_right:
                limit, inclusive, left = of_left, False, self._halves(left)[1]
            else:
                limit, inclusive, right = of_right, True, self._halves(right)[0]

    def encode_sorted(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, which come sorted, and how many each word has."""
        short = np.fromiter(map(len, words), np.int64, len(words)) <= SHORT
        together, alone = np.flatnonzero(short), np.flatnonzero(~short)
        found, owners = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for begin in range(0, len(together), WORDS):
            which = together[begin:begin + WORDS]
            ids, sizes = self._tables.encode([words[i] for i in which])
            found.append(ids)
            owners.append(np.repeat(which, sizes))
        for which, ids in zip(alone, self._walk_sorted(words[i] for i in alone)):
            found.append(np.array(ids, np.int32))
            owners.append(np.full(len(ids), which))
        owner = np.concatenate(owners)
        return np.concatenate(found)[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))

    def _walk_sorted(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Ids of each word, one by one; ``words`` come sorted, so that neighbours share prefixes."""
        ids, endings, stable, before = self.ids, self.endings, self._stable, ""
        last: list[str] = [""]  # last[n]: the piece that ends the one path over the first n characters
        for word in words:
            shared = 0
            for one, other in zip(before, word):
                if one != other:
                    break
                shared += 1
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for start in range(end - 1, -1, -1):
                    piece = word[start:end]
                    if start < end - 1 and piece not in ids:
                        if piece in endings:
                            continue
                        raise ValueError(f"no path to {word[:end]!r}: the vocabulary lacks parts of its pieces")
                    both = last[start], piece
                    if (fits := stable.get(both)) is None:
                        fits = stable[both] = self._halves(piece) is not None and (
                            not start or self._follows(*both))
                    if fits:
                        last.append(piece)
                        break
            out, at = [], len(word)
            while at:
                piece = last[at]
                i = ids.get(piece)
                out += [i] if i is not None else [self.bytes_at[b] for b in reversed(piece.encode())]
                at -= len(piece)
            before = word
            yield out[::-1]

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """The ids of each text.  A null or empty text has none."""
        cut = [MARKED_WORD.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        words = list(chain.from_iterable(cut))
        if len(self._stable) > PAIRS:
            self._stable.clear()
        new = sorted(set(words).difference(self._known))
        if len(self._known) + len(new) > REMEMBERED:
            self._forget_words()
            new = sorted(set(words))
        ids, sizes = self.encode_sorted(new)
        self._known.update(zip(new, range(len(self._known), len(self._known) + len(new))))
        self._ends.frombytes((len(self._flat) + np.cumsum(sizes)).astype(np.int64).tobytes())
        self._flat.frombytes(ids.astype(np.int32).tobytes())
        number = np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))
        table, ends = np.frombuffer(self._flat, np.int32), np.frombuffer(self._ends, np.int64)
        # Gather each word's ids: its begin in the flat table, counted on within the word.
        begins = ends[number]
        size = ends[number + 1] - begins
        ends = np.cumsum(size)
        flat = table[np.arange(size.sum()) + np.repeat(begins - (ends - size), size)]
        per_text = np.cumsum([0, *map(len, cut)])
        return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends))[per_text], pa.int32()), pa.array(flat))

    def forget(self) -> None:
        """Free what has been remembered of earlier words."""
        self._forget_words()
        self._tables.forget()
        self._stable.clear()
        self._made.clear()

    def _forget_words(self) -> None:
        self._known.clear()
        self._flat, self._ends = array("i"), array("q", [0])

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids``, without the blank that encoding puts before it."""
        return b"".join(map(self.raw.__getitem__, ids)).removeprefix(b" ").decode(errors="replace")

    def decode_bytes(self, ids: pa.ListArray) -> pa.BinaryArray:
        """What the ids of each text stand for, with the blank that encoding puts before it."""
        pieces = pa.array(self.raw, pa.large_binary()).take(ids.values)
        _, ends, data = pieces.buffers()
        ends = np.frombuffer(ends, np.int64)[ids.offsets.to_numpy()]
        return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends), data])


def encode_texts(docs: DataFrame, coder: PieceCoder) -> DataFrame:
    """One row ``doc_id, n_tokens, ids, restored`` for each row of ``docs``.

    ``restored`` says whether the ids decode to the very text; a text that
    holds the mark itself does not, as the vocabulary takes it for a blank.
    Null and empty texts have no ids; only null ones have a null ``restored``.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_parts(batches, BYTES_AT_ONCE):
            texts = part.column("text")
            ids = coder.encode(texts.to_pylist())
            sizes = ids.value_lengths()
            blank = pc.if_else(pc.equal(pc.binary_length(texts), 0), b"", b" ").cast(pa.large_binary())
            marked = pc.binary_join_element_wise(blank, texts.cast(pa.large_binary()), pa.scalar(b"", pa.large_binary()))
            same = pc.equal(coder.decode_bytes(ids), marked)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), sizes.cast(pa.int64()), ids, same],
                ["doc_id", "n_tokens", "ids", "restored"])
        coder.forget()

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        encode, "doc_id bigint, n_tokens bigint, ids array<int>, restored boolean")


def decode_ids(tokens: DataFrame, coder: PieceCoder) -> DataFrame:
    """``tokens`` with the text of its column ``ids`` as ``text``; null ids give a null text."""
    @F.pandas_udf("string")
    def decode(ids):
        return ids.map(lambda i: None if i is None else coder.decode(i.tolist()))

    return tokens.withColumn("text", decode("ids"))
