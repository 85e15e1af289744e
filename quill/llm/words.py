"""Word splitting and word hashes, shared by the text operators: as Spark column expressions, and inside Python tasks."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

#: What stands between words of digits, lower-case ASCII letters and everything outside ASCII.
BETWEEN_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: What stands between words of anything but blanks, tabs and line ends.
BETWEEN_SPACED = r"[\x20\x09-\x0D]+"
#: Bytes of text that a Python task works on at once; a longer text is taken alone.
BYTES_AT_ONCE = 1 << 20


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is.

    ``lower`` is much faster than ``translate`` and does the same to a text of
    ASCII characters only, which is one with as many bytes as characters.
    """
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words(text: Column, between: str) -> Column:
    """The words of ``text`` in order, in lower case; a null text has none."""
    parts = F.array_remove(F.split(lower_ascii(text), between), "")
    return F.coalesce(parts, F.array().cast("array<string>"))


def word_hashes(text: Column, between: str) -> Column:
    """A 64-bit hash for each word of ``text``, in order."""
    return F.transform(words(text, between), lambda word: F.xxhash64(word))


def parts_of(batch: pa.RecordBatch, size: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices with about ``size`` bytes in the column ``text`` each; an empty batch has none."""
    part = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    return (batch.slice(start, end - start) for start, end in zip(cuts, cuts[1:]) if end > start)


def small_parts(batches: Iterable[pa.RecordBatch], size: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """All ``batches`` in slices of about ``size`` bytes of text; at the end, memory that is no longer used goes back to the system."""
    for batch in batches:
        yield from parts_of(batch, size)
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array, lower: bool = False) -> list[list[bytes]]:
    """The words of each text between blanks, tabs and line ends, A-Z in lower case if wanted.  A null text has none."""
    raws = texts.cast(pa.binary()).to_pylist()
    return [(raw.lower() if lower else raw).split() if raw else [] for raw in raws]


def hash_words(words: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word of all texts in order, and the number of words in each text."""
    coded = pa.array(chain.from_iterable(words), pa.binary()).dictionary_encode()
    table = np.fromiter(map(xxhash.xxh3_64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    return table[coded.indices.to_numpy()], np.fromiter(map(len, words), np.int64, len(words))
