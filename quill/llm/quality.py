"""A quality classifier that compresses.

Two Zstandard dictionaries are built, one from texts labelled good and one
from texts labelled bad.  A text that resembles the good ones shrinks more
with their dictionary.  The difference of the two compressed sizes over the
length of the text is the evidence; a logistic curve fitted on labelled texts
that neither dictionary has seen turns it into a probability.

Texts are compressed in independent pieces.  In one go, a long text would soon
find its matches in itself, and the dictionaries would no longer differ.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quill.llm.words import small_parts

DICTIONARY_BYTES = 110 << 10
LEVEL = 3
#: Bytes of text that are compressed together.
PIECE_BYTES = 4096
#: Labelled texts read for each label at most.  Two thirds of them make the dictionaries, the rest fits the curve.
SAMPLE_ROWS = 3000


@dataclass(frozen=True)
class QualityModel:
    """``good`` and ``bad`` are dictionaries; the score is a logistic curve of their difference."""

    good: bytes
    bad: bytes
    slope: float
    offset: float

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        out = []
        for content in (self.good, self.bad):
            words = zstandard.ZstdCompressionDict(content)
            words.precompute_compress(level=LEVEL)
            out.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=words))
        return out


def evidence(text: bytes | None, compressors: list[zstandard.ZstdCompressor]) -> float:
    """Bytes saved by the good dictionary over the bad one, per byte of ``text``; 0 for an empty text."""
    if not text:
        return 0.0
    good, bad = (sum(len(c.compress(piece)) for piece in _pieces(text)) for c in compressors)
    return (bad - good) / len(text)


def fit_curve(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic curve by Newton's method; x is scaled inside, with a slight ridge."""
    spread = float(x.std()) or 1.0
    design = np.column_stack([(x - x.mean()) / spread, np.ones(len(x))])
    w = np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        grad = design.T @ (y - p) - 1e-3 * w
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2), grad)
        w += step
        if np.abs(step).max() < 1e-9:
            break
    return float(w[0] / spread), float(w[1] - w[0] * x.mean() / spread)


def _pieces(text: bytes) -> list[memoryview]:
    view = memoryview(text)
    return [view[at:at + PIECE_BYTES] for at in range(0, len(text), PIECE_BYTES)]


def _dictionary(texts: list[bytes]) -> bytes:
    """A dictionary trained on all pieces of ``texts``, or the texts themselves where they are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [bytes(p) for t in texts for p in _pieces(t)]).as_bytes()
    except zstandard.ZstdError:
        return b"".join(texts)


def labelled_evidence(docs: DataFrame, labels: DataFrame, model: QualityModel) -> list[tuple[float, int]]:
    """Evidence and label of the non-empty texts in ``docs`` that the small table ``labels`` names."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = model.compressors()
        for batch in batches:
            x = [evidence(t, tools) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.float64()), batch.column("quality")], ["x", "quality"])

    texts = docs.select("doc_id", "text").where("text != ''").join(F.broadcast(labels), "doc_id")
    found = texts.select("text", F.col("quality").cast("int").alias("quality")).mapInArrow(weigh, "x double, quality int")
    return sorted((r["x"], r["quality"]) for r in found.collect())


def train_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> QualityModel | None:
    """Fit on a bounded number of labelled documents; None unless both labels occur among them.

    For each label, these are the ``rows`` documents whose doc_id hashes
    lowest, without empty texts.  They are read whole, whatever their length.
    The odds of the two labels are taken from the whole of ``labels``.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "quality")
    counts = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    order = [F.xxhash64("doc_id"), F.col("doc_id")]

    def lowest(label: int) -> DataFrame:
        """The sample of one label.  A bound on the hash leaves about twice its rows, so that tasks send no more than needed."""
        share = min(1.0, 2 * (rows + 50) / counts.get(label, 1))
        return (known.where((F.col("quality") == label) & (order[0].cast("double") <= (2 * share - 1) * 2.0**63))
                .orderBy(*order).limit(rows))

    picked = lowest(1).unionByName(lowest(0))
    # At most 2 * rows ids: small by construction.
    texts = (docs.select("doc_id", "text").where("text != ''").join(F.broadcast(picked), "doc_id")
             .select("doc_id", "quality", "text").orderBy(*order, "text").collect())
    samples = {q: [(r["doc_id"], r["text"].encode()) for r in texts if r["quality"] == q] for q in (1, 0)}
    if not all(samples.values()):
        return None
    cut = {q: max(1, len(texts) * 2 // 3) for q, texts in samples.items()}
    model = QualityModel(*(_dictionary([t for _, t in samples[q][:cut[q]]]) for q in (1, 0)), 0.0, 0.0)
    rest = sorted({(i, q) for q, texts in samples.items() for i, _ in texts[cut[q]:] or texts})
    found = labelled_evidence(docs, docs.sparkSession.createDataFrame(rest, "doc_id long, quality int"), model)
    x, y = np.array(found).T
    slope, offset = fit_curve(x, y)
    # The sample holds both labels in other proportions than the table: put the odds right.
    good, bad = (counts[q] / np.count_nonzero(y == q) for q in (1, 0))
    return QualityModel(model.good, model.bad, slope, offset + math.log(good / bad))


def _score(texts: pa.Array, model: QualityModel, tools: list[zstandard.ZstdCompressor]) -> np.ndarray:
    x = np.array([evidence(t, tools) for t in texts.cast(pa.binary()).to_pylist()], float)
    return 1 / (1 + np.exp(-np.clip(model.slope * x + model.offset, -500, 500)))


def quality_scores(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id`` and ``score``, the probability that a text is good, for each row of ``docs``.

    Null and empty texts carry no evidence and get the curve's value at 0.
    Without a model every score is 0.5.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = model.compressors()
        for batch in small_parts(batches):
            scores = pa.array(_score(batch.column("text"), model, tools))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("bigint"), "text")
    if model is None:
        return rows.select("doc_id", F.lit(0.5).alias("score"))
    return rows.mapInArrow(score, "doc_id bigint, score double")


def fold(doc_id: Column | str, folds: int = 5) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds


def keep_good(docs: DataFrame, model: QualityModel | None, least: float = 0.3) -> DataFrame:
    """Rows of ``docs`` that score ``least`` or more, with their columns as they are; all without a model."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = model.compressors()
        for batch in small_parts(batches):
            yield batch.filter(pa.array(_score(batch.column("text"), model, tools) >= least))

    return docs if model is None else docs.mapInArrow(keep, docs.schema)
