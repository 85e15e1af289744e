"""Texts that repeat one word, made up for the tests."""

import math
from collections import Counter

from pyspark.sql import functions as F

from quill.llm import language_model


def test_frequent_pairs_do_not_meet_in_one_group(spark, monkeypatch):
    texts = ["- " * 50] * 400 + [f"- a{i} b{i % 7} -" for i in range(400)] + ["new - -", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    dealt, plain = [], type(docs).mapInArrow

    def watched(self, *args, **options):
        dealt.append(plain(self, *args, **options))
        return dealt[-1]

    monkeypatch.setattr(type(docs), "mapInArrow", watched)
    rows = language_model.score_texts(docs, F.col("doc_id") % 4 == 1, prior=20.0, shard=2000).collect()
    groups = next(d for d in dealt if "occurrences" in d.columns).groupBy("shard").agg(F.sum(F.length("occurrences")).alias("size"))
    assert groups.agg(F.max("size")).first()[0] < 50_000  # 20,000 pairs of one kind take 140,000 bytes

    split = lambda i: [*(texts[i] or "").split(), "\n"]
    train = [split(i) for i in range(len(texts)) if i % 4 != 1]
    alone, pairs = Counter(w for t in train for w in t), Counter(p for t in train for p in zip(["\t", *t], t))
    before = Counter(w for t in train for w in ["\t", *t[:-1]])
    total = sum(alone.values())
    chance = lambda w: (alone[w] + 0.5) / (total + 0.5 * (len(alone) + 1))
    assert len(rows) == len(texts)
    for r in rows:
        words = split(r["doc_id"])
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in alone for w in words), total)
        assert math.isclose(r["base_score"], sum(math.log10(chance(w)) for w in words), abs_tol=1e-6)
        model = sum(math.log10((pairs[p, w] + 20 * chance(w)) / (before[p] + 20)) for p, w in zip(["\t", *words], words))
        assert abs(r["score"] - model) <= language_model.STEP * len(words)
