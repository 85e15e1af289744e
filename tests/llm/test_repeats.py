"""Removal of repeated passages against a look at every window of every document."""

from __future__ import annotations

import random
import re

import pytest

from quill.llm import repeats

SCHEMA = "doc_id long, text string, version string, starts int"


def expected(rows: list[tuple], least: int) -> list[tuple]:
    words = [re.findall(r"[^\x20\x09-\x0D]+", r[1] or "") for r in rows]
    holders: dict[tuple, int] = {}
    for (doc_id, *_), of in zip(rows, words):
        for i in range(len(of) - least + 1):
            if doc_id is not None:
                key = tuple(of[i:i + least])
                holders[key] = min(holders.get(key, doc_id), doc_id)
    out = []
    for (doc_id, *_), of in zip(rows, words):
        gone = {k for i in range(len(of) - least + 1) if doc_id is not None and holders[tuple(of[i:i + least])] < doc_id
                for k in range(i, i + least)}
        out.append((doc_id, len(of), len(gone), " ".join(w for k, w in enumerate(of) if k not in gone)))
    return sorted(out, key=repr)


def found(spark, rows: list[tuple], least: int) -> list[tuple]:
    out = repeats.remove_repeats(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA), least).collect()
    return sorted(((r["doc_id"], r["n_words"], sum(s["end"] - s["start"] for s in r["repeats"]), r["text"]) for r in out), key=repr)


@pytest.mark.parametrize("seed, least", [(1, 50), (2, 50), (3, 7), (4, 2)])
def test_equal_to_a_look_at_every_window(spark, seed, least):
    rng = random.Random(seed)
    word = lambda: rng.choice(["a", "b", " c", "Dé", "e.", str(rng.randrange(500))])
    passages = [[word() for _ in range(rng.randrange(least, 4 * least))] for _ in range(12)]
    rows = []
    for i in rng.sample(range(1000), 60):
        text: list[str] = []
        for _ in range(rng.randrange(1, 6)):
            of = rng.choice(passages)
            cut = rng.randrange(len(of)) if rng.random() < 0.5 else 0
            text += [word() for _ in range(rng.randrange(least))] + of[cut:] + (of if rng.random() < 0.2 else [])
        rows.append((i, rng.choice([" ", "\n", "\t "]).join(text)))
    rows += [(1001, " ".join(["na"] * 300)), (1002, " ".join(["na"] * 180) + " end"), (1003, "na\x0b" * 20),
             (1004, None), (1005, ""), (1006, " \r\n"), (None, rows[0][1]), rows[1], rows[1], (rows[2][0], rows[3][1])]
    assert found(spark, rows, least) == expected(rows, least)


def test_empty_table(spark):
    assert found(spark, [], 50) == []
