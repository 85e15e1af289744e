"""The dataset manifest against a tree that is built level by level in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest

from quill.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, path string"


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    doc_id, source, lang, n_chars, text = row[:5]
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root of ``nodes`` and each one's siblings."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            path += nodes[i ^ 1:(i ^ 1) + 1]
        nodes, at = [h(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)], [i // 2 for i in at]
    return nodes[0], paths


def expected(rows: list[tuple]) -> dict:
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for lang in langs}
    tops = {lang: climb([leaf(r) for r in trees[lang]]) for lang in langs}
    root, paths = climb([tops[lang][0] for lang in langs])
    return {leaf(r): (tops[lang][0], root, "".join(path + above)) for lang, above in zip(langs, paths)
            for r, path in zip(trees[lang], tops[lang][1])}


def found(frame) -> list:
    return frame.select("doc_id", "leaf", "subroot", "root", manifest.joined_siblings("path").alias("proof"),
                        "folded_root", "verified").collect()


@pytest.mark.parametrize("sizes", [[1], [2, 1], [3, 256, 257], [5, 1, 1, 600]])
def test_manifest_equals_plain_tree(spark, sizes):
    langs = [None, "de", "en", "é"]
    rows = [(i * 10 + k, None if i % 7 == 0 else "web", langs[k], None if i % 5 == 0 else i, "" if i % 3 else f"ü {i}", "x", "y")
            for k, size in enumerate(sizes) for i in range(size)]
    want = expected(rows)
    got = found(manifest.dataset_manifest(spark.createDataFrame(rows, SCHEMA)))
    assert len(got) == len(rows)
    for r in got:
        assert (r["subroot"], r["root"], r["proof"]) == want[r["leaf"]]
        assert r["verified"] and r["folded_root"] == r["root"]


def test_changed_and_missing_rows_are_not_verified(spark):
    rows = [(i, "web", "en", i, f"text {i}", "", "") for i in range(9)] + [(None, None, None, None, None, None, None)]
    now = [r if r[0] != 4 else (*r[:4], "other", "", "") for r in rows if r[0] != 7]
    got = found(manifest.dataset_manifest(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(now, SCHEMA)))
    assert {r["doc_id"] for r in got if not r["verified"]} == {4, 7}
    assert [r["folded_root"] for r in got if r["doc_id"] == 7] == [None]


def test_repeated_rows_and_empty_table(spark):
    rows = [(1, "web", "en", 3, "one", "", "")] * 3
    got = found(manifest.dataset_manifest(spark.createDataFrame(rows, SCHEMA)))
    assert len(got) == 3 and all(r["verified"] for r in got)
    assert found(manifest.dataset_manifest(spark.createDataFrame([], SCHEMA))) == []
