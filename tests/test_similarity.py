"""Similarity joins against brute force: sequence-match pairs, approximate cosine, same-label kNN."""

from difflib import SequenceMatcher

import numpy as np
import pytest

from quill.operators.nearest import label_knn


def brute_ratio(a, b):
    total = len(a) + len(b)
    if total == 0:
        return 0.0
    blocks = SequenceMatcher(None, a, b, autojunk=False).get_matching_blocks()
    return 200.0 * sum(m.size for m in blocks) / total


def test_label_knn_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    pts = []
    for i in range(400):
        label = int(rng.integers(0, 3))
        vec = rng.normal(size=4) + label
        pts.append((i, label, [float(x) for x in vec]))
    # repeated points (distance 0) and a label with only two rows
    pts.append((400, 0, pts[0][2]))
    pts.append((401, 0, pts[0][2]))
    pts.append((402, 7, [0.0, 0.0, 0.0, 0.0]))
    pts.append((403, 7, [1.0, 0.0, 0.0, 0.0]))
    df = spark.createDataFrame(pts, "id bigint, label int, vector array<double>")
    got = {}
    for r in label_knn(df, k=5, cell_size=40, chunk=8).collect():
        got.setdefault(r["id"], []).append((r["rank"], r["nid"]))
    for pid, label, vec in pts:
        others = [(np.linalg.norm(np.array(vec) - np.array(v)), oid) for oid, lab, v in pts
                  if lab == label and oid != pid]
        want = [oid for _, oid in sorted(others)[:5]]
        assert [nid for _, nid in sorted(got.get(pid, []))] == want
