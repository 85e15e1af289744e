"""The best partners of rows whose tables meet in blocks."""

from __future__ import annotations

import numpy as np
from quill.operators.nearest import label_knn


def test_neighbours_of_some_rows_where_a_label_has_several_cells(spark):
    vectors = np.random.default_rng(8).normal(size=(3000, 16)).round(1)
    points = spark.createDataFrame([(i, i % 2, v.tolist()) for i, v in enumerate(vectors)],
                                   "id bigint, label int, vector array<double>")
    found = label_knn(points, k=3, cell_size=400, searching=points.where("id % 100 = 7")).orderBy("id", "rank").collect()
    assert [r["id"] for r in found] == [i for i in range(7, 3000, 100) for _ in range(3)]
    for at in range(0, len(found), 3):
        me = found[at]["id"]
        far = np.sqrt(((vectors - vectors[me]) ** 2).sum(1).round(9))
        others = [i for i in range(me % 2, 3000, 2) if i != me]
        assert [r["nid"] for r in found[at:at + 3]] == sorted(others, key=lambda i: (far[i], i))[:3]
