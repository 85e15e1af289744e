"""Term weights over a bounded vocabulary."""

from __future__ import annotations

import math

from quill.operators.terms import capped_vectors


def test_documents_are_weighed_where_they_are_read(spark):
    docs = spark.createDataFrame([(1, 0, ["a", "b", "a"]), (2, 1, ["b", "c"]), (3, None, ["c", "a", "z"]), (4, None, [])],
                                 "article_id bigint, label int, terms array<string>")
    vectors, vocab = capped_vectors(docs, 2, 2)
    assert [tuple(r) for r in vocab.orderBy("term_index").collect()] == [("a", 1, 2, 0), ("b", 2, 2, 1)]
    a, b = 2 * (math.log(3 / 2) + 1), 1.0
    found = {r["article_id"]: (r["indices"], [round(w, 12) for w in r["weights"]]) for r in vectors.collect()}
    assert found == {1: ([0, 1], [round(a / math.hypot(a, b), 12), round(b / math.hypot(a, b), 12)]),
                     2: ([1], [1.0]), 3: ([0], [1.0]), 4: ([], [])}
    assert "Exchange" not in vectors._jdf.queryExecution().executedPlan().toString()
