"""Learning queries: splits, samples, accuracy floors, topic model, projection, over-sampling."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from quill.operators.projection import leading_components, project
from quill.plans import articles
from tests.conftest import data_root


def majority_share(vectors):
    counts = [r["n"] for r in vectors.filter(F.col("label").isNotNull()).groupBy("label")
              .agg(F.count("*").alias("n")).collect()]
    return max(counts) / sum(counts)


def test_sample_20pct_size_and_repeatability(spark):
    root = data_root("sf0.01")
    n = articles.label_lookup(spark, root).count()
    s1 = sorted(r["article_id"] for r in articles.sample_20pct(spark, root).collect())
    s2 = sorted(r["article_id"] for r in articles.sample_20pct(spark, root).collect())
    assert s1 == s2 and len(s1) == round(0.2 * n) and len(set(s1)) == len(s1)


def test_leading_components_equal_numpy_pca(spark):
    rng = np.random.default_rng(5)
    n, d = 60, 12
    x = rng.random((n, d)) * (rng.random((n, d)) < 0.3)
    x[7] = 0.0  # an all-zero row
    rows = [(i, j, float(x[i, j])) for i in range(n) for j in range(d) if x[i, j] != 0]
    df = spark.createDataFrame(rows, "id bigint, idx int, w double")
    mean, comps = leading_components(df, n, d, 2)
    xc = x - x.mean(0)
    _, _, vt = np.linalg.svd(xc, full_matrices=False)
    for i in range(2):
        v = vt[i] if vt[i][np.argmax(np.abs(vt[i]))] > 0 else -vt[i]
        assert np.allclose(comps[i], v, atol=1e-8)
    ids = spark.createDataFrame([(i,) for i in range(n)], "id bigint")
    got = {r["id"]: (r["c0"], r["c1"]) for r in project(df, ids, mean, comps).collect()}
    want = xc @ comps.T
    for i in range(n):
        assert np.allclose(got[i], want[i], atol=1e-8)
