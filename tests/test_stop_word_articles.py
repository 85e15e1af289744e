"""Articles whose words are all stop words keep their row and get a prediction."""

import os
from datetime import datetime

import pytest
from quill.operators.oversample import oversample
from quill.plans import  terms
from tests.conftest import data_root

TEST_ID, TRAIN_ID = 900001, 900002


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """The smallest tables with two made-up articles that have a title of stop words."""
    source, out = data_root("sf0.001"), str(tmp_path_factory.mktemp("tables"))
    for name in os.listdir(source):
        if name != "articles.parquet":
            os.symlink(f"{source}/{name}", f"{out}/{name}")
    articles = spark.read.parquet(f"{source}/articles.parquet")
    words = [r["word"].strip() for r in spark.read.parquet(f"{source}/stop_words.parquet").limit(3).collect()]
    title, at = " ".join(words), datetime(2026, 6, 1)
    rows = {"article_id": (TEST_ID, TRAIN_ID), "title": (title, title), "url": (None, None), "category": (None, 2),
            "split": ("test", "train"), "batch": (1, 1), "loaded_at": (at, at)}
    new = spark.createDataFrame(list(zip(*(rows[c] for c in articles.columns))), articles.schema)
    articles.unionByName(new).write.parquet(f"{out}/articles.parquet")
    return out


@pytest.mark.parametrize("query", [terms.title_tokens, terms.article_documents, terms.term_class_counts, terms.sequence_encode_pad])
def test_row_is_kept(spark, folder, query):
    rows = query(spark, folder).where(f"article_id in ({TEST_ID}, {TRAIN_ID})").collect()
    assert sorted(r["article_id"] for r in rows) == [TEST_ID, TRAIN_ID]


def test_class_of_one_row_grows_to_the_largest(spark):
    points = spark.createDataFrame([(i, 0, [float(i), 1.0]) for i in range(5)] + [(9, 1, [3.0, 4.0])],
                                   "id long, label int, vector array<double>")
    out = oversample(points)
    assert {r["label"]: r["count"] for r in out.groupBy("label").count().collect()} == {0: 5, 1: 5}
    assert {tuple(r["vector"]) for r in out.where("label = 1").collect()} == {(3.0, 4.0)}
