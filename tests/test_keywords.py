"""The two-stage keyword classifier on a few articles made up for the test."""

from datetime import datetime

from quill.plans.keywords import two_stage_keyword_predictions
from quill.sources.tables import SCHEMAS

AT = datetime(2026, 1, 1)


def folder_of(spark, path, articles):
    """``articles``: title, keywords and category (None for a test article) of each article."""
    rows = {
        "articles": [(i, title, None, c, "test" if c is None else "train", 1, AT) for i, (title, _, c) in enumerate(articles)],
        "page_records": [(i, i, "keywords", words, 0, AT) for i, (_, words, _) in enumerate(articles)],
        "stop_words": [("the",)], "lemmas": [("boats", "n", "boat", 1)]}
    for name, content in rows.items():
        spark.createDataFrame(content, SCHEMAS[name]).write.parquet(f"{path}/{name}.parquet")
    return path


def test_majority_first_then_the_rest(spark, scratch_dir):
    articles = [("Market", "bank,money", 4), ("Market", "bank,loan", 4), ("Sea", "boat,sail", 1), ("Goal", "ball,team", 3),
                ("the", "money,loan", None), ("the", "boats", None), ("Goal", "Empty", None)]
    got = {r[0]: tuple(r)[1:] for r in two_stage_keyword_predictions(spark, folder_of(spark, f"{scratch_dir}/a", articles)).collect()}
    assert got == {4: (0, 1, 4), 5: (1, 1, 1), 6: (1, 3, 3)}


def test_without_other_categories_or_train_articles(spark, scratch_dir):
    alone = folder_of(spark, f"{scratch_dir}/b", [("Market", None, 4), ("Sea", "boat", None)])
    assert [tuple(r) for r in two_stage_keyword_predictions(spark, alone).collect()] == [(1, 0, None, 4)]
    assert two_stage_keyword_predictions(spark, folder_of(spark, f"{scratch_dir}/c", [("Sea", "boat", None)])).count() == 0
