"""Records taken from raw pages, on pages made up for the test."""

import datetime as dt

from quill.plans.pages import extracted_records, page_records_from_fetches
from tests.conftest import data_root

FIRST = "apple apple apple banana banana cherry one two"
SECOND = "Banana cherry cherry pear plum grape fig lime"


def test_the_latest_page_with_text_gives_the_record(spark):
    day = lambda n: dt.datetime(2026, 1, n)
    fetches = spark.createDataFrame([
        (1, 10, day(1), "ok", "<p>an older page with quite other words in it</p>"),
        (2, 10, day(2), "ok", f"<p>{SECOND}</p>\n<p>{FIRST}</p>"),
        (2, 10, day(2), "ok", f"<p>{SECOND}</p>\n<p>{FIRST}</p>"),
        (3, 10, day(3), "ok", "<p>too short</p>"),
        (4, 10, day(4), "error", None),
        (5, 20, day(1), "timeout", None),
        (6, 30, day(1), "ok", "<p>one two one two one two one two</p>"),
    ], "fetch_id bigint, article_id bigint, fetched_at timestamp, status string, html string")
    stop = spark.createDataFrame([("one",), ("Two ",)], "word string")
    rows = sorted(tuple(r) for r in extracted_records(fetches, stop).collect())
    assert rows == [
        (10, 2, "ok", f"{SECOND}\n{FIRST}", "apple,banana,cherry,fig,grape,lime,pear,plum", f"{FIRST} {SECOND.lower()}"),
        (20, None, "empty", None, None, None),
        (30, 6, "ok", "one two one two one two one two", "", ""),
    ]


def test_every_fetched_article_has_one_record(spark):
    from quill.sources.tables import Tables

    root = data_root("odd")
    ids = [r["article_id"] for r in page_records_from_fetches(spark, root).collect()]
    assert len(ids) == len(set(ids)) == Tables(spark, root).page_fetches.select("article_id").distinct().count()
