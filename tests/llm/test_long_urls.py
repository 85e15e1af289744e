"""Urls of any length are judged in time that follows their length."""

from quill.llm.urls import judge_urls


def test_a_url_of_a_million_characters(spark):
    # Made-up urls: rules allow the first kind and block the second, and the others resemble one of them.
    rows = [(i, f"https://a.com/fr/bonjour-{i}") for i in range(40)] + [(100 + i, f"https://a.com/de/xqzwk-{i}") for i in range(40)]
    rows += [(200, "https://b.net/" + "xqzwk-" * 170_000), (201, "https://b.net/" + "bonjour-" * 130_000), (202, "https://b.net/\U0001F600"), (203, None)]
    found = {r["page_id"]: r["verdict"] for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert len(found) == len(rows)
    assert (found[200], found[201], found[203]) == ("block", "allow", "allow")
