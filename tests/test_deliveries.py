"""Reading delimited deliveries, with rows made up for the tests."""

import csv
import os
from datetime import datetime

from quill.sources.deliveries import read_delivery, read_id_values

TITLES = ['Plain', 'A "quoted", title', "two\nlines", "dos\r\nline", "  outer \t", "back\\slash\\", '"', "é", None]


def test_delivery_with_quoted_fields_and_another_column_order(spark, scratch_dir):
    path = os.path.join(scratch_dir, "latin")
    os.mkdir(path)
    with open(os.path.join(path, "a.csv"), "w", encoding="latin-1", newline="") as out:
        rows = csv.writer(out, delimiter=";", lineterminator="\n")
        rows.writerow(["loaded_at", "title", "article_id", "extra", "split", "category", "url"])
        for i, title in enumerate(TITLES):
            rows.writerow(["2026-01-02T03:04:05.678901Z", title, i, "x", "train", i % 5 if i else None, "http://t.test/,"])
    got = read_delivery(spark, path, 7, "ISO-8859-1", ";").orderBy("article_id").collect()
    assert [r["title"] for r in got] == TITLES
    assert tuple(got[0])[2:6] == ("http://t.test/,", None, "train", 7)
    at = read_delivery(spark, path, 7, "ISO-8859-1", ";").selectExpr("date_format(loaded_at, 'yyyy-MM-dd HH:mm:ss.SSSSSS')").first()[0]
    assert datetime.fromisoformat(at) == datetime(2026, 1, 2, 3, 4, 5, 678901)


def test_id_values_without_header(spark, scratch_dir):
    path = os.path.join(scratch_dir, "values")
    spark.createDataFrame([(1, "a, b"), (2, None)], "id long, title string").write.csv(path, sep="\t")
    assert sorted(map(tuple, read_id_values(spark, path, "title").collect())) == [(1, "a, b"), (2, None)]
    path = os.path.join(scratch_dir, "labels")
    spark.createDataFrame([(1, 4)], "id long, category int").write.csv(path, sep="\t")
    assert read_id_values(spark, path, "category", "int").first()["category"] == 4
