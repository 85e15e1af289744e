"""Pages of every kind in archives, on rows made up for the tests."""

from pyspark.sql import functions as F

from quill.llm import archives


def test_pages_without_an_id_are_archived(spark):
    rows = [(1, "http://t.test/1", "same"), (None, "http://t.test/2", "same"), (None, None, None), (None, "http://t.test/3", "other"), (2, None, "same")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = archives.write_archives(pages)
    names = [archives.read_record(p["bundle"], p["frame"], p["at"], p["size"])["WARC-Record-ID"] for p in index.where("page_id is null").collect()]
    assert len(set(names)) == 3 and all(name.startswith("<urn:uuid:") for name in names)
    found = [(r["page_id"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in archives.read_archives(index).collect()]
    digest = lambda text: archives.payload_digest(text.encode())
    assert sorted(found, key=str) == sorted([
        (1, digest("same"), "response", None), (2, digest("same"), "revisit", 1), (None, digest("same"), "response", None),
        (None, digest(""), "response", None), (None, digest("other"), "response", None)], key=str)
    assert archives.read_archives(archives.write_archives(pages.where("page_id is null"))).count() == 3


def test_bundles_are_read_in_parallel(spark):
    pages = spark.createDataFrame([(i, None, f"text {i}") for i in range(40)], "page_id long, url string, html string")
    index = archives.write_archives(pages.where("page_id < 20"))
    for low in (20, 30):
        index = index.unionByName(archives.write_archives(pages.where(f"page_id >= {low} and page_id < {low + 10}")))
    tasks = archives.read_archives(index).withColumn("task", F.spark_partition_id())
    assert index.select("bundle").distinct().count() >= 3
    assert tasks.select("task").distinct().count() >= 2 and tasks.count() == 40
