"""Record-dump parsing on hand-made files, and the schema check at read."""

import datetime as dt

import pytest

from quill.sources.records import parse_records
from quill.sources.tables import check_schema


def test_parse_records_quarantines_malformed_records(spark):
    ts = dt.datetime(2026, 1, 1)
    # Made-up dump contents: a record without a field separator, a non-numeric id,
    # a blank record, a separator inside the text, 'Empty', newlines, and a
    # missing trailing record separator, an id beyond 64 bits, an unknown layout.
    rows = [
        (1, "dumps/text/worker_00/part_00000.txt", "text", "new",
         "12||first line\nsecond line###no separator here###abc||bad id###   ###"
         "13||a||b###14|| Empty ###15||last", ts),
        (2, "dumps/text/worker_01/part_00000.txt", "text", "old", "7|x|y##8|z##99999999999999999999|far", ts),
        (3, "dumps/text/worker_02/part_00000.txt", "text", "csv", "9,x", ts),
    ]
    dumps = spark.createDataFrame(
        rows, "dump_id bigint, path string, kind string, layout string, content string, written_at timestamp")
    good, bad = parse_records(dumps)
    got = sorted(tuple(r) for r in good.collect())
    assert got == [
        (1, 1, "text", 12, "first line\nsecond line"),
        (1, 4, "text", 13, "a b"),
        (1, 5, "text", 14, None),
        (1, 6, "text", 15, "last"),
        (2, 1, "text", 7, "x y"),
        (2, 2, "text", 8, "z"),
    ]
    assert sorted((r["dump_id"], r["position"], r["reason"], r["record"]) for r in bad.collect()) == [
        (1, 2, "no_separator", "no separator here"), (1, 3, "bad_id", "abc||bad id"),
        (2, 3, "bad_id", "99999999999999999999|far"), (3, None, "unknown_layout", "9,x")]


def test_schema_check_rejects_a_drifted_table(spark, scratch_dir):
    path = f"{scratch_dir}/stop_words.parquet"
    spark.createDataFrame([(1,)], "word int").write.parquet(path)
    with pytest.raises(ValueError, match="word"):
        check_schema(spark, scratch_dir, "stop_words")
