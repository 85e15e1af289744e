"""Find, and take out, passages of evaluation benchmarks in training documents.

The normalised word windows of the benchmark form a hash table that is
broadcast; every word window of every document is looked up in it, and each
hit is verified word by word.  The table's size is measured first: beyond
``table_bytes`` the windows are dealt into as many tables as are needed, and
the documents are scanned once for each.

Everything runs as column expressions and joins inside Spark's JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quill.llm.words import BETWEEN_ALPHANUMERIC, words

TABLE_BYTES = 64 << 20


def _key(words: str, pos, length):
    """Hash of a window's length and of four words spread over it; hits are verified in full."""
    picked = [F.get(words, pos + F.floor(length * i / 3)) for i in (0, 1, 2)]
    return F.xxhash64(length, *picked, F.get(words, pos + length - 1))


def benchmark_windows(benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Distinct windows of ``window`` consecutive item words, with the items that hold them.

    An item of fewer words is one window; an item without words has none.
    """
    items = (benchmark.select("item_id", words(F.col("text"), BETWEEN_ALPHANUMERIC).alias("words"))
             .where(F.size("words") > 0))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    cut = F.transform(starts, lambda i: F.slice("words", i, window))
    return (items.select("item_id", F.explode(cut).alias("gram"))
            .groupBy("gram").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
            .withColumn("key", _key("gram", F.lit(0), F.size("gram"))))


def passage_hits(docs: DataFrame, benchmark: DataFrame, window: int = 13,
                 table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Rows ``doc_id, n_words, pos, len, items``: where benchmark windows stand in documents.

    ``pos`` counts words from 0.  Each document also has at least one row
    whose ``items`` may be null, so that documents without a hit are there.
    """
    grams = benchmark_windows(benchmark, window)
    size = grams.agg(F.sum(F.octet_length(F.concat_ws(" ", "gram")) + 64),
                     F.collect_set(F.size("gram"))).first()
    tables = 1 + (size[0] or 0) // table_bytes
    lengths = F.array(*map(F.lit, sorted(size[1]) or [window]))

    split = docs.select("doc_id", words(F.col("text"), BETWEEN_ALPHANUMERIC).alias("words"))
    starts = F.when(F.size("words") > 0, F.sequence(F.lit(0), F.size("words") - 1))
    places = (split.select("doc_id", "words", F.explode_outer(starts).alias("pos"))
              .select("*", F.explode(lengths).alias("len"))
              .select("*", _key("words", F.col("pos"), F.col("len")).alias("at")))

    def found(part: int) -> DataFrame:
        table = F.broadcast(grams.where(F.pmod("key", F.lit(tables)) == part))
        # coalesce keeps the comparison of words out of the hash table's keys.
        same = F.coalesce(F.slice("words", F.col("pos") + 1, F.col("len")) == F.col("gram"), F.lit(False))
        # The first place of a document stays without a hit too: it carries n_words.
        return (places.join(table, (F.col("at") == F.col("key")) & same, "left")
                .where(F.col("items").isNotNull() | F.col("pos").isNull() | (F.col("pos") == 0))
                .select("doc_id", F.size("words").cast("bigint").alias("n_words"), "pos", "len", "items"))

    return reduce(DataFrame.unionByName, map(found, range(tables)))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, least_share: int = 20,
                  table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per document: how many of its words stand in benchmark passages.

    Returns ``doc_id, n_words, n_hit, n_items, items, contaminated``.  A
    document is contaminated if at least one ``least_share``-th of its words
    is hit.  Null and empty texts have no words and no hits.  Rows that share
    a doc_id count as one document with the hits of them all.  An item
    without an item_id makes hits but is not listed.
    """
    hits = passage_hits(docs, benchmark, window, table_bytes)
    before = Window.partitionBy("doc_id").orderBy("pos", "len").rowsBetween(Window.unboundedPreceding, -1)
    end = F.when(F.col("items").isNotNull(), F.col("pos") + F.col("len"))
    fresh = F.greatest(end - F.greatest("pos", F.coalesce(F.max(end).over(before), F.lit(0))), F.lit(0))
    return (hits.withColumn("fresh", fresh).groupBy("doc_id")
            .agg(F.max("n_words").alias("n_words"),
                 F.coalesce(F.sum("fresh"), F.lit(0)).cast("bigint").alias("n_hit"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), "items",
                    ((F.col("n_hit") > 0) & (least_share * F.col("n_hit") >= F.col("n_words"))).alias("contaminated")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """``docs`` without its contaminated documents; all columns and other rows stay as they are."""
    bad = contamination(docs, benchmark, **settings).where("contaminated").select("doc_id")
    return docs.join(bad, "doc_id", "left_anti")


def cut_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13,
                 table_bytes: int = TABLE_BYTES) -> DataFrame:
    """``docs`` with every benchmark passage taken out of ``text``; the rest of each text stays.

    A word goes together with what stands between it and the word before.
    """
    spans = (passage_hits(docs, benchmark, window, table_bytes).where(F.col("items").isNotNull())
             .groupBy("doc_id").agg(F.collect_set(F.struct("pos", "len")).alias("_spans")))
    inside = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
    pieces = F.regexp_extract_all("text", F.lit(f"[{inside}]*[^{inside}]+"), F.lit(0))
    tail = F.regexp_extract("text", f"[{inside}]*$", 0)
    kept = F.filter(pieces, lambda piece, i: ~F.exists(
        "_spans", lambda s: (i >= s["pos"]) & (i < s["pos"] + s["len"])))
    cut = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(F.concat(F.array_join(kept, ""), tail))
    return docs.join(spans, "doc_id", "left").withColumn("text", cut).select(*docs.columns)
