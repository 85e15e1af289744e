"""Dictionary tables (stop words, word forms) and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quill.functions.text import trim_ws

# Dictionaries up to this many rows are shipped to every task; larger ones
# are joined by shuffle.
BROADCAST_ROW_LIMIT = 2_000_000

# Part-of-speech preference when two dictionary rows have equally many senses.
POS_ORDER = ("n", "v", "a", "r")


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when it is proven small; otherwise leave the join to a shuffle."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def stop_word_set(stop_words: DataFrame) -> DataFrame:
    """Distinct stop words, trimmed and lower-cased, as a one-column table ``word``."""
    return (stop_words.select(F.lower(trim_ws("word")).alias("word"))
            .filter(F.col("word") != "").distinct())


def lemma_choice(lemmas: DataFrame) -> DataFrame:
    """Per term the dictionary row with most senses; ties by pos order n, v, a, r.

    Rows tied on both keep the smallest lemma, so the choice is a function
    of the table's content alone.
    """
    rank = F.coalesce(
        F.array_position(F.array(*[F.lit(p) for p in POS_ORDER]), F.col("pos")).cast("int"),
        F.lit(len(POS_ORDER) + 1))
    rank = F.when(rank == 0, len(POS_ORDER) + 1).otherwise(rank)
    best = F.min(F.struct((-F.col("senses")).alias("neg"), rank.alias("rank"),
                          F.col("lemma"), F.col("pos"), F.col("senses"))).alias("b")
    return (lemmas.groupBy("term").agg(best)
            .select("term", F.col("b.pos").alias("pos"), F.col("b.lemma").alias("lemma"),
                    F.col("b.senses").alias("senses")))
