"""Render multi-party dialogues once for every participant.

In each rendering one participant is the assistant that a model learns to
speak for; the others are users with their names, and only the assistant's
words are trained on.  Long dialogues come in parts of ``turns`` turn numbers,
so that rows and groups do not grow with them.  Every part begins with the
messages that have set the scene before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = 200
#: Roles that set the scene and do not take part.
SCENE = ("system",)
START, END = "<|im_start|>", "<|im_end|>\n"
#: Turns before and after all others.
FIRST, LAST = -2**63, 2**63 - 1


def _plain(text: Column) -> Column:
    """``text`` with its own markers made harmless; null is empty."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def _split_loose(rows: DataFrame, size: int) -> DataFrame:
    """``rows`` with a ``piece``: 0 where dialogue and part are known, else so many pieces that each has about ``size`` rows.

    Nothing orders rows without a turn, or dialogues without an id, so their hashes deal them out.
    """
    loose = F.col("conv_id").isNull() | F.col("part").isNull()
    others = rows.where(loose).distinct()
    crowds = (others.groupBy(F.col("conv_id").alias("_conv"), F.col("part").alias("_part")).agg(F.count("*").alias("_n"))
              .where(F.col("_n") > size))
    pieces = F.coalesce(F.ceil(F.col("_n") / size), F.lit(1))
    dealt = (others.join(crowds, F.col("conv_id").eqNullSafe(F.col("_conv")) & F.col("part").eqNullSafe(F.col("_part")), "left")
             .select(*rows.columns, F.pmod(F.xxhash64("message"), pieces).alias("piece")))
    return rows.where(~loose).withColumn("piece", F.lit(0).cast("bigint")).unionByName(dealt)


def rotate_perspectives(chats: DataFrame, turns: int = TURNS, scene: tuple[str, ...] = SCENE) -> DataFrame:
    """One row ``conv_id, participant, part, text, spans, n_trained`` for each participant and part.

    ``chats`` has ``conv_id, turn, role, text``.  ``spans`` lists where the
    assistant's words and end mark stand in ``text`` (``start``, ``end``;
    characters, end exclusive): the mask of trained text.  Messages go by turn, then by
    role and text; equal rows count once.  A null role speaks as ``unknown``,
    a null text is an empty message.  A dialogue of scene-setting roles alone
    has no participant and no row.

    Each part starts with the scene-setting messages of earlier parts, equal
    ones once; those without a turn hold for the whole dialogue.  Other rows
    without a turn make up parts of their own, with a null number.  These
    parts, and those of rows without a conv_id, hold about ``turns`` messages
    each, so that several can have one number.
    """
    rows = chats.select("conv_id", (F.floor(F.col("turn") / turns)).alias("part"), F.struct(
        F.col("turn"), F.coalesce("role", F.lit("unknown")).alias("role"), _plain(F.col("text")).alias("text")).alias("message"))
    sets_scene = F.col("conv_id").isNotNull() & F.col("message.role").isin(*scene)
    settings = (rows.where(sets_scene).groupBy("conv_id", "message.role", "message.text")
                .agg(F.min(F.coalesce("message.turn", F.lit(FIRST))).alias("turn"))
                .groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("settings")))
    # A set drops repeated rows before the shuffle, whatever their number.
    parts = (_split_loose(rows.where(~sets_scene | F.col("part").isNotNull()), turns).groupBy("conv_id", "part", "piece")
             .agg(F.array_sort(F.collect_set("message")).alias("messages")).drop("piece"))
    people = (rows.select("conv_id", F.col("message.role").alias("participant")).distinct()
              .where(~F.col("participant").isin(*scene)).join(settings, "conv_id", "left"))
    # eqNullSafe keeps dialogues without an id; the null-safe key is still an equi-join.
    each = (parts.withColumnRenamed("conv_id", "_conv").join(people, F.col("_conv").eqNullSafe(F.col("conv_id")))
            .drop("_conv"))
    earlier = F.filter("settings", lambda m: m["turn"] < F.coalesce(F.col("part") * turns, F.lit(LAST)))
    plain = lambda messages: F.transform(messages, lambda m: F.struct(m["role"].alias("role"), m["text"].alias("text")))
    each = each.withColumn("messages", F.when(F.col("settings").isNull(), plain("messages")).otherwise(
        F.concat(plain(earlier), plain("messages"))))

    def head(message: Column) -> Column:
        role = message["role"]
        return F.concat(F.lit(START), F.when(role == F.col("participant"), F.lit("assistant"))
                        .when(role.isin(*scene), role).otherwise(F.concat(F.lit("user name="), _plain(role))), F.lit("\n"))

    pieces = F.transform("messages", lambda m: F.struct(
        head(m).alias("head"), F.concat(m["text"], F.lit(END)).alias("body"), (m["role"] == F.col("participant")).alias("own")))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["head"])
        end = start + F.length(piece["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(piece["own"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return (each.select("conv_id", "participant", "part", pieces.alias("pieces"))
            .select("conv_id", "participant", "part",
                    F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "").alias("text"),
                    F.aggregate("pieces", empty, step)["spans"].alias("spans"))
            .withColumn("n_trained", F.aggregate("spans", F.lit(0), lambda n, s: n + s["end"] - s["start"]).cast("bigint")))
