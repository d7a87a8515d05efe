"""Chat formatting by perspective rotation.

A dialogue of several speakers gives one training text for each of them: the
chosen speaker's turns are the assistant's and are learned, everyone else's
are turns of users who carry their names and are only read.  Texts use the
ChatML markers; ``learned`` tells which characters count for the loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Turns in one text; longer dialogues go on in further parts, which first repeat the latest turns of the part before.
PART_TURNS, CONTEXT_TURNS = 512, 64
SYSTEM = "system"

START, END = "<|im_start|>", "<|im_end|>"


def _plain(text: Column) -> Column:
    """``text`` (null: empty) in which no marker can begin or end a turn."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|im_"), F.lit("< |im_"))


def _spans(messages: Column) -> Column:
    """[start, end) of the learned characters, counted in code points from the text's start."""
    step = lambda state, m: F.struct(
        (state["at"] + F.length(m["head"]) + F.length(m["body"])).alias("at"),
        F.when(
            m["learned"],
            F.array_append(
                state["spans"],
                F.struct(
                    (state["at"] + F.length(m["head"])).alias("start"),
                    (state["at"] + F.length(m["head"]) + F.length(m["body"])).alias("end"),
                ),
            ),
        )
        .otherwise(state["spans"])
        .alias("spans"),
    )
    empty = F.array().cast("array<struct<start:int,end:int>>")
    return F.aggregate(messages, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda s: s["spans"])


def _placed(said: DataFrame, part_turns: int) -> DataFrame:
    """``said`` with the place of each turn in its dialogue, from 0 on.

    Turns are counted within blocks of turn numbers, so a long dialogue spreads over tasks.
    """
    block = ["conv_id", "block"]
    said = said.withColumn("block", F.floor(F.col("turn") / part_turns))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = said.groupBy(*block).agg(F.count("*").alias("n")).withColumn("before", F.sum("n").over(earlier))
    before = before.where("before > 0").select(F.struct(*block).alias("key"), "before")
    rows = F.row_number().over(Window.partitionBy(*block).orderBy("turn", "speaker", "text"))
    counted = said.withColumn("row", rows).join(before, F.struct(*block) == F.col("key"), "left")
    return counted.select("conv_id", "speaker", "text", (F.coalesce("before", F.lit(0)) + F.col("row") - 1).alias("place"))


def _with_opening(parts: DataFrame, placed: DataFrame, part_turns: int) -> DataFrame:
    """``parts`` with the system turns that open a dialogue at the head of each of its later parts too."""
    spoken = F.when(F.coalesce(F.col("speaker") != SYSTEM, F.lit(True)), F.col("place"))
    long = placed.groupBy("conv_id").agg(F.min(spoken).alias("first"), F.max("place").alias("last"))
    long = long.where(F.col("last") >= part_turns).select(F.struct("conv_id").alias("dialogue"), "first")
    opening = placed.join(long, F.struct("conv_id") == F.col("dialogue")).where(F.col("place") < F.col("first"))
    repeated = F.struct("place", "speaker", "text", F.lit(True).alias("repeated"))
    opening = opening.groupBy("dialogue").agg(F.sort_array(F.collect_list(repeated)).alias("opening"))
    earlier = F.filter("opening", lambda x: x["place"] < F.col("part") * part_turns)
    turns = F.when(F.col("opening").isNull(), F.col("turns")).otherwise(F.concat(earlier, "turns"))
    return parts.join(opening, F.struct("conv_id") == F.col("dialogue"), "left").select("conv_id", "part", turns.alias("turns"))


def rotated_dialogues(
    turns: DataFrame, speaker_column: str = "role", part_turns: int = PART_TURNS, context_turns: int = CONTEXT_TURNS
) -> DataFrame:
    """(conv_id, assistant, part, n_turns, text, learned): one text for each dialogue and speaker.

    ``turns`` has conv_id, turn, text and the speaker column.  System turns
    belong to no speaker: they are kept in every speaker's text and never learned, and a
    dialogue of system turns alone gives no text.  Null speakers are users
    without a name.  Exactly repeated turns count once; different texts with
    the same turn number follow in code-point order, null numbers first.
    No turns give no texts.

    Dialogues longer than ``part_turns`` turns continue in the next ``part``,
    so that no text grows without bound.  Later parts begin with the system
    turns that open the dialogue and with what was said in the ``context_turns``
    turns before, neither learned.  A speaker who says nothing in a part has no text of it.
    """
    said = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.col(speaker_column).alias("speaker"), "text"
    ).distinct()
    placed = _placed(said, part_turns)
    part = F.floor(F.col("place") / part_turns)
    again = (F.col("place") % part_turns >= part_turns - context_turns) & F.coalesce(F.col("speaker") != SYSTEM, F.lit(True))
    uses = F.array(F.struct(part.alias("part"), F.lit(False).alias("repeated")), F.when(again, F.struct((part + 1).alias("part"), F.lit(True).alias("repeated"))))
    parts = placed.select("*", F.inline(F.array_compact(uses))).groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(F.struct("place", "speaker", "text", "repeated"))).alias("turns")
    )
    speaks = lambda turn: ~turn["repeated"] & (turn["speaker"] != SYSTEM)
    speakers = F.array_distinct(F.transform(F.filter("turns", speaks), lambda turn: turn["speaker"]))
    rotated = _with_opening(parts, placed, part_turns).select("*", F.explode(speakers).alias("assistant"))

    def message(turn: Column) -> Column:
        own = F.coalesce(turn["speaker"] == F.col("assistant"), F.lit(False))
        named = F.coalesce(F.concat(F.lit("user name="), F.regexp_replace(_plain(turn["speaker"]), r"\s+", "_")), F.lit("user"))
        named = F.when(turn["speaker"].isNull(), "user").otherwise(named)
        role = F.when(own, "assistant").when(turn["speaker"] == SYSTEM, SYSTEM).otherwise(named)
        return F.struct(
            F.concat(F.lit(START), role, F.lit("\n")).alias("head"),
            F.concat(_plain(turn["text"]), F.lit(END + "\n")).alias("body"),
            (own & ~turn["repeated"]).alias("learned"),
        )

    messages = rotated.select("conv_id", "assistant", "part", F.transform("turns", message).alias("messages"))
    text = F.array_join(F.transform("messages", lambda m: F.concat(m["head"], m["body"])), "")
    return messages.select(
        "conv_id", "assistant", "part", F.size("messages").alias("n_turns"), text.alias("text"), _spans(F.col("messages")).alias("learned")
    )


def conversation_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All conversations, once from the perspective of each participant."""
    return rotated_dialogues(spark.read.parquet(f"{sf_dir}/conversations.parquet"))
