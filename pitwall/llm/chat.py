"""Dialogues rendered once from every participant's point of view.

For each participant, that speaker becomes the assistant whose words a model
learns, all others are named users, and a mask says which characters of the
rendered text count for the loss. System turns are context for everyone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYSTEM, NOBODY = "system", "unknown"


def _plain(c: Column) -> Column:
    """Text without anything that reads as a marker: a space parts the characters that one begins with."""
    return F.replace(c, F.lit("<|"), F.lit("< |"))


def _segment(turn: Column, me: Column) -> Column:
    """Header and body of one turn as seen by ``me``, and whether the body is learned."""
    own = turn["speaker"] == me
    header = (F.when(turn["speaker"] == SYSTEM, F.lit("<|im_start|>system\n"))
              .when(own, F.lit("<|im_start|>assistant\n"))
              .otherwise(F.concat(F.lit("<|im_start|>user name="), turn["speaker"], F.lit("\n"))))
    return F.struct(header.alias("header"), F.concat(turn["text"], F.lit("<|im_end|>\n")).alias("body"),
                    own.alias("learned"))


def rotate_perspectives(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn",
                        speaker_col: str = "role", text_col: str = "text",
                        part_turns: int | None = None) -> DataFrame:
    """One row per dialogue, part and participant.

    Every dialogue is rendered whole, in one row per participant, unless
    ``part_turns`` cuts it into parts of so many turn numbers. Markers within
    texts and names are broken up, so no text can pass for another turn.
    Columns: the conversation, ``part`` (0 for a whole dialogue),
    ``perspective`` (who speaks as assistant), ``n_turns``, ``text`` and
    ``learned`` (spans ``start``, ``stop`` in characters, end marker included).
    Repeated rows count once; different rows with the same turn number follow
    each other by speaker and text. A turn without a number comes first, one
    without a speaker is by ``unknown``, one without text is empty. A dialogue
    of system turns alone has no participant and gives no row.
    """
    turn = F.struct(F.col(turn_col).cast("long").alias("turn"),
                    _plain(F.translate(F.coalesce(F.col(speaker_col).cast("string"), F.lit(NOBODY)), "\n", " ")).alias("speaker"),
                    _plain(F.coalesce(F.col(text_col).cast("string"), F.lit(""))).alias("text"))
    part = F.lit(0) if part_turns is None else F.coalesce(F.floor(F.col(turn_col) / part_turns), F.lit(0))
    part = part.cast("long")
    dialogues = (turns.select(F.col(conversation_col).alias("conversation"), part.alias("part"), turn.alias("said"))
                 .groupBy("conversation", "part").agg(F.sort_array(F.collect_set("said")).alias("turns")))
    speakers = F.array_sort(F.array_distinct(F.transform("turns", lambda t: t["speaker"])))
    views = dialogues.withColumn("perspective", F.explode(F.filter(speakers, lambda s: s != SYSTEM)))
    segments = F.transform("turns", lambda t: _segment(t, F.col("perspective")))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,stop:int>>").alias("spans"))

    def add(done: Column, s: Column) -> Column:
        start = done["at"] + F.length(s["header"])
        stop = start + F.length(s["body"])
        span = F.array(F.struct((start + 0).alias("start"), (stop - 1).alias("stop")))
        return F.struct(stop.alias("at"), F.when(s["learned"], F.concat(done["spans"], span))
                        .otherwise(done["spans"]).alias("spans"))

    return (views.withColumn("segments", segments)
            .select(F.col("conversation").alias(conversation_col), "part", "perspective",
                    F.size("turns").alias("n_turns"),
                    F.array_join(F.transform("segments", lambda s: F.concat(s["header"], s["body"])), "").alias("text"),
                    F.aggregate("segments", nothing, add)["spans"].alias("learned")))
