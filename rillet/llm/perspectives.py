"""Dialogues from the perspective of each participant, as chat-formatted training texts with masks.

For every participant, the dialogue is rendered with that speaker as the assistant and all others as named
users; the spans to learn are the speaker's own messages. Everything is a Spark SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Turns rendered into one text. Longer dialogues give several texts, so that no task gathers a whole one.
TURNS_PER_TEXT = 64
#: Speakers that set the scene and take no perspective of their own.
NARRATORS = ("system",)
UNNAMED = "unnamed"


def _header(speaker: Column, perspective: Column) -> Column:
    return F.concat(F.lit("<|im_start|>"),
                    F.when(speaker == perspective, "assistant").when(speaker.isin(*NARRATORS), speaker).otherwise(F.concat(F.lit("user name="), speaker)),
                    F.lit("\n"))


def _spans(messages: Column, perspective: Column) -> Column:
    """Character ranges [start, end) of the perspective's messages in the rendered text, closing marks included."""
    def step(state: Column, message: Column) -> Column:
        start = state["at"] + F.char_length(_header(message["speaker"], perspective))
        end = start + F.char_length(message["text"]) + len("<|im_end|>")
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct((end + 1).alias("at"), F.when(message["speaker"] == perspective, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start: int, end: int>>)").alias("spans"))
    return F.aggregate(messages, start, step, lambda state: state["spans"])


def rotate_perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role", text: str = "text") -> DataFrame:
    """One training text per dialogue part and participant: the conversation id, ``perspective``, ``part``,
    ``n_turns``, ``rendered`` and ``learn``, the character spans of the participant's own messages.

    A part holds the turns numbered from ``part * 64``, which ``n_turns`` counts. Of the turns before, it has the
    system messages only: each different one once, at the head of the text. Speakers' names are trimmed; a null or
    blank name becomes "unnamed" and null text is empty. System messages take no perspective, so a dialogue of
    system messages alone gives none. Chat marks inside messages and names are broken up. Repeated rows count
    once; different messages of one turn follow in the order of speaker and text. Rows without conversation id or
    turn have no place in a dialogue and are left out, as are other columns.
    """
    def safe(column: Column) -> Column:
        return F.replace(column, F.lit("<|"), F.lit("< |"))

    name = F.trim(F.regexp_replace(F.col(f"`{speaker}`").cast("string"), r"\s+", " "))
    messages = (turns.select(F.col(f"`{conversation}`").alias("conversation"), F.col(f"`{turn}`").cast("long").alias("turn"),
                             safe(F.coalesce(F.when(name != "", name), F.lit(UNNAMED))).alias("speaker"),
                             safe(F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))).alias("text"))
                .where("conversation IS NOT NULL AND turn IS NOT NULL").distinct())
    participants = messages.where(~F.col("speaker").isin(*NARRATORS)).select("conversation", F.col("speaker").alias("perspective")).distinct()
    parts = (messages.groupBy("conversation", F.floor(F.col("turn") / TURNS_PER_TEXT).alias("part"))
             .agg(F.array_sort(F.collect_list(F.struct("turn", "speaker", "text"))).alias("own")))
    scenes = (messages.where(F.col("speaker").isin(*NARRATORS)).groupBy("conversation", "speaker", "text").agg(F.min("turn").alias("turn"))
              .groupBy("conversation").agg(F.array_sort(F.collect_list(F.struct("turn", "speaker", "text"))).alias("scene")))
    before = F.filter("scene", lambda m: F.floor(m["turn"] / TURNS_PER_TEXT) < F.col("part"))
    parts = parts.join(scenes, "conversation", "left").select("conversation", "part", F.size("own").alias("n_turns"),
                                                              F.when(F.col("scene").isNull(), F.col("own")).otherwise(F.concat(before, "own")).alias("messages"))
    perspective = F.col("perspective")
    rendered = F.array_join(F.transform("messages", lambda m: F.concat(_header(m["speaker"], perspective), m["text"], F.lit("<|im_end|>"))), "\n")
    return parts.join(participants, "conversation").select(
        F.col("conversation").alias(conversation), "perspective", "part", "n_turns",
        rendered.alias("rendered"), _spans(F.col("messages"), perspective).alias("learn"))


def conversation_perspectives(spark: SparkSession, tables: str) -> DataFrame:
    """Every conversation once per participant, to train a model that can play any of the speakers."""
    return rotate_perspectives(spark.read.parquet(f"{tables}/conversations.parquet"))
