"""Dialogue rendering by perspective rotation.

A dialogue is rendered once per participant: that speaker becomes the assistant, whose messages
are trained on, and everybody else becomes a named user. System messages stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.llm.tables import cut, table
from tillage.operators.positions import number_rows

#: Messages per rendered example. A longer dialogue, which no model could take in whole, continues in the next one.
SEGMENT_MESSAGES = 10_000
SYSTEM = "system"
UNKNOWN = "unknown"


def _escaped(text: Column) -> Column:
    """``text`` with ``<|`` broken up, so that it can't pass for a message marker."""
    return F.replace(text, F.lit("<|"), F.lit("<\\|"))


def _pieces(message: Column) -> Column:
    """Header, content and end marker of a message, each with whether it is trained on."""
    name = F.when(message["name"].isNotNull(), F.concat(F.lit(" "), _escaped(message["name"]))).otherwise("")
    header = F.concat(F.lit("<|"), message["role"], name, F.lit("|>\n"))
    own = message["role"] == "assistant"
    return F.array(
        F.struct(header.alias("text"), F.lit(False).alias("train")),
        F.struct(F.concat(_escaped(message["content"]), F.lit("<|end|>")).alias("text"), own.alias("train")),
        F.struct(F.lit("\n").alias("text"), F.lit(False).alias("train")),
    )


def _segmented(said: DataFrame, most: int) -> DataFrame:
    """``said`` with the ``segment`` of each message, by its position in the dialogue.

    Every segment but the first begins with a copy of the dialogue's first system message.
    """
    order = (F.col("turn").isNull(), "turn", "who", "content")
    large = cut(said.groupBy("conv_id").count().where(F.col("count") > most).select(F.col("conv_id").alias("of")))
    if large.isEmpty():
        return said.withColumns({"segment": F.lit(0).cast("long"), "reminder": F.lit(False)})
    in_large = F.col("conv_id").eqNullSafe(F.col("of"))
    numbered = number_rows(said.join(large, in_large, "left_semi"), ["conv_id", *order])
    first = numbered.groupBy(F.col("conv_id").alias("of")).agg(
        F.min("position").alias("start"), F.min(F.when(F.col("who") == SYSTEM, F.struct("position", "content"))).alias("system"))
    placed = cut(numbered.join(first, in_large).withColumn("segment", F.floor((F.col("position") - F.col("start")) / most)))
    reminders = placed.where("segment > 0 and system.position < start + segment * %d" % most).select(
        "conv_id", F.lit(None).cast("long").alias("turn"), F.lit(SYSTEM).alias("who"), F.col("system.content").alias("content"), "segment").distinct()
    rest = said.join(large, in_large, "left_anti").withColumn("segment", F.lit(0).cast("long"))
    messages = rest.unionByName(placed.select(rest.columns)).withColumn("reminder", F.lit(False))
    return messages.unionByName(reminders.withColumn("reminder", F.lit(True)))


def rotate_perspectives(turns: DataFrame, segment_messages: int = SEGMENT_MESSAGES) -> DataFrame:
    """One row per conversation and speaker of ``turns`` (conv_id, turn, role, text), with the whole dialogue.

    ``text`` is the rendered dialogue and ``mask`` covers it with runs of characters (n_chars,
    train); the runs marked ``train`` are the speaker's messages with their end markers.
    ``messages`` holds role, name and content of each message. Turns are ordered by number, those without one
    last, then by role and text; gaps between numbers do not matter. A dialogue of more than ``segment_messages``
    messages is rendered in several ``segment`` rows, each for those who speak in it and each with the dialogue's
    system message first, so none of it is lost. A null role is the participant ``unknown``, a null text is empty, and repeated
    rows are rendered as often as they occur. A dialogue of system messages only has no
    speaker and no row. Further columns are ignored.
    """
    said = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit(UNKNOWN)).alias("who"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("content"))
    said = _segmented(said, segment_messages)
    speaker = F.when(F.col("who") != SYSTEM, F.col("who"))
    dialogues = said.groupBy("conv_id", "segment").agg(
        F.array_sort(F.collect_list(F.struct((~F.col("reminder")).alias("own"), F.col("turn").isNull().alias("unnumbered"), "turn", "who", "content"))).alias("said"),
        F.collect_set(speaker).alias("speakers"))

    def seen(m: Column) -> Column:
        role = F.when(m["who"] == F.col("speaker"), "assistant").when(m["who"] == SYSTEM, SYSTEM).otherwise("user")
        name = F.when(role == "user", m["who"])
        return F.struct(role.alias("role"), name.alias("name"), m["content"])

    viewed = dialogues.withColumn("speaker", F.explode("speakers")).select(
        "conv_id", "segment", "speaker", F.transform("said", seen).alias("messages"))
    rendered = viewed.withColumn("pieces", F.flatten(F.transform("messages", _pieces)))
    return rendered.select(
        "conv_id", "segment", "speaker", F.size("messages").alias("n_messages"), "messages",
        F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("text"),
        F.transform("pieces", lambda p: F.struct(F.char_length(p["text"]).alias("n_chars"), p["train"].alias("train"))).alias("mask"),
    )


def rotated_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered once from each participant's perspective."""
    return rotate_perspectives(table(spark, folder, "conversations"))
