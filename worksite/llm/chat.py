"""Formatting conversations as training text with a loss mask.

A message is ``<|im_start|>role``, a line feed, its text and ``<|im_end|>``
with a line feed.  Neighbouring turns of one role become one message, their
texts parted by ``<|im_part|>``.  In roles and texts every ``<|`` is written
``<||``, so no text can pass for a marker and reading back restores it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, PART, END, LINE = "<|im_start|>", "<|im_part|>", "<|im_end|>\n", "<|line|>"
ASSISTANT = "assistant"


def escape(text: Column) -> Column:
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, text)``.

    Returns ``conv_id``, ``formatted``, and ``segments``: the same string in
    pieces, each with ``loss`` telling whether a model is trained on it, which
    holds for what the assistant says and for no marker.

    Turns are in order of ``turn`` (null first), equal numbers by role and
    text; repeated rows are turns of their own.  Null roles and texts count as
    empty.  Rows without ``conv_id`` form one conversation.
    """
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit(LINE)).alias("role")
    said = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct("turn", role, escape(F.col("text")).alias("text")))).alias("said"))

    def pieces(turn: Column, i: Column) -> Column:
        before, after = F.get("said", i - 1)["role"], F.get("said", i + 1)["role"]
        head = F.when(before == turn["role"], PART).otherwise(F.concat(F.lit(START), turn["role"], F.lit("\n")))
        tail = F.when(after == turn["role"], "").otherwise(END)
        silent = F.lit(False).alias("loss")
        return F.array(F.struct(head.alias("text"), silent),
                       F.struct(turn["text"].alias("text"), (turn["role"] == ASSISTANT).alias("loss")),
                       F.struct(tail.alias("text"), silent))

    segments = F.flatten(F.transform("said", pieces))
    return (said.select("conv_id", segments.alias("segments"))
            .select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: array of (role, text)."""
    messages = F.filter(F.split(formatted, r"<\|im_end\|>\n", -1), lambda m: m != "")

    def turns(message: Column) -> Column:
        role = F.substring_index(message, "\n", 1)
        texts = F.split(F.substr(message, F.length(role) + 2), r"<\|im_part\|>", -1)
        role = unescape(F.replace(F.replace(role, F.lit(START), F.lit("")), F.lit(LINE), F.lit("\n")))
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(messages, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats all conversations and reads back what they say and what a
    model would be trained on."""
    read = format_conversations(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
        .alias("learnt"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
