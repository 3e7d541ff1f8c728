"""Conversations rebuilt from an event log and rendered for chat training.

A log tells how messages came about: streamed pieces (``delta``), corrections that replace a
message (``edit``) and answers begun anew (``regenerate``). Events are grouped by message
and sorted by their sequence number; all before the last edit or regeneration are dropped
and the rest joined. Rendered messages are then grouped by conversation. Everything here is
a DataFrame expression.

A turn is rendered as ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a
line break. Inside roles and texts, ``<|`` becomes ``<\\|``, and an existing run of
backslashes between the two characters grows by one, so that no text can forge a control
string and every text can be restored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def final_messages(events: DataFrame) -> DataFrame:
    """``conv_id``, ``message``, ``first_seq``, ``role`` and ``text`` of every message in a
    log of ``conv_id``, ``message``, ``seq``, ``kind``, ``role`` and ``text``.

    A null text adds nothing; the role is that of the latest event which names one, else
    empty. Events that tie in ``seq`` are taken in the order of their text, and those without
    one come before all others. The log may hold any further columns."""
    begins = F.col("kind").isin("edit", "regenerate")
    events = events.withColumn("seq", F.coalesce(F.col("seq").cast("bigint"), F.lit(-(1 << 63))))
    grouped = events.groupBy("conv_id", "message").agg(
        F.min("seq").alias("first_seq"), F.max(F.when(begins, F.col("seq"))).alias("_from"),
        F.coalesce(F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))), F.lit("")).alias("role"),
        F.sort_array(F.collect_list(F.struct("seq", (~begins).alias("_adds"), F.coalesce("text", F.lit("")).alias("text")))).alias("_events"))
    valid = F.filter("_events", lambda e: F.col("_from").isNull() | (e["seq"] >= F.col("_from")))
    return grouped.select("conv_id", "message", "first_seq", "role", F.array_join(F.transform(valid, lambda e: e["text"]), "").alias("text"))


def render_conversations(events: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """``conv_id``, ``formatted`` and ``segments`` of every conversation in an event log.

    Segments are the pieces that ``formatted`` consists of, each with ``loss``: true for the
    texts of ``learned_role`` and for nothing else. Messages follow each other by their
    first event, then by ``message``."""
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    role = F.regexp_replace(F.regexp_replace(escape(F.col("role")), "%", "%25"), "\n", "%0A")
    learned = F.col("role") == learned_role
    parts = F.array(piece(F.concat(F.lit(START), role, F.lit("\n")), F.lit(False)), piece(escape(F.col("text")), learned),
                    piece(F.lit(END), F.lit(False)))
    rendered = final_messages(events).select("conv_id", F.struct("first_seq", "message", parts.alias("parts")).alias("turn"))
    joined = rendered.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    joined = joined.select("conv_id", F.flatten(F.transform("turns", lambda t: t["parts"])).alias("segments"))
    return joined.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns of a rendered conversation, as an array of ``role`` and ``text``."""
    turns = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda t: t != "")
    body = lambda t: F.substring(t, F.lit(1), F.length(t) - len(END))
    role = lambda t: unescape(F.regexp_replace(F.regexp_replace(F.substring_index(t, "\n", 1), "%0A", "\n"), "%25", "%"))
    text = lambda t: unescape(F.substring(body(t), F.length(F.substring_index(t, "\n", 1)) + 2, F.length(t)))
    return F.transform(turns, lambda t: F.struct(role(t).alias("role"), text(t).alias("text")))


def read_learned(segments: Column) -> Column:
    """All text under the loss mask, restored and joined."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def conversation_digests(events: DataFrame) -> DataFrame:
    """What can be read back from every rendered conversation: the number and a digest of its
    turns, the length and a digest of the learned text, and its own length."""
    rendered = render_conversations(events)
    read = rendered.select("conv_id", read_turns(F.col("formatted")).alias("turns"), read_learned(F.col("segments")).alias("learned"), "formatted")
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                       F.length("learned").cast("bigint").alias("loss_chars"), F.sha2(F.col("learned"), 256).alias("loss_sha256"),
                       F.length("formatted").cast("bigint").alias("formatted_chars"))
