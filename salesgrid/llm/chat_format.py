r"""Chat transcripts rebuilt from event logs and written in a training template.

A log has one row for each event of a message: ``delta`` appends streamed text, ``edit`` replaces the
whole text, and ``regenerate`` discards it and starts again. Events are folded in the order of ``sequence``
into final messages, which are ordered by ``turn`` and then by their first event.

Template: replies are written as `` text </s>``, everything else as ``[INST] role\ntext [/INST]``. Control
strings inside texts and roles are broken up by a backslash, and backslashes are doubled, so that reading
back restores every character. Only replies count toward the loss.

Defined results for odd rows: null texts and roles are empty, a null turn comes last, a message without
deltas is empty, and a repeated delta is appended as often as it occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPLY_ROLE = "assistant"
TURNS = r"(?s)\G(?:\[INST\] .*? \[/INST\]| .*? </s>)"


def escape(text: Column) -> Column:
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, r"\[(?=/?INST\])|<(?=/s>)", r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def final_messages(events: DataFrame) -> DataFrame:
    """Fold ``conv_id, message_id, turn, role, sequence, kind, text`` into one row for each message."""
    event = F.struct("sequence", (F.col("kind") != "delta").alias("restarts"), F.coalesce("text", F.lit("")).alias("text"))
    folded = events.groupBy("conv_id", "message_id").agg(
        F.min("turn").alias("turn"), F.max("role").alias("role"), F.array_sort(F.collect_list(event)).alias("events"))
    restart = F.array_max(F.transform("events", lambda e, i: F.when(e["restarts"], i + 1).otherwise(1)))
    valid = F.slice("events", restart, F.size("events"))
    return folded.select("conv_id", "turn", F.col("events")[0]["sequence"].alias("first"), F.coalesce("role", F.lit("")).alias("role"),
                         F.array_join(F.transform(valid, lambda e: e["text"]), "").alias("text"))


def format_conversations(events: DataFrame) -> DataFrame:
    """``conv_id`` and ``segments``: pieces of the formatted text in order, with ``loss`` true where a model learns."""
    message = F.struct(F.col("turn").isNull().alias("last"), "turn", "first", "role", "text")
    talks = final_messages(events).groupBy("conv_id").agg(F.array_sort(F.collect_list(message)).alias("messages"))

    def piece(text: Column, loss: bool) -> Column:
        return F.struct(text.alias("text"), F.lit(loss).alias("loss"))

    def turn(m: Column) -> Column:
        asked = F.concat(F.lit("[INST] "), escape(m["role"]), F.lit("\n"), escape(m["text"]), F.lit(" [/INST]"))
        reply = F.array(piece(F.lit(" "), False), piece(escape(m["text"]), True), piece(F.lit(" </s>"), False))
        return F.when(m["role"] == REPLY_ROLE, reply).otherwise(F.array(piece(asked, False)))

    return talks.select("conv_id", F.flatten(F.transform("messages", turn)).alias("segments"))


def read_back(formatted: DataFrame) -> DataFrame:
    """``conv_id``, the formatted ``text``, its ``turns`` (``role, text``) parsed from it, and the ``loss_text``."""
    text = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    whole = formatted.select("conv_id", text.alias("text"), loss.alias("loss_text"))
    whole = whole.withColumn("found", F.regexp_extract_all("text", F.lit(TURNS), F.lit(0)))

    def turn(found: Column) -> Column:
        # "[INST] role\ntext [/INST]" or " text </s>"
        inside = F.substring(found, F.lit(8), F.length(found) - 15)
        asked = F.struct(unescape(F.substring_index(inside, "\n", 1)).alias("role"),
                         unescape(F.substring(inside, F.length(F.substring_index(inside, "\n", 1)) + 2, F.length(inside))).alias("text"))
        reply = F.struct(F.lit(REPLY_ROLE).alias("role"), unescape(F.substring(found, F.lit(2), F.length(found) - 6)).alias("text"))
        return F.when(F.startswith(found, F.lit("[INST] ")), asked).otherwise(reply)

    return whole.select("conv_id", "text", F.transform("found", turn).alias("turns"), "loss_text")


def conversation_digests(events: DataFrame) -> DataFrame:
    """Counts and digests of every formatted conversation, read back from its text."""
    read = read_back(format_conversations(events))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("text").cast("bigint").alias("formatted_chars"))
