"""Formatting conversations as training text, with DataFrame expressions alone.

A conversation becomes text segments, some marked as trained on (what the
assistant says); joined, they are the formatted text:

    <|turn|>user<|text|>first message<|next|>second message<|end|>
    <|turn|>assistant<|text|>answer<|end|>

(on one line). Adjacent turns of one role share a header. Control strings
inside a text, of this template or of common tokenizers, are broken up with a
backslash; ``read_turns`` and ``unescape`` restore the original exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pregao.llm.staging import let

TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Double backslashes, then break `<|`, `<s>`, `</s>`, `[INST]` and `[/INST]`."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, r"<(?=\||/?s>)|\[(?=/?INST\])", r"$0\\")


def unescape(text: Column) -> Column:
    joined = F.regexp_replace(text, r"([<\[])\\(?=[|/sI])", "$1")
    return F.replace(joined, F.lit("\\\\"), F.lit("\\"))


def format_chats(turns: DataFrame) -> DataFrame:
    """``conv_id`` and its ``segments`` (text, trained) from rows of turns.

    Turns are ordered by ``turn``, then role and text, nulls first; repeated rows
    are turns of their own. Null roles and texts count as empty. Other columns
    are ignored. A conversation is one row of the result, so it must fit in one.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))

    def segments(all_turns: Column) -> Column:
        def of_turn(t: Column, i: Column) -> Column:
            same = F.when(i > 0, F.get(all_turns, i - 1)["role"] == t["role"])
            header = F.concat(F.when(i > 0, F.lit("<|end|>")).otherwise(F.lit("")),
                              F.lit("<|turn|>"), escape(t["role"]), F.lit("<|text|>"))
            return F.array(
                F.struct(F.when(same, F.lit("<|next|>")).otherwise(header).alias("text"),
                         F.lit(False).alias("trained")),
                F.struct(escape(t["text"]).alias("text"),
                         (t["role"] == TRAINED_ROLE).alias("trained")))
        closing = F.array(F.struct(F.lit("<|end|>").alias("text"), F.lit(False).alias("trained")))
        return F.concat(F.flatten(F.transform(all_turns, of_turn)), closing)

    return chats.select("conv_id", let(F.col("turns"), segments).alias("segments"))


def formatted(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_text(segments: Column) -> Column:
    """The original text under the loss mask."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]),
                                    lambda s: unescape(s["text"])), "")


def read_turns(text: Column) -> Column:
    """The turns (role, text) of a formatted conversation, one for each original turn."""
    def of_block(block: Column) -> Column:
        parts = F.split(block, r"<\|text\|>", -1)
        role = unescape(F.substring(F.get(parts, F.lit(0)), len("<|turn|>") + 1, 2**31 - 1))
        return F.transform(F.split(F.get(parts, F.lit(1)), r"<\|next\|>", -1),
                           lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))
    blocks = F.split(text, r"<\|end\|>", -1)
    return F.flatten(F.transform(F.filter(blocks, lambda b: b != ""), of_block))


def digest_chats(turns: DataFrame) -> DataFrame:
    """Format conversations and digest what reads back from the formatted text."""
    chats = format_chats(turns)
    lines = F.array_join(F.transform(F.col("read"), lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (chats.select("conv_id", formatted(F.col("segments")).alias("formatted"),
                         trained_text(F.col("segments")).alias("trained"))
            .withColumn("read", read_turns(F.col("formatted")))
            .select("conv_id", F.size("read").cast("long").alias("n_turns"),
                    F.sha2(lines, 256).alias("turns_sha256"),
                    F.length("trained").cast("long").alias("loss_chars"),
                    F.sha2("trained", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
