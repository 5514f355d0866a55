r"""Chat formatting with DataFrame expressions only.

A conversation becomes one string. Each message opens with ``<|turn|>`` and
its role, then ``<|text|>``; adjacent turns of one role share a message, set
apart by ``<|next|>``; ``<|end|>`` closes it. Control strings inside roles and
texts, of this and of other common templates, are broken up with a backslash
that reading back removes, so that no text can pose as a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"

# The first characters of control strings: <|..., <s>, </s>, <<SYS>>, <</SYS>>, [INST], [/INST].
_OPENINGS = r"(<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\]))"


def escaped(text: Column) -> Column:
    r"""The text with every backslash doubled and one put into each control string; null is empty."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, _OPENINGS, r"$1\\")


def unescaped(text: Column) -> Column:
    r"""The text before ``escaped``: of two backslashes one is left, of a single one none."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def format_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, segments, formatted)`` from rows of ``(conv_id, turn, role, text)``.

    ``segments`` cuts the formatted string into pieces with a ``loss`` flag,
    which is set exactly on the texts of assistant turns. Rows are ordered by
    turn, null first; rows of one turn number by role and text. Repeated rows
    stay, a null role or text is empty, and further columns are ignored. The rows
    of a null conversation id form a conversation.
    """
    ordered = turns.groupBy("conv_id").agg(
        F.sort_array(
            F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), escaped(F.col("text")).alias("text")))
        ).alias("turns")
    )

    def pieces(turn: Column, at: Column) -> Column:
        continues = (at > 0) & (F.get("turns", at - 1)["role"] == turn["role"])
        ends = ~F.coalesce(F.get("turns", at + 1)["role"] == turn["role"], F.lit(False))
        opening = F.when(continues, NEXT).otherwise(F.concat(F.lit(TURN), escaped(turn["role"]), F.lit(TEXT)))
        return F.array(
            F.struct(opening.alias("text"), F.lit(False).alias("loss")),
            F.struct(turn["text"].alias("text"), (turn["role"] == "assistant").alias("loss")),
            F.struct(F.when(ends, END).otherwise("").alias("text"), F.lit(False).alias("loss")),
        )

    segments = ordered.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("segments"))
    return segments.withColumn("formatted", F.array_join(F.col("segments.text"), ""))


def read_turns(formatted: Column) -> Column:
    """The ``array<struct<role, text>>`` of turns that a formatted string holds."""

    def turns(message: Column) -> Column:
        parts = F.split(message, r"<\|text\|>")
        texts = F.split(F.replace(parts[1], F.lit(END), F.lit("")), r"<\|next\|>")
        return F.transform(texts, lambda t: F.struct(unescaped(parts[0]).alias("role"), unescaped(t).alias("text")))

    messages = F.split(formatted, r"<\|turn\|>")
    return F.flatten(F.transform(F.slice(messages, F.lit(2), F.size(messages)), turns))


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Digests of the turns and of the text under the loss mask, read back from the formatted conversations."""
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
    read = format_conversations(turns).select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"), loss.alias("loss"), F.length("formatted").alias("formatted_chars")
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )
