"""Formatting conversations for training, in DataFrame expressions only.

A block of the output is ``<|im_start|>role``, a newline, its texts and ``<|im_end|>``.
Adjacent turns of one role share a block, with ``<|turn|>`` between their texts. Control
strings inside texts get a backslash after ``<``, one more than they had, so that no text
can end its block and everything can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, NEXT, CLOSE = "<|im_start|>", "<|turn|>", "<|im_end|>\n"


def escaped(text: Column) -> Column:
    """``text`` with each ``<|`` made harmless; ``unescaped`` gives it back."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escaped_role(role: Column) -> Column:
    """A role ends at the newline, so its own newlines are written as %0A."""
    return escaped(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescaped_role(role: Column) -> Column:
    return F.replace(F.replace(unescaped(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def format_conversations(conversations: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row ``(conv_id, segments)`` per conversation.

    ``segments`` are the parts of the formatted text in order, each with ``text`` and
    ``in_loss``, which is true for exactly the texts of ``loss_role``; ``formatted_text``
    joins them. Turns are ordered by ``turn``, then role and text; null turns come first.
    Null roles and texts are empty. Repeated rows are turns of their own. Rows without a
    conv_id form one conversation. A conversation is one value and must fit into 2 GB.
    """
    turn = F.struct(
        F.col("turn").alias("turn"),
        _escaped_role(F.coalesce("role", F.lit(""))).alias("role"),
        escaped(F.coalesce("text", F.lit(""))).alias("text"),
        F.coalesce(F.col("role") == loss_role, F.lit(False)).alias("in_loss"),
    )
    sorted_turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def opens(i: Column) -> Column:
        return (i == 0) | (F.get("turns", i)["role"] != F.get("turns", i - 1)["role"])

    starts = F.filter(F.sequence(F.lit(0), F.size("turns") - 1), opens)
    cut = sorted_turns.select("conv_id", "turns", starts.alias("starts"))

    def block(start: Column, k: Column) -> Column:
        end = F.coalesce(F.get("starts", k + 1), F.size("turns"))
        return F.slice("turns", start + 1, end - start)

    merged = cut.select("conv_id", F.transform("starts", block).alias("blocks"))

    def segment(text: Column, in_loss: Column) -> Column:
        return F.struct(text.alias("text"), in_loss.alias("in_loss"))

    def written(turns: Column) -> Column:
        def with_mark(t: Column, i: Column) -> Column:
            mark = F.when(i == 0, F.concat(F.lit(OPEN), t["role"], F.lit("\n"))).otherwise(F.lit(NEXT))
            return F.array(segment(mark, F.lit(False)), segment(t["text"], t["in_loss"]))

        return F.concat(F.flatten(F.transform(turns, with_mark)), F.array(segment(F.lit(CLOSE), F.lit(False))))

    return merged.select("conv_id", F.flatten(F.transform("blocks", written)).alias("segments"))


def formatted_text(segments: str = "segments") -> Column:
    """The formatted conversation as one string."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: str = "segments") -> Column:
    """All text under the loss mask, as it was before formatting."""
    under = F.filter(segments, lambda s: s["in_loss"])
    return F.array_join(F.transform(under, lambda s: unescaped(s["text"])), "")


def read_turns(formatted: str) -> Column:
    """The turns ``(role, text)`` of a formatted conversation, in order."""

    def turns(block: Column) -> Column:
        role_end = F.instr(block, F.lit("\n"))
        role = _unescaped_role(F.substr(block, F.lit(len(OPEN) + 1), role_end - len(OPEN) - 1))
        texts = F.split(F.substr(block, role_end + 1), r"<\|turn\|>", -1)
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescaped(t).alias("text")))

    blocks = F.split(formatted, r"<\|im_end\|>\n", -1)
    return F.flatten(F.transform(F.slice(blocks, F.lit(1), F.size(blocks) - 1), turns))
