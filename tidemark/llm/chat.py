"""Conversations as training text: turn markers, reversible escapes and a loss mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END = "<|im_start|>", "<|im_next|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Make a text free of control strings: every ``<|`` gets a second bar."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and its ``segments`` (text, loss).

    Turns are ordered by turn, then role, then text; rows without a turn number
    come first, and repeated rows stay.  A null text or role counts as empty.
    Adjacent turns of one role share one block, their texts parted by a marker, so
    that single turns can be read back.  The segments joined give ``formatted``;
    ``loss`` is true for the texts of ``trained_role`` alone, never for markers.
    Other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    said, starts = F.col("turns"), F.col("starts")
    first = F.filter(
        F.sequence(F.lit(0), F.size(said) - 1),
        lambda i: (i == 0) | (said[i]["role"] != said[F.greatest(i - 1, F.lit(0))]["role"]),
    )
    talks = talks.withColumn("starts", F.concat(first, F.array(F.size(said))))
    merged = F.transform(
        F.slice(starts, F.lit(1), F.size(starts) - 1),
        lambda start, k: F.struct(
            said[start]["role"].alias("role"),
            F.transform(F.slice(said, start + 1, starts[k + 1] - start), lambda t: t["text"]).alias("texts"),
        ),
    )
    talks = talks.select("conv_id", merged.alias("blocks"))
    segments = F.flatten(F.transform("blocks", lambda block: _segments(block, trained_role)))
    talks = talks.select("conv_id", segments.alias("segments"))
    return talks.select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")


def _segments(block: Column, trained_role: str) -> Column:
    part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    head = F.concat(F.lit(START), F.replace(escape(block["role"]), F.lit("\n"), F.lit("<|n|>")), F.lit("\n"))
    texts = F.transform(
        block["texts"],
        lambda text, i: F.array(
            part(F.when(i == 0, head).otherwise(NEXT), F.lit(False)), part(escape(text), block["role"] == trained_role)
        ),
    )
    return F.concat(F.flatten(texts), F.array(part(F.lit(f"{END}\n"), F.lit(False))))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation was made of."""
    blocks = F.split(formatted, r"<\|im_start\|>")
    blocks = F.slice(blocks, F.lit(2), F.size(blocks) - 1)

    def turns(block: Column) -> Column:
        head = F.substring_index(block, "\n", 1)
        body = F.substring(block, F.length(head) + 2, F.length(block) - F.length(head) - 2 - len(END))
        role = unescape(F.replace(head, F.lit("<|n|>"), F.lit("\n")))
        return F.transform(F.split(body, r"<\|im_next\|>"), lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def read_trained_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
