"""Chat conversations as training text with a loss mask.

A template declares the control strings, the order in which roles may speak
and the roles whose text the model learns.  Control strings inside roles and
texts are escaped, so that no text can pose as a turn, and come back exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Control strings all begin with ``<|``.  ``turns`` maps a state and a role to the next state."""

    opening: str = "<|im_start|>"
    header_end: str = "<|text|>"
    closing: str = "<|im_end|>"
    learned: tuple[str, ...] = ("assistant",)
    turns: dict[tuple[str, str], str] = field(default_factory=lambda: {
        ("start", "system"): "system", ("start", "user"): "user", ("system", "user"): "user",
        ("user", "assistant"): "assistant", ("assistant", "user"): "user"})
    final: tuple[str, ...] = ("assistant",)


CHAT = Template()


def escaped(text: Column) -> Column:
    r"""``<|`` becomes ``<\|``, and each escaped one gets a further backslash."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """Reverses :func:`escaped`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _final_state(turns: Column, template: Template) -> Column:
    """The state machine's state after all turns; ``invalid`` once a role speaks out of order."""
    def step(state: Column, turn: Column) -> Column:
        to = F.lit("invalid")
        for (before, role), after in template.turns.items():
            to = F.when((state == before) & (turn["role"] == role), F.lit(after)).otherwise(to)
        return to
    return F.aggregate(turns, F.lit("start"), step)


def format_chats(conversations: DataFrame, template: Template = CHAT) -> DataFrame:
    """conv_id, segments (text, loss) and valid: whether the turns follow the template's order.

    Turns are in order of turn, then role, then text; nulls come first.
    Repeated rows stay.  A null role or text is written as empty.  Joining the
    segments' texts gives the training text.  Conversations with turns out of
    order are formatted too, so that the caller decides about them.
    """
    loss = F.coalesce(F.col("role").isin(*template.learned), F.lit(False))
    turn = F.struct("turn", "role", "text", escaped(F.col("role")).alias("name"),
                    escaped(F.col("text")).alias("body"), loss.alias("loss"))
    segment = lambda text, flag: F.struct(text.alias("text"), flag.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(template.opening), t["name"], F.lit(template.header_end)), F.lit(False)),
        segment(t["body"], t["loss"]),
        segment(F.lit(template.closing), F.lit(False)))))
    return conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "conv_id", segments.alias("segments"),
        _final_state(F.col("turns"), template).isin(*template.final).alias("valid"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def parsed_turns(text: Column, template: Template = CHAT) -> Column:
    """The turns (role, text) that a training text holds, as they were before formatting."""
    turns = F.filter(F.split(text, re.escape(template.closing)), lambda t: t != "")
    parts = F.transform(turns, lambda t: F.split(t, re.escape(template.header_end)))
    return F.transform(parts, lambda p: F.struct(
        unescaped(F.substr(p[0], F.lit(len(template.opening) + 1))).alias("role"), unescaped(p[1]).alias("text")))


def chat_digests(conversations: DataFrame, template: Template = CHAT) -> DataFrame:
    """Formats conversations and returns what can be read back from the training text.

    One row per conversation: conv_id, n_turns, turns_sha256 (role and text of
    every turn, a line end after each), loss_chars and loss_sha256 (the text
    that is learned), formatted_chars, valid.
    """
    read = format_chats(conversations, template).select(
        "conv_id", "valid", formatted_text(F.col("segments")).alias("formatted"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
        .alias("learned")).withColumn("turns", parsed_turns(F.col("formatted"), template))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid")
