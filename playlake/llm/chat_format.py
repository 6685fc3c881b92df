"""Rebuild conversations from an event log and render them as training text.

An event belongs to one turn of a conversation. ``message`` starts the turn's text,
``delta`` adds to it as it is streamed, and ``edit`` and ``regenerate`` start it anew.
The log is sorted by ``seq``, each turn is folded into its final message, and the
messages are rendered in a template that marks where a turn begins and ends.

Control strings inside a text are replaced by codes after ``~``, and ``~`` itself by
``~0``. No control string holds a ``~``, so the codes can't be mistaken for text, and
reading back gives the exact text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, END = "<|im_start|>", "<|im_end|>"

#: Strings that this template or common tokenizers treat as control tokens, and their codes.
CONTROL_CODES = {BEGIN: "~1", END: "~2", "<|endoftext|>": "~3", "<s>": "~4", "</s>": "~5", "[INST]": "~6", "[/INST]": "~7"}


def escaped(text: Column) -> Column:
    text = F.replace(text, F.lit("~"), F.lit("~0"))
    for control, code in CONTROL_CODES.items():
        text = F.replace(text, F.lit(control), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    for control, code in CONTROL_CODES.items():
        text = F.replace(text, F.lit(code), F.lit(control))
    return F.replace(text, F.lit("~0"), F.lit("~"))


def final_messages(events: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role`` and ``text`` of every turn in an event log with
    ``conv_id``, ``turn``, ``seq``, ``kind``, ``role`` and ``text``.

    Events before the last one that isn't a ``delta`` no longer count. NULL text is
    empty, NULL kind is ``message``, and the role is the last that is given, or empty.
    An event that was delivered twice counts once. Events with equal ``seq`` are taken in
    the order of kind, with deltas last, then role and text.
    """
    kind = F.coalesce("kind", F.lit("message"))
    event = F.struct("seq", (kind == "delta").alias("adds"), kind.alias("kind"), "role", F.coalesce("text", F.lit("")).alias("text"))
    turns = events.groupBy("conv_id", "turn").agg(F.array_sort(F.collect_set(event)).alias("log"))
    # The place of the last event that starts the text anew; 0 if all add to it.
    starts = F.array_max(F.transform("log", lambda e, i: F.when(e["adds"], 0).otherwise(i + 1)))
    roles = F.filter(F.transform("log", lambda e: e["role"]), lambda role: role.isNotNull())
    counted = F.filter("log", lambda e, i: i + 1 >= F.col("start"))
    return turns.withColumn("start", starts).select(
        "conv_id", "turn", F.coalesce(F.get(roles, F.size(roles) - 1), F.lit("")).alias("role"),
        F.array_join(F.transform(counted, lambda e: e["text"]), "").alias("text"))


def rendered(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """``conv_id``, ``formatted`` and ``segments`` of every conversation.

    The texts of ``segments`` joined are ``formatted``; ``learned`` marks those under the
    loss mask: what ``learned_role`` said, without the template around it. One
    conversation is one text in the end, so it is gathered in one row.
    """
    header = F.concat(F.lit(BEGIN), F.replace(escaped(F.col("role")), F.lit("\n"), F.lit("~n")), F.lit("\n"))
    segment = lambda text, learned: F.struct(text.alias("text"), learned.alias("learned"))
    turn = F.array(segment(header, F.lit(False)), segment(escaped(F.col("text")), F.col("role") == learned_role),
                   segment(F.lit(f"{END}\n"), F.lit(False)))
    turns = messages.select("conv_id", F.struct("turn", turn.alias("segments")).alias("t"))
    segments = turns.groupBy("conv_id").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list("t")), lambda t: t["segments"])).alias("segments"))
    return segments.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def parsed(formatted: Column) -> Column:
    """The turns of a rendered conversation as an array of ``role`` and ``text``."""
    turns = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda t: t != "")
    role = lambda t: F.substring_index(t, "\n", 1)
    return F.transform(turns, lambda t: F.struct(
        unescaped(F.replace(F.replace(role(t), F.lit(BEGIN), F.lit("")), F.lit("~n"), F.lit("\n"))).alias("role"),
        unescaped(F.substring(t, F.length(role(t)) + 2, F.length(t))).alias("text")))
