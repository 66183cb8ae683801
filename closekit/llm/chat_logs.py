"""Training text from chat logs.

A chat service logs events: pieces of an answer as they stream in, edits, and
answers that start over. The final messages are folded from the events of each
message in the order of their sequence numbers, then rendered with a template
that marks turns. Texts may hold the template's own control strings, or those
of others. These are escaped, so that no text can end its turn or begin another,
and can be restored exactly.

A message is folded on its own, so even a conversation with most of all events
spreads over many tasks.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Events after which a message starts anew with the event's own text. Any other event adds its text.
START_ANEW = ("edit", "regenerate")

START, END = "<|im_start|>", "<|im_end|>"
#: Strings that chat templates give a meaning to. Each is escaped by a backslash after its first character.
CONTROLS = (START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
#: Whose texts a model learns.
LEARNT = "assistant"

_OPENINGS = "".join(sorted({re.escape(control[0]) for control in CONTROLS}))
_RESTS = "|".join(re.escape(control[1:]) for control in CONTROLS)


def escaped(text: Column) -> Column:
    """A text in which no control string is left: each gets a backslash, or one more than it had."""
    return F.regexp_replace(text, rf"([{_OPENINGS}])(\\*)(?={_RESTS})", r"$1\\$2")


def restored(text: Column) -> Column:
    """The text that `escaped` was given."""
    return F.regexp_replace(text, rf"([{_OPENINGS}])\\(\\*)(?={_RESTS})", "$1$2")


def final_messages(events: DataFrame) -> DataFrame:
    """The messages that a log ends with: conv_id, turn, message, role, text.

    `events` has conv_id, turn, message (tells apart messages of one turn), seq,
    kind, role and text. An event that was logged twice counts once. Events with
    one seq are taken by kind, role and text; those without one come first. A null
    text adds nothing, and a null conv_id, turn or message is a value like others.
    A message has the last role that its events name, or none.
    """
    ordered = F.array_sort(F.collect_set(F.struct("seq", "kind", "role", "text")))
    folded = events.groupBy("conv_id", "turn", "message").agg(ordered.alias("events"))
    anew = F.array_max(F.transform("events", lambda event, n: F.when(event.kind.isin(*START_ANEW), n)))
    last = F.slice("events", F.coalesce(anew, F.lit(0)) + 1, F.size("events"))
    roles = F.array_compact("events.role")
    return folded.select(
        "conv_id", "turn", "message",
        F.try_element_at(roles, F.lit(-1)).alias("role"),
        F.array_join(last["text"], "").alias("text"),
    )


def formatted(messages: DataFrame) -> DataFrame:
    """Each message as training text: conv_id, turn, message, formatted, loss_start, loss_length.

    A conversation is the `formatted` texts in the order of turn and message, null
    first. The loss covers loss_length characters from loss_start (from 0) on, none
    if that is null. A null role or text counts as empty.
    """
    role = F.coalesce("role", F.lit(""))
    text = escaped(F.coalesce("text", F.lit("")))
    one_line = F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
    parts = messages.select("conv_id", "turn", "message", role.alias("role"), F.concat(F.lit(START), escaped(one_line), F.lit("\n")).alias("head"), text.alias("text"))
    learnt = F.col("role") == LEARNT
    return parts.select(
        "conv_id", "turn", "message",
        F.concat("head", "text", F.lit(f"{END}\n")).alias("formatted"),
        F.when(learnt, F.char_length("head")).alias("loss_start"),
        F.when(learnt, F.char_length("text")).alias("loss_length"),
    )


def read_back(pieces: DataFrame) -> DataFrame:
    """What `formatted` was given and what is learnt of it: its columns and role, text and loss."""
    line = F.instr("formatted", "\n")
    size = F.char_length("formatted")
    role = restored(F.substring("formatted", F.lit(len(START) + 1), line - len(START) - 1))
    text = F.substring("formatted", line + 1, size - line - len(END) - 1)
    loss = F.substring("formatted", F.col("loss_start") + 1, F.col("loss_length"))
    return pieces.select(
        "*",
        F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")).alias("role"),
        restored(text).alias("text"),
        restored(loss).alias("loss"),
    )
