"""Folding made-up event logs into messages, and rendering them so that they can be read back."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from closekit.llm.chat_logs import CONTROLS, escaped, final_messages, formatted, read_back, restored
from closekit.llm.digests import sequence_digests

EVENTS = "conv_id long, turn long, message long, seq long, kind string, role string, text string"


def test_folds_deltas_edits_and_regenerations_in_the_order_of_the_log(spark):
    log = [
        (1, 0, 1, 1, "delta", "user", "What is a tri"),
        (1, 0, 1, 9, "edit", None, "What is a trie"),
        (1, 0, 1, 10, "delta", None, "?"),
        (1, 1, 1, 2, "delta", "assistant", "A typo"),
        (1, 1, 1, 12, "delta", None, "A tree"),
        (1, 1, 1, 11, "regenerate", None, None),
        (1, 1, 1, 13, "delta", None, " of prefixes"),
        (1, 1, 1, 13, "delta", None, " of prefixes"),
        (2, None, None, None, None, None, None),
        (None, 0, 1, 1, "delta", "user", "x"),
        (2**60 + 1, 0, 1, 1, "edit", "user", "y"),
    ]
    random.Random(1).shuffle(log)
    found = final_messages(spark.createDataFrame(log, EVENTS).withColumn("events", F.lit(0))).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [
            (1, 0, 1, "user", "What is a trie?"),
            (1, 1, 1, "assistant", "A tree of prefixes"),
            (2, None, None, None, ""),
            (None, 0, 1, "user", "x"),
            (2**60 + 1, 0, 1, "user", "y"),
        ],
        key=str,
    )


def odd_texts() -> list[str]:
    """Made-up texts of control strings, parts of them and backslashes."""
    chance = random.Random(4)
    bits = [*CONTROLS, "<", "[", "\\", "\\\\", "|im_end|>", "INST]", "/s>", "a", "\n", "$1", "%0A", "é", "😀"]
    return ["", *("".join(chance.choices(bits, k=chance.randint(1, 8))) for _ in range(600))]


def test_escaping_leaves_no_control_string_and_is_reversible(spark):
    df = spark.createDataFrame([(text,) for text in odd_texts()], "text string")
    for row in df.select("text", escaped(F.col("text")).alias("safe"), restored(escaped(F.col("text"))).alias("back")).collect():
        assert row.back == row.text
        assert not any(control in row.safe for control in CONTROLS)


def test_reads_back_messages_and_what_is_learnt(spark):
    texts = odd_texts()
    rows = [(n, n, 1, role, text) for n, text in enumerate(texts) for role in ["assistant" if n % 2 else texts[-n]]] + [(0, 9, 1, None, None)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, message long, role string, text string")
    found = read_back(formatted(messages)).select("conv_id", "turn", "role", "text", "loss").collect()
    expected = [(c, t, role or "", text or "", text if role == "assistant" else None) for c, t, _, role, text in rows]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert formatted(messages.limit(0)).collect() == []


def test_digests_join_the_parts_of_each_key_in_order(spark):
    rows = [(key, n, f"é{n}" if n % 3 else None) for key in (None, 1, 2**60 + 1) for n in range(40)]
    random.Random(5).shuffle(rows)
    found = sequence_digests(spark.createDataFrame(rows, "k long, n int, part string"), "k", ["n"], ["part"]).collect()
    whole = "".join(f"é{n}" for n in range(40) if n % 3)
    expected = (40, hashlib.sha256(whole.encode()).hexdigest(), len(whole))
    assert {row.k: tuple(row)[1:] for row in found} == {None: expected, 1: expected, 2**60 + 1: expected}
