"""The prefix trie against one built in memory from made-up turns."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from closekit.llm.prefix_trie import SpillingQueue, passed_up, prefix_trie

Turns = dict[int, list[tuple[str, str]]]


def trie_in_memory(conversations: Turns) -> tuple[list[tuple], list[tuple]]:
    members: dict[tuple, list[int]] = defaultdict(list)
    for name, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(name)
    rows, below = [], defaultdict(lambda: [0, 0, 0])
    for node in sorted(members, key=len, reverse=True):
        children, leaves, saved = below[node]
        leaves = leaves or 1
        saved += (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(members[node]), len(node), parent, len(members[node]), children, leaves, saved))
        if node:
            for n, more in enumerate((1, leaves, saved)):
                below[node[:-1]][n] += more
    ends = [(min(members[tuple(turns)]), len(turns), name) for name, turns in conversations.items()]
    return sorted(rows, key=str), sorted(ends)


def trie_of(spark, conversations: Turns, **limits) -> tuple[list[tuple], list[tuple]]:
    rows = [(name, n * 3, role, text) for name, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(name,) for name in conversations], "conv_id long")
    trie = prefix_trie(turns, ids, **limits)
    columns = "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"
    nodes = trie.nodes.select(*columns)
    ends = trie.ends.withColumnRenamed("conv_id", "member").join(trie.nodes, "node").select("conv_id", "depth", "member")
    return sorted(map(tuple, nodes.collect()), key=str), sorted(map(tuple, ends.collect()))


@pytest.mark.parametrize("limits", [{}, {"shard": 4, "band": 3}])
def test_equals_a_trie_built_in_memory(spark, limits):
    chance = random.Random(1)
    made: Turns = {7: [], 8: []}
    for name in range(10, 80):
        start = chance.choice(list(made.values()))
        own = [(chance.choice(["user", "assistant"]), chance.choice(["", "ja", "né", "no"])) for _ in range(chance.randint(0, 4))]
        made[name] = start[: chance.randint(0, len(start))] + own
    made[100] = [("user", "long")] * 25
    made[101] = made[100][:22] + [("user", "other")] * 3
    assert trie_of(spark, made, **limits) == trie_in_memory(made)


def test_a_conversation_that_spans_several_stretches_is_one_path(spark):
    rows = [(1, n * 2_000, "user", "x") for n in range(9)] + [(2, n, "user", "x") for n in range(9)]
    trie = prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert sorted((row.depth, row.n_convs) for row in trie.nodes.collect()) == [(n, 2) for n in range(10)]


def test_nulls_count_as_empty_and_rows_without_a_conversation_take_no_part(spark):
    rows = [(1, None, None, None), (2, 5, "", ""), (None, 1, "user", "x"), (2, 6, "user", "é"), (2, 6, "user", "é")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS node", "2 AS depth")
    nodes = prefix_trie(turns).nodes.select("depth", "conv_id", "n_convs", "saved_bytes").collect()
    assert sorted(map(tuple, nodes)) == [(0, 1, 2, 0), (1, 1, 2, 0), (2, 2, 1, 0), (3, 2, 1, 0)]
    assert prefix_trie(turns.limit(0)).nodes.collect() == []


def test_the_queue_keeps_its_order_when_it_spills():
    chance = random.Random(3)
    items = [(chance.randint(0, 50), n) for n in range(2_000)]
    queue = SpillingQueue(most=64)
    for item in items:
        queue.put(item)
    assert [item for first in range(51) for item in queue.take((first,))] == sorted(items)


def test_totals_of_a_wide_and_a_deep_tree_do_not_depend_on_memory():
    # node n hangs on n // 2; a shard's root bears its name
    rows = [(b"\0" * 4, n.bit_length(), n.to_bytes(4), (n // 2).to_bytes(4), int(n > 511), n) for n in range(1, 1024)]
    rows.append((b"\0" * 4, 0, b"\0" * 4, None, 0, 0))
    rows.sort(key=lambda row: (-row[1], row[2]))
    assert list(passed_up(iter(rows), most=8)) == list(passed_up(iter(rows)))
    assert list(passed_up(iter(rows), most=8))[-1] == (b"\0" * 4, 512, sum(range(1024)))
