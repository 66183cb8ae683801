"""The trie of conversations: what they share from their first turn on, and what storing it once would save.

A node stands for a sequence of first turns. Its name is a 128-bit hash that
grows turn by turn, so equal beginnings get one name without being compared.

Totals of subtrees are passed up by time-forward processing: nodes come sorted
deepest first, each sends its total to its parent through a priority queue that
is ordered in the same way, and finds there what its children sent. The queue
writes what it can't hold to disk, so nothing has to fit in memory. Subtrees of
bounded size are shards of their own. The nodes above them are cut into bands of
levels, whose roots are processed likewise before the bands get their last totals.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterator
from heapq import heapify, heappop, heappush, merge
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closekit.llm.tables import staged

#: Turns below a node up to which its subtree is one shard; levels in a band of those above.
SHARD, BAND = 100_000, 4_096
#: Values of `turn` that are numbered together. A longer conversation spreads over several tasks.
STRETCH = 4_096
#: Messages that a queue holds in memory.
IN_MEMORY = 500_000


class Trie(NamedTuple):
    """`nodes`: node, parent, depth, conv_id, parent_conv_id, n_convs, n_children, n_leaves, saved_bytes. `ends`: node, conv_id."""

    nodes: DataFrame
    ends: DataFrame


class SpillingQueue:
    """A priority queue of tuples. Those beyond `most` are kept on disk, in sorted runs.

    What is put in must come after all that was taken out.
    """

    def __init__(self, most: int = IN_MEMORY):
        self._most = most
        self._held: list[tuple] = []
        self._spilled: Iterator[tuple] = iter(())
        self._next: tuple | None = None

    def put(self, item: tuple) -> None:
        heappush(self._held, item)
        if len(self._held) > self._most:
            # the nearer half stays
            self._held.sort()
            half = self._most // 2
            waiting = [] if self._next is None else [self._next]
            self._spilled = merge(waiting, self._spilled, self._run(self._held[half:]))
            self._next = next(self._spilled)
            self._held = self._held[:half]
            heapify(self._held)

    @staticmethod
    def _run(items: list[tuple]) -> Iterator[tuple]:
        file = tempfile.TemporaryFile()
        for start in range(0, len(items), 10_000):
            pickle.dump(items[start : start + 10_000], file)
        file.seek(0)

        def read() -> Iterator[tuple]:
            with file:
                while True:
                    try:
                        yield from pickle.load(file)
                    except EOFError:
                        return

        return read()

    def take(self, start: tuple) -> Iterator[tuple]:
        """Take out, one by one, the items at the front that begin with `start`."""
        size = len(start)
        while True:
            if self._held and (self._next is None or self._held[0] <= self._next):
                if self._held[0][:size] != start:
                    return
                yield heappop(self._held)
            else:
                if self._next is None or self._next[:size] != start:
                    return
                yield self._next
                self._next = next(self._spilled, None)


def passed_up(rows: Iterator[tuple], most: int = IN_MEMORY) -> Iterator[tuple]:
    """Add to each node's leaves and savings those of all nodes below it in its shard.

    `rows` are (shard, depth, node, parent, leaves, saved), sorted by shard, deepest
    first, then by node. A shard bears the name of its root. Yields (node, leaves, saved).
    """
    queue = SpillingQueue(most)
    for shard, depth, node, parent, leaves, saved in rows:
        for *_, more_leaves, more_saved in queue.take((shard, -depth, node)):
            leaves += more_leaves
            saved += more_saved
        if node != shard:
            queue.put((shard, 1 - depth, parent, leaves, saved))
        yield node, leaves, saved


def _subtree_totals(nodes: DataFrame) -> DataFrame:
    """`nodes` (shard, depth, node, parent, leaves, saved) with totals in place of their own leaves and savings."""
    columns = ["shard", "depth", "node", "parent", "leaves", "saved"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(*(batch[name].tolist() for name in columns), strict=True))
        done = []
        for total in passed_up(rows):
            done.append(total)
            if len(done) == 10_000:
                yield pd.DataFrame(done, columns=["node", "leaves", "saved"])
                done = []
        yield pd.DataFrame(done, columns=["node", "leaves", "saved"])

    ordered = nodes.select(*columns).repartition("shard").sortWithinPartitions("shard", F.desc("depth"), "node")
    return ordered.mapInPandas(run, "node binary, leaves long, saved long")


def _with_more(nodes: DataFrame, received: DataFrame) -> DataFrame:
    """Add what nodes `received` (parent, leaves, saved) to their own leaves and savings."""
    sums = received.groupBy(F.col("parent").alias("node")).agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
    more = lambda name: (F.col(name) + F.coalesce(f"more_{name}", F.lit(0))).alias(name)
    return nodes.join(sums, "node", "left").select("shard", "depth", "node", "parent", more("leaves"), more("saved"))


def _name(first: Column, second: Column) -> Column:
    return F.unhex(F.md5(F.concat_ws(",", first, second).cast("binary")))


def _root() -> Column:
    return _name(F.lit(0), F.lit(0))


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn: conv_id, depth, total (the conversation's turns), bytes, node and parent."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        F.floor(F.col("turn") / STRETCH).alias("stretch"),
        F.octet_length(text).cast("long").alias("bytes"),
        F.xxhash64(role, F.lit(1), text).alias("one"),
        F.xxhash64(text, F.lit(2), role).alias("two"),
    )
    stretch = Window.partitionBy("conv_id", "stretch").orderBy(F.asc_nulls_first("turn"), "one", "two")
    earlier = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("stretch")).rowsBetween(Window.unboundedPreceding, -1)
    sizes = said.groupBy("conv_id", "stretch").count()
    sizes = sizes.select(
        F.col("conv_id").alias("of"),
        F.col("stretch").alias("part"),
        F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"),
        F.sum("count").over(Window.partitionBy("conv_id")).alias("total"),
    )
    same = (F.col("conv_id") == F.col("of")) & F.col("stretch").eqNullSafe(F.col("part"))
    numbered = said.withColumn("row", F.row_number().over(stretch)).join(sizes, same).drop("of", "part")
    depth = F.col("before") + F.col("row")
    hashed = numbered.select(
        "conv_id", "stretch", "total", "bytes", depth.alias("depth"), F.xxhash64(depth, "one").alias("one"), F.xxhash64("two", depth).alias("two")
    )
    hashed = staged(hashed, "numbered-turns")

    sums = hashed.groupBy("conv_id", "stretch").agg(F.bit_xor("one").alias("one"), F.bit_xor("two").alias("two"))
    sums = sums.select(
        F.col("conv_id").alias("of"),
        F.col("stretch").alias("part"),
        *(F.coalesce(F.bit_xor(name).over(earlier), F.lit(0)).alias(f"{name}_before") for name in ("one", "two")),
    )
    so_far = Window.partitionBy("conv_id", "stretch").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    grown = hashed.select("*", *(F.bit_xor(name).over(so_far).alias(f"{name}_here") for name in ("one", "two"))).join(sums, same)
    first, second = (F.col(f"{name}_here").bitwiseXOR(F.col(f"{name}_before")) for name in ("one", "two"))
    parent = _name(first.bitwiseXOR(F.col("one")), second.bitwiseXOR(F.col("two")))
    return grown.select("conv_id", "depth", "total", "bytes", _name(first, second).alias("node"), parent.alias("parent"))


def _totals(prefixes: DataFrame, nodes: DataFrame, shard: int, band: int) -> DataFrame:
    """node, leaves and saved of each node's whole subtree."""
    own = nodes.select(
        "node", "parent", "depth", "conv_id", "below",
        F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"),
    )
    is_top = (F.col("below") > shard) | (F.col("depth") == 0)
    top = staged(own.where(is_top), "top-nodes")

    # a shard's root is the first node of a conversation below the top ones
    deepest = prefixes.join(top.select("node"), "node", "left_semi").groupBy("conv_id").agg(F.max("depth").alias("top_depth"))
    roots = prefixes.join(deepest, "conv_id", "left").where(F.col("depth") == F.coalesce("top_depth", F.lit(0)) + 1)
    lower = own.where(~is_top).join(roots.select("conv_id", F.col("node").alias("shard")), "conv_id")
    lower = staged(_subtree_totals(lower), "lower-totals")

    band_roots = prefixes.where(F.col("depth") % band == 0).select(
        "conv_id", (F.col("depth") / band).cast("long").alias("band"), F.col("node").alias("shard")
    )
    top = top.withColumn("band", F.floor(F.col("depth") / band)).join(band_roots, ["conv_id", "band"], "left")
    top = top.withColumn("shard", F.coalesce("shard", _root()))
    hanging = lower.join(own.select("node", "parent"), "node").join(top.select(F.col("node").alias("parent")), "parent", "left_semi")
    top = staged(_with_more(top, hanging), "top-nodes")

    within = _subtree_totals(top).join(top.where(F.col("node") == F.col("shard")).select("node", "parent", "depth"), "node")
    above = top.select(F.col("node").alias("parent"), F.col("shard").alias("above"))
    within = staged(within.join(above, "parent", "left"), "band-roots")
    between = within.select("depth", "node", F.col("above").alias("parent"), "leaves", "saved", _root().alias("shard"))
    # a root's parent counts as one level up, however many levels its band has
    between = _subtree_totals(between.withColumn("depth", (F.col("depth") / band).cast("long")))
    deeper = between.join(within.where(F.col("parent").isNotNull()).select("node", "parent"), "node")
    return lower.unionByName(_subtree_totals(_with_more(top, deeper)))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard: int = SHARD, band: int = BAND) -> Trie:
    """The trie of all conversations in `turns` (conv_id, turn, role, text).

    Turns are in order of `turn`, null first; equal ones are in an order that
    depends on role and text alone. A null role or text counts as empty, and rows
    without a conv_id belong to no conversation. `conversations` (conv_id) may name
    some without turns; they are members of the root only. An empty table gives no nodes.

    A node is named by its smallest member. `saved_bytes` is what its subtree's
    texts take beyond one copy each. `ends` has each conversation's last node.
    """
    prefixes = staged(_prefixes(turns), "prefixes")
    everyone = prefixes.select("conv_id")
    if conversations is not None:
        everyone = everyone.union(conversations.select("conv_id").where(F.col("conv_id").isNotNull()))
    everyone = everyone.distinct()
    root = everyone.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    nodes = prefixes.groupBy("node").agg(
        F.first("parent").alias("parent"),
        F.first("depth").alias("depth"),
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.first("bytes").alias("bytes"),
        F.sum(F.col("total") - F.col("depth")).alias("below"),
    )
    nothing = F.lit(0).cast("long")
    root = root.select(
        _root().alias("node"), F.lit(None).cast("binary").alias("parent"), nothing.alias("depth"), "conv_id", "n_convs",
        nothing.alias("bytes"), nothing.alias("below"),
    )
    nodes = staged(nodes.unionByName(root), "nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children")).where("node IS NOT NULL")
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", nothing))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = staged(nodes.join(parents, "parent", "left"), "nodes")

    totals = _totals(prefixes, nodes, shard, band)
    ends = prefixes.where("depth = total").select("node", "conv_id")
    without = everyone.join(prefixes.select("conv_id"), "conv_id", "left_anti").select(_root().alias("node"), "conv_id")
    return Trie(
        nodes.join(totals, "node").select(
            "node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children",
            F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_bytes"),
        ),
        ends.unionByName(without),
    )
