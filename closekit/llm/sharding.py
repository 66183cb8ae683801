"""Dealing records to shards of near equal bytes through fixed virtual slots.

A record's slot is a hash of its id and never changes. A small, versioned table
says which shard holds each slot. To rebalance, or to add shards, a new version
moves some slots; the others' records stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Virtual slots; fixed for the life of a dataset.
SLOTS = 4096


def slot_of(doc_id: Column) -> Column:
    """The virtual slot of an id; null has one as well."""
    return F.pmod(F.xxhash64(doc_id, F.lit("slot")), F.lit(SLOTS)).cast("int")


def slot_sizes(records: DataFrame) -> DataFrame:
    """Records and bytes per slot, empty slots included, from columns virtual_slot and size."""
    slots = records.sparkSession.range(SLOTS).select(F.col("id").cast("int").alias("virtual_slot"))
    held = records.groupBy("virtual_slot").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"))
    return slots.join(held, "virtual_slot", "left").fillna(0, ["rows", "bytes"])


def _dealt(slots: DataFrame, moves: Column, loads: Column) -> DataFrame:
    """Deal the slots that move, largest first, each to the shard that has least by then.

    `loads` aggregates to an array of what each shard has before. The slots are
    SLOTS rows at most, so one row holds them all.
    """
    largest_first = F.sort_array(F.collect_list(F.when(moves, F.struct("bytes", "virtual_slot"))), asc=False)
    least = "cast(array_position(got.loads, array_min(got.loads)) - 1 as int)"
    shards = f"""aggregate(
        slots,
        named_struct('loads', loads, 'shards', cast(array() as array<int>)),
        (got, slot) -> named_struct(
            'loads', transform(got.loads, (load, shard) -> load + if(shard = {least}, slot.bytes, 0L)),
            'shards', concat(got.shards, array({least}))),
        got -> got.shards)"""
    return (
        slots.agg(largest_first.alias("slots"), loads.alias("loads"), F.max("version").alias("version"))
        .select("version", F.explode(F.arrays_zip("slots", F.expr(shards).alias("shards"))).alias("dealt"))
        .select("version", "dealt.slots.virtual_slot", F.col("dealt.shards").alias("shard"))
    )


def new_slot_map(sizes: DataFrame, shards: int) -> DataFrame:
    """Version 0 of the map: version, virtual_slot, shard."""
    none = F.array_repeat(F.lit(0).cast("long"), shards)
    return _dealt(sizes.withColumn("version", F.lit(0)), F.lit(True), none)


def edited_slot_map(slot_map: DataFrame, sizes: DataFrame, shards: int) -> DataFrame:
    """The next version for `shards` shards and today's sizes.

    A shard keeps its first slots up to an even share of all bytes; only the
    rest move, to the shards that have least. `slot_map` holds one version.
    """
    even = F.sum("bytes").over(Window.partitionBy()) / shards
    up_to = F.sum("bytes").over(Window.partitionBy("shard").orderBy("virtual_slot"))
    now = (
        slot_map.join(sizes, "virtual_slot")
        .withColumn("stays", (up_to <= even) & (F.col("shard") < shards))
        .withColumn("version", F.col("version") + 1)
    )
    kept = [F.sum(F.when(F.col("stays") & (F.col("shard") == n), F.col("bytes")).otherwise(0)) for n in range(shards)]
    moved = _dealt(now, ~F.col("stays"), F.array(*kept))
    return now.where("stays").select("version", "virtual_slot", "shard").unionByName(moved)


def sharded(records: DataFrame, slot_map: DataFrame, sizes: DataFrame) -> DataFrame:
    """`records` (doc_id, virtual_slot and others) with their shard and place, gapless from 0 in it.

    Places count through a shard's slots in turn, so rows are numbered within a
    slot only and no task sorts a whole shard. The map has SLOTS rows and is broadcast.
    """
    first = F.sum("rows").over(Window.partitionBy("shard").orderBy("virtual_slot")) - F.col("rows")
    places = slot_map.join(sizes, "virtual_slot").select("virtual_slot", "shard", first.alias("first"))
    others = [c for c in records.columns if c != "virtual_slot"]
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*others)) - 1
    return (
        records.withColumn("within", within)
        .join(F.broadcast(places), "virtual_slot")
        .withColumn("place", F.col("first") + F.col("within"))
        .drop("first", "within")
    )
