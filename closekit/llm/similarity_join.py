"""Joining documents whose sets of word n-grams are similar.

Texts with equal words are one text with copies. Of the others, those that agree
in a band of MinHash values may be similar, and connected ones form a candidate
group. A group is compared in tiles of bounded size, and texts of two tiles only if
they share a band with the other tile. MinHash values are compared a few at a time, and
a pair is dropped once the posterior probability that its similarity reaches the
threshold is below a tolerance.
What is left is verified on the n-grams themselves. A tile returns sums per text
rather than pairs, so a group of a thousand near copies gives a thousand rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closekit.llm.components import components
from closekit.llm.tables import extended, staged
from closekit.llm.words import mixed, word_hashes

#: Words in an n-gram, and the least Jaccard similarity of a link.
WORDS, SIMILARITY = 5, 0.8
#: MinHash values: bands, and values in each. Two texts at the least similarity share a band with 99.97%.
BANDS, ROWS = 27, 6
#: A pair is dropped when it is less likely than this to be a link. It is asked again after every two bands; over
#: all tests, 0.8 in 10,000 pairs at the least similarity are lost, fewer than share no band.
TOLERANCE = 1e-5
#: Texts in a tile, on average.
TILE = 256


def ngrams(text: str | None) -> np.ndarray:
    """The set of n-grams of a text's lower-case words, hashed and sorted; a shorter text is one n-gram."""
    words = word_hashes((text or "").lower())
    size = min(WORDS, len(words))
    if not size:
        return words
    grams = np.zeros(len(words) - size + 1, "uint64")
    for n in range(size):
        grams = grams * np.uint64(0x100000001B3) + words[n : len(words) - size + 1 + n]
    return np.unique(mixed(grams))


@lru_cache(maxsize=1)
def _hashing() -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(4)
    return random.integers(0, 1 << 32, (2, BANDS * ROWS), "uint32") | np.array([[0], [1]], "uint32")


def minhashes(grams: np.ndarray) -> np.ndarray:
    """The low halves of BANDS * ROWS MinHash values."""
    flip, factor = _hashing()
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, "uint32")
    short = (grams >> np.uint64(32)).astype("uint32")[:, None]
    for start in range(0, len(short), 1024):
        np.minimum(least, ((short[start : start + 1024] ^ flip) * factor).min(axis=0), out=least)
    return (least ^ (least >> np.uint32(16))).astype("uint16")


def bands(values: np.ndarray) -> np.ndarray:
    """A hash of each band of MinHash values, which also tells the bands apart."""
    key = np.arange(BANDS, dtype="uint64")
    for column in values.reshape(BANDS, ROWS).T:
        key = mixed(key * np.uint64(0x100000001B3) + column + np.uint64(1))
    return key.view("int64")


@lru_cache(maxsize=256)
def least_matches(compared: int) -> int:
    """The fewest equal values of `compared` with which a pair may still be a link.

    With all similarities equally likely before, the posterior after m matches
    is a beta law, whose tail is a binomial sum.
    """
    tail = 0.0
    for m in range(compared + 1):
        tail += math.comb(compared + 1, m) * SIMILARITY**m * (1 - SIMILARITY) ** (compared + 1 - m)
        if tail >= TOLERANCE:
            return m
    return compared


def shared_ngrams(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each two sets share."""
    grams = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column, count = np.unique(grams, return_inverse=True, return_counts=True)
    common = count[column] > 1
    owner, column = owner[common], (np.cumsum(count > 1) - 1)[column[common]]
    order = column.argsort(kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), "float32")
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        some = slice(*np.searchsorted(column, [start, start + width]))
        holds = np.zeros((len(sets), width), "float32")
        holds[owner[some], column[some] - start] = 1
        shared += holds @ holds.T
    return shared


def links_in_tile(tile: pd.DataFrame) -> pd.DataFrame:
    """Links between the texts of a tile, or of two: per text, its documents linked and the least text reached."""
    sets = [ngrams(text) for text in tile.text]
    values = np.array([minhashes(x) for x in sets])
    left, right = np.triu_indices(len(tile), 1)
    if tile.low.iloc[0] != tile.high.iloc[0]:
        across = tile.tile.to_numpy()[left] != tile.tile.to_numpy()[right]
        left, right = left[across], right[across]
    equal = np.zeros(len(left), "int64")
    for start in range(0, values.shape[1], 2 * ROWS):
        some = values[:, start : start + 2 * ROWS]
        for n in range(some.shape[1]):
            equal += some[left, n] == some[right, n]
        may = equal >= least_matches(min(start + 2 * ROWS, values.shape[1]))
        left, right, equal = left[may], right[may], equal[may]
    if len(left):
        asked, place = np.unique(np.r_[left, right], return_inverse=True)
        shared = shared_ngrams([sets[n] for n in asked])[place[: len(left)], place[len(left) :]]
        sizes = np.array([len(x) for x in sets])
        linked = shared >= SIMILARITY * (sizes[left] + sizes[right] - shared) - 1e-3
        left, right = left[linked], right[linked]
    copies, node = tile.copies.to_numpy(), tile.node.to_numpy()
    count = np.bincount(left, copies[right], len(tile)) + np.bincount(right, copies[left], len(tile))
    least = node.copy()
    while True:
        before = least.copy()
        np.minimum.at(least, left, before[right])
        np.minimum.at(least, right, before[left])
        if (least == before).all():
            break
    return pd.DataFrame({"node": node, "least": least, "links": count.astype("int64")})[count > 0]


def _members(groups: DataFrame, texts: DataFrame) -> DataFrame:
    """`texts` that belong to a candidate group, each with its tile there and the number of tiles."""
    tiles = groups.groupBy("component").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    members = groups.join(texts.drop("words"), "node").join(tiles, "component")
    return members.withColumn("tile", F.pmod(F.xxhash64("node"), "tiles").cast("int"))


def tile_pairs(members: DataFrame) -> DataFrame:
    """The pairs of tiles in which each text is compared: node, low, high.

    Within its own tile a text meets all others. Another tile it visits only if it
    shares a band with a text there, so a long chain of texts, each like the next,
    costs in proportion to its length. `members` has node, tile, tiles and bands.
    """
    held = members.where("tiles > 1").select("node", "tile", F.explode("bands").alias("band"))
    tiles_of_band = held.groupBy("band").agg(F.collect_set("tile").alias("others"))
    visits = held.join(tiles_of_band, "band").groupBy("node", "tile").agg(F.array_distinct(F.flatten(F.collect_set("others"))).alias("others"))
    alone = members.where("tiles = 1").select("node", "tile", F.array("tile").alias("others"))
    return (
        alone.unionByName(visits)
        .withColumn("other", F.explode("others"))
        .select("node", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
    )


def _named_first() -> Column:
    """Orders the rows of a class: by doc_id, those without one last."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")


def _classes(docs: DataFrame) -> DataFrame:
    """One row per row of `docs`: doc_id, text_hash, component (null where nothing is similar), class_id and links."""
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))

    def fingerprint(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [ngrams(text) for text in batch.text]
            keys = [blake2b(x.tobytes(), digest_size=16).digest() if len(x) else None for x in sets]
            values = [bands(minhashes(x)) if len(x) else None for x in sets]
            yield pd.DataFrame({"doc_id": batch.doc_id, "text_hash": batch.text_hash, "words": keys, "bands": values})

    schema = extended(docs.select("doc_id", "text_hash").schema, "words binary, bands array<bigint>")
    prints = staged(docs.mapInPandas(fingerprint, schema), "fingerprints")
    texts = (
        prints.where(F.col("words").isNotNull())
        .groupBy("words")
        .agg(F.min(_named_first()).alias("first"), F.count("*").alias("copies"), F.first("bands").alias("bands"))
        .select(F.monotonically_increasing_id().alias("node"), "words", "first.doc_id", "first.text_hash", "copies", "bands")
    )
    texts = staged(texts, "texts")

    held = texts.select("node", F.explode("bands").alias("band"))
    common = held.groupBy("band").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    groups = components(held.join(common, "band").select(F.col("node").alias("a"), "b"))

    members = staged(_members(groups, texts), "members")
    whole = docs.select("text", F.col("doc_id").alias("of"), F.col("text_hash").alias("hash"))
    same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("hash"))
    with_text = members.drop("bands").join(whole, same).dropDuplicates(["node"])
    tiles = with_text.join(tile_pairs(members), "node").select("component", "node", "copies", "text", "tile", "low", "high")
    found = tiles.groupBy("component", "low", "high").applyInPandas(links_in_tile, "node long, least long, links long")
    found = staged(found, "similar-texts")

    classes = components(found.select(F.col("node").alias("a"), F.col("least").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    linked = texts.join(links, "node", "left").join(classes, "node", "left").where((F.col("copies") > 1) | F.col("links").isNotNull())
    linked = staged(
        linked.select("words", "doc_id", F.coalesce("component", "node").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")),
        "linked-texts",
    )
    names = linked.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    of_text = linked.drop("doc_id").join(names, "component").select("words", "component", "class_id", "links")
    return prints.join(of_text, "words", "left").select("doc_id", "text_hash", "component", "class_id", "links")


def similar_documents(docs: DataFrame) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, class_id, links.

    `links` counts the other documents whose similarity reaches the threshold,
    copies included. Documents that links connect are a class, named by its
    smallest doc_id. A text without words is similar to none and a class of its own.
    Rows without a doc_id are compared like others.
    """
    return _classes(docs).select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).cast("long").alias("links")
    )


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """`docs` with one row left of each class of similar documents, the one with the smallest doc_id.

    Of a row that is there several times one stays as well. Rows that share a
    doc_id but not the text are told apart; texts without words all stay.
    """
    rows = _classes(docs).where(F.col("component").isNotNull()).groupBy("component", "doc_id", "text_hash").count()
    rows = staged(rows, "rows-of-classes")
    first = rows.groupBy("component").agg(F.min(_named_first()).alias("first"))
    stays = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    marked = rows.join(first, "component").select(
        F.col("doc_id").alias("of"), F.col("text_hash").alias("hash"), stays.alias("stays"), "count"
    )
    marked = staged(marked.where(~F.col("stays") | (F.col("count") > 1)), "rows-to-drop")
    same = docs["doc_id"].eqNullSafe(marked["of"]) & (F.xxhash64(docs["text"]) == marked["hash"])
    once = docs.join(marked.where("stays"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(marked, same, "left_anti").unionByName(once)
