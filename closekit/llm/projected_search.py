"""Approximate search by stable projections and a kd-tree.

Vectors are projected on a few random normal directions. The projected distance
of two vectors, squared and divided by their true one, follows a chi-square
law, whatever the data. A small kd-tree over the projections yields neighbours
in the order of projected distance; their true distances are measured until the
test finds a nearer vector still to come less likely than chosen. So there is no
cap on the vectors looked at: hard queries look at more.

The largest inner product becomes the nearest vector by one more component
that gives all vectors of a block the same length.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closekit.llm.tables import staged
from closekit.llm.vectors import VECTORS_PER_BLOCK, Hits, best_of_blocks, blocks, complete

#: Directions (an even number), vectors in a leaf, and how sure the stopping test has to be. A leaf's box is nearer
#: than most of its vectors, so far more neighbours are found than that: 96% where all vectors lie far apart.
DIRECTIONS, LEAF, CONFIDENCE = 8, 128, 0.3
#: Leaves that a query looks at between two stopping tests.
LEAVES_PER_STEP = 8


def chi_square_quantile(sure: float, degrees: int) -> float:
    """x such that a chi-square variable of an even number of degrees is below it with probability `sure`."""
    low, high = 0.0, 1e3
    for _ in range(80):
        x = (low + high) / 2
        term = total = math.exp(-x / 2)
        for n in range(1, degrees // 2):
            term *= x / 2 / n
            total += term
        low, high = (x, high) if 1 - total < sure else (low, x)
    return high


def directions(width: int) -> np.ndarray:
    """The same normal directions on every machine."""
    return np.random.default_rng(20).standard_normal((width, DIRECTIONS))


def kd_tree(points: np.ndarray, leaf: int) -> list[np.ndarray]:
    """The leaves of a kd-tree, each the places of its points; halves along the widest side."""
    leaves, waiting = [], [np.arange(len(points))]
    while waiting:
        places = waiting.pop()
        if len(places) <= leaf:
            leaves.append(places)
            continue
        inside = points[places]
        side = inside[:, np.ptp(inside, axis=0).argmax()]
        order, half = np.argpartition(side, len(places) // 2), len(places) // 2
        waiting += [places[order[half:]], places[order[:half]]]
    return leaves


def projection_index(ids: np.ndarray, matrix: np.ndarray) -> dict[str, bytes]:
    """A block: vectors in the order of the tree's leaves, where leaves end, and their boxes."""
    squares = (matrix**2).sum(axis=1)
    lifted = np.c_[matrix, np.sqrt(np.maximum(0, squares.max() - squares))]
    points = lifted @ directions(lifted.shape[1])
    leaves = kd_tree(points, LEAF)
    order = np.concatenate(leaves)
    boxes = np.array([[points[x].min(axis=0), points[x].max(axis=0)] for x in leaves])
    ends = np.cumsum([len(x) for x in leaves])
    parts = {"ids": ids[order], "vectors": matrix[order], "ends": ends, "boxes": boxes, "longest": squares.max()}
    return {name: np.asarray(part).tobytes() for name, part in parts.items()}


def _merged(scores: np.ndarray, places: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best of each row, ties to the smaller id."""
    if scores.shape[1] > 4 * k:
        kth = -np.partition(-scores, k - 1, axis=1)[:, k - 1 : k]
        most = max(k, int((scores >= kth).sum(axis=1).max()))
        some = np.argpartition(-np.where(scores >= kth, scores, -np.inf), most - 1, axis=1)[:, :most]
        scores, places = np.take_along_axis(scores, some, 1), np.take_along_axis(places, some, 1)
    best = np.lexsort((ids[places], -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, best, 1), np.take_along_axis(places, best, 1)


def search_tree(row, query_ids: np.ndarray, queries: np.ndarray, k: int, sure: float = CONFIDENCE) -> Hits:
    """The k nearest of each query in one block, as far as the stopping test asks for."""
    ids = np.frombuffer(row.ids, "int64")
    vectors = np.frombuffer(row.vectors).reshape(len(ids), -1)
    ends, longest = np.frombuffer(row.ends, "int64"), np.frombuffer(row.longest)[0]
    boxes = np.frombuffer(row.boxes).reshape(len(ends), 2, DIRECTIONS)
    starts = np.r_[0, ends[:-1]]
    points = queries @ directions(queries.shape[1] + 1)[:-1]
    apart = np.zeros((len(queries), len(ends)))
    for n in range(DIRECTIONS):
        side = points[:, n : n + 1]
        apart += np.maximum(0, np.maximum(boxes[:, 0, n] - side, side - boxes[:, 1, n])) ** 2
    order = apart.argsort(axis=1)
    squares, limit = (queries**2).sum(axis=1), chi_square_quantile(sure, DIRECTIONS)
    scores = np.full((len(queries), k), -np.inf)
    places = np.zeros((len(queries), k), "int64")
    active = np.arange(len(queries))
    width = int((ends - starts).max())
    for turn in range(0, len(ends), LEAVES_PER_STEP):
        leaves = order[active, turn : turn + LEAVES_PER_STEP]
        # the squared distance of the k-th best; rounding must not end the search among equal vectors
        reach = np.maximum(0, squares[active] + longest - 2 * scores[active, -1]) + 1e-9 * (squares[active] + longest)
        near = apart[active[:, None], leaves] <= limit * reach[:, None]
        more = near[:, 0]
        active, leaves, near = active[more], leaves[more], near[more]
        if not len(active):
            break
        found = np.full((*leaves.shape, width), -np.inf)
        asker, nth = np.nonzero(near)
        leaf = leaves[asker, nth]
        by_leaf = leaf.argsort(kind="stable")
        for some in np.split(by_leaf, np.flatnonzero(np.diff(leaf[by_leaf])) + 1):
            asking, inside = active[asker[some]], slice(starts[leaf[some[0]]], ends[leaf[some[0]]])
            # rounded, so that equal vectors tie wherever they lie in a block
            products = np.round(queries[asking] @ vectors[inside].T, 12)
            who, own = np.nonzero(ids[inside] == query_ids[asking][:, None])
            same = (vectors[inside][own] == queries[asking[who]]).all(axis=1)
            products[who[same], own[same]] = -np.inf
            found[asker[some], nth[some], : products.shape[1]] = products
        at = np.minimum(starts[leaves][:, :, None] + np.arange(width), len(ids) - 1)
        wide = (len(active), -1)
        merged = _merged(np.c_[scores[active], found.reshape(wide)], np.c_[places[active], at.reshape(wide)], ids, k)
        scores[active], places[active] = merged
    who, rank = np.nonzero(scores > -np.inf)
    hits = places[who, rank]
    return who, ids[hits], (queries[who] * vectors[hits]).sum(axis=1)


def near_vectors(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Each query's k largest inner products found: query_id, rank, vec_id, score.

    Both tables have id and vector. Ties go to the smaller id; a row is no hit of itself. Zero or
    incomplete vectors take no part; repeated rows are hits one by one.
    """
    some = F.exists("vector", lambda x: x != 0)
    vectors, queries = (x.where(complete(F.col("vector"))).where(some) for x in (vectors, queries))
    parts = "ids binary, vectors binary, ends binary, boxes binary, longest binary"
    index = staged(blocks(vectors, VECTORS_PER_BLOCK, projection_index, parts), "projection-index")
    return best_of_blocks(index, queries, k, lambda *block: search_tree(*block, k), "double")
