"""Exact search with a vector-approximation file.

Next to the exact vectors a block keeps each component's cell, one byte. A scan
of the cells bounds every score from both sides. Exact vectors are then read in
the order of their upper bounds, until the k-th best score found is above every
bound that is left. No hit can be missed, and few exact vectors are read.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closekit.llm.tables import staged
from closekit.llm.vectors import VECTORS_PER_BLOCK, Hits, best_of_blocks, blocks, complete

CELLS = 256


def approximation(ids: np.ndarray, matrix: np.ndarray) -> dict[str, bytes]:
    """A block: exact whole-number vectors, and each component's cell among CELLS of even width."""
    order = ids.argsort(kind="stable")
    ids, exact = ids[order], matrix[order].astype("int64")
    low = exact.min(axis=0).astype("float64")
    width = (exact.max(axis=0) - low + 1) / CELLS
    cells = np.minimum((exact - low) / width, CELLS - 1).astype("uint8")
    return {k: v.tobytes() for k, v in (("ids", ids), ("exact", exact), ("cells", cells), ("low", low), ("cell", width))}


def search_cells(row, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Hits:
    """The k best inner products of each query in one block, found through the cells."""
    ids = np.frombuffer(row.ids, "int64")
    exact = np.frombuffer(row.exact, "int64").reshape(len(ids), -1)
    cells = np.frombuffer(row.cells, "uint8").reshape(exact.shape)
    low, width = np.frombuffer(row.low), np.frombuffer(row.cell)
    places, found, scores = [], [], []
    codes = cells.astype("float32")
    for start in range(0, len(queries), 256):
        some = queries[start : start + 256]
        middle = (some * width).astype("float32") @ codes.T + (some @ (low + width / 2)).astype("float32")[:, None]
        # half a cell in each component, and what single precision may be off
        reach = np.abs(some) @ (width / 2) + 1e-5 * (np.abs(some) @ (np.abs(low) + CELLS * width)) + 1
        for n, (query, bound, off) in enumerate(zip(some.astype("int64"), middle, reach, strict=True), start):
            own = ids == query_ids[n]
            if own.any():
                own[own] = (exact[own] == query).all(axis=1)
                bound[own] = -np.inf
            last = min(k, len(ids) - int(own.sum()))
            if not last:
                continue
            kth = np.partition(bound, len(bound) - last)[len(bound) - last]
            near = np.flatnonzero((bound >= kth - 2 * off) & ~own)
            near = near[np.argsort(-bound[near], kind="stable")]
            values, read = np.empty(0, "int64"), 0
            while read < len(near):
                if read >= last and np.partition(values, read - last)[read - last] > bound[near[read]] + off:
                    break
                more = near[read : 2 * read + 4 * k]
                values = np.r_[values, exact[more] @ query]
                read += len(more)
            best = np.lexsort((ids[near[:read]], -values))[:last]
            places.append(np.full(len(best), n))
            found.append(ids[near[best]])
            scores.append(values[best])
    if not places:
        return np.empty(0, "int64"), np.empty(0, "int64"), np.empty(0, "int64")
    return np.concatenate(places), np.concatenate(found), np.concatenate(scores)


def largest_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Each query's k largest inner products with other rows' vectors: query_id, rank, vec_id, score.

    Both tables have id and vector, whose components are whole numbers (below
    2**24 or so, so that sums fit a long). Ties go to the smaller id; a row is no hit of itself.
    Incomplete vectors take no part; repeated rows are hits one by one.
    """
    vectors, queries = (x.where(complete(F.col("vector"))) for x in (vectors, queries))
    parts = "ids binary, exact binary, cells binary, low binary, cell binary"
    index = staged(blocks(vectors, VECTORS_PER_BLOCK, approximation, parts), "vector-cells")
    return best_of_blocks(index, queries, k, lambda *block: search_cells(*block, k), "long")
