"""Searching a table of vectors for the nearest of each query, block by block.

Vectors are packed into blocks of bounded size, queries as well. Every block of
vectors meets every block of queries in a task of its own, which returns the
best of each query; Spark then keeps the best over all blocks. Nothing is
collected, and more vectors mean more tasks, not larger ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closekit.llm.tables import staged

VECTORS_PER_BLOCK, QUERIES_PER_BLOCK = 32_768, 4_096

#: What a search of one block returns per hit: place of the query, id and score of the hit.
Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


def complete(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return F.coalesce(F.forall(vector, finite), F.lit(False)) & (F.size(vector) > 0)


def blocks(vectors: DataFrame, rows: int, build: Callable[[np.ndarray, np.ndarray], dict[str, bytes]], columns: str) -> DataFrame:
    """`vectors` (id, vector) in blocks of about `rows`: block, width and what `build(ids, matrix)` returns.

    Vectors of different widths never share a block, as they cannot be compared.
    Rows without an id take no part.
    """
    vectors = vectors.where(F.col("id").isNotNull())
    count = max(1, -(-vectors.count() // rows))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.concat([pd.DataFrame({"id": [], "vector": []}), *batches])
        for width, group in held.groupby(held.vector.map(len)):
            made = build(group.id.to_numpy("int64"), np.stack(group.vector.to_numpy()).astype("float64"))
            yield pd.DataFrame([{"block": TaskContext.get().partitionId(), "width": width} | made])

    dealt = vectors.select(F.col("id").cast("long"), F.col("vector").cast("array<double>")).repartition(count)
    return dealt.mapInPandas(pack, f"block int, width int, {columns}")


def query_block(ids: np.ndarray, matrix: np.ndarray) -> dict[str, bytes]:
    return {"query_ids": ids.tobytes(), "queries": matrix.tobytes()}


def best_of_blocks(
    index: DataFrame, queries: DataFrame, k: int, search: Callable[[pd.Series, np.ndarray, np.ndarray], Hits], score: str
) -> DataFrame:
    """The k best hits of each query over all blocks: query_id, rank (from 1), vec_id, score.

    `search(row, ids, matrix)` gets a row of `index` and a block of queries, and
    returns at least that block's k best for each, best first, ties to the smaller id.
    Each different row of `queries` asks once, also if rows share an id; a number tells them apart.
    """
    queries = queries.select("id", "vector").distinct()
    asked = staged(blocks(queries, QUERIES_PER_BLOCK, query_block, "query_ids binary, queries binary"), "queries")
    numbers = F.array_sort(F.collect_set("block"))
    where = index.groupBy("width").agg(numbers.alias("blocks"))
    pairs = asked.withColumnRenamed("block", "query_block").join(where, "width").withColumn("block", F.explode("blocks"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids = np.frombuffer(row.query_ids, "int64")
                places, found, scores = search(row, ids, np.frombuffer(row.queries).reshape(len(ids), -1))
                number = (row.query_block << 32) + places
                yield pd.DataFrame({"query_id": ids[places], "width": row.width, "number": number, "vec_id": found, "score": scores})

    columns = f"query_id long, width int, number long, vec_id long, score {score}"
    hits = pairs.drop("blocks").join(index, ["block", "width"]).mapInPandas(run, columns)
    # blocks of one number hold queries of one width each
    rank = F.row_number().over(Window.partitionBy("width", "number").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
