"""Packing documents into training sequences of a fixed number of tokens.

A document is cut only where it is longer than a sequence. Pieces are then
placed by the sum-of-squares rule: of all open sequences that have room, take
the one after which the squared numbers of open sequences per remaining gap
add up to the least. That keeps the gaps varied, so that later pieces find one
that they fill exactly. Long pieces go first, and a sequence is opened only
when no open one has room.

Packing needs lengths alone. Each task packs a fixed number of pieces, so the
work spreads over as many tasks as the corpus asks for, and each task leaves at
most a few sequences unfilled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closekit.llm.tables import extended
from closekit.llm.tokens import ID_TYPE, text_encoder

#: Pieces that one task packs.
PIECES_PER_TASK = 100_000
#: Ends every document.
END_ID = 0


def token_pieces(docs: DataFrame, tokenizer: str, most: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The token ids of each document, cut into pieces of at most `most` tokens.

    Returns doc_id, piece (from 0), start (the document's ids before the piece),
    length and ids (serialized). A null or empty text has one piece, the end id.
    `tokenizer` is a tokenizer's JSON definition.
    """
    fields = "piece int, start long, length long, ids binary"
    schema = extended(docs.select(F.col(doc_id).alias("doc_id")).schema, fields)
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(definition.value)
        for batch in batches:
            first = 0
            # the ids take more room than the texts, so they leave in parts smaller than a batch
            for ids in encoder.encode_columns(text.as_py() for text in batch.column("text")):
                document, *columns = _cut(ids, most)
                keys = batch.column("doc_id").slice(first, len(ids)).take(document)
                yield pa.RecordBatch.from_arrays([keys, *columns], schema.names)
                first += len(ids)

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(cut, schema)


def _cut(ids: pa.LargeBinaryArray, most: int) -> tuple[pa.Array, ...]:
    """End each document and cut it: per piece its document's place, piece, start, length and ids."""
    end = np.array([END_ID], ID_TYPE).tobytes()
    ended = pc.binary_join_element_wise(ids, pa.scalar(end, ids.type), pa.scalar(b"", ids.type))
    # the documents lie one after the other, so cutting them only takes more offsets
    offsets = np.frombuffer(ended.buffers()[1], "int64", len(ended) + 1, 8 * ended.offset)
    total = np.diff(offsets) // ID_TYPE.itemsize
    pieces = -(-total // most)
    document = np.repeat(np.arange(len(ended)), pieces)
    piece = np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = piece * most
    begin = pa.py_buffer(np.append(offsets[document] + start * ID_TYPE.itemsize, offsets[-1]))
    cut = pa.Array.from_buffers(pa.large_binary(), len(document), [None, begin, ended.buffers()[2]])
    length = np.minimum(total[document] - start, most)
    return pa.array(document), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), cut.cast(pa.binary())


def sum_of_squares(lengths: Iterable[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Place pieces in the order given; yields each one's bin (from 0) and its offset there."""
    open_by_gap = np.zeros(capacity + 1, np.int64)
    bins_by_gap: dict[int, list[int]] = {}
    opened = 0
    for length in lengths:
        bins = open_by_gap[length:capacity]
        if bins.any():
            # moving a bin from gap g to g - length changes the sum by 2 (n[g - length] - n[g]) + 2
            change = np.where(bins > 0, open_by_gap[: capacity - length] - bins, np.iinfo(np.int64).max)
            gap = length + int(change.argmin())
            open_by_gap[gap] -= 1
            place = bins_by_gap[gap].pop()
        else:
            gap, place, opened = capacity, opened, opened + 1
        left = gap - length
        if left:
            open_by_gap[left] += 1
            bins_by_gap.setdefault(left, []).append(place)
        yield place, capacity - gap


def packed(pieces: DataFrame, capacity: int) -> DataFrame:
    """`pieces` with sequence_id and offset, where each lies gapless in its sequence.

    `pieces` has a column `length` between 1 and `capacity` and any others,
    which are kept; columns named sequence_id or offset are replaced. It is read
    twice, so it should be a table. An empty table stays empty; repeated rows
    are packed one by one.
    """
    pieces = pieces.drop("sequence_id", "offset")
    tasks = -(-pieces.count() // PIECES_PER_TASK) or 1
    schema = extended(pieces.schema, "sequence_id long, offset long")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 32
        waiting: list[pd.DataFrame] = []

        def lengths() -> Iterator[int]:
            for batch in batches:
                waiting.append(batch)
                yield from batch.length.tolist()

        placed: list[tuple[int, int]] = []
        for place in sum_of_squares(lengths(), capacity):
            placed.append(place)
            if len(placed) == len(waiting[0]):
                bins, offsets = zip(*placed, strict=True)
                yield waiting.pop(0).assign(sequence_id=np.array(bins) + first, offset=offsets)
                placed = []

    # the order is total but for equal rows, so a task that runs again packs alike
    order = [F.desc("length"), *(c for c in pieces.columns if c != "length")]
    return pieces.repartition(tasks).sortWithinPartitions(*order).mapInPandas(pack, schema)


def sequences(placed: DataFrame) -> DataFrame:
    """The training sequences: sequence_id and ids, its pieces' serialized ids joined by offset.

    A group holds one sequence, whose length the capacity bounds.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda all_ids, part: F.concat(all_ids, part.ids))
    return placed.groupBy("sequence_id").agg(joined.alias("ids"))
