"""Token files: documents' ids, compressed one by one with a shared dictionary.

Short documents compress badly alone, and reading one out of a large frame
means unpacking all before it. So a zstandard dictionary is trained on sample
documents, and each document is a frame of its own that refers to it.

A file is laid out as

    the frames, one after the other
    an index with a row per document: key, end of its frame, number of ids
    magic "TOKF", version, dictionary hash (8 bytes), number of documents

The dictionary lies beside the files under its hash, so a reader can tell that
it has the right one. Spark lists the files that count in a manifest table:
what a lost or repeated task leaves behind is in no manifest and never read.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closekit.llm.tables import staged
from closekit.llm.tokens import ID_TYPE, text_encoder

FOOTER = struct.Struct("<4sI8sQ")
MAGIC, VERSION = b"TOKF", 1
INDEX = np.dtype([("key", "<i8"), ("end", "<u8"), ("ids", "<u8")])
#: Documents that the dictionary is trained on, about, characters of each, and its size in bytes.
SAMPLES, SAMPLE_LENGTH, DICTIONARY_BYTES = 2_000, 8_000, 65_536
LEVEL = 3
#: Bytes of pieces that a worker's encoder remembers: more than elsewhere, as such a job does little but encode.
REMEMBERED = 160_000_000


def train_dictionary(samples: Iterable[bytes]) -> bytes:
    """A dictionary for serialized id arrays; empty if there is too little to learn from."""
    samples = [x[:16_384] for x in samples if len(x) >= 8]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def dictionary_hash(dictionary: bytes) -> bytes:
    return hashlib.sha256(dictionary).digest()[:8]


def _compression(dictionary: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


class Writer:
    """Writes documents, in the order they come, to one file."""

    def __init__(self, out, dictionary: bytes):
        self._out, self._hash = out, dictionary_hash(dictionary)
        self._compress = zstandard.ZstdCompressor(level=LEVEL, **_compression(dictionary)).compress
        self._index: list[tuple[int, int, int]] = []
        self._end = 0

    def add(self, key: int, ids: bytes) -> None:
        frame = self._compress(ids)
        self._out.write(frame)
        self._end += len(frame)
        self._index.append((key, self._end, len(ids) // ID_TYPE.itemsize))

    def close(self) -> tuple[int, int]:
        """Documents and ids written."""
        index = np.array(self._index, INDEX)
        self._out.write(index.tobytes())
        self._out.write(FOOTER.pack(MAGIC, VERSION, self._hash, len(index)))
        self._out.close()
        return len(index), int(index["ids"].sum())


class Reader:
    """Reads a file's documents by their place, unpacking only those asked for."""

    def __init__(self, source, dictionary: bytes):
        self._source = source
        size = source.size()
        source.seek(size - FOOTER.size)
        magic, version, digest, count = FOOTER.unpack(source.read(FOOTER.size))
        if (magic, version) != (MAGIC, VERSION):
            raise ValueError("not a token file of this version")
        if digest != dictionary_hash(dictionary):
            raise ValueError("this file was written with another dictionary")
        source.seek(size - FOOTER.size - count * INDEX.itemsize)
        self.index = np.frombuffer(source.read(count * INDEX.itemsize), INDEX)
        self._decompress = zstandard.ZstdDecompressor(**_compression(dictionary)).decompress

    def __len__(self) -> int:
        return len(self.index)

    def __getitem__(self, place: int) -> bytes:
        start = int(self.index["end"][place - 1]) if place else 0
        self._source.seek(start)
        return self._decompress(self._source.read(int(self.index["end"][place]) - start))


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def sample_texts(docs: DataFrame) -> list[str]:
    """Passages of about SAMPLES documents, chosen by hashes from the whole table and from any place in a text."""
    share = min(1.0, SAMPLES / max(1, docs.count()))
    chosen = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 31)) < share * (1 << 31)
    places = F.greatest(F.char_length("text") - SAMPLE_LENGTH, F.lit(0)) + 1
    start = F.pmod(F.xxhash64("text", "doc_id"), places).cast("int") + 1
    passages = docs.where(chosen & (F.octet_length("text") > 0)).select(F.col("text").substr(start, F.lit(SAMPLE_LENGTH)).alias("text"))
    # a row that the table repeats very often must not fill the sample
    return [row.text for row in passages.distinct().collect()]


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0) -> DataFrame:
    """Write the ids of `docs` (doc_id, text), each with `end_id` last, in ascending doc_id order.

    `folder` is a URI that all executors reach. Returns the manifest: path,
    dictionary (its path), first_key, documents, ids; in order of first_key. Null
    texts count as empty; rows without a doc_id come first, as key -1.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"), "text")
    end = np.array([end_id], ID_TYPE).tobytes()
    dictionary = train_dictionary(text_encoder(tokenizer).encode_all(sample_texts(docs)))
    store, at = _store(folder)
    store.create_dir(at)
    dictionary_path = f"{folder}/{dictionary_hash(dictionary).hex()}.dict"
    with store.open_output_stream(f"{at}/{dictionary_hash(dictionary).hex()}.dict") as out:
        out.write(dictionary)
    shared = spark.sparkContext.broadcast((tokenizer, dictionary))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        definition, dictionary = shared.value
        encoder = text_encoder(definition, REMEMBERED)
        store, at = _store(folder)
        name, writer, first = f"{uuid.uuid4().hex}.tok", None, None
        for batch in batches:
            for key, ids in zip(batch.doc_id.tolist(), encoder.encode_all(batch.text), strict=True):
                if writer is None:
                    writer, first = Writer(store.open_output_stream(f"{at}/{name}"), dictionary), key
                writer.add(key, ids + end)
        if writer:
            documents, ids = writer.close()
            row = (f"{folder}/{name}", dictionary_path, first, documents, ids)
            yield pd.DataFrame([row], columns=["path", "dictionary", "first_key", "documents", "ids"])

    columns = "path string, dictionary string, first_key long, documents long, ids long"
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return staged(ordered.mapInPandas(write, columns), "token-manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document of the files: path, place (from 0), doc_id, file_start, before, ids.

    `file_start` is the number of ids in the files before, `before` of those before it in its own.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, dictionary_path, file_start in zip(batch.path, batch.dictionary, batch.file_start, strict=True):
                store, at = _store(dictionary_path)
                with store.open_input_file(at) as file:
                    dictionary = file.read()
                store, at = _store(path)
                with store.open_input_file(at) as file:
                    reader = Reader(file, dictionary)
                    before = np.cumsum(reader.index["ids"]) - reader.index["ids"]
                    for start in range(0, len(reader), 1_000):
                        places = np.arange(start, min(start + 1_000, len(reader)))
                        yield pd.DataFrame(
                            {
                                "path": path,
                                "file_start": file_start,
                                "place": places,
                                "doc_id": reader.index["key"][places],
                                "before": before[places].astype("int64"),
                                "ids": [reader[place] for place in places],
                            }
                        )

    # a file is a task's work, so the short list of files is dealt out one by one
    files_before = Window.orderBy("first_key", "path").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("file_start", F.coalesce(F.sum("ids").over(files_before), F.lit(0)))
    return files.repartition(max(1, manifest.count())).mapInPandas(
        read, "path string, file_start long, place long, doc_id long, before long, ids binary"
    )
