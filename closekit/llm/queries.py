"""The corpus operators over a folder of tables, with production parameters.

Each function takes the session and a folder that holds the tables
`documents`, `labels`, `pages` and `embeddings` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closekit.llm import (
    exact_search,
    html_text,
    mixing,
    packing,
    projected_search,
    quality,
    sharding,
    similarity_join,
    token_files,
    toxicity,
)
from closekit.llm.labelled import held_out
from closekit.llm.tables import staged, table
from closekit.llm.tokens import id_count, tokenizer_definition
from closekit.workspace import new_run_folder

SEQUENCE_TOKENS = 2048
PACKING_TOKENIZER, FILE_TOKENIZER = "word_bpe_49k.json", "byte_bpe_50k.json"
SHARDS = 8
SCALE = 1024


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of SEQUENCE_TOKENS tokens."""
    docs = table(spark, folder, "documents")
    pieces = packing.token_pieces(docs, tokenizer_definition(PACKING_TOKENIZER), SEQUENCE_TOKENS)
    spans = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.packed(staged(spans, "pieces"), SEQUENCE_TOKENS)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document, and its source's budget."""
    docs = table(spark, folder, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    docs = staged(docs, "document-sizes")
    return mixing.copies(docs, mixing.thresholds(docs)).select(
        "doc_id",
        "size",
        F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        (F.col("size") * F.col("mix_copies")).alias("taken"),
    )


def largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector, on whole-number components."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    complete = F.when(exact_search.complete(F.col("embedding")), whole)
    vectors = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), complete.alias("vector"))
    return exact_search.largest_products(vectors, vectors.where("id % 100 = 0"), 10)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of similar documents that each belongs to, and its number of links."""
    return similarity_join.similar_documents(table(spark, folder, "documents"))


def _scored(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score, and whether it is kept."""
    docs = table(spark, folder, "documents")
    model = quality.quality_model(docs, table(spark, folder, "labels"))
    return _scored(docs, quality.quality_score(docs, model), quality.THRESHOLD)


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest vectors found for every twentieth."""
    vectors = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return projected_search.near_vectors(vectors, vectors.where("id % 20 = 0"), 20)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and place of each document, with bytes near equal over SHARDS shards.

    `next_shard` is where the map's next version, for one more shard, holds it.
    """
    docs = table(spark, folder, "documents")
    text = F.coalesce("text", F.lit(""))
    records = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        sharding.slot_of(F.col("doc_id")).alias("virtual_slot"),
    )
    records = staged(records, "records")
    sizes = staged(sharding.slot_sizes(records), "slot-sizes")
    slot_map = staged(sharding.new_slot_map(sizes, SHARDS), "slot-map")
    next_map = staged(sharding.edited_slot_map(slot_map, sizes, SHARDS + 1), "next-slot-map")
    next_shards = next_map.select("virtual_slot", F.col("shard").alias("next_shard"))
    return sharding.sharded(records, slot_map, sizes).join(F.broadcast(next_shards), "virtual_slot").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "next_shard",
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place among all token ids, as read back from the token files."""
    docs = table(spark, folder, "documents")
    out = new_run_folder(spark, "token-files")
    manifest = token_files.write_token_files(docs, tokenizer_definition(FILE_TOKENIZER), out)
    return token_files.read_token_files(manifest).select(
        "doc_id",
        (F.col("file_start") + F.col("before")).alias("start"),
        id_count(F.col("ids")).alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    text = html_text.main_text(table(spark, folder, "pages"))
    return text.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity score, and whether it counts as toxic at one half."""
    docs = table(spark, folder, "documents")
    model = toxicity.toxicity_model(docs, table(spark, folder, "labels"))
    return _scored(docs, toxicity.toxicity_score(docs, model), 0.5)
