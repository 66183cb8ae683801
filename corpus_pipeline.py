"""Prepare a text corpus for training: filter, deduplicate, mix and pack it.

Each stage works on all documents that the one before has kept. Its result is
written as Parquet and read again, so a lost executor never costs earlier stages.

    spark.read.parquet(...)  ->  quality  ->  toxicity  ->  near duplicates  ->  mixture  ->  packing
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closekit.llm import mixing, packing, quality, similarity_join, toxicity
from closekit.llm.queries import PACKING_TOKENIZER, SEQUENCE_TOKENS
from closekit.llm.tables import staged, table
from closekit.llm.tokens import tokenizer_definition


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    model = quality.quality_model(docs, table(spark, folder, "labels"))
    return docs.where(quality.quality_score(docs, model) >= quality.THRESHOLD)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents below the toxicity threshold of their language."""
    model = toxicity.toxicity_model(docs, table(spark, folder, "labels"))
    return docs.where(toxicity.toxicity_score(docs, model) < toxicity.threshold(model, F.col("lang")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of similar ones: that with the smallest id."""
    return similarity_join.one_of_each_class(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's budget takes them."""
    sizes = staged(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "document-sizes")
    taken = mixing.copies(docs, mixing.thresholds(sizes))
    return taken.withColumn("mix_copy", F.explode(F.array_repeat(F.lit(0), F.col("mix_copies")))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = packing.token_pieces(docs, tokenizer_definition(PACKING_TOKENIZER), SEQUENCE_TOKENS)
    return packing.packed(staged(pieces.drop("ids"), "pieces"), SEQUENCE_TOKENS)


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's `documents`."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
