"""Prepare a training corpus from stored documents, one filter after the other.

``run`` applies the stages to ``<root>/documents.parquet``. Each stage takes the rows
that the one before kept, is stored as Parquet in the shared folder, and leaves the
documents' columns as they are; the last adds the tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import decontamination, exact_dedup, simhash, toxicity
from staylens.llm.queries import SIMHASH_BITS, SIMHASH_WORDS, TOXIC, table, tokenizer
from staylens.llm.storage import staged


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold; null and empty texts are scored like any other."""
    weights = toxicity.train(docs, table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity(docs["text"], docs, weights) < TOXIC)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each distinct text; null and empty texts count as equal."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the least doc_id.

    Rows that share a doc_id stay or go together, and rows without one stay.
    """
    groups = simhash.near_duplicates(docs, SIMHASH_WORDS, SIMHASH_BITS)
    dropped = groups.groupBy("doc_id").agg(F.min("component_id").alias("first")).where("first < doc_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item of five words or more; null and empty texts stay."""
    return decontamination.without_leaks(docs, table(spark, sf_dir, "benchmark"))


def add_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text (little-endian unsigned 32-bit integers) and their number; null and empty texts have none."""
    encoded = docs.withColumn("token_ids", tokenizer(spark).encode(docs["text"]))
    return encoded.withColumn("n_tokens", F.floor(F.octet_length("token_ids") / 4))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", add_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
