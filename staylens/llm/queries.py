"""Jobs over the stored tables: each reads ``<root>/<table>.parquet`` and applies one operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import bpe, decontamination, exact_dedup, language_model, licenses, line_dedup, quality, sharding, simhash, top_k, toxicity
from staylens.llm.labels import held_out
from staylens.llm.storage import new_folder
from staylens.llm.token_alignment import Alignment
from staylens.llm.vectors import whole_vectors
from staylens.llm.workers import share_package

SHARDS = 16
SIMHASH_WORDS, SIMHASH_BITS = 3, 3
GOOD, TOXIC = 0.3, 0.5  # least scores
LANGUAGE_MODEL_FOLDS = 10
TOKENIZER_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"
QUERY_STEP = 50  # every 50th vec_id is searched for
NEIGHBOURS = 5


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer(spark: SparkSession, folder: str | None = None) -> bpe.Tokenizer:
    """The byte-level tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    return bpe.Tokenizer(spark, os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item."""
    return decontamination.contaminated(table(spark, root, "documents"), table(spark, root, "benchmark"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, 0 to 1."""
    scores = quality.quality_scores(table(spark, root, "documents"), table(spark, root, "labels"))
    return _predicted(scores, GOOD)


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    groups = exact_dedup.exact_groups(table(spark, root, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def shuffled_shards(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to random shards; shard and slot of each as written. Row counts of shards differ by one at most."""
    written = sharding.write_shards(table(spark, root, "documents"), f"{new_folder(spark, 'shards')}/rows", SHARDS)
    text = F.coalesce("text", F.lit(""))
    return written.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    tokens = tokenizer(spark)
    encoded = table(spark, root, "documents").select("doc_id", tokens.encode(F.col("text")).alias("ids"))
    return encoded.select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(tokens.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, 0 to 1."""
    docs = table(spark, root, "documents")
    weights = toxicity.train(docs, table(spark, root, "labels"))
    return _predicted(docs.select("doc_id", toxicity.toxicity(docs["text"], docs, weights).alias("score")), TOXIC)


def _predicted(scores: DataFrame, least: float) -> DataFrame:
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """log10 probability of every document under a model of the nine tenths not held out."""
    docs = table(spark, root, "documents")
    apart = held_out(F.col("doc_id"), LANGUAGE_MODEL_FOLDS)
    model = language_model.train(docs.where(~apart))
    return language_model.text_scores(docs, model).select(
        "doc_id", apart.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every occurrence of passages that several places of the documents share; the first ones are kept."""
    return line_dedup.repeated_passages(table(spark, root, "documents")).drop("text_key")


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Documents with licence sentences and the licences they amount to."""
    return licenses.license_report(table(spark, root, "documents"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its group of near-duplicates."""
    found = simhash.near_duplicates(table(spark, root, "documents"), SIMHASH_WORDS, SIMHASH_BITS)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ``NEIGHBOURS`` embeddings with the highest inner product with each searched one, exactly."""
    vectors = whole_vectors(table(spark, root, "embeddings"))
    return top_k.top_k(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0), NEIGHBOURS)


def token_alignment(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """How the byte-level tokenizer's tokens and those of the sentence-piece model cover every document."""
    files = folder or os.environ["TOKENIZER_DIR"]
    both = Alignment(spark, os.path.join(files, TOKENIZER_FILE), os.path.join(files, PIECES_FILE))
    return both.report(table(spark, root, "documents"))
