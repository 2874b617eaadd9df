"""Exact duplicates of texts, with very common texts handled apart from the rest.

Texts are equal when they are identical after lower-casing A to Z; null counts as
empty. A Misra-Gries style sketch names the digests that may be frequent. Their
exact counts are taken in one pre-aggregated pass, and this short table is
broadcast, so copies of a very common text are settled where they are read.
Only the remaining digests are shuffled, and none of them is frequent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.storage import staged

TRACKED = 8192  # counters of the sketch; a text above about 1/2000 of the rows is always among them
FREQUENT = 2048  # at most this many digests are broadcast


def normalised(text: Column) -> Column:
    """``text`` with A to Z in lower case; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.length(text) == F.octet_length(text)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, upper, lower))


def digest(text: Column) -> Column:
    """SHA-256 of the normalised text, as 32 bytes."""
    return F.unhex(F.sha2(normalised(text), 256))


def frequent_digests(rows: DataFrame) -> DataFrame:
    """Exact size and kept id of the groups that may be frequent: at most ``FREQUENT`` rows.

    ``rows`` has the columns ``doc_id`` and ``digest`` and is read twice.
    """
    short = F.xxhash64("digest")
    sketch = rows.agg(F.expr(f"approx_top_k(xxhash64(digest), {FREQUENT}, {TRACKED})").alias("top"))
    likely = sketch.select(F.explode("top.item").alias("short"))
    return (
        rows.withColumn("short", short)
        .join(F.broadcast(likely), "short", "left_semi")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
    )


def exact_groups(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: doc_id, digest, keep_id, group_size, kept.

    Of equal texts the one with the largest doc_id stays. A null doc_id loses to
    any other; a group with null ids alone keeps them all, and so do rows repeated
    under the largest id (``drop_exact_copies`` leaves one of them). Other columns
    of ``docs`` are ignored.
    """
    rows = staged(docs.select("doc_id", digest(docs["text"]).alias("digest")), "digests")
    frequent = F.broadcast(frequent_digests(rows))
    settled = rows.join(frequent, "digest")
    same = Window.partitionBy("digest")
    others = rows.join(frequent, "digest", "left_anti").select(
        "digest", "doc_id", F.max("doc_id").over(same).alias("keep_id"), F.count(F.lit(1)).over(same).alias("group_size")
    )
    return settled.unionByName(others).select(
        "doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, the one with the largest doc_id.

    Copies of frequent texts are removed before the shuffle. Rows repeated with the
    same id and text leave one row. All columns of ``docs`` are returned unchanged.
    """
    rows = staged(docs.select("doc_id", digest(docs["text"]).alias("digest")), "digests")
    winners = frequent_digests(rows).select(F.struct("digest", "keep_id").alias("_winner"))
    keyed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("_row"), digest(docs["text"]).alias("_digest"))
    candidates = keyed.join(F.broadcast(winners), F.col("_digest") == F.col("_winner.digest"), "left").where(
        F.col("_winner").isNull() | F.col("_row.doc_id").eqNullSafe(F.col("_winner.keep_id"))
    )
    latest = Window.partitionBy("_digest").orderBy(F.col("_row.doc_id").desc_nulls_last())
    return candidates.withColumn("_place", F.row_number().over(latest)).where("_place = 1").select("_row.*")
