"""Passages that repeat across a corpus: the first occurrence stays, later ones are removed.

Texts are cut into lines, and lines of several sentences into these, so that a passage is
found inside a longer line too. Each is normalised (A to Z in lower case, white space as
one space) and hashed to 128 bits. Digests are grouped over the whole corpus, and neighbouring lines that occur
elsewhere too are joined into passages. Short passages are left alone, since single
lines often repeat by chance. Of each line in the others, the first occurrence by doc_id
and place stays. Every occurrence is returned with its offsets in the original text.
"""

from __future__ import annotations

import re
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.storage import staged

LINE = re.compile(r"\S[^\n]*?[.!?](?=\s)|\S[^\n]*")  # to the end of a sentence or line
LEAST_WORDS = 30  # of a passage; shorter ones are left alone
LINE_WORDS = 5  # shorter lines and sentences may stand in a passage, but don't count for its length
WORD_CHARACTERS = 10  # a line counts as a word for each so many characters, at least: for scripts without spaces
FREQUENT_SHARE = 2.0**-16  # of all lines; so at most 65,536 digests are broadcast
LINES = "array<struct<line: int, start: int, length: int, words: int, digest: binary>>"
DOCUMENT = ("doc_id", "text_key")


def line_spans(text: str | None) -> list[dict]:
    """Number, start and length (in characters), words and digest of each line or sentence."""
    out = []
    for found in LINE.finditer(text or ""):
        if words := found[0].encode().lower().split():
            digest = blake2b(b" ".join(words), digest_size=16).digest()
            size = max(len(words), len(found[0]) // WORD_CHARACTERS)
            out.append({"line": len(out), "start": found.start(), "length": len(found[0]), "words": size if size >= LINE_WORDS else 0, "digest": digest})
    return out


def lines(text: Column) -> Column:
    """``line_spans`` of whole texts."""
    numbers = [(name, pa.int32()) for name in ("line", "start", "length", "words")]
    kind = pa.list_(pa.struct([*numbers, ("digest", pa.binary())]))

    @F.arrow_udf(LINES)
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array([line_spans(t.as_py()) for t in texts], kind)

    return of_texts(text)


def _with_groups(units: DataFrame, groups: DataFrame, total: int) -> DataFrame:
    """``units`` joined with their digest's row of ``groups``; digests of very many lines are broadcast."""
    often = F.col("copies") >= FREQUENT_SHARE * total
    frequent = F.broadcast(groups.where(often))
    rest = units.join(frequent, "digest", "left_anti").join(groups.where(~often), "digest")
    return units.join(frequent, "digest").unionByName(rest)


def _long_runs(units: DataFrame, least_words: int) -> DataFrame:
    """Lines in runs of neighbours with ``least_words`` words in all; ``run`` numbers a document's runs."""
    run = F.col("line") - F.row_number().over(Window.partitionBy(*DOCUMENT).orderBy("line"))
    words = F.sum("words").over(Window.partitionBy(*DOCUMENT, "run"))
    return units.withColumn("run", run).withColumn("run_words", words).where(F.col("run_words") >= least_words)


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Every occurrence of each repeated passage: doc_id, start, length, words, lines, kept, first_doc_id, first_start, copies, text_key.

    ``kept`` is false for text to remove. A passage whose lines are in part the first
    of their kind gives several rows. ``first_doc_id`` and ``first_start`` name where
    the passage's first line stays, and ``copies`` how often that line occurs in
    passages. ``words`` leaves out lines of fewer than ``LINE_WORDS``. Blank lines don't end a passage. Null ids rank first. Rows repeated with
    the same id and text are one document: their lines don't repeat each other. Null
    and empty texts have no lines. Other columns of ``docs`` are ignored.
    """
    found = docs.select(docs["doc_id"], F.xxhash64(docs["text"]).alias("text_key"), F.explode(lines(docs["text"])).alias("l"))
    units = staged(found.select(*DOCUMENT, "l.*"), "lines")
    total = units.count()
    place = F.struct("doc_id", "start", "text_key")
    groups = lambda rows: rows.groupBy("digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    repeated = _with_groups(units, groups(units), total).drop("first", "copies").dropDuplicates([*DOCUMENT, "line"])
    likely = staged(_long_runs(repeated, least_words).drop("run", "run_words"), "passages")  # others may hold no copy of their lines
    passages = _long_runs(_with_groups(likely, groups(likely), total), least_words).withColumn("kept", place.eqNullSafe(F.col("first")))
    part = F.col("line") - F.row_number().over(Window.partitionBy(*DOCUMENT, "kept").orderBy("line"))
    at_start = lambda c: F.min_by(c, "line")
    return (
        passages.withColumn("part", part)
        .groupBy(*DOCUMENT, "run", "kept", "part")
        .agg(
            F.min("start").alias("start"),
            (F.max(F.col("start") + F.col("length")) - F.min("start")).alias("length"),
            F.sum("words").alias("words"),
            F.count(F.lit(1)).alias("lines"),
            at_start("first.doc_id").alias("first_doc_id"),
            at_start("first.start").alias("first_start"),
            at_start("copies").alias("copies"),
        )
        .select("doc_id", "start", "length", "words", "lines", "kept", "first_doc_id", "first_start", "copies", "text_key")
    )


def without_repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with the passages that aren't ``kept`` cut from ``text``; other columns are unchanged."""
    spans = repeated_passages(docs, least_words).where("not kept").groupBy(*DOCUMENT)
    cut = spans.agg(F.array_sort(F.collect_set(F.struct("start", "length"))).alias("_cut"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("_row"))
    same = F.col("_row.doc_id").eqNullSafe(cut["doc_id"]) & (F.xxhash64("_row.text") == cut["text_key"])

    @F.arrow_udf("string")
    def remaining(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        return pa.array([_without(t, c) for t, c in zip(texts.to_pylist(), cuts.to_pylist())], pa.string())

    kept = rows.join(cut, same, "left").select("_row", remaining(F.col("_row.text"), F.col("_cut")).alias("_text"))
    return kept.select(*[F.col("_text" if c == "text" else f"_row.{c}").alias(c) for c in docs.columns])


def _without(text: str | None, cuts: list[dict] | None) -> str | None:
    """``text`` without the given passages and the space or line break after each."""
    if not text or not cuts:
        return text
    kept, at = [], 0
    for cut in cuts:
        kept.append(text[at : cut["start"]])
        at = cut["start"] + cut["length"] + 1
    out = "".join(kept) + text[at:]
    return out if at <= len(text) else out.removesuffix("\n")
