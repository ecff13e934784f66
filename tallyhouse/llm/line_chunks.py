"""Removal of multi-line passages that the corpus repeats.

Texts are cut into chunks of lines at places that the lines themselves choose: a rolling hash
covers each line and the one before it, and a chunk starts where that hash is smaller than both
its neighbours. Inserting or deleting lines elsewhere leaves the cuts alone, so a shared passage
falls into the same chunks in every document. A chunk always has two lines or more, unless the
text has only one.

Chunks are counted by hash first. Only those whose hash repeats are compared byte by byte, and
all but the first occurrence (smallest doc_id, then place) are removed.

Only DataFrame functions are used. NULL texts stay NULL and empty ones empty. One-line texts
are never changed. Rows without an id keep all their lines and don't count as occurrences. Rows
that repeat an id with equal text share one fate; with other text they are told apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.documents import read_documents, text_key


def line_chunks(text: Column) -> Column:
    """The text as an array of chunks, each some whole lines; joined by line breaks they give
    the text again."""
    lines = F.split(text, "\n", -1)

    def chunks(lines: Column) -> Column:
        n = F.size(lines)
        pairs = F.zip_with(F.slice(lines, 1, n - 1), F.slice(lines, 2, n - 1), lambda a, b: F.xxhash64(a, b))
        return F.transform(F.array(pairs), lambda h: _cut(lines, h, n))[0]

    return F.when(F.size(lines) < 4, F.array(text)).otherwise(
        F.flatten(F.transform(F.array(lines), chunks)))


def _cut(lines: Column, h: Column, n: Column) -> Column:
    # h[i] covers lines i and i+1 (from 0). A chunk starts at line i+1 if h[i] is a local minimum.
    # Lines 1 and n-1 never start one, so that the first and last chunk have two lines as well.
    inner = F.filter(F.sequence(F.lit(1), n - 3), lambda i: (F.get(h, i) < F.get(h, i - 1)) & (F.get(h, i) <= F.get(h, i + 1)))
    starts = F.concat(F.array(F.lit(0)), F.transform(inner, lambda i: i + 1))
    ends = F.concat(F.transform(inner, lambda i: i + 1), F.array(n))
    return F.zip_with(starts, ends, lambda a, b: F.array_join(F.slice(lines, a + 1, b - a), "\n"))


def repeated_chunks(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, places): chunks that occur earlier in the corpus, by place in order."""
    # Cut and summed up before the chunks become rows, so that no row carries the whole text.
    cut = docs.where(F.col("doc_id").isNotNull()).select(
        "doc_id", text_key().alias("text_key"), line_chunks(F.col("text")).alias("chunks"))
    chunks = (cut.select("doc_id", "text_key", F.posexplode("chunks").alias("at", "chunk"))
              .where(F.instr("chunk", "\n") > 0).withColumn("hash", F.xxhash64("chunk")))
    order = F.struct("doc_id", "text_key", "at")
    # Repeated by hash: narrow rows, combined before the shuffle.
    twice = chunks.groupBy("hash").agg(F.count("hash").alias("n")).where("n > 1").select("hash")
    suspects = chunks.join(twice, "hash")
    firsts = suspects.groupBy("hash", "chunk").agg(F.min(order).alias("first"))
    return (suspects.join(firsts, ["hash", "chunk"]).where(order != F.col("first"))
            .groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set("at")).alias("places")))


def without_places(chunks: Column, places: Column) -> Column:
    """The chunks whose place is not among the sorted ``places``, in one pass over both."""
    steps = F.transform(places, lambda at, i: F.concat(
        F.array_repeat(F.lit(False), at - F.when(i > 0, F.get(places, i - 1) + 1).otherwise(0)), F.array(F.lit(True))))
    # Wrapped in an array so that the flags are made once for a text and not for every chunk.
    return F.flatten(F.transform(F.array(F.flatten(steps)), lambda gone: F.filter(
        chunks, lambda chunk, i: ~F.coalesce(F.get(gone, i), F.lit(False)))))


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated chunks taken out of ``text``, and the columns ``n_chunks`` and
    ``n_removed_chunks`` (which replace columns of those names). All others pass through."""
    places = repeated_chunks(docs).select(F.struct("doc_id", "text_key").alias("key"), "places")
    rows = docs.select(F.struct("*").alias("row"), F.struct("doc_id", text_key().alias("text_key")).alias("key"))
    text = F.col("row.text")
    kept = without_places(line_chunks(text), F.col("places"))
    cleaned = F.when(F.col("places").isNull(), text).otherwise(F.array_join(kept, "\n"))
    counts = ("n_chunks", "n_removed_chunks")
    return rows.join(places, "key", "left").select(
        *(cleaned.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns if c not in counts),
        F.coalesce(F.size(line_chunks(text)), F.lit(0)).alias(counts[0]),
        F.coalesce(F.size("places"), F.lit(0)).alias(counts[1]))


def keep_new_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated chunks taken out of ``text``; those that this leaves empty go. NULL and
    empty texts stay, and all other columns pass through, whatever their names."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    cleaned = remove_repeated_chunks(docs.select("doc_id", "text", F.struct(*others).alias("others")))
    emptied = (F.col("n_removed_chunks") > 0) & (F.coalesce(F.length("text"), F.lit(0)) == 0)
    return cleaned.where(~emptied).select(
        *(F.col("others").getField(c).alias(c) if c in others else c for c in docs.columns))


def line_chunks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the multi-line passages that an earlier one has."""
    return remove_repeated_chunks(read_documents(spark, folder)).select(
        "doc_id", "text", "n_chunks", "n_removed_chunks")
