"""Removal of word passages that an earlier document already has.

A window is ``WINDOW`` consecutive words of one document. Every word covered by a window
that also starts in a document with a smaller id is removed. Three passes find them:

1. *Sketch.* Every window is filed under the smallest hash among its short word runs, so
   neighbouring windows share a key and equal windows always have equal keys. Each partition
   counts its keys in a count-min sketch and the sketches are added up. The sum never
   counts a window too low.
2. *Exact groups.* Only windows estimated to occur twice are grouped, by a 128-bit
   signature of their words, to find the smallest document id of each.
3. *Cut.* Documents drop the words covered by windows that an earlier document has.

The merged sketch has a fixed size (``2 * CELLS`` bits, 16 MB), the only thing broadcast.
A corpus with more windows than it can tell apart sends more of them to the exact pass;
the result is the same.

NULL texts have no words. Rows without an id are neither earlier nor later than others and
stay whole. Rows that repeat an id are judged each by its own text and never against each
other. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.blocks import (
    WORD_BASE, Block, blocks, first_of_row, later_than_first, packed, run_hashes, sliding_min,
    unpacked, word_hashes,
)
from tallyhouse.llm.documents import read_documents, text_key
from tallyhouse.llm.sketch import merged_sketch

WINDOW = 50
RUN = 8
CELLS = 1 << 26
RUN_WINDOWS = 1 << 20
BUCKET_BYTES = 4 << 20
SECOND_BASE = 0xA0761D6478BD642F


class Windows:
    """All windows of one block: row, first word within the row's text, and sketch key."""

    def __init__(self, block: Block, length: int):
        self.words, rows = word_hashes(block)
        n = max(0, len(self.words) - length + 1)
        self.at = np.flatnonzero(rows[:n] == rows[length - 1:]) if n else np.zeros(0, np.int64)
        self.row = rows[self.at]
        self.word = self.at - first_of_row(rows, len(block.offsets) - 1)[self.row]
        self.length = length
        run = min(RUN, length)
        if len(self.at):
            i = np.arange(len(self.words) - run + 1)
            short = run_hashes(self.words, i, i + run, WORD_BASE)
            self.key = sliding_min(short, length - run + 1)[self.at]
        else:
            self.key = np.zeros(0, np.uint64)

    def signatures(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = self.at[chosen]
        return tuple(run_hashes(self.words, at, at + self.length, base).view(np.int64)
                     for base in (WORD_BASE, SECOND_BASE))


def window_keys(length: int) -> Callable[[Block], np.ndarray]:
    """The sketch keys of a block, one for each stretch of windows that share it."""

    def keys(block: Block) -> np.ndarray:
        w = Windows(block, length)
        new = np.ones(len(w.key), bool)
        new[1:] = (w.key[1:] != w.key[:-1]) | (w.row[1:] != w.row[:-1])
        return w.key[new]

    return keys


def repeated_starts(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, text_key, starts): first words of windows that an earlier document has.

    Windows travel as packed arrays, to buckets by signature. Of equal windows in one task only
    the earliest document's travel and the others are settled there, so a passage that a third
    of the corpus shares reaches its bucket once from each task.
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    sketch = docs.sparkSession.sparkContext.broadcast(merged_sketch(docs, window_keys(length), CELLS))
    buckets = max(1, -(-(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES))
    names = ["a", "b", "doc_id", "text_key", "word"]

    def rows(columns: list[np.ndarray], bucket: np.ndarray, settled: bool) -> Iterator[pa.RecordBatch]:
        order = np.argsort(bucket, kind="stable")
        edges = np.flatnonzero(np.diff(bucket[order])) + 1
        parts = [p for p in np.split(order, edges) if len(p)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([bucket[p[0]] for p in parts], pa.int64()), pa.array([settled] * len(parts), pa.bool_()),
             *(pa.array([packed(c[p]) if len(c) else b"" for p in parts], pa.binary()) for c in columns)],
            names=["bucket", "settled", *names])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0

        def run() -> Iterator[pa.RecordBatch]:
            columns = [np.concatenate(c) for c in zip(*waiting)]
            bucket = (columns[0].view(np.uint64) % np.uint64(buckets)).astype(np.int64)
            later = later_than_first(columns[:2], columns[2])
            yield from rows([c[~later] for c in columns], bucket[~later], False)
            done = [c[later] for c in columns]
            yield from rows([c[:0] for c in done[:2]] + done[2:], done[2] % buckets, True)

        for batch in batches:
            ids, keys = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "text_key"))
            for block in blocks(batch.column("text")):
                w = Windows(block, length)
                chosen = np.flatnonzero(sketch.value.maybe_repeated(w.key))
                row = w.row[chosen] + block.first
                waiting.append((*w.signatures(chosen), ids[row], keys[row], w.word[chosen]))
                n += len(chosen)
                if n >= RUN_WINDOWS:
                    yield from run()
                    waiting, n = [], 0
        if n:
            yield from run()

    def compare(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def marks(columns: list[np.ndarray]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names[2:])

        open_windows = []
        for batch in batches:
            for row in batch.select(["settled", *names]).to_pylist():
                columns = [unpacked(row[c], "i8") for c in names]
                if row["settled"]:
                    yield marks(columns[2:])
                else:
                    open_windows.append(columns)
        if open_windows:
            columns = [np.concatenate(c) for c in zip(*open_windows)]
            later = later_than_first(columns[:2], columns[2])
            yield marks([c[later] for c in columns[2:]])

    return (docs.mapInArrow(send, "bucket long, settled boolean, " + ", ".join(f"{c} binary" for c in names))
            .groupBy("bucket").applyInArrow(compare, "doc_id long, text_key long, word long")
            .groupBy("doc_id", "text_key").agg(F.collect_list("word").alias("starts")))


def cut_words(text: bytes, starts: np.ndarray | None, length: int) -> tuple[int, list[bytes]]:
    """The number of words of a text and those left without the given windows."""
    words = text.split()
    if starts is None or not len(starts):
        return len(words), words
    edge = np.zeros(len(words) + 1, np.int32)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + length, -1)
    covered = np.cumsum(edge[:-1]) > 0
    return len(words), [words[i] for i in np.flatnonzero(~covered).tolist()]


def remove_repeated_passages(docs: DataFrame, length: int = WINDOW) -> DataFrame:
    """Per document: doc_id, n_words, n_removed, kept_text (kept words joined by a space).

    ``docs`` needs ``doc_id`` (an integer) and ``text``; other columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = batch.column("starts")
            for block in blocks(batch.column("text")):
                n, removed, kept = [], [], []
                for row, text in enumerate(block.texts(), block.first):
                    at = starts[row].values
                    total, left = cut_words(text, None if at is None else at.to_numpy(), length)
                    n.append(total)
                    removed.append(total - len(left))
                    kept.append(b" ".join(left))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, block.last - block.first),
                     pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(kept, pa.binary()).cast(pa.string())],
                    names=["doc_id", "n_words", "n_removed", "kept_text"])

    return (docs.join(repeated_starts(docs, length), ["doc_id", "text_key"], "left")
            .select("doc_id", "text", "starts")
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text string"))


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words removed as repeated passages, and a digest of what stays."""
    return remove_repeated_passages(read_documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
