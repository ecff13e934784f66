"""Documents that hold benchmark items, found by greedy string tiling.

A document is compared with an item only if they share enough runs of ``MIN_TILE`` words to
reach the threshold at all. The comparison then repeatedly marks the longest common run of
words that are still free in both, found by Karp-Rabin hashing, until none of ``MIN_TILE``
words is left. The marked share of the item is its coverage; as tiles may lie in any order, a
reordered passage is caught like the original.

Words are lower-cased and separated by white space and ASCII punctuation. Both tables are read
whole. A bitmap of fixed size (2 MB) of the items' runs keeps most document text out of the
shuffle; runs that pass are joined exactly.

NULL texts have no words; items of fewer than ``MIN_TILE`` words match nothing. Rows without
an id are skipped. Repeated rows are compared like any others and reported once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.blocks import WHITE_SPACE, WORD_BASE, blocks, first_of_row, run_hashes, word_hashes
from tallyhouse.llm.documents import read_documents, stored, text_key, without_rows
from tallyhouse.tables import read_table

MIN_TILE = 5
MIN_COVERAGE = 0.5
FILTER_BITS = 1 << 24

SEPARATORS = WHITE_SPACE.copy()
SEPARATORS[[b for b in range(128) if not chr(b).isalnum()]] = True


def free_runs(words: np.ndarray, free: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the runs of ``size`` words that are all free."""
    taken = np.concatenate([[0], np.cumsum(~free)])
    at = np.flatnonzero(taken[size:] == taken[:-size]) if len(words) >= size else np.zeros(0, np.int64)
    return at, run_hashes(words, at, at + size, WORD_BASE)


def tile_coverage(item: np.ndarray, text: np.ndarray, min_tile: int = MIN_TILE) -> tuple[int, int]:
    """Words of ``item`` covered by tiles shared with ``text``, and the number of tiles."""
    free_item, free_text = np.ones(len(item), bool), np.ones(len(text), bool)
    longest, tiles = min(len(item), len(text)), 0
    while longest >= min_tile:
        # If a run of some length is shared, so are shorter ones: search for the longest.
        low, high = min_tile - 1, longest
        while low < high:
            size = (low + high + 1) // 2
            shared = np.isin(free_runs(item, free_item, size)[1], free_runs(text, free_text, size)[1]).any()
            low, high = (size, high) if shared else (low, size - 1)
        longest = low
        if longest < min_tile:
            break
        at_item, in_item = free_runs(item, free_item, longest)
        places: dict[int, list[int]] = {}
        for at, run in zip(*(x.tolist() for x in free_runs(text, free_text, longest))):
            places.setdefault(run, []).append(at)
        # A place that was passed over is taken for good, so each list is walked only once.
        left = {run: iter(starts) for run, starts in places.items()}
        for at, run in zip(at_item.tolist(), in_item.tolist()):
            if not free_item[at:at + longest].all():
                continue
            for there in left.get(run, ()):
                if free_text[there:there + longest].all():
                    free_item[at:at + longest] = free_text[there:there + longest] = False
                    tiles += 1
                    break
    return int((~free_item).sum()), tiles


def _word_runs(table: DataFrame, keep: np.ndarray | None) -> DataFrame:
    """(id, text_key, words, runs): hashed words and the hashes of their runs.

    With ``keep``, a bitmap of run hashes, other runs are left out, and rows without any; runs
    that a text repeats are then listed once.
    """
    shared = None if keep is None else table.sparkSession.sparkContext.broadcast(keep)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                words, rows = word_hashes(block, SEPARATORS)
                n = max(0, len(words) - MIN_TILE + 1)
                at = np.flatnonzero(rows[:n] == rows[MIN_TILE - 1:]) if n else np.zeros(0, np.int64)
                found, row = run_hashes(words, at, at + MIN_TILE, WORD_BASE), rows[at]
                if shared is not None:
                    cell = (found & np.uint64(FILTER_BITS - 1)).astype(np.int64)
                    hit = (shared.value[cell >> 3] >> (cell & 7).astype(np.uint8)) & 1 == 1
                    found, row = found[hit], row[hit]
                first = first_of_row(rows, len(block.offsets))
                chosen, start = np.unique(row, return_index=True)
                parts = np.split(found, start[1:]) if len(chosen) else []
                if shared is not None:
                    parts = [np.unique(p) for p in parts]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(chosen + block.first)),
                     batch.column("text_key").take(pa.array(chosen + block.first)),
                     pa.array([words[first[r]:first[r + 1]].tobytes() for r in chosen], pa.binary()),
                     pa.array([p.view(np.int64) for p in parts], pa.list_(pa.int64()))],
                    names=["id", "text_key", "words", "runs"])

    return table.mapInArrow(runs, "id long, text_key long, words binary, runs array<long>")


def benchmark_overlap(docs: DataFrame, items: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """(doc_id, text_key, item_id, item_words, covered_words, tiles, coverage) of every document
    and item with a coverage of at least ``min_coverage``.

    ``docs`` needs doc_id and text, ``items`` item_id and text.
    """
    def lower_texts(table: DataFrame, key: str) -> DataFrame:
        return table.select(F.col(key).cast("long").alias("id"), text_key().alias("text_key"),
                            F.lower("text").alias("text")).where(F.col("id").isNotNull())

    items = stored(_word_runs(lower_texts(items, "item_id").distinct(), None).select(
        F.col("id").alias("item_id"), F.col("words").alias("item"), F.col("runs").alias("item_runs")))
    item_runs = items.select("item_id", F.octet_length("item").alias("size"), F.explode("item_runs").alias("run")
                             ).groupBy("item_id", "size", "run").agg(F.count("run").alias("times"))
    cells = item_runs.select(F.col("run").bitwiseAND(FILTER_BITS - 1).cast("int").alias("cell")).distinct()
    keep = np.zeros(FILTER_BITS // 8, np.uint8)
    for cell, in cells.toLocalIterator():
        keep[cell >> 3] |= 1 << (cell & 7)

    found = stored(_word_runs(lower_texts(docs, "doc_id"), keep))
    # Each place of a shared run covers at most MIN_TILE words of the item, also where the item
    # repeats the run; pairs that can't reach the threshold even so are left out.
    reachable = F.sum("times") * MIN_TILE / (F.col("size") / 8)
    pairs = (found.select("id", "text_key", F.explode("runs").alias("run")).join(item_runs, "run")
             .groupBy("id", "text_key", "item_id", "size", "run").agg(F.max("times").alias("times"))
             .groupBy("id", "text_key", "item_id", "size").agg(reachable.alias("reachable"))
             .where(F.col("reachable") >= min_coverage).select("id", "text_key", "item_id"))
    compared = pairs.join(found.select("id", "text_key", "words").distinct(), ["id", "text_key"]).join(
        items.select("item_id", "item"), "item_id").select("id", "text_key", "item_id", "item", "words")

    def tile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, key, item_id, item, words in batch.itertuples(index=False):
                item = np.frombuffer(item, np.uint64)
                rows.append((doc_id, key, item_id, len(item), *tile_coverage(item, np.frombuffer(words, np.uint64))))
            yield pd.DataFrame(rows, columns=["doc_id", "text_key", "item_id", "item_words", "covered_words", "tiles"])

    schema = "doc_id long, text_key long, item_id long, item_words int, covered_words int, tiles int"
    return (compared.mapInPandas(tile, schema)
            .distinct().withColumn("coverage", F.col("covered_words") / F.col("item_words"))
            .where(F.col("coverage") >= min_coverage))


def keep_uncontaminated(docs: DataFrame, items: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """``docs`` without documents that hold a benchmark item, all columns kept."""
    return without_rows(docs, benchmark_overlap(docs, items, min_coverage))


def benchmark_overlap_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds at least half of a benchmark item, with the item."""
    return benchmark_overlap(read_documents(spark, folder), read_table(spark, folder, "benchmark")).drop("text_key")
