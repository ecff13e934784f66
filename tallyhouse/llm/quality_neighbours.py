"""Text quality by a vote of the nearest labelled documents.

Documents become latent-semantic vectors: counts of hashed byte pairs, and of words that
repeat, are weighted by rarity and projected on the leading singular vectors of the labelled
sample. Every document is compared by cosine with every labelled vector, block by block, and
the ``NEIGHBOURS`` nearest vote for their label, weighted by a power of their similarity.

The labelled sample is bounded: at most ``LABELLED_PER_CLASS`` documents of each class, so the
broadcast vectors take a few MB at any corpus size. All documents are scored, by whole text.

NULL and empty texts score 0. Labels of unknown documents, NULL labels and repeated labels that
disagree are handled row by row: NULL is skipped, the others vote as they stand. Without any
label (or an empty table) every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.blocks import Block, blocks, word_hashes
from tallyhouse.llm.documents import read_documents, stored
from tallyhouse.tables import read_table

PAIR_TERMS = 1024
REPEAT_TERMS = 3
TERMS = PAIR_TERMS + REPEAT_TERMS
DIMENSIONS = 64
LABELLED_PER_CLASS = 2500
NEIGHBOURS = 15
SHARPNESS = 8
THRESHOLD = 0.3

PAIR_TERM = ((np.arange(1 << 16, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(54)).astype(np.int64)


def term_weights(block: Block) -> np.ndarray:
    """One row per text: square roots of its term shares (all zero for an empty text)."""
    n = len(block.offsets) - 1
    counts = np.zeros((n, TERMS), np.float32)
    data, sizes = block.data.astype(np.int64), np.diff(block.offsets)
    if len(data) > 1:
        row = np.repeat(np.arange(n), sizes)
        inside = row[1:] == row[:-1]
        terms = PAIR_TERM[data[:-1] << 8 | data[1:]]
        counts[:, :PAIR_TERMS] = np.bincount(
            (row[:-1] * PAIR_TERMS + terms)[inside], minlength=n * PAIR_TERMS).reshape(n, PAIR_TERMS)
        counts /= np.maximum(sizes, 1)[:, None]
        words, rows = word_hashes(block)
        total = np.maximum(np.bincount(rows, minlength=n), 1)
        for k in range(1, REPEAT_TERMS + 1):
            same = (words[k:] == words[:-k]) & (rows[k:] == rows[:-k])
            counts[:, PAIR_TERMS + k - 1] = np.bincount(rows[k:][same], minlength=n) / total
    return np.sqrt(counts)


@dataclass(frozen=True)
class NeighbourModel:
    """Term rarities, the latent projection, and the labelled vectors with their labels."""

    rarity: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @staticmethod
    def fit(terms: np.ndarray, labels: np.ndarray) -> NeighbourModel:
        rarity = np.log((1 + len(terms)) / (1 + (terms > 0).sum(axis=0))).astype(np.float32) + 1
        weighted = terms * rarity
        _, basis = np.linalg.eigh(weighted.T @ weighted)
        projection = basis[:, ::-1][:, :DIMENSIONS].astype(np.float32)
        return NeighbourModel(rarity, projection, _unit(weighted @ projection), labels.astype(np.float32))

    def scores(self, terms: np.ndarray) -> np.ndarray:
        if not len(self.labels):
            return np.zeros(len(terms))
        cosine = _unit((terms * self.rarity) @ self.projection) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosine, near, axis=1), 0).astype(np.float64) ** SHARPNESS
        total = weight.sum(axis=1)
        vote = (weight * self.labels[near]).sum(axis=1) / np.where(total > 0, total, 1)
        return np.where(terms.any(axis=1), np.clip(vote, 0, 1), 0.0)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> NeighbourModel:
    """Fit on a bounded sample of ``labels`` (doc_id, quality 0 or 1), even over the ids."""
    order = [F.xxhash64("labelled_id"), F.col("labelled_id")]
    labels = labels.select(F.col("doc_id").alias("labelled_id"), F.col("quality").cast("int")).dropna()
    chosen = stored(labels.where("quality = 1").orderBy(*order).limit(LABELLED_PER_CLASS).unionByName(
        labels.where("quality = 0").orderBy(*order).limit(LABELLED_PER_CLASS)))

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                rows = term_weights(block).astype(np.float16)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("labelled_id").slice(block.first, len(rows)),
                     batch.column("quality").slice(block.first, len(rows)),
                     pa.array([r.tobytes() for r in rows], pa.binary())],
                    names=["labelled_id", "quality", "terms"])

    # The sample has a few thousand narrow rows whatever the corpus.
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")).select(
        "labelled_id", "quality", "text").mapInArrow(terms, "labelled_id long, quality int, terms binary")
    rows = sorted(found.collect())
    matrix = np.frombuffer(b"".join(r[2] for r in rows), np.float16).reshape(-1, TERMS).astype(np.float32)
    return NeighbourModel.fit(matrix, np.array([r[1] for r in rows]))


def score_quality(docs: DataFrame, model: NeighbourModel) -> DataFrame:
    """(doc_id, score) of every row of ``docs``: 0 to 1, higher for better text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                found = shared.value.scores(term_weights(block))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, len(found)), pa.array(found)],
                    names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def keep_good_documents(docs: DataFrame, model: NeighbourModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score ``threshold`` or more."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                good = shared.value.scores(term_weights(block)) >= threshold
                yield batch.slice(block.first, len(good)).filter(pa.array(good))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of all ids that never teaches the model."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def quality_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and prediction of every document; a fifth of the labels is held out."""
    docs = read_documents(spark, folder)
    labels = read_table(spark, folder, "labels").where(~held_out())
    return score_quality(docs, fit_quality_model(docs, labels)).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
