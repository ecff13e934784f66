"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint has a bit set where more than half of the document's word shingles have it
set in their hash. Documents link when their fingerprints differ in at most ``MAX_BITS``
bits, and a component is everything reachable over links.

Equal fingerprints are collapsed first, so a large group of copies costs one row. The
distinct fingerprints are then dealt to shards by a vantage-point tree: each inner node
sends a fingerprint inward or outward by its Hamming distance to the node's vantage point.
One that lies within ``MAX_BITS`` inside a boundary is also sent across as a question, so
every linked pair meets in exactly one shard. Within a shard the same tree goes on, pruning
branches by the triangle inequality, down to blocks that are compared outright. A shard
reports a spanning set of its links and never all pairs.

The tree is shaped by a bounded sample (``SHAPE_SAMPLE`` fingerprints); the sample decides how
even the shards are, never which links are found.

NULL and empty texts have fingerprint zero and link like any other. Rows without an id take
part, and get the smallest id reachable (NULL if there is none). Repeated rows are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.blocks import blocks
from tallyhouse.llm.components import component_labels
from tallyhouse.llm.documents import read_documents, stored, text_key, without_rows

SHINGLE_WORDS = 3
MAX_BITS = 2
SHAPE_SAMPLE = 1 << 16
SHARD_ROWS = 1 << 14
SHARD_WORK = 1 << 30
BLOCK_PAIRS = 1 << 20
SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text, A-Z lower-cased, as an unsigned integer."""
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_key, fingerprint) with the fingerprint as a signed 64-bit integer."""

    def of_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text, shingle_words)
                      for block in blocks(batch.column("text")) for text in block.texts()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"),
                 pa.array(np.array(prints, np.uint64).view(np.int64))],
                names=["doc_id", "text_key", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), "text").mapInArrow(
        of_batch, "doc_id long, text_key long, fingerprint long")


def distance(points: np.ndarray, centre: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ centre).astype(np.int16)


class Tree:
    """The upper vantage-point tree: inner nodes hold (point, radius), leaves are shards."""

    def __init__(self, sample: np.ndarray, leaves: int):
        self.leaves = 0
        self.root = self._grow(np.unique(sample), leaves)

    def _grow(self, sample: np.ndarray, leaves: int):
        if leaves > 1 and len(sample) > 1:
            centre = sample[len(sample) // 2]
            far = distance(sample, centre)
            radius = int(np.median(far))
            inner = far <= radius
            if 0 < inner.sum() < len(sample):
                return (centre, radius, self._grow(sample[inner], leaves // 2),
                        self._grow(sample[~inner], leaves - leaves // 2))
        self.leaves += 1
        return self.leaves - 1

    def deal(self, points: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray, bool]]:
        """(shard, positions, home): where each point lives and which other shards it asks."""
        todo = [(self.root, np.arange(len(points)), True)]
        while todo:
            node, at, home = todo.pop()
            if not len(at):
                continue
            if isinstance(node, int):
                yield node, at, home
                continue
            centre, radius, inner, outer = node
            far = distance(points[at], centre)
            if home:
                todo += [(inner, at[far <= radius], True), (outer, at[far > radius], True),
                         (outer, at[(far <= radius) & (far + reach > radius)], False)]
            else:
                todo += [(inner, at[far - reach <= radius], False), (outer, at[far + reach > radius], False)]


def close_pairs(home: np.ndarray, ask: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j) with ``home[i]`` and ``ask[j]`` within ``reach`` bits, block by block."""
    todo = [(np.arange(len(home)), np.arange(len(ask)))]
    while todo:
        h, a = todo.pop()
        if not len(h) or not len(a):
            continue
        if len(h) * len(a) > BLOCK_PAIRS:
            centre = home[h[len(h) // 2]]
            far_h, far_a = distance(home[h], centre), distance(ask[a], centre)
            radius = int(np.median(far_h))
            parts = [(h[far_h <= radius], a[far_a - reach <= radius]),
                     (h[far_h > radius], a[far_a + reach > radius])]
            if sum(len(x) * len(y) for x, y in parts) < 0.9 * len(h) * len(a):
                todo += parts
                continue
        step = max(1, BLOCK_PAIRS // len(h))
        for i in range(0, len(a), step):
            near = np.bitwise_count(home[h][:, None] ^ ask[a[i:i + step]][None, :]) <= reach
            x, y = np.nonzero(near)
            yield h[x], a[i + y]


def spanning_links(home: np.ndarray, ask: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what all close pairs connect, at most one for each point."""
    nodes, place = np.unique(np.concatenate([home, ask]), return_inverse=True)
    at_home, at_ask = place[:len(home)], place[len(home):]
    label = np.arange(len(nodes))
    for i, j in close_pairs(home, ask, reach):
        x, y = at_home[i], at_ask[j]
        while len(x):
            a, b = label[x], label[y]
            split = a != b
            x, y, a, b = x[split], y[split], a[split], b[split]
            np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
            while (label[label] != label).any():
                label = label[label]
    linked = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[linked], nodes[label[linked]]


def fingerprint_links(distinct: DataFrame, n: int, reach: int) -> DataFrame:
    """(a, b) links that connect every two of ``n`` distinct fingerprints within ``reach`` bits."""
    shape = distinct.select("fingerprint").orderBy(F.xxhash64("fingerprint")).limit(SHAPE_SAMPLE)
    sample = np.array([r[0] for r in shape.collect()], np.int64).view(np.uint64)
    tree = Tree(sample, min(SHAPE_SAMPLE // 16, max(1, -(-n // SHARD_ROWS))))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column("fingerprint").to_numpy().view(np.uint64)
            for shard, at, home in tree.deal(points, reach):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), shard, np.int32)), pa.array(points[at].view(np.int64)),
                     pa.array(np.full(len(at), home))], names=["shard", "fingerprint", "home"])

    dealt = stored(distinct.select("fingerprint").mapInArrow(deal, "shard int, fingerprint long, home boolean"))
    # A shard that many fingerprints crowd into is shared out: each part compares some of the
    # points with all points at home there. There are at most SHAPE_SAMPLE / 16 shards to list.
    sizes = dealt.groupBy("shard").agg(F.count("shard").alias("n"), F.count_if("home").alias("homes"))
    parts = sizes.select("shard", F.ceil(F.col("n") * F.col("homes") / SHARD_WORK).cast("int").alias("parts"))
    dealt = dealt.join(F.broadcast(parts), "shard")
    rows = dealt.select(
        "shard", "fingerprint", F.pmod(F.xxhash64("fingerprint"), "parts").cast("int").alias("part"),
        F.lit(False).alias("home")).unionByName(dealt.where("home").select(
            "shard", "fingerprint", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "home"))

    def link(part: pd.DataFrame) -> pd.DataFrame:
        points, home = part["fingerprint"].to_numpy().view(np.uint64), part["home"].to_numpy()
        a, b = spanning_links(points[home], points[~home], reach)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return rows.groupBy("shard", "part").applyInPandas(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per document: doc_id, text_key, fingerprint (signed 64-bit) and component_id, the
    smallest doc_id reachable.

    ``docs`` needs ``doc_id`` (an integer) and ``text``; other columns are not read.
    """
    prints = stored(fingerprints(docs, shingle_words))
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    labels = component_labels(fingerprint_links(distinct, distinct.count(), max_bits))
    member = distinct.join(labels, distinct.fingerprint == labels.node, "left").select(
        "fingerprint", "least", F.coalesce("label", "fingerprint").alias("label"))
    smallest = member.groupBy("label").agg(F.min("least").alias("component_id"))
    return prints.join(member.join(smallest, "label").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "text_key", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` without the near-duplicates of documents with a smaller id, all columns kept.

    Rows without an id stay. Rows that repeat both id and text share one fate.
    """
    return without_rows(docs, near_duplicates(docs, shingle_words, max_bits).where("doc_id != component_id"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint as 16 hexadecimal digits and its component."""
    return near_duplicates(read_documents(spark, folder)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
