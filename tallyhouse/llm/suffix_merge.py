"""Removal of byte passages that an earlier document already has, by merging sorted suffixes.

Every byte covered by a ``LENGTH``-byte string that also starts in a document with a smaller id
is removed. Sorting all suffixes of a corpus would move many times its size, so only suffixes at
*anchors* are sorted: positions whose short gram has the smallest hash within some string of
``LENGTH`` bytes. Equal strings have equal anchors, so every repeated string is found through
the suffix at its anchor, taken together with the few bytes before it.

1. A merged sketch of all anchor grams tells which can be repeated at all.
2. Tasks sort the suffixes at those anchors and send them as front-coded runs (each suffix as
   the length of the prefix shared with the one before it, and the rest). Equal suffixes within
   a run travel once: the other documents' strings are settled on the spot.
3. Runs are merged by a loser tree that remembers the prefix each suffix shares with the last
   one out, and compares only bytes behind it.
4. The prefixes that neighbours share in merged order tell which suffixes agree from the anchor
   on; of those, only the bytes before the anchor are still compared. Strings that start in an
   earlier document are marked.

The only thing broadcast is the sketch of fixed size (``CELLS / 4`` bytes, 64 MB).

NULL texts are empty. Rows without an id are neither earlier nor later than others and stay
whole. Rows that repeat an id are judged each by its own text and never against each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.blocks import (
    BYTE_BASE, BYTE_VALUES, Block, blocks, later_than_first, packed, run_hashes, sliding_min, unpacked,
)
from tallyhouse.llm.documents import read_documents, text_key
from tallyhouse.llm.sketch import merged_sketch

LENGTH = 50
GRAM = 20
BEFORE = LENGTH - GRAM
CONTEXT = BEFORE + LENGTH
CELLS = 1 << 28
RUN_SUFFIXES = 100_000
PIECE_BYTES = 1 << 18
BUCKET_BYTES = 4 << 20
COMPARE_SUFFIXES = 20_000

# A suffix is stored as the LENGTH bytes from its anchor on, the BEFORE bytes before it from
# right to left, and how many of either lie within the document.
WIDTH = CONTEXT + 2
SUFFIX_ORDER = np.concatenate([np.arange(BEFORE, CONTEXT), np.arange(BEFORE)[::-1]])

MARK = ["doc_id", "text_key", "begin", "end"]


def anchors(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Positions and gram hashes of all anchors of a block. Long texts are searched in overlapping
    pieces, since anchors depend on nearby bytes only."""
    at, grams = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for begin in range(0, len(block.data), PIECE_BYTES):
        low, high = max(0, begin - 2 * LENGTH), begin + PIECE_BYTES + 2 * LENGTH
        data = block.data[low:high]
        found, gram = _piece_anchors(Block(0, 0, data, np.clip(block.offsets - low, 0, len(data))))
        own = (found >= begin - low) & (found < begin - low + PIECE_BYTES)
        at.append(found[own] + low)
        grams.append(gram[own])
    return np.concatenate(at), np.concatenate(grams)


def _piece_anchors(block: Block) -> tuple[np.ndarray, np.ndarray]:
    n = len(block.data)
    if n < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.arange(n - GRAM + 1)
    gram = run_hashes(BYTE_VALUES[block.data], at, at + GRAM, BYTE_BASE)
    least = sliding_min(gram, BEFORE + 1)
    row = np.repeat(np.arange(len(block.offsets) - 1), np.diff(block.offsets))
    least[row[:n - LENGTH + 1] != row[LENGTH - 1:]] = 0
    # A gram is an anchor if it is the least of some string around it, so if the largest of the
    # strings' least values is its own.
    around = np.concatenate([np.zeros(BEFORE, np.uint64), least, np.zeros(BEFORE, np.uint64)])
    chosen = np.flatnonzero((~sliding_min(~around, BEFORE + 1) == gram) & (gram > 0))
    return chosen, gram[chosen]


def suffixes(block: Block, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stored form of the suffixes at ``at``, one per row, and the texts they are from."""
    row = block.row_of(at)
    before = np.minimum(at - block.offsets[row], BEFORE)
    behind = np.minimum(block.offsets[row + 1] - at, LENGTH)
    padded = np.concatenate([np.zeros(BEFORE, np.uint8), block.data, np.zeros(LENGTH, np.uint8)])
    around = np.lib.stride_tricks.sliding_window_view(padded, CONTEXT)[at]
    place = np.arange(CONTEXT)
    around = np.where((place >= BEFORE - before[:, None]) & (place < BEFORE + behind[:, None]), around, 0)
    return np.column_stack([around[:, SUFFIX_ORDER], before.astype(np.uint8), behind.astype(np.uint8)]), row


def shared_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two suffixes that agree up to ``known``."""
    if a == b:
        return len(a)
    while a[known] == b[known]:
        known += 1
    return known


def front_coded(sorted_suffixes: list[bytes]) -> tuple[bytes, bytes]:
    """Shared prefix lengths (one byte each) and the compressed rests of sorted suffixes."""
    shared = [0, *(shared_prefix(a, b, 0) for a, b in zip(sorted_suffixes, sorted_suffixes[1:]))]
    rests = b"".join(s[k:] for s, k in zip(sorted_suffixes, shared))
    return bytes(shared), pa.compress(rests, codec="zstd", asbytes=True)


def decoded(shared: bytes, rests: bytes) -> Iterator[tuple[int, bytes]]:
    """The suffixes of a front-coded run with the prefix length shared with the one before."""
    rests = pa.decompress(rests, WIDTH * len(shared) - sum(shared), codec="zstd", asbytes=True)
    last, at = b"", 0
    for k in shared:
        end = at + WIDTH - k
        last, at = last[:k] + rests[at:end], end
        yield k, last


def merge_runs(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, int, bytes]]:
    """Merge sorted runs by a loser tree: (run, prefix shared with the last one out, suffix).

    Every waiting suffix knows how long a prefix it shares with the last suffix that left. Of
    two, the one that shares more comes first; only a tie needs their bytes, behind that prefix.
    """
    size = 1
    while size < len(runs):
        size *= 2
    done = (-1, b"")
    heads = [next(run, done) for run in runs] + [done] * (size - len(runs))
    known, text = [h[0] for h in heads], [h[1] for h in heads]

    def play(a: int, b: int) -> tuple[int, int]:
        """(winner, loser); the loser then knows the prefix that it shares with the winner."""
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        if known[a] < 0:
            return a, b
        k = shared_prefix(text[a], text[b], known[a])
        a, b = (a, b) if text[a] <= text[b] else (b, a)
        known[b] = k
        return a, b

    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    first = winners[1]
    while known[first] >= 0:
        yield first, known[first], text[first]
        known[first], text[first] = next(runs[first], done)
        node = (size + first) // 2
        while node:
            other = losers[node]
            if known[first] > known[other]:
                pass
            elif known[first] < known[other]:
                first, losers[node] = other, first
            else:
                first, losers[node] = play(first, other)
            node //= 2


def earlier_strings(stored: np.ndarray, shared: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """For each suffix, which strings around its anchor also start in an earlier document.

    The suffixes are in merged order, each with the prefix length ``shared`` with the one before.
    Column ``k`` stands for the string that starts ``k`` bytes before the anchor.
    """
    n, whole = len(stored), whole_strings(stored)
    before = np.ascontiguousarray(stored[:, LENGTH:CONTEXT])
    order = np.argsort(before.view(f"S{BEFORE}").ravel(), kind="stable")
    differs = before[order[1:]] != before[order[:-1]]
    same = np.where(differs.any(axis=1), differs.argmax(axis=1), BEFORE)
    later, left = np.zeros(whole.shape, bool), np.zeros(n, np.int64)
    for k in range(BEFORE + 1):
        # Equal from the anchor on: no shorter prefix in between. Equal before it: likewise there.
        right = np.cumsum(shared < LENGTH - k)
        left[order[1:]] = np.cumsum(same < k)
        rows = np.flatnonzero(whole[:, k])
        later[rows, k] = later_than_first([right[rows] * n + left[rows]], doc_ids[rows])
    return later


def whole_strings(stored: np.ndarray) -> np.ndarray:
    """Which strings around each suffix's anchor lie within the document."""
    steps = np.arange(BEFORE + 1)
    return (steps <= stored[:, CONTEXT:CONTEXT + 1]) & (LENGTH - steps <= stored[:, CONTEXT + 1:])


def marked(rows: np.ndarray, strings: np.ndarray) -> np.ndarray:
    """(doc_id, text_key, begin, end) of the bytes that each suffix's chosen strings cover.

    All of them hold the anchor gram, so together they cover one stretch.
    """
    some = strings.any(axis=1)
    rows, strings = rows[some], strings[some]
    begin = rows[:, 2] - (BEFORE - strings[:, ::-1].argmax(axis=1))
    return np.column_stack([rows[:, :2], begin, rows[:, 2] - strings.argmax(axis=1) + LENGTH])


def sorted_runs(stored: np.ndarray, rows: np.ndarray, grams: np.ndarray,
                buckets: int) -> Iterator[tuple[int, bytes, bytes, bytes]]:
    """(bucket, shared prefixes, rests, rows) of one task's suffixes; a bucket gets all suffixes
    with one anchor gram. Without prefixes the rows are marks that need no merging."""
    bucket = (grams % np.uint64(buckets)).astype(np.int64)
    # The last byte of a stored suffix is never 0, so numpy's strings keep them whole.
    texts = np.ascontiguousarray(stored).view(f"S{WIDTH}").ravel()
    by_text = np.argsort(texts, kind="stable")
    order = by_text[np.argsort(bucket[by_text], kind="stable")]
    # Equal suffixes of one run: only the earliest document's go on, the others are settled.
    new = np.ones(len(order), bool)
    new[1:] = (stored[order[1:]] != stored[order[:-1]]).any(axis=1)
    heads = np.flatnonzero(new)
    docs = rows[order, 0]
    least = np.repeat(np.minimum.reduceat(docs, heads), np.diff(np.append(heads, len(order))))
    settled, order = order[docs > least], order[docs == least]
    if len(settled):
        yield int(bucket[settled[0]]), b"", b"", packed(marked(rows[settled], whole_strings(stored[settled])))
    edges = np.flatnonzero(np.diff(bucket[order])) + 1
    for part in np.split(order, edges):
        yield int(bucket[part[0]]), *front_coded(texts[part].tolist()), packed(rows[part])


def merged_marks(runs: list[tuple[bytes, bytes, np.ndarray]]) -> Iterator[np.ndarray]:
    """Merge one bucket's runs and mark strings that start in an earlier document.

    Of equal suffixes only the earliest document's wait for the comparison of their anchor gram;
    later ones are repeated as a whole."""
    if not runs:
        return
    rows = np.concatenate([r for _, _, r in runs])
    docs = rows[:, 0]
    place = np.cumsum([0, *(len(r) for _, _, r in runs)]).tolist()
    waiting, settled, group, least = [], [], 0, 0

    def columns(found: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        members, shared, texts = zip(*found)
        return rows[list(members)], np.array(shared), np.frombuffer(b"".join(texts), np.uint8).reshape(-1, WIDTH)

    def compare() -> np.ndarray:
        members, shared, stored = columns(waiting)
        return marked(members, earlier_strings(stored, shared, members[:, 0]))

    def settle() -> np.ndarray:
        members, _, stored = columns(settled)
        return marked(members, whole_strings(stored))

    for run, shared, text in merge_runs([decoded(a, b) for a, b, _ in runs]):
        row = place[run]
        place[run] += 1
        if shared == WIDTH and docs[row] > least:
            settled.append((row, shared, text))
            if len(settled) >= COMPARE_SUFFIXES:
                yield settle()
                settled.clear()
            continue
        least = docs[row]
        if shared < GRAM:
            if len(waiting) - group == 1:  # nothing else has this anchor gram
                waiting.pop()
            if len(waiting) >= COMPARE_SUFFIXES:
                yield compare()
                waiting.clear()
            group = len(waiting)
        waiting.append((row, shared, text))
    if len(waiting) > 1:
        yield compare()
    if settled:
        yield settle()


def repeated_strings(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, marks): stretches of strings that an earlier document has."""
    docs = docs.where(F.col("doc_id").isNotNull())
    sketch = docs.sparkSession.sparkContext.broadcast(merged_sketch(docs, lambda b: anchors(b)[1], CELLS))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-size // BUCKET_BYTES))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0

        def runs() -> pa.RecordBatch:
            columns = zip(*sorted_runs(*(np.concatenate(x) for x in zip(*waiting)), buckets))
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.binary(), pa.binary()))],
                names=["bucket", "shared", "rests", "rows"])

        for batch in batches:
            ids, keys = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "text_key"))
            for block in blocks(batch.column("text")):
                at, grams = anchors(block)
                hit = sketch.value.maybe_repeated(grams)
                at, grams = at[hit], grams[hit]
                for i in range(0, len(at), RUN_SUFFIXES):
                    part = at[i:i + RUN_SUFFIXES]
                    stored, row = suffixes(block, part)
                    source = row + block.first
                    rows = np.column_stack([ids[source], keys[source], part - block.offsets[row]])
                    waiting.append((stored, rows, grams[i:i + RUN_SUFFIXES]))
                    n += len(part)
                    if n >= RUN_SUFFIXES:
                        yield runs()
                        waiting, n = [], 0
        if n:
            yield runs()

    def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(marks: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in marks.T], names=MARK)

        runs = []
        for batch in batches:
            for shared, rests, rows in zip(*(batch.column(c).to_pylist() for c in ("shared", "rests", "rows"))):
                if shared:
                    runs.append((shared, rests, unpacked(rows, "i8").reshape(-1, 3)))
                else:
                    yield batch_of(unpacked(rows, "i8").reshape(-1, 4))
        yield from map(batch_of, merged_marks(runs))

    return (docs.select(F.col("doc_id").cast("long"), "text_key", "text")
            .mapInArrow(send, "bucket long, shared binary, rests binary, rows binary")
            .groupBy("bucket").applyInArrow(merge, "doc_id long, text_key long, begin long, end long")
            .groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("begin", "end")).alias("marks")))


def cut_bytes(text: bytes, begin: np.ndarray, end: np.ndarray) -> tuple[bytes, int]:
    """The text without the marked stretches, and how many stretches that makes, joined up."""
    edge = np.zeros(len(text) + 1, np.int32)
    np.add.at(edge, begin, 1)
    np.add.at(edge, end, -1)
    covered = np.cumsum(edge[:-1]) > 0
    spans = int(covered[:1].sum() + (covered[1:] & ~covered[:-1]).sum())
    return np.frombuffer(text, np.uint8)[~covered].tobytes(), spans


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans and kept_bytes.

    ``docs`` needs ``doc_id`` (an integer) and ``text``; other columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = batch.column("marks")
            for block in blocks(batch.column("text")):
                out = []
                for row, text in enumerate(block.texts(), block.first):
                    kept, spans = text, 0
                    if marks[row].is_valid:
                        found = marks[row].values
                        kept, spans = cut_bytes(text, *(found.field(c).to_numpy() for c in ("begin", "end")))
                    out.append((len(text), len(text) - len(kept), spans, kept))
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, len(out)),
                     *(pa.array(c, kind) for c, kind in zip(zip(*out), kinds))],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes"])

    return (docs.join(repeated_strings(docs), ["doc_id", "text_key"], "left").select("doc_id", "text", "marks")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_bytes binary"))


def repeated_strings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes removed as repeated strings, and a digest of what stays."""
    return remove_repeated_strings(read_documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
