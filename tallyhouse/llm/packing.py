"""Packing whole documents into as few training sequences as possible.

A document becomes its token ids and a closing id 0. Only documents longer than a sequence
are cut, into full sequences and one shorter piece that comes first. The shorter pieces are
dealt to groups of about ``GROUP_PIECES``, each packed by itself: best fit in falling order
of length, then a local search among the sequences that are not full. The search moves or
exchanges documents (one for one, two for one) wherever that raises the sum of squared
fills, so the emptier of two sequences keeps losing tokens until it is gone.

Only (document, piece, length, checksum) rows are shuffled, never texts or tokens. NULL and
empty texts become a piece of one token. Repeated rows are packed like any others.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.blocks import blocks
from tallyhouse.llm.documents import read_documents, stored
from tallyhouse.llm.vocabulary import SPLIT, default_vocabulary, read_vocabulary

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 20_000
END_ID = 0
LONG_BLANKS = 100_000


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """The encoder of a vocabulary file whose ids follow the merge order."""
    vocabulary = read_vocabulary(path)
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=vocabulary.tokens,
                             special_tokens=vocabulary.special)


# White space that the encoder's expression knows; Python's also has four separators.
_BLANKS = re.compile(r"[^\S\x1c-\x1f]++")


def token_ids(encoder: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a text. The last blank of a run belongs to the next word; the encoder finds it by
    going back from the end of the run, which very long runs don't allow, so texts are cut there."""
    runs = _BLANKS.finditer(text) if len(text) > LONG_BLANKS else ()
    cuts = [run.end() - 1 for run in runs if run.end() - run.start() > LONG_BLANKS and run.end() < len(text)]
    parts = [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])]
    return np.concatenate([encoder.encode_to_numpy(part, allowed_special="all") for part in parts])


def token_pieces(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of every document."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(vocabulary)
        for batch in batches:
            doc_ids, rows = batch.column("doc_id").to_pylist(), []
            for block in blocks(batch.column("text")):
                for doc_id, text in zip(doc_ids[block.first:block.last], block.texts()):
                    ids = np.append(token_ids(encoder, text.decode()), END_ID)
                    ids = ids.astype("<u4")
                    cuts = [0, *range((len(ids) - 1) % size + 1, len(ids) + 1, size)]
                    rows += [(doc_id, k, a, b - a, zlib.crc32(ids[a:b].tobytes()))
                             for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(zip(*rows) if rows else [[]] * 5, kinds)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Bins of positions: longest first, each into the fullest bin that still has room."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms: list[int] = []
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        at = bisect_left(rooms, lengths[i])
        if at < len(rooms):
            room = rooms[at]
            b = by_room[room].pop()
            if not by_room[room]:
                rooms.pop(at)
        else:
            room, b = size, len(bins)
            bins.append([])
        bins[b].append(i)
        room -= lengths[i]
        if room:
            if not by_room[room]:
                insort(rooms, room)
            by_room[room].append(b)
    return bins


class OpenBins:
    """Bins with room left, looked up by the lengths of their documents."""

    def __init__(self, bins: list[list[int]], lengths: list[int], size: int):
        self.bins, self.lengths, self.size = bins, lengths, size
        self.changes = [0] * len(bins)
        self.holders: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        # The most room among bins that hold a document of each length; 0 stands for none.
        self.room = np.full(size + 1, -1)

    def put_in(self, b: int) -> None:
        room = self.size - sum(self.lengths[i] for i in self.bins[b])
        for length in {0, *(self.lengths[i] for i in self.bins[b])} if room else ():
            heappush(self.holders[length], (-room, b, self.changes[b]))
            self.room[length] = max(self.room[length], room)

    def take_out(self, b: int) -> None:
        self.changes[b] += 1
        for length in {0, *(self.lengths[i] for i in self.bins[b])}:
            holders = self.holders[length]
            while holders and self.changes[holders[0][1]] != holders[0][2]:
                heappop(holders)
            self.room[length] = -holders[0][0] if holders else -1

    def partner(self, length: int) -> tuple[int, int] | None:
        """The shortest document (or 0, none) whose bin has room for ``length`` in its place, and the
        bin. Only documents shorter than ``length`` count."""
        fits = np.flatnonzero(np.arange(length) + self.room[:length] >= length)
        return (int(fits[0]), self.holders[int(fits[0])][0][1]) if len(fits) else None


def _best_exchange(bin_: list[int], lengths: list[int], others: OpenBins) -> tuple[list[int], int, int] | None:
    """One or two documents of a bin, the length that they replace elsewhere, and where."""
    by_length: dict[int, list[int]] = defaultdict(list)
    for i in bin_:
        by_length[lengths[i]].append(i)
    values = sorted(by_length)
    sets = [by_length[a][:1] for a in values] + [
        [by_length[a][0], by_length[b][-1]] for k, a in enumerate(values) for b in values[k:]
        if a != b or len(by_length[a]) > 1]
    best, found = 0, None
    for put in sets:
        total = sum(lengths[i] for i in put)
        partner = others.partner(total) if best < total <= others.size else None
        if partner and total - partner[0] > best:
            best, found = total - partner[0], (put, *partner)
    return found


def improve(bins: list[list[int]], lengths: list[int], size: int) -> list[list[int]]:
    """Empty the least filled bins into the others by moves and exchanges.

    Every exchange fills a fuller bin further, so the sum of squared fills rises. Stops at the fewest
    bins that the total length allows, or when no exchange helps.
    """
    least, fill = -(-sum(lengths) // size), [sum(lengths[i] for i in b) for b in bins]
    used, changed = sum(map(bool, bins)), True
    while changed and used > least:
        changed, others = False, OpenBins(bins, lengths, size)
        order = sorted((b for b in range(len(bins)) if 0 < fill[b] < size), key=fill.__getitem__)
        for b in order:
            others.put_in(b)
        for low in order:
            others.take_out(low)
            while bins[low] and (found := _best_exchange(bins[low], lengths, others)):
                put, length, high = found
                others.take_out(high)
                out = next(([i] for i in bins[high] if lengths[i] == length), [])
                bins[high] = [i for i in bins[high] if i not in out] + put
                bins[low] = [i for i in bins[low] if i not in put] + out
                others.put_in(high)
                changed = True
            used -= not bins[low]
            if used <= least:
                break
        fill = [sum(lengths[i] for i in b) for b in bins]
    return [b for b in bins if b]


def pack(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every document with its place: sequence_id and offset in the sequence."""
    pieces = stored(token_pieces(docs, vocabulary, size))
    full = F.col("length") == size
    groups = max(1, -(-pieces.where(~full).count() // GROUP_PIECES))

    def place(group: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["length", "doc_id", "piece", "ids_crc32"]).reset_index(drop=True)
        lengths = part["length"].tolist()
        sequence, offset = np.zeros(len(part), np.int64), np.zeros(len(part), np.int64)
        for k, members in enumerate(improve(best_fit(lengths, size), lengths, size)):
            sequence[members] = 2 * (int(group[0]) + groups * k)
            offset[members] = np.cumsum([0, *(lengths[i] for i in members[:-1])])
        return part.drop(columns="group").assign(sequence_id=sequence, offset=offset)

    # Even sequence numbers are packed, odd ones hold one full piece.
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    packed = pieces.where(~full).withColumn(
        "group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.monotonically_increasing_id()), F.lit(groups))
    ).groupBy("group").applyInPandas(place, schema)
    return packed.unionByName(pieces.where(full).select(
        "*", (2 * F.monotonically_increasing_id() + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset")))


def packed_sequences_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most ``SEQUENCE_TOKENS`` tokens."""
    return pack(read_documents(spark, folder), default_vocabulary())
