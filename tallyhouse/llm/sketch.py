"""A count-min sketch of 64-bit keys, merged over all partitions of a text table."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.blocks import Block, blocks, mix, packed, unpacked

STRIPE = 1 << 20
WAITING_CELLS = 1 << 22


@dataclass(frozen=True)
class RepeatSketch:
    """One bit for each of ``2 * half`` cells: set where the table counts two or more."""

    bits: np.ndarray
    half: int

    @staticmethod
    def cells(keys: np.ndarray, half: int) -> np.ndarray:
        """The two cells of each key, one in either half."""
        mask = np.uint64(half - 1)
        return np.stack([keys & mask, (mix(keys) & mask) + np.uint64(half)]).astype(np.int64)

    def maybe_repeated(self, keys: np.ndarray) -> np.ndarray:
        """True for every key that the table has twice, and for few others."""
        a, b = ((self.bits[c >> 3] >> (7 - (c & 7)).astype(np.uint8)) & 1 for c in self.cells(keys, self.half))
        return (a & b).astype(bool)


def merged_sketch(docs: DataFrame, keys_of: Callable[[Block], np.ndarray], half: int) -> RepeatSketch:
    """Count the keys that ``keys_of`` finds in every block of ``docs.text``.

    Tasks send the cells they counted, some millions at a time, in stripes; stripes are added up
    by the executors, and only one bit per cell comes back, ``half / 4`` bytes in all.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = [], 0
        for batch in batches:
            for block in blocks(batch.column("text")):
                found.append(RepeatSketch.cells(keys_of(block), half).ravel().astype(np.int32))
                n += len(found[-1])
                if n >= WAITING_CELLS:
                    yield striped(found)
                    found, n = [], 0
        if n:
            yield striped(found)

    def striped(found: list[np.ndarray]) -> pa.RecordBatch:
        cells, times = np.unique(np.concatenate(found), return_counts=True)
        cells = np.repeat(cells, np.minimum(times, 2)).astype(np.int32)
        stripes, first = np.unique(cells // STRIPE, return_index=True)
        parts = np.split(cells, first[1:])
        return pa.RecordBatch.from_arrays(
            [pa.array(stripes, pa.int32()), pa.array([packed(np.diff(p, prepend=np.int32(0))) for p in parts], pa.binary())],
            names=["stripe", "cells"])

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(STRIPE, bool), np.zeros(STRIPE, bool)
        for batch in batches:
            for part in batch.column("cells"):
                cells = np.cumsum(unpacked(part.as_py(), "i4")) % STRIPE
                twice[cells[once[cells]]] = True
                twice[cells[1:][cells[1:] == cells[:-1]]] = True
                once[cells] = True
        yield pa.RecordBatch.from_arrays(
            [pa.array([key[0].as_py()], pa.int32()), pa.array([np.packbits(twice).tobytes()])],
            names=["stripe", "bits"])

    stripes = (docs.select("text").mapInArrow(count, "stripe int, cells binary")
               .groupBy("stripe").applyInArrow(add, "stripe int, bits binary").collect())
    bits = np.zeros(2 * half // 8, np.uint8)
    for stripe, part in stripes:
        bits[stripe * (STRIPE // 8):(stripe + 1) * (STRIPE // 8)] = np.frombuffer(part, np.uint8)
    return RepeatSketch(bits, half)
