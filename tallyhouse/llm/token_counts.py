"""Token counts of whole texts by byte-pair merging, without making tokens.

Each segment of a text starts with one symbol per byte. The adjacent pair of lowest rank is
popped from a heap and joined in a linked list until no known pair is left; the count is the
number of bytes less the number of merges.

No token reaches over a single space between two other characters (the space belongs to the
word after it), so a text is the sum of its space-separated segments. Counts of segments are
kept in a bounded cache per worker, as most of a text's segments repeat.

Special strings inside a text count as one token each. NULL and empty texts have no tokens.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.blocks import blocks
from tallyhouse.llm.documents import read_documents
from tallyhouse.llm.vocabulary import SPLIT, default_vocabulary, read_vocabulary

TOKEN_LIMIT = 512
CACHED_SEGMENTS = 1_000_000
ID_BITS = 20
SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def merged_length(symbols: list[int], merges: dict[int, int]) -> int:
    """The number of symbols left after all merges.

    ``merges`` maps a pair (left id, right id; ``ID_BITS`` bits each) to its rank and the id
    of the joined symbol, packed the same way.
    """
    n = count = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = []
    for i in range(n - 1):
        known = merges.get(symbols[i] << ID_BITS | symbols[i + 1])
        if known is not None:
            heap.append((known, i))
    heapq.heapify(heap)
    while heap:
        known, i = heapq.heappop(heap)
        j = after[i]
        if symbols[i] < 0 or j >= n or merges.get(symbols[i] << ID_BITS | symbols[j]) != known:
            continue
        symbols[i], symbols[j] = known & ((1 << ID_BITS) - 1), -1
        count -= 1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            known = merges.get(symbols[i] << ID_BITS | symbols[k])
            if known is not None:
                heapq.heappush(heap, (known, i))
        k = before[i]
        if k >= 0:
            known = merges.get(symbols[k] << ID_BITS | symbols[i])
            if known is not None:
                heapq.heappush(heap, (known, k))
    return count


class TokenCounter:
    """Counts tokens of texts with one vocabulary file."""

    def __init__(self, path: str):
        vocabulary = read_vocabulary(path)
        self.byte_ids = [vocabulary.tokens[bytes([b])] for b in range(256)]
        self.merges = {a << ID_BITS | b: rank << ID_BITS | c
                       for rank, (a, b, c) in enumerate(vocabulary.merges)}
        self.special = regex.compile("|".join(map(regex.escape, vocabulary.special)) or r"(?!)")
        self.split = regex.compile(SPLIT)
        self.known: dict[str, int] = {}

    def of_text(self, text: str) -> int:
        """Count one text, or one segment with its space, from scratch."""
        specials = self.special.findall(text)
        total = len(specials)
        for part in self.special.split(text) if specials else (text,):
            for word in self.split.findall(part):
                total += merged_length([self.byte_ids[b] for b in word.encode()], self.merges)
        return total

    def of_texts(self, texts: list[str]) -> list[int]:
        """Count many texts, each segment once."""
        parts = [text.split(" ") for text in texts]
        new = {s for p in parts for s in p[1:]}.difference(self.known)
        if any(not s or s[0].isspace() or s[-1].isspace() for s in new) or any(p[0][-1:].isspace() or not p[0] for p in parts):
            parts = [SINGLE_SPACE.split(text) for text in texts]
            new = {s for p in parts for s in p[1:]}.difference(self.known)
        if len(self.known) + len(new) > CACHED_SEGMENTS:
            self.known.clear()
            new = {s for p in parts for s in p[1:]}
        for segment in new:
            self.known[segment] = self.of_text(" " + segment)
        return [self.of_text(p[0]) + sum(map(self.known.__getitem__, p[1:])) for p in parts]


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every row of ``docs``, which needs doc_id and text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(vocabulary)
        for batch in batches:
            sizes, tokens = [], []
            for block in blocks(batch.column("text")):
                texts = list(block.texts())
                sizes += map(len, texts)
                tokens += counter.of_texts([t.decode() for t in texts])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long")


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``TOKEN_LIMIT`` tokens."""
    return count_tokens(read_documents(spark, folder), default_vocabulary()).withColumn(
        "over_limit", F.col("n_tokens") > TOKEN_LIMIT)
