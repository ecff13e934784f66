"""Phrases whose words occur together more often than apart, per language.

Texts are lower-cased (A to Z), cut into pieces at punctuation marks and line ends, and into words
at spaces and tabs. A candidate is a phrase of 2 to ``LONGEST`` words within a piece that occurs at
least ``LEAST`` times. It is cut in two at each place; with ``a`` occurrences of the phrase and ``l``
and ``r`` of its parts, the cut scores ``a * a / (l * r)`` in millionths, and the lowest score counts. A
candidate goes if one more word before or after it is there in half of its places or more.

Tasks index shards of about ``SHARD_WORDS`` words (``word_index``), list each shard's phrases with
their counts, and Spark adds the counts up. Nearly all phrases are rare, and no part of a frequent
phrase is rarer than the phrase, so three passes keep the rare ones out of the shuffles:

1. Words are counted.
2. Phrases of frequent words are counted by a hash, so never too low. Hashes and counts travel
   in sorted, packed arrays.
3. Phrases that may be frequent are counted exactly.

What is frequent reaches the tasks as a bitmap of at most ``MOST_BITS`` bits. On a corpus that fills it,
more rare phrases are counted exactly; the result is the same.

NULL texts count as empty, a NULL language as ``und``. Repeated rows count like any others. An empty
table gives an empty result; other columns than ``text`` and ``lang`` are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.blocks import blocks, mix, packed, unpacked
from tallyhouse.llm.documents import read_documents, stored
from tallyhouse.llm.word_index import phrases

LONGEST = 3
LEAST = 10
HELD_PERCENT = 50
TOP = 2000
SHARD_WORDS = 1 << 20
BUCKET_WORDS = 1 << 21
MOST_BITS = 1 << 28
HASH_BITS = 48
RANK_SHARES = 64

# Lower case, and one mark for all that ends a piece.
_CUTS = b".,;:!?\n\v\f\r"
_LETTERS = bytes.maketrans(bytes(range(65, 91)) + _CUTS, bytes(range(97, 123)) + b"." * len(_CUTS))


def word_hash(word: bytes) -> int:
    """The hash that Spark's ``xxhash64`` gives the same string, unsigned."""
    return xxhash.xxh64_intdigest(word, 42)


def phrase_hashes(words: np.ndarray) -> np.ndarray:
    """A hash of ``HASH_BITS`` bits for each row of word hashes."""
    total = words[:, 0]
    for word in words.T[1:]:
        total = mix(total) ^ word
    return mix(total) >> np.uint64(64 - HASH_BITS)


class Bitmap:
    """Hashes of frequent words or phrases; true for all of them and for few others."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def __contains__(self, value: int) -> bool:
        at = value & (8 * len(self.bits) - 1)
        return bool(self.bits[at >> 3] >> (at & 7) & 1)

    def has(self, values: np.ndarray) -> np.ndarray:
        at = (values & np.uint64(8 * len(self.bits) - 1)).astype(np.int64)
        return (self.bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def bitmap(frequent: DataFrame, value: Column) -> Bitmap:
    """A bitmap of the hashes in ``frequent``, with about 16 bits for each."""
    n = frequent.count()
    size = min(MOST_BITS, max(1 << 18, 1 << (16 * n).bit_length()))
    # Spark numbers these bits and their buckets from 1.
    at = value.bitwiseAND(F.lit(size - 1)) + 1
    parts = frequent.groupBy(F.bitmap_bucket_number(at).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")).collect()
    bits = np.zeros(size // 8, np.uint8)
    for bucket, part in parts:
        bits[(bucket - 1) * len(part):bucket * len(part)] = np.frombuffer(part, np.uint8)
    return Bitmap(bits)


class Numbers(dict[bytes, int]):
    """Numbers of a language's words in order of appearance; rare words get 0."""

    def __init__(self, lang: str, frequent: Bitmap | None):
        super().__init__({b".": 0})
        self.end, self.frequent, self.words = b"\n" + lang.encode(), frequent, [b""]

    def __missing__(self, word: bytes) -> int:
        self[word] = 0
        if self.frequent is None or word_hash(word + self.end) in self.frequent:
            self[word] = len(self.words)
            self.words.append(word)
        return self[word]


class Shard:
    """Word numbers of the texts of one language, 0 between pieces, and the words themselves."""

    def __init__(self, lang: str, frequent: Bitmap | None):
        self.lang, self.numbers = lang, Numbers(lang, frequent)
        self.words = self.numbers.words
        self.texts: list[np.ndarray] = []
        self.size = 0

    def add(self, text: bytes) -> None:
        words = text.translate(_LETTERS).replace(b".", b" . ").split()
        self.texts.append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))
        self.texts.append(np.zeros(1, np.int32))
        self.size += len(words) + 1

    def text(self) -> np.ndarray:
        return np.concatenate(self.texts)

    def hashes(self) -> np.ndarray:
        return np.array([word_hash(w + self.numbers.end) for w in self.words], np.uint64)


def shard_counts(docs: DataFrame, count: Callable[[Shard], Iterator[pa.RecordBatch]], schema: str,
                 frequent: Bitmap | None = None) -> DataFrame:
    """What ``count`` says of every shard of the texts, a language at a time."""
    words = None if frequent is None else docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards: dict[str, Shard] = {}
        waiting = 0
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for block in blocks(batch.column("text")):
                for lang, text in zip(langs[block.first:block.last], block.texts()):
                    if lang not in shards:
                        shards[lang] = Shard(lang, words and words.value)
                    shard = shards[lang]
                    before = shard.size
                    shard.add(text)
                    waiting += shard.size - before
                    if waiting >= SHARD_WORDS:
                        largest = max(shards.values(), key=lambda s: s.size)
                        waiting -= largest.size
                        yield from count(shards.pop(largest.lang))
        for shard in shards.values():
            yield from count(shard)

    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(run, schema)


def word_counts(docs: DataFrame) -> DataFrame:
    """(lang, phrase, n) of every word."""

    def count(shard: Shard) -> Iterator[pa.RecordBatch]:
        n = np.bincount(shard.text(), minlength=len(shard.words))[1:]
        yield _rows(shard, pa.array(shard.words[1:], pa.binary()), n)

    return _summed(shard_counts(docs, count, "lang string, phrase string, n long"))


def _rows(shard: Shard, names: pa.Array, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([shard.lang]).take(pa.array(np.zeros(len(n), np.int8))), names.cast(pa.string()),
         pa.array(n, pa.int64())], names=["lang", "phrase", "n"])


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, words: Bitmap, longest: int, least: int, buckets: int) -> Bitmap:
    """The phrases of 2 to ``longest`` frequent words that may occur ``least`` times."""
    width = -(-(1 << HASH_BITS) // buckets)

    def count(shard: Shard) -> Iterator[pa.RecordBatch]:
        hashes = shard.hashes()
        for found, n in list(phrases(shard.text(), longest))[1:]:
            values = phrase_hashes(hashes[found])
            order = np.argsort(values)
            values, n = values[order].astype(np.int64), n[order]
            bucket, first = np.unique(values // width, return_index=True)
            parts = list(zip(np.split(values, first[1:]), np.split(n, first[1:]))) if len(bucket) else []
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket, pa.int64()),
                 pa.array([packed(np.diff(v, prepend=0)) for v, _ in parts], pa.binary()),
                 pa.array([packed(c.astype(np.int32)) for _, c in parts], pa.binary())],
                names=["bucket", "steps", "n"])

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(np.cumsum(unpacked(steps.as_py(), "i8")), unpacked(n.as_py(), "i4"))
                for batch in batches for steps, n in zip(batch.column("steps"), batch.column("n"))]
        values, n = (np.concatenate(c) for c in zip(*rows))
        order = np.argsort(values)
        values = values[order]
        first = np.flatnonzero(np.diff(values, prepend=-1))
        often = np.add.reduceat(n[order].astype(np.int64), first) >= least
        yield pa.RecordBatch.from_arrays([pa.array(values[first[often]])], names=["phrase"])

    often = (shard_counts(docs, count, "bucket long, steps binary, n binary", words)
             .groupBy("bucket").applyInArrow(add, "phrase long"))
    return bitmap(stored(often), F.col("phrase"))


def phrase_counts(docs: DataFrame, words: Bitmap, often: Bitmap, longest: int) -> DataFrame:
    """(lang, phrase, n) of the phrases of 2 to ``longest`` words that ``often`` holds."""
    frequent = docs.sparkSession.sparkContext.broadcast(often)

    def count(shard: Shard) -> Iterator[pa.RecordBatch]:
        text, hashes = shard.text(), shard.hashes()
        bound = np.zeros(len(text), bool)
        bound[:-1] = (text[:-1] > 0) & (text[1:] > 0)
        at = np.flatnonzero(bound)
        bound[at] = frequent.value.has(phrase_hashes(hashes[np.column_stack([text[at], text[at + 1]])]))
        # A separator follows every word that forms no frequent pair with the next one.
        text = np.insert(text, np.flatnonzero(~bound) + 1, 0)
        text = text[(text > 0) | (np.roll(text, 1) > 0)]
        if not len(text):
            return
        names = pa.array(shard.words, pa.binary())
        for found, n in list(phrases(text, longest))[1:]:
            chosen = frequent.value.has(phrase_hashes(hashes[found]))
            parts = (names.take(pa.array(c)) for c in found[chosen].T)
            yield _rows(shard, pc.binary_join_element_wise(*parts, b" "), n[chosen])

    return _summed(shard_counts(docs, count, "lang string, phrase string, n long", words))


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` candidates of each language by score, then count, then phrase: lang, rank, phrase,
    a, l, r, n (all words of the language) and score."""
    counted = stored(word_counts(docs))
    total = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    words = counted.where(F.col("n") >= least)
    word_map = bitmap(words, F.xxhash64(F.concat_ws("\n", "phrase", "lang")))
    buckets = max(1, -(-(total.agg(F.sum("total")).first()[0] or 0) // BUCKET_WORDS))
    often = frequent_phrases(docs, word_map, longest, least, buckets)
    longer = phrase_counts(docs, word_map, often, longest)
    frequent = stored(words.unionByName(longer.where(F.col("n") >= least)).withColumn("words", F.split("phrase", " ")))

    size = F.size("words")
    candidates = frequent.where(size > 1)

    def part(begin: Column | int, length: Column | int) -> Column:
        return F.array_join(F.slice("words", begin, length), " ")

    cuts = candidates.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    sides = cuts.select("*", part(1, F.col("k")).alias("left"), part(F.col("k") + 1, size - F.col("k")).alias("right"))
    counts = frequent.select("lang", "phrase", "n")
    both = (sides.join(counts.withColumnsRenamed({"phrase": "left", "n": "l"}), ["lang", "left"])
            .join(counts.withColumnsRenamed({"phrase": "right", "n": "r"}), ["lang", "right"]))
    # Exact for counts of up to 14 digits.
    a, l, r = (F.col(c).cast("decimal(14,0)") for c in ("a", "l", "r"))
    score = F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), l * r)
    scored = both.withColumn("score", score).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # One more word before or after a phrase; the counts of longer phrases around it are no higher.
    extended = candidates.where(size > 2).select(
        "lang", "n", F.explode(F.array(part(2, size - 1), part(1, size - 1))).alias("phrase"))
    held = extended.groupBy("lang", "phrase").agg(F.max("n").alias("held"))
    free = scored.join(held, ["lang", "phrase"], "left").where(
        F.col("held").isNull() | (F.col("held") * 100 < F.col("a") * HELD_PERCENT))
    # The best of each share first, so that no language is ranked whole in one task.
    share = F.pmod(F.xxhash64("phrase"), F.lit(RANK_SHARES))
    order = (F.desc("cut.score"), F.desc("a"), "phrase")
    for group in (["lang", share], ["lang"]):
        free = free.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(
            F.col("rank") <= top)
    return free.join(total, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r",
        F.col("total").alias("n"), "cut.score")


def collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return collocations(read_documents(spark, folder))
