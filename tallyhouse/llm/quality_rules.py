"""Line-first cleaning: drop bad lines, then documents that lose too much text.

Every line with a word is judged by itself: symbols in place of prose, shouting, navigation
bars, boilerplate sentences, one word over and over, and lines without a single finished
sentence. A document is kept when the lines that pass still hold more than half of its
words, and when it isn't too short or repetitive as a whole.

NULL and empty texts have no words and are rejected. Rows are judged one by one, so repeated
rows and repeated ids get equal verdicts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.blocks import WORD_BASE, Block, blocks, run_hashes, word_hashes
from tallyhouse.llm.documents import read_documents

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_LOST_SHARE = 0.5

SYMBOLS = b"#*$%&|<>"
SYMBOLS_PER_WORD = 0.2
SHOUTS_PER_WORD = 0.3
UPPER_SHARE = 0.6
MIN_VARIETY = 0.3
LONG_LINE_WORDS = 8

CLOSING = (".", "!", "?", ":", ";", "…", '"', "'", "”", "’", "»", ")", "]", "。", "！", "？")
NAVIGATION = re.compile(r"\s[|»•·>/]\s")
# Sentences of page furniture, not of the page's own text.
BOILERPLATE = re.compile(
    r"all rights reserved|terms of (?:use|service)|privacy policy|cookie policy|we use cookies"
    r"|enable javascript|click here|sign up for our newsletter|subscribe to our|log in to",
    re.IGNORECASE)


def line_fails(line: str) -> str | None:
    """The first rule that a line with at least one word breaks, or None."""
    words = line.split()
    n = len(words)
    if sum(line.count(chr(s)) for s in SYMBOLS) > SYMBOLS_PER_WORD * n:
        return "symbols"
    if line.count("!!") > SHOUTS_PER_WORD * n:
        return "shouting"
    if n >= LONG_LINE_WORDS:
        if sum(map(str.isupper, words)) > UPPER_SHARE * n:
            return "shouting"
        if len(set(words)) < MIN_VARIETY * n:
            return "repetition"
    if len(NAVIGATION.findall(line)) >= 2:
        return "navigation"
    if BOILERPLATE.search(line):
        return "boilerplate"
    if not any(word.endswith(CLOSING) for word in words):
        return "unfinished"
    return None


def clean_lines(text: str) -> tuple[list[str], int, int]:
    """The lines that pass, the words in them and the words in all lines."""
    passed, kept, total = [], 0, 0
    for line in text.split("\n"):
        n = len(line.split())
        total += n
        if n and line_fails(line) is None:
            passed.append(line)
            kept += n
    return passed, kept, total


def repeated_words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Per text of the block: its words, and those in 3-word windows that it has twice."""
    n_rows = len(block.offsets) - 1
    words, rows = word_hashes(block)
    covered = np.zeros(len(words), bool)
    n = max(0, len(words) - 2)
    at = np.flatnonzero(rows[:n] == rows[2:]) if n else np.zeros(0, np.int64)
    if len(at):
        # The row joins the window's hash, so that windows of different texts never meet.
        windows = run_hashes(words, at, at + 3, WORD_BASE) ^ (rows[at].astype(np.uint64) << np.uint64(40))
        order = np.argsort(windows)
        same = windows[order[1:]] == windows[order[:-1]]
        twice = np.zeros(len(at), bool)
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        for k in range(3):
            covered[at[twice] + k] = True
    return np.bincount(rows, minlength=n_rows), np.bincount(rows, covered, n_rows).astype(np.int64)


def text_measures(text: bytes) -> tuple[int, int, int, int, int]:
    """word_chars, n_symbols, n_dup_lines, and words kept and found by the line rules."""
    decoded = text.decode()
    chars = len(decoded) - sum(decoded.count(c) for c in " \t\n\v\f\r")
    lines = [line for line in text.split(b"\n") if line.strip()]
    _, kept, total = clean_lines(decoded)
    return chars, sum(text.count(s) for s in SYMBOLS), len(lines) - len(set(lines)), kept, total


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """Per document its measures, ``base_failed`` and ``kept``; needs doc_id and text."""
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
             "kept_line_words", "line_words"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                words, repeats = repeated_words(block)
                chars, symbols, dups, kept, total = zip(*map(text_measures, block.texts()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, block.last - block.first)]
                    + [pa.array(c, pa.int64()) for c in (words, chars, symbols, dups, repeats, kept, total)],
                    names=names)

    measured = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        measure, ", ".join(f"{n} long" for n in names))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    enough = F.col("kept_line_words") > (1 - MAX_LOST_SHARE) * F.col("line_words")
    return measured.select(*names[:6], failed.alias("base_failed"), (~failed & enough).alias("kept"),
                           "kept_line_words")


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and the keep-or-reject verdict of every document."""
    return apply_quality_rules(read_documents(spark, folder))
