"""Byte-level BPE vocabulary files (``tokenizer.json``), read where tokens are made or counted.

Functions take the path of the file. Executors read it themselves, so it must be at the same
path on every machine, as with ``spark.files`` or a shared mount.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

# The pre-tokenizer's split: contractions, words, numbers and symbols with a space before
# them, and white space. Possessive runs give the same pieces without backtracking.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def default_vocabulary() -> str:
    """``byte_bpe_50k.json`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the file: visible Latin-1 characters
    stand for themselves, the other bytes for the letters from U+0100 on, in order."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@dataclass(frozen=True)
class Vocabulary:
    tokens: dict[bytes, int]
    merges: list[tuple[int, int, int]]
    special: dict[str, int]


def read_vocabulary(path: str) -> Vocabulary:
    """The tokens by their bytes, the merges (left, right, result) in rank order and the
    special strings."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    letters, ids = byte_letters(), content["model"]["vocab"]
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    if any(set(text) & set(" \t\n\r") for text in special):
        raise ValueError("special strings with white space are not supported")
    pairs = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
    return Vocabulary(
        tokens={bytes(letters[c] for c in token): i for token, i in ids.items() if token not in special},
        merges=[(ids[a], ids[b], ids[a + b]) for a, b in pairs],
        special=special)
