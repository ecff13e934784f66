"""An FM-index over word numbers that extends phrases in both directions.

The index holds a text forwards and backwards. Each direction knows, for every row of its sorted
suffixes, the word before the suffix (the Burrows-Wheeler transform) and the row of the suffix that
begins with that word. All places of a phrase are one interval of rows in either direction, so the
words before a phrase are those in front of its forward interval, and the words after it those in
front of its backward interval. Phrases have at most ``longest`` words, so suffixes are sorted by
that many words only.

Numbers start at 1; 0 separates pieces, and no phrase holds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


class Direction:
    """One reading direction of the text."""

    def __init__(self, text: np.ndarray, longest: int):
        rows, size = np.arange(len(text)), int(text.max()) + 1
        # As many words at a time as one sort key can hold.
        width = 63 // size.bit_length()
        for begin in reversed(range(0, longest, width)):
            key = np.zeros(len(text), np.int64)
            for ahead in range(begin, min(begin + width, longest)):
                key = key * size + np.roll(text, -ahead)
            rows = rows[np.argsort(key[rows], kind="stable")] if begin + width < longest else np.argsort(key)
        self.before = np.roll(text, 1)[rows]
        self.row_before = np.empty(len(text), np.int64)
        # Words and rows in one number sort faster than a stable sort by word.
        row_bits = len(text).bit_length()
        by_word = np.sort(self.before.astype(np.int64) << row_bits | np.arange(len(text)))
        self.row_before[by_word & (1 << row_bits) - 1] = np.arange(len(text))

    def extend(self, low: np.ndarray, other: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
        """Each interval extended by every word in front of it: the interval it comes from, the
        word, the new intervals here and in the ``other`` direction, and their sizes."""
        origin = np.repeat(np.arange(len(low)), size)
        begin = np.cumsum(size) - size
        rows = np.arange(len(origin)) - begin[origin] + low[origin]
        bits = int(self.before.max()).bit_length()
        pairs = origin << bits | self.before[rows]
        order = np.argsort(pairs)
        pairs = pairs[order]
        head = np.flatnonzero(np.diff(pairs, prepend=-1))
        count = np.diff(np.append(head, len(order)))
        # The suffixes that begin with the word are in the order of those behind it.
        first = np.minimum.reduceat(self.row_before[rows[order]], head) if len(head) else head
        came, words = pairs[head] >> bits, pairs[head] & (1 << bits) - 1
        kept = words > 0
        came, words, head = came[kept], words[kept], head[kept]
        return came, words, first[kept], other[came] + head - begin[came], count[kept]


def phrases(text: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 1 to ``longest`` words: all phrases of the text, one a row, and how often each occurs.

    ``text`` has to end with a separator. A phrase grows to the left and to the right in turn, so
    it is reached from one word only.
    """
    forward, backward = Direction(text, longest), Direction(text[::-1], longest)
    size = np.bincount(text)
    low = np.cumsum(size) - size
    found = np.flatnonzero(size)
    found = found[found > 0]
    ahead, behind, size, found = low[found], low[found], size[found], found[:, None]
    yield found, size
    for length in range(2, longest + 1):
        if length % 2 == 0:
            came, word, ahead, behind, size = forward.extend(ahead, behind, size)
            found = np.column_stack([word, found[came]])
        else:
            came, word, behind, ahead, size = backward.extend(behind, ahead, size)
            found = np.column_stack([found[came], word])
        yield found, size
