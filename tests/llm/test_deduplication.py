"""Near-duplicates, repeated passages, strings and line chunks against brute force.

All texts are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from tallyhouse.llm import line_chunks, repeated_windows, simhash_tree, suffix_merge
from tallyhouse.llm.blocks import Block, unpacked
from tallyhouse.llm.components import component_labels

SCHEMA = "doc_id long, text string, row string, places int"


def texts(seed: int = 3) -> list[tuple]:
    """Documents with copies, shared passages, odd rows and columns whose names clash."""
    pick = random.Random(seed)
    words = [f"w{i}é" for i in range(400)]

    def prose(n: int) -> str:
        return "".join(pick.choice(words) + pick.choice([" ", " ", "\n", "  "]) for _ in range(n))

    passage, long = prose(90), prose(3000)
    rows = [prose(120), passage, prose(30) + passage + prose(40), passage + prose(10), long, long,
            long.replace("w7é", "w8é", 1), "", None, "   ", "one", "ab" * 200, "ab" * 300, prose(60) * 3, "x" * 49]
    rows = [(i + 1, t, "r", 0) for i, t in enumerate(rows)]
    return rows + [(None, passage, "r", 0), (5, passage, "r", 0), (5, long, "r", 0)]


def covered(rows: list[tuple], units, length: int) -> list[tuple]:
    """Per row: doc_id, units and the removed positions, straight from the definition."""
    first: dict = {}
    for doc_id, text, *_ in rows:
        u = units(text)
        for k in range(len(u) - length + 1):
            key = tuple(u[k:k + length])
            if doc_id is not None:
                first[key] = min(first.get(key, doc_id), doc_id)
    out = []
    for doc_id, text, *_ in rows:
        u, gone = units(text), set()
        for k in range(len(u) - length + 1):
            if doc_id is not None and first[tuple(u[k:k + length])] < doc_id:
                gone |= set(range(k, k + length))
        out.append((doc_id, u, gone))
    return out


def ordered(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=repr)


def test_repeated_passages_match_brute_force(spark):
    rows = texts()
    got = repeated_windows.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    want = [(d, len(u), len(g), b" ".join(w for i, w in enumerate(u) if i not in g).decode())
            for d, u, g in covered(rows, lambda t: (t or "").encode().split(), 50)]
    assert ordered(got) == ordered(want)


def test_repeated_strings_match_brute_force(spark):
    rows = texts()
    got = suffix_merge.remove_repeated_strings(spark.createDataFrame(rows, SCHEMA)).collect()
    want = []
    for d, u, g in covered(rows, lambda t: (t or "").encode(), 50):
        spans = sum(i in g and i - 1 not in g for i in range(len(u)))
        want.append((d, len(u), len(g), spans, bytearray(b for i, b in enumerate(u) if i not in g)))
    assert ordered(got) == ordered(want)


def test_strings_around_a_common_gram_match_brute_force(monkeypatch):
    """Many suffixes with one anchor gram, few letters around it, compared in several lots."""
    monkeypatch.setattr(suffix_merge, "COMPARE_SUFFIXES", 50)
    pick, gram = random.Random(4), "commonpassage" * 2
    side = lambda: "".join(pick.choice("ab") for _ in range(3)) + "x" * pick.randint(0, 40)
    rows = [(pick.randint(1, 150), side() + gram + side()[::-1]) for _ in range(400)]
    data = [t.encode() for _, t in rows]
    block = Block(0, len(rows), np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
    at, grams = suffix_merge.anchors(block)
    stored, row = suffix_merge.suffixes(block, at)
    source = np.column_stack([np.array([d for d, _ in rows])[row], row, at - block.offsets[row]])
    gone, runs = [set() for _ in rows], []

    def mark(marks):
        for _, r, begin, end in marks.tolist():
            gone[r] |= set(range(begin, end))

    for part in np.array_split(np.arange(len(at)), 7):
        for _, shared, rests, found in suffix_merge.sorted_runs(stored[part], source[part], grams[part], 1):
            found = unpacked(found, "i8")
            if shared:
                runs.append((shared, rests, found.reshape(-1, 3)))
            else:
                mark(found.reshape(-1, 4))
    for marks in suffix_merge.merged_marks(runs):
        mark(marks)
    assert gone == [g for _, _, g in covered(rows, lambda t: t, 50)] and any(gone)


def test_anchors_do_not_depend_on_pieces(monkeypatch):
    data = np.random.default_rng(2).integers(97, 99, 5000, np.uint8)
    block = Block(0, 3, data, np.array([0, 700, 730, 5000]))
    whole = suffix_merge.anchors(block)
    monkeypatch.setattr(suffix_merge, "PIECE_BYTES", 333)
    for a, b in zip(suffix_merge.anchors(block), whole):
        assert a.tolist() == b.tolist()


def test_merged_runs_are_sorted_with_true_shared_prefixes():
    pick = np.random.default_rng(1)
    runs = [sorted(bytes(r) for r in pick.integers(0, 2, (n, suffix_merge.WIDTH), np.uint8)) for n in (5, 1, 40, 17, 8)]
    merged = list(suffix_merge.merge_runs([suffix_merge.decoded(*suffix_merge.front_coded(r)) for r in runs]))
    out = [text for _, _, text in merged]
    assert out == sorted(sum(runs, []))
    for (_, shared, b), a in zip(merged[1:], out):
        assert a[:shared] == b[:shared] and (a == b or a[shared] != b[shared])


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark):
    rows = texts()
    prints = [plain_fingerprint(t) for _, t, *_ in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2:
                    group[i] = group[j] = min(group[i], group[j])
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    want = [(r[0], p, least[g]) for r, p, g in zip(rows, prints, group)]
    got = simhash_tree.near_duplicates(spark.createDataFrame(rows, SCHEMA)).drop("text_key").collect()
    assert ordered((d, f & (1 << 64) - 1, c) for d, f, c in got) == ordered(want)


def test_tree_shards_and_pruning_lose_no_pair():
    pick = np.random.default_rng(5)
    base = pick.integers(0, 1 << 63, 3000, np.uint64)
    near = base[:1500] ^ (np.uint64(1) << pick.integers(0, 64, 1500).astype(np.uint64)) ^ np.uint64(4)
    points = np.unique(np.concatenate([base, near]))
    tree, met = simhash_tree.Tree(points[::7], 16), set()
    shards: dict = {}
    for shard, at, home in tree.deal(points, 2):
        shards.setdefault(shard, {True: [], False: []})[home] += at.tolist()
    for s in shards.values():
        home, ask = np.array(s[True], int), np.array(s[True] + s[False], int)
        for i, j in simhash_tree.close_pairs(points[home], points[ask], 2):
            met |= {frozenset(p) for p in zip(home[i].tolist(), ask[j].tolist())}
    i, j = np.nonzero(np.bitwise_count(points[:, None] ^ points[None, :]) <= 2)
    assert met == {frozenset(p) for p in zip(i.tolist(), j.tolist())}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 9)] + [(50, 50)]
    got = {r.node: r.label for r in component_labels(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 21)} | {100 + i: 100 for i in range(1, 9)}


def test_line_chunks_keep_text_whole_and_drop_later_copies(spark):
    pick = random.Random(2)
    block = [f"shared line {i}" for i in range(30)]
    own = lambda n: [f"own {pick.random()}" for _ in range(n)]
    rows = [(1, "\n".join(own(5) + block + own(4)), "r", 0), (2, "\n".join(own(9) + block), "r", 0),
            (3, "one line", "r", 0), (4, "one line", "r", 0), (5, None, "r", 0), (6, "", "r", 0), (7, "a\n\n\nb\n", "r", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    chunks = docs.select("text", line_chunks.line_chunks(docs.text).alias("c")).where("text IS NOT NULL").collect()
    assert all("\n".join(r.c) == r.text for r in chunks)
    assert all(c.count("\n") for r in chunks if r.text.count("\n") for c in r.c)
    got = {r.doc_id: r for r in line_chunks.remove_repeated_chunks(docs).collect()}
    assert all(got[r[0]].text == r[1] for r in rows if r[0] != 2)
    left = got[2].text.split("\n")
    assert got[2].row == "r" and got[2].n_removed_chunks > 0
    assert [x for x in left if x.startswith("own")] == rows[1][1].split("\n")[:9][:len([x for x in left if x.startswith("own")])]
    assert sum(x.startswith("shared") for x in left) < 12


def test_removed_line_chunks_match_a_plain_version(spark):
    pick = random.Random(8)
    passages = ["\n".join(f"line {pick.randint(0, 30)}" for _ in range(12)) for _ in range(6)]
    rows = [(i, "\n".join(pick.choice([*passages, f"own {i}", "", "x"]) for _ in range(pick.randint(1, 12))), "r", 0)
            for i in range(60)] + [(None, passages[0], "r", 0), (61, None, "r", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    seen, want = set(), []
    for doc_id, text, chunks in docs.select("doc_id", "text", line_chunks.line_chunks(docs.text)).collect():
        kept = []
        for chunk in chunks or []:
            if doc_id is None or "\n" not in chunk or chunk not in seen:
                kept.append(chunk)
            if doc_id is not None:
                seen.add(chunk)
        want.append((doc_id, text and "\n".join(kept), len(chunks or []), len(chunks or []) - len(kept)))
    got = line_chunks.remove_repeated_chunks(docs).select("doc_id", "text", "n_chunks", "n_removed_chunks")
    assert ordered(got.collect()) == ordered(want) and sum(w[3] for w in want) > 50


@pytest.mark.parametrize("operator", [
    repeated_windows.remove_repeated_passages, suffix_merge.remove_repeated_strings,
    simhash_tree.near_duplicates, simhash_tree.keep_one_of_each, line_chunks.remove_repeated_chunks])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []


def test_filters_pass_columns_of_any_name_through(spark):
    passage = "\n".join(f"line {i} of a passage that two texts share" for i in range(12))
    docs = spark.createDataFrame(
        [(1, passage, "a", 1, 7), (2, passage, "b", 2, 8), (3, None, "c", 3, 9), (4, "", "d", 4, None)],
        "doc_id long, text string, _gone_id string, _gone_key int, n_removed_chunks int")
    kept = line_chunks.keep_new_lines(docs)
    assert kept.columns == docs.columns
    assert sorted(tuple(r)[::2] for r in kept.collect() if r.text) == [(1, "a", 7)]
    assert {(r.doc_id, r.n_removed_chunks) for r in kept.collect()} == {(1, 7), (3, 9), (4, None)}
    one_each = simhash_tree.keep_one_of_each(docs)
    assert {(r.doc_id, r._gone_id) for r in one_each.collect()} == {(1, "a"), (3, "c")}
