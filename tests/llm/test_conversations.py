"""Chat logs, repaired conversations and frequent phrases against plain versions.

All texts, logs and turns are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from tallyhouse.llm import chat_format, collocations, conversation_repair
from tallyhouse.llm.word_index import phrases

LOG = "conv_id long, seq long, message long, kind string, role string, text string, segments int"
TURNS = "conv_id long, turn long, role string, text string, turns string"


def folded(log: list[tuple]) -> dict[int, list[tuple]]:
    """Final messages per conversation, event after event."""
    chats: dict[int, dict] = {}
    for conv, _, message, kind, role, text, _ in sorted(set(log), key=lambda e: (e[0], e[1] is not None, e[1] or 0)):
        chat = chats.setdefault(conv, {})
        if kind == "regenerate":
            for later in [m for m in chat if m > message]:
                del chat[later]
        old = ("", "") if kind in ("edit", "regenerate") else chat.get(message, ("", ""))
        chat[message] = (role or old[0], old[1] + (text or ""))
    return {conv: [chat[m] for m in sorted(chat)] for conv, chat in chats.items()}


def chat_events() -> list[tuple]:
    pick = random.Random(5)
    texts = ["", None, "<|end|>", "<\\\\|start|>", "</s>[INST] ok [/INST]", "é" * 300, "<\\|x", "[\\INST]<", "|\n", "<<SYS>>a<</SYS>>"]
    log = []
    for conv in range(30):
        for seq in range(pick.randrange(1, 25)):
            kind = pick.choice(["delta"] * 5 + ["edit", "regenerate"])
            role = pick.choice([None, "user", "assistant", "a<|message|>\nb"])
            log.append((conv, seq, pick.randrange(4), kind, role, pick.choice(texts), 0))
    return log + log[:7] + [(99, None, 0, "delta", None, None, None)]


def test_chats_are_folded_rendered_and_read_back(spark):
    log = chat_events()
    chats = chat_format.format_chats(spark.createDataFrame(log, LOG)).select(
        "conv_id", chat_format.trained_text().alias("loss"), chat_format.training_text().alias("text"),
        chat_format.read_turns(chat_format.training_text()).alias("turns")).collect()
    want = folded(log)
    assert sorted(c["conv_id"] for c in chats) == sorted(want)
    for chat in chats:
        turns = want[chat["conv_id"]]
        assert [tuple(t) for t in chat["turns"]] == turns
        assert chat["loss"] == "".join(text for role, text in turns if role == "assistant")
        assert chat["text"].count("<|") == 3 * len(turns)
        assert "[INST]" not in chat["text"] and "</s>" not in chat["text"]


def test_empty_tables_give_empty_results(spark):
    assert chat_format.chat_digests(chat_format.format_chats(spark.createDataFrame([], LOG))).count() == 0
    assert conversation_repair.repair_conversations(spark.createDataFrame([], TURNS)).count() == 0
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def cheapest(initials: list[str], marks: list[str]) -> tuple[int, str]:
    """The cheapest repair from all of them, built turn by turn."""
    best = {0: (0, "")}

    def offer(table, state, cost, audit):
        table[state] = min(table.get(state, (cost, audit)), (cost, audit))

    def with_inserts(table):
        for _ in range(3):
            for state, (cost, audit) in list(table.items()):
                offer(table, conversation_repair.FOLLOWING[state], cost + 5, audit + "I")
        return table

    for initial, mark in zip(initials, marks):
        after: dict = {}
        for state, (cost, audit) in with_inserts(best).items():
            offer(after, state, cost + 2, audit + "D")
            if mark not in ("blank", "duplicate"):
                extra = 5 if mark else 0
                for role in "sua":
                    fits = role == "s" and state == 0 or role == "ua"[conversation_repair.FOLLOWING[state] - 2]
                    if fits and role == initial:
                        offer(after, " sua".index(role), cost + extra, audit + "K")
                    elif fits and role != "s":
                        offer(after, " sua".index(role), cost + extra + 1, audit + "R")
        best = after
    best = with_inserts(best)
    return min(best[state] for state in (0, 3) if state in best)


@pytest.mark.parametrize("length", [1, 3, 5, 200])
def test_search_finds_the_first_of_the_cheapest_repairs(length):
    pick = random.Random(length)
    cases = (product("suax", repeat=length) if length < 4 else
             (pick.choices("suax", weights=(1, 9, 9, 1), k=length) for _ in range(100 if length < 9 else 12)))
    for initials in cases:
        marks = pick.choices(["", "blank", "duplicate", "truncated"], weights=(6, 1, 1, 2), k=length)
        audit, cost = conversation_repair.cheapest_edits(list(initials), marks)
        assert (cost, audit) == cheapest(list(initials), marks)


def test_repair_of_odd_conversations(spark):
    rows = [
        (1, 2, "assistant", "Yes.", "x"), (1, None, "user", "Is it?", "x"), (1, 9, "user", "Is it?", None),
        (2, 0, None, None, None), (3, 1, "user", "Tell me.", None), (3, 1, "user", "And", None), (None, 1, "user", "a.", "")]
    report = {r["conv_id"]: r for r in conversation_repair.repair_conversations(spark.createDataFrame(rows, TURNS)).collect()}
    assert [report[1][c] for c in ("gaps", "duplicate", "illegal", "cost", "audit")] == [6, 1, 0, 2, "KKD"]
    assert [tuple(t) for t in report[1]["repaired"]] == [("user", "Is it?"), ("assistant", "Yes.")]
    assert (report[2]["audit"], report[2]["blank"], report[2]["repaired"]) == ("D", 1, [])
    assert (report[3]["audit"], report[3]["truncated"], report[3]["illegal"]) == ("DD", 1, 1)
    wanted = spark.createDataFrame([(1,), (5,), (5,)], "conv_id long")
    empty = conversation_repair.repair_report(spark.createDataFrame(rows, TURNS), wanted).where("conv_id = 5").collect()
    assert [tuple(r) for r in empty] == [(5, 0, 0, 0, 0, 0, 0, "", "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855")]


def test_a_very_long_conversation_is_repaired():
    pick = random.Random(1)
    n = 20_000
    initials, marks = pick.choices("ua", k=n), pick.choices(["", "blank", "truncated"], weights=(8, 1, 1), k=n)
    assert (conversation_repair.cheapest_edits(initials, marks)[::-1]) == cheapest(initials, marks)


def test_index_counts_every_phrase():
    pick = np.random.default_rng(2)
    text = np.append(pick.integers(0, 6, 500), 0)
    for length, (found, n) in enumerate(phrases(text, 5), 1):
        want = Counter(tuple(text[i:i + length].tolist()) for i in range(len(text) - length + 1))
        assert {tuple(f): c for f, c in zip(found.tolist(), n.tolist())} == {p: c for p, c in want.items() if 0 not in p}


def plain_collocations(rows: list[tuple], longest: int, least: int, top: int) -> list[tuple]:
    counts: Counter = Counter()
    total: Counter = Counter()
    lower = {c: chr(c + 32) for c in range(65, 91)} | {ord(c): "\n" for c in ".,;:!?\v\f\r"}
    for text, lang in rows:
        for piece in (text or "").translate(lower).split("\n"):
            words = [w for w in piece.replace("\t", " ").split(" ") if w]
            total[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = []
    frequent = {p: n for p, n in counts.items() if len(p) > 2 and n >= least}
    for (lang, *words), a in frequent.items():
        score, _, l, r = min((10**6 * a * a // (counts[lang, *words[:k]] * counts[lang, *words[k:]]), k,
                              counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words)))
        text = f" {' '.join(words)} "
        if not any(p[0] == lang and len(p) > len(words) + 1 and text in f" {' '.join(p[1:])} " and 2 * n >= a
                   for p, n in frequent.items()):
            found.append((lang, -score, -a, " ".join(words).encode(), l, r))
    out, rank = [], Counter()
    for lang, score, a, phrase, l, r in sorted(found):
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], phrase.decode(), -a, l, r, total[lang], -score))
    return out


@pytest.mark.parametrize("shard_words,longest", [(1 << 20, 3), (300, 3), (300, 4)])
def test_collocations_match_plain_counts(spark, monkeypatch, shard_words, longest):
    monkeypatch.setattr(collocations, "SHARD_WORDS", shard_words)
    pick = random.Random(4)
    words = ["The", "cat", "sat", "on", "Éa", "mat x", "w\x1c", "dog"]
    rows = [("".join(pick.choices(words, weights=range(8, 0, -1))[0] + pick.choice([" ", " ", "  ", "\t", ", ", "\n"])
                     for _ in range(60)), pick.choice(["en", "en", "de", None])) for _ in range(60)]
    rows += [("new york city " * 300, "en"), (None, "en"), ("", None), ("once only", "rare")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, n int").repartition(3)
    got = collocations.collocations(docs, longest, 10, 40).orderBy("lang", "rank").collect()
    assert [tuple(r) for r in got] == plain_collocations(rows, longest, 10, 40)
