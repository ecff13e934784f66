"""Quality, licences, tokens, packing and benchmark overlap on small made-up texts."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm import decontaminate, licences, packing, quality_neighbours, quality_rules, token_counts
from tallyhouse.llm.vocabulary import default_vocabulary

SCHEMA = "doc_id long, text string, id int, score int"
ODD = ["", "  a  b", " x", "x ", "a \n b\n\n c  ", "it's we'll <|endoftext|> a<|endoftext|>b", "ünï 12 3a!!  \t\r\n",
       " x   y 　 ", "a\x1c b", " ' s 's", "日本語 テスト 👩‍👩‍👧", "\n", "word " * 3000, None, "word " * 3000]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def ids():
    library = Tokenizer.from_file(default_vocabulary())
    return [library.encode(t or "", add_special_tokens=False).ids for t in ODD]


def test_token_counts_equal_the_library(spark, ids):
    got = token_counts.count_tokens(frame(spark, ODD), default_vocabulary()).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in got} == {
        i: (len((t or "").encode()), len(x)) for i, (t, x) in enumerate(zip(ODD, ids))}


def test_packing_gives_every_token_once(spark, ids):
    rows = packing.pack(frame(spark, ODD), default_vocabulary()).collect()
    pieces, sequences = {}, {}
    for r in rows:
        part = np.array(ids[r.doc_id] + [0], "<u4")[r.start:r.start + r.length]
        assert len(part) == r.length and zlib.crc32(part.tobytes()) == r.ids_crc32
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc, parts in pieces.items():
        assert [p for p, _, _ in sorted(parts)] == list(range(len(parts)))
        assert sum(n for _, _, n in parts) == len(ids[doc]) + 1
        assert all(n == 2048 for _, _, n in sorted(parts)[1:])
    assert len(pieces) == len(ODD)
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048


@pytest.mark.parametrize("text", [
    "a" + " " * 2_000_000 + "b", "\n" * 2_000_000 + "x", " x" + "\t" * 2_000_000,
    ("a" + " " * 150_000) * 3 + "\x1c" + "\u3000" * 120_000 + "é"])
def test_very_long_blanks_give_the_ids_of_the_library(text):
    library = Tokenizer.from_file(default_vocabulary())
    ids = packing.token_ids(packing.encoding(default_vocabulary()), text)
    assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


def fewest_bins(lengths: list[int], size: int) -> int:
    """By trying every place for every document, longest first."""
    best = len(lengths)

    def place(rest: list[int], rooms: list[int]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if not rest:
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= rest[0]}:
            left = list(rooms)
            left[left.index(room)] -= rest[0]
            place(rest[1:], left)
        place(rest[1:], [*rooms, size - rest[0]])

    place(sorted(lengths, reverse=True), [])
    return best


def test_search_is_close_to_the_fewest_bins_for_half_full_documents():
    pick, over = random.Random(6), []
    for _ in range(150):
        lengths = [pick.randint(20, 70) for _ in range(9)]
        bins = packing.improve(packing.best_fit(lengths, 100), lengths, 100)
        assert sorted(sum(bins, [])) == list(range(9)) and max(sum(lengths[i] for i in b) for b in bins) <= 100
        over.append(len(bins) - fewest_bins(lengths, 100))
    assert max(over) <= 1 and sum(over) <= 8


def test_local_search_empties_bins():
    lengths = [6, 4, 3, 3, 2, 2]
    bins = packing.improve([[0, 2], [1, 3, 4], [5]], lengths, 10)
    assert len(bins) == 2 and sorted(sum(bins, [])) == list(range(6))
    assert max(sum(lengths[i] for i in b) for b in bins) <= 10


def test_quality_vote_separates_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    got = quality_neighbours.quality_scores_job(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in got]) > 0.97


def test_quality_vote_on_odd_rows(spark):
    docs = frame(spark, ODD)
    none = quality_neighbours.fit_quality_model(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.score for r in quality_neighbours.score_quality(docs, none).collect()} == {0.0}
    some = quality_neighbours.fit_quality_model(docs, spark.createDataFrame([(4, 1), (6, 0), (99, 1), (5, None)], "doc_id long, quality int"))
    scores = {r.doc_id: r.score for r in quality_neighbours.score_quality(docs, some).collect()}
    assert scores[0] == scores[13] == 0.0 and all(0 <= s <= 1 for s in scores.values()) and len(scores) == len(ODD)
    assert quality_neighbours.keep_good_documents(docs, some).columns == docs.columns


def test_quality_rules(spark):
    prose = " ".join(f"Some word{i} here." for i in range(40))
    menu = "Home | News | About | Contact | Help"
    texts = [prose, prose + "\n" + menu, "\n".join([menu] * 30), "SHOUT!! " * 60, None, "", "short text.",
             "\n".join(f"%%% tok{i} ### $$$" for i in range(40))]
    got = {r.doc_id: r for r in quality_rules.apply_quality_rules(frame(spark, texts)).collect()}
    assert [got[i].kept for i in range(len(texts))] == [True, True] + [False] * 6
    assert got[2].n_dup_lines == 29 and got[2].n_repeat_words == got[2].n_words == 270
    assert quality_rules.line_fails(menu) in ("symbols", "navigation")


def test_licences(spark):
    notice = ("Licensed under the Apache License, Version 2.0 (the \"License\");\nyou may not use this file except\n"
              "in compliance with the License.")
    texts = ["Text.\nReleased under the MIT License.\nMore text", "All rights  reserved.\nall rights reserved",
             "Licensed under the Apache License, Version 2.0.\nOther", notice, None, "", "The MIT licence is short."]
    got = {(r.doc_id, r.licence): r.occurrences for r in licences.find_licences(frame(spark, texts)).collect()}
    assert got == {(0, "MIT"): 1, (1, "proprietary"): 2, (2, "Apache-2.0"): 1, (3, "Apache-2.0"): 1}
    assert stated(spark, [notice]) == [(0, "Apache-2.0", "notice", 1)]


def test_rules_prefer_the_longer_notice(spark):
    rows = [(1, 1, ["apache2-short", "apache2-compliance", "mit-short"]), (2, 2, ["apache2-compliance"])]
    got = licences.match_rules(spark.createDataFrame(rows, "doc_id long, row long, sentences array<string>")).collect()
    assert sorted((r.doc_id, r.licence, r.kind) for r in got) == [(1, "Apache-2.0", "notice"), (1, "MIT", "reference")]


def test_benchmark_passages_are_found_even_reordered(spark):
    pick = random.Random(4)
    prose = lambda n: [f"t{pick.randrange(10 ** 6)}" for _ in range(n)]
    item = prose(30)
    moved = item[15:] + prose(3) + item[:15]
    texts = [" ".join(prose(50) + item + prose(50)).upper(), " ".join(moved), " ".join(prose(400)), None, "",
             " ".join(item[:8]), " ".join(item)]
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short"), (7, " ".join(item))], "item_id long, text string")
    docs = frame(spark, texts)
    got = {r.doc_id: (r.item_id, r.covered_words, r.tiles) for r in decontaminate.benchmark_overlap(docs, items).collect()}
    assert got == {0: (7, 30, 1), 1: (7, 30, 2), 6: (7, 30, 1)}
    kept = decontaminate.keep_uncontaminated(docs, items)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5]


def test_benchmark_items_that_repeat_a_line_are_found(spark):
    line = "row row row your boat gently down the stream"
    item = " ".join((line.split() * 12)[:100])
    docs = frame(spark, [item, f"Before it. {item} After it.", line])
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    got = decontaminate.benchmark_overlap(docs, items).collect()
    assert sorted((r.doc_id, r.covered_words, r.tiles) for r in got) == [(0, 100, 1), (1, 100, 1)]
    assert [r.doc_id for r in decontaminate.keep_uncontaminated(docs, items).collect()] == [2]


# Notices as their licences publish them, with made-up holders.
GNU_NOTICE = """Copyright (C) 2020 Some Holder

This {0} is free software{1} you can redistribute it and/or modify
it under the terms of the GNU {2} Public License as published by
the Free Software Foundation{3} either version {4} of the License, or
(at your option) any later version.

This {0} is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU {2} Public License for more details.
"""


def stated(spark, texts):
    found = licences.find_licences(frame(spark, texts)).collect()
    return sorted((r.doc_id, r.licence, r.kind, r.occurrences) for r in found)


def test_gpl_notice(spark):
    notice = GNU_NOTICE.format("program", ":", "General", ",", 3)
    assert stated(spark, [notice, notice.replace("\n", "\n# ")]) == [
        (0, "GPL-3.0-or-later", "notice", 1), (1, "GPL-3.0-or-later", "notice", 1)]


def test_known_sentences_are_single_pieces(spark):
    texts = [(text,) for known in licences.SENTENCES.values() for text in known]
    pieces = spark.createDataFrame(texts, "text string").select("text", F.split("text", licences.SENTENCE_END).alias("p"))
    assert pieces.where(F.size("p") > 1).collect() == []


def test_apache_header_in_a_comment(spark):
    header = """/*
 * Copyright 2020 Some Holder
 *
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 * You may obtain a copy of the License at
 *
 *     http://www.apache.org/licenses/LICENSE-2.0
 *
 * Unless required by applicable law or agreed to in writing, software
 * distributed under the License is distributed on an "AS IS" BASIS,
 * WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
 */"""
    found = licences.find_licences(frame(spark, [header])).collect()
    assert [(r.licence, r.kind, r.occurrences, r.sentences) for r in found] == [
        ("Apache-2.0", "notice", 1, ["apache2-short", "apache2-compliance", "apache2-copy", "apache2-as-is"])]


def test_wrapped_notice_alone_in_its_text(spark):
    texts = ["All rights\nreserved.", "All rights  reserved.", "# All rights\n# reserved.", "All rights are reserved."]
    assert stated(spark, texts) == [(i, "proprietary", "reference", 1) for i in range(3)]


def test_published_notices(spark):
    conditions = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted "
                  "provided that the following conditions are met:\n\n1. Redistributions of source code must retain "
                  "the above copyright notice.\n")
    endorse = ("3. Neither the name of {} nor the names of its\n   contributors may be used to endorse or promote "
               "products derived from\n   this software without specific prior written permission.\n")
    permission = ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without "
                  "fee is hereby granted")
    notices = {
        GNU_NOTICE.format("program", ";", "General", ";", 2): "GPL-2.0-or-later",
        GNU_NOTICE.format("library", ";", "Lesser General", ";", 2.1): "LGPL-2.1-or-later",
        GNU_NOTICE.format("library", ":", "Lesser General", ",", 3): "LGPL-3.0-or-later",
        GNU_NOTICE.format("program", ":", "Affero General", ",", 3): "AGPL-3.0-or-later",
        "This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General "
        "Public License version 2 as\npublished by the Free Software Foundation.": "GPL-2.0-only",
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was "
        "not distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/.": "MPL-2.0",
        permission + ", provided that the above\ncopyright notice and this permission notice appear in all copies.": "ISC",
        permission + ",\nprovided that the above copyright notice and this permission notice appear in all copies.": "ISC",
        permission + ".": "0BSD",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        conditions: "BSD-2-Clause",
        conditions + endorse.format("the copyright holder"): "BSD-3-Clause",
        conditions + endorse.format("Some Holder Inc."): "BSD-3-Clause",
        conditions + endorse.format("the University of Somewhere"): "BSD-3-Clause",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0\nInternational License.": "CC-BY-SA-4.0",
        "This project is licensed under the MIT License - see the LICENSE.md file for details": "MIT",
        "Distributed under the Boost Software License, Version 1.0.": "BSL-1.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "Licensed under CC BY 4.0": "CC-BY-4.0",
    }
    assert [(i, name, n) for i, name, _, n in stated(spark, list(notices))] == [
        (i, name, 1) for i, name in enumerate(notices.values())]


def test_known_sentences_have_one_meaning(spark):
    known = licences.known_sentences(spark)
    assert known.groupBy("sentence").count().where("count > 1").collect() == []
    ids = {name for _, _, names in licences.RULES for name in names}
    assert ids <= set(licences.SENTENCES)


def test_repeated_lines_without_full_stops_are_counted(spark):
    assert stated(spark, ["All rights reserved\nAll rights reserved"]) == [(0, "proprietary", "reference", 2)]
