"""Licence notices, recognised by their sentences.

Sentences are normalised (lower case, letters, digits and dots of version numbers only) and
looked up among known licence sentences. What a document holds is then a sequence of sentence
identifiers, which ordered rules turn into licences: a rule names identifiers that must follow
one another, and a longer rule wins over one that it contains.

Known are the published notices of the Apache, MIT, BSD, ISC, zlib, Boost, Mozilla, Eclipse and GNU
licences, the Unlicense, Creative Commons and CC0, and one-line statements such as "Licensed under
the MIT License". Other licences, licence tags and links give no row.

Only DataFrame functions are used. A text that is NULL, empty or without a licence sentence
gives no row. Rows are scanned one by one: repeated rows give repeated results, and a notice
that a text repeats is reported once with its number of occurrences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.documents import read_documents

WORKS = ["program", "library", "software", "file", "package", "code"]

# Known licence sentences by identifier, in plain spelling; they are normalised like texts. Each
# is one piece of a text cut at SENTENCE_END, so it ends at the first colon or semicolon.
SENTENCES = {
    "apache2-short": [
        "Licensed under the Apache License, Version 2.0 (the \"License\");",
        "The ASF licenses this file to You under the Apache License, Version 2.0 (the \"License\");"],
    "apache2-compliance": [
        "you may not use this file except in compliance with the License"],
    "apache2-copy": ["You may obtain a copy of the License at"],
    "apache2-as-is": [
        "Unless required by applicable law or agreed to in writing, software distributed under the "
        "License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, "
        "either express or implied"],
    "mit-grant": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        "and associated documentation files (the \"Software\"), to deal in the Software without "
        "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
        "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
        "Software is furnished to do so, subject to the following conditions:"],
    "mit-notice": [
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software",
        "The above copyright notice and this permission notice (including the next paragraph) shall be "
        "included in all copies or substantial portions of the Software"],
    "gpl-free": [f"This {work} is free software:" for work in WORKS],
    "gpl-warranty": [
        f"This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;"
        for work in WORKS],
    "gpl-fitness": [
        "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE"],
    "bsd-conditions": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met:"],
    "bsd-advertising": [
        "All advertising materials mentioning features or use of this software must display the "
        "following acknowledgement:"],
    # Holders are named before this part, which is what normalising leaves of the sentence.
    "bsd-endorse": [
        "nor the names of its contributors may be used to endorse or promote products derived from "
        "this software without specific prior written permission",
        "The name of the author may not be used to endorse or promote products derived from this "
        "software without specific prior written permission"],
    "isc-grant": [
        f"Permission to use, copy, modify, {joined} distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this permission "
        "notice appear in all copies" for joined in ("and", "and/or")],
    "0bsd-grant": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted"],
    "zlib-grant": [
        "Permission is granted to anyone to use this software for any purpose, including commercial "
        "applications, and to alter it and redistribute it freely, subject to the following restrictions:"],
    "boost-grant": [
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of "
        "the software and accompanying documentation covered by this license (the \"Software\") to use, "
        "reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative "
        "works of the Software, and to permit third-parties to whom the Software is furnished to do so, "
        "all subject to the following:"],
    "unlicense-free": ["This is free and unencumbered software released into the public domain"],
    # The notice goes on with "2.0.", which is cut off after the abbreviation's full stop.
    "mpl2-terms": ["This Source Code Form is subject to the terms of the Mozilla Public License, v."],
    "epl2-terms": [
        "This program and the accompanying materials are made available under the terms of the Eclipse "
        f"Public License {version} which is available at {scheme}://www.eclipse.org/legal/epl-2.0"
        for version in ("2.0", "v2.0") for scheme in ("http", "https")],
    "cc0": ["This work is dedicated to the public domain under CC0 1.0"],
    "cc0-dedication": [
        "To the extent possible under law, the author(s) have dedicated all copyright and related and "
        "neighboring rights to this software to the public domain worldwide"],
    "reserved": ["All rights reserved"],
}

# Ordered rules: licence, kind of notice and the sentence identifiers that make it up in turn.
# Of rules that match at one place, the first listed wins.
RULES = [
    ("Apache-2.0", "notice", ["apache2-short", "apache2-compliance", "apache2-copy", "apache2-as-is"]),
    ("Apache-2.0", "notice", ["apache2-short", "apache2-compliance"]),
    ("Apache-2.0", "reference", ["apache2-short"]),
    ("MIT", "text", ["mit-grant", "mit-notice"]),
    ("BSD-4-Clause", "text", ["bsd-conditions", "bsd-advertising", "bsd-endorse"]),
    ("BSD-3-Clause", "text", ["bsd-conditions", "bsd-endorse"]),
    ("BSD-2-Clause", "text", ["bsd-conditions"]),
    ("ISC", "text", ["isc-grant"]),
    ("0BSD", "text", ["0bsd-grant"]),
    ("Zlib", "text", ["zlib-grant"]),
    ("BSL-1.0", "text", ["boost-grant"]),
    ("Unlicense", "text", ["unlicense-free"]),
    ("MPL-2.0", "notice", ["mpl2-terms"]),
    ("EPL-2.0", "notice", ["epl2-terms"]),
    ("CC0-1.0", "notice", ["cc0-dedication"]),
    ("CC0-1.0", "reference", ["cc0"]),
    ("proprietary", "reference", ["reserved"]),
]

# Names that follow "Licensed under": licence, identifier and spellings.
NAMES = [
    ("Apache-2.0", "apache2-short", ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License",
                                     "Apache 2.0", "Apache-2.0 License"]),
    ("MIT", "mit-short", ["MIT License", "MIT"]),
    ("BSD-2-Clause", "bsd2-short", ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"]),
    ("BSD-3-Clause", "bsd3-short", ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"]),
    ("ISC", "isc-short", ["ISC License"]),
    ("Zlib", "zlib-short", ["zlib License"]),
    ("BSL-1.0", "boost-short", ["Boost Software License, Version 1.0", "Boost Software License 1.0"]),
    ("MPL-2.0", "mpl2-short", ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"]),
    ("EPL-2.0", "epl2-short", ["Eclipse Public License, version 2.0", "Eclipse Public License 2.0", "EPL 2.0"]),
    ("Unlicense", "unlicense-short", ["Unlicense"]),
    ("CC0-1.0", "cc0-short", ["CC0 1.0"]),
]
for _terms, _words in {
        "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
        "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
        "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
    NAMES += [
        (f"CC-{_terms}-4.0", f"cc-{_terms.lower()}", [
            f"CC {_terms} 4.0", f"Creative Commons {_words} 4.0 International License"]),
        (f"CC-{_terms}-3.0", f"cc3-{_terms.lower()}", [
            f"CC {_terms} 3.0", f"Creative Commons {_words} 3.0 Unported License"])]

# The GNU notices differ in the licence's name and version. Where a semicolon stands before the
# version, it is a piece of its own.
MODIFY = "you can redistribute it and/or modify it under the terms of the GNU {} Public License"
FOUNDATION = "as published by the Free Software Foundation"
LATER = "either version {} of the License, or (at your option) any later version"
for _family, _kind, _version in [
        ("GPL", "General", "2.0"), ("GPL", "General", "3.0"), ("LGPL", "Library General", "2.0"),
        ("LGPL", "Lesser General", "2.1"), ("LGPL", "Lesser General", "3.0"), ("AGPL", "Affero General", "3.0")]:
    _number = _version.removesuffix(".0")
    _licence, _id = f"{_family}-{_version}", f"{_family.lower()}{_number}"
    _terms, _modify = f"{_kind.split()[0].lower()}-terms", MODIFY.format(_kind)
    _spelled = [f"GNU {_kind} Public License{between}{number}" for between in (", version ", " v")
                for number in {_number, _version}]
    SENTENCES |= {
        _terms: [f"{_modify} {FOUNDATION};"],
        f"version{_number}-later": [LATER.format(_number)],
        f"version{_number}-only": [f"version {_number} of the License"],
        f"{_id}-later": [f"{_modify} {FOUNDATION}, {LATER.format(_number)}"],
        f"{_id}-only": [f"{_modify} {FOUNDATION}, version {_number} of the License",
                        *(f"{_modify}, version {number}, {FOUNDATION}" for number in {_number, _version})]}
    RULES += [(f"{_licence}-or-later", "notice", [f"{_id}-later"]),
              (f"{_licence}-or-later", "notice", [_terms, f"version{_number}-later"]),
              (f"{_licence}-only", "notice", [f"{_id}-only"]),
              (f"{_licence}-only", "notice", [_terms, f"version{_number}-only"])]
    NAMES += [(f"{_licence}-only", f"{_id}-short", _spelled),
              (f"{_licence}-or-later", f"{_id}-short-later", [
                  f"{name} {later}" for name in _spelled for later in ("or later", "or any later version")])]

for _licence, _id, _spelled in NAMES:
    SENTENCES[_id] = SENTENCES.get(_id, []) + [f"Licensed under the {name}" for name in _spelled]
    if (_licence, "reference", [_id]) not in RULES:
        RULES.append((_licence, "reference", [_id]))

# A sentence ends at a closing mark, colon or semicolon before white space, or at a line without
# letters and digits, such as a blank line of a comment; a single line break inside a sentence is
# white space.
SENTENCE_END = r"(?<=[.!?;:])\s+|\n[^\p{L}\p{N}]*\n"
LINE_END = r"\n+"

# Every licence statement holds one of these; words may be parted by whatever normalising drops.
LICENCE_WORDS = "licen[sc]|permission|redistribut|" + "|".join(
    words.replace(" ", r"[^\p{L}\p{N}]+") for words in ("free software", "rights reserved", "public domain"))


# What stands for a sentence's varying parts: how a statement begins and where it points to, and
# who must not be named for endorsement.
SAME_MEANING = [
    (r"^(?:this \p{L}+ is )?(?:licensed|released|distributed|available|made available) under "
     r"(?:the terms of )?(?:the |an? )?", "licensed under "),
    (r"^(licensed under .*?) see (?:the )?license.*", "$1"),
    (r"^(?:[\p{L}\p{N}]{1,4} )?neither the names? of .* nor the names of (?:its|their|any|other) contributors",
     "nor the names of its contributors"),
]


def normalised(sentence: Column) -> Column:
    """Lower case words and version numbers, separated by single spaces, in one wording."""
    words = F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}.]+", " ")
    words = F.trim(F.regexp_replace(words, r"\.(?!\p{N})|(?<!\p{N})\.", ""))
    for pattern, wording in SAME_MEANING:
        words = F.regexp_replace(words, pattern, wording)
    return words


def known_sentences(spark: SparkSession) -> DataFrame:
    """(sentence, sentence_id): the fixed table of licence sentences, normalised."""
    rows = [(text, name) for name, texts in SENTENCES.items() for text in texts]
    return spark.createDataFrame(rows, "text string, sentence_id string").select(
        normalised(F.col("text")).alias("sentence"), "sentence_id").distinct()


def find_licences(docs: DataFrame) -> DataFrame:
    """(doc_id, licence, kind, occurrences, sentences) for every licence a document states.

    ``sentences`` is the document's whole sequence of licence-sentence identifiers. ``docs``
    needs doc_id and text; other columns are not read.
    """
    known = known_sentences(docs.sparkSession)
    # Texts are cut both at sentence ends and at line ends: licence lines often lack a full stop,
    # and long licence sentences are often wrapped. Where a whole sentence is known, its lines don't count.
    texts = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "text").where(
        F.lower("text").rlike(LICENCE_WORDS))
    cut = texts.select("doc_id", "row", F.posexplode(F.split("text", SENTENCE_END)).alias("at", "part"))
    lines = cut.where(F.col("part").contains("\n")).select("doc_id", "row", "at", F.posexplode(F.split("part", LINE_END)).alias("line", "part"))
    pieces = cut.select("doc_id", "row", "at", F.lit(-1).alias("line"), "part").unionByName(
        lines.select("doc_id", "row", "at", "line", "part"))
    found = pieces.select("doc_id", "row", "at", "line", normalised(F.col("part")).alias("sentence")).join(
        F.broadcast(known), "sentence")
    parts = found.groupBy("doc_id", "row", "at").agg(
        F.array_sort(F.collect_list(F.struct("line", "sentence_id"))).alias("found"))
    known_parts = F.when(F.col("found")[0]["line"] < 0, F.slice("found", 1, 1)).otherwise(F.col("found"))
    sequences = (parts.select("doc_id", "row", F.struct("at", known_parts["sentence_id"].alias("ids")).alias("part"))
                 .groupBy("doc_id", "row").agg(F.array_sort(F.collect_list("part")).alias("parts"))
                 .select("doc_id", "row", F.flatten("parts.ids").alias("sentences")))
    return match_rules(sequences)


def match_rules(sequences: DataFrame) -> DataFrame:
    """Apply the ordered rules to (doc_id, row, sentences).

    Each place of a sequence takes the first rule that fits there, unless it lies inside the
    place of an earlier match.
    """
    at = F.sequence(F.lit(1), F.size("sentences"))

    def rule_at(place: Column) -> Column:
        fits = None
        for number, (_, _, ids) in enumerate(RULES):
            same = F.slice("sentences", place, len(ids)) == F.array(*map(F.lit, ids))
            fits = F.when(same, number) if fits is None else fits.when(same, number)
        return fits

    rules = F.array(*(F.struct(F.lit(name).alias("licence"), F.lit(kind).alias("kind"), F.lit(len(ids)).alias("size"))
                      for name, kind, ids in RULES))
    matches = F.filter(F.transform(at, lambda i: F.struct(i.alias("at"), rule_at(i).alias("rule"))),
                       lambda m: m.rule.isNotNull())
    # Walk the matches in order, keeping where the last one taken ends.
    start = F.struct(F.lit(1).alias("next"), F.array().cast("array<int>").alias("taken"))
    walked = F.aggregate("matches", start, lambda s, m: F.when(
        m["at"] >= s["next"], F.struct((m["at"] + F.element_at(F.col("rules"), m["rule"] + 1)["size"]).alias("next"),
                                       F.concat(s["taken"], F.array(m["rule"])).alias("taken"))).otherwise(s))
    return (sequences.withColumn("matches", matches).withColumn("rules", rules)
            .select("doc_id", "row", "sentences", "rules", F.explode(walked["taken"]).alias("rule"))
            .select("doc_id", "row", "sentences", F.element_at("rules", F.col("rule") + 1).alias("rule"))
            .groupBy("doc_id", "row", "sentences", "rule.licence", "rule.kind")
            .agg(F.count("row").alias("occurrences"))
            .select("doc_id", "licence", "kind", "occurrences", "sentences"))


def licences_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licences stated in the documents."""
    return find_licences(read_documents(spark, folder))
