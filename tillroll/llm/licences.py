"""Licences stated in texts, recognised by their sentences.

Texts are normalised first (comment marks, case, punctuation and line breaks don't
count). A known sentence starts where a line or a sentence of the text does, and may run over
any number of lines, colons and semicolons. Short statements ("... is released under ...",
"License: ...", "SPDX-License-Identifier: ...") are one of a few beginnings, whatever their subject,
followed by one or more names of licences. The sequence of
identifiers found is then matched against rules: a licence is stated where its
sentences follow each other in order. Rules are tried in the order below, so longer
licences come before shorter ones that they contain.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import read

REDISTRIBUTE = r"(this \S+ is free software )?you can redistribute it and[/ ]or modify it under the terms of the gnu"
LATER = r"of the license or at your option any later version"

# Identifier and wording of licence sentences, as regular expressions over normalised text; " .* " stands for any words.
SENTENCES = {
    "apache-2": r"(licensed|the asf licenses this file to you) under the apache license version 2\.0 the license",
    "apache-comply": r"you may not use this file except in compliance with the license",
    "apache-copy": r"you may obtain a copy of the license at",
    "apache-as-is": r"unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied",
    "apache-limits": r"see the license for the specific language governing permissions and limitations under the license",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction .* subject to the following conditions",
    "mit-notice": r"the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "mit-as-is": r"the software is provided as is without warranty of any kind express or implied .* noninfringement",
    "mit-liability": r"in no event shall the authors or copyright holders be liable for any claim damages or other liability .* dealings in the software",
    "isc-grant": r"permission to use copy modify and([/ ]or)? distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "isc-as-is": r"the software is provided as is and the author disclaims all warranties with regard to this software",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": r"redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and[/ ]or other materials provided with the distribution",
    "bsd-endorse": r"neither the name of .* may be used to endorse or promote products derived from this software without specific prior written permission",
    "bsd-as-is": r"this software is provided by .* as is and any express or implied warranties .* are disclaimed",
    "gpl-2-later": rf"{REDISTRIBUTE} general public license( as published by the free software foundation)? either version 2 {LATER}",
    "gpl-3-later": rf"{REDISTRIBUTE} general public license( as published by the free software foundation)? either version 3 {LATER}",
    "lgpl-later": rf"{REDISTRIBUTE} (lesser|library) general public license( as published by the free software foundation)? either version [23](\.\d)? {LATER}",
    "agpl-3-later": rf"{REDISTRIBUTE} affero general public license( as published by the free software foundation)? either version 3 {LATER}",
    "gpl-as-is": r"this \S+ is distributed in the hope that it will be useful but without any warranty",
    "mpl-2": r"this source code form is subject to the terms of the mozilla public license v\.? ?2\.0",
    "boost-grant": r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
    "apache-2-title": r"apache license version 2\.0 january 2004",
    "gpl-2-title": r"gnu general public license version 2 june 1991",
    "gpl-3-title": r"gnu general public license version 3 29 june 2007",
    "lgpl-title": r"gnu (lesser|library) general public license version (2 june 1991|2\.1 february 1999|3 29 june 2007)",
    "agpl-3-title": r"gnu affero general public license version 3 19 november 2007",
    "epl-2-title": r"eclipse public license - v 2\.0",
    "epl-terms": r"the accompanying program is provided under the terms of this eclipse public license",
    "cc0-waiver": r"to the extent possible under law .* waived all copyright and related or neighboring rights",
    "unlicense": r"this is free and unencumbered software released into the public domain",
}

GPL = r"(gnu )?(general public license|gpl)( gpl)?( as published by the free software foundation)?( either)?[ -]?(version |v\.? ?)?"
CC, CC_END = r"(creative commons|cc)[ -](attribution|by)", r"([ -]\d\.\d)?( international| unported)?( license)?(?![ -]+((nc|nd|sa)\b|non-?commercial|no-?deriv|share[ -]?alike))"
NC, ND, SA = r"[ -]+(nc|non-?commercial)", r"[ -]+(nd|no-?deriv\w*)", r"[ -]+(sa|share[ -]?alike)"

# Identifier and name of the licence in short statements.
NAMES = {
    "apache-2-short": r"apache([ -](software )?license)?[ -](version |v\.? ?)?2(\.0)?( license)?",
    "mit-short": r"mit( license)?",
    "bsd-short": r"((new|simplified|revised|modified|[234][ -]clause) )*bsd([ -][234][ -]clause)?( license)?",
    "gpl-2-short-later": GPL + r"2(\.0)?( of the license)?(\+|[ -]or[ -]((at your option )?any )?later)",
    "gpl-3-short-later": GPL + r"3(\.0)?( of the license)?(\+|[ -]or[ -]((at your option )?any )?later)",
    "gpl-2-short": GPL + r"2(\.0)?([ -]only)?",
    "gpl-3-short": GPL + r"3(\.0)?([ -]only)?",
    "lgpl-short": r"((gnu )?(lesser|library) general public license|(gnu )?lgpl([ -]?v?[23](\.\d)?\+?([ -]only|[ -]or[ -]later)?)?)",
    "agpl-short": r"(gnu )?(affero general public license|agpl)( agpl)?([ -]?(version |v\.? ?)?3(\.0)?)?(\+|[ -]only|[ -]or[ -]((at your option )?any )?later)?",
    "epl-2-short": r"(eclipse public license|epl)( epl)?[ -](- )?(version |v\.? ?)?2(\.0)?",
    "boost-short": r"(boost software license|bsl)( bsl)?[ -](- )?(version |v\.? ?)?1(\.0)?",
    "isc-short": r"isc( license)?",
    "unlicense-short": r"unlicense",
    "mpl-2-short": r"(mozilla public license|mpl)( mpl)?[ -](version |v\.? ?)?2(\.0)?",
    "cc-by-nc-sa": CC + NC + SA + CC_END,
    "cc-by-nc-nd": CC + NC + ND + CC_END,
    "cc-by-nc": CC + NC + CC_END,
    "cc-by-nd": CC + ND + CC_END,
    "cc-by-sa": CC + SA + CC_END,
    "cc-by": CC + CC_END,
    "cc0": r"(creative commons )?(cc0|cc zero)([ -]1\.0)?( universal)?( license)?",
}

# Licence and the sentences that state it, in their order.
RULES = [
    ("Apache-2.0", ("apache-2", "apache-comply", "apache-copy", "apache-as-is", "apache-limits")),
    ("MIT", ("mit-grant", "mit-notice", "mit-as-is", "mit-liability")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse", "bsd-as-is")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-as-is")),
    ("ISC", ("isc-grant", "isc-as-is")),
    # A licence's full text ends with a model of the notice for programs under it.
    ("GPL-2.0", ("gpl-2-title", "gpl-2-later")),
    ("GPL-3.0", ("gpl-3-title", "gpl-3-later")),
    ("AGPL-3.0", ("agpl-3-title", "agpl-3-later")),
    ("GPL-2.0-or-later", ("gpl-2-later",)),
    ("GPL-3.0-or-later", ("gpl-3-later",)),
    ("LGPL", ("lgpl-later",)),
    ("AGPL-3.0", ("agpl-3-later",)),
    ("Apache-2.0", ("apache-2-title",)),
    ("GPL-2.0", ("gpl-2-title",)),
    ("GPL-3.0", ("gpl-3-title",)),
    ("LGPL", ("lgpl-title",)),
    ("AGPL-3.0", ("agpl-3-title",)),
    ("EPL-2.0", ("epl-2-title", "epl-terms")),
    ("BSL-1.0", ("boost-grant",)),
    ("Apache-2.0", ("apache-2",)),
    ("Apache-2.0", ("apache-2-short",)),
    ("MIT", ("mit-short",)),
    ("BSD", ("bsd-short",)),
    ("GPL-2.0-or-later", ("gpl-2-short-later",)),
    ("GPL-3.0-or-later", ("gpl-3-short-later",)),
    ("GPL-2.0", ("gpl-2-short",)),
    ("GPL-3.0", ("gpl-3-short",)),
    ("LGPL", ("lgpl-short",)),
    ("AGPL-3.0", ("agpl-short",)),
    ("EPL-2.0", ("epl-2-short",)),
    ("BSL-1.0", ("boost-short",)),
    ("ISC", ("isc-short",)),
    ("Unlicense", ("unlicense-short",)),
    ("MPL-2.0", ("mpl-2",)),
    ("MPL-2.0", ("mpl-2-short",)),
    ("CC-BY-NC-SA", ("cc-by-nc-sa",)),
    ("CC-BY-NC-ND", ("cc-by-nc-nd",)),
    ("CC-BY-NC", ("cc-by-nc",)),
    ("CC-BY-ND", ("cc-by-nd",)),
    ("CC-BY-SA", ("cc-by-sa",)),
    ("CC-BY", ("cc-by",)),
    ("CC0-1.0", ("cc0",)),
    ("CC0-1.0", ("cc0-waiver",)),
    ("Unlicense", ("unlicense",)),
]

# Every known sentence has one of these words, so texts without them need no closer look.
SIGNS = re.compile(r"licen[sc]|permission|warrant|redistribut|liable|notice|public\W+domain|regard|hope\W+that|waived|released|available|distributed|published", re.I)
PARAGRAPH_END = re.compile(r"\n\s*\n")
SENTENCE_END = re.compile(r"(?<=[.:;!?])\s+|\n")
MARKS = re.compile(r"^[ \t]*(?://+|/?\*+/?|#+|;+|-+|<!--)?[ \t]*", re.M)
NOISE = re.compile(r"[^\w./+-]+|[./](?=\s|$)", re.A)


def _pattern(wording: str) -> str:
    """``wording`` as whole words, with a line break allowed at every space."""
    return f"(?:{wording})(?!\\S)".replace(" ", r"\s")


def _any_of(wordings: dict[str, str]) -> str:
    return "|".join(f"(?P<{name.replace('-', '_')}>{_pattern(wording)})" for name, wording in wordings.items())


# The first words of each sentence, and the others that must follow somewhere in the paragraph.
OPENINGS = {name: wording.split(" .* ")[0] for name, wording in SENTENCES.items()}
FOLLOWING = {name: [re.compile(rf"(?<!\S){_pattern(part)}") for part in wording.split(" .* ")[1:]] for name, wording in SENTENCES.items()}
# How short statements begin: within a sentence, as a tag of their own, or as a use of something called a licence.
UNDER = "|".join(
    [
        _pattern(r"(dual-)?(released|available|distributed|licensed|published) under( either of| both| the terms (and conditions )?of| version 2\.0 of)*( the| an?)?"),
        r"spdx-license-identifier",
        r"^(?:[^\s.]+ )?license(?=\n)",
        r"uses(?:\s(?:the|an?))?(?=\s(?:\S+\s){1,5}license(?!\S))",
    ]
)
KNOWN = re.compile(rf"^(?:{_any_of(OPENINGS)})|(?<!\S)(?:{UNDER})\s(?:{_any_of(NAMES)})", re.M)
ANOTHER = re.compile(rf"\s(?:(?:and|or|and/or)\s)?(?:(?:the|an?)\s)?(?:{_any_of(NAMES)})")
# What turns a short statement right after it into a denial or a condition.
DENIAL = re.compile(r"\b(?:not|isn\st|aren\st|(?:if|whether|unless)\s(?:\S+\s){1,3}(?:is|are))\s\Z")


def normalise(sentence: str) -> str:
    """Lower-case words with one space between them, without punctuation around them."""
    return " ".join(NOISE.sub(" ", sentence.lower().replace("licence", "license")).split())


def sentence_ids(text: str) -> list[str]:
    """Identifiers of the known licence sentences of ``text``, in order."""
    found = []
    if not SIGNS.search(text):
        return found
    for paragraph in PARAGRAPH_END.split(MARKS.sub("", text)):
        if SIGNS.search(paragraph):
            found += _paragraph_ids("\n".join(filter(None, map(normalise, SENTENCE_END.split(paragraph)))))
    return found


def _paragraph_ids(text: str) -> list[str]:
    """The same for one paragraph, normalised, with a line for each line or sentence."""
    found, at, missing = [], 0, set()
    while match := KNOWN.search(text, at):
        name, at = match.lastgroup.replace("_", "-"), match.end()
        if name in NAMES:
            if not DENIAL.search(text, max(0, match.start() - 100), match.start()):
                found.append(name)
                while match := ANOTHER.match(text, at):
                    found.append(match.lastgroup.replace("_", "-"))
                    at = match.end()
            continue
        end = at
        for part in FOLLOWING[name]:
            # Words that no longer follow here don't follow later openings either.
            match = None if part in missing else part.search(text, end)
            if not match:
                missing.add(part)
                break
            end = match.end()
        else:
            found.append(name)
            at = end
    return found


def match_rules(ids: list[str]) -> list[str]:
    """Licences that the sequence states, in the order of the text; each sentence serves one rule."""
    ids, found = list(ids), []
    for licence, rule in RULES:
        at = 0
        while at + len(rule) <= len(ids):
            if tuple(ids[at : at + len(rule)]) == rule:
                found.append((at, licence))
                ids[at : at + len(rule)] = [""] * len(rule)
            at += 1
    return list(dict.fromkeys(licence for _, licence in sorted(found)))


def scan(docs: DataFrame) -> DataFrame:
    """(doc_id, licences, sentences) for every row of ``docs`` (doc_id, text).

    ``licences`` names each licence once, ``sentences`` lists the identifiers of all known
    sentences, also of those that complete no rule. Both are empty for null and empty texts.
    """

    def scanned(batches):
        for batch in batches:
            ids = [sentence_ids(text or "") for text in batch.column("text").to_pylist()]
            columns = [batch.column("doc_id"), pa.array(map(match_rules, ids), pa.list_(pa.string())), pa.array(ids, pa.list_(pa.string()))]
            yield pa.record_batch(columns, ["doc_id", "licences", "sentences"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scanned, "doc_id long, licences array<string>, sentences array<string>")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document states."""
    return scan(read(spark, data_dir, "documents"))
