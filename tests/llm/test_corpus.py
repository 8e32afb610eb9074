"""Corpus operators against plain versions on small rows made up for the tests."""

import hashlib
import os
import random
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tillroll.llm import exact_dedup, fingerprints, jaccard_join, licences, line_dedup, packing, pieces, quality, substring_dedup, warc
from tillroll.operators.graph import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long, family string"


def texts(seed=0, count=60):
    """Random texts with exact and near copies, shared passages, odd spacing and nearly empty ones."""
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)] + ["Éa", "B", "日本"]
    passage = " ".join(draw.choices(vocabulary, k=20))
    out = [None, "", " \n\t", "one", "one", "Two words", "a\x0bb\x0cc", "x " * 40, "\x1fodd\x1f", "a ▁ b▁<|endoftext|> c", "long " + "z" * 5000]
    while len(out) < count:
        words = draw.choices(vocabulary, k=draw.choice([3, 12, 40, 150]))
        if draw.random() < 0.3:
            words[len(words) // 2 : len(words) // 2] = passage.split()
        out.append(draw.choice(["\n", " ", "  "]).join(words))
        if draw.random() < 0.4:
            words[draw.randrange(len(words))] = "changed"
            out += [" ".join(words), out[-1]]
    return out


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3 - 20, t, "en", ["a", "b", None][i % 3], None, "clash") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, DOCS).repartition(4)


@pytest.fixture(scope="module")
def plain(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def ngrams(text, size):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("size, threshold", [(3, "0.9"), (5, "0.8"), (1, "0.5")])
def test_near_duplicates(docs, plain, size, threshold):
    sets = {i: ngrams(t, size) for i, t in plain.items()}
    group = {i: i for i in sets}
    for _ in sets:  # labels settle after as many rounds as the longest chain of links
        for a in sets:
            for b in sets:
                if sets[a] and len(sets[a] & sets[b]) >= Fraction(threshold) * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(docs, size, float(threshold)).collect()}
    assert found == {i: (len(s), group[i]) for i, s in sets.items()}


@pytest.mark.parametrize("threshold", ["0.8", "0.9"])
def test_similar_sets_share_a_part(threshold):
    draw, limit = np.random.default_rng(1), Fraction(threshold)
    for _ in range(4000):
        size = int(draw.integers(2, 60))
        a = np.unique(draw.integers(0, 2**63, size).astype(np.uint64))
        lost = int((1 - limit) * size)
        b = np.sort(draw.permutation(a)[: size - int(draw.integers(0, lost + 1))])
        if len(b) >= limit * len(a):
            assert set(jaccard_join.part_signatures(a, limit)) & set(jaccard_join.part_signatures(b, limit))


def test_large_families_are_searched_in_blocks(docs, monkeypatch):
    expected = sorted(jaccard_join.near_duplicates(docs, 3, 0.9).collect())
    monkeypatch.setattr(jaccard_join, "BLOCK_NGRAMS", 100)
    assert sorted(jaccard_join.near_duplicates(docs, 3, 0.9).collect()) == expected


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 90), (95, 90), (7, 7), (50, 50), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, 90: 90, 95: 90, 100: 90, 50: 50}


def test_repeated_passages(docs, plain, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", 4000)
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 7000)
    first, expected = {}, {}
    for i in sorted(plain):
        words = WORD.findall(plain[i])
        gone = [False] * len(words)
        for at in range(len(words) - 12):
            if first.setdefault(tuple(words[at : at + 13]), i) < i:
                gone[at : at + 13] = [True] * 13
        expected[i] = (len(words), sum(gone), [w for w, g in zip(words, gone, strict=True) if not g])
    found = {r.doc_id: (r.n_words, r.n_removed, WORD.findall(r.text)) for r in substring_dedup.remove_repeats(docs).collect()}
    assert found == expected and any(n for _, n, _ in expected.values())


def test_exact_duplicates(spark, docs, plain, tmp_path):
    path = f"{tmp_path}/docs"
    docs.write.parquet(path)
    groups = {}
    for i, text in plain.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text), []).append((-len(text), i))
    expected = {i: (min(g)[1], len(g), hashlib.sha256(key.encode()).hexdigest()) for key, g in groups.items() for _, i in g}
    for digest_chars in (64, 1):  # one digit makes different texts collide
        found = exact_dedup.exact_duplicates(spark, path, digest_chars).collect()
        assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in found} == expected
        assert all(r.kept == (r.doc_id == r.keep_id) for r in found)


def test_exact_duplicates_continue_with_new_files(spark, tmp_path):
    source, state = f"{tmp_path}/docs", f"{tmp_path}/state"
    for ids in ([1, 2], [3]):
        spark.createDataFrame([(i, "same") for i in ids], "doc_id long, text string").write.mode("append").parquet(source)
        groups = exact_dedup.track(spark, source, state).collect()
    assert [(g.group_size, -g.best.minus_id) for g in groups] == [(3, 1)]


def test_packing(docs, plain):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = packing.pack(docs, length=64).toPandas().sort_values(["doc_id", "start"])
    for i, rows in found.groupby("doc_id"):
        ids = np.frombuffer(b"".join(rows.ids), "<u4").tolist()
        assert ids == [*tokenizer.encode(plain[i], add_special_tokens=False).ids, 1] and set(rows.doc_tokens) == {len(ids)}
        assert rows.start.tolist() == (rows.length.cumsum() - rows.length).tolist()
    assert set(found.doc_id) == set(plain)
    for _, rows in found.sort_values("offset").groupby("sequence_id"):
        total = int(rows.length.sum())
        assert rows.offset.tolist() == (rows.length.cumsum() - rows.length).tolist() and total <= 64 and total & (total - 1) == 0


@pytest.mark.parametrize("run", [" " * 1_100_000, "\n" * 1_100_000])
def test_tokens_of_a_very_long_run_of_white_space(run):
    tokenize = packing.ByteTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    ids = tokenize(f"a{run}b")
    assert ids.dtype == np.uint32 and tokenize.encoding.decode(ids.tolist()) == f"a{run}b"
    # The run's last character is cut off from it, as in shorter ones.
    assert ids[:1].tolist() == tokenize("a").tolist() and ids[-2:].tolist() == tokenize(f"a{run[:9]}b")[-2:].tolist()


@pytest.mark.parametrize("compression, block", [("gzip", "128m"), ("none", "700b")])
def test_archives_round_trip(spark, tmp_path, compression, block):
    inner = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    # Payloads that hold whole records or pieces of them, as if to mislead a reader.
    html = [None, "", "é" * 600, "é" * 600, "small", "small", "a" + inner + inner + "b", inner * 3, "WARC/1.", "x\r\n\r\nWARC/1.1\r\n\r\ny" * 50, "é" * 600]
    pages = spark.createDataFrame([(i - 2, None if i == 4 else f"http://h/{i}\n", t) for i, t in enumerate(html)], "page_id long, url string, html string")
    warc.write_archives(pages.repartition(2), f"{tmp_path}/warc", compression=compression)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        spark.conf.set("spark.sql.files.minPartitionNum", "3")
        found = warc.read_archives(spark, f"{tmp_path}/warc")
        spark.conf.set("spark.sql.files.minPartitionNum", "16")  # as if executors had joined in between
        rows = {r.page_id: r for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert set(rows) == {i - 2 for i in range(len(html))}
    for i, text in enumerate(html):
        row, payload = rows[i - 2], (text or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        revisit = i in (2, 3)
        assert (row.record_type, row.refers_to, row.payload) == (("revisit", 8, None) if revisit else ("response", None, text or ""))
        assert row.url == (None if i == 4 else f"http://h/{i}")


def test_pieces_are_the_best_and_decode(docs, plain):
    known = pieces.Pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    def every(text):
        if not text:
            return [0.0]
        out = []
        for end in range(1, len(text) + 1):
            if text[:end] in known.usable:
                out += [known.usable[text[:end]][1] + rest for rest in every(text[end:])]
        return out if text[0] in known.usable else out + [known.worst + rest for rest in every(text[1:])]

    for text in ("a", "the hat", "in in", "ab\nc 日", "  x"):
        ids, score, others = known.encode([text], 4)[0]
        best = sorted(every("▁" + text.replace(" ", "▁")), reverse=True)[:4]
        assert np.allclose([score, *[s for s, _ in others]], best)
        assert known.decode(ids) == text
    decoded = pieces.decode(pieces.encode(docs)).collect()
    assert {r.doc_id: r.text or "" for r in decoded} == plain


@pytest.mark.parametrize("run", [" " * 3001, "." * 3001, "ab" * 1500])
def test_pieces_of_long_runs(run):
    known = pieces.Pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids, score, others = known.encode([run], 4)[0]
    found = {tuple(ids.tolist())}
    for _, changes in others:
        changed = ids.tolist()
        for at, drop, new in reversed(changes):
            changed[at : at + drop] = new
        found.add(tuple(changed))
    assert len(found) == 4 and all(known.decode(np.array(x)) == run for x in found)
    assert sorted([score, *[s for s, _ in others]], reverse=True) == [score, *[s for s, _ in others]]


def test_fingerprints(spark, docs, plain):
    rows = fingerprints.compare_with_edits(docs).collect()
    order = sorted(plain, reverse=True)
    for row in rows:
        text, following = plain[row.doc_id], plain[order[(order.index(row.doc_id) + 1) % len(order)]]
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and row.n_chars == len(text)
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
    by_text = {}
    for row in rows:
        assert by_text.setdefault(plain[row.doc_id], row.fingerprint) == row.fingerprint
    whole = " ".join(f"v{i}" for i in range(4000))
    part = " ".join(f"v{i}" for i in range(1000, 1400))
    pair = spark.createDataFrame([(whole, part)], "a string, b string").select(*[fingerprints.fingerprint(c).alias(c) for c in ("a", "b")])
    inside, like, joint = pair.select(fingerprints.containment(pair.b, pair.a), fingerprints.likeness(pair.a, pair.b), fingerprints.merged(pair.a, pair.b) == pair.a).first()
    assert inside == 1 and abs(like - 0.1) < 0.05 and joint


def test_boilerplate_lines(spark):
    rows = [(i, f"menu\nown {i}\n\nmenu", "site") for i in range(20)] + [(20, "menu", "site"), (21, None, "site"), (22, "menu\nx", None), (23, "", "site")]
    found = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found == {**{i: f"own {i}\n" for i in range(20)}, 20: "menu", 21: None, 22: "menu\nx", 23: ""}


def test_quality_model_tells_marked_texts(spark):
    draw = random.Random(3)
    vocabulary = [f"{a}{b}" for a in "abcdefgh" for b in "aeiou"]
    rows = []
    for i in range(600):
        words = draw.choices(vocabulary, k=30)
        rows.append((i, " ".join(w + "$$" if i % 4 == 0 else w for w in words), int(i % 4 != 0)))
    docs = spark.createDataFrame([*[(i, t) for i, t, _ in rows], (1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 400], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.score(docs, quality.train(docs, labels)).collect()}
    assert all((scores[i] >= 0.3) == bool(q) for i, _, q in rows if i >= 400)
    assert scores[1000] == scores[1001] and 0 <= scores[1000] <= 1
    assert len(quality.score(docs, quality.train(docs, labels.where("false"))).select("score").distinct().collect()) == 1


def test_licences():
    grant = (
        "# Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software and associated documentation files (the \"Software\"), to deal\n"
        "# in the Software without restriction, including the rights to use it, subject to\n# the following conditions:\n#\n"
        "# The above copyright notice and this permission notice shall be included in all\n# copies or substantial portions of the Software.\n"
    )
    assert licences.sentence_ids(grant) == ["mit-grant", "mit-notice"]
    assert licences.match_rules(["mit-grant", "mit-notice"]) == []
    assert licences.match_rules(["mit-short", "mit-grant", "mit-notice", "mit-as-is", "mit-liability", "cc-by"]) == ["MIT", "CC-BY"]
    text = "A heading\nLicensed under the Apache License, Version 2.0.\nMore. Licensed under CC BY-NC 4.0."
    assert licences.match_rules(licences.sentence_ids(text)) == ["Apache-2.0", "CC-BY-NC"]
    assert licences.sentence_ids("My driving license is under the table.") == []


WARRANTY = """
This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.
"""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_END = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT DAMAGES.
"""
# The notices as their licences publish them.
NOTICES = [
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""),
    ("MIT", """MIT License

Copyright (c) 2020 The authors

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""),
    ("BSD-2-Clause", BSD + BSD_END),
    ("BSD-3-Clause", BSD + "\n3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.\n" + BSD_END),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS."""),
    ("GPL-2.0-or-later", """This program is free software; you can redistribute it and/or
modify it under the terms of the GNU General Public License
as published by the Free Software Foundation; either version 2
of the License, or (at your option) any later version.
""" + WARRANTY),
    ("GPL-3.0-or-later", """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.
""" + WARRANTY),
    ("LGPL", """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("CC-BY", "This work is licensed under the Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA", "This work is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC", "This work is licensed under the Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and\nrelated or neighboring rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]


@pytest.mark.parametrize("comment", ["", "# ", " * ", "// "])
@pytest.mark.parametrize("licence, notice", NOTICES)
def test_published_notices(licence, notice, comment):
    text = "\n".join(comment + line for line in notice.split("\n"))
    assert licences.match_rules(licences.sentence_ids(text)) == [licence]


@pytest.mark.parametrize("text, stated", [
    ("This software is released under the MIT License.", ["MIT"]),
    ("This project is licensed under the Apache License 2.0.", ["Apache-2.0"]),
    ("This project is licensed under the MIT License - see the LICENSE file for details.", ["MIT"]),
    ("The code in this folder is\ndistributed under the terms of the 3-clause BSD licence, see [LICENSE](LICENSE).", ["BSD"]),
    ("Unless otherwise noted, all files are available under the GNU GPL v2 or later.", ["GPL-2.0-or-later"]),
    ("Our tool is published under the GNU General Public License (GPL), version 3.", ["GPL-3.0"]),
    ("The library is licensed under the LGPL v2.1 by its authors.", ["LGPL"]),
    ("These files are released under the Mozilla Public License 2.0", ["MPL-2.0"]),
    ("It is dual-licensed under MIT and Apache-2.0.", ["MIT", "Apache-2.0"]),
    ("The code is licensed under the MIT license and the texts are licensed under CC BY-SA 4.0.", ["MIT", "CC-BY-SA"]),
    ("Photos are available under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 licence.", ["CC-BY-NC-SA"]),
    ("Copyright 2020 The authors, released under the MIT License.", ["MIT"]),
    ("The tool is free software licensed under the Apache Software License, version 2.", ["Apache-2.0"]),
    ("Texts are released under CC BY 4.0, no warranty.", ["CC-BY"]),
    ("The data is released under CC0 1.0 Universal, without conditions.", ["CC0-1.0"]),
    ("This software is not licensed under the MIT License.", []),
    ("Check whether the code is licensed under the MIT License.", []),
    ("The driver is licensed under the mitigation act.", []),
])
def test_short_statements(text, stated):
    assert licences.match_rules(licences.sentence_ids(text)) == stated


def test_licence_in_a_narrow_column():
    notice = dict(NOTICES)["MIT"]
    assert licences.match_rules(licences.sentence_ids("\n".join(notice.split()))) == ["MIT"]


def test_empty_tables(spark, empty, tmp_path):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    path = f"{tmp_path}/docs"
    empty.write.parquet(path)
    results = [
        jaccard_join.near_duplicates(empty), substring_dedup.remove_repeats(empty), packing.pack(empty), fingerprints.compare_with_edits(empty),
        line_dedup.drop_boilerplate(empty), quality.score(empty, quality.train(empty, labels)), licences.scan(empty), pieces.decode(pieces.encode(empty)),
        exact_dedup.exact_duplicates(spark, path),
    ]
    assert all(not result.collect() for result in results)
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/warc")
    assert not warc.read_archives(spark, f"{tmp_path}/warc").collect()


def test_words_are_hashed_alike_wherever_they_stand():
    from tillroll.llm import words

    found = words.split(pa.array(["aa b", None, "b aa\tB"]), lower=True)
    a, b, c, d, e = found.hashes.tolist()
    assert (a, b, b) == (d, c, e) and a != b and found.first.tolist() == [0, 2, 2, 5]
