"""Phrases that stand together, against plain counting of all of them."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tillroll.llm import collocations
from tillroll.llm.collocations import Trie


def plain(docs, longest, at_least, absorbed_percent, top):
    """(lang, rank, phrase, a, l, r, n, score) by counting every phrase in Python."""
    counts, totals = Counter(), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            found = re.findall("[^ \t]+", piece)
            totals[lang] += len(found)
            for size in range(1, longest + 1):
                counts.update((lang, *found[i : i + size]) for i in range(len(found) - size + 1))
    rows = {}
    for (lang, *phrase), a in counts.items():
        if len(phrase) < 2 or a < at_least:
            continue
        cuts = [(counts[(lang, *phrase[:k])], counts[(lang, *phrase[k:])]) for k in range(1, len(phrase))]
        score, k = min((1_000_000 * a * a // (l * r), k) for k, (l, r) in enumerate(cuts))
        rows[(lang, *phrase)] = (score, a, *cuts[k])
    absorbed = set()
    for (lang, *phrase), (_, a, *_) in rows.items():
        for size in range(2, len(phrase)):
            for i in range(len(phrase) - size + 1):
                inner = (lang, *phrase[i : i + size])
                if 100 * a >= absorbed_percent * rows[inner][1]:
                    absorbed.add(inner)
    out = []
    for lang in totals:
        best = sorted((-s, -a, " ".join(p).encode(), l, r) for (x, *p), (s, a, l, r) in rows.items() if x == lang and (x, *p) not in absorbed)
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(best[:top], 1)]
    return sorted(out)


def made_up_documents():
    draw = random.Random(4)
    vocabulary = ["New", "York", "city", "the", "THE", "Élan", "élan", "of", "x", "🙂", "a b"]
    docs = [("".join(draw.choice(vocabulary[: draw.choice([3, 11])]) + draw.choice([" ", " ", " ", "  ", "\t", ", ", "\n", ". "]) for _ in range(draw.randrange(60))), draw.choice(["en", "de", None, "und"])) for _ in range(120)]
    return docs + [(None, "en"), ("", None), ("...", "fr"), ("one two " * 30_000, "long"), ("a b", "en")] + docs[:5]


@pytest.mark.parametrize("longest,top,trie_phrases", [(3, 2000, 60), (4, 7, 400_000)])
def test_equals_plain_counting(spark, monkeypatch, longest, top, trie_phrases):
    monkeypatch.setattr(collocations, "TRIE_PHRASES", trie_phrases)
    docs = made_up_documents()
    rows = spark.createDataFrame([(t, lang, i, "w") for i, (t, lang) in enumerate(docs)], "text string, lang string, n long, word string").repartition(5)
    found = collocations.collocations(rows, longest=longest, at_least=4, top=top).collect()
    assert sorted(tuple(r) for r in found) == plain(docs, longest, 4, 50, top)


def test_more_tries_take_no_more_passes_over_the_texts(spark, monkeypatch):
    rows = spark.createDataFrame(made_up_documents(), "text string, lang string").repartition(3).localCheckpoint()
    passes = []
    for trie_phrases in (60, 400_000):
        monkeypatch.setattr(collocations, "TRIE_PHRASES", trie_phrases)
        seen = spark.sparkContext.accumulator(0)

        def watched(batches, seen=seen):
            for batch in batches:
                seen.add(batch.num_rows)
                yield batch

        collocations.collocations(rows.mapInArrow(watched, rows.schema), at_least=4).collect()
        passes.append(seen.value / rows.count())
    assert passes == [3, 3]


def test_without_rows_or_phrases(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert collocations.collocations(empty).count() == 0
    assert collocations.collocations(spark.createDataFrame([("a b c", "en")], "text string, lang string")).count() == 0


@pytest.mark.parametrize("count,alphabet", [(1, 1), (500, 7), (20_000, 900), (30_000, 70_000)])
def test_trie_finds_exactly_its_phrases(count, alphabet):
    draw = np.random.default_rng(count)
    letters = draw.integers(0, 2**63, alphabet).astype(np.uint64)
    phrases = np.unique(letters[(draw.random((count, 2)) ** 3 * alphabet).astype(int)], axis=0)
    trie = Trie.build(phrases[::2] if len(phrases) > 1 else phrases)
    numbers = trie.find(phrases.ravel(), np.arange(0, phrases.size, 2))
    assert sorted(numbers.tolist()) == list(range(len(trie.phrases)))
    assert {tuple(p) for p in trie.phrases[numbers]} == {tuple(p) for p in (phrases[::2] if len(phrases) > 1 else phrases)}
    assert len(trie.base) < 12 * (len(trie.phrases) + 300)
