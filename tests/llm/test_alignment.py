"""Corresponding tokens of two tokenizers, against a plain version on made-up texts."""

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillroll.llm import alignment
from tillroll.llm.alignment import Run, merge


def plain(texts):
    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    two = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = {c: i for i in range(256) for c in [byte_letter(i)]}
    documents = []
    for text in texts:
        groups = []
        if text:
            data = (" " + text).encode()
            a = [(i, bytes(letters[c] for c in one.id_to_token(i))) for i in one.encode(" " + text, add_special_tokens=False).ids]
            b = [(i, bytes([int(two.id_to_piece(i)[3:5], 16)]) if two.is_byte(i) else two.id_to_piece(i).replace("▁", " ").encode()) for i in two.encode(text)]
            if b"".join(x for _, x in a) == b"".join(x for _, x in b) == data:
                ends = [set(np.cumsum([len(x) for _, x in side]).tolist()) for side in (a, b)]
                both = np.array(sorted(ends[0] & ends[1]))
                groups = [([], []) for _ in both]
                for k, side in enumerate((a, b)):
                    at = 0
                    for i, x in side:
                        at += len(x)
                        groups[int(np.searchsorted(both, at))][k].append(i)
        documents.append(groups)
    counts = Counter()
    for groups in documents:
        counts.update({(i, j) for x, y in groups for i in x for j in y})
    best = defaultdict(int)
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    out = []
    for number, groups in enumerate(documents):
        links = [(i, j) for x, y in groups for i in x for j in y]
        written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        out.append((
            number, sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links),
            sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links), sha256(written.encode()).hexdigest() if groups else "",
        ))
    return out


def byte_letter(i):
    """The letter that byte-level vocabularies write for a byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return chr(i) if i in printable else chr(256 + [x for x in range(256) if x not in printable].index(i))


def made_up_texts():
    draw = random.Random(2)
    parts = ["the", " the", "Ünïcode", "日本語のテキスト", "🙂🙂🙂", " ", "   ", "\n\n", "\t", "unbelievably", "x=1;", "<|endoftext|>", "</s>", "é", "\x00", "12345", "'s"]
    texts = ["".join(draw.choice(parts) + draw.choice(["", " "]) for _ in range(draw.randrange(40))) for _ in range(150)]
    return texts + [None, "", " ", "▁", "a▁b", "the same", "the same", "z" * 5000, " " * 3000, "🙂" * 2000, "the " * 20_000]


@pytest.mark.parametrize("large_group,batch_bytes,fan_in", [(100_000, 4_000_000, 32), (3, 500, 3)])
def test_equals_plain_version(spark, monkeypatch, large_group, batch_bytes, fan_in):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], "doc_id long, text string, run string, n_a int").repartition(3)
    monkeypatch.setattr(alignment, "FAN_IN", fan_in)
    monkeypatch.setattr(alignment, "BATCH_BYTES", batch_bytes)
    assert sorted(map(tuple, alignment.align(docs).collect())) == plain(texts)


def test_large_groups_are_counted_alike(monkeypatch):
    draw = np.random.default_rng(0)
    n_first, n_second = draw.integers(1, 30, (2, 50))
    sides = draw.integers(0, 9, n_first.sum()), draw.integers(0, 9, n_second.sum())
    expected = alignment.links_of_groups(*sides, n_first, n_second, np.arange(50) // 7)
    monkeypatch.setattr(alignment, "LARGE_GROUP", 40)
    found = alignment.links_of_groups(*sides, n_first, n_second, np.arange(50) // 7)
    assert all((a == b).all() for a, b in zip(expected, found, strict=True))
    assert found[1].sum() == (n_first * n_second).sum()


def test_merge_of_runs_in_small_blocks(monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_KEYS", 5)
    draw = random.Random(3)
    runs = [Counter(draw.choices(range(200), k=draw.randrange(90))) for _ in range(12)]
    packed = [Run.pack(np.array(sorted(r), np.uint64), np.array([r[k] for k in sorted(r)])) for r in runs]
    keys, sums = (np.concatenate(c) for c in zip(*merge(packed), strict=True))
    assert dict(zip(keys.tolist(), sums.tolist(), strict=True)) == sum(runs, Counter())
    assert (np.diff(keys.astype(np.int64)) > 0).all()


def test_empty_table(spark):
    assert alignment.align(spark.createDataFrame([], "doc_id long, text string")).count() == 0
