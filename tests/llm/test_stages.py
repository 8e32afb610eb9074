"""The stages from raw documents to training sequences, each against a plain version."""

import numpy as np
import pytest

from tillroll.llm import jaccard_join, line_dedup, packing, substring_dedup

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed, count):
    draw = np.random.default_rng(seed)
    return " ".join("".join(chr(97 + c) for c in draw.integers(0, 26, 6)) for _ in range(count))


@pytest.fixture(scope="module")
def rows():
    """Pages made up for the test: a site with a menu, near copies, a shared passage and odd rows."""
    found = [(i, f"home news contact\n{words(i, 60)}\nfooter {i}", "en", "big", 0) for i in range(20)]
    found += [(20 + i, f"{words(100 + i, 80)}", "en", None, 0) for i in range(5)]
    found.append((30, found[20][1] + " tail", "en", "other", 0))
    found.append((31, words(200, 20) + " " + " ".join(found[21][1].split()[10:40]), "de", "other", 0))
    return [*found, (40, None, None, None, None), (41, "", "en", "big", 0), (42, "home news contact", "en", "big", 0)]


def plain_lines(rows, ratio=0.1, least=5):
    pages = {}
    for _, text, _, source, *_ in rows:
        pages.setdefault(source or "", set()).add(text)
    result = {}
    for doc, text, _, source, *_ in rows:
        site = pages[source or ""]
        lines = (text or "").split("\n")
        on = {line: sum(line in (page or "").split("\n") for page in site) for line in lines if line.strip(" ")}
        kept = [line for line in lines if not (line in on and on[line] >= least and on[line] > ratio * len(site))]
        kept = kept if any(line.strip(" ") for line in kept) else lines
        result[doc] = text if kept == lines else "\n".join(kept)
    return result


def test_boilerplate_stage_keeps_clashing_columns(spark, rows):
    extra = [(*row, row[0] * 2, "x", "y", "z") for row in rows]
    docs = spark.createDataFrame(extra, SCHEMA + ", n_lines long, _lines string, _Kept string, _site string")
    found = line_dedup.drop_boilerplate_lines(spark, docs, "")
    assert found.columns == docs.columns
    found = found.collect()
    assert {r.doc_id: r.text for r in found} == plain_lines(rows)
    assert all((r.n_lines, r._lines, r._Kept, r._site) == (r.doc_id * 2, "x", "y", "z") for r in found)
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in found)


def test_near_duplicate_stage(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    found = jaccard_join.keep_one_per_group(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted(r.doc_id for r in found.collect()) == sorted({r[0] for r in rows} - {30})


def test_passage_and_packing_stages(spark, rows):
    docs = spark.createDataFrame([row for row in rows if row[0] != 30], SCHEMA)
    found = substring_dedup.drop_repeated_passages(spark, docs, "")
    assert found.columns == docs.columns
    texts = {r.doc_id: r.text for r in found.collect()}
    assert texts.keys() == {r[0] for r in rows} - {30}
    assert texts[31].split() == words(200, 20).split()
    assert all((texts[doc] or "").split() == (text or "").split() for doc, text, *_ in rows if doc not in (30, 31))
    lengths = {}
    for piece in packing.pack_corpus(spark, docs, "").collect():
        lengths.setdefault(piece.doc_id, [piece.doc_tokens, 0])[1] += piece.length
    assert lengths.keys() == texts.keys() and all(whole == found for whole, found in lengths.values())
