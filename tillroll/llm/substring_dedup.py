"""Passages that an earlier document already has, found with Aho-Corasick automata.

A window is a fixed number of consecutive words of one document. Documents
are dealt into buckets by their id, and three passes over the buckets follow:

1. Every bucket sends short hashes of its windows to shards; the shards
   answer which of them may recur.
2. Every bucket sends full hashes of those windows with the smallest doc_id
   that has them; the shards confirm which ones recur and in which document first.
3. Every bucket joins its confirmed windows to passages, compiles them into an
   automaton, runs all its documents through it and covers each occurrence of
   a passage whose windows earlier documents have.

A window enters a shard once for each bucket, however many documents hold it,
so passages common to a large part of the corpus don't crowd one task.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.llm import words
from tillroll.llm.tables import read

BUCKET_BYTES = 6_000_000
SHARD_BYTES = 16_000_000
_SHORT = np.uint64((1 << 31) - 1)


def _distinct(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the smallest owner of each, and whether it has several owners."""
    order = np.lexsort((owner, keys))
    keys, owner = keys[order], owner[order]
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]) != 0)
    last = np.append(first[1:], len(keys)) - 1
    return keys[first], owner[first], owner[first] != owner[last[: len(first)]]


def _windows(table: pa.Table, size: int):
    """The words of a bucket's texts; start, doc_id and hash of each of its windows."""
    found = words.split(table.column("text"))
    start, text = words.run_positions(found.first, size)
    return found, start, table.column("doc_id").to_numpy()[text], words.hash_runs(found.hashes, size)[start]


def _bytes(table: pa.Table, name: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def _letters(hashes: np.ndarray) -> tuple[str, int]:
    """Words spelled with a small alphabet, equal words alike, and the letters for each word.

    Automata search a node's branches one by one, so a letter for every
    different word would be slow.
    """
    _, ids = np.unique(hashes, return_inverse=True)
    width = max(1, -(-int(ids.max(initial=0)).bit_length() // 6))
    digits = (ids[:, None] >> np.arange(width) * 6 & 63) + ord("0")
    return digits.astype(np.uint8).tobytes().decode("latin-1"), width


def cover(texts, doc_ids: np.ndarray, size: int, hashes: np.ndarray, first_doc: np.ndarray) -> tuple[words.Words, np.ndarray]:
    """The words of ``texts``, and which of them lie in a window that an earlier document has.

    ``hashes`` are the sorted hashes of confirmed windows, ``first_doc`` the
    smallest doc_id with each. Neighbouring windows make up one passage; each
    different passage enters the automaton once.
    """
    found = words.split(texts)
    covered = np.zeros(len(found.hashes) + 1, np.int64)
    start, text = words.run_positions(found.first, size)
    if not len(hashes) or not len(start):
        return found, covered[:-1] > 0
    runs = words.hash_runs(found.hashes, size)[start]
    place = np.minimum(np.searchsorted(hashes, runs), len(hashes) - 1)
    known = np.flatnonzero((hashes[place] == runs) & (first_doc[place] < doc_ids[text]))
    if not len(known):
        return found, covered[:-1] > 0
    begins = np.flatnonzero((np.diff(start[known], prepend=-2) != 1) | (np.diff(text[known], prepend=-1) != 0))
    newest = np.maximum.reduceat(first_doc[place[known]], begins)
    ends = start[known[np.append(begins[1:], len(known)) - 1]] + size
    letters, width = _letters(found.hashes)
    automaton = ahocorasick.Automaton()
    for begin, end, doc in zip(start[known[begins]].tolist(), ends.tolist(), newest.tolist(), strict=True):
        automaton.add_word(letters[begin * width : end * width], (end - begin, doc))
    automaton.make_automaton()
    for doc, begin, end in zip(doc_ids.tolist(), found.first[:-1].tolist(), found.first[1:].tolist(), strict=True):
        for at, (length, owner) in automaton.iter(letters[begin * width : end * width]):
            if owner < doc and (at + 1) % width == 0:
                covered[begin + (at + 1) // width - length] += 1
                covered[begin + (at + 1) // width] -= 1
    return found, np.cumsum(covered[:-1]) > 0


def cut_words(found: words.Words, gone: np.ndarray) -> list[bytes]:
    """Each text without the words in ``gone`` and the white space after them."""
    after = np.minimum(np.append(found.starts[1:], len(found.data)), found.offsets[np.searchsorted(found.offsets, found.starts, "right")])
    # One small number for each byte: no word's stretch overlaps another's, so sums stay between 0 and 1.
    cut = np.zeros(len(found.data) + 1, np.int8)
    cut[found.starts[gone]] += 1
    cut[after[gone]] -= 1
    np.cumsum(cut, dtype=np.int8, out=cut)
    kept = found.data[cut[:-1] == 0].tobytes()
    lost = np.concatenate([[0], np.cumsum(np.where(gone, after - found.starts, 0))])
    ends = found.offsets - lost[found.first]
    return [kept[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]


def remove_repeats(docs: DataFrame, size: int = 13, carry: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, n_words, n_removed, text) for every row of ``docs`` (doc_id, text).

    A word goes when it lies in a window of ``size`` consecutive words that
    also occurs in a document with a smaller doc_id; repeats within one
    document stay. ``text`` is the original without those words and the white
    space after each. A null text counts as empty. Rows with a null doc_id are
    dropped; other columns are ignored, but for those in ``carry``, which come back in the struct ``carried``.
    """
    spark = docs.sparkSession
    total = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(total // BUCKET_BYTES) + 1
    shards = int(total // SHARD_BYTES) + 1
    carried = [F.struct(*carry).alias("carried")] if carry else []
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), *carried)
    docs = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).cast("int").alias("bucket"), *docs.columns).repartition(
        max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1), "bucket"
    )

    def short(hashes):
        return hashes & _SHORT

    def first_look(table):
        _, _, owner, runs = _windows(table, size)
        bucket = table.column("bucket")[0].as_py()
        shard = words.shards_of(runs, shards)
        keys, _, several = _distinct((shard.astype(np.uint64) << np.uint64(31)) | short(runs), owner)
        packed = ((keys & _SHORT) << np.uint64(1) | several).astype(np.uint32)
        rows = [(i, bucket, part.tobytes()) for i, part in words.cut_by_shard((keys >> np.uint64(31)).astype(np.int64), shards, packed)]
        return _rows(rows, ["shard", "bucket", "windows"])

    def may_recur(table):
        shard = table.column("shard")[0].as_py()
        parts = [np.frombuffer(x, np.uint32) for x in table.column("windows").to_pylist()]
        all_keys = np.sort(np.concatenate([p >> 1 for p in parts]))
        again = all_keys[1:][all_keys[1:] == all_keys[:-1]]
        rows = []
        for bucket, part in zip(table.column("bucket").to_pylist(), parts, strict=True):
            keys = part >> 1
            place = np.minimum(np.searchsorted(again, keys), max(0, len(again) - 1))
            hit = (part & 1).astype(bool) | ((again[place] == keys) if len(again) else False)
            if hit.any():
                rows.append((shard, bucket, keys[hit].tobytes()))
        return _rows(rows, ["shard", "bucket", "windows"])

    def second_look(_, table, answers):
        if not len(table) or not len(answers):
            return _rows([], ["shard", "bucket", "windows", "owners"])
        known = [(np.uint64(s) << np.uint64(31)) | np.frombuffer(x, np.uint32).astype(np.uint64) for s, x in zip(answers.column("shard").to_pylist(), answers.column("windows").to_pylist(), strict=True)]
        known = np.sort(np.concatenate(known))
        _, _, owner, runs = _windows(table, size)
        shard = words.shards_of(runs, shards)
        keys = (shard.astype(np.uint64) << np.uint64(31)) | short(runs)
        hit = known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys
        keys, owner, several = _distinct(runs[hit], owner[hit])
        owners = np.stack([owner, several.astype(np.int64)], 1)
        rows = [(i, table.column("bucket")[0].as_py(), k.tobytes(), o.tobytes()) for i, k, o in words.cut_by_shard(words.shards_of(keys, shards), shards, keys, owners)]
        return _rows(rows, ["shard", "bucket", "windows", "owners"])

    def confirm(table):
        parts = [np.frombuffer(x, np.uint64) for x in table.column("windows").to_pylist()]
        owners = [np.frombuffer(x, np.int64).reshape(-1, 2) for x in table.column("owners").to_pylist()]
        keys, first_doc, _ = _distinct(np.concatenate(parts), np.concatenate(owners)[:, 0])
        rows = []
        for bucket, part, own in zip(table.column("bucket").to_pylist(), parts, owners, strict=True):
            first = first_doc[np.searchsorted(keys, part)]
            hit = (first < own[:, 0]) | (own[:, 1] > 0)
            if hit.any():
                rows.append((0, bucket, part[hit].tobytes(), first[hit].tobytes()))
        return _rows(rows, ["shard", "bucket", "windows", "owners"])

    def locate(_, table, answers):
        hashes, owners = _bytes(answers, "windows", np.uint64), _bytes(answers, "owners", np.int64)
        order = np.argsort(hashes)
        found, gone = cover(table.column("text"), table.column("doc_id").to_numpy(), size, hashes[order], owners[order])
        removed = np.concatenate([[0], np.cumsum(gone)])
        columns = {
            "doc_id": table.column("doc_id"),
            "n_words": np.diff(found.first),
            "n_removed": np.diff(removed[found.first]),
            "text": pa.array(cut_words(found, gone), pa.binary()).cast(pa.string()),
        }
        return pa.table(columns | ({"carried": table.column("carried")} if carry else {}))

    schema = StructType().add("doc_id", "long").add("n_words", "long").add("n_removed", "long").add("text", "string")
    if carry:
        schema = schema.add(docs.schema["carried"])
    look = "shard int, bucket int, windows binary"
    told = look + ", owners binary"
    candidates = docs.groupBy("bucket").applyInArrow(first_look, look).groupBy("shard").applyInArrow(may_recur, look)
    sent = docs.groupBy("bucket").cogroup(candidates.groupBy("bucket")).applyInArrow(second_look, told)
    confirmed = sent.groupBy("shard").applyInArrow(confirm, told)
    return docs.groupBy("bucket").cogroup(confirmed.groupBy("bucket")).applyInArrow(locate, schema)


def _rows(rows: list[tuple], names: list[str]) -> pa.Table:
    kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary()][: len(names)]
    columns = list(zip(*rows, strict=True)) or [[]] * len(names)
    return pa.table([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document earlier ones already hold, with a digest of the words that stay."""
    kept = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    found = remove_repeats(read(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with every passage of 13 words or more kept only in the first document that has it.

    Documents of which nothing is left go; n_chars follows the new text, which is
    empty where it was null.
    """
    found = remove_repeats(docs, carry=tuple(c for c in docs.columns if c != "text")).where("n_removed < n_words OR n_words = 0")
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.select(*[(new[c] if c in new else F.col("carried")[c]).alias(c) for c in docs.columns])
