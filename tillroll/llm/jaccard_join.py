"""Documents whose sets of word n-grams are nearly equal, by exact Jaccard similarity.

1. Each document becomes the set of hashes of its word n-grams; documents
   with equal sets count as one from then on. A set can only reach the
   threshold if enough of its n-grams also occur elsewhere; the others, which
   at most share a passage with some document, are done.
2. Sets that can reach the threshold differ in few n-grams, so when the hash
   range is cut into more parts than they can differ in, they agree in at
   least one whole part. Sets that share a part form a family. This loses no pair.
3. Within a family a T-occurrence search finds the links: an inverted index
   lists the sets of each n-gram; for one set the short lists are merged,
   and the sets found there are probed in the long lists by binary search
   and dropped as soon as they cannot reach the required overlap (DivideSkip).
   Sets already known to be connected are not compared again.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import words
from tillroll.llm.tables import read
from tillroll.operators.graph import components
from tillroll.operators.storage import stored

BLOCK_NGRAMS = 2_000_000
BATCH_BYTES = 8_000_000
LEVEL_RATIO = 1.5
HEAP_POSTINGS = 256
NOBODY = np.iinfo(np.int64).min
_MESSAGE = "batch long, shard int, ngrams binary, owners binary, ids binary, counts binary"


def ngram_sets(texts, size: int, lower: bool = True) -> list[np.ndarray]:
    """Per text the sorted hashes of its distinct word n-grams.

    A text with fewer words than ``size`` has one n-gram of all its words,
    one without words none.
    """
    found = words.split(texts, lower)
    runs = words.hash_runs(found.hashes, size)
    sets = []
    for begin, end in zip(found.first[:-1], found.first[1:], strict=True):
        if end - begin >= size:
            sets.append(np.unique(runs[begin : end - size + 1]))
        else:
            sets.append(words.hash_runs(found.hashes[begin:end], max(1, end - begin)))
    return sets


def part_signatures(ngrams: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Hashes of the parts of one set; sets that reach the threshold share at least one.

    Sets are compared within levels of similar size, since the number of
    parts follows the larger set's size; a set near the upper end of its level
    also belongs to the next one. There are a few spare parts, because parts
    that are empty in both sets agree without telling anything. A set with
    more empty parts than that also gives its smallest n-grams, so many that
    two sets at the threshold have one of them in common.
    """
    size = len(ngrams)
    if not size:
        return np.empty(0, np.uint64)
    level = int(np.log(size) / np.log(LEVEL_RATIO))
    while LEVEL_RATIO ** (level + 1) <= size:
        level += 1
    while LEVEL_RATIO**level > size:
        level -= 1
    out = []
    for at in (level, level + 1, level + 2):
        if LEVEL_RATIO**at > size / threshold:
            break
        largest = int(LEVEL_RATIO ** (at + 1)) + 1
        differences = int(2 * largest * (1 - threshold) / (1 + threshold))
        spare = 1 + differences // 8
        parts = differences + 1 + spare
        part = words.shards_of(ngrams, parts)  # ascending, as the n-grams are
        first = np.flatnonzero(np.diff(part, prepend=-1))
        out.append(words.mix(np.add.reduceat(words.mix(ngrams), first) + words.mix(part[first] * 64 + at)))
        if parts - len(first) > spare:
            out.append(ngrams[: size - math.ceil(threshold * size) + 1])
    return np.concatenate(out)


class _Groups:
    """Which sets are already connected."""

    def __init__(self, count: int):
        self.root = np.arange(count)
        self.members = {i: [i] for i in range(count)}

    def join(self, a: int, b: int) -> None:
        a, b = self.root[a], self.root[b]
        if len(self.members[a]) < len(self.members[b]):
            a, b = b, a
        moved = self.members.pop(b)
        self.root[moved] = a
        self.members[a] += moved


def _merge_short(lists: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sets on the short lists, and on how many of them each is."""
    if sum(map(len, lists)) <= HEAP_POSTINGS:
        counts = Counter(heapq.merge(*map(np.ndarray.tolist, lists)))
        return np.fromiter(counts, np.int32, len(counts)), np.fromiter(counts.values(), np.int64, len(counts))
    return np.unique(np.concatenate(lists), return_counts=True)


def _inverted_index(sets: list[np.ndarray], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of each n-gram, set by set; the lists of all n-grams in one array; where each list starts.

    One stable sort gives all three, in 32-bit numbers, since this is where a task's memory peaks.
    """
    ngrams = np.concatenate(sets)
    place = np.argsort(ngrams, kind="stable")
    ngrams = ngrams[place]
    first = np.diff(ngrams, prepend=~ngrams[:1]) != 0
    del ngrams
    tokens = np.empty(len(place), np.int32)
    tokens[place] = np.cumsum(first, dtype=np.int32) - np.int32(1)
    postings = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[place]
    return tokens, postings, np.flatnonzero(first).astype(np.int32)


def linked_pairs(sets: list[np.ndarray], threshold: Fraction) -> list[tuple[int, int]]:
    """Pairs of positions in ``sets`` that connect all sets linked at the threshold.

    Every returned pair reaches the threshold, and any two sets that reach it
    are connected through returned pairs.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order], np.int64)
    if not len(sizes):
        return []
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    tokens, postings, low = _inverted_index([sets[i] for i in order], sizes)
    high = low.copy()  # list of each n-gram: sets from low to high
    num, den = threshold.numerator, threshold.denominator
    groups, links, smallest = _Groups(len(order)), [], 0
    for x, size in enumerate(sizes.tolist()):
        own = tokens[bounds[x] : bounds[x + 1]]
        while sizes[smallest] * den < size * num:  # too small for this and all later sets
            low[tokens[bounds[smallest] : bounds[smallest + 1]]] += 1
            smallest += 1
        length = high[own] - low[own]
        at_least = -(-size * num // den)
        by_length = own[np.argsort(length, kind="stable")]
        short, long = by_length[: size - at_least + 1], by_length[size - at_least + 1 :]
        lists = [postings[low[t] : high[t]] for t in short.tolist() if high[t] > low[t]]
        if lists:
            others, hits = _merge_short(lists)
            best = np.argsort(-hits, kind="stable")
            others, hits = others[best], hits[best]
            for block in (slice(0, 4), slice(4, None)):
                left = groups.root[others[block]] != groups.root[x]
                for y in _probe(others[block][left], hits[block][left], long, postings, low, high, sizes, size, num, den):
                    if groups.root[y] != groups.root[x]:
                        groups.join(x, y)
                        links.append((order[x], order[y]))
        high[own] += 1
    return links


def _probe(others, hits, long, postings, low, high, sizes, size, num, den) -> list[int]:
    """Those of ``others`` that reach the required overlap, by binary search in the long lists."""
    needed = -(-num * (size + sizes[others]) // (num + den))
    for i, token in enumerate(long.tolist()):
        if not len(others):
            break
        entries = postings[low[token] : high[token]]
        if len(entries):
            place = np.minimum(np.searchsorted(entries, others), len(entries) - 1)
            hits = hits + (entries[place] == others)
        if i % 8 == 7:
            keep = hits + (len(long) - i - 1) >= needed
            others, hits, needed = others[keep], hits[keep], needed[keep]
    return others[hits >= needed].tolist()


def _messages(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), *[pa.binary()] * 4]
    columns = list(zip(*rows, strict=True)) or [[]] * len(kinds)
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["batch", "shard", "ngrams", "owners", "ids", "counts"])


def near_duplicates(docs: DataFrame, size: int = 5, threshold: float = 0.8, lower: bool = True) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Two documents are linked when the Jaccard similarity of their sets of
    ``size``-word n-grams is at least ``threshold``; component_id is the
    smallest doc_id that links lead to, the document's own included. A null,
    empty or blank text has no n-grams and is linked with nothing. Rows with a
    null doc_id are dropped; other columns are ignored.
    """
    spark = docs.sparkSession
    limit = Fraction(str(threshold))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    def profile(batches):
        for batch in words.portions(batches, BATCH_BYTES):
            sets = ngram_sets(batch.column("text"), size, lower)
            sums = [np.array([s.sum(), words.mix(s ^ np.uint64(size)).sum()], np.uint64).view(np.int64) for s in sets]
            a, b = np.array(sums, np.int64).reshape(-1, 2).T
            yield pa.record_batch([batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(a), pa.array(b)], ["doc_id", "n_shingles", "sum_a", "sum_b"])

    def spread(batches):
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        for batch in words.portions(batches, BATCH_BYTES):
            sets = ngram_sets(batch.column("text"), size, lower)
            ngrams = np.concatenate([np.empty(0, np.uint64), *sets])
            owners = np.repeat(batch.column("doc_id").to_numpy(), [len(s) for s in sets])
            order = np.argsort(ngrams, kind="stable")
            ngrams, owners = ngrams[order], owners[order]
            new = np.diff(ngrams, prepend=~ngrams[:1]) != 0
            alone = new & np.append(new[1:], True)[: len(new)]
            # N-grams of several sets of this batch recur for certain. They are counted here, and
            # travel on only once, without an owner, so that a very common one crowds no shard.
            ids, counts = np.unique(owners[~alone], return_counts=True)
            owners = np.where(alone, owners, NOBODY)[new]
            ngrams = ngrams[new]
            # The shard follows from the upper half; equal lower halves of different n-grams only let a few more sets pass.
            cut = words.cut_by_shard(words.shards_of(ngrams, shards), shards, ngrams.astype(np.uint32), owners)
            yield _messages([(number, i, n.tobytes(), o.tobytes(), b"", b"") for i, n, o in cut] + [(number, number % shards, b"", b"", ids.tobytes(), counts.tobytes())])
            number += 1

    def recurring(table):
        parts = [np.frombuffer(x.as_buffer(), np.uint32) for x in table.column("ngrams")]
        ngrams = np.concatenate(parts)
        order = np.argsort(ngrams, kind="stable")
        equal = np.flatnonzero(np.diff(ngrams[order]) == 0)
        again = np.zeros(len(ngrams), bool)
        again[order[equal]] = again[order[equal + 1]] = True
        rows, at = [], 0
        for number, part, owners, ids, counts in zip(table.column("batch").to_pylist(), parts, *[table.column(c) for c in ("owners", "ids", "counts")], strict=True):
            if len(part):
                owners = np.frombuffer(owners.as_buffer(), np.int64)[again[at : at + len(part)]]
                ids, counts = (x.tobytes() for x in np.unique(owners[owners != NOBODY], return_counts=True))
            else:
                ids, counts = ids.as_py(), counts.as_py()
            rows.append((number, 0, b"", b"", ids, counts))
            at += len(part)
        return pa.Table.from_batches([_messages(rows)])

    def add_up(table):
        ids, counts = (np.frombuffer(b"".join(table.column(c).to_pylist()), np.int64) for c in ("ids", "counts"))
        ids, place = np.unique(ids, return_inverse=True)
        return pa.table({"doc_id": ids, "n": np.bincount(place, counts, len(ids)).astype(np.int64)})

    def signatures(batches):
        for batch in words.portions(batches, BATCH_BYTES):
            ids = batch.column("doc_id").to_numpy()
            parts = [part_signatures(s, limit) for s in ngram_sets(batch.column("text"), size, lower)]
            keys = np.concatenate([np.empty(0, np.uint64), *parts])
            owners = np.repeat(ids, [len(p) for p in parts])
            order = np.lexsort((owners, keys))
            keys, owners = keys[order], owners[order]
            first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]) != 0)
            # Sets that meet in this batch are joined to the smallest here; only that one travels on.
            heads = np.repeat(owners[first], np.diff(np.append(first, len(keys))))
            met = np.unique(np.stack([owners, heads])[:, owners != heads], axis=1)
            empty = np.empty(0, np.int64).tobytes()
            first = first[np.argsort(owners[first], kind="stable")]  # runs of equal owners compress well
            rows = [(i, k.tobytes(), o.tobytes(), empty) for i, k, o in words.cut_by_shard(words.shards_of(keys[first], shards), shards, keys[first], owners[first])]
            rows += [(i, empty, empty, np.ascontiguousarray(met[:, i::shards].T).tobytes()) for i in range(min(shards, met.shape[1]))]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(list(zip(*rows, strict=True)) or [[]] * 4, (pa.int32(), pa.binary(), pa.binary(), pa.binary()), strict=True)], ["shard", "keys", "owners", "met"])

    def meet(table):
        keys, owners, met = (np.frombuffer(b"".join(table.column(c).to_pylist()), t) for c, t in (("keys", np.uint64), ("owners", np.int64), ("met", np.int64)))
        order = np.lexsort((owners, keys))
        keys, owners = keys[order], owners[order]
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]) != 0)
        heads = np.repeat(owners[first], np.diff(np.append(first, len(keys))))
        pairs = np.concatenate([np.stack([owners, heads], 1)[owners != heads], met.reshape(-1, 2)])
        pairs = np.unique(pairs, axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    def search(table):
        ids = table.column("doc_id").to_numpy()
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table.column("ngrams")]
        pairs = np.array(linked_pairs(sets, limit), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})

    def as_sets(batches):
        for batch in words.portions(batches, BATCH_BYTES):
            sets = pa.array([s.tobytes() for s in ngram_sets(batch.column("text"), size, lower)], pa.binary())
            yield pa.record_batch([batch.column("doc_id"), batch.column("groups"), sets], ["doc_id", "groups", "ngrams"])

    profiles = stored(docs.mapInArrow(profile, "doc_id long, n_shingles long, sum_a long, sum_b long"), "ngram-sets")
    same = ["n_shingles", "sum_a", "sum_b"]
    heads = profiles.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("head"))
    profiles = stored(profiles.join(heads, same, "left").select("doc_id", "n_shingles", F.coalesce("head", "doc_id").alias("head")), "equal-sets")
    shards = int((profiles.agg(F.sum("n_shingles")).first()[0] or 0) // BLOCK_NGRAMS) + 1

    found = docs.mapInArrow(spread, _MESSAGE).groupBy("shard").applyInArrow(recurring, _MESSAGE).groupBy("batch").applyInArrow(add_up, "doc_id long, n long")
    heads = profiles.where("doc_id = head AND n_shingles > 0").select("doc_id", "n_shingles").distinct()
    able = found.groupBy("doc_id").agg(F.sum("n").alias("n")).join(heads, "doc_id").where(F.col("n") * limit.denominator >= F.col("n_shingles") * limit.numerator)
    docs = stored(docs.join(stored(able.select("doc_id"), "able"), "doc_id"), "able-texts")

    met = docs.mapInArrow(signatures, "shard int, keys binary, owners binary, met binary").groupBy("shard").applyInArrow(meet, "a long, b long")
    families = components(met).withColumnsRenamed({"node": "doc_id", "component": "family"})

    # Linked sets have similar sizes. A family too large for one task is therefore cut into bands of
    # sizes, each searched with the next one; what is still too large is cut into blocks, and each pair
    # of blocks is searched on its own.
    members = families.join(heads, "doc_id")
    large = members.groupBy("family").agg((F.sum("n_shingles") > BLOCK_NGRAMS).alias("large"))
    band = F.floor(F.log("n_shingles") / (-1.000001 * math.log(limit))).cast("int")
    bands = F.when(F.col("large"), F.array(band, band - 1)).otherwise(F.array(F.lit(0)))
    members = members.join(large, "family").select("doc_id", "n_shingles", "family", F.explode(bands).alias("band"))
    widths = members.groupBy("family", "band").agg(F.ceil(F.sum("n_shingles") / BLOCK_NGRAMS).cast("int").alias("blocks"))
    members = members.join(widths, ["family", "band"]).groupBy("doc_id").agg(F.collect_list(F.struct("family", "band", "blocks")).alias("groups"))
    own = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.greatest(F.col("blocks") - 1, F.lit(1))), lambda i: F.struct(F.least(i, own).alias("i"), F.greatest(i, own).alias("j")))
    pairs = F.when(F.col("blocks") == 1, F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j")))).otherwise(F.filter(pairs, lambda p: p.i != p.j))
    links = (
        docs.join(members, "doc_id").select("doc_id", "groups", "text")
        .mapInArrow(as_sets, "doc_id long, groups array<struct<family: long, band: int, blocks: int>>, ngrams binary")
        .select("doc_id", F.inline("groups"), "ngrams")
        .select("doc_id", "family", "band", F.explode(pairs).alias("pair"), "ngrams")
        .groupBy("family", "band", "pair").applyInArrow(search, "a long, b long")
    )
    found = components(links).withColumnRenamed("node", "head")
    return profiles.join(found, "head", "left").select("doc_id", "n_shingles", F.coalesce("component", "head").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of a corpus that share at least 90 % of their three-word n-grams, with the group each is in."""
    return near_duplicates(read(spark, data_dir, "documents"), size=3, threshold=0.9)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without near duplicates: of each linked group the document with the smallest doc_id stays."""
    copies = stored(near_duplicates(docs).where("doc_id != component_id").select("doc_id"), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
