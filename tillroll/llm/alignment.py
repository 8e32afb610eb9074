"""How two tokenizers cut the same texts, and which of their tokens stand for each other.

Both tokenizations of a text are cut into groups at the places where both have a token end. Tokens
of the same group are linked. How strong a link is depends on how many documents have it, so
the links of the whole corpus are counted outside memory:

1. Each portion of documents is tokenised once. Its links are sorted by first and second id, dealt
   into ranges of first ids and stored as compressed runs, next to a row for each document.
2. The runs' counts are merged, a bounded number of runs at a time, until each range has one list. The merge
   goes through the lists in order with a heap, so it needs one block of each in memory.
   The lists are ordered by first id, which gives the highest count of each.
3. The final counts of a range meet its runs again, and every run sends each of its documents what its links add up to.

The final lists can't grow beyond the product of both vocabularies, whatever the corpus holds.
"""

from __future__ import annotations

import heapq
import os
from hashlib import sha256

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.llm import words
from tillroll.llm.packing import ByteTokenizer
from tillroll.llm.tables import read
from tillroll.operators.storage import stored

RANGES = 16
FAN_IN = 32
BATCH_BYTES = 4_000_000
BLOCK_KEYS = 65_536
LARGE_GROUP = 100_000
_SECOND = np.uint64(16)  # bits of the second id in the key of a link
_DOCUMENT = np.uint64(32)  # bits of a document's place in its portion


class PieceTokenizer:
    """Ids of a SentencePiece model, and the bytes that each stands for."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=model_file)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.spelled = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]

    def __call__(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


class Spelling:
    """Length and decimal form of every id of a vocabulary."""

    def __init__(self, spelled: list[bytes]):
        self.length = np.array(list(map(len, spelled)), np.int64)
        # Each id's number, once with every mark that may come after it.
        self.marked = np.array([f"{i}{mark}".encode() for i in range(len(spelled)) for mark in ",|;"], object)


def _flat(lists: list) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *lists]).astype(np.int64)


def links_of_groups(first: np.ndarray, second: np.ndarray, n_first: np.ndarray, n_second: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (key, owner) in one sorted number each, and how often each pair of ids is linked.

    Group i has the next ``n_first[i]`` ids of ``first`` and ``n_second[i]`` of ``second``, and belongs to ``owner[i]``.
    All pairs of its ids are links. In large groups equal ids are counted before they are paired.
    """
    begin_first, begin_second = np.cumsum(n_first) - n_first, np.cumsum(n_second) - n_second
    large = n_first * n_second > LARGE_GROUP
    group = np.repeat(np.arange(len(owner)), n_first)
    repeats = np.where(large, 0, n_second)[group]
    at = np.repeat(np.arange(len(first)), repeats)
    within = np.arange(len(at)) - np.repeat(np.cumsum(repeats) - repeats, repeats)
    group = group[at]
    found = np.sort(_key(first[at], second[begin_second[group] + within], owner[group]))
    begins = np.flatnonzero(np.diff(found, prepend=~found[:1]) != 0)
    found, times = [found[begins]], [np.diff(np.append(begins, len(found)))]
    for i in np.flatnonzero(large).tolist():
        a, times_a = np.unique(first[begin_first[i] : begin_first[i] + n_first[i]], return_counts=True)
        b, times_b = np.unique(second[begin_second[i] : begin_second[i] + n_second[i]], return_counts=True)
        found.append(_key(a[:, None], b, owner[i]).ravel())
        times.append(np.outer(times_a, times_b).ravel())
    return _add_up(found, times) if len(found) > 1 else (found[0], times[0])


def _key(first, second, owner) -> np.ndarray:
    first, second, owner = (np.asarray(x).astype(np.uint64) for x in (first, second, owner))
    return (first << _SECOND | second) << _DOCUMENT | owner


def _add_up(parts: list[np.ndarray], values: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their values."""
    keys, values = np.concatenate(parts), np.concatenate(values)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]) != 0)
    return keys[first], np.add.reduceat(values[order], first) if len(first) else values[:0]


class Run:
    """Sorted keys with a count each, as compressed blocks that are opened one at a time."""

    @staticmethod
    def pack(keys: np.ndarray, counts: np.ndarray) -> list[bytes]:
        squeeze = zstandard.ZstdCompressor(level=1)
        blocks = range(0, len(keys), BLOCK_KEYS)
        return [squeeze.compress(np.diff(keys[i : i + BLOCK_KEYS], prepend=np.uint64(0)).tobytes() + counts[i : i + BLOCK_KEYS].astype(np.int64).tobytes()) for i in blocks]

    @staticmethod
    def unpack(block: bytes) -> tuple[np.ndarray, np.ndarray]:
        data = zstandard.ZstdDecompressor().decompress(block)
        half = len(data) // 2
        return np.cumsum(np.frombuffer(data[:half], np.uint64), dtype=np.uint64), np.frombuffer(data[half:], np.int64)


def merge(runs: list[list[bytes]]):
    """Yield (keys, sums) over all runs, in ascending order, with one open block for each run.

    The heap names the run whose open block ends first. Up to that end all runs' keys are known, so
    they are taken together.
    """
    blocks = [iter(run) for run in runs]
    opened = {}
    ends = []

    def open_next(i):
        block = next(blocks[i], None)
        if block is not None:
            opened[i] = Run.unpack(block)
            heapq.heappush(ends, (int(opened[i][0][-1]), i))

    for i in range(len(runs)):
        open_next(i)
    while ends:
        end = ends[0][0]
        keys, counts = [], []
        for i, (k, c) in list(opened.items()):
            cut = int(np.searchsorted(k, np.uint64(end), "right"))
            if cut:
                keys.append(k[:cut])
                counts.append(c[:cut])
                opened[i] = (k[cut:], c[cut:])
        yield _add_up(keys, counts)
        while ends and ends[0][0] == end:
            _, i = heapq.heappop(ends)
            del opened[i]
            open_next(i)


def highest(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Whether each key's count is the highest of its first id; ``keys`` ascend."""
    first = np.flatnonzero(np.diff(keys >> _SECOND, prepend=np.uint64((1 << 64) - 1)) != 0)
    return counts == np.repeat(np.maximum.reduceat(counts, first), np.diff(np.append(first, len(keys)))) if len(keys) else np.zeros(0, bool)


class Portion:
    """The documents of one portion, tokenised both ways and cut into groups."""

    def __init__(self, texts: list[str], tokenizers: tuple, spellings: tuple[Spelling, Spelling]):
        encode_a, encode_b = tokenizers
        a, b = spellings
        spaced = [(" " + t).encode() if t else b"" for t in texts]
        ids_a = [encode_a(" " + t) if t else [] for t in texts]
        ids_b = encode_b(texts) if texts else []
        for i, (data, own) in enumerate(zip(spaced, ids_b, strict=True)):
            if not data or b"".join(map(encode_b.spelled.__getitem__, own)) != data or a.length[ids_a[i]].sum() != len(data):
                ids_a[i] = ids_b[i] = []
        self.n_a, self.n_b = (np.array(list(map(len, ids)), np.int64) for ids in (ids_a, ids_b))
        ids_a, ids_b = _flat(ids_a), _flat(ids_b)
        # All texts count as one: each text's end is an end of both sides, so no group spans two.
        ends_a, ends_b = np.cumsum(a.length[ids_a]), np.cumsum(b.length[ids_b])
        ends = np.zeros((2, int(ends_a[-1] if len(ends_a) else 0) + 1), bool)
        ends[0, ends_a] = ends[1, ends_b] = True
        last_a, last_b = ends[1, ends_a], ends[0, ends_b]
        n_first, n_second = (np.diff(np.flatnonzero(last), prepend=-1) for last in (last_a, last_b))
        owner = np.repeat(np.arange(len(texts)), self.n_a)[last_a]
        self.n_groups = np.bincount(owner, minlength=len(texts))
        self.n_links = np.bincount(owner, n_first * n_second, len(texts)).astype(np.int64)
        self.links, self.times = links_of_groups(ids_a, ids_b, n_first, n_second, owner)

        # Write the groups: a token of A comes behind all of B in earlier groups, one of B also behind its own group's of A.
        written = np.empty(len(ids_a) + len(ids_b), object)
        before_a = np.repeat(np.cumsum(n_second) - n_second, n_first)
        before_b = np.repeat(np.cumsum(n_first), n_second)
        written[np.arange(len(ids_a)) + before_a] = a.marked[ids_a * 3 + last_a]
        written[np.arange(len(ids_b)) + before_b] = b.marked[ids_b * 3 + 2 * last_b]
        bounds = np.append(0, np.cumsum(self.n_a + self.n_b)).tolist()
        self.digests = [sha256(b"".join(written[i:j].tolist())[:-1]).hexdigest() if j > i else "" for i, j in zip(bounds[:-1], bounds[1:], strict=True)]

    def runs(self):
        """For each range of first ids its keys as a run, and the documents and times of each block's keys."""
        squeeze = zstandard.ZstdCompressor(level=1)
        keys, documents = self.links >> _DOCUMENT, (self.links & np.uint64((1 << 32) - 1)).astype(np.uint32)
        for part, k, d, t in words.cut_by_shard((keys >> _SECOND).astype(np.int64) % RANGES, RANGES, keys, documents, self.times.astype(np.uint32)):
            begins = np.flatnonzero(np.diff(k, prepend=~k[:1]) != 0)
            cuts = [*begins[::BLOCK_KEYS].tolist(), len(k)]
            postings = [squeeze.compress(d[i:j].tobytes() + t[i:j].tobytes()) for i, j in zip(cuts[:-1], cuts[1:], strict=True)]
            yield part, Run.pack(k[begins], np.diff(np.append(begins, len(k)))), postings


def _table(columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    """The columns given, and nulls for the others of ``schema``."""
    rows = len(next(iter(columns.values())))
    return pa.record_batch([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(rows, f.type) for f in schema], schema=schema)


_DOCUMENTS = {"doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(), "groups_sha256": pa.string()}
_CUT = pa.schema({"run": pa.int64(), "range": pa.int32(), "place": pa.int32()} | _DOCUMENTS | {"blocks": pa.list_(pa.binary()), "postings": pa.list_(pa.binary())})


def align(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) for every row of ``docs`` (doc_id, text).

    A is the byte-level vocabulary byte_bpe_50k, B the SentencePiece model piece_bpe_32k, both in
    ``folder``, which every executor can read; by default the one that TOKENIZER_DIR names there. A reads a space
    and the text; B adds that space itself. Special tokens in a text are ordinary text. n_groups counts the groups that both
    sequences are cut into, n_links the pairs of an A and a B token in one group. A pair of ids
    counts once for every row of ``docs`` that has it linked. count_sum adds these counts up over a
    row's links, and n_best is the number of links whose count is the highest of their A id. groups_sha256
    is a digest of the groups, written as ``a1,a2|b1;a3|b2,b3``. A null or empty text has no tokens, nor has one
    that B can't spell exactly: zeros and an empty string. Repeated rows and null doc_ids are kept; other columns are ignored.
    """

    def tokenise(batches):
        from pyspark import TaskContext

        where = folder or os.environ["TOKENIZER_DIR"]
        tokenizers = ByteTokenizer(os.path.join(where, "byte_bpe_50k.tiktoken")), PieceTokenizer(os.path.join(where, "piece_bpe_32k.model"))
        spellings = tuple(Spelling(t.spelled) for t in tokenizers)
        run = TaskContext.get().partitionId() << 32
        for batch in words.portions(batches, BATCH_BYTES):
            found = Portion(batch.column("text").to_pylist(), tokenizers, spellings)
            own = {"doc_id": batch.column("doc_id"), "n_a": found.n_a, "n_b": found.n_b, "n_groups": found.n_groups, "n_links": found.n_links, "groups_sha256": found.digests}
            yield _table({"run": np.full(len(batch), run), "place": np.arange(len(batch))} | own, _CUT)
            for part, blocks, postings in found.runs():
                yield _table({"run": [run], "range": [part], "blocks": [blocks], "postings": [postings]}, _CUT)
            run += 1

    def merged(table):
        out, keys, counts = [], [], []
        for k, c in merge([blocks.as_py() for blocks in table.column("blocks")]):
            keys.append(k)
            counts.append(c)
            if sum(map(len, keys)) >= BLOCK_KEYS:
                out += Run.pack(np.concatenate(keys), np.concatenate(counts))
                keys, counts = [], []
        if keys:
            out += Run.pack(np.concatenate(keys), np.concatenate(counts))
        return pa.table({"range": table.column("range")[:1], "run": table.column("target")[:1], "blocks": pa.array([out], pa.list_(pa.binary()))})

    def give_back(_, table, final):
        keys, counts = (np.concatenate(c) for c in zip(*[Run.unpack(b) for blocks in final.column("blocks").to_pylist() for b in blocks], strict=True))
        best = highest(keys, counts)
        squeezed = zstandard.ZstdDecompressor()
        out = []
        for run, blocks, postings in zip(*[table.column(c).to_pylist() for c in ("run", "blocks", "postings")], strict=True):
            sums = np.zeros((2, 0), np.int64)
            for block, posting in zip(blocks, postings, strict=True):
                mine, documents = Run.unpack(block)
                at = np.repeat(np.searchsorted(keys, mine), documents)
                document, times = np.frombuffer(squeezed.decompress(posting), np.uint32).reshape(2, -1).astype(np.int64)
                more = np.zeros((2, max(sums.shape[1], int(document.max()) + 1)), np.int64)
                more[:, : sums.shape[1]] = sums
                np.add.at(more[0], document, times * best[at])
                np.add.at(more[1], document, times * counts[at])
                sums = more
            place = np.flatnonzero(sums[1])
            out.append(pa.table({"run": np.full(len(place), run), "place": pa.array(place, pa.int32()), "n_best": sums[0, place], "count_sum": sums[1, place]}))
        return pa.concat_tables(out)

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    cut = stored(docs.mapInArrow(tokenise, from_arrow_schema(_CUT)), "token-runs")
    runs = cut.where("range IS NOT NULL").select("range", "run", "blocks", "postings")
    number = left = runs.agg(F.count_distinct("run")).first()[0]

    counts = runs.select("range", "run", "blocks")
    while left > 1:
        left = -(-left // FAN_IN)
        dealt = counts.withColumn("target", F.pmod(F.xxhash64("run"), F.lit(left)).cast("long"))
        counts = stored(dealt.groupBy("range", "target").applyInArrow(merged, "range int, run long, blocks array<binary>"), "link-counts")

    bundles = number // FAN_IN + 1
    dealt = runs.withColumn("bundle", F.pmod(F.xxhash64("run"), F.lit(bundles)).cast("int"))
    wanted = dealt.select("range", "bundle").distinct()
    final = wanted.join(counts.select("range", "blocks"), "range").toDF("its_range", "its_bundle", "blocks")
    given = dealt.groupBy("range", "bundle").cogroup(final.groupBy("its_range", "its_bundle")).applyInArrow(give_back, "run long, place int, n_best long, count_sum long")
    given = given.groupBy("run", "place").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    found = cut.where("range IS NULL").join(given, ["run", "place"], "left")
    sums = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_best", "count_sum")]
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", *sums, "groups_sha256")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document how a byte-level and a SentencePiece tokenizer's tokens correspond."""
    return align(read(spark, data_dir, "documents"))
