"""Phrases whose words stand together far more often than chance, per language.

Counting goes from short phrases to long ones, by the Apriori rule: a phrase can only be
frequent if both phrases that lack its first or last word are.

1. Words are counted per language. A word's id is a hash of the word and its language.
2. A run of words may be a phrase of the next length if its two shorter runs are frequent. They are
   looked up in a bitmap of fixed size, which lets some rare ones pass, but stops no frequent one.
3. One pass over the texts deals these runs to shards by their hash, each with its number in a few MB
   of text. Hash values, which several phrases may share, leave a shard its candidates. They form a
   trie, stored as a double array. The states of all runs move through it at the same time, level by
   level, and the final ones are counted. All runs of a phrase are in one shard, so its count is exact.

More text means more shards of the same size, not more passes.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm import words
from tillroll.llm.tables import read
from tillroll.operators.storage import stored

TRIE_PHRASES = 250_000
BATCH_BYTES = 4_000_000
BITMAP_BITS = 27
SIEVE_BITS = 22
_BLOCK_BITS = 15  # bits in one bitmap of Spark's bitmap_construct_agg

_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_APART = _BREAKS.copy()
_APART[[0x20, 0x09]] = True


def _language_hash(lang: str) -> int:
    return int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "little")


def _words(batch: pa.RecordBatch) -> tuple[words.Words, np.ndarray, np.ndarray, np.ndarray]:
    """The words of a batch's texts; the id, text and piece of each."""
    found = words.split(batch.column("text"), lower=True, apart=_APART)
    langs = batch.column("lang").dictionary_encode()
    hashes = np.array([_language_hash(x) for x in langs.dictionary.to_pylist()], np.uint64)
    text = np.repeat(np.arange(len(batch)), np.diff(found.first))
    ids = words.mix(found.hashes + hashes[langs.indices.to_numpy()][text]) if len(text) else found.hashes
    piece = np.cumsum(_BREAKS[found.data], dtype=np.int32)[found.starts] + text
    return found, ids, text, piece


def _starts(piece: np.ndarray, size: int) -> np.ndarray:
    """Where ``size`` consecutive words lie in one piece."""
    return np.flatnonzero(piece[: len(piece) - size + 1] == piece[size - 1 :]) if len(piece) >= size else np.empty(0, np.int64)


def _lists(values: np.ndarray) -> pa.Array:
    """Rows of a matrix of word ids as an array of lists."""
    flat = pa.array(np.ascontiguousarray(values).view(np.int64).ravel())
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * np.int32(values.shape[1])), flat)


def _rows(lists: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    return words.column(lists).flatten().to_numpy().view(np.uint64).reshape(-1, size)


@dataclass
class Trie:
    """Phrases of one length as a double array.

    Words are numbered by their place in the sorted ``alphabet`` and spelled with ``digits``
    digits of 256 values. From state s the digit d leads to ``base[s] + d``, if ``check`` names s
    there. At a final state ``base`` is the phrase's number; ``phrases`` has the words of each.
    """

    alphabet: np.ndarray
    phrases: np.ndarray
    base: np.ndarray
    check: np.ndarray

    @property
    def digits(self) -> int:
        return max(1, -(-(len(self.alphabet) - 1).bit_length() // 8))

    @classmethod
    def build(cls, phrases: np.ndarray) -> Trie:
        """``phrases``: one row of word ids for each different phrase, at least one."""
        size = phrases.shape[1]
        alphabet, codes = np.unique(phrases, return_inverse=True)
        codes = codes.reshape(phrases.shape)
        order = np.lexsort(codes.T[::-1])
        phrases, codes = phrases[order], codes[order]
        trie = cls(alphabet, phrases, np.empty(0, np.int32), np.empty(0, np.int32))
        spelled = np.concatenate([(codes[:, [w]] >> (8 * d)) & 255 for w in range(size) for d in reversed(range(trie.digits))], 1)
        parent = np.zeros(len(phrases), np.int64)  # state of each phrase's prefix, as a number in order of the prefixes
        levels = []
        new = np.zeros(len(phrases), bool)
        new[0] = True
        for digit in spelled.T:
            new[1:] |= digit[1:] != digit[:-1]
            levels.append((parent[new], digit[new]))
            parent = np.cumsum(new) - 1
        # Number all states, root first, so that each one's children are known at once.
        sizes = np.cumsum([1, *[len(d) for _, d in levels]])
        parents = np.concatenate([p + (sizes[i - 1] if i else 0) for i, (p, _) in enumerate(levels)])
        steps = np.concatenate([d for _, d in levels])
        slots, offsets = _place(parents, steps, int(sizes[-2]))
        trie.base = np.zeros(int(slots.max()) + 257, np.int32)
        trie.check = np.full(len(trie.base), -1, np.int32)
        trie.base[slots[: len(offsets)]] = offsets
        trie.base[slots[len(offsets) :]] = np.arange(len(phrases))
        trie.check[slots[1:]] = slots[parents]
        return trie

    def find(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The phrase numbers found among the runs of words that begin at ``starts``."""
        codes = np.minimum(np.searchsorted(self.alphabet, ids), len(self.alphabet) - 1)
        known = self.alphabet[codes] == ids
        size, digits = self.phrases.shape[1], self.digits
        for i in range(size):
            starts = starts[known[starts + i]]
        states = np.zeros(len(starts), np.int32)
        for i in range(size):
            for digit in reversed(range(digits)):
                after = self.base[states] + ((codes[starts + i] >> (8 * digit)) & 255)
                on = self.check[after] == states
                starts, states = starts[on], after[on]
        return self.base[states]


def _place(parents: np.ndarray, steps: np.ndarray, inner: int) -> tuple[np.ndarray, np.ndarray]:
    """A slot for every state, and the base of the ``inner`` ones that have children.

    State i + 1 is the child of ``parents[i]`` by ``steps[i]``; parents ascend. States with many
    children take their slots first. All of one round draw places at random; whoever
    meets a taken slot draws again, in a longer array if most did.
    """
    first = np.searchsorted(parents, np.arange(inner + 1))
    count = np.diff(first)
    room = max(512, 2 * len(parents))
    owner = np.full(room + 257, -1, np.int64)
    base = np.zeros(inner, np.int64)
    slots = np.zeros(len(parents) + 1, np.int64)
    owner[0] = inner  # the root's slot
    draw = np.random.default_rng(len(parents))
    for least, most in ((65, 256), (17, 64), (5, 16), (2, 4), (1, 1)):
        waiting = np.flatnonzero((count >= least) & (count <= most))
        while len(waiting):
            base[waiting] = draw.integers(1, room, len(waiting))
            begins = np.cumsum(count[waiting]) - count[waiting]
            mine = np.repeat(waiting, count[waiting])
            child = np.arange(len(mine)) - np.repeat(begins, count[waiting]) + first[mine]
            slot = base[mine] + steps[child]
            free = owner[slot] < 0
            owner[slot[free]] = mine[free]
            held = owner[slot] == mine
            good = np.logical_and.reduceat(held & free, begins)
            lost = ~np.repeat(good, count[waiting])
            owner[slot[lost & held & free]] = -1
            slots[child[~lost] + 1] = slot[~lost]
            if good.mean() < 0.25:
                room += room // 4
                owner = np.concatenate([owner, np.full(room + 257 - len(owner), -1, np.int64)])
            waiting = waiting[~good]
    return slots, base


def _count_words(docs: DataFrame) -> DataFrame:
    """(id, lang, word, n) of every word of every language."""

    def count(batches):
        for batch in words.portions(batches, BATCH_BYTES):
            found, ids, text, _ = _words(batch)
            ids, at, n = np.unique(ids, return_index=True, return_counts=True)
            data = found.data.tobytes()
            spelled = [data[a:b].lower() for a, b in zip(found.starts[at].tolist(), found.ends[at].tolist(), strict=True)]
            langs = batch.column("lang").take(pa.array(text[at]))
            yield pa.record_batch([pa.array(ids.view(np.int64)), langs, pa.array(spelled, pa.binary()).cast(pa.string()), pa.array(n)], ["id", "lang", "word", "n"])

    counts = docs.mapInArrow(count, "id long, lang string, word string, n long")
    return counts.groupBy("lang", "word").agg(F.first("id").alias("id"), F.sum("n").alias("n"))


def _places(ids: np.ndarray, size: int) -> np.ndarray:
    """Where in a bitmap each run of ``size`` words belongs."""
    return (words.hash_runs(ids, size) >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)


def _bitmap(places: DataFrame) -> np.ndarray:
    """Bits at all ``places`` (column place), 16 MB however many there are."""
    block, place = F.shiftright("place", _BLOCK_BITS), F.col("place").bitwiseAND(F.lit((1 << _BLOCK_BITS) - 1))
    blocks = places.groupBy(block.alias("block")).agg(F.bitmap_construct_agg(place).alias("bits"))
    bits = np.zeros((1 << (BITMAP_BITS - _BLOCK_BITS), 1 << (_BLOCK_BITS - 3)), np.uint8)
    for row in blocks.collect():
        bits[row.block] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def _has(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bits[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)


def _count_phrases(docs: DataFrame, shorter: DataFrame, size: int, at_least: int, shards: int) -> DataFrame:
    """(words, n) of all phrases of ``size`` words that occur ``at_least`` times; ``shorter`` has those with a word less."""
    spark = docs.sparkSession

    def shorter_places(batches):
        for batch in batches:
            ids = _rows(batch.column("words"), size - 1).ravel()
            yield pa.record_batch([pa.array(_places(ids, size - 1)[:: size - 1])], ["place"])

    inner = spark.sparkContext.broadcast(_bitmap(shorter.select("words").mapInArrow(shorter_places, "place long")))

    def deal(batches):
        for batch in words.portions(batches, BATCH_BYTES):
            _, ids, _, piece = _words(batch)
            frequent, starts = _has(inner.value, _places(ids, size - 1)), _starts(piece, size)
            starts = starts[frequent[starts] & frequent[starts + 1]]
            hashes, once, n = np.unique(words.hash_runs(ids, size)[starts], return_index=True, return_counts=True)
            runs, n = ids[starts[once][:, None] + np.arange(size)], n.astype(np.uint32)
            bounds = np.searchsorted(words.shards_of(hashes, shards), np.arange(shards + 1))  # the hashes ascend, and so do their shards
            filled = np.flatnonzero(np.diff(bounds))
            parts = [slice(bounds[i], bounds[i + 1]) for i in filled]
            columns = [pa.array([values[part].tobytes() for part in parts], pa.binary()) for values in (runs, n)]
            yield pa.record_batch([pa.array(filled, pa.int32()), *columns], ["shard", "runs", "n"])

    def count(table):
        runs = np.frombuffer(b"".join(table.column("runs").to_pylist()), np.uint64).reshape(-1, size)
        n = np.frombuffer(b"".join(table.column("n").to_pylist()), np.uint32)
        hashes = words.hash_runs(runs.ravel(), size)[::size]
        places = (hashes & np.uint64((1 << SIEVE_BITS) - 1)).astype(np.int64)
        often = (np.bincount(places, n) >= at_least)[places]
        runs, n = runs[often], n[often]
        total = np.empty(0, np.int64)
        if len(runs):
            trie = Trie.build(runs[np.unique(hashes[often], return_index=True)[1]])
            total = np.bincount(trie.find(runs.ravel(), np.arange(0, runs.size, size)), n).astype(np.int64)
            runs = trie.phrases
        frequent = total >= at_least
        return pa.table({"words": _lists(runs[frequent]), "n": total[frequent]})

    dealt = docs.mapInArrow(deal, "shard int, runs binary, n binary")
    found = stored(dealt.groupBy("shard").applyInArrow(count, "words array<long>, n long"), "frequent")
    inner.destroy()
    return found


def collocations(docs: DataFrame, longest: int = 3, at_least: int = 10, absorbed_percent: int = 50, top: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``top`` phrases of 2 to ``longest`` words.

    ``docs`` has text and lang; a null text is empty, a null lang counts as ``und``, other columns are
    ignored and repeated rows count each time. Words are compared with A-Z as a-z and lie within pieces
    between marks and line ends. ``a`` is how often the phrase occurs (``at_least`` or more), ``n`` the
    language's number of words. Of all cuts of a phrase in two, the one with the lowest
    floor(1000000 * a * a / (l * r)) gives ``score``, with ``l`` and ``r`` the occurrences of its parts; of
    equal ones the first. A phrase inside a longer one that has ``absorbed_percent`` of its
    occurrences is left out. Equal scores are ordered by ``a``, then by the phrase.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    vocabulary = stored(_count_words(docs), "words")
    totals = vocabulary.groupBy("lang").agg(F.sum("n").alias("total"))
    vocabulary = vocabulary.where(F.col("n") >= at_least)
    frequent = level = vocabulary.select(F.array("id").alias("words"), "n")
    # Each candidate takes at_least of a shard's words or more, which bounds the tries.
    shards = (totals.agg(F.sum("total")).first()[0] or 0) // (TRIE_PHRASES * max(1, min(at_least, 10))) + 1
    for size in range(2, longest + 1):
        level = _count_phrases(docs, level, size, at_least, shards)
        frequent = frequent.unionAll(level)
    phrases = frequent.where(F.size("words") > 1).withColumnRenamed("n", "a")

    size = F.size("words")
    cuts = phrases.select("words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("words", "a", "k", F.slice("words", F.lit(1), F.col("k")).alias("left"), F.slice("words", F.col("k") + 1, size - F.col("k")).alias("right"))
    for part, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(frequent.select(F.col("words").alias(part), F.col("n").alias(name)), part)
    a, l, r = (F.col(c).cast("decimal(15,0)") for c in "alr")
    cuts = cuts.withColumn("num", F.lit(1_000_000).cast("decimal(7,0)") * a * a).withColumn("den", l * r)
    scored = cuts.groupBy("words", "a").agg(F.min(F.struct(F.expr("num div den").alias("score"), "k", "l", "r")).alias("cut"))

    longer = phrases.where(size > 2).select(F.col("a").alias("most"), "words", F.explode(F.sequence(F.lit(2), size - 1)).alias("length"))
    inner = longer.select("most", F.explode(F.transform(F.sequence(F.lit(1), size - F.col("length") + 1), lambda i: F.slice("words", i, F.col("length")))).alias("words"))
    scored = scored.join(inner.groupBy("words").agg(F.max("most").alias("most")), "words", "left")
    scored = scored.where(F.coalesce(100 * F.col("most") < absorbed_percent * F.col("a"), F.lit(True)))

    for i in range(longest):
        spelled = vocabulary.select(F.col("id").alias(f"id{i}"), F.col("word").alias(f"word{i}"), *(["lang"] if not i else []))
        scored = scored.withColumn(f"id{i}", F.get("words", F.lit(i))).join(spelled, f"id{i}", "left" if i > 1 else "inner")
    phrase = F.concat_ws(" ", *[f"word{i}" for i in range(longest)])
    found = scored.select("lang", phrase.alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    # Each language's best are taken in parts first, since one language may hold most phrases.
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best))).where(F.col("rank") <= top)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    return found.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two and three words in each language of the documents."""
    return collocations(read(spark, data_dir, "documents"))
