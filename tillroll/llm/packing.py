"""Packing tokenised documents into sequences of equal length with little padding.

Each task packs the documents of its own partition, so no text is shuffled.
Whole windows of a document become sequences at once. What is left of it goes
into an open sequence chosen by the sum-of-squares rule: of all fill levels with
enough room, take the one after which the squared numbers of open sequences at
each level add up to the least. This keeps the levels varied, so that later
documents of any length find a fitting gap.
"""

from __future__ import annotations

import base64
import os
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import read

# How the byte-level BPE vocabulary cuts a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


SPECIAL_TOKENS = {"<|endoftext|>": 50256}  # those of the vocabulary, with their ids


class ByteTokenizer:
    """Byte-level BPE ids from a rank file. With ``special`` the special tokens' strings in a text have ids of their own; otherwise they are ordinary text.

    tiktoken refuses texts with about a million white-space characters in a row. Those are
    encoded by tokenizers, more slowly, with the same vocabulary in the .json file beside the rank file.
    """

    def __init__(self, rank_file: str, special: bool = False):
        import tiktoken

        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS if special else {})
        self.special = special
        self.vocabulary_file = os.path.splitext(rank_file)[0] + ".json"

    @cached_property
    def spelled(self) -> list[bytes]:
        """The bytes that each id stands for."""
        return [self.encoding.decode_single_token_bytes(i) for i in range(self.encoding.n_vocab)]

    @cached_property
    def unlimited(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(self.vocabulary_file)
        tokenizer.encode_special_tokens = not self.special
        return tokenizer

    def __call__(self, text: str) -> np.ndarray:
        try:
            return self.encoding.encode_to_numpy(text, allowed_special="all", disallowed_special=())
        except ValueError:
            return np.array(self.unlimited.encode(text, add_special_tokens=False).ids, np.uint32)


class SequencePacker:
    """Places pieces of documents into sequences of ``length`` ids, one stream of documents at a time.

    ``place`` and ``finish`` return finished pieces as (document, start in it,
    ids, sequence, offset there).
    """

    def __init__(self, length: int):
        self.length = length
        self.levels = np.zeros(length + 1, np.int64)  # open sequences at each fill level
        self.open: dict[int, list[list]] = {}
        self.sequences = 0

    def _close(self, pieces: list) -> list[tuple]:
        number, offset, done = self.sequences, 0, []
        self.sequences += 1
        for document, start, ids in pieces:
            done.append((document, start, ids, number, offset))
            offset += len(ids)
        return done

    def place(self, document, ids: np.ndarray) -> list[tuple]:
        whole = len(ids) - len(ids) % self.length
        done = []
        for start in range(0, whole, self.length):
            done += self._close([(document, start, ids[start : start + self.length])])
        size = len(ids) - whole
        if not size:
            return done
        # Change of the sum of squares when a level gains or loses one sequence; a full or new one doesn't count.
        gain = 2 * self.levels[size:] + 1
        gain[-1] = 0
        loss = 1 - 2 * self.levels[: self.length - size + 1]
        loss[0] = 0
        cost = np.where(self.levels[: len(loss)] > 0, gain + loss, np.iinfo(np.int64).max)
        cost[0] = gain[0]
        level = int(len(cost) - 1 - np.argmin(cost[::-1]))  # of equal ones the fullest
        pieces = []
        if level:
            pieces = self.open[level].pop()
            self.levels[level] -= 1
        pieces.append((document, whole, ids[whole:]))
        if level + size == self.length:
            return done + self._close(pieces)
        self.open.setdefault(level + size, []).append(pieces)
        self.levels[level + size] += 1
        return done

    def finish(self) -> list[tuple]:
        """Close what is open: join the open sequences, cutting where one is full, and cut
        the last one at powers of two, which need no padding."""
        pieces, room, done = [], self.length, []
        rest = [piece for level in sorted(self.open, reverse=True) for group in self.open[level] for piece in group]
        left = sum(len(ids) for _, _, ids in rest)
        if left < self.length:
            room = 1 << max(0, left.bit_length() - 1)
        for document, start, ids in rest:
            while len(ids):
                part = ids[:room]
                pieces.append((document, start, part))
                start, ids, room, left = start + len(part), ids[len(part) :], room - len(part), left - len(part)
                if not room:
                    done += self._close(pieces)
                    pieces, room = [], self.length if left >= self.length else 1 << max(0, left.bit_length() - 1)
        self.open.clear()
        self.levels[:] = 0
        return done


def pack(docs: DataFrame, rank_file: str | None = None, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces (doc_id, start, length, ids, doc_tokens, sequence_id, offset) of all rows of ``docs`` (doc_id, text).

    A document's ids are those of its text with ``end_id`` behind, where a special token's string in the text has that token's id; a null text
    counts as empty and has ``end_id`` only. Each id lies in exactly one piece;
    ``ids`` holds a piece's ids as little-endian 32-bit numbers. A sequence
    holds at most ``length`` ids, without gaps, and is shorter only at a power
    of two. sequence_id is unique over the result. ``length`` must be a power
    of two. ``rank_file``: byte-level BPE ranks, readable on every executor; by
    default byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names there. The same
    vocabulary as a .json file of tokenizers must lie beside it.
    """
    if length & (length - 1):
        raise ValueError("length must be a power of two")

    def packed(batches):
        from pyspark import TaskContext

        tokenize = ByteTokenizer(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), special=True)
        packer, first = SequencePacker(length), TaskContext.get().partitionId() << 40

        def rows(pieces):
            if not pieces:
                return
            keys, starts, ids, sequences, offsets = zip(*pieces, strict=True)
            yield pa.record_batch(
                [
                    pa.array([k[0] for k in keys], pa.int64()),
                    pa.array(starts, pa.int64()),
                    pa.array(list(map(len, ids)), pa.int64()),
                    pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()),
                    pa.array([k[1] for k in keys], pa.int64()),
                    pa.array([first + s for s in sequences], pa.int64()),
                    pa.array(offsets, pa.int64()),
                ],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                done = []
                for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                    ids = np.append(tokenize(text or ""), np.uint32(end_id))
                    done += packer.place((doc, len(ids)), ids)
                yield from rows(done)
        yield from rows(packer.finish())

    columns = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(packed, columns)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens, with a checksum of its ids."""
    pieces = pack(read(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def pack_corpus(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training sequences of ``docs``: each piece with its ids and its place."""
    return pack(docs)
