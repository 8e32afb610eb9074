"""Word pieces of a SentencePiece vocabulary: the n best segmentations of a text, and back to text.

The possible pieces of a text form a lattice. A forward Viterbi pass gives the
best score up to every position; a backward A* search takes it as an exact
estimate of what is left, and so meets the segmentations in falling order
of their scores. No piece reaches across the start of a word, so the lattice of a long text
is a chain of small ones, searched once for each different word.
"""

from __future__ import annotations

import heapq
import os
import re
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import words
from tillroll.llm.tables import read

SPACE = "▁"
CHUNK = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")
UNKNOWN_COST = 10.0
CACHED_CHUNKS = 200_000
CHUNKS_AT_ONCE = 5_000
BATCH_BYTES = 4_000_000
# Stands for a SPACE symbol that is part of a text. No text can hold this code point itself.
LITERAL_SPACE = "\ud800"


def _hash_parts(chunks: list[str], longest: int) -> dict[tuple[int, int], np.ndarray]:
    """For every start and end the hashes of that part of all chunks, up to ``longest`` letters.

    Chunks may differ in length; parts beyond a chunk's end are without meaning.
    """
    letters = np.array(chunks).view(np.uint32).reshape(len(chunks), -1).T
    power, inverse = words.power_tables(len(letters))
    codes = words.mix(letters + np.uint64(1)) * power[: len(letters), None]
    sums = np.concatenate([np.zeros((1, len(chunks)), np.uint64), np.cumsum(codes, axis=0, dtype=np.uint64)])
    return {(i, j): (sums[j] - sums[i]) * inverse[i] for j in range(1, len(sums)) for i in range(max(0, j - longest), j)}


class Pieces:
    """A vocabulary with byte fallback.

    Scores of a unigram model are used as they are. A BPE model only has the
    rank of each piece; its score is then the logarithm of a probability that
    falls with the rank as word frequencies do.
    """

    def __init__(self, model_file: str):
        import sentencepiece

        with open(model_file, "rb") as model:
            vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model.read())
        size = vocabulary.get_piece_size()
        self.texts = [b""] * size
        self.bytes = [0] * 256
        usable = {}
        for i in range(size):
            piece = vocabulary.id_to_piece(i)
            if vocabulary.is_byte(i):
                value = int(piece[1:-1], 16)
                self.bytes[value], self.texts[i] = i, bytes([value])
            elif not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i)):
                if SPACE in piece.lstrip(SPACE) or "\n" in piece[1:]:
                    raise ValueError("pieces that reach across words are not supported")
                usable[piece] = (i, vocabulary.get_score(i))
                self.texts[i] = piece.replace(SPACE, " ").encode()
        if all(score == int(score) for _, score in usable.values()):
            total = np.log(np.sum(1 / np.arange(1, len(usable) + 1)))
            usable = {piece: (i, float(-np.log(1 - score) - total)) for piece, (i, score) in usable.items()}
        self.usable = usable
        self.longest = max(map(len, usable), default=1)
        self.worst = min((score for _, score in usable.values()), default=0.0) - UNKNOWN_COST
        self.forget()
        keys = _hash_parts(list(usable), self.longest)
        keys = np.array([keys[0, len(piece)][i] for i, piece in enumerate(usable)], np.uint64)
        order = np.argsort(keys)
        values = np.array(list(usable.values()))[order]
        self.taken = np.zeros(1 << 22, bool)  # leading bits of the keys, to pass over most other parts
        self.taken[keys >> np.uint64(42)] = True
        self.keys, self.ids, self.scores = keys[order], values[:, 0].astype(np.int64), values[:, 1]

    def forget(self) -> None:
        """Drop all remembered words."""
        self.known: dict[str, int] = {}
        # For each known word its best segmentation's score, the loss to the next one, and its ids' number.
        self.best_scores, self.losses, self.counts = np.zeros((3, 0))
        self.best_ids = np.zeros(0, np.int32)

    def learn(self, chunks: list[str]) -> None:
        """Remember for each word its best segmentation, that one's score and the loss to the next one.

        Words of one length are searched together. The best path through each
        arc of the lattice is known from a forward and a backward pass; the
        next segmentation is the best path over an arc that the best one lacks.
        """
        groups: dict[int, list[str]] = {}
        for chunk in chunks:
            groups.setdefault(len(chunk), []).append(chunk)
        found, single = [(self.best_scores, self.losses, self.counts, self.best_ids)], []
        for length, group in groups.items():
            for at in range(0, len(group), CHUNKS_AT_ONCE) if length <= 40 else ():
                done, results = self._learn_equal(group[at : at + CHUNKS_AT_ONCE], length)
                self.known.update(zip(done, range(len(self.known), len(self.known) + len(done)), strict=True))
                found.append(results)
            single += [chunk for chunk in group if chunk not in self.known]
        for chunk in single:  # very long, or with letters to be spelled in bytes
            first, *second = self.best(chunk, 2)
            self.known[chunk] = len(self.known)
            found.append(([first[0]], [first[0] - second[0][0] if second else np.inf], [len(first[1])], np.array(first[1], np.int32)))
        self.best_scores, self.losses, self.counts, self.best_ids = (np.concatenate(x) for x in zip(*found, strict=True))
        self.counts = self.counts.astype(np.int64)
        self.begins = np.cumsum(self.counts) - self.counts

    def _learn_equal(self, chunks: list[str], length: int) -> tuple[list[str], tuple]:
        parts = {}
        for (start, end), keys in _hash_parts(chunks, self.longest).items():
            likely = np.flatnonzero(self.taken[keys >> np.uint64(42)])
            place = np.minimum(np.searchsorted(self.keys, keys[likely]), len(self.keys) - 1)
            hit = self.keys[place] == keys[likely]
            if hit.any():
                score, ids = np.full(len(keys), -np.inf), np.zeros(len(keys), np.int64)
                score[likely[hit]], ids[likely[hit]] = self.scores[place[hit]], self.ids[place[hit]]
                parts[start, end] = score, ids
        rows = np.arange(len(chunks))
        forward, backward = np.full((2, length + 1, len(chunks)), -np.inf)
        forward[0] = backward[length] = 0
        came = np.zeros((length + 1, len(chunks)), np.int64)
        piece = np.zeros((length + 1, len(chunks)), np.int64)
        for start, end in sorted(parts, key=lambda p: p[1]):
            score, ids = parts[start, end]
            better = forward[start] + score > forward[end]
            forward[end] = np.where(better, forward[start] + score, forward[end])
            came[end], piece[end] = np.where(better, start, came[end]), np.where(better, ids, piece[end])
        for start, end in sorted(parts, key=lambda p: -p[0]):
            backward[start] = np.maximum(backward[start], parts[start, end][0] + backward[end])
        used = np.full((length + 1, len(chunks)), -1)  # where the best path's piece that ends here starts
        at = np.full(len(chunks), length)
        while at.any():
            used[at, rows] = np.where(at > 0, came[at, rows], -1)
            at = np.where(at > 0, came[at, rows], 0)
        second = np.full(len(chunks), -np.inf)
        for (start, end), (score, _) in parts.items():
            second = np.maximum(second, np.where(used[end] == start, -np.inf, forward[start] + score + backward[end]))
        best = forward[length]
        fine = np.isfinite(best)  # others have letters to be spelled in bytes
        loss = np.full(len(chunks), np.inf)
        np.subtract(best, second, out=loss, where=fine)
        taken = ((used.T >= 0) & fine[:, None])[fine]
        done = chunks if fine.all() else [chunk for chunk, ok in zip(chunks, fine.tolist(), strict=True) if ok]
        return done, (best[fine], np.maximum(loss[fine], 0.0), taken.sum(1), piece.T[fine][taken].astype(np.int32))

    def best(self, chunk: str, n: int) -> list[tuple[float, list[int]]]:
        """The up to ``n`` best segmentations of one word as (score, ids), the best first.

        The queue is ordered by what a path loses against the best one. Losses are rounded, so that
        paths of equal score stay equal, and of those the one nearest to its end goes
        on: a long run of one letter has countless such paths.
        """
        length, longest, usable = len(chunk), self.longest, self.usable
        forward, arcs = [0.0], [()]
        for end in range(1, length + 1):
            into, top = [], -np.inf
            for start in range(max(0, end - longest), end):
                if found := usable.get(chunk[start:end]):
                    into.append((start, found[0], found[1]))
                    top = max(top, forward[start] + found[1])
            if chunk[end - 1] not in usable:  # spelled in bytes
                into.append((end - 1, -1, self.worst))
                top = max(top, forward[end - 1] + self.worst)
            forward.append(top)
            arcs.append(into)
        found, order = [], count()
        queue = [(0.0, length, next(order), 0.0, None)]
        while queue and len(found) < n:
            loss, at, _, behind, path = heapq.heappop(queue)
            if at:
                for start, piece, score in arcs[at]:
                    more = round(forward[at] - forward[start] - score, 6)
                    heapq.heappush(queue, (loss + more, start, next(order), behind + score, (piece, chunk[start], path)))
            else:
                ids = []
                while path:
                    piece, letter, path = path
                    ids += [piece] if piece >= 0 else [self.bytes[b] for b in (SPACE if letter == LITERAL_SPACE else letter).encode()]
                found.append((behind, ids))
        return found

    def encode(self, texts: list[str | None], n: int) -> list[tuple]:
        """For each text the ids and score of its best segmentation, and the n - 1 next ones.

        Each of those is a score and the changes to the best one: from which
        piece on, how many pieces go, and the ids in their place.
        """
        cut = [CHUNK.findall(SPACE + text.replace(SPACE, LITERAL_SPACE).replace(" ", SPACE)) if text else [] for text in texts]
        if len(self.known) > CACHED_CHUNKS:
            self.forget()
        if missing := set().union(*cut).difference(self.known):
            self.learn(list(missing))
        return [(None, None, None) if text is None else self._encode(chunks, n) for text, chunks in zip(texts, cut, strict=True)]

    def _options(self, chunk: str, n: int) -> list[tuple[float, list[int]]]:
        """The remembered segmentation of a word and the n - 1 next ones, which may have the same score."""
        known = self.known[chunk]
        first = self.best_ids[self.begins[known] : self.begins[known] + self.counts[known]].tolist()
        return [(float(self.best_scores[known]), first), *[found for found in self.best(chunk, n) if found[1] != first][: n - 1]]

    def _encode(self, chunks: list[str], n: int) -> tuple:
        if not chunks:
            return np.zeros(0, np.int32), 0.0, []
        known = np.fromiter(map(self.known.__getitem__, chunks), np.int64, len(chunks))
        counts, losses = self.counts[known], self.losses[known]
        begins = np.cumsum(counts) - counts
        ids = self.best_ids[np.repeat(self.begins[known] - begins, counts) + np.arange(counts.sum())]
        score = float(self.best_scores[known].sum())
        # Only words with the smallest losses can differ from the best segmentation in the next n - 1.
        near = np.argsort(losses, kind="stable")[: n - 1] if len(losses) < 64 else np.argpartition(losses, n - 2)[: n - 1]
        options = {i: self._options(chunks[i], n) for i in near.tolist() if losses[i] < np.inf}
        ranked = [(0.0, ())]
        for i, found in options.items():
            ranked = heapq.nsmallest(n, ((loss + max(0.0, found[0][0] - s), (*picks, (i, k)) if k else picks) for loss, picks in ranked for k, (s, _) in enumerate(found)))
        others = [(score - loss, sorted((int(begins[i]), int(counts[i]), options[i][k][1]) for i, k in picks)) for loss, picks in ranked[1:]]
        return ids, score, others

    def decode(self, ids: np.ndarray) -> str:
        """The text of a segmentation."""
        return b"".join(map(self.texts.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def _model(path: str | None) -> Pieces:
    return Pieces(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encode(docs: DataFrame, n: int = 4, model_file: str | None = None) -> DataFrame:
    """The ``n`` best segmentations of every row of ``docs`` (doc_id, text).

    Columns: doc_id; ids, the best one's as little-endian 32-bit numbers; score;
    others, the next ones by falling score, each with its changes to the best. A null text
    stays null, an empty one has no pieces. A text with fewer segmentations has
    fewer others; equal scores come in the order in which the search meets them. The SentencePiece ``model_file`` must be
    readable on every executor; by default it is piece_bpe_32k.model in the folder that TOKENIZER_DIR names there.
    """
    changes = "array<struct<score: double, changes: array<struct<at: int, drop: int, ids: array<int>>>>>"
    kind = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(pa.struct([("at", pa.int32()), ("drop", pa.int32()), ("ids", pa.list_(pa.int32()))])))]))

    def encoded(batches):
        pieces = _model(model_file)
        for part in words.portions(batches, BATCH_BYTES):
            rows = pieces.encode(part.column("text").to_pylist(), n)
            others = [o and [{"score": s, "changes": [dict(zip(("at", "drop", "ids"), c, strict=True)) for c in cs]} for s, cs in o] for _, _, o in rows]
            ids = [None if i is None else i.astype("<i4").tobytes() for i, _, _ in rows]
            yield pa.record_batch([part.column("doc_id"), pa.array(ids, pa.binary()), pa.array([s for _, s, _ in rows], pa.float64()), pa.array(others, kind)], ["doc_id", "ids", "score", "others"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encoded, f"doc_id long, ids binary, score double, others {changes}")


def decode(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """``encoded`` (ids, ...) with the text of each row's ids in place of them; null ids give null."""
    columns = [c for c in encoded.columns if c != "ids"]

    def decoded(batches):
        pieces = _model(model_file)
        for batch in batches:
            texts = [None if ids is None else pieces.decode(np.frombuffer(ids, "<i4")) for ids in batch.column("ids").to_pylist()]
            yield pa.record_batch([*[batch.column(c) for c in columns], pa.array(texts, pa.string())], [*columns, "text"])

    schema = encoded.select(*columns).schema.add("text", "string")
    return encoded.mapInArrow(decoded, schema)


def segmented_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four best segmentations of all documents in figures, and a digest of the text that decoding gives back."""
    found = encode(read(spark, data_dir, "documents"))
    figures = found.select("doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_pieces"), F.crc32("ids").alias("ids_crc32"), "score", F.transform("others", lambda o: o.score).alias("next_scores"))
    return decode(figures).withColumn("text_sha256", F.sha2("text", 256)).drop("text")
