"""Words of many texts at once, as numpy arrays.

A word is a longest run of bytes other than ASCII white space (space and
``\\x09`` to ``\\x0D``). All functions work on whole Arrow batches, so that
a task never loops over single words in Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits; different values stay different."""
    values = values.astype(np.uint64)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(33))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER = _BYTES.copy()
_LOWER[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def power_tables(length: int) -> list[np.ndarray]:
    """Powers 0..length-1 of an odd number and of its inverse modulo 2**64."""
    if len(_powers[0]) < length:
        for i, base in enumerate((_ODD, _INVERSE)):
            steps = np.full(length, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


@dataclass
class Words:
    """``hashes`` of all words; text i has words ``first[i]`` to ``first[i + 1] - 1``.

    ``starts`` and ``ends`` are byte positions in ``data``, where text i lies
    from ``offsets[i]`` to ``offsets[i + 1]``.
    """

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def column(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    """One plain array of a batch's or table's column."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
        if isinstance(values, pa.ChunkedArray):
            values = pa.concat_arrays(values.chunks) if values.num_chunks else pa.array([], values.type)
    return values


def portions(batches, most: int = 4_000_000):
    """The rows of Arrow batches in smaller ones with about ``most`` bytes of ``text`` each.

    Long texts then don't multiply the memory that a task needs.
    """
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = np.flatnonzero(np.diff(ends // most)) + 1
        for begin, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)], strict=True):
            yield batch.slice(begin, end - begin)


def split(texts: pa.Array | pa.ChunkedArray, lower: bool = False, apart: np.ndarray = _SPACE) -> Words:
    """Find and hash the words of every text; a null text has none.

    ``lower``: A-Z count as a-z. ``apart`` says of each of the 256 bytes whether it separates words.
    """
    texts = column(texts).fill_null("").cast(pa.large_string())
    _, places, content = texts.buffers()
    offsets = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    word = ~apart[data]
    before = np.concatenate([[False], word[:-1]]) if len(data) else word
    after = np.concatenate([word[1:], [False]]) if len(data) else word
    starts = np.flatnonzero(word & (~before | edge[:-1]))
    ends = np.flatnonzero(word & (~after | edge[1:])) + 1
    codes = _LOWER if lower else _BYTES
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + SLICE_BYTES, "right")))
        low, high = starts[i], ends[j - 1]
        power, inverse = power_tables(int(high - low))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(codes[data[low:high]] * power[: high - low], out=sums[1:])
        hashes[i:j] = (sums[ends[i:j] - low] - sums[starts[i:j] - low]) * inverse[starts[i:j] - low]
        i = j
    return Words(mix(hashes), np.searchsorted(starts, offsets), starts, ends, data, offsets)


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words."""
    count = max(0, len(hashes) - length + 1)
    runs = np.zeros(count, np.uint64)
    for i in range(length):
        runs = runs * np.uint64(_ODD) + hashes[i : i + count]
    return mix(runs)


def run_positions(first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of ``length`` words start that lie within one text, and the index of that text."""
    counts = np.maximum(np.diff(first) - length + 1, 0)
    owner = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    return first[owner] + within, owner


def shards_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """A shard number for each hash, even over ``shards``."""
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def cut_by_shard(shard: np.ndarray, shards: int, *columns: np.ndarray):
    """Yield (shard, column parts...) for each shard that has rows, in the rows' order."""
    order = np.argsort(shard, kind="stable")
    bounds = np.searchsorted(shard[order], np.arange(shards + 1))
    columns = [c[order] for c in columns]
    for i in np.flatnonzero(np.diff(bounds)):
        yield int(i), *[c[bounds[i] : bounds[i + 1]] for c in columns]
