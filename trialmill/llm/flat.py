"""Batches of texts as flat arrays, for use inside tasks.

Ragged data is a pair of arrays: all values end to end, and ``offsets``, where item ``i`` spans
``offsets[i]:offsets[i + 1]``. A word is a run of bytes other than ASCII white space.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text that a task works on at once. Working arrays take some tens of times as much.
BLOCK_BYTES = 4 << 20

# Partial counts that a task gathers before it adds them up.
_PENDING_ROWS = 1 << 20

SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    SPACE if 9 <= byte <= 13 else byte for byte in range(256)
).lower()


class Words(NamedTuple):
    """The words of some texts: each ``distinct`` one once, and every occurrence as its index."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def as_bytes(texts: pa.Array) -> pa.Array:
    """The texts in UTF-8, with null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def unpack(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and their offsets."""
    texts = as_bytes(texts)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``unpack``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def add_affixes(texts: pa.Array, before: bytes = b"", after: bytes = b"") -> pa.Array:
    """Each text with fixed bytes before and after it."""
    before, after, nothing = (
        pa.scalar(part, pa.large_binary()) for part in (before, after, b"")
    )
    return pc.binary_join_element_wise(before, as_bytes(texts), after, nothing)


def iter_blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Consecutive runs of whole texts, of about ``size`` bytes each."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    return (texts[rows] for rows in batch_slices(lengths, size))


def batch_slices(lengths: np.ndarray, size: int) -> list[slice]:
    """Consecutive runs of items whose lengths add up to about ``size``. There is at least one."""
    cuts = np.flatnonzero(np.diff(lengths_to_offsets(lengths)[:-1] // size)) + 1
    return [
        slice(start, end) for start, end in pairwise([0, *cuts.tolist(), len(lengths)])
    ]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For every value, the item that it belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for every item, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of every item's values; zero for an item without any."""
    filled = np.diff(offsets) > 0
    found = np.add.reduceat(values, offsets[:-1][filled])
    totals = np.zeros((len(filled), *values.shape[1:]), found.dtype)
    totals[filled] = found
    return totals


def normalize_words(texts: pa.Array) -> pa.Array:
    """Each text as its words, with A-Z in lower case and one space after every word."""
    data, offsets = unpack(add_affixes(texts, after=b" "))
    data = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    kept = data != SPACE
    kept[1:] |= data[:-1] != SPACE
    return pack(data[kept], offsets - np.searchsorted(np.flatnonzero(~kept), offsets))


def word_bounds(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``spaced`` bytes, the offsets of words in them, and the offsets of texts in the words."""
    data, offsets = unpack(normalize_words(texts))
    bounds = np.concatenate([[0], np.flatnonzero(data == SPACE) + 1])
    return data, bounds, np.searchsorted(bounds, offsets)


def words(texts: pa.Array) -> Words:
    """The words of the texts, with A-Z in lower case."""
    data, bounds, offsets = word_bounds(texts)
    encoded = pack(data, bounds).dictionary_encode()
    data, bounds = unpack(encoded.dictionary)
    distinct = pack(data[data != SPACE], bounds - np.arange(len(bounds)))
    return Words(distinct, encoded.indices.to_numpy(), offsets)


def partial_sum_counts(counts: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Add up the last column, ``n``, over rows that are otherwise equal, in bounded memory.

    This is a task's share of an aggregation: a key may still come out more than once.
    """

    def merged(tables: list[pa.Table]) -> pa.Table:
        *keys, _ = names = tables[0].column_names
        groups = pa.concat_tables(tables).group_by(keys, use_threads=False)
        return (
            groups.aggregate([("n", "sum")])
            .select([*keys, "n_sum"])
            .rename_columns(names)
        )

    pending: list[pa.Table] = []
    for table in counts:
        pending.append(table)
        if sum(map(len, pending[1:])) >= _PENDING_ROWS:
            pending = [merged(pending)]
            if len(pending[0]) >= _PENDING_ROWS:
                yield from pending.pop().to_batches(1 << 16)
    if pending:
        yield from merged(pending).to_batches(1 << 16)
