"""A byte-level language model based on online logistic context mixing.

Each bit of a text is predicted by several counters, indexed by hashing the last 1, 2, 3, ... bytes.
Gated weights combine the predictions and an adaptive probability map refines the result (Mahoney,
Adaptive Weighing of Context Models for Lossless Data Compression, 2005).

A single learner cannot scan a large corpus sequentially, so training runs as three Spark jobs:

1. Count every byte window in the training texts. Later steps read only these counts.
2. Aggregate the window counts into a fixed-size hash table of counters.
3. Train a mixer online on each shard of the windows, and average the mixers.

The model is then frozen, so a score is independent of the other texts being scored and of the
partitioning. Each text is normalized to its words, with A-Z lowercased and a space after each,
followed by a terminator. A null text is treated as empty and still incurs the terminator's cost.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, pmod, shiftright, xxhash64

from trialmill.llm import flat
from trialmill.llm.bit_mixer import Mixer, hash_bit_contexts, compute_logits_and_gates
from trialmill.operators.partitioning import repartition_for_parallelism
from trialmill.storage.scratch import materialize, release

MAX_ORDER = 7

_TEXT_TERMINATOR = b"\n"
_PAGE_BITS = 15
_WINDOWS_PER_SHARD = 1 << 17
_LEARNING_STEPS = 128
_WINDOW_BATCH_SIZE = 1 << 11


class BitCounters:
    """Per-slot counts of zeros and ones, broadcast as compressed pages of the hash table."""

    def __init__(self, pages: Broadcast, table_bits: int):
        self._pages, self._table_bits = pages, table_bits
        self._table: np.ndarray | None = None

    def table(self) -> np.ndarray:
        if self._table is None:
            self._table = np.zeros((1 << self._table_bits, 2), np.uint16)
            pages = self._table.reshape(-1, 2 << _PAGE_BITS)
            for page_id, compressed in self._pages.value:
                decompressed = pa.decompress(compressed, pages[page_id].nbytes, "zstd")
                pages[page_id] = np.frombuffer(decompressed, np.uint16)
        return self._table


class ContextModel(NamedTuple):
    orders: tuple[int, ...]
    table_bits: int
    counters: BitCounters
    mixer: Mixer


def train(
    docs: DataFrame, orders: tuple[int, ...] = (0, 1, 2, 3, 4, 5), table_bits: int = 24
) -> ContextModel:
    """Train a model on every byte of the ``text`` column, counting duplicate rows each time.

    ``orders`` are the context lengths. The counters use ``4 * 2 ** table_bits`` bytes per worker.
    With empty input, the model assigns every bit a probability of 0.5.
    """
    orders = tuple(sorted(set(orders)))
    if not (
        orders
        and 0 <= orders[0]
        and orders[-1] <= MAX_ORDER
        and table_bits >= _PAGE_BITS
    ):
        raise ValueError(
            f"Need orders from 0 to {MAX_ORDER} and table_bits >= {_PAGE_BITS}"
        )
    windows = materialize(_count_windows(docs, orders[-1]))
    counters = _build_counters(windows, orders, table_bits)
    model = ContextModel(orders, table_bits, counters, Mixer(len(orders)))
    if n_windows := windows.count():
        model.mixer.adopt(
            _train_sharded_mixers(windows, -(-n_windows // _WINDOWS_PER_SHARD), model)
        )
    release(windows)
    return model


def code_length(text: Column, model: ContextModel) -> Column:
    """Return a struct of the text's total code length in ``bits`` and its ``n_bytes``."""

    @arrow_udf("bits double, n_bytes long")
    def mix_contexts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_code_lengths(block, model) for block in flat.iter_blocks(texts)]
        )

    return mix_contexts(text)


def _iter_windows(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded chunks of windows (a byte plus ``order`` preceding bytes) and text offsets."""
    data, offsets = flat.unpack(
        flat.add_affixes(
            flat.normalize_words(texts), _TEXT_TERMINATOR * MAX_ORDER, _TEXT_TERMINATOR
        )
    )
    is_text = np.ones(len(data), bool)
    is_text[offsets[:-1, None] + np.arange(MAX_ORDER)] = False
    offsets = offsets - MAX_ORDER * np.arange(len(offsets))
    window_mask = np.uint64((1 << 8 * (order + 1)) - 1)
    chunk_size = flat.BLOCK_BYTES * 5 // 4
    for start in range(MAX_ORDER, len(data), chunk_size):
        text_mask = is_text[start : start + chunk_size]
        sliding_view = np.ndarray(
            len(text_mask), ">u8", data, start - MAX_ORDER, strides=(1,)
        )
        windows = (sliding_view & window_mask).view(np.int64)[text_mask]
        yield windows, np.clip(offsets, 0, len(windows))
        offsets = offsets - len(windows)


def _count_windows(docs: DataFrame, order: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            for texts in flat.iter_blocks(batch["text"]):
                for windows, _ in _iter_windows(texts, order):
                    yield pa.table(
                        list(np.unique(windows, return_counts=True)), ["bytes", "n"]
                    )

    partial_counts = docs.select("text").mapInArrow(
        lambda batches: flat.partial_sum_counts(count_partition(batches)),
        "bytes long, n long",
    )
    return partial_counts.groupBy("bytes").agg(F.sum("n").alias("n"))


def _build_counters(
    windows: DataFrame, orders: tuple[int, ...], table_bits: int
) -> BitCounters:
    """Aggregate bit counts per slot, shuffling sparse pages of the table as one row per page."""
    cells_per_page = 2 << _PAGE_BITS
    n_pages = 1 << table_bits - _PAGE_BITS

    def build_sparse_pages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = hash_bit_contexts(batch["bytes"].to_numpy(), orders, table_bits)
            codes, cells = pd.factorize(
                (2 * bits.slots + bits.value).ravel(), sort=True
            )
            totals = np.bincount(
                codes, np.tile(batch["n"].to_numpy().repeat(8), len(orders))
            )
            offsets = np.searchsorted(cells, np.arange(n_pages + 1) * cells_per_page)
            indices = flat.pack((cells % cells_per_page).astype(np.uint16), 2 * offsets)
            packed = [
                part.cast(pa.binary())
                for part in (indices, flat.pack(totals, 8 * offsets))
            ]
            yield pa.record_batch(
                [np.arange(n_pages), *packed], ["page", "cells", "totals"]
            )

    def merge_page(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        page = np.zeros(cells_per_page)
        for batch in batches:
            cells = flat.unpack(batch["cells"])[0]
            totals = flat.unpack(batch["totals"])[0]
            page += np.bincount(
                cells.view(np.uint16), totals.view(float), cells_per_page
            )
        pairs = page.reshape(-1, 2)
        # Scale down count pairs that would overflow 16 bits, preserving their ratio.
        pairs /= np.maximum(
            pairs.max(axis=1, keepdims=True) / np.iinfo(np.uint16).max, 1
        )
        compressed = pa.compress(
            np.rint(pairs).astype(np.uint16).tobytes(), "zstd", asbytes=True
        )
        yield pa.record_batch({"page": [key[0].as_py()], "counters": [compressed]})

    # Windows with the same context suffix share slots, so colocate them first.
    context_bytes = [
        shiftright("bytes", 8 * lag).bitwiseAND(255) for lag in range(1, MAX_ORDER + 1)
    ]
    clustered = repartition_for_parallelism(
        windows, *context_bytes[:4]
    ).sortWithinPartitions(*context_bytes)
    partials = clustered.mapInArrow(
        build_sparse_pages, "page long, cells binary, totals binary"
    )
    pages = (
        partials.groupBy("page")
        .applyInArrow(merge_page, "page long, counters binary")
        .collect()
    )
    return BitCounters(windows.sparkSession.sparkContext.broadcast(pages), table_bits)


def _train_sharded_mixers(
    windows: DataFrame, n_shards: int, model: ContextModel
) -> np.ndarray:
    """Train one mixer per shard in a single hash-ordered pass and sum their summaries."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("turn")
        mixer = Mixer(len(model.orders))
        for batch in shard.combine_chunks().to_batches(
            -(-len(shard) // _LEARNING_STEPS)
        ):
            bits = hash_bit_contexts(
                batch["bytes"].to_numpy(), model.orders, model.table_bits
            )
            logits, gates = compute_logits_and_gates(
                model.counters.table(), bits, leave_out=True
            )
            mixer.learn(bits, logits, gates, batch["n"].to_numpy().repeat(8))
        summary = mixer.summary()
        return pa.table({"cell": np.arange(len(summary)), "value": summary})

    sharded = windows.withColumn("turn", xxhash64("bytes"))
    sharded = repartition_for_parallelism(
        sharded.withColumn("shard", pmod("turn", lit(n_shards))), "shard"
    )
    summaries = sharded.groupBy("shard").applyInArrow(
        train_shard, "cell long, value double"
    )
    totals = summaries.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    return totals.sort_by("cell")["value"].to_numpy()


def _code_lengths(texts: pa.Array, model: ContextModel) -> pa.Array:
    total_bits = np.zeros(len(texts))
    n_bytes = np.zeros(len(texts), np.int64)
    for windows, offsets in _iter_windows(texts, model.orders[-1]):
        # Identical windows have the same cost, so deduplicate them before scoring.
        codes, distinct = pd.factorize(windows, size_hint=len(windows) // 8)
        costs = np.empty(len(distinct))
        for start in range(0, len(distinct), _WINDOW_BATCH_SIZE):
            batch_slice = slice(start, start + _WINDOW_BATCH_SIZE)
            bits = hash_bit_contexts(
                distinct[batch_slice], model.orders, model.table_bits
            )
            bit_costs = model.mixer.costs(
                bits, *compute_logits_and_gates(model.counters.table(), bits)
            )
            costs[batch_slice] = bit_costs.reshape(-1, 8).sum(axis=1)
        total_bits += flat.sums(costs[codes], offsets)
        n_bytes += np.diff(offsets)
    return pa.StructArray.from_arrays([total_bits, n_bytes], ["bits", "n_bytes"])
