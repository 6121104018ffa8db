"""SentencePiece BPE encoding and decoding using vectorised merge rounds.

Each task splits a block of texts into words, deduplicates them and flattens them into one symbol
array. Each round finds every word's best-ranked pair with a segmented minimum, merges the
leftmost such pair in all words at once, and compacts the array. No shuffle is required.

Output matches the sentencepiece library. Null or empty text encodes to an empty array, and a null
or empty array decodes to an empty string. Rows are processed independently, without truncation.
"""

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from trialmill.llm import flat
from trialmill.llm.vocabulary import SPACE_MARK, Pieces

_NO_MERGE = np.iinfo(np.int32).max
_REPLACEMENT_BYTES = list("\ufffd".encode())

# Each merge takes one round, so the cost is quadratic in word length. Longer runs of mergeable
# characters fall back to a heap, which applies the same merges in the same order.
_MAX_VECTORIZED_LENGTH = 256


def encode(text: Column, pieces: Pieces) -> Column:
    """Encode text as token ids, without BOS or EOS tokens."""
    encoder = Encoder(pieces)

    @arrow_udf("array<int>")
    def encode_pieces(texts: pa.Array) -> pa.Array:
        return encoder.encode(texts)

    return encode_pieces(text)


def decode(ids: Column, pieces: Pieces) -> Column:
    """Decode token ids to text. Null and out-of-vocabulary ids decode as the unknown token."""
    decoder = Decoder(pieces)

    @arrow_udf("string")
    def decode_pieces(id_lists: pa.Array) -> pa.Array:
        return decoder.decode(id_lists)

    return decode_pieces(ids)


def round_trip(text: Column, pieces: Pieces) -> Column:
    """Encode and decode text in a single UDF, returning a struct of ``ids`` and ``decoded``."""
    encoder = Encoder(pieces)
    decoder = Decoder(pieces)

    @arrow_udf("ids array<int>, decoded string")
    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encoder.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, decoder.decode(ids)], ["ids", "decoded"]
        )

    return encode_and_decode(text)


class Encoder:
    """BPE encoder with array-based merge tables. Pieces with equal scores share a rank."""

    def __init__(self, pieces: Pieces):
        ids, self._size = pieces.ids, pieces.size
        merges = {
            ids[text[:split]] * self._size + ids[text[split:]]: piece_id
            for text, piece_id in ids.items()
            for split in range(1, len(text))
            if text[:split] in ids and text[split:] in ids
        }
        bigrams = {
            ids[a] * self._size + ids[b] for text in ids for a, b in zip(text, text[1:])
        }
        characters = {
            ord(text): piece_id for text, piece_id in ids.items() if len(text) == 1
        }
        ranks = np.unique(-np.array(pieces.scores), return_inverse=True)[1]
        # A lookup miss returns -1, which indexes the sentinel at the end of the arrays below.
        self._pairs = pd.Index(list(merges))
        self._merged = np.int32([*merges.values(), -1])
        self._ranks = np.int32([*ranks, _NO_MERGE])
        self._characters = pd.Index(list(characters))
        self._character_ids = np.int32([*characters.values(), -1])
        self._touching = pd.Index(sorted(bigrams))
        self._byte_ids = np.int32(pieces.byte_ids)

    def encode(self, texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [self._encode_block(block) for block in flat.iter_blocks(texts)]
        )

    def _encode_block(self, texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(flat.as_bytes(texts), SPACE_MARK, " ")
        is_empty = pc.equal(pc.binary_length(texts), 0)
        data, offsets = flat.unpack(
            pc.if_else(is_empty, texts, flat.add_affixes(texts, before=b" "))
        )
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = (data[1:] == flat.SPACE) & (data[:-1] != flat.SPACE)
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = flat.pack(data, word_offsets).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        text_offsets = ids.offsets.take(np.searchsorted(word_offsets, offsets))
        return pa.ListArray.from_arrays(text_offsets, ids.values)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        symbols, offsets = self._first_symbols(words)
        # Also split at character bigrams that occur in no piece, since no merge can span them.
        is_run_start = np.ones(len(symbols) + 1, bool)
        is_run_start[1:-1] = (
            self._touching.get_indexer(self._key(symbols[:-1], symbols[1:])) < 0
        )
        is_run_start[offsets] = True
        run_offsets = np.flatnonzero(is_run_start)
        merge_ids = self._join(symbols, np.roll(symbols, -1))
        merge_ids[is_run_start[1:]] = -1
        for run in np.flatnonzero(np.diff(run_offsets) > _MAX_VECTORIZED_LENGTH):
            span = slice(run_offsets[run], run_offsets[run + 1])
            symbols[span], merge_ids[span] = (
                self._merge_from_heap(symbols[span].tolist()),
                -1,
            )
        symbols = self._merge_in_rounds(symbols, merge_ids, np.diff(run_offsets))
        keep_idx = np.flatnonzero(symbols >= 0)
        word_offsets = np.searchsorted(keep_idx, offsets).astype(np.int32)
        return pa.ListArray.from_arrays(word_offsets, symbols[keep_idx])

    def _first_symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return initial symbol ids (one per character, with byte fallback) and word offsets."""
        data, offsets = flat.unpack(words)
        if (is_invalid := _invalid_utf8_mask(data, offsets)).any():
            sanitized = np.repeat(data, np.where(is_invalid, 3, 1))
            positions = np.flatnonzero(is_invalid)
            sanitized[
                (positions + 2 * np.arange(len(positions)))[:, None] + np.arange(3)
            ] = _REPLACEMENT_BYTES
            data = sanitized
            offsets = offsets + 2 * np.searchsorted(positions, offsets)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.int32
        )
        char_ids = self._character_ids[
            self._characters.get_indexer(code_points.astype(np.int64))
        ]
        is_char_start = (data & 0xC0) != 0x80
        char_id_per_byte = char_ids[np.cumsum(is_char_start) - 1]
        keep_idx = np.flatnonzero(is_char_start | (char_id_per_byte < 0))
        symbols = np.where(char_id_per_byte < 0, self._byte_ids[data], char_id_per_byte)
        return symbols[keep_idx], np.searchsorted(keep_idx, offsets)

    def _key(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * self._size + right

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each pair, or -1 if the pair cannot be merged."""
        return self._merged[self._pairs.get_indexer(self._key(left, right))]

    def _merge_in_rounds(
        self, symbols: np.ndarray, merge_ids: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Apply BPE merges, returning each piece id at its first symbol's position and -1 elsewhere.

        ``merge_ids`` holds the result of merging each symbol with the next one in its word.
        """
        result = np.full(len(symbols), -1, np.int32)
        positions = np.arange(len(symbols), dtype=np.int32)
        while len(symbols):
            offsets = flat.lengths_to_offsets(lengths)
            sort_keys = self._ranks[merge_ids].astype(np.int64) << 32 | np.arange(
                len(symbols)
            )
            min_keys = np.minimum.reduceat(sort_keys, offsets[:-1])
            has_merge = min_keys >> 32 != _NO_MERGE
            is_active = np.repeat(has_merge, lengths)
            result[positions[~is_active]] = symbols[~is_active]

            idx = min_keys[has_merge] & 0xFFFFFFFF
            symbols[idx], merge_ids[idx], is_active[idx + 1] = merge_ids[idx], -1, False
            with_next = idx[idx + 2 < offsets[1:][has_merge]]
            with_prev = idx[idx > offsets[:-1][has_merge]]
            merge_ids[with_next] = self._join(
                symbols[with_next], symbols[with_next + 2]
            )
            merge_ids[with_prev - 1] = self._join(
                symbols[with_prev - 1], symbols[with_prev]
            )
            symbols = symbols[is_active]
            merge_ids = merge_ids[is_active]
            positions = positions[is_active]
            lengths = lengths[has_merge] - 1
        return result

    def _merge_from_heap(self, symbols: list[int]) -> list[int]:
        """Compute the same result as ``_merge_in_rounds`` for a single word in O(n log n)."""
        end = len(symbols)
        prev_idx = list(range(-1, end))
        next_idx = list(range(1, end + 1))
        heap: list[tuple[int, int, int, int]] = []

        def get_pair_key(left: int) -> int:
            is_pair = left >= 0 and symbols[left] >= 0 and next_idx[left] < end
            return (
                symbols[left] * self._size + symbols[next_idx[left]] if is_pair else -1
            )

        def push_candidate(left: int) -> None:
            if (pair_key := get_pair_key(left)) in self._pairs:
                piece_id = int(self._merged[self._pairs.get_loc(pair_key)])
                heapq.heappush(
                    heap, (int(self._ranks[piece_id]), left, pair_key, piece_id)
                )

        for pos in range(end):
            push_candidate(pos)
        while heap:
            _, left, pair_key, piece_id = heapq.heappop(heap)
            if get_pair_key(left) == pair_key:
                symbols[left], symbols[next_idx[left]] = piece_id, -1
                next_idx[left] = next_idx[next_idx[left]]
                prev_idx[next_idx[left]] = left
                push_candidate(prev_idx[left])
                push_candidate(left)
        return symbols


class Decoder:
    """Decoder backed by an id-to-bytes table: regular forms, start-of-text forms, then U+FFFD."""

    def __init__(self, pieces: Pieces):
        regular = [b""] * pieces.size
        regular[pieces.unknown_id] = pieces.unknown_text.encode()
        for byte, piece_id in enumerate(pieces.byte_ids):
            regular[piece_id] = bytes([byte])
        leading = list(regular)
        for text, piece_id in pieces.ids.items():
            regular[piece_id], leading[piece_id] = (
                text.encode(),
                text.removeprefix(" ").encode(),
            )
        self._size = pieces.size
        self._unknown_id = pieces.unknown_id
        self._surfaces = pa.array(
            [*regular, *leading, bytes(_REPLACEMENT_BYTES)], pa.binary()
        )
        self._is_visible = np.array([bool(surface) for surface in regular])
        self._byte_values = np.zeros(pieces.size, np.uint8)
        self._byte_values[pieces.byte_ids] = np.arange(256)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        slices = flat.batch_slices(lengths, flat.BLOCK_BYTES // 4)
        return pa.concat_arrays(
            [self._decode_block(id_lists[rows], lengths[rows]) for rows in slices]
        )

    def _decode_block(self, id_lists: pa.Array, lengths: np.ndarray) -> pa.Array:
        offsets = flat.lengths_to_offsets(lengths)
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids < 0) | (ids >= self._size), self._unknown_id, ids)
        is_invalid = _invalid_utf8_mask(self._byte_values[ids], offsets)
        visible_idx = np.append(np.flatnonzero(self._is_visible[ids]), len(ids))
        leading_idx = visible_idx[np.searchsorted(visible_idx, offsets[:-1])]
        ids[leading_idx[leading_idx < offsets[1:]]] += self._size
        ids[is_invalid] = 2 * self._size
        surfaces = pa.ListArray.from_arrays(
            offsets.astype(np.int32), self._surfaces.take(ids)
        )
        return pc.binary_join(surfaces, b"").cast(pa.string())


def _invalid_utf8_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of invalid UTF-8 bytes, validating each item independently."""
    delimited = np.insert(data, offsets, 0)
    sanitized = (
        delimited.tobytes().decode(errors="surrogateescape").encode(errors="replace")
    )
    return np.delete(
        np.frombuffer(sanitized, np.uint8) != delimited,
        offsets + np.arange(len(offsets)),
    )
