"""Subword segmentation lattices and the forward-backward algorithm over them.

Processing is vectorised across words, one byte position at a time, with words sorted longest first.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from trialmill.llm import flat

# Longer words are split into consecutive runs of at most this many bytes, without truncation.
RUN_BYTES = 256


class PieceTrie:
    """A byte-level trie of pieces. Includes all single bytes, so any word can be segmented."""

    def __init__(self, pieces: Iterable[bytes]):
        self.pieces = sorted({*pieces, *(bytes([byte]) for byte in range(256))})
        nodes, transitions = {b"": -1}, []
        for piece in self.pieces:
            for length in range(1, len(piece) + 1):
                if piece[:length] not in nodes:
                    nodes[piece[:length]] = len(transitions)
                    transitions.append(
                        nodes[piece[: length - 1]] * 256 + piece[length - 1]
                    )
        self._steps = pd.Index(transitions)
        self.piece_at = np.full(len(transitions), -1, np.int32)
        self.piece_at[[nodes[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    def follow(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Advance each node by one byte. -1 means the root on input and no match on output."""
        return self._steps.get_indexer(nodes * 256 + next_bytes)


class _Matches(NamedTuple):
    """The ``pieces`` matched in ``runs`` from byte offset ``start`` to a shared end offset."""

    start: int
    runs: np.ndarray
    pieces: np.ndarray


class Lattice:
    """A segmentation lattice of all piece matches in a batch of non-empty words."""

    def __init__(self, words: pa.Array, trie: PieceTrie):
        data, offsets = flat.unpack(words)
        self._run_offsets = flat.lengths_to_offsets(-(-np.diff(offsets) // RUN_BYTES))
        word_idx = flat.parent_indices(self._run_offsets)
        starts = offsets[word_idx] + RUN_BYTES * (
            np.arange(len(word_idx)) - self._run_offsets[word_idx]
        )
        lengths = np.minimum(offsets[word_idx + 1] - starts, RUN_BYTES).astype(np.int16)
        self._order = np.argsort(-lengths, kind="stable")
        self._words, starts = word_idx[self._order], starts[self._order]
        # Entry i is the number of runs with at least i bytes.
        self._reaching = np.cumsum(np.bincount(lengths, minlength=1)[::-1])[::-1]
        self._ending: list[list[_Matches]] = [[]]
        trie_states: list[tuple[int, np.ndarray, np.ndarray]] = []
        for pos, n_runs in enumerate(self._reaching[1:]):
            next_bytes = data[starts[:n_runs] + pos]
            candidates = [*trie_states, (pos, np.arange(n_runs), np.full(n_runs, -1))]
            trie_states, matches = [], []
            for start, runs, nodes in candidates:
                runs = runs[: np.searchsorted(runs, n_runs)]
                nodes = trie.follow(nodes[: len(runs)], next_bytes[runs])
                if len(active_idx := np.flatnonzero(nodes >= 0)):
                    runs, nodes = runs[active_idx], nodes[active_idx]
                    trie_states.append((start, runs, nodes))
                    pieces = trie.piece_at[nodes]
                    matches.append(
                        _Matches(start, runs[pieces >= 0], pieces[pieces >= 0])
                    )
            self._ending.append(matches)

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's marginal log-likelihood for each column of ``probabilities``."""
        run_log_probs = np.empty((len(self._order), probabilities.shape[1]))
        run_log_probs[self._order] = self._forward(probabilities)[1]
        return flat.sums(run_log_probs, self._run_offsets)

    def expected_counts(
        self, probabilities: np.ndarray, word_freqs: np.ndarray
    ) -> np.ndarray:
        """Return expected piece counts over all segmentations, weighted by word frequency."""
        log_alpha, _ = self._forward(probabilities)
        counts = np.zeros(len(probabilities))
        # Expected boundary counts at each position, propagated backward from the end of each run.
        boundaries = [np.zeros(n_runs) for n_runs in self._reaching]
        n_longer = np.append(self._reaching[1:], 0)
        for end in range(len(boundaries) - 1, 0, -1):
            boundaries[end][n_longer[end] :] = word_freqs[
                self._words[n_longer[end] : len(boundaries[end])]
            ]
            for start, runs, pieces in self._ending[end]:
                edge_probs = probabilities[pieces] * np.exp(
                    log_alpha[start][runs] - log_alpha[end][runs]
                )
                edge_counts = boundaries[end][runs] * edge_probs
                boundaries[start][runs] += edge_counts
                np.add.at(counts, pieces, edge_counts)
        return counts

    def _forward(
        self, probabilities: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the log probabilities of all prefixes (indexed by length) and of complete runs."""
        run_log_probs = np.zeros((len(self._order), *probabilities.shape[1:]))
        log_alpha = [run_log_probs.copy()]
        for n_runs, (*multi_byte, single_byte) in zip(
            self._reaching[1:], self._ending[1:]
        ):
            # Scale terms relative to the previous prefix to avoid underflow.
            log_scale = log_alpha[-1][:n_runs]
            total = probabilities.take(single_byte.pieces, axis=0)
            for start, runs, pieces in multi_byte:
                ratio = np.exp(
                    log_alpha[start].take(runs, axis=0) - log_scale.take(runs, axis=0)
                )
                total[runs] = total.take(runs, axis=0) + ratio * probabilities.take(
                    pieces, axis=0
                )
            log_alpha.append(log_scale + np.log(total))
            run_log_probs[:n_runs] = log_alpha[-1]
        return log_alpha, run_log_probs
