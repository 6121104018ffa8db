"""Bit-level prediction by logistic mixing, vectorised over many bytes.

A window is an integer whose lowest byte is the prediction target and whose higher bytes are the
context. Arrays have one entry per bit (eight per window) and, where needed, a leading axis for the
context order.
"""

from typing import NamedTuple

import numpy as np

# Count thresholds that bucket a context into confidence levels. The levels of the highest-order
# contexts combine into the gate index, which selects a weight vector.
_CONFIDENCE_THRESHOLDS = (1, 3, 12, 100)
_GATING_ORDERS = 3
NUM_GATES = (len(_CONFIDENCE_THRESHOLDS) + 1) ** _GATING_ORDERS

# The adaptive probability map refines the mixed logit, clipped to this limit, using a piecewise
# linear curve with a knot at each integer. There is one curve per bit prefix of the current byte.
_LOGIT_LIMIT = 12
_KNOTS = np.arange(-_LOGIT_LIMIT, _LOGIT_LIMIT + 2)

# Prior strengths (pseudocounts) for the counters, the initial weights and the initial curves.
_COUNT_PRIOR = 0.2
_WEIGHT_PRIOR = 20.0
_CURVE_PRIOR = 50.0

_MAX_STEP_SIZE = 0.3
_CURVATURE_DECAY = 0.95

# Odd multipliers that distribute contexts across the hash table.
_HASH_MULTIPLIERS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9))


class BitContexts(NamedTuple):
    """Each bit's ``value``, prefix within its byte (``before``, with a leading 1) and ``slots``."""

    value: np.ndarray
    before: np.ndarray
    slots: np.ndarray


def hash_bit_contexts(
    windows: np.ndarray, orders: tuple[int, ...], table_bits: int
) -> BitContexts:
    """For each order, hash the preceding ``order`` bytes to a counter slot for each bit."""
    target_bytes = (windows & 255 | 256)[:, None]
    prefixes = target_bytes >> np.arange(8, 0, -1)
    lengths = np.array(orders)[:, None]
    contexts = (windows >> 8 & (1 << 8 * lengths) - 1) << 3 | lengths
    hashes = (contexts + 1).view(np.uint64) * _HASH_MULTIPLIERS[0]
    hashes = (hashes ^ hashes >> np.uint64(32)) * _HASH_MULTIPLIERS[1] >> np.uint64(
        64 - table_bits
    )
    slots = hashes.view(np.int64)[:, :, None] ^ prefixes
    bit_values = target_bytes >> np.arange(7, -1, -1) & 1
    return BitContexts(
        bit_values.ravel(), prefixes.ravel(), slots.reshape(len(orders), -1)
    )


def compute_logits_and_gates(
    counters: np.ndarray, bits: BitContexts, leave_out: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-predictor logits and the gate index for each bit.

    ``counters`` holds each slot's counts of zeros and ones. For bits already counted, ``leave_out``
    uses leave-one-out counts; the mixer would otherwise overfit to contexts seen only once.
    """
    counts = (
        counters.view(np.uint32).ravel().take(bits.slots)[..., None].view(np.uint16)
    )
    zeros = counts[..., 0].astype(np.float32)
    ones = counts[..., 1].astype(np.float32)
    if leave_out:
        bit_values = bits.value.astype(np.float32)
        zeros = np.maximum(zeros + bit_values - 1, 0)
        ones = np.maximum(ones - bit_values, 0)
    gates = np.zeros(len(bits.value), np.uint8)
    for totals in zeros[-_GATING_ORDERS:] + ones[-_GATING_ORDERS:]:
        gates *= len(_CONFIDENCE_THRESHOLDS) + 1
        for threshold in _CONFIDENCE_THRESHOLDS:
            gates += totals >= threshold
    return np.log((ones + _COUNT_PRIOR) / (zeros + _COUNT_PRIOR)), gates.astype(np.intp)


class Mixer:
    """Gated linear mixer of predictor logits, followed by an adaptive probability map."""

    def __init__(self, num_inputs: int):
        self.weights = np.full((NUM_GATES, num_inputs), 1 / num_inputs)
        self._curvature = np.zeros((NUM_GATES, num_inputs, num_inputs))
        self._visits, self._errors = np.zeros((2, 256 * len(_KNOTS)))

    def costs(
        self, bits: BitContexts, logits: np.ndarray, gates: np.ndarray
    ) -> np.ndarray:
        """Return the code length (base-2 log loss) of each bit."""
        mixed_logits = self._mix(logits, gates)
        knots, fraction = _locate_knots(bits, mixed_logits)
        offsets = (self._errors / (self._visits + _CURVE_PRIOR)).astype(np.float32)
        refined = (
            mixed_logits
            + offsets[knots] * (1 - fraction)
            + offsets[knots + 1] * fraction
        )
        return np.log1p(np.exp(np.where(bits.value, -refined, refined))) / np.float32(
            np.log(2)
        )

    def learn(
        self,
        bits: BitContexts,
        logits: np.ndarray,
        gates: np.ndarray,
        sample_weights: np.ndarray,
    ) -> None:
        """Take an online Newton step on a batch of bits weighted by their occurrence counts.

        Unlike gradient descent, this needs no learning rate tuned to both rare and common windows.
        """
        mixed_logits = self._mix(logits, gates)
        prob = 1 / (1 + np.exp(-mixed_logits.astype(float)))
        error = sample_weights * (bits.value - prob)
        variance = sample_weights * prob * (1 - prob)

        self._curvature *= _CURVATURE_DECAY
        for i, j in zip(*np.triu_indices(len(logits))):
            self._curvature[:, i, j] += np.bincount(
                gates, variance * logits[i] * logits[j], NUM_GATES
            )
            self._curvature[:, j, i] = self._curvature[:, i, j]
        step = self._solve(
            np.column_stack([np.bincount(gates, error * x, NUM_GATES) for x in logits])
        )
        step_norm = np.linalg.norm(step, axis=1, keepdims=True)
        self.weights += step / np.maximum(step_norm / _MAX_STEP_SIZE, 1)

        knots, fraction = _locate_knots(bits, mixed_logits)
        for knot, knot_weight in ((knots, 1 - fraction), (knots + 1, fraction)):
            # Counting absolute errors as visits keeps offsets below 1 when mispredictions are rare.
            self._visits += np.bincount(
                knot, knot_weight * np.abs(error), len(self._visits)
            )
            self._errors += np.bincount(knot, knot_weight * error, len(self._errors))

    def summary(self) -> np.ndarray:
        """Return statistics that can be summed across mixers trained on different bits."""
        weight_delta = self.weights - 1 / self.weights.shape[1]
        scaled_delta = np.einsum("gij,gj->gi", self._curvature, weight_delta)
        return np.concatenate(
            [self._curvature.ravel(), scaled_delta.ravel(), self._visits, self._errors]
        )

    def adopt(self, summaries: np.ndarray) -> None:
        """Set a new mixer to the precision-weighted average of others, given summed summaries."""
        sizes = [self._curvature.size, self.weights.size, self._visits.size]
        curvature, scaled_delta, self._visits, self._errors = np.split(
            summaries, np.cumsum(sizes)
        )
        self._curvature = curvature.reshape(self._curvature.shape)
        self.weights += self._solve(scaled_delta.reshape(self.weights.shape))

    def _mix(self, logits: np.ndarray, gates: np.ndarray) -> np.ndarray:
        weights = self.weights.T.astype(np.float32, order="C").take(gates, axis=1)
        return np.clip((weights * logits).sum(axis=0), -_LOGIT_LIMIT, _LOGIT_LIMIT)

    def _solve(self, rhs: np.ndarray) -> np.ndarray:
        damped_hessian = self._curvature + _WEIGHT_PRIOR * np.eye(rhs.shape[1])
        return np.linalg.solve(damped_hessian, rhs[..., None])[..., 0]


def _locate_knots(
    bits: BitContexts, mixed_logits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each logit's lower knot index on its bit's curve, and the interpolation fraction."""
    lower = np.floor(mixed_logits)
    return (
        bits.before * len(_KNOTS) + lower.astype(np.intp) + _LOGIT_LIMIT,
        mixed_logits - lower,
    )
