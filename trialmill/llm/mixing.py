"""Corpus sampling to target token proportions using iterative proportional fitting (raking).

Spark aggregates token counts by source, language and topic. The resulting table is raked until the
expected token counts match all three marginal targets, and each document is then sampled with its
cell's probability. Only the aggregated table is transferred, so document text is never shuffled.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftrightunsigned, struct, when, xxhash64

from trialmill.llm import topics
from trialmill.llm.corpus import collect_at_most
from trialmill.operators.joins import lookup_join
from trialmill.storage.scratch import materialize, release

_log = logging.getLogger(__name__)

# Each raking sweep adjusts the dimensions in this order.
DIMENSIONS = ("topic", "lang", "source")

N_TOPICS, TOPIC_PASSES = 8, 5

_IDENTITY_COLUMNS = ("doc_id", "source", "lang")

# Number of steps used to relax infeasible derived targets towards the corpus distribution.
_RELAXATION_STEPS = 10

# (category index per cell, target token count per category)
Margin = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class MixtureConfig:
    """Target size and distribution of the sample.

    ``token_share`` is the fraction of corpus tokens to sample. ``targets`` sets relative weights
    for any of the ``DIMENSIONS``, e.g. ``{"lang": {"en": 3, "de": 1}}``; omitted categories get
    zero weight. Other dimensions derive each category's weight from its token count raised to the
    power ``flattening``, which upweights rare categories. Sampling is without replacement, so a
    category smaller than its target is included in full and the shortfall is redistributed.

    Derived targets can conflict with each other or with explicit targets. The exponent is then
    increased towards 1 until all targets are met and every cell retains at least ``min_retention``
    times its probability without derived targets. If no exponent works, derived targets are dropped.

    ``tolerance`` and ``max_sweeps`` are passed to ``rake``. Raking runs in memory, so a corpus with
    more than ``max_combinations`` of source, language and topic is rejected.
    """

    targets: Mapping[str, Mapping[object, float]] = field(default_factory=dict)
    token_share: float = 0.6
    flattening: float = 0.5
    min_retention: float = 0.1
    seed: int = 0
    tolerance: float = 1e-6
    max_sweeps: int = 1000
    max_combinations: int = 2_000_000

    def __post_init__(self) -> None:
        if not 0 < self.token_share <= 1:
            raise ValueError("token_share must be above 0 and at most 1")
        for name, weights in self.targets.items():
            if name not in DIMENSIONS or min(weights.values(), default=0) < 0:
                raise ValueError(
                    f"Targets must be for {DIMENSIONS} and not negative: {name}"
                )


def profile_documents(
    docs: DataFrame, n_topics: int = N_TOPICS, topic_passes: int = TOPIC_PASSES
) -> DataFrame:
    """Compute each document's topic and token count as input for ``sample_profiles``.

    Tokens are words; null or empty text has zero tokens. Extra input columns are ignored.
    """
    sketches_df = _materialize_sketches(docs)
    profiles_df = materialize(
        _with_topic(sketches_df, topics.fit(sketches_df, n_topics, topic_passes))
    )
    release(sketches_df)
    return profiles_df


def sample_profiles(
    profiles_df: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Set ``probability`` and ``sampled`` on rows with ``doc_id``, ``n_tokens`` and ``DIMENSIONS``.

    Null is a separate category in each dimension. Rows without tokens are never sampled. Sampling
    hashes ``doc_id`` with the seed, so it is deterministic across retries. Duplicate rows all count
    towards the totals and get the same sampling decision.
    """
    df = profiles_df.drop("probability", "sampled")
    return _with_sample_flag(df, _compute_probabilities(df, config), config.seed)


def sample_documents(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    n_topics: int = N_TOPICS,
    topic_passes: int = TOPIC_PASSES,
) -> DataFrame:
    """Return the rows that ``profile_documents`` followed by ``sample_profiles`` would select.

    All input columns are preserved. Sketches are recomputed and rows are sampled map-side, because
    joining the sampling decisions back to the documents would shuffle the whole corpus.
    """
    sketches_df = _materialize_sketches(docs)
    centroids = topics.fit(sketches_df, n_topics, topic_passes)
    probs_df = _compute_probabilities(_with_topic(sketches_df, centroids), config)
    release(sketches_df)
    prediction = topics.predict_from_text(docs["text"], docs["lang"], centroids).alias(
        "found"
    )
    df = docs.select(*_IDENTITY_COLUMNS, struct("*").alias("document"), prediction)
    flagged_df = _with_sample_flag(
        df.select(*_IDENTITY_COLUMNS, "document", "found.*"), probs_df, config.seed
    )
    return flagged_df.filter("sampled").select("document.*")


def calibrate(cells: pa.Table, config: MixtureConfig) -> np.ndarray:
    """Compute the sampling probability of each ``DIMENSIONS`` combination from its ``tokens``."""
    tokens = cells["tokens"].to_numpy().astype(float)

    def build_margins(names: Sequence[str], flattening: float) -> list[Margin]:
        relaxed_config = replace(config, flattening=flattening)
        return [
            _build_margin(cells[name].combine_chunks(), tokens, name, relaxed_config)
            for name in names
        ]

    limits = config.tolerance, config.max_sweeps
    explicit = build_margins([name for name in DIMENSIONS if name in config.targets], 1)
    baseline = (
        rake(tokens, explicit, *limits)
        if explicit
        else np.full(len(tokens), config.token_share)
    )
    if len(explicit) == len(DIMENSIONS):
        return baseline
    for flattening in np.linspace(config.flattening, 1, _RELAXATION_STEPS + 1):
        probs, max_error = _run_raking_sweeps(
            tokens, build_margins(DIMENSIONS, flattening), *limits
        )
        converged = max_error <= config.tolerance * tokens.sum()
        if converged and (probs >= config.min_retention * baseline).all():
            _log.info("Derived targets are met with a flattening of %.2f", flattening)
            return probs
    _log.warning(
        "No derived targets fit the given ones, so only the given ones are used"
    )
    return baseline


def rake(
    tokens: np.ndarray, margins: Sequence[Margin], tolerance: float, max_sweeps: int
) -> np.ndarray:
    """Fit each cell's sampling probability as a product of one factor per margin, capped at 1.

    Stops once no target's error exceeds ``tolerance`` times the total token count. Logs a warning
    if the fit does not converge within ``max_sweeps``.
    """
    probs, max_error = _run_raking_sweeps(tokens, margins, tolerance, max_sweeps)
    if max_error > tolerance * tokens.sum():
        _log.warning(
            "A target is still missed by %.0f tokens after %d sweeps",
            max_error,
            max_sweeps,
        )
    return probs


def _materialize_sketches(docs: DataFrame) -> DataFrame:
    sketch = topics.sketch_text(docs["text"]).alias("found")
    return materialize(
        docs.select(*_IDENTITY_COLUMNS, sketch).select(*_IDENTITY_COLUMNS, "found.*")
    )


def _with_topic(sketches_df: DataFrame, centroids: topics.Centroids) -> DataFrame:
    topic = topics.predict_from_sketch(col("sketch"), col("lang"), centroids)
    return sketches_df.select(*_IDENTITY_COLUMNS, topic.alias("topic"), "n_tokens")


def _compute_probabilities(profiles_df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return the calibrated ``probability`` of each ``DIMENSIONS`` combination that has tokens."""
    non_empty_df = profiles_df.filter(col("n_tokens") > 0)
    totals_df = non_empty_df.groupBy(*DIMENSIONS).agg(F.sum("n_tokens").alias("tokens"))
    cells = collect_at_most(
        totals_df, config.max_combinations, f"combinations of {DIMENSIONS}"
    )
    cells = cells.sort_by([(name, "ascending") for name in DIMENSIONS])
    probs = pa.array(calibrate(cells, config))
    lookup_table = cells.select(DIMENSIONS).append_column("probability", probs)
    return profiles_df.sparkSession.createDataFrame(lookup_table)


def _with_sample_flag(df: DataFrame, probs_df: DataFrame, seed: int) -> DataFrame:
    packed_df = df.select(*DIMENSIONS, struct("*").alias("row"))
    joined_df = lookup_join(packed_df, probs_df, DIMENSIONS, "left")
    probability = when(col("n_tokens") > 0, col("probability")).otherwise(0.0)
    uniform = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 11) / 2.0**53
    return joined_df.select("row.*", "probability").withColumns(
        {"probability": probability, "sampled": uniform < probability}
    )


def _run_raking_sweeps(
    tokens: np.ndarray, margins: Sequence[Margin], tolerance: float, max_sweeps: int
) -> tuple[np.ndarray, float]:
    """Return the raked probabilities and the last sweep's maximum absolute error in tokens."""
    weights, max_error = np.ones(len(tokens)), 0.0
    for _ in range(max_sweeps):
        max_error = 0.0
        for categories, targets in margins:
            expected_tokens = np.bincount(
                categories, tokens * np.minimum(weights, 1), len(targets)
            )
            max_error = max(max_error, np.abs(expected_tokens - targets).max(initial=0))
            weights *= (targets / np.where(expected_tokens > 0, expected_tokens, 1))[
                categories
            ]
            # Clip the weights so that infeasible targets cannot cause overflow.
            weights = np.where(weights > 0, np.clip(weights, 1e-100, 1e100), 0)
        if max_error <= tolerance * tokens.sum():
            break
    return np.minimum(weights, 1), max_error


def _build_margin(
    values: pa.Array, tokens: np.ndarray, dimension: str, config: MixtureConfig
) -> Margin:
    encoded = values.dictionary_encode(null_encoding="encode")
    categories = encoded.indices.to_numpy()
    capacity = np.bincount(categories, tokens)
    weights = capacity**config.flattening
    if dimension in config.targets:
        targets = config.targets[dimension]
        weights = np.array(
            [targets.get(value, 0) for value in encoded.dictionary.to_pylist()], float
        )
    return categories, _allocate_budget(
        config.token_share * tokens.sum(), weights, capacity
    )


def _allocate_budget(
    budget: float, weights: np.ndarray, capacity: np.ndarray
) -> np.ndarray:
    """Allocate the budget in proportion to the weights, capping each category at its capacity."""
    nonzero_idx = np.flatnonzero(weights)
    saturation_order = nonzero_idx[
        np.argsort(capacity[nonzero_idx] / weights[nonzero_idx])
    ]
    allocated = np.cumsum(capacity[saturation_order]) - capacity[saturation_order]
    remaining_weight = np.cumsum(weights[saturation_order][::-1])[::-1]
    return np.minimum(
        capacity, weights * ((budget - allocated) / remaining_weight).max(initial=0)
    )
