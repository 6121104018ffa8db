"""Train, persist and apply linear models over hashed ``tokens``.

Feature hashing needs no vocabulary, so model size is bounded regardless of data volume, and values
unseen during training are handled safely.
"""

import logging
from typing import NamedTuple

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit

from trialmill.operators.partitioning import create_single_row_df
from trialmill.storage.scratch import materialize, new_scratch_path
from trialmill.storage.versioned import VersionedFolder

_log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5

# A model has 2 ** HASH_BITS weights, regardless of the row count.
HASH_BITS = 18

# Maximum optimiser iterations. A fit that reaches this limit is logged as not converged.
MAX_ITERATIONS = 30


class TrainingLimits(NamedTuple):
    """Limits on model size and training iterations."""

    hash_bits: int = HASH_BITS
    max_iterations: int = MAX_ITERATIONS


def is_held_out() -> Column:
    """Return whether a trial is in the holdout set, which is reserved for model evaluation."""
    return col("trial_id") % HOLDOUT_MODULUS == 0


class HashedDataset:
    """A dataset whose tokens are hashed and materialized once, for reuse in training and scoring.

    ``shrinkage`` is a fixed L2 penalty, whose effect decreases as the training set grows.
    """

    def __init__(self, df: DataFrame, shrinkage: float, limits: TrainingLimits):
        self._max_iterations = limits.max_iterations
        self._hashing = HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=2**limits.hash_bits,
            binary=True,
        )
        self._rows = materialize(self._hashing.transform(df).drop("tokens"))
        self._shrinkage = shrinkage

    def fit_classifier(self, label: Column, where: Column) -> PipelineModel:
        """Fit a logistic regression that predicts a boolean label from tokens."""
        model = self._fit(LogisticRegression(family="binomial"), label, where)
        # A newly fitted classifier references its session through its training summary, and a
        # session with observed metrics cannot be serialized. Save and reload to drop the summary.
        path = new_scratch_path(self._rows.sparkSession, "classifier")
        model.save(path)
        return PipelineModel.load(path)

    def fit_regressor(self, label: Column, where: Column) -> PipelineModel:
        """Fit a ridge regression that predicts a numeric label from tokens."""
        return self._fit(LinearRegression(solver="l-bfgs"), label, where)

    def predict(self, model: PipelineModel) -> DataFrame:
        """Score all rows with a model fitted on a subset of this dataset."""
        return model.stages[-1].transform(self._rows)

    def _fit(self, estimator: Estimator, label: Column, where: Column) -> PipelineModel:
        # Add two dummy rows without tokens so the fit is defined for single-label or empty input.
        empty_tokens = array().cast("array<string>")
        empty_tokens_df = create_single_row_df(self._rows.sparkSession).withColumn(
            "tokens", empty_tokens
        )
        dummy_df = self._hashing.transform(empty_tokens_df).select(
            "features", explode(lit([0.0, 1.0]))
        )
        labelled_df = self._rows.filter(where).select(
            "features", label.cast("double").alias("label")
        )
        training_df = labelled_df.union(dummy_df)
        estimator.setParams(
            regParam=self._shrinkage / training_df.count(),
            standardization=False,
            maxIter=self._max_iterations,
        )
        model = estimator.fit(training_df)
        warn_if_not_converged(model.summary.totalIterations, self._max_iterations)
        return PipelineModel([self._hashing, model])


def warn_if_not_converged(iterations: int, max_iterations: int) -> None:
    if iterations >= max_iterations:
        _log.warning("The fit had not converged at max_iterations=%d", max_iterations)


def probability() -> Column:
    """Extract the positive-class probability from a classifier's output."""
    return vector_to_array(col("probability"))[1]


def publish_model(model: PipelineModel, folder: VersionedFolder, name: str) -> None:
    with folder.next_version() as pending_version:
        model.save(pending_version.attach(name))


def load_model(folder: VersionedFolder, name: str) -> PipelineModel:
    """Load the latest model published under this name."""
    (path,) = folder.snapshot().folders(name)
    return PipelineModel.load(path)
