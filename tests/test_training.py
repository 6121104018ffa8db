"""Fitted models work regardless of what else has run in the Spark session."""

from pyspark.sql.functions import col, lit

from tests.frames import create_df
from trialmill.models.training import HashedDataset, TrainingLimits, probability
from trialmill.storage.scratch import materialize_with_size


def test_classifier_predicts_in_session_with_observed_metrics(spark):
    rows = [(["stopped"], True), (["finished"], False)] * 5
    observed_df, _ = materialize_with_size(
        create_df(spark, rows, "tokens array<string>, wanted boolean")
    )
    dataset = HashedDataset(
        observed_df, shrinkage=0.1, limits=TrainingLimits(hash_bits=8, max_iterations=5)
    )
    model = dataset.fit_classifier(col("wanted"), lit(True))
    results = dataset.predict(model).select("wanted", probability() > 0.5).collect()
    assert len(results) == len(rows) and all(
        label == prediction for label, prediction in results
    )
