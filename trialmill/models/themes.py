"""Research themes: spherical k-means over the TF-IDF of titles, conditions and interventions."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    flatten,
    get,
    inline,
    lit,
    log,
    lower,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
)

from trialmill.functions.lists import SEPARATOR, distinct_items
from trialmill.functions.text import words
from trialmill.models.training import TrainingLimits, warn_if_not_converged
from trialmill.operators.frequency import get_top_k_per_group
from trialmill.plans.trials import deduplicate_trials
from trialmill.storage.scratch import materialize
from trialmill.storage.versioned import VersionedFolder

# Every token is hashed, so none is dropped. Each theme has a dense centroid of size 2 ** hash_bits.
LIMITS = TrainingLimits(hash_bits=16, max_iterations=20)

# The weight of a token that appears in every trial.
_MIN_IDF = 1e-4

_TOP_ITEMS_PER_THEME = 5

# The last three letters of a condition's name. Suffixes such as -oma, -itis and -emia link even a
# rare condition to its medical field.
_NAME_SUFFIX_PATTERN = r"(?<=\p{L}{3})\p{L}{3}(?= *(?:[|,]|\z))"

# Term frequency multipliers. Conditions are the strongest signal; titles are partly boilerplate.
_CONDITION_WEIGHT = 2
_SUFFIX_WEIGHT = 5

_LIST_COLUMNS = ("conditions", "interventions")


def discover_themes(
    trials: DataFrame,
    theme_count: int,
    folder: VersionedFolder,
    limits: TrainingLimits = LIMITS,
    seed: int = 0,
) -> DataFrame:
    """Publish each trial's ``theme`` to the ``trial_themes`` table and return a summary per theme.

    The summary contains the theme's trial count and share, its top keywords, and its most frequent
    conditions and interventions.
    """
    deduplicated_df = deduplicate_trials(trials, "study_title", *_LIST_COLUMNS)
    tokenized_df = materialize(
        deduplicated_df.select(
            "trial_id", *_LIST_COLUMNS, _build_weighted_tokens().alias("tokens")
        )
    )
    total_trials = tokenized_df.count()
    clustered_df = (
        _cluster(tokenized_df, theme_count, limits, seed)
        if total_trials
        else _assign_single_theme(tokenized_df)
    )
    assignments_df = folder.publish(
        "trial_themes", clustered_df.select("trial_id", "theme", *_LIST_COLUMNS)
    )

    summary_df = assignments_df.groupBy("theme").agg(count("*").alias("trial_count"))
    summary_df = summary_df.withColumn("share", col("trial_count") / total_trials)
    for top_items_df in [
        _extract_top_keywords(clustered_df, total_trials),
        *(_get_most_frequent_items(assignments_df, column) for column in _LIST_COLUMNS),
    ]:
        summary_df = summary_df.join(top_items_df, "theme", "left")
    return summary_df.orderBy(desc("trial_count"), "theme")


def _build_weighted_tokens() -> Column:
    """Build a trial's sorted token array, repeating each token according to its weight."""
    conditions = coalesce("conditions", lit(""))
    text = concat_ws(
        " ", "study_title", "interventions", *[conditions] * _CONDITION_WEIGHT
    )
    suffixes = regexp_extract_all(lower(conditions), lit(_NAME_SUFFIX_PATTERN), 0)
    suffix_tokens = transform(suffixes, lambda suffix: concat(lit("-"), suffix))
    # Cosine distance is undefined for a zero vector, so add a sentinel token to every trial. Its
    # IDF weight is negligible because it appears in all of them.
    sentinel_token = array(lit("-"))
    weighted_suffixes = flatten(array_repeat(suffix_tokens, _SUFFIX_WEIGHT))
    return sort_array(concat(words(text), weighted_suffixes, sentinel_token))


def _assign_single_theme(df: DataFrame) -> DataFrame:
    return df.withColumn("theme", lit(0))


def _cluster(
    df: DataFrame, theme_count: int, limits: TrainingLimits, seed: int
) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="counts", numFeatures=2**limits.hash_bits
    )
    tf_df = hashing_tf.transform(df)
    idf_weights = IDF(inputCol="counts").fit(tf_df).idf.toArray() + _MIN_IDF
    idf_scaler = ElementwiseProduct(
        scalingVec=idf_weights, inputCol="counts", outputCol="features"
    )
    tfidf_df = idf_scaler.transform(tf_df)
    model = KMeans(
        k=theme_count,
        distanceMeasure="cosine",
        maxIter=limits.max_iterations,
        seed=seed,
        predictionCol="theme",
    ).fit(tfidf_df)
    warn_if_not_converged(model.summary.numIter, limits.max_iterations)
    return model.transform(tfidf_df)


def _extract_top_keywords(clustered_trials: DataFrame, total_trials: int) -> DataFrame:
    """Return the whole words with the highest summed TF-IDF for each theme."""
    tokens = col("tokens")
    flagged_tokens = transform(
        tokens,
        lambda token, index: struct(
            token.alias("item"),
            (~token.eqNullSafe(get(tokens, index - 1))).alias("is_first"),
        ),
    )
    document_frequency = F.sum("users").over(Window.partitionBy("item"))
    weights_df = (
        clustered_trials.select("theme", inline(flagged_tokens))
        .filter(~col("item").startswith("-"))
        .groupBy("theme", "item")
        .agg(count("*").alias("uses"), count_if("is_first").alias("users"))
        .withColumn("count", col("uses") * log((total_trials + 1) / document_frequency))
    )
    return _concat_top_items(weights_df, " ", "keywords")


def _get_most_frequent_items(assignments: DataFrame, column: str) -> DataFrame:
    items_df = assignments.select(
        "theme", explode(distinct_items(column)).alias("item")
    )
    return _concat_top_items(
        items_df.groupBy("theme", "item").count(), SEPARATOR, f"top_{column}"
    )


def _concat_top_items(
    counts: DataFrame, separator: str, output_column: str
) -> DataFrame:
    ranked_items = sort_array(collect_list(struct("rank", "item")))
    return (
        get_top_k_per_group(counts, "theme", "item", "count", _TOP_ITEMS_PER_THEME)
        .groupBy("theme")
        .agg(array_join(ranked_items["item"], separator).alias(output_column))
    )
