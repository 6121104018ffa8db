"""A word unigram model with add-one smoothing, used as a baseline for richer language models.

The vocabulary can be of any size. The most frequent words, which would otherwise skew a join, are
broadcast to every task. The remaining words are looked up with a join, so all counts are exact.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
)

from trialmill.llm import flat
from trialmill.llm.corpus import word_counts
from trialmill.operators.joins import lookup_join
from trialmill.storage.scratch import materialize


def score(
    docs: DataFrame,
    training: DataFrame,
    passthrough: Column,
    common_words: int = 1 << 19,
) -> DataFrame:
    """Score each row's ``text`` using word counts from all texts in ``training``.

    Tokens are the words, with A-Z lowercased, plus one end token; null text is treated as empty.
    Every input row, including duplicates, produces one row with ``carried`` (the ``passthrough``
    value), ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` and ``base_score``
    (the log10 probability). At most ``common_words`` words are broadcast; this limit does not
    affect the result.
    """
    counts = materialize(word_counts(training, training["text"]))
    n_end_tokens = training.count()
    # There are four buckets per doubling of the count, so at most 256 rows are collected.
    bucket = floor(4 * log2("n"))
    buckets = sorted(
        counts.groupBy(bucket).agg(count("*"), F.sum("n")).collect(), reverse=True
    )
    n_tokens = n_end_tokens + sum(tokens for _, _, tokens in buckets)
    vocab_size = (n_end_tokens > 0) + sum(types for _, types, _ in buckets)
    within_limit = np.cumsum([types for _, types, _ in buckets]) <= common_words
    is_common = (
        bucket >= buckets[within_limit.sum() - 1][0]
        if within_limit.any()
        else lit(False)
    )

    common_scores = _score_common_words(
        docs["text"], counts.filter(is_common).toArrow()
    )
    partial_scores = materialize(
        docs.select(passthrough.alias("carried"), common_scores.alias("found")).select(
            monotonically_increasing_id().alias("row"), "carried", "found.*"
        )
    )
    unmatched_words = partial_scores.select("row", explode("other_words").alias("word"))
    rare_scores = (
        lookup_join(unmatched_words, counts.filter(~is_common), ["word"])
        .groupBy("row")
        .agg(count("*").alias("n_rare"), F.sum(log10(col("n") + 1)).alias("rare_logs"))
    )
    doc_length = col("n_words") + 1
    log_count_sum = (
        col("common_logs")
        + coalesce("rare_logs", lit(0.0))
        + math.log10(n_end_tokens + 1)
    )
    return partial_scores.join(rare_scores, "row", "left").select(
        "carried",
        doc_length.alias("n_tokens"),
        (col("n_common") + coalesce("n_rare", lit(0)) + int(n_end_tokens > 0)).alias(
            "n_known"
        ),
        lit(n_tokens).cast("long").alias("train_tokens"),
        (log_count_sum - doc_length * math.log10(n_tokens + vocab_size + 1)).alias(
            "base_score"
        ),
    )


def _score_common_words(text: Column, common_counts: pa.Table) -> Column:
    """Sum log10(count + 1) over a text's common words, and list the remaining words."""
    vocabulary = flat.as_bytes(common_counts["word"].combine_chunks())
    log_counts = np.append(np.log10(common_counts["n"].to_numpy() + 1), 0)

    def score_block(texts: pa.Array) -> pa.Array:
        distinct_words, codes, offsets = flat.words(texts)
        vocab_to_code = pc.index_in(vocabulary, distinct_words).fill_null(-1).to_numpy()
        vocab_indices = np.full(len(distinct_words) + 1, -1)
        vocab_indices[vocab_to_code] = np.arange(len(vocabulary))
        vocab_indices = vocab_indices[codes]
        unmatched_indices = np.flatnonzero(vocab_indices < 0)
        unmatched_offsets = np.searchsorted(unmatched_indices, offsets).astype(np.int32)
        unmatched_words = distinct_words.take(codes[unmatched_indices]).cast(
            pa.binary()
        )
        fields = {
            "n_words": np.diff(offsets),
            "n_common": np.diff(offsets - unmatched_offsets),
            "common_logs": flat.sums(log_counts[vocab_indices], offsets),
            "other_words": pa.ListArray.from_arrays(unmatched_offsets, unmatched_words),
        }
        return pa.record_batch(fields).to_struct_array()

    @arrow_udf(
        "n_words long, n_common long, common_logs double, other_words array<binary>"
    )
    def score_common_words(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [score_block(block) for block in flat.iter_blocks(texts)]
        )

    return score_common_words(text)
