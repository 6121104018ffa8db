"""Viterbi word segmentation of concatenated names such as ``cheappills``, based on word counts.

Substrings of the distinct names are joined with the counts, so the lexicon can be of any size.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    explode,
    least,
    length,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    when,
)

from trialmill.operators.joins import lookup_join
from trialmill.storage.scratch import materialize

MAX_WORD_LENGTH = 24

# An out-of-vocabulary word costs as much as a word seen once, plus this penalty per letter.
_UNKNOWN_LETTER_COST = math.log(26)


def segment(names: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Split each distinct, non-empty ``name`` into its most likely ``words``.

    The words concatenate back to the name. ``lexicon`` has one row per ``word``, with count ``n``.
    """
    name = col("name")
    names = materialize(names.select("name").filter(length(name) > 0).distinct())
    lexicon = materialize(lexicon.select("word", "n"))
    total = (lexicon.agg(F.sum("n")).first()[0] or 0) + 1
    starts = names.select(name, explode(sequence(lit(1), length(name))).alias("start"))
    max_length = least(length(name) - col("start") + 1, lit(MAX_WORD_LENGTH))
    substring_array = transform(
        sequence(lit(1), max_length), lambda n: name.substr(col("start"), n)
    )
    substrings = starts.select(name, explode(substring_array).alias("word"))
    matched_lexicon = lexicon.join(substrings.select("word").distinct(), "word")
    known_words = collect_set(when(col("n").isNotNull(), struct("word", "n")))
    substring_counts = lookup_join(substrings, matched_lexicon, ["word"], "left")
    candidates = substring_counts.groupBy(name).agg(known_words.alias("known"))

    @arrow_udf("array<string>")
    def split_names(texts: pa.Array, counts: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), counts.to_pylist())
        segmentations = [
            best_split(text, dict(entries), total) for text, entries in pairs
        ]
        return pa.array(segmentations, pa.list_(pa.string()))

    return candidates.select(
        name, split_names(name, map_from_entries("known")).alias("words")
    )


def best_split(name: str, counts: dict[str, int], total: int) -> list[str]:
    """Return the split with the highest unigram probability. Ties go to the longer last word."""

    def word_cost(word: str) -> float:
        if word in counts:
            return math.log(total / counts[word])
        return math.log(total + 1) + _UNKNOWN_LETTER_COST * len(word)

    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(
            min(
                (best[start][0] + word_cost(name[start:end]), start)
                for start in range(end)
            )
        )
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]
