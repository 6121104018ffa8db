"""Quality filtering with fixed rules and robust multivariate outlier detection.

Outliers are detected per language and source. Texts are scanned once to compute a few counts, and
only built-in Spark expressions are used.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    log,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
)

from trialmill.llm.corpus import content_hash, filter_by_decisions
from trialmill.llm.robust import chi_square_quantile, with_robust_distance
from trialmill.storage.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Minimum standard deviation of each transformed feature, even if a group's inliers have no variance.
# Repetition features get the largest values, because refrains and quotations are normal in good text.
FEATURE_SPREADS = {
    "word_length": 0.05,
    "symbol_share": 0.03,
    "capital_share": 0.04,
    "non_letter_share": 0.05,
    "dup_line_share": 0.15,
    "repeat_share": 0.15,
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``content_hash``, ``lang``, ``source`` and text counts for each row.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    words covered by a trigram that occurs more than once. All counts are zero for null text.
    """
    text, words, trigrams, other_chars, lines = map(
        col, ("text", "words", "windows", "marks", "lines")
    )
    metadata_columns = ["doc_id", "content_hash", "lang", "source"]
    tokenized = (
        docs.withColumn("content_hash", content_hash(docs))
        .select(*metadata_columns, coalesce(text, lit("")).alias("text"))
        .withColumn("words", _words(text))
        .withColumn("windows", _sorted_windows(words))
        # Most characters are a-z or whitespace. Stripping them once makes the later counts cheap.
        .withColumn("marks", regexp_replace(text, r"[a-z\x20\x09-\x0D]+", ""))
        .withColumn(
            "lines", F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        )
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": _length_without(other_chars, "[^#*$%&|<>]+"),
        "n_capitals": _length_without(other_chars, r"\P{Lu}+"),
        "n_non_letters": _length_without(other_chars, r"[\p{L}\p{M}]+"),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words, trigrams),
    }
    return tokenized.select(
        *metadata_columns, *(n.cast("long").alias(name) for name, n in counts.items())
    )


def evaluate_quality(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    false_alarms: float = 1e-5,
    min_group_size: int = 30,
) -> DataFrame:
    """Return ``text_statistics`` for every row, plus ``base_failed``, ``distance`` and ``kept``.

    A text fails the base rules if it has too few words or too many repeated words; null and empty
    texts have zero words. The remaining texts are fitted per language and source, with null treated
    as a separate value and duplicate rows counted individually. They are kept unless their
    Mahalanobis ``distance`` exceeds the threshold that gives a false positive rate of
    ``false_alarms`` on normally distributed features.

    A source with fewer than ``min_group_size`` passing texts in a language falls back to the
    language-level estimate. If the language also has too few, the distance is null and only the base
    rules apply. Columns other than ``doc_id``, ``text``, ``lang`` and ``source`` are ignored.
    """
    counts = materialize(text_statistics(docs))
    n_words = col("n_words")
    base_failed = col("base_failed")
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * n_words
    features = counts.withColumns(
        {
            "base_failed": (n_words < min_words) | too_repetitive,
            "word_length": log((col("word_chars") + 1) / (n_words + 1)),
            "symbol_share": _sqrt_ratio("n_symbols", "word_chars"),
            "capital_share": _sqrt_ratio("n_capitals", "word_chars"),
            "non_letter_share": _sqrt_ratio("n_non_letters", "word_chars"),
            "dup_line_share": _sqrt_ratio("n_dup_lines", "n_lines"),
            "repeat_share": _sqrt_ratio("n_repeat_words", "n_words"),
        }
    )
    scored = with_robust_distance(
        features,
        ["lang", "source"],
        FEATURE_SPREADS,
        ~base_failed,
        min_rows=min_group_size,
    )
    threshold = chi_square_quantile(1 - false_alarms, len(FEATURE_SPREADS))
    is_accepted = ~base_failed & coalesce(col("distance") <= threshold, lit(True))
    distance = sqrt(F.abs("distance")).alias("distance")
    return scored.select(
        *counts.columns, "base_failed", distance, is_accepted.alias("kept")
    )


def filter_by_quality(docs: DataFrame, **rules: float) -> DataFrame:
    """Return the input rows, unchanged, that pass ``evaluate_quality`` with the given rules."""
    return filter_by_decisions(
        docs, evaluate_quality(docs, **rules).filter(~col("kept")), "anti"
    )


def _words(text: Column) -> Column:
    """Return the matches of ``WORD_PATTERN``. A single-character split is much faster than regex."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def _length_without(text: Column, pattern: str) -> Column:
    return length(regexp_replace(text, pattern, ""))


def _sqrt_ratio(numerator: str, denominator: str) -> Column:
    """Return the square root of a ratio, to stabilize variance across rare and common events."""
    return sqrt(col(numerator) / greatest(col(denominator), lit(1)))


def _sorted_windows(words: Column) -> Column:
    """Encode each trigram as a long (hash in the high 32 bits, start index in the low) and sort."""

    def encode_trigram(word: Column, start: Column) -> Column:
        trigram_hash = F.hash(word, words[start + 1], words[start + 2])
        return shiftleft(trigram_hash.cast("long"), 32) + start

    first_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    return sort_array(transform(first_words, encode_trigram))


def _count_repeated_words(words: Column, trigrams: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Only trigrams that share a hash can be duplicates, so only those few are re-sorted by text.
    """

    def decode_trigram(trigram: Column) -> Column:
        start = trigram.bitwiseAND(2**31 - 1).cast("int")
        text = concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return struct(text.alias("text"), start.alias("start"))

    candidates = transform(
        _filter_adjacent_duplicates(trigrams, lambda trigram: shiftright(trigram, 32)),
        decode_trigram,
    )
    repeated = _evaluate_once(
        sort_array(candidates),
        lambda ordered: _filter_adjacent_duplicates(
            ordered, lambda trigram: trigram["text"]
        ),
    )
    spans = transform(
        repeated["start"], lambda start: array(start, start + 1, start + 2)
    )
    return size(array_distinct(flatten(spans)))


def _filter_adjacent_duplicates(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array that have the same key as an adjacent element."""

    def has_adjacent_duplicate(element: Column, index: Column) -> Column:
        prev_key, next_key = (
            key(get(sorted_array, index + offset)) for offset in (-1, 1)
        )
        return (key(element) == prev_key) | (key(element) == next_key)

    return F.filter(sorted_array, has_adjacent_duplicate)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    If inlined in a lambda, the expression would be re-evaluated for every array element.
    """
    return transform(array(value), lambda computed: func(computed))[0]
