"""Token features for trials: a common encoding for categorical, list, numeric and text columns.

Words are used directly as tokens. Other tokens are prefixed with their feature name, and the
prefix alone represents a missing value.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    isnull,
    lit,
    log2,
    lower,
    regexp_extract_all,
    transform,
    trim,
    year,
)

from trialmill.functions.lists import distinct_items, split_list
from trialmill.functions.text import WORD_PATTERN, normalize_text, null_if_empty


def tagged_tokens(prefix: str, items: Column) -> Column:
    """Encode an array of strings as prefixed tokens."""
    tokens = transform(items, lambda item: concat(lit(f"{prefix}="), item))
    return coalesce(tokens, array(lit(prefix)))


def category_token(prefix: str, value: Column) -> Column:
    """Encode a categorical value as a single-token array."""
    return array(concat_ws("=", lit(prefix), value.cast("string")))


def magnitude_token(prefix: str, value: Column) -> Column:
    """Encode a non-negative number as a log-scale bucket. Buckets grow by a factor of about 1.4."""
    return category_token(prefix, floor(2 * log2(value + 1.0)))


def text_tokens(*columns: str) -> Column:
    """Tokenize the columns without truncation and add a missing-value indicator for each."""
    all_words = regexp_extract_all(
        lower(concat_ws(" ", *columns)), lit(WORD_PATTERN), 0
    )
    missing_indicators = (
        category_token(f"no_{name}", isnull(null_if_empty(trim(name))))
        for name in columns
    )
    return concat(all_words, *missing_indicators)


def registration_tokens() -> Column:
    """Build tokens from a cleaned trial's registration-time fields, avoiding target leakage."""
    return concat(
        category_token("type", col("study_type")),
        category_token("funder", col("funder_type")),
        category_token("sponsor", normalize_text("sponsor")),
        category_token("start_year", year("start_date")),
        magnitude_token("collaborators", array_size(split_list("collaborators"))),
        magnitude_token("condition_count", array_size(split_list("conditions"))),
        tagged_tokens("design", distinct_items("study_design")),
        text_tokens("study_title", "conditions", "interventions"),
    )
