"""Parsing of delimited lists stored in a string column."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    contains,
    lit,
    regexp_replace,
    split,
    when,
)

from trialmill.functions.text import normalize_text

SEPARATOR = "|"

# Matches a pipe and surrounding spaces. The lookbehind avoids rescanning long runs of spaces.
_PADDED_PIPE_PATTERN = r"(?:(?<! ) ++)?\| *+"


def split_list(text: Column | str, separator: str = SEPARATOR) -> Column:
    """Split on a literal separator, keeping items verbatim, including empty and duplicate ones."""
    pattern = "".join(char if char.isalnum() else "\\" + char for char in separator)
    return split(text, pattern)


def distinct_items(text: Column | str) -> Column:
    """Return the distinct non-empty items of a pipe-delimited list, trimmed and lowercased."""
    # Few lists are padded, and checking for padding is much cheaper than running the regex.
    is_padded = contains(text, lit(" |")) | contains(text, lit("| "))
    unpadded = coalesce(
        when(is_padded, regexp_replace(text, _PADDED_PIPE_PATTERN, SEPARATOR)), text
    )
    return array_remove(array_distinct(split_list(normalize_text(unpadded))), "")
