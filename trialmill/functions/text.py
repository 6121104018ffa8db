"""Normalising, searching and fingerprinting text. A "space" is always U+0020."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    contains,
    instr,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    sha2,
    split,
    substr,
    substring,
    substring_index,
    translate,
    trim,
    unhex,
    when,
)

WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text and trim leading and trailing spaces."""
    return lower(trim(text))


def normalize_and_collapse_spaces(text: Column | str) -> Column:
    """Normalise the text and collapse consecutive spaces into one."""
    has_double_space = contains(text, lit("  "))
    return normalize_text(
        coalesce(when(has_double_space, regexp_replace(text, " {2,}", " ")), text)
    )


def null_if_empty(text: Column | str) -> Column:
    return nullif(text, lit(""))


def contains_keyword(text: Column | str, keyword: str) -> Column:
    """Check whether the text contains the keyword as a literal, case-insensitive substring."""
    return lower(text).contains(lower(lit(keyword)))


def words(text: Column | str) -> Column:
    """Tokenise the text into lowercased runs of Unicode letters and digits, preserving order."""
    # Lowercase after tokenising, as lowercasing can expand a letter into a letter and an accent.
    joined = lower(array_join(regexp_extract_all(text, lit(WORD_PATTERN), 0), " "))
    return array_remove(split(joined, " "), "")


def shape(text: Column | str) -> Column:
    """Build a format mask by replacing ASCII digits with ``9`` and ASCII letters with ``a``."""
    return translate(
        text,
        string.digits + string.ascii_letters,
        "9" * len(string.digits) + "a" * len(string.ascii_letters),
    )


def split_label_value(text: Column) -> tuple[Column, Column]:
    """Split ``label: value`` on the first colon and trim both. With no colon, the label is null."""
    colon_pos = instr(text, ":")
    label = when(colon_pos > 0, trim(substring_index(text, ":", 1)))
    return label, trim(substr(text, colon_pos + 1))


def fingerprint(text: Column | str) -> Column:
    """Return the first 128 bits of the text's SHA-256 hash, for use as a compact shuffle key."""
    return unhex(substring(sha2(text, 256), 1, 32))
