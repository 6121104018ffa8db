"""Dictionary and fuzzy text matching, implemented as equi-joins on text fragments.

Dictionaries have no broadcast hint: Spark broadcasts them when their stored size allows it.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    floor,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    lower,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
)

from trialmill.functions.text import fingerprint, words

_MAX_ANCHOR_BYTES = 4
_WORD_SET_SALTS = 4096


def find_keyword_matches(
    df: DataFrame, text_col: str, keywords: DataFrame
) -> DataFrame:
    """Join each row to every literal, non-empty ``keyword`` in its text, ignoring case.

    Returns one row per occurrence. The text is scanned once, and each position is compared only
    with keywords that start with the same few bytes.
    """
    patterns = keywords.filter(col("keyword") != "")
    patterns = patterns.withColumn("_needle", lower("keyword").cast("binary"))
    min_length = patterns.agg(F.min(length("_needle"))).first()[0] or 1
    anchor_len = lit(min(min_length, _MAX_ANCHOR_BYTES))

    # Slicing binary takes constant time, whereas slicing a string has to count characters first.
    positions = df.withColumn("_haystack", lower(text_col).cast("binary")).withColumn(
        "_at", explode(sequence(lit(1), greatest(length("_haystack"), lit(1))))
    )
    prefix_match = substr("_haystack", "_at", anchor_len) == substr(
        "_needle", lit(1), anchor_len
    )
    full_match = substr("_haystack", "_at", length("_needle")) == col("_needle")
    return positions.join(patterns, prefix_match & full_match).drop(
        "_haystack", "_at", "_needle"
    )


def match_longest_name(
    df: DataFrame, text_col: str, names: DataFrame, label_col: str
) -> DataFrame:
    """Label each text using the longest ``name`` that appears in it as consecutive words.

    Returns one row per distinct text. Ties go to the smallest label, and the label is null if no
    name matches. Texts without words are dropped.
    """
    phrases = names.groupBy(words("name").alias("_phrase")).agg(
        F.min(label_col).alias(label_col)
    )
    max_words = names.agg(F.max(array_size(words("name")))).first()[0] or 1
    remaining_words = array_size("_words") - col("_skipped")
    ngram_lengths = sequence(lit(1), least(remaining_words, lit(max_words)))
    sort_key = struct((-col("_length")).alias("order"), label_col)
    return (
        df.select(text_col)
        .distinct()
        .withColumn("_words", words(text_col))
        .select("*", posexplode("_words").alias("_skipped", "_word"))
        .withColumn("_length", explode(ngram_lengths))
        .withColumn("_phrase", F.slice("_words", col("_skipped") + 1, "_length"))
        .join(phrases, "_phrase", "left")
        .groupBy(text_col)
        .agg(
            F.min(when(col(label_col).isNotNull(), sort_key))[label_col].alias(
                label_col
            )
        )
    )


def match_nearest_name(
    df: DataFrame, text_col: str, names: DataFrame, max_edits: int
) -> DataFrame:
    """Match each distinct row to the closest ``name`` by edit ``distance``, up to ``max_edits``.

    The other columns of ``names`` are returned and break ties in ascending order. Each name is
    split into ``max_edits + 1`` segments, so any match contains at least one segment unchanged.
    Only names that share a segment with a text are compared with it (Li et al., Pass-Join, 2011).
    """

    def hash_segment(
        source_col: str, name_length: Column, index: int, shift: int
    ) -> Column:
        start, end = (
            floor(name_length * i / (max_edits + 1)) for i in (index, index + 1)
        )
        segment = substr(
            source_col, (start + 1 + shift).cast("int"), (end - start).cast("int")
        )
        return xxhash64(name_length, lit(index), segment)

    name_keys = [
        hash_segment("name", length("name"), index, 0) for index in range(max_edits + 1)
    ]
    probe_keys = [
        hash_segment(text_col, length(text_col) - length_diff, index, shift)
        for length_diff, index, shift in _generate_segment_offsets(max_edits)
    ]
    other_cols = [name for name in names.columns if name != "name"]
    return (
        df.withColumn("_piece", explode(array(*probe_keys)))
        .join(names.withColumn("_piece", explode(array(*name_keys))), "_piece")
        .withColumn("distance", levenshtein(text_col, "name", max_edits))
        .filter(col("distance") >= 0)
        .groupBy(*df.columns)
        .agg(F.min(struct("distance", *other_cols)).alias("_nearest"))
        .select(*df.columns, "_nearest.*")
    )


def _generate_segment_offsets(max_edits: int) -> Iterator[tuple[int, int, int]]:
    """Yield each (length difference, segment index, shift) to probe for an unedited segment."""
    for length_diff in range(-max_edits, max_edits + 1):
        for index in range(max_edits + 1):
            remaining_edits = max_edits - index
            for shift in range(-index, index + 1):
                if abs(length_diff - shift) <= remaining_edits:
                    yield length_diff, index, shift


def build_word_set_edges(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Build edges (``a``, ``b``) connecting texts with the same non-empty set of words.

    Each text links to the minimum ID in its salt bucket, and each bucket minimum links to the
    group minimum. This avoids generating all pairs or sending a large group to a single task.
    """
    salted = df.select(
        col(id_col).alias("a"),
        array_join(sort_array(array_distinct(words(text_col))), " ").alias("word_set"),
        pmod(xxhash64(id_col), lit(_WORD_SET_SALTS)).alias("salt"),
    ).filter(col("word_set") != "")
    bucket_edges = salted.select(
        "a", F.min("a").over(Window.partitionBy("word_set", "salt")).alias("b")
    )
    group_edges = (
        salted.groupBy("word_set", "salt")
        .agg(F.min("a").alias("a"))
        .select("a", F.min("a").over(Window.partitionBy("word_set")).alias("b"))
    )
    return bucket_edges.unionByName(group_edges).filter(col("a") != col("b"))


def build_single_edit_edges(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Build edges (``a``, ``b``) connecting distinct texts that are one ASCII letter edit apart.

    Each text is keyed by itself and by each of its single-letter deletion variants. Texts sharing
    a variant and deletion position differ by a substitution. A text whose variant equals another
    original text differs from it by an insertion. The alphabet size bounds the texts per variant.
    """
    # An ASCII letter is one byte, and binary can be sliced without counting preceding characters.
    encoded = df.select(id_col, col(text_col).cast("binary").alias("bytes"))
    pos = col("place")
    letter = substr("bytes", pos, lit(1))
    variant = concat(substr("bytes", lit(1), pos - 1), substr("bytes", pos + 1))
    deletions = (
        encoded.withColumn("place", explode(sequence(lit(1), length("bytes"))))
        .filter(letter.between(b"a", b"z") | letter.between(b"A", b"Z"))
        .select(id_col, fingerprint(variant).alias("form"), pos)
    )
    originals = encoded.select(id_col, fingerprint("bytes").alias("form"))
    variants = deletions.unionByName(originals, allowMissingColumns=True)
    original_id = F.min(when(pos.isNull(), col(id_col))).over(
        Window.partitionBy("form")
    )
    substitution_id = F.min(id_col).over(Window.partitionBy("form", "place"))
    edges = variants.select(
        col(id_col).alias("a"), coalesce(original_id, substitution_id).alias("b")
    )
    return edges.filter(col("a") != col("b"))
