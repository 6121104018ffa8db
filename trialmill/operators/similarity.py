"""Nearest neighbours by Jaccard similarity, without comparing all rows that share a feature.

1. Rows with identical features are deduplicated into one *set*, whose features are hashed into
   *tokens*. A feature unique to one set cannot contribute to an overlap, so larger sets drop that
   token but keep their original ``size``.
2. A set with few tokens is assigned to a bucket for each subset large enough to be its overlap
   with a neighbour. For a given overlap the smallest sets are the most similar, so the k + 1
   smallest in each bucket include every nearest neighbour, and the result is exact. The set is
   shuffled only once per possible first token of such a subset, and the task enumerates the rest.
   Buckets that are too large for one task are split further by the next token.
3. A set with many tokens has too many subsets to enumerate. Candidate pairs that involve one are
   generated by MinHash LSH, with 98% recall at the threshold, and are then scored exactly. Every
   set in an oversized bucket is paired with the bucket's smallest sets, and additional hashes
   split the bucket until it is small enough.

In both cases a set has a bounded number of comparisons per bucket, so the cost is roughly linear.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    array_position,
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from trialmill import settings
from trialmill.functions.text import fingerprint
from trialmill.operators.frequency import get_top_k_per_group
from trialmill.operators.joins import lookup_join, prepare_lookup_join
from trialmill.operators.partitioning import repartition_for_parallelism, union_all
from trialmill.operators.shortlists import merge_shortlists, search_buckets
from trialmill.storage.scratch import materialize, materialize_with_size

# A set with more tokens than this is "long": its subsets (over a thousand) are not enumerated.
_MAX_LISTED_TOKENS = 10

# Probabilities that a pair at the threshold collides in a given band, and in no band at all.
_BAND_CHANCE, _MISS_CHANCE = 1 / 16, 0.02

# Estimated size of a shortlist, and of each of its neighbours, in a join's hash table.
_SHORTLIST_BYTES, _NEIGHBOUR_BYTES = 128, 16


def find_nearest_by_jaccard(
    df: DataFrame, id_col: str, features: Column, k: int, threshold: float
) -> DataFrame:
    """Find each row's k nearest neighbours with a Jaccard similarity of at least ``threshold``.

    ``id_col`` must hold unique integers and ``features`` an array of distinct strings. Returns the
    ID column, ``rank``, ``neighbour`` and ``similarity``. Self-matches and rows without features
    are excluded.
    """
    if not 0.1 <= threshold <= 1:
        raise ValueError("The similarity threshold must lie between 0.1 and 1")
    features_df = df.select(id_col, sort_array(features)).toDF("member", "features")
    keyed_df = materialize(
        features_df.select(
            "member",
            fingerprint(to_json("features")).alias("set_key"),
            sort_array(transform("features", lambda feature: xxhash64(feature))).alias(
                "tokens"
            ),
        )
    )
    # Keeping k + 1 members per set leaves k neighbours even after a self-match is excluded.
    sets = materialize(_deduplicate_sets(keyed_df, k + 1))
    shortlist_bytes = sets.count() * (_SHORTLIST_BYTES + _NEIGHBOUR_BYTES * (k + 1))

    is_small = col("size") < threshold * (_MAX_LISTED_TOKENS + 1)
    larger_sets, stored_size = materialize_with_size(
        _with_shared_tokens(sets.filter(~is_small), sets)
    )
    search = _SimilaritySearch(
        sets.filter(is_small).drop("set_key"), larger_sets, stored_size, k, threshold
    )
    same_set_shortlists = sets.select(
        "set", *_build_shortlist_columns(lit(1.0)), "set_key"
    )
    partial_shortlists = search.shortlists().unionByName(
        same_set_shortlists, allowMissingColumns=True
    )
    shortlists = merge_shortlists(partial_shortlists, k + 1).drop("set")

    position = col("place") + 1
    self_position = array_position("neighbours", col("member").cast("long"))
    rank = when(self_position.between(1, position), position - 1).otherwise(position)
    return (
        prepare_lookup_join(keyed_df.drop("tokens"), ["set_key"], shortlist_bytes)(
            shortlists
        )
        .select("*", posexplode("neighbours").alias("place", "neighbour"))
        .filter(~col("neighbour").eqNullSafe(col("member")) & (rank <= k))
        .select(
            col("member").alias(id_col),
            rank.alias("rank"),
            col("neighbour").cast(keyed_df.schema["member"].dataType),
            get("similarities", "place").alias("similarity"),
        )
    )


def _limit_per_group(
    df: DataFrame, keys: list[str], order: list[str], limit: int
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.withColumn("_place", row_number)
        .filter(col("_place") <= limit)
        .drop("_place")
    )


def _deduplicate_sets(keyed_df: DataFrame, max_members: int) -> DataFrame:
    """Return one row per set, with its lowest row IDs as ``members`` and the first as its ID."""
    members_df = keyed_df.select(
        col("member").cast("long").alias("set"),
        array_size("tokens").alias("size"),
        "tokens",
        "set_key",
    ).filter(col("set").isNotNull() & (col("size") > 0))
    ordered_window = Window.partitionBy("set_key").orderBy("set")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        _limit_per_group(members_df, ["set_key"], ["set"], max_members)
        .withColumn("members", collect_list("set").over(unbounded_window))
        .filter(col("set") == array_min("members"))
    )


def _with_shared_tokens(selected_sets: DataFrame, all_sets: DataFrame) -> DataFrame:
    """Reduce each selected set to the sorted tokens that occur in more than one of ``all_sets``."""
    token = explode("tokens").alias("token")
    shared_tokens = (
        all_sets.select(token).groupBy("token").count().filter(col("count") > 1)
    )
    return (
        lookup_join(
            selected_sets.select("set", "size", "members", token),
            shared_tokens.drop("count"),
            ["token"],
        )
        .groupBy("set", "size", "members")
        .agg(sort_array(collect_list("token")).alias("tokens"))
    )


def _hash_features() -> Column:
    # Replace dropped tokens with set-specific hashes, or sets with equal tokens would always collide.
    def get_feature_hash(index: Column) -> Column:
        return coalesce(get("tokens", index), xxhash64("set", index))

    return transform(sequence(lit(0), col("size") - 1), get_feature_hash)


def _assign_lsh_buckets(
    sets: DataFrame, num_bands: int, hashes_per_band: int
) -> DataFrame:
    """Assign each set a MinHash ``bucket`` in every band and add an ``is_long`` flag.

    Most of the hashing happens here, so it uses an aggregate: Spark generates code for aggregates
    but not for higher-order array functions.
    """
    is_long = (array_size("tokens") > _MAX_LISTED_TOKENS).alias("is_long")
    min_hashes = [
        F.min(xxhash64("band", lit(seed + 1), "feature"))
        for seed in range(hashes_per_band)
    ]
    return (
        repartition_for_parallelism(
            sets.select("set", "size", is_long, _hash_features().alias("features")),
            "set",
        )
        .withColumn("band", explode(sequence(lit(1), lit(num_bands))))
        .withColumn("feature", explode("features"))
        .groupBy("set", "size", "is_long", "band")
        .agg(xxhash64("band", *min_hashes).alias("bucket"))
        .drop("band")
    )


def _refine_bucket(num_hashes: int) -> Column:
    """Compute a set's sub-bucket from ``num_hashes`` more MinHashes, seeded by its ``bucket``."""
    bucket = col("bucket")

    def min_hash(seed: Column) -> Column:
        return array_min(
            transform("features", lambda feature: xxhash64(bucket, seed, feature))
        )

    return xxhash64(bucket, transform(sequence(lit(1), lit(num_hashes)), min_hash))


def _jaccard(overlap: Column) -> Column:
    return overlap / (col("size") + col("other_size") - overlap)


def _build_shortlist_columns(similarity: Column) -> tuple[Column, Column]:
    """Build shortlist columns that list all ``members`` as neighbours with the given similarity."""
    similarities = array_repeat(similarity, array_size("members"))
    return col("members").alias("neighbours"), similarities.alias("similarities")


@dataclass(frozen=True)
class _SimilaritySearch:
    """Similarity search over deduplicated sets. The ``small`` sets can never match a long set.

    A match row holds a ``set``, an ``other`` set with its ``members``, and their ``similarity``.
    """

    small: DataFrame
    larger: DataFrame
    stored_size: int
    k: int
    threshold: float

    def shortlists(self) -> DataFrame:
        """Return partial shortlists that together hold each set's top neighbours in other sets."""
        regular_entries, oversized_entries = self._subset_entries()
        matches = self._compare(self.long_pairs())
        if oversized_entries:
            matches = matches.unionByName(
                self._crowd_matches(union_all(oversized_entries))
            )
        top_matches = self._keep_best(matches).select(
            "set", *_build_shortlist_columns(col("similarity"))
        )
        return search_buckets(
            union_all(regular_entries), self.k, self.threshold
        ).unionByName(top_matches)

    def long_pairs(self) -> DataFrame:
        """Return distinct candidate pairs that share a MinHash bucket and may involve a long set."""
        collision_probability = min(self.threshold, 0.85)
        num_hashes = round(math.log(_BAND_CHANCE, collision_probability))
        num_bands = math.ceil(
            math.log(_MISS_CHANCE, 1 - collision_probability**num_hashes)
        )
        token_count = array_size("tokens")
        max_bucket_size = 4 * (self.k + 1)
        is_eligible = (
            token_count >= self.threshold * (_MAX_LISTED_TOKENS + 1)
        ) & self._suffices(token_count)
        tokens = self.larger.select("set", "tokens")
        entries = _assign_lsh_buckets(
            self.larger.filter(is_eligible), num_bands, num_hashes
        )
        entries_by_level = []
        total_hashes = 0
        while True:
            entries = materialize(entries)
            long_set_buckets = entries.filter("is_long").select("bucket").distinct()
            entries = materialize(
                lookup_join(entries, long_set_buckets, ["bucket"], "semi")
            )
            entries_by_level.append(entries)
            oversized_buckets = (
                entries.groupBy("bucket").count().filter(col("count") > max_bucket_size)
            )
            oversized_buckets, lookup_size = materialize_with_size(
                oversized_buckets.select("bucket")
            )
            if not lookup_size:
                break
            total_hashes += num_hashes
            num_hashes = (total_hashes + 1) // 2
            entries = prepare_lookup_join(entries, ["bucket"], lookup_size, "semi")(
                oversized_buckets
            )
            entries = (
                repartition_for_parallelism(
                    prepare_lookup_join(entries, ["set"], self.stored_size)(tokens),
                    "set",
                )
                .withColumn("features", _hash_features())
                .select(
                    "set", "size", "is_long", _refine_bucket(num_hashes).alias("bucket")
                )
            )
        pairs = self._meet_smallest(
            union_all(entries_by_level), max_bucket_size
        ).filter(
            (col("set") != col("other"))
            & (greatest("size", "other_size") > _MAX_LISTED_TOKENS)
            & (_jaccard(least("size", "other_size")) >= self.threshold)
        )
        canonical_pairs = pairs.select(least("set", "other"), greatest("set", "other"))
        return materialize(canonical_pairs.toDF("set", "other").distinct())

    def _subset_entries(self) -> tuple[list[DataFrame], list[DataFrame]]:
        """Bucket short sets by subset and return the entries of regular and oversized buckets.

        Regular buckets fit in one task, while oversized buckets had to be split.

        A pair is scored as if the bucket's subset were its entire overlap. A score stays too low
        only if the pair was not also compared under its full overlap. In that case k higher-scoring
        sets were, so every retained score is exact.
        """
        short_sets = self.larger.filter(array_size("tokens") <= _MAX_LISTED_TOKENS)
        entries = (
            self.small.unionByName(short_sets)
            .withColumnRenamed("tokens", "rest")
            .withColumns({"bucket": lit(0), "overlap": lit(0)})
        )
        estimated_comparisons = F.sum(F.pow(2, array_size("rest"))) * least(
            count("*"), lit(self.k + 1)
        )
        is_oversized = estimated_comparisons > settings.ROWS_PER_TASK.of(
            entries.sparkSession
        )
        regular_entries, oversized_entries = [], []
        while True:
            entries = self._with_next_token(entries)
            buckets = entries.groupBy("bucket").agg(
                (is_oversized & (count("*") > 1)).alias("busy")
            )
            oversized_buckets, lookup_size = materialize_with_size(
                buckets.filter("busy")
            )
            if not lookup_size:
                return [*regular_entries, entries], oversized_entries
            flagged_entries = prepare_lookup_join(
                entries, ["bucket"], lookup_size, "left"
            )(oversized_buckets)
            regular_entries.append(
                flagged_entries.filter(col("busy").isNull()).drop("busy")
            )
            entries = materialize(flagged_entries.filter("busy").drop("busy"))
            oversized_entries.append(entries)

    def _with_next_token(self, entries: DataFrame) -> DataFrame:
        """Expand each entry into one sub-bucket per next token that can still reach the threshold."""
        remaining_count = array_size("rest") - col("place")
        return (
            entries.select("*", posexplode("rest").alias("place", "token"))
            .filter(self._suffices(col("overlap") + remaining_count))
            .select(
                "set",
                "size",
                "members",
                xxhash64("bucket", "token").alias("bucket"),
                (col("overlap") + 1).alias("overlap"),
                F.slice("rest", col("place") + 2, remaining_count - 1).alias("rest"),
            )
        )

    def _crowd_matches(self, entries: DataFrame) -> DataFrame:
        """Score pairs in the oversized buckets, using each bucket's own subset as the overlap."""
        overlap = col("overlap")
        pairs = self._meet_smallest(
            entries.filter(self._suffices(overlap)), self.k + 1, "members"
        )
        return pairs.select(
            "set", "other", "members", _jaccard(overlap).alias("similarity")
        )

    @staticmethod
    def _meet_smallest(
        entries: DataFrame, limit: int, *candidate_cols: str
    ) -> DataFrame:
        """Join each entry to its bucket's ``limit`` smallest sets and their ``candidate_cols``."""
        candidate = struct(
            col("set").alias("other"), col("size").alias("other_size"), *candidate_cols
        )
        smallest_sets = (
            _limit_per_group(entries, ["bucket"], ["size", "set"], limit)
            .groupBy("bucket")
            .agg(collect_list(candidate).alias("smallest"))
            .filter(array_size("smallest") > 1)
        )
        query_entries = entries.drop(*candidate_cols)
        return lookup_join(query_entries, smallest_sets, ["bucket"]).select(
            *query_entries.columns, inline("smallest")
        )

    def _compare(self, pairs: DataFrame) -> DataFrame:
        """Score the pairs exactly and emit those that meet the threshold in both directions."""
        pairs = prepare_lookup_join(pairs, ["set"], self.stored_size)(self.larger)
        other_sets = self.larger.toDF(
            "other", "other_size", "other_members", "other_tokens"
        )
        pairs = prepare_lookup_join(pairs, ["other"], self.stored_size)(other_sets)
        overlap = array_size(array_intersect("tokens", "other_tokens"))
        forward_match = struct("set", "other", col("other_members").alias("members"))
        reverse_match = struct(
            col("other").alias("set"), col("set").alias("other"), "members"
        )
        return (
            pairs.withColumn("similarity", _jaccard(overlap))
            .filter(col("similarity") >= self.threshold)
            .select(inline(array(forward_match, reverse_match)), "similarity")
        )

    def _keep_best(self, matches: DataFrame) -> DataFrame:
        unique_matches = (
            matches.filter(col("set") != col("other"))
            .filter(col("similarity") >= self.threshold)
            .groupBy("set", "other", "members")
            .agg(F.max("similarity").alias("similarity"))
        )
        return get_top_k_per_group(
            unique_matches, "set", "other", "similarity", self.k
        ).drop("rank")

    def _suffices(self, overlap: Column) -> Column:
        return overlap / col("size") >= self.threshold
