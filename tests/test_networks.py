"""Test graph and similarity jobs against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests import brute_force, registries
from tests.brute_force import items, load_trials
from tests.comparison import assert_same_rows, collect_tuples
from tests.frames import create_df
from trialmill import settings
from trialmill.operators import graphs
from trialmill.operators import similarity as similarity_search
from trialmill.operators.graphs import (
    detect_communities,
    connected_components,
    transitive_closure,
)
from trialmill.operators.itemsets import explode_item_pairs
from trialmill.operators.similarity import find_nearest_by_jaccard
from trialmill.plans.conditions.jobs import condition_variant_clusters
from trialmill.plans.networks import jobs

EDGES_SCHEMA = "a int, b int, weight long"
ITEMS_SCHEMA = "id long, held array<string>"


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")


def collect_groups(rows) -> set[frozenset]:
    members = defaultdict(set)
    for node, group in rows:
        members[group].add(node)
    return set(map(frozenset, members.values()))


def condition_edge_weights(data_dir: str) -> Counter:
    return brute_force.pair_weights(
        items(trial["conditions"]) for trial in load_trials(data_dir)
    )


def test_connected_components_of_long_path_star_and_cycle(spark):
    edges = [(node, node + 1) for node in range(1000)]
    edges += [(2500, leaf) for leaf in range(2000, 3000)] + [
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (-1, -2),
    ]
    nodes = {node for edge in edges for node in edge} | {-9}
    result_df = connected_components(
        spark.createDataFrame([(node,) for node in nodes], "id int"),
        "id",
        spark.createDataFrame(edges, "a int, b int"),
    )
    assert collect_groups(result_df.collect()) == brute_force.components(nodes, edges)


def test_transitive_closure_of_long_path_ending_in_cycle(spark):
    edges = [(node, node + 1) for node in range(40)] + [
        (40, 38),
        (5, 5),
        (0, 1),
        (0, 9),
    ]
    expected = [(a, b) for a in range(41) for b in range(41) if a < b or 38 <= b < a]
    result_df = transitive_closure(spark.createDataFrame(edges, "a int, b int"))
    assert_same_rows(result_df.collect(), expected)


def test_explode_item_pairs_emits_all_pairs_across_chunks(spark):
    df = spark.createDataFrame(
        [(1, list(range(257))), (2, [7]), (3, [])], ["id", "items"]
    )
    assert_same_rows(
        explode_item_pairs(df).drop("id").collect(), combinations(range(257), 2)
    )


def test_collaboration_components_match_brute_force(spark, data_dir):
    trial_orgs = []
    for trial in load_trials(data_dir):
        sponsor = (trial["sponsor"] or "").strip(" ").lower()
        trial_orgs.append(sorted({sponsor, *items(trial["collaborators"])} - {""}))
    trial_counts = Counter(name for orgs in trial_orgs for name in orgs)
    edges = [edge for orgs in trial_orgs for edge in zip(orgs, orgs[1:])]
    expected = []
    for component in brute_force.components(trial_counts, edges):
        component_id = min(component)
        expected += [
            (name, component_id, len(component), trial_counts[name])
            for name in component
        ]
    assert_same_rows(jobs.collaboration_components(spark, data_dir).collect(), expected)


def test_centrality_matches_brute_force_pagerank(spark, data_dir):
    expected = brute_force.pagerank(condition_edge_weights(data_dir))
    assert_same_rows(jobs.condition_centrality(spark, data_dir).collect(), expected)


def test_communities_are_connected_with_high_modularity(spark, data_dir, sample_dir):
    edges = Counter(
        {pair: n for pair, n in condition_edge_weights(data_dir).items() if n >= 3}
    )
    actual = collect_tuples(jobs.condition_communities(spark, data_dir))
    weighted_degrees = Counter(node for pair in edges.elements() for node in pair)
    assert_same_rows(
        [(node, weight) for node, _, weight in actual], weighted_degrees.items()
    )

    community_by_node = {node: community for node, community, _ in actual}
    internal_edges = [
        (a, b) for a, b in edges if community_by_node[a] == community_by_node[b]
    ]
    communities = collect_groups(community_by_node.items())
    assert communities == brute_force.components(community_by_node, internal_edges)
    assert all(
        community_by_node[min(community)] == min(community) for community in communities
    )
    if data_dir == sample_dir:
        assert brute_force.modularity(edges, community_by_node) > 0.7


def test_planted_communities_are_recovered_in_any_row_order(spark):
    cliques = [range(start, start + 6) for start in range(0, 36, 6)]
    edges = [(a, b, 5) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [(clique[0], (clique[0] + 7) % 36, 1) for clique in cliques]
    for rows in (edges, edges[::-1]):
        result_df = detect_communities(spark.createDataFrame(rows, EDGES_SCHEMA))
        assert collect_groups(result_df.drop("strength").collect()) == set(
            map(frozenset, cliques)
        )


def test_path_with_increasing_edge_weights_is_split_into_communities(spark):
    edges = Counter({(node, node + 1): node + 3 for node in range(120)})
    result_df = detect_communities(
        spark.createDataFrame([(*k, n) for k, n in edges.items()], EDGES_SCHEMA)
    )
    assert (
        brute_force.modularity(edges, dict(result_df.drop("strength").collect())) > 0.7
    )


def test_variant_clusters_match_brute_force(spark, tmp_path, as_if_large):
    rng = random.Random(5)
    # Generate synthetic misspellings by applying successive random edits.
    variants = [
        "type 2 diabetes",
        "lung cancer",
        "cancer, lung",
        "aaaaaaaaab",
        "short",
        "--",
        "++",
    ]
    for _ in range(250):
        text = rng.choice(variants)
        pos = rng.randrange(len(text) + 1)
        variants.append(
            text[:pos] + rng.choice(["", *"abz1é "]) + text[pos + rng.randrange(2) :]
        )
    condition_lists = ["|".join(rng.choices(variants, k=3)) for _ in range(300)] + [
        None,
        "|",
    ]
    trials = [
        {"trial_id": i, "conditions": text} for i, text in enumerate(condition_lists)
    ]

    counts = Counter(condition for text in condition_lists for condition in items(text))
    edges = [
        pair
        for pair in combinations(counts, 2)
        if brute_force.are_spelling_variants(*pair)
    ]
    expected = [
        (
            member,
            min(cluster, key=lambda text: (-counts[text], text)),
            len(cluster),
            counts[member],
        )
        for cluster in brute_force.components(counts, edges)
        for member in cluster
        if len(cluster) > 1
    ]
    result_df = condition_variant_clusters(
        spark, registries.write(tmp_path, trials=trials * 2)
    )
    assert_same_rows(result_df.collect(), expected)


def assert_nearest_neighbours(
    actual: list[tuple], features: dict[int, set], k: int, threshold: float
) -> None:
    """Assert that Jaccard scores are exact and top-k recall is at least 97%, allowing for ties.

    Sets too small to reach the threshold with a large set (11+ items) must have exact top-k scores.
    """
    similarities = defaultdict(list)
    assert len({(row_id, other_id) for row_id, _, other_id, _ in actual}) == len(actual)
    for row_id, rank, other_id, similarity in sorted(actual):
        similarities[row_id].append(similarity)
        assert rank == len(similarities[row_id]) <= k and other_id != row_id
        assert (
            threshold
            <= similarity
            == brute_force.jaccard(features[row_id], features[other_id])
        )
    exact = brute_force.top_k_similarities(features, k, threshold)
    hits = sum(
        score >= exact[row_id][-1]
        for row_id, scores in similarities.items()
        for score in scores
    )
    assert hits >= 0.97 * sum(map(len, exact.values()))
    small_set_ids = [
        row_id for row_id in exact if len(features[row_id]) < 11 * threshold
    ]
    assert all(similarities[row_id] == exact[row_id] for row_id in small_set_ids)


def test_similar_trials_returns_nearest_neighbours(spark, data_dir):
    features = {
        trial["trial_id"]: {
            (name, item)
            for name in ("conditions", "interventions")
            for item in items(trial[name])
        }
        for trial in load_trials(data_dir)
    }
    assert_nearest_neighbours(
        collect_tuples(jobs.similar_trials(spark, data_dir)), features, 5, 0.5
    )


@pytest.mark.parametrize("k, threshold", [(5, 0.5), (2, 0.3)])
def test_jaccard_search_handles_near_duplicate_sets_of_mixed_sizes(spark, k, threshold):
    rng = random.Random(k)
    features = {row_id: {"same", "for all"} for row_id in range(100)}
    for row_id in range(100, 500):
        vocabulary = range(rng.choice([12, 20, 40]))
        shared_tokens = rng.sample(vocabulary, rng.randint(0, len(vocabulary) * 3 // 4))
        unique_tokens = [f"{row_id}/{i}" for i in range(rng.choice([0, 0, 1, 9]))]
        features[row_id] = {*map(str, shared_tokens), *unique_tokens}
    df = spark.createDataFrame(
        [(row_id, list(features[row_id])) for row_id in features], ["id", "held"]
    )
    result_df = find_nearest_by_jaccard(df, "id", col("held"), k, threshold)
    assert_nearest_neighbours(collect_tuples(result_df), features, k, threshold)


def test_jaccard_search_prunes_candidate_pairs_for_dissimilar_large_sets(
    spark, monkeypatch
):
    rng, pair_counts = random.Random(1), []
    features = {
        row_id: set(map(str, rng.sample(range(60), 12))) for row_id in range(2000)
    }
    original_compare = similarity_search._SimilaritySearch._compare

    def compare_spy(search, pairs_df):
        pair_counts.append(pairs_df.count())
        return original_compare(search, pairs_df)

    monkeypatch.setattr(similarity_search._SimilaritySearch, "_compare", compare_spy)
    df = create_df(
        spark,
        [(row_id, list(tokens)) for row_id, tokens in features.items()],
        ITEMS_SCHEMA,
    )
    assert_nearest_neighbours(
        collect_tuples(find_nearest_by_jaccard(df, "id", col("held"), 5, 0.5)),
        features,
        5,
        0.5,
    )
    assert sum(pair_counts) < 0.02 * len(features) ** 2


def test_jaccard_search_finds_neighbours_for_large_near_duplicate_sets(spark):
    features = {row_id: {*"abcdefghijkl", str(row_id)} for row_id in range(600)}
    df = create_df(
        spark,
        [(row_id, list(tokens)) for row_id, tokens in features.items()],
        ITEMS_SCHEMA,
    )
    assert_nearest_neighbours(
        collect_tuples(find_nearest_by_jaccard(df, "id", col("held"), 5, 0.5)),
        features,
        5,
        0.5,
    )


def test_small_sets_are_not_shuffled_once_per_subset(spark, monkeypatch):
    rng, row_counts = random.Random(2), []
    # Each set has 638 subsets that could be its intersection with a neighbour.
    features = {
        row_id: set(map(str, rng.sample(range(20), 10))) for row_id in range(200)
    }
    df = create_df(
        spark,
        [(row_id, list(tokens)) for row_id, tokens in features.items()],
        ITEMS_SCHEMA,
    )

    def record_row_counts(method):
        def wrapper(input_df, *args):
            row_counts.append(input_df.count())
            return method(input_df, *args)

        return wrapper

    for name in ("join", "mapInArrow"):
        monkeypatch.setattr(type(df), name, record_row_counts(getattr(type(df), name)))
    assert_nearest_neighbours(
        collect_tuples(find_nearest_by_jaccard(df, "id", col("held"), 5, 0.5)),
        features,
        5,
        0.5,
    )
    assert max(row_counts) < 100 * len(features)


@pytest.mark.parametrize("rows_per_task", [100, 1_000_000])
def test_splitting_skewed_buckets_preserves_neighbours(
    spark, as_if_large, configure, monkeypatch, rows_per_task
):
    configure(settings.ROWS_PER_TASK.key, rows_per_task)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    rng, bucket_sizes = random.Random(3), Counter()
    features = {
        row_id: {"in all", *rng.sample("abcdefghij", row_id % 6)}
        for row_id in range(-100, 200)
    }
    features |= {
        row_id: {"in all", "a", "b", str(row_id)} for row_id in range(200, 300)
    }
    original_search = similarity_search.search_buckets

    def search_spy(entries, k, threshold):
        bucket_sizes.update(collect_tuples(entries.select("bucket")))
        return original_search(entries, k, threshold)

    monkeypatch.setattr(similarity_search, "search_buckets", search_spy)
    expected = []
    for row_id, tokens in features.items():
        other_ids = features.keys() - {row_id}
        ranked = sorted(
            (-brute_force.jaccard(tokens, features[other_id]), other_id)
            for other_id in other_ids
        )
        for rank, (neg_similarity, other_id) in enumerate(ranked[:5], 1):
            if -neg_similarity >= 0.5:
                expected.append((row_id, rank, other_id, -neg_similarity))
    df = create_df(
        spark,
        [(row_id, list(tokens)) for row_id, tokens in features.items()],
        ITEMS_SCHEMA,
    )
    assert (
        sorted(collect_tuples(find_nearest_by_jaccard(df, "id", col("held"), 5, 0.5)))
        == expected
    )
    assert max(bucket_sizes.values()) * 6 <= rows_per_task


def test_relabel_distributes_hub_edges_across_partitions(spark, as_if_large, configure):
    configure(settings.ROWS_PER_TASK.key, 1000)
    configure("spark.sql.shuffle.partitions", 16)
    leaves_df = spark.range(40_000)
    hub = lit(40_000).cast("bigint")
    contraction = graphs._Contraction(leaves_df.select("id", hub), size=1)
    result_df = contraction.relabel(
        leaves_df.select("id", hub).toDF("a", "b"), "a", "b"
    )
    partition_sizes = Counter(
        result_df.withColumn("task", spark_partition_id()).toPandas().task
    )
    assert partition_sizes.total() == 40_000 and max(partition_sizes.values()) < 10_000
