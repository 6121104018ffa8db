"""Graph algorithms over an edge list with source ``a`` and destination ``b``.

Connected components and community detection both use graph contraction: each node picks a leader,
nodes with the same leader merge, and the smaller graph is materialized for the next iteration.
Leaders are chosen by aggregation and edges are relabelled by lookup joins, so the neighbours of a
high-degree node are never collected in a single task.
"""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from trialmill.operators.joins import prepare_lookup_join
from trialmill.storage.scratch import materialize, materialize_with_size, release

_log = logging.getLogger(__name__)


class _Contraction(NamedTuple):
    """A mapping from each mergeable ``node`` to its ``leader``, with its size in bytes."""

    leaders: DataFrame
    size: int

    def relabel(self, df: DataFrame, *node_cols: str) -> DataFrame:
        """Replace the nodes in ``node_cols`` with their leaders.

        The original labels are kept until all lookups finish. They keep the edges of a high-degree
        node distinct, which lets a salted join distribute them across tasks.
        """
        for name in node_cols:
            leaders = self.leaders.toDF(name, f"_to_{name}")
            df = prepare_lookup_join(df, [name], self.size, "left")(leaders)
        relabelled = df.withColumns(
            {name: coalesce(f"_to_{name}", name) for name in node_cols}
        )
        return relabelled.drop(*(f"_to_{name}" for name in node_cols))


def connected_components(
    nodes: DataFrame, node_col: str, edges: DataFrame
) -> DataFrame:
    """Add a ``component`` column identifying each node's connected component.

    The number of iterations is logarithmic in component size, even for a long chain, because each
    iteration uses a new random node order (Boegeholz et al., Randomised Contraction, 2020).
    """
    contractions = []
    edges, size = materialize_with_size(_deduplicate_edges(edges))
    while size:
        _log.info("Contracting components, pass %d", len(contractions) + 1)
        contractions.append(_contract_to_local_minima(edges, seed=len(contractions)))
        prev_edges = edges
        edges, size = materialize_with_size(
            _deduplicate_edges(contractions[-1].relabel(edges, "a", "b"))
        )
        release(prev_edges)
    return _apply_contractions(
        nodes.withColumn("component", col(node_col)), "component", contractions
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    non_loops = edges.filter(col("a") != col("b"))
    return non_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _contract_to_local_minima(edges: DataFrame, seed: int) -> _Contraction:
    """Map each node to its minimum neighbour by hash, or to that neighbour's minimum if lower.

    The second hop contracts a star in one iteration, regardless of where its centre ranks.
    """

    def sort_key(name: str) -> Column:
        return struct(xxhash64(lit(seed), name).alias("order"), col(name).alias("node"))

    min_neighbours = (
        _symmetrize_edges(edges)
        .groupBy("a")
        .agg(F.min(sort_key("b"))["node"].alias("b"))
    )
    min_neighbours, size = materialize_with_size(min_neighbours)
    two_hops = prepare_lookup_join(min_neighbours, ["b"], size)(
        min_neighbours.toDF("b", "c")
    )
    leader = least(sort_key("b"), sort_key("c"))["node"]
    return _Contraction(two_hops.select("a", leader).toDF("node", "leader"), size)


def detect_communities(edges: DataFrame, min_improvement: float = 0.005) -> DataFrame:
    """Return each ``node`` with its ``strength`` (total edge ``weight``) and ``community``.

    In each iteration, every community picks the neighbour with the highest modularity gain.
    Iteration continues while modularity improves by at least ``min_improvement``. Merges only
    follow edges, so each community is connected. The result is deterministic.
    """
    edges = materialize(edges)
    communities, size = materialize_with_size(_aggregate_community_strengths(edges))
    nodes = communities.select(
        col("a").alias("node"), "strength", col("a").alias("community")
    )
    total_strength, modularity = _compute_strength_and_modularity(communities)
    contractions = []
    improvement = min_improvement
    while total_strength and improvement >= min_improvement:
        contraction = _resolve_merge_proposals(
            _propose_merges(edges, communities, size, total_strength),
            seed=len(contractions),
        )
        grouped = contraction.relabel(edges, "a", "b").groupBy(
            least("a", "b"), greatest("a", "b")
        )
        prev_edges = edges
        edges = materialize(grouped.sum("weight").toDF("a", "b", "weight"))
        release(prev_edges)
        communities, size = materialize_with_size(_aggregate_community_strengths(edges))
        improvement = _compute_strength_and_modularity(communities)[1] - modularity
        if improvement > 0:
            contractions.append(contraction)
            modularity += improvement
            _log.info("Modularity is %.3f after pass %d", modularity, len(contractions))
    return _apply_contractions(nodes, "community", contractions)


def _aggregate_community_strengths(edges: DataFrame) -> DataFrame:
    """Compute each community's total strength and the part contributed by internal edges."""
    internal_weight = when(col("a") == col("b"), col("weight")).otherwise(0)
    return (
        _symmetrize_edges(edges)
        .groupBy("a")
        .agg(F.sum("weight").alias("strength"), F.sum(internal_weight).alias("inside"))
    )


def _compute_strength_and_modularity(communities: DataFrame) -> tuple[int, float]:
    # Exact sums keep the convergence check independent of row order.
    strength = col("strength").cast("decimal(18, 0)")
    total, internal, sum_squares = communities.agg(
        F.sum("strength"), F.sum("inside"), F.sum(strength * strength)
    ).first()
    return (
        (total, internal / total - int(sum_squares) / total**2) if total else (0, 0.0)
    )


def _propose_merges(
    edges: DataFrame,
    communities: DataFrame,
    communities_bytes: int,
    total_strength: int,
) -> DataFrame:
    """Propose a merge target ``b`` for each community ``a`` with a positive modularity gain.

    The target is the highest-gain neighbour if it is stronger than ``a``, otherwise ``a`` itself.
    """
    cross_edges = _symmetrize_edges(edges.filter(col("a") != col("b")))
    for endpoint in "ab":
        strengths = communities.select("a", "strength").toDF(
            endpoint, f"strength_{endpoint}"
        )
        cross_edges = prepare_lookup_join(cross_edges, [endpoint], communities_bytes)(
            strengths
        )
    expected_weight = (
        col("strength_a").cast("double") * col("strength_b") / total_strength
    )
    source_rank = struct(col("strength_a").alias("strength_b"), col("a").alias("b"))
    is_stronger = struct("best.strength_b", "best.b") > source_rank
    return (
        cross_edges.withColumn("gain", col("weight") - expected_weight)
        .filter(col("gain") > 0)
        .groupBy("a", "strength_a")
        .agg(F.max(struct("gain", "strength_b", "b")).alias("best"))
        .select("a", when(is_stronger, col("best.b")).otherwise(col("a")).alias("b"))
    )


def _resolve_merge_proposals(proposals: DataFrame, seed: int) -> _Contraction:
    """Accept a merge only if its target keeps its own label, so that merges do not cascade.

    Inside a long proposal chain every community proposes to move, so a seeded hash breaks the
    symmetry and decides which ones keep their labels.
    """
    proposals, size = materialize_with_size(proposals)
    chains = prepare_lookup_join(proposals, ["b"], size)(proposals.toDF("b", "c"))
    chains = prepare_lookup_join(chains, ["c"], size)(proposals.toDF("c", "d"))
    a, b, c, d = map(col, "abcd")
    wins_tiebreak = (xxhash64(lit(seed), a) > 0) & (xxhash64(lit(seed), b) <= 0)
    leader = when((b == c) | ((c != d) & wins_tiebreak), b).otherwise(a)
    return _Contraction(chains.select(a, leader).toDF("node", "leader"), size)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = array(
        struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
    )
    return edges.select(inline(directions), *edges.drop("a", "b").columns)


def _apply_contractions(
    df: DataFrame, node_col: str, contractions: list[_Contraction]
) -> DataFrame:
    """Relabel a column with all contractions in order, composing the later, smaller ones first."""
    if not contractions:
        return df
    combined = contractions[-1]
    for previous in reversed(contractions[:-1]):
        combined = _Contraction(
            combined.relabel(previous.leaders, "leader"), previous.size
        )
    return materialize(combined.relabel(df, node_col))


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return all pairs of distinct nodes where ``b`` is reachable from ``a``. Cycles are allowed.

    Each iteration doubles the maximum path length and extends only the longest paths so far.
    """
    is_not_self_loop = col("a") != col("b")
    paths = materialize(
        edges.filter(is_not_self_loop).distinct().withColumn("steps", lit(1))
    )
    max_hops = 1
    while not (frontier := paths.filter(col("steps") == max_hops)).isEmpty():
        extended = (
            frontier.select("a", col("b").alias("via"))
            .join(paths.withColumnRenamed("a", "via"), "via")
            .select("a", "b", (col("steps") + max_hops).alias("steps"))
        )
        all_paths = paths.unionByName(extended.filter(is_not_self_loop))
        paths = materialize(
            all_paths.groupBy("a", "b").agg(F.min("steps").alias("steps"))
        )
        max_hops *= 2
    return paths.select("a", "b")
