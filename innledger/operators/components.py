"""Connected components by iterative graph contraction.

In each iteration, every node merges into the lowest-ranked node among itself and its neighbours,
using a new pseudo-random ranking. This shrinks each component by a constant factor on average, so
a chain of n nodes needs about log n iterations. Converged components drop out of later ones.
See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from innledger.operators.joins import lookup
from innledger.sources.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``node`` and ``component`` for each node in the undirected edge list ``a`` - ``b``.

    Each component is identified by an arbitrary one of its nodes.
    """
    edges = scratch.save(edges.select("a", "b"))
    merge_steps: list[DataFrame] = []
    while not merge_steps or not edges.isEmpty():
        merges = scratch.save(_find_merge_targets(edges, seed=len(merge_steps)))
        edges = scratch.save(_contract_edges(edges, merges))
        merge_steps.append(merges)

    # Later iterations are smaller, so resolving the merges in reverse touches each table once.
    components = merge_steps.pop()
    for merges in reversed(merge_steps):
        final_labels = components.toDF("component", "_final")
        components = lookup(merges, final_labels, "component", "node").select(
            "node", coalesce("_final", "component").alias("component")
        )
    return components


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    ranked = (
        f"struct(xxhash64({endpoint}, {seed}) AS rank, {endpoint} AS node)"
        for endpoint in "ab"
    )
    return (
        edges.selectExpr(
            "explode(array(a, b)) AS node", f"least({', '.join(ranked)}) AS lowest"
        )
        .groupBy("node")
        .agg(expr("min(lowest).node AS component"))
    )


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    """Map edge endpoints to their merge targets, dropping self-loops and duplicate edges."""
    remapped = lookup(edges, merges.toDF("a", "to_a"), "a", "b")
    remapped = lookup(remapped, merges.toDF("b", "to_b"), "b", "a", profile=edges)
    return (
        remapped.where("to_a != to_b")
        .selectExpr("least(to_a, to_b) AS a", "greatest(to_a, to_b) AS b")
        .distinct()
    )
