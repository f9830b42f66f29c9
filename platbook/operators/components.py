"""Connected components for graphs of any diameter and component size."""

from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.operators.skew import splittable_join
from platbook.storage.scratch import materialize

MAX_UNION_FIND_EDGES = 50_000


def build_star_edges(
    memberships: DataFrame, group_cols: Sequence[str], member_col: str
) -> DataFrame:
    """Build edges (``a``, ``b``) from each member to its group's smallest member, giving n edges instead of n * n."""
    hubs = (
        memberships.groupBy(*group_cols)
        .agg(F.min(member_col).alias("b"), F.max(member_col).alias("last"))
        .where("b <> last")
    )
    return splittable_join(memberships, hubs, group_cols).selectExpr(
        f"{member_col} AS a", "b"
    )


def connected_components(
    edges: DataFrame, max_union_find_edges: int = MAX_UNION_FIND_EDGES
) -> DataFrame:
    """Label each non-isolated ``node`` in the edges (``a``, ``b``) with its ``component``, the id of one member.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each node merges into the neighbour with the
    lowest hash, using a new seed per iteration. The graph shrinks by a constant fraction regardless of its shape,
    so the iteration count is logarithmic and each iteration is cheaper than the last. Fully contracted components
    drop out. Once at most ``max_union_find_edges`` edges remain, overhead would dominate further iterations, so a
    single task finishes with union-find.
    """
    graph, contractions = _normalize_edges(edges), []
    while not contractions or graph.count() > max_union_find_edges:
        representatives = materialize(
            _select_representatives(graph, seed=len(contractions))
        )
        contractions.append(representatives)
        for endpoint in ("a", "b"):
            graph = splittable_join(
                graph, representatives.withColumnRenamed("node", endpoint), [endpoint]
            )
            graph = graph.drop(endpoint).withColumnRenamed("component", endpoint)
        graph = _normalize_edges(graph)

    labels = graph.coalesce(1).mapInPandas(_union_find, contractions[-1].schema)
    for representatives in reversed(contractions):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        labels = splittable_join(representatives, final_labels, ["component"], "left")
        labels = labels.selectExpr("node", "coalesce(final, component) AS component")
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _select_representatives(graph: DataFrame, seed: int) -> DataFrame:
    priorities = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("lot"), F.col(endpoint).alias("id")
        )
        for endpoint in ("a", "b")
    ]
    return (
        graph.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*priorities).alias("ticket"),
        )
        .groupBy("node")
        .agg(F.min("ticket")["id"].alias("component"))
    )


def _union_find(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    parents = {}

    def find_root(node):
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"], batch["b"]):
            smaller, larger = sorted((find_root(a), find_root(b)))
            parents[larger] = smaller
    if parents:
        yield pd.DataFrame(
            {"node": list(parents), "component": [find_root(node) for node in parents]}
        )
