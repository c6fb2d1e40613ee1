"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cartload.operators.skew import skew_join
from cartload.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for the nodes of undirected edges (``left``, ``right``).

    Each component is labelled with an arbitrary node id; nodes with only self-loops are excluded.
    Each iteration merges neighbours, removing a constant fraction of the nodes, so a chain of n
    nodes takes about log2(n) iterations over a shrinking graph. Stops when no edges remain.
    """
    edges = materialize(_normalize_edges(edges))
    mappings = []
    while not edges.isEmpty():
        mapping = materialize(_choose_neighbours(edges, step=len(mappings)))
        edges = materialize(_normalize_edges(_relabel_edges(edges, mapping)))
        mappings.append(mapping)

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        final_labels = labels.toDF("component", "_final")
        resolved = skew_join(
            mapping, final_labels, "component", spread_by=["node"], how="left"
        )
        labels = resolved.selectExpr("node", "coalesce(_final, component) AS component")
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.where("`left` != `right`")
    return without_self_loops.selectExpr(
        "least(`left`, `right`) AS `left`", "greatest(`left`, `right`) AS `right`"
    ).distinct()


def _choose_neighbours(edges: DataFrame, step: int) -> DataFrame:
    """Map each node to the node with the smallest hash among itself and its neighbours.

    Rehashing on every iteration keeps a chain of ascending ids from shrinking one node at a time.
    On odd iterations, a leaf maps to its only neighbour, which collapses a hub and all its leaves
    at once. Doing this every iteration would make an isolated edge's endpoints swap labels forever.
    """
    left, right = (
        f"struct(xxhash64({endpoint}, {step}) AS priority, {endpoint} AS name)"
        for endpoint in ("`left`", "`right`")
    )
    candidates = edges.selectExpr(
        "stack(2, `left`, `right`, `right`, `left`) AS (node, neighbour)",
        f"least({left}, {right}) AS offer",
    )
    component_sql = "min(offer).name"
    if step % 2:
        component_sql = f"IF(count(*) = 1, min(neighbour), {component_sql})"
    return candidates.groupBy("node").agg(expr(component_sql).alias("component"))


def _relabel_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabelled = edges
    for side, other_side in (("left", "right"), ("right", "left")):
        labels = mapping.toDF(side, f"new_{side}")
        relabelled = skew_join(
            relabelled, labels, side, spread_by=[other_side], keys_like=edges
        )
    return relabelled.select("new_left", "new_right").toDF("left", "right")
