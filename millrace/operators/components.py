"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame

from millrace.operators.grouping import summarize
from millrace.operators.joins import find_hot_key_hashes, salted_lookup_join
from millrace.runtime import materialize_compact


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) labels for the BIGINT edges (a, b). Nodes with only self-loops are omitted.

    Each iteration merges every node into its minimum neighbour, until no edges remain. The first iteration compares
    node IDs, which contracts a star centred on the lowest ID in one step. Later ones compare hashes, which shrinks any
    graph by a constant factor, so long chains take O(log n) iterations. High-degree nodes are salted in every join.
    """
    iterations: list[tuple[DataFrame, list[int]]] = []
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        hot_hashes = find_hot_key_hashes(
            edges.selectExpr("explode(array(a, b)) AS node"), ["node"]
        )
        neighbours = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
        )
        leader_expr = (
            f"min_by(neighbour, xxhash64({len(iterations)}, neighbour))"
            if iterations
            else "min(neighbour)"
        )
        leaders = materialize_compact(
            summarize(neighbours, ["node"], leader=leader_expr)
        )
        for endpoint in ("a", "b"):
            joined = salted_lookup_join(
                edges, leaders.toDF(endpoint, "leader"), [endpoint], hot=hot_hashes
            )
            edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
        edges = _normalize_edges(edges)
        iterations.append((leaders, hot_hashes))

    labels = (iterations.pop()[0] if iterations else edges).toDF("node", "component")
    for leaders, hot_hashes in reversed(iterations):
        labelled = salted_lookup_join(
            leaders, labels.toDF("leader", "component"), ["leader"], hot=hot_hashes
        )
        labels = labelled.selectExpr("node", "coalesce(component, leader) AS component")
    return materialize_compact(labels) if iterations else labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return materialize_compact(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
