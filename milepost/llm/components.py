"""Compute connected components by local contraction, in a number of rounds logarithmic in the graph size."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from milepost.llm.frames import settle
from milepost.operators.joins import null_safe_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in the materialized `edges` (`a`, `b`) to its `component`, identified by a representative node.

    Each round merges every node into the node with the lowest random priority within two hops, so a star graph
    contracts in one round. Map-side aggregation and many-to-one joins allow nodes of arbitrarily high degree.
    """
    labels_by_round = []
    for seed in count():
        directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        candidates = directed_edges.selectExpr(
            "node", "explode(array(node, neighbour)) AS component"
        )
        one_hop_labels = (
            candidates.groupBy("node")
            .agg(_min_by_hash("component", seed))
            .withColumnRenamed("node", "neighbour")
        )
        two_hop_candidates = null_safe_join(
            directed_edges, one_hop_labels, ["neighbour"], "inner"
        )
        labels = settle(
            two_hop_candidates.groupBy("node").agg(_min_by_hash("component", seed))
        )
        labels_by_round.append(labels)
        contracted_edges = relabel(relabel(edges, "a", labels), "b", labels).filter(
            "a != b"
        )
        edges = settle(
            contracted_edges.selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            ).distinct()
        )
        if edges.isEmpty():
            break
    components = labels_by_round.pop()
    for labels in reversed(labels_by_round):
        components = settle(relabel(labels, "component", components))
    return components


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the node IDs in `column` with their component IDs, leaving unmatched nodes unchanged."""
    labels = components.select(
        col("node").alias(column), col("component").alias("label")
    )
    return (
        null_safe_join(df, labels, [column], "left")
        .withColumn(column, coalesce("label", column))
        .drop("label")
    )


def _min_by_hash(column: str, seed: int) -> Column:
    return min_by(column, xxhash64(lit(seed), column)).alias(column)
