"""Connected components by iterative graph contraction.

Each iteration merges every node into the neighbour with the smallest hash. This shrinks any graph, including long
chains, by a constant factor on average (Boegeholz, Brand and Todor, "In-database connected component analysis",
2020), so the number of iterations scales with the logarithm of the graph's size rather than with its diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.scale.lookup import CheckpointedTable
from feedwright.sources.tables import create_empty_dataframe


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another node with its ``component``, identified by a member node.

    ``edges_df`` holds undirected edges in the BIGINT columns ``a`` and ``b``. The graph is contracted until no edges
    remain, regardless of its size.
    """
    remaining_edges = _normalize_edges(edges_df)
    contractions: list[CheckpointedTable] = []
    while remaining_edges.facts["rows"]:
        contraction = _contract_neighbours(
            remaining_edges.frame, seed=len(contractions)
        )
        contractions.append(contraction)
        remaining_edges = _normalize_edges(
            relabel_nodes(
                relabel_nodes(remaining_edges.frame, "a", contraction), "b", contraction
            )
        )
    if not contractions:
        return create_empty_dataframe(
            edges_df.sparkSession, "node BIGINT, component BIGINT"
        )

    labels = contractions.pop()
    for contraction in reversed(contractions):
        relabelled_df = relabel_nodes(contraction.frame, "component", labels)
        labels = (
            contraction.derive(relabelled_df)
            if contraction.small
            else CheckpointedTable.of(relabelled_df)
        )
    return labels.frame.select("node", "component")


def _normalize_edges(edges_df: DataFrame) -> CheckpointedTable:
    return CheckpointedTable.of(
        edges_df.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _contract_neighbours(edges_df: DataFrame, seed: int) -> CheckpointedTable:
    min_hash_endpoint = f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b)"
    candidates_df = edges_df.selectExpr(
        "explode(array(a, b)) AS node", f"{min_hash_endpoint} AS choice"
    )
    return CheckpointedTable.of(
        candidates_df.groupBy("node").agg(
            F.expr(f"min_by(choice, xxhash64({seed}, choice)) AS component")
        )
    )


def relabel_nodes(df: DataFrame, node_col: str, labels: CheckpointedTable) -> DataFrame:
    """Replace each node in ``node_col`` with its component from ``labels``, leaving unmatched nodes unchanged."""
    label_lookup = labels.select(
        F.col("node").alias(node_col), F.col("component").alias("_label")
    )
    return (
        label_lookup.attach(df, [node_col], "left")
        .withColumn(node_col, F.coalesce("_label", node_col))
        .drop("_label")
    )
