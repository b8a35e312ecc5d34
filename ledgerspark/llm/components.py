"""Distributed connected components for graphs too large for a single machine.

Each join reads two materialized tables, so adaptive query execution can split partitions skewed by high-degree
nodes. Only one boolean per iteration is returned to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.sources.workspace import materialize, scratch_scope


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (``node``, ``other``), return each ``node`` with its ``component``, the smallest reachable node.

    The smallest node of each component is omitted. Duplicate edges, self-loops and null-endpoint edges are ignored.

    In each iteration, every node picks its smallest neighbour as parent, shortcuts to its grandparent, and moves its
    other edges to the parents (Liu and Tarjan, 2019). Star graphs converge in one iteration and paths in about log(n).
    """
    with scratch_scope(input_edges.sparkSession) as persist_result:
        edges = _materialize_canonical_edges(
            input_edges.withColumn("has_moved", F.lit(True))
        )
        while not edges.filter("has_moved").isEmpty():
            parents = materialize(
                edges.groupBy("node").agg(F.min("other").alias("parent")), "parents"
            )
            edges_with_parents = edges.join(parents, "node").join(
                parents.toDF("other", "other_parent"), "other", "left"
            )
            is_parent_edge = F.col("other") == F.col("parent")
            updated_edges = edges_with_parents.select(
                F.when(is_parent_edge, F.col("node"))
                .otherwise(F.col("parent"))
                .alias("node"),
                F.coalesce("other_parent", "other").alias("other"),
                (~is_parent_edge | F.col("other_parent").isNotNull()).alias(
                    "has_moved"
                ),
            )
            edges = _materialize_canonical_edges(updated_edges)
        return persist_result(
            edges.select("node", F.col("other").alias("component")), "components"
        )


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``."""
    return df.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def with_component_id(members: DataFrame, id_column: str) -> DataFrame:
    """Add ``component_id``: the minimum id in the row's ``component``, or its own id if ``component`` is null."""
    members = materialize(members, "members")
    clustered = members.filter("component is not null")
    singletons = members.filter("component is null")
    min_ids = materialize(
        clustered.groupBy("component").agg(F.min(id_column).alias("component_id")),
        "smallest-ids",
    )
    return clustered.join(min_ids, "component").unionByName(
        singletons.withColumn("component_id", F.col(id_column))
    )


def _materialize_canonical_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger node to the smaller, drop duplicates and self-loops, and materialize the result."""
    endpoints = [
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    ]
    canonical_edges = (
        edges.filter("node != other")
        .groupBy(*endpoints)
        .agg(F.bool_or("has_moved").alias("has_moved"))
    )
    return materialize(canonical_edges, "edges")
