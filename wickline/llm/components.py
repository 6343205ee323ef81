"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.arrays import rebatch
from wickline.llm.frames import stage

MAX_EDGES_PER_TASK = 1_000_000


def connected_components(
    links: DataFrame, edges_per_batch: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest node id connected to it. Those root nodes are omitted.

    ``links`` is an edge list with long columns ``a`` and ``b``. Each iteration points every node at its smallest
    neighbor and contracts the resulting trees. This uses only aggregations and joins that Spark can parallelize
    regardless of node degree. Before each iteration, every partition locally reduces its edges, ``edges_per_batch``
    at a time, to star graphs over the same nodes.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for edges in rebatch(
            batches, max(edges_per_batch, 1), lambda batch: np.ones(len(batch), int)
        ):
            yield from _contract(edges).to_batches()

    links = stage(_canonicalize_edges(links))
    levels = []
    while not links.isEmpty():
        links = stage(links.mapInArrow(contract_partition, "a long, b long"))
        levels.append(
            roots_df := _find_roots(
                links.groupBy(F.col("a").alias("node")).agg(
                    F.min("b").alias("component")
                )
            )
        )
        links = stage(
            _canonicalize_edges(relabel(relabel(links, "a", roots_df), "b", roots_df))
        )

    labels_df = levels.pop() if levels else links.toDF("node", "component")
    for roots_df in reversed(levels):
        labels_df = stage(
            relabel(roots_df, "component", labels_df).unionByName(labels_df)
        )
    return labels_df


def relabel(rows: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    """Replace node ids in ``column`` with their component ids. Nodes missing from ``labels_df`` keep their own id."""
    joined_df = rows.join(
        labels_df.toDF("labelled", "label"), F.col(column) == F.col("labelled"), "left"
    )
    return joined_df.withColumn(column, F.coalesce("label", column)).select(
        rows.columns
    )


def _canonicalize_edges(links: DataFrame) -> DataFrame:
    return (
        links.where("a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _find_roots(parents: DataFrame) -> DataFrame:
    """Find each node's root in a forest by pointer jumping, doubling the distance covered on each iteration."""
    parents = stage(parents)
    while True:
        grandparents_df = stage(
            relabel(
                parents.withColumn("before", F.col("component")), "component", parents
            )
        )
        parents = grandparents_df.drop("before")
        if grandparents_df.where("component != before").isEmpty():
            return parents


def _contract(links: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        np.stack([links["a"], links["b"]]), return_inverse=True
    )
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_root_mask = parents != np.arange(len(nodes))
    return pa.table({"a": nodes[non_root_mask], "b": nodes[parents[non_root_mask]]})
