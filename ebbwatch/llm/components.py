"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from ebbwatch.sources.storage import materialise

EDGES_PER_TASK = 500_000


def _local_union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run vectorised union-find with path compression, labelling each node with its component's smallest node."""
    endpoints = [np.stack([batch["a"], batch["b"]]) for batch in batches]
    if not endpoints:
        return
    nodes, edges = np.unique(np.hstack(endpoints), return_inverse=True)
    parent = np.arange(len(nodes))
    while np.ptp(roots := parent[edges], axis=0).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    yield pa.record_batch({"node": nodes, "label": nodes[parent]})


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Map each endpoint (``node``) to its representative (``to``), then drop self-loops and duplicate edges."""
    for endpoint in "ab":
        edges = (
            edges.join(representatives.toDF(endpoint, "moved"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("moved", endpoint)
        )
    return (
        edges.filter("a != b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Return each ``node`` in ``edges`` (``a``, ``b``) with its ``component``: the smallest reachable node id.

    Each round shrinks the graph by a constant fraction regardless of topology. It uses only aggregations and joins
    that Spark can split, so node degree is unbounded. Once at most ``links_per_task`` edges remain, a single task
    finishes with union-find.
    """
    edges = materialise(edges.select("a", "b"))
    if edges.count() <= links_per_task:
        return materialise(
            edges.coalesce(1).mapInArrow(_local_union_find, "node long, component long")
        )

    # A node's representative has the lowest hash among the node and its neighbours, reseeded every round.
    min_endpoint = least(
        *(
            struct(xxhash64(col, lit(seed)).alias("at"), F.col(col).alias("to"))
            for col in "ab"
        )
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    representatives = materialise(
        candidates.groupBy("node").agg(F.min("offer")["to"].alias("to"))
    )
    contracted_labels = connected_components(
        _contract_edges(edges, representatives), links_per_task, seed + 1
    ).toDF("to", "label")
    labels = materialise(
        representatives.join(contracted_labels, "to", "left").select(
            "node", coalesce("label", "to").alias("label")
        )
    )
    component_ids = materialise(
        labels.groupBy("label").agg(F.min("node").alias("component"))
    )
    return materialise(labels.join(component_ids, "label").select("node", "component"))
