"""Connected components by iterative graph contraction. Only counts are collected to the driver."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least

from tallyhouse.llm.frames import HotKeys
from tallyhouse.sources.files import staged


def connected_components(
    edges: DataFrame, max_local_edges: int = 1_000_000
) -> DataFrame:
    """Label each non-root `vertex` with its `component`, the smallest vertex connected to it.

    `edges` must have two non-null long columns. Each round links vertices to their smallest
    neighbour, flattens the trees by pointer jumping, and relabels edge endpoints with their roots.
    Every two rounds at least halve the vertex count. Once at most `max_local_edges` edges remain,
    the same algorithm finishes in a single task.
    """
    edges = staged(_orient_edges(edges.toDF("high", "low")))
    roots_by_round = []
    while edges.count() > max_local_edges:
        parents = edges.groupBy("high").agg(F.min("low")).toDF("vertex", "component")
        roots_by_round.append(roots := _compress_paths(staged(parents)))
        edges = staged(
            _orient_edges(
                _relabel_endpoint(_relabel_endpoint(edges, "high", roots), "low", roots)
            ).distinct()
        )

    labels = staged(
        edges.coalesce(1).mapInArrow(
            _compute_local_components, "vertex long, component long"
        )
    )
    for roots in reversed(roots_by_round):
        labels = staged(
            labels.unionByName(_relabel_endpoint(roots, "component", labels))
        )
    return labels


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = [
        greatest("high", "low").alias("high"),
        least("high", "low").alias("low"),
    ]
    return edges.filter("high != low").select(endpoints)


def _relabel_endpoint(
    edges: DataFrame, endpoint_col: str, labels: DataFrame
) -> DataFrame:
    """Replace each vertex in `endpoint_col` with its label, if it has one."""
    (other_col,) = set(edges.columns) - {endpoint_col}
    skewed_keys = HotKeys(edges.groupBy(endpoint_col).count(), endpoint_col)
    labelled = skewed_keys.join(
        edges, labels.toDF(endpoint_col, "label"), other_col, "left"
    )
    return labelled.withColumn(endpoint_col, coalesce("label", endpoint_col)).select(
        edges.columns
    )


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point each vertex at its root. Labels only decrease, so an unchanged sum means convergence."""
    previous_total = None
    while (
        total := parents.agg(expr("sum(cast(component as decimal(38)))")).first()
    ) != previous_total:
        parents = staged(_relabel_endpoint(parents, "component", parents))
        previous_total = total
    return parents


def _compute_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.empty((0, 2), np.int64),
        *(np.column_stack(batch.columns) for batch in batches),
    ]
    vertices, edges = np.unique(np.concatenate(edge_arrays), return_inverse=True)
    edges = edges.reshape(-1, 2)
    parents = np.arange(len(vertices))
    while len(edges):
        np.minimum.at(parents, edges.max(axis=1), edges.min(axis=1))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        edges = parents[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    labels = vertices[parents]
    yield pa.record_batch({"vertex": vertices, "component": labels}).filter(
        labels != vertices
    )
