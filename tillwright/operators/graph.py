"""Connected components of a graph stored as an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.operators.skew import has_at_most_rows, salted_join
from tillwright.session import SUMMARY_ROWS
from tillwright.sources.scratch import materialize


def connected_components(raw_edges: DataFrame, level: int = 0) -> DataFrame:
    """Label each node in the (`node`, `other`) edge list with a `root` that identifies its component.

    Uses randomized contraction (Bögeholz et al., 2020): every node merges into the neighbor with the
    lowest hash, which shrinks the graph by a constant factor regardless of path length. Once small
    enough, the graph is labeled in a single task. Nodes missing from the result are their own root.
    """
    endpoints = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other")
    edges = materialize(
        raw_edges.filter(F.col("node") != F.col("other")).select(*endpoints).distinct()
    )
    if has_at_most_rows(edges, SUMMARY_ROWS.of(raw_edges.sparkSession)):
        node_type = edges.schema["node"].dataType.simpleString()
        return edges.coalesce(1).mapInArrow(
            _label_small_graph, f"node {node_type}, root {node_type}"
        )

    hashed = (
        F.struct(F.xxhash64(col, F.lit(level)).alias("hash"), F.col(col).alias("id"))
        for col in edges.columns
    )
    candidates = edges.select(
        F.explode(F.array("node", "other")).alias("node"),
        F.least(*hashed).alias("offer"),
    )
    parents = materialize(
        candidates.groupBy("node").agg(F.min("offer")["id"].alias("parent"))
    )

    contracted = edges
    for _ in endpoints:
        relabeled = salted_join(contracted, parents, "node", spread_by="other")
        contracted = relabeled.select(
            F.col("other").alias("node"), F.col("parent").alias("other")
        )
    roots = connected_components(contracted, level + 1).withColumnRenamed(
        "node", "parent"
    )
    labeled = salted_join(parents, roots, "parent", spread_by="node", how="left")
    return materialize(
        labeled.select("node", F.coalesce("root", "parent").alias("root"))
    )


def merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge new edges into `roots` with in-memory union-find and return the lowest node in each node's component."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _label_small_graph(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = list(batches)
    if not edges:
        return
    nodes = pa.concat_arrays(
        [batch[col] for col in ("node", "other") for batch in edges]
    ).dictionary_encode()
    roots = merge_components(
        np.arange(len(nodes.dictionary)), *np.split(nodes.indices.to_numpy(), 2)
    )
    yield pa.record_batch(
        {"node": nodes.dictionary, "root": nodes.dictionary.take(roots)}
    )
