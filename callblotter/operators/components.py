"""Connected components by iterative local contraction.

In each pass, tasks process their edges in chunks and label each node with the minimum-hash node of its
component within the chunk. If a node gets conflicting labels from different chunks, those labels are in the
same component, and such label pairs become the edges of the next pass. The edge count never grows, and with a
new hash seed per pass, even a path scattered across all chunks loses a third of its nodes each time. This is
the small-star step of Kiveris et al. (SoCC 2014), generalised from one edge to a chunk.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from callblotter.operators.joins import join_group_summary
from callblotter.plans.workspace import checkpoint

EDGES_PER_CHUNK = 500_000


def find_connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return each `node` in `edges` with its `label`, the representative node of its connected component.

    `edges` has two columns of non-null nodes. Direction, duplicates and self-loops are ignored. The edges
    are not shuffled before the first pass, because edges generated together usually belong to the same
    component.
    """
    labels_by_pass: list[DataFrame] = []
    active_edges = edges.toDF("a", "b").filter(col("a") != col("b"))
    while True:
        local_labels = checkpoint(
            _label_chunks(active_edges, len(labels_by_pass), edges_per_chunk)
        )
        resolved = checkpoint(
            local_labels.groupBy("node").agg(
                F.min("proposal").alias("label"),
                (F.min("proposal") != F.max("proposal")).alias("is_disputed"),
            )
        )
        labels_by_pass.append(resolved.select("node", "label"))
        conflicts = resolved.filter("is_disputed").select("node", "label")
        if conflicts.isEmpty():
            break
        label_pairs = join_group_summary(local_labels, conflicts, ["node"]).filter(
            col("proposal") != col("label")
        )
        active_edges = label_pairs.select("proposal", "label").distinct().toDF("a", "b")

    labels = labels_by_pass.pop()
    while labels_by_pass:
        labels = checkpoint(_relabel(labels_by_pass.pop(), "label", labels))
    return labels


def with_component(nodes: DataFrame, key: str, edges: DataFrame) -> DataFrame:
    """Add the `component` label of each row's `key`. A key with no edges is its own component."""
    return _relabel(
        nodes.withColumn("component", col(key)),
        "component",
        find_connected_components(edges),
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = join_group_summary(df, labels.toDF(column, "_label"), [column], "left")
    return joined.withColumn(column, coalesce("_label", column)).drop("_label")


def _label_chunks(edges: DataFrame, seed: int, edges_per_chunk: int) -> DataFrame:
    """Return a local label (`proposal`) per node and chunk. A high-degree node may span any number of chunks."""

    def label_chunk(chunk: pa.Table) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            chunk["a"].chunks + chunk["b"].chunks
        ).dictionary_encode()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[endpoints.indices] = np.concatenate([chunk["hash_a"], chunk["hash_b"]])
        hash_order = np.argsort(hashes, kind="stable")
        a, b = np.argsort(hash_order)[endpoints.indices].reshape(2, -1)
        root = np.arange(len(hash_order))
        while len(a):
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != root[root]).any():
                root = root[root]
            roots_differ = root[a] != root[b]
            a = root[a[roots_differ]]
            b = root[b[roots_differ]]
        nodes = endpoints.dictionary.take(hash_order)
        return pa.record_batch([nodes, nodes.take(root)], names=["a", "b"])

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_chunk:
                yield label_chunk(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield label_chunk(pa.Table.from_batches(buffer))

    hashed = edges.withColumns(
        {f"hash_{endpoint}": xxhash64(lit(seed), endpoint) for endpoint in "ab"}
    )
    return hashed.mapInArrow(label_partition, edges.schema).toDF("node", "proposal")
