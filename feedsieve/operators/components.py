"""Connected components by iterative star contraction.

This is the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). Links point from a node to a smaller one. Each iteration redirects them to their
target's smallest neighbour, which halves path lengths, and then merges stars that share a node.
Converged components are excluded from later iterations, so a few long paths do not cause every
link to be reshuffled.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsieve.operators.skew import lookup_join
from feedsieve.session import materialize

# Bytes of links that a task buffers before contracting them, regardless of partition size.
_CONTRACTED_BYTES = 32 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `root`, the smallest node in its connected component.

    `edges` must have two columns of the same type and no nulls. Self-loops are ignored.
    """
    links = edges.toDF("node", "root").filter("node <> root")
    converged = []
    while True:
        links = materialize(_merge_stars(links), "links")
        inner_nodes = materialize(_inner_nodes(links), "inner-nodes")
        if inner_nodes.isEmpty():
            break
        parents = lookup_join(links, inner_nodes, ["node"], "left_semi").select("root")
        active_roots = materialize(parents.union(inner_nodes).distinct(), "open-roots")
        converged.append(lookup_join(links, active_roots, ["root"], "left_anti"))
        links = _compress_paths(lookup_join(links, active_roots, ["root"], "left_semi"))
    leaves = functools.reduce(DataFrame.unionByName, converged, links)
    if converged:
        leaves = materialize(leaves, "components")
    return leaves.unionByName(
        leaves.select(F.col("root").alias("node"), "root").distinct()
    )


def _inner_nodes(links: DataFrame) -> DataFrame:
    """Return nodes with an outgoing link and a degree above one. A converged star has none."""
    endpoints = links.select(
        F.posexplode(F.array("root", "node")).alias("points", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("links")
    )
    return degrees.filter("points = 1 AND links > 1").select("node")


def _compress_paths(links: DataFrame) -> DataFrame:
    parents = links.groupBy("node").agg(F.min("root")).toDF("root", "above")
    with_grandparents = lookup_join(links, parents, ["root"], "left")
    return with_grandparents.select("node", F.coalesce("above", "root").alias("root"))


def _merge_stars(links: DataFrame) -> DataFrame:
    """Contract links in chunks within each partition, then repartition by node and repeat.

    The first pass reduces each node to one link per chunk, regardless of its degree.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            if (buffered_bytes := buffered_bytes + batch.nbytes) >= _CONTRACTED_BYTES:
                yield build_stars(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield build_stars(buffer)

    def build_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = pa.chunked_array(
            [batch[col] for col in ("node", "root") for batch in batches]
        )
        nodes = endpoints.unique().sort()
        left, right = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
        root = np.arange(len(nodes))
        while (unmerged := root[left] != root[right]).any():
            left = root[left[unmerged]]
            right = root[right[unmerged]]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root[root] != root).any():
                root = root[root]
        leaves = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.record_batch(
            {"node": nodes.take(leaves), "root": nodes.take(root[leaves])}
        )

    by_node = links.mapInArrow(contract_partition, links.schema).repartition("node")
    return by_node.sortWithinPartitions("node").mapInArrow(
        contract_partition, links.schema
    )
