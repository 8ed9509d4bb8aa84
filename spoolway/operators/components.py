"""Connected components by iterative graph contraction.

Each task runs union-find on its own edges. A node that appears in several tasks connects their roots,
and these edges form the next, smaller graph. Roots are chosen at random, so the graph shrinks geometrically
even if it is one long chain, and a high-degree node shuffles one row per task instead of one per edge.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoolway.folders import save_with_metrics
from spoolway.operators.batches import mix64
from spoolway.operators.joins import salted_join

type LinkFinder = Callable[[pa.RecordBatch], Iterable[np.ndarray]]

_MAX_EDGES_IN_MEMORY = 500_000


def listed_links(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield the edges of an edge list whose first two columns are the endpoints."""
    yield np.stack([batch[0].to_numpy(), batch[1].to_numpy()])


def connected_components(
    df: DataFrame, find_edges: LinkFinder = listed_links
) -> DataFrame:
    """Return ``node`` and ``component`` for every edge endpoint. Each component is labeled by one of its nodes.

    ``find_edges`` maps a batch of ``df`` to arrays of 64-bit node ids with shape (2, n). Edges are
    merged in the task that generates them, so they are never materialized as rows.
    """
    levels = []
    for seed in count():
        roots = (
            _find_local_components(df, find_edges, seed)
            .groupBy("node")
            .agg(F.collect_set("root").alias("roots"))
        )
        level, num_multi_root_nodes = save_with_metrics(
            roots, "count_if(size(roots) > 1)"
        )
        levels.append(level.select("node", F.array_min("roots").alias("component")))
        if not num_multi_root_nodes:
            break
        root_edges = level.select(
            F.array_min("roots").alias("one"), F.explode("roots").alias("other")
        )
        df = root_edges.where("one <> other")
        find_edges = listed_links
    labels = levels.pop()
    for level in reversed(levels):
        labels = relabel_components(level, labels)
    return labels


def relabel_components(labels: DataFrame, merges: DataFrame) -> DataFrame:
    """Remap each node's component through ``merges``, leaving unmatched components unchanged."""
    merges = merges.select(
        F.col("node").alias("component"), F.col("component").alias("merged")
    )
    joined = salted_join(labels, merges, ["component"], ["node"], "left")
    return joined.select("node", F.coalesce("merged", "component").alias("component"))


def _find_local_components(
    df: DataFrame, find_edges: LinkFinder, seed: int
) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_buffer, buffer_size = [], 0
        for batch in batches:
            for edges in find_edges(batch):
                edge_buffer.append(edges)
                buffer_size += edges.shape[1] + 1
                if buffer_size >= _MAX_EDGES_IN_MEMORY:
                    yield _union_find(np.concatenate(edge_buffer, axis=1), seed)
                    edge_buffer, buffer_size = [], 0
        if edge_buffer:
            yield _union_find(np.concatenate(edge_buffer, axis=1), seed)

    return df.mapInArrow(contract_partition, "node long, root long")


def _union_find(edges: np.ndarray, seed: int) -> pa.RecordBatch:
    """Run vectorized union-find: attach each root to its smallest neighbor, compress paths, and repeat."""
    endpoints = edges.ravel()
    _, first_indices, inverse_indices = np.unique(
        mix64(mix64(endpoints.view(np.uint64)) + np.uint64(seed)), True, True
    )
    nodes = endpoints[first_indices]
    pairs = inverse_indices.reshape(2, -1)
    root = np.arange(len(first_indices))
    while pairs.size:
        np.minimum.at(root, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(root, compressed := root[root]):
            root = compressed
        pairs = root[pairs]
        pairs = pairs[:, pairs[0] != pairs[1]]
    return pa.record_batch({"node": nodes, "root": nodes[root]})
