"""Compute connected components of verified matches in hash buckets, without materializing candidate pairs.

Each bucket is partitioned into blocks of bounded size, and each block is verified in memory. This first pass
connects nearly all of a large near-duplicate cluster. A second pass compares the nodes outside a bucket's
largest component with the whole bucket, block by block. Only pairs already known to be connected are
skipped, so the components are the same as if every pair sharing a bucket had been compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoolway.folders import save_with_metrics, pinned
from spoolway.llm.support.frames import salted_join_groups
from spoolway.operators.components import connected_components, relabel_components
from spoolway.settings import Setting

# Target total weight of a block of bucket members that are compared in memory.
BLOCK_SIZE = Setting("spark.spoolway.llm.blockSize", 1024)

type Verifier = Callable[[pa.Array], np.ndarray]


class Buckets:
    """Hash buckets with at least two nodes, built from postings of ``bucket``, ``node`` and ``weight``.

    The weight is 1 when the node itself is the payload, and otherwise grows with payload size. Buckets with
    identical members, such as the bands of one near-duplicate pair, are deduplicated.
    """

    def __init__(self, postings: DataFrame):
        self._block_size = BLOCK_SIZE.get(postings.sparkSession)
        members_hash = F.bit_xor(F.xxhash64("node")).alias("roster")
        shared_buckets = (
            postings.groupBy("bucket")
            .agg(
                F.count("*").alias("size"),
                self._blocks_for(F.sum("weight")).alias("blocks"),
                members_hash,
            )
            .where("size > 1")
            .groupBy("roster", "size", "blocks")
            .agg(F.min("bucket").alias("bucket"))
            .drop("roster")
        )
        members = salted_join_groups(
            postings, shared_buckets, "bucket", "node", is_sparse=True
        ).withColumn("block", _node_salt("blocks"))
        self._members, self._in_split_buckets = save_with_metrics(
            members, "count_if(blocks > 1)"
        )

    def nodes(self) -> DataFrame:
        """Return the nodes that have a candidate match and therefore need a payload."""
        return self._members.select("node").distinct()

    def components(
        self, verifier: Verifier, payloads: DataFrame | None = None
    ) -> DataFrame:
        """Return ``node`` and ``component`` for each node with at least one verified match.

        ``verifier`` maps an array of payloads to a square boolean similarity matrix. ``payloads`` has the
        columns ``node`` and ``payload``; if omitted, the node itself is used as the payload.
        """
        blocks = self._members.select(
            "bucket",
            "block",
            F.lit(0).alias("visit"),
            "node",
            F.col("node").alias("label"),
        )
        labels = _verified_components(blocks, payloads, verifier)
        if not self._in_split_buckets:
            return labels
        labels = pinned(labels)
        cross_block_groups = self._stray_visits(labels)
        if cross_block_groups is None:
            return labels
        merges = pinned(_verified_components(cross_block_groups, payloads, verifier))
        return relabel_components(labels, merges).unionByName(
            merges.join(labels, "node", "left_anti")
        )

    def _stray_visits(self, labels: DataFrame) -> DataFrame | None:
        """Pair each block of nodes outside a bucket's largest component with every block of that bucket.

        Return None if there are no such nodes.
        """
        members = self._members.where("blocks > 1").join(labels, "node", "left")
        members = pinned(
            members.withColumn("label", F.coalesce("component", "node")).drop(
                "component"
            )
        )
        num_probe_blocks = self._blocks_for(F.sum("weight") - F.max("weight")).alias(
            "visits"
        )
        unresolved_blocks, num_unresolved = save_with_metrics(
            members.groupBy("bucket", "blocks", "label")
            .agg(F.sum("weight").alias("weight"))
            .groupBy("bucket", "blocks")
            .agg(F.max_by("label", "weight").alias("largest"), num_probe_blocks)
            .where("visits > 0")
            .selectExpr(
                "bucket",
                "largest",
                "visits",
                "explode(sequence(0L, blocks - 1)) AS block",
            ),
            "count(*)",
        )
        if not num_unresolved:
            return None
        probe_block = F.when(F.col("label") != F.col("largest"), _node_salt("visits"))
        own_block_targets = F.expr(
            "transform(sequence(0L, visits - 1), at -> named_struct('to', block, 'visit', at))"
        )
        other_blocks = "filter(sequence(0L, IF(own IS NULL, 0, blocks - 1)), at -> at <> block AND own IS NOT NULL)"
        other_block_targets = F.expr(
            f"transform({other_blocks}, at -> named_struct('to', at, 'visit', own))"
        )
        return (
            members.join(unresolved_blocks, ["bucket", "block"])
            .withColumn("own", probe_block)
            .select(
                "bucket",
                "node",
                "label",
                F.inline(F.concat(own_block_targets, other_block_targets)),
            )
            .withColumnRenamed("to", "block")
        )

    def _blocks_for(self, weight: Column) -> Column:
        return F.ceil(weight / self._block_size)


def _node_salt(num_salts_col: str) -> Column:
    return F.pmod(F.xxhash64("node", "bucket"), num_salts_col)


def _verified_components(
    members: DataFrame, payloads: DataFrame | None, verifier: Verifier
) -> DataFrame:
    """Compare the members of each (bucket, block, visit) group and connect the labels of matching pairs."""
    with_payloads = (
        members.withColumn("payload", F.col("node"))
        if payloads is None
        else members.join(payloads, "node")
    )
    group_keys = ["bucket", "block", "visit"]
    groups = (
        with_payloads.repartition(*group_keys)
        .groupBy(group_keys)
        .agg(F.collect_list(F.struct("label", "payload")))
    )

    def find_edges(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        labels, batch_payloads = batch[0].values.flatten()
        labels = labels.to_numpy()
        for start, end in pairwise(batch[0].offsets.to_pylist()):
            group_labels = labels[start:end]
            yield group_labels[
                np.array(
                    np.nonzero(
                        verifier(batch_payloads[start:end])
                        & (group_labels[:, None] < group_labels)
                    )
                )
            ]

    return connected_components(groups.drop(*group_keys), find_edges)
