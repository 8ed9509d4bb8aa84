"""Near-duplicate document detection with SimHash and deletion-variant signatures.

If two fingerprints differ in at most d bits and are split into d // 2 + 1 segments, at least one segment
differs in at most one bit. Each segment value is indexed by its variants with one bit replaced by a wildcard,
so an equi-join on the variants finds values that are one bit apart. Fingerprints with equal or neighbouring
segment values are then verified by exact Hamming distance. There are no false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoolway.folders import pinned
from spoolway.llm.support.arrays import make_text_udf
from spoolway.llm.support.buckets import Buckets
from spoolway.llm.support.frames import (
    limit_text_batch_size,
    salted_join_groups,
    dedup_priority,
    materialize_with_cleanup,
    split_by_candidate_keys,
    temp_column_name,
)

_SEED = 42
# The largest batch whose per-bit counts fit in 16-bit counters.
_SHINGLES_PER_BATCH = 65_535


@dataclass(frozen=True)
class SimHash:
    """Matches documents whose 64-bit word-shingle fingerprints differ in at most ``max_distance`` bits.

    Text is tokenized on ASCII whitespace, and only A to Z are lowercased. A text shorter than one shingle
    is treated as a single shingle. Null, empty and blank texts get fingerprint 0 and are matched like any
    other. Long texts are never truncated.
    """

    shingle_words: int = 3
    max_distance: int = 3
    id_col: str = "doc_id"
    text_col: str = "text"

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance < 64:
            raise ValueError(
                "a shingle needs a word, and the distance must lie between 0 and 63"
            )

    def fingerprint(self) -> Column:
        """Compute the fingerprint as a bitwise majority vote over the shingles' XXH64 hashes; ties give 0."""
        shingle_words = self.shingle_words

        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    _fingerprint(text or b"", shingle_words)
                    for text in texts.to_pylist()
                ],
                pa.int64(),
            )

        return make_text_udf(compute_fingerprints, "long")(
            F.col(self.text_col).cast("binary")
        )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return the id, ``fingerprint`` and ``component_id`` of every row, including duplicate rows.

        ``component_id`` is the smallest id in the row's connected component, or null if all its ids are null.
        Other columns are ignored.
        """
        limit_text_batch_size(docs.sparkSession)
        fingerprints = docs.select(
            F.col(self.id_col).alias("claim"), self.fingerprint().alias("fingerprint")
        )
        grouped = materialize_with_cleanup(
            docs.sparkSession, lambda: self._with_first_claim(fingerprints)
        )
        return grouped.select(
            F.col("claim").alias(self.id_col),
            "fingerprint",
            F.col("first").alias("component_id"),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each group, preserving all columns.

        Null ids sort last, ties are broken by row hash, and identical rows are kept only once.
        """
        priority_cols = {
            temp_column_name(): dedup_priority(self.id_col),
            temp_column_name(): _row_hash(docs),
        }
        (rank_col, hash_col), keep_col = priority_cols, temp_column_name()
        limit_text_batch_size(docs.sparkSession)
        fingerprints = docs.select(
            F.struct(*priority_cols.values()).alias("claim"),
            self.fingerprint().alias("fingerprint"),
        )
        duplicates = materialize_with_cleanup(
            docs.sparkSession, lambda: self._contested(fingerprints)
        ).toDF(rank_col, hash_col, keep_col)
        candidates, unique_docs = split_by_candidate_keys(
            docs.withColumns(priority_cols),
            F.col(hash_col),
            duplicates.select(hash_col),
        )
        deduplicated = candidates.dropDuplicates([*priority_cols]).join(
            duplicates.where(~F.col(keep_col)), [*priority_cols], "left_anti"
        )
        return unique_docs.drop(*priority_cols).union(deduplicated.drop(*priority_cols))

    def components(self, fingerprints: DataFrame) -> DataFrame:
        """Given distinct fingerprints in ``node``, return ``node`` and ``component`` for those with a match."""
        max_distance = self.max_distance

        def is_similar(values: pa.Array) -> np.ndarray:
            bits = values.to_numpy().view(np.uint64)
            return np.bitwise_count(bits[:, None] ^ bits) <= max_distance

        return Buckets(pinned(self._postings(fingerprints))).components(is_similar)

    def _contested(self, fingerprints: DataFrame) -> DataFrame:
        """Return the priority keys of dropped or repeated rows; ``stays`` is true if one copy should be kept."""
        key_counts = (
            self._with_first_claim(fingerprints)
            .groupBy("claim", F.expr("claim = first AS stays"))
            .count()
        )
        return key_counts.where("count > 1 OR NOT stays").select("claim.*", "stays")

    def _with_first_claim(self, fingerprints: DataFrame) -> DataFrame:
        fingerprints = pinned(
            fingerprints.withColumn("row", F.monotonically_increasing_id())
        )
        nodes = pinned(self._classes(fingerprints))
        min_keys = nodes.groupBy("component").agg(
            F.min("claim").alias("first"), F.count("*").alias("size")
        )
        min_keys = salted_join_groups(nodes, min_keys, "component", "node")
        min_keys = min_keys.selectExpr("node AS fingerprint", "copies AS size", "first")
        return salted_join_groups(fingerprints, min_keys, "fingerprint", "row").drop(
            "row"
        )

    def _classes(self, fingerprints: DataFrame) -> DataFrame:
        """Return one row per fingerprint (``node``) with its count (``copies``), minimum ``claim`` and ``component``."""
        aggregates = F.count("*").alias("copies"), F.min("claim").alias("claim")
        nodes = pinned(
            fingerprints.groupBy(F.col("fingerprint").alias("node")).agg(*aggregates)
        )
        labelled = nodes.join(self.components(nodes), "node", "left")
        return labelled.withColumn("component", F.coalesce("component", "node"))

    def _postings(self, fingerprints: DataFrame) -> DataFrame:
        """Assign fingerprints to the same bucket if one of their segments differs in at most one bit.

        Variants are generated from distinct segment values, so each signature has at most one row on either
        side of the join, no matter how many documents share the segment.
        """
        num_segments = self.max_distance // 2 + 1
        bit_ranges = pairwise(
            64 * index // num_segments for index in range(num_segments + 1)
        )
        segment_exprs = [
            f"({low} AS low, {high} AS high, node & {_bit_mask_sql(low, high)} AS value)"
            for low, high in bit_ranges
        ]
        segments = fingerprints.selectExpr(
            "node", f"inline(array({', '.join(segment_exprs)}))"
        )
        value_counts = pinned(
            segments.groupBy("low", "high", "value").agg(F.count("*").alias("size"))
        )

        variants = value_counts.withColumn(
            "bit", F.expr("explode(sequence(low, high - 1))")
        )
        variants = variants.withColumn(
            "signature", F.expr("value | shiftleft(1L, bit)")
        )
        ones = variants.where("value = signature").selectExpr(
            "bit", "signature", "low", "size AS ones"
        )
        zeros = variants.where("value <> signature").selectExpr(
            "bit", "signature", "size AS zeros"
        )
        unpivot_expr = "stack(2, signature, ones, signature ^ shiftleft(1L, bit), zeros) AS (value, size)"
        matches = ones.join(zeros.hint("merge"), ["bit", "signature"])
        near_matches = matches.selectExpr(
            "xxhash64(bit, signature) AS bucket", "low", unpivot_expr
        )
        exact_matches = value_counts.where("size > 1").selectExpr(
            "xxhash64(low, high, value) AS bucket", "low", "value", "size"
        )

        join_key = F.xxhash64("low", "value").alias("segment")
        aggregates = F.collect_list("bucket").alias("buckets"), F.max("size").alias(
            "size"
        )
        segment_buckets = (
            near_matches.unionByName(exact_matches).groupBy(join_key).agg(*aggregates)
        )
        postings = salted_join_groups(
            segments.select("node", join_key), segment_buckets, "segment", "node"
        )
        return postings.select(
            F.explode("buckets").alias("bucket"), "node", F.lit(1).alias("weight")
        )


def _bit_mask_sql(low: int, high: int) -> str:
    return f"shiftleft(shiftrightunsigned(-1L, {64 - (high - low)}), {low})"


def _row_hash(docs: DataFrame) -> Column:
    """Hash all columns. Spark cannot hash maps or variants, so rows containing them are cast to string first."""
    is_hashable = not any(
        "map<" in dtype or "variant" in dtype for _, dtype in docs.dtypes
    )
    return F.xxhash64(F.struct("*") if is_hashable else F.struct("*").cast("string"))


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )
