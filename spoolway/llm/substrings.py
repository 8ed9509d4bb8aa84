"""Substring deduplication with paragraph-level MinHash banding.

Each distinct paragraph gets MinHash band keys. Colliding paragraphs are verified by exact Jaccard
similarity and clustered into connected components. Each component is kept only in its first document.

Paragraph matching misses passages that are quoted inside a longer paragraph or span several short ones.
To catch these, every sliding window of ``min_words`` words is also treated as a paragraph, with a single
band of one min-hash. Identical windows always collide and are verified by their content.

Each text is sketched once, and only colliding spans are hashed in full. Apart from the texts themselves,
the shuffle volume is therefore a small multiple of the amount of duplicated content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoolway.folders import Scratch, pinned
from spoolway.llm import passages
from spoolway.llm.minhash import Banding, jaccard_matrix
from spoolway.llm.support.buckets import Buckets
from spoolway.llm.support.frames import (
    limit_text_batch_size,
    salted_join_groups,
    dedup_priority,
    materialize_with_cleanup,
    split_by_candidate_keys,
    temp_column_name,
    with_derived,
)

# Texts are keyed by both document and content hash, since ids may be duplicated or null.
_TEXT_KEYS = ["owner", "text_hash"]
_SPAN_COLUMNS = [*_TEXT_KEYS, "start", "end"]
# The weight of a paragraph's shingle set, used to split buckets into blocks.
_WEIGHT_SQL = "6 + (end - start) DIV 250 AS weight"


@dataclass(frozen=True)
class SubstringDedup:
    """Removes passages that already appear in a document with a smaller id.

    A duplicate is either a line of at least ``min_words`` words whose shingles match an earlier document's
    line at ``similarity`` or above, directly or transitively, or an exact match of ``min_words`` consecutive
    words. Lines exactly at the threshold collide with probability ``recall``, and the probability rises with
    similarity. Text is tokenized on ASCII whitespace, and only A to Z are lowercased. Shingles and windows
    are compared by 64-bit hashes.

    Shorter duplicates are kept, as are duplicates within the first document that contains them. Rows with
    the same id form one document and are not deduplicated against each other, so identical rows get
    identical results. Rows with a null id form one document that sorts last. Null and empty texts are left
    unchanged. Long texts are never truncated.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.999
    max_hashes: int = 96
    id_col: str = "doc_id"
    text_col: str = "text"

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words <= self.min_words:
            raise ValueError(
                "a shingle needs a word, and cannot be longer than min_words"
            )

    @property
    def banding(self) -> Banding:
        return Banding.tuned(self.similarity, self.recall, self.max_hashes)

    def apply(self, docs: DataFrame, removed_col: str = "removed") -> DataFrame:
        """Return every row with duplicate passages removed and their code point ranges in ``removed_col``.

        An existing ``removed_col`` is overwritten; other columns pass through. Empty input gives empty output.
        """
        limit_text_batch_size(docs.sparkSession)
        text = F.col(self.text_col)
        match_col = temp_column_name()
        priority = dedup_priority(self.id_col)
        text_hash = F.xxhash64(text)
        texts = docs.select(
            priority.alias("owner"), text_hash.alias("text_hash"), text.alias("text")
        )
        duplicates = materialize_with_cleanup(
            docs.sparkSession, lambda: self._repeats(texts)
        )
        candidates, unchanged = split_by_candidate_keys(
            docs, text_hash, duplicates.select("text_hash")
        )
        join_condition = (priority == F.col(match_col)["owner"]) & (
            text_hash == F.col(match_col)["text_hash"]
        )
        joined = candidates.join(
            duplicates.select(F.struct("*").alias(match_col)), join_condition, "left"
        )
        spans = F.col(match_col)["spans"]
        empty_spans = F.array().cast(passages.SPANS_TYPE)

        def build_output_columns(result: Column) -> dict[str, Column]:
            return {
                self.text_col: F.coalesce(result["text"], text),
                removed_col: F.coalesce(result["removed"], empty_spans),
            }

        deduplicated = with_derived(
            joined,
            passages.remove_spans(F.when(spans.isNotNull(), text), spans),
            build_output_columns,
        ).drop(match_col)
        return deduplicated.union(unchanged.withColumn(removed_col, empty_spans))

    def _repeats(self, texts: DataFrame) -> DataFrame:
        """Return the word ranges (``spans``) to remove from each text that contains duplicates."""
        # The min-hash tables are the largest, so delete them before hashing the colliding spans in full.
        with Scratch(texts.sparkSession) as scratch:
            sketches = scratch.save("sketches", self._sketches(texts))
            full_text_spans = sketches.selectExpr(
                *_TEXT_KEYS, "0 AS start", "n_words AS end", "text_digest", "row"
            )
            exact_duplicates = pinned(
                _find_later_occurrences(full_text_spans, "text_digest", "row")
            )
            runs = pinned(
                _find_colliding_runs(sketches).join(
                    exact_duplicates, _TEXT_KEYS, "left_anti"
                )
            )

            paragraphs = sketches.select(*_TEXT_KEYS, "row", F.inline("paragraphs"))
            distinct = scratch.save("paragraphs", _deduplicate_paragraphs(paragraphs))
            buckets = Buckets(
                distinct.selectExpr("explode(bands) AS bucket", "node", _WEIGHT_SQL)
            )
            paragraphs, distinct = pinned(paragraphs.drop("bands")), pinned(
                distinct.drop("bands")
            )

        candidates = distinct.join(buckets.nodes(), "node").select(
            *_SPAN_COLUMNS, "node"
        )
        hashed = pinned(
            self._hashed(texts, candidates.unionByName(runs, allowMissingColumns=True))
        )
        shingle_sets = hashed.where("node IS NOT NULL").select(
            "node", F.array_distinct("hashes").alias("payload")
        )
        threshold = self.similarity
        components = buckets.components(
            lambda sets: jaccard_matrix(sets) >= threshold, shingle_sets
        )
        spans = exact_duplicates.unionByName(
            _find_duplicate_paragraphs(paragraphs, distinct, components)
        )
        spans = spans.unionByName(self._later_windows(hashed.where("node IS NULL")))
        return spans.groupBy(_TEXT_KEYS).agg(
            F.collect_set(F.struct("start", "end")).alias("spans")
        )

    def _sketches(self, texts: DataFrame) -> DataFrame:
        sketch = passages.sketch_text(
            F.col("text"), self.min_words, self.shingle_words, self.banding
        )
        return (
            texts.select(
                *_TEXT_KEYS,
                F.unhex(F.md5("text")).alias("text_digest"),
                sketch.alias("sketch"),
            )
            .select(
                *_TEXT_KEYS,
                "text_digest",
                "sketch.*",
                F.monotonically_increasing_id().alias("row"),
            )
            .where(F.col("n_words") >= self.min_words)
        )

    def _hashed(self, texts: DataFrame, spans: DataFrame) -> DataFrame:
        """Compute ``hashes``: shingle hashes for paragraphs (non-null ``node``) and window hashes for runs."""
        length = (
            F.when(F.col("node").isNull(), self.min_words)
            .otherwise(self.shingle_words)
            .alias("length")
        )
        spans_by_text = spans.groupBy(_TEXT_KEYS).agg(
            F.collect_set(F.struct("start", "end", length, "node")).alias("part")
        )
        spans_by_text = pinned(spans_by_text)
        texts, _ = split_by_candidate_keys(
            texts, F.col("text_hash"), spans_by_text.select("text_hash")
        )
        return (
            texts.join(spans_by_text, _TEXT_KEYS)
            .dropDuplicates(_TEXT_KEYS)
            .select(
                *_TEXT_KEYS,
                "part",
                passages.shingle_hashes(F.col("text"), F.col("part")).alias("hashes"),
            )
            .select(*_TEXT_KEYS, F.inline(F.arrays_zip("part", "hashes")))
            .select(*_TEXT_KEYS, "part.node", "part.start", "hashes")
        )

    def _later_windows(self, runs: DataFrame) -> DataFrame:
        """Find duplicate windows. Windows starting less than ``min_words`` apart overlap, so they are merged early."""
        windows = runs.select(
            *_TEXT_KEYS, "start", F.posexplode("hashes").alias("offset", "window")
        )
        windows = windows.withColumn("start", F.col("start") + F.col("offset")).drop(
            "offset"
        )
        duplicates = _find_later_occurrences(windows, "window", "text_hash")
        return (
            duplicates.groupBy(*_TEXT_KEYS, F.floor(F.col("start") / self.min_words))
            .agg(
                F.min("start").alias("start"),
                (F.max("start") + self.min_words).alias("end"),
            )
            .select(_SPAN_COLUMNS)
        )


def _find_later_occurrences(df: DataFrame, key: str, salt_by: str) -> DataFrame:
    """Return the rows whose ``key`` also appears in an earlier document."""
    aggregates = (
        F.min("owner").alias("keeper"),
        F.max("owner").alias("last"),
        F.count("*").alias("size"),
    )
    duplicate_keys = (
        df.groupBy(key).agg(*aggregates).where("keeper < last").drop("last")
    )
    return (
        salted_join_groups(df, duplicate_keys, key, salt_by)
        .where("owner > keeper")
        .drop(key, "keeper", "row")
    )


def _deduplicate_paragraphs(paragraphs: DataFrame) -> DataFrame:
    """Return one row per paragraph digest, with its first occurrence and a unique ``node`` id."""
    aggregates = (
        F.min(F.struct(*_SPAN_COLUMNS, "bands")).alias("first"),
        F.max("owner").alias("last"),
        F.count("*").alias("copies"),
    )
    distinct = paragraphs.groupBy("digest").agg(*aggregates)
    return distinct.select(
        "digest",
        "first.*",
        "last",
        "copies",
        F.monotonically_increasing_id().alias("node"),
    )


def _find_colliding_runs(sketches: DataFrame) -> DataFrame:
    """Return the runs of windows whose min-hash also appears in a different text."""
    runs = sketches.select(*_TEXT_KEYS, "row", F.inline("runs"))
    aggregates = (F.min("text_hash") < F.max("text_hash")).alias("is_shared"), F.count(
        "*"
    ).alias("size")
    shared_hashes = (
        runs.groupBy("min_hash").agg(*aggregates).where("is_shared").drop("is_shared")
    )
    return salted_join_groups(
        runs, shared_hashes, "min_hash", "row", is_sparse=True
    ).select(_SPAN_COLUMNS)


def _find_duplicate_paragraphs(
    paragraphs: DataFrame, distinct: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the paragraphs whose component first appears in an earlier document."""
    labelled = distinct.join(components, "node", "left").where(
        "component IS NOT NULL OR owner < last"
    )
    labelled = pinned(
        labelled.selectExpr(
            "digest", "owner", "copies", "coalesce(component, node) AS component"
        )
    )
    first_by_component = labelled.groupBy("component").agg(
        F.min("owner").alias("keeper"), F.count("*").alias("size")
    )
    first_by_digest = salted_join_groups(
        labelled, first_by_component, "component", "digest"
    ).selectExpr("digest", "keeper", "copies AS size")
    return (
        salted_join_groups(paragraphs, first_by_digest, "digest", "row")
        .where("owner > keeper")
        .select(_SPAN_COLUMNS)
    )
