"""Predefined pipelines that run the corpus operators over the full tables in a data directory.

The directory holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text) as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spoolway.folders import pinned
from spoolway.llm.chats import format_chats
from spoolway.llm.cross_polytope import CrossPolytopeSearch
from spoolway.llm.exact_search import MTreeSearch
from spoolway.llm.language import LanguageModel
from spoolway.llm.packing import pack_documents
from spoolway.llm.pii import RECOGNIZERS, detect_pii
from spoolway.llm.quality import RuleLearner
from spoolway.llm.simhash import SimHash
from spoolway.llm.substrings import SubstringDedup
from spoolway.llm.text_statistics import text_statistics
from spoolway.llm.tokenizer import PieceTokenizer

GOOD_QUALITY_THRESHOLD = 0.7

# DuckDB equivalent of ``exact_neighbours``, assuming vectors of equal dimension with unique ids.
EXACT_NEIGHBOURS_SQL = """
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS steps
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT asking.vec_id AS query_id, other.vec_id, list_dot_product(asking.steps, other.steps)::BIGINT AS score
    FROM usable asking JOIN usable other ON asking.vec_id <> other.vec_id
    WHERE asking.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""

# Reference SQL for the texts from ``chat_transcripts``, assuming single-part conversations that quote no ChatML marker.
CHAT_TRANSCRIPTS_SQL = """
WITH said AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations
    WHERE conv_id IS NOT NULL
), placed AS (
    SELECT *, sum(length(role) + length(text) + 24)
        OVER (PARTITION BY conv_id ORDER BY turn NULLS FIRST, role, sha256(text)) AS reach
    FROM said
), rendered AS (
    SELECT conv_id, 0::BIGINT AS part, count(*)::INT AS n_turns,
        string_agg('<|im_start|>' || role || chr(10) || text || '<|im_end|>' || chr(10), '' ORDER BY reach) AS text,
        coalesce(list({'start': (reach - length(text) - 11)::INT, 'end': (reach - 1)::INT} ORDER BY reach)
            FILTER (role = 'assistant'), []) AS loss_spans
    FROM placed
    GROUP BY conv_id
)
SELECT * FROM rendered own
WHERE NOT EXISTS (
    SELECT 1 FROM rendered other
    WHERE starts_with(other.text, own.text) AND (other.n_turns > own.n_turns OR other.conv_id < own.conv_id)
)
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_tokenizer(
    spark: SparkSession, model_path: str | None = None
) -> PieceTokenizer:
    """Load a tokenizer from a model file, defaulting to the 32,000-piece model in ``TOKENIZER_DIR``."""
    return PieceTokenizer(
        spark,
        model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages that duplicate an earlier document, and report the removed spans."""
    deduplicated = SubstringDedup().apply(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    removed_chars = F.aggregate(
        "removed", F.lit(0), lambda total, span: total + span["end"] - span["start"]
    )
    return deduplicated.select(
        "doc_id", "text", "removed", removed_chars.cast("long").alias("removed_chars")
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours of every twentieth embedding, by inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return CrossPolytopeSearch(k=20).search(
        embeddings, embeddings.where("vec_id % 20 = 0")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, using rules trained without the 25% holdout's labels."""
    docs = read_table(spark, data_dir, "documents")
    doc_stats = pinned(
        docs.select("doc_id", text_statistics(F.col("text")).alias("statistics"))
    )
    held_out = _in_fold(4, 2)
    labels = (
        read_table(spark, data_dir, "labels")
        .where(~held_out)
        .select("doc_id", "quality")
        .distinct()
    )
    model = RuleLearner().fit(doc_stats.join(labels, "doc_id"))
    scored = doc_stats.select(
        "doc_id",
        held_out.alias("held_out"),
        model.probability("statistics").alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= GOOD_QUALITY_THRESHOLD).cast("int")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id among its near duplicates."""
    groups = SimHash(shingle_words=3, max_distance=3).groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count per base PII kind, a digest of its base spans, and a list of all its spans."""

    def format_spans(spans_col: str) -> Column:
        entries = F.transform(
            spans_col,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("base", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    detections = detect_pii(read_table(spark, data_dir, "documents"))
    return detections.select(
        "doc_id", "spans", F.filter("spans", lambda span: span["base"]).alias("base")
    ).select(
        "doc_id",
        *(
            count_spans(recognizer.kind)
            for recognizer in RECOGNIZERS
            if recognizer.base
        ),
        F.sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 20 inner products for every twentieth embedding, with components quantized to 1/64."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return MTreeSearch(k=20, scale=64).search(
        embeddings, embeddings.where("vec_id % 20 = 0")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a model trained without the 20% holdout."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _in_fold(5, 0).alias("held_out")
    )
    model = LanguageModel.fit(docs.where("NOT held_out"))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML with assistant loss spans, dropping duplicates and prefixes of longer ones."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def piece_segmentations(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's four best segmentations and whether the best one decodes back to the original text."""
    encoded = load_tokenizer(spark, model_path).encode(
        F.col("text"), n_best=4, verify=True
    )
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", encoded.alias("encoded")
    )
    return docs.select(
        "doc_id", F.array_size("encoded.ids").alias("n_tokens"), "encoded.*"
    )


def packed_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's placements in 2,048-token sequences, with no repeated source or text in a sequence."""
    return pack_documents(
        read_table(spark, data_dir, "documents"),
        load_tokenizer(spark, model_path).standard_count,
    )


def _in_fold(n_folds: int, fold: int) -> Column:
    """Check whether a document belongs to the given fold. Documents with a null id belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
