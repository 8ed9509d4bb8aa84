"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage writes Parquet that the next stage reads back, so an executor failure recomputes at most one stage.
All stages but the last preserve their input columns and keep ``n_chars`` in sync with the text. Every stage
handles empty input, nulls, duplicate rows and extra columns; see its operator's docstring for details.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spoolway.folders import Folder, workspace
from spoolway.llm.language import LanguageModel, has_letter
from spoolway.llm.packing import pack_documents
from spoolway.llm.pii import mask_pii
from spoolway.llm.plans import load_tokenizer, read_table
from spoolway.llm.simhash import SimHash
from spoolway.llm.substrings import SubstringDedup
from spoolway.llm.support.frames import temp_column_name
from spoolway.session import build_session

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that match none of the corpus languages, and fill in missing ``lang`` values.

    The model is trained on documents labeled with a ``lang``. Texts that are null, contain no letters or score
    below ``MIN_LANGUAGE_SCORE`` are dropped. If no document is labeled, all texts containing a letter are kept.
    """
    model = LanguageModel.fit(docs)
    if not model.languages:
        return docs.where(has_letter(F.col("text")))
    lang_col = temp_column_name()
    score_col = temp_column_name()
    accepted_df = model.predict(docs, lang_col=lang_col, score_col=score_col).where(
        F.col(score_col) >= MIN_LANGUAGE_SCORE
    )
    return accepted_df.withColumn("lang", F.coalesce("lang", lang_col)).drop(
        lang_col, score_col
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping one row, with the smallest id, per group of near duplicates."""
    return SimHash(shingle_words=3, max_distance=3).deduplicate(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove paragraphs and passages that appear in an earlier document, dropping any document this empties."""
    removed_col = temp_column_name()
    deduped_df = SubstringDedup().apply(docs, removed_col)
    return _with_char_count(
        deduped_df.where((F.size(removed_col) == 0) | (F.col("text") != "")).drop(
            removed_col
        )
    )


def mask_private_details(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``<EMAIL>``. No rows are dropped."""
    return _with_char_count(mask_pii(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into 2,048-token sequences, one row per chunk. Null and empty texts produce no rows."""
    return pack_documents(docs, load_tokenizer(spark).standard_count)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("pii", mask_private_details),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in a data folder and return the final stage's output.

    Each output is saved under its stage name in ``output_dir``, which defaults to a new folder in shared storage.
    The cleaned texts that the packing output refers to are in the ``pii`` table.
    """
    out = Folder(spark, output_dir) if output_dir else Folder.fresh(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with workspace(spark):
            docs = out.save(name, stage(spark, docs, sf_dir))
    return docs


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a corpus."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="where each stage leaves its table")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)


if __name__ == "__main__":
    main()
