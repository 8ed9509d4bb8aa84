"""Tests for the corpus pipeline. The documents and the email address in them are synthetic."""

import pyarrow as pa
import pytest

import corpus_pipeline
from spoolway.folders import Folder
from spoolway.llm.support.frames import limit_text_batch_size
from tests.llm.corpus import generate_text, with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run(spark, tmp_path, rows):
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    stage_dfs = [
        Folder(spark, f"{tmp_path}/out").load(name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    return [df.orderBy("doc_id").collect() for df in (*stage_dfs, packed_df)]


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    passage, clean, head, tail = (
        generate_text(name, 80) for name in ("passage", "clean", "head", "tail")
    )
    original = f"{generate_text(1, 200)} {passage}"
    rows = [
        (None, generate_text("no id", 20), "en", None, None),
        (1, original, "en", "a", 0),
        (2, original.replace(" ", "  "), "en", "a", 0),
        (3, f"{head} {passage} {tail} ann@mail.example", None, "b", 0),
        *[(4, clean, "en", "c", len(clean))] * 2,
        *[
            (5, None, "en", "a", 0),
            (6, "", "en", "a", 0),
            (7, "12 34", "en", "a", 5),
            (8, "天気がいい", None, "a", 5),
        ],
        (9, passage, "en", "a", 0),
    ]
    stages = run(spark, tmp_path, rows)
    expected_ids = [
        [None, 1, 2, 3, 4, 4, 9],
        [None, 1, 3, 4, 9],
        *[[None, 1, 3, 4]] * 3,
    ]
    assert [[row.doc_id for row in stage] for stage in stages] == expected_ids
    assert [row.text for row in stages[3][1:]] == [
        original,
        f"{head} {tail} <EMAIL>",
        clean,
    ]
    assert all(
        row.lang == "en" and row.n_chars == len(row.text) and row.score == "score"
        for row in stages[3]
    )


@pytest.mark.parametrize("rows", [[], [(1, "no label", None, None, None)]])
def test_empty_or_unlabelled_corpus_passes_through(spark, tmp_path, rows):
    assert [len(stage) for stage in run(spark, tmp_path, rows)] == [len(rows)] * 5


@pytest.mark.parametrize(
    "name", ["language_id", "simhash_near_dedup", "substring_dedup", "best_fit_packing"]
)
def test_python_stages_limit_arrow_batch_size(spark, name):
    session = spark.newSession()
    dict(corpus_pipeline.STAGES)[name](
        session, session.createDataFrame([(1, "text", "en", "a", 4)], SCHEMA), ""
    )

    def measure_batches(batches):
        return (
            pa.record_batch({"rows": [batch.num_rows], "size": [batch.nbytes]})
            for batch in batches
        )

    texts_df = session.range(0, 3000, 1, 1).selectExpr(
        "repeat('word ', 1000) || id AS text"
    )
    batch_stats = texts_df.mapInArrow(measure_batches, "rows long, size long").collect()
    assert (
        sum(n_rows for n_rows, _ in batch_stats) == 3000
        and max(n_bytes for _, n_bytes in batch_stats) < 3 << 20
    )


def test_preserves_explicitly_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.columnarReaderBatchSize", 1000)
    limit_text_batch_size(session)
    assert session.conf.get("spark.sql.parquet.columnarReaderBatchSize") == "1000"
