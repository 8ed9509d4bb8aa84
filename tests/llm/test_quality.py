import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from spoolway.llm import plans
from spoolway.llm.quality import RuleLearner, extract_tree_rules
from spoolway.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns


def fit_quality_rules(spark, rows, **options):
    labelled_df = with_conflicting_columns(
        spark.createDataFrame(rows, "text string, quality int")
    )
    return RuleLearner(**options).fit(
        labelled_df.withColumn("statistics", text_statistics(F.col("text")))
    )


def scores(spark, rules, texts):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts])
    )
    return [row.score for row in rules.score(docs_df).collect()]


def generate_corrupted_text(seed):
    """Generate a low-quality text that is symbol-heavy, repetitive or too short, depending on ``seed``."""
    return [
        generate_text(seed, 40).replace(" ", "### "),
        "buy " * (20 + seed),
        generate_text(seed, 2),
    ][seed % 3]


def test_small_rule_set_from_bounded_sample_generalizes_to_unseen_text(spark):
    rows = [(generate_text(seed, 30 + seed), 1) for seed in range(150)] + [
        (generate_corrupted_text(seed), 0) for seed in range(150)
    ]
    rules = fit_quality_rules(
        spark, [*rows, *rows[:5], (None, 0), ("x", None), ("y", 7)], max_examples=200
    )
    assert 0 < len(rules.describe()) < 60
    assert (
        min(
            scores(
                spark, rules, [generate_text("new", 60), generate_text("long", 150_000)]
            )
        )
        > 0.7
    )
    assert (
        max(
            scores(
                spark,
                rules,
                [generate_corrupted_text(seed) for seed in (1000, 1001, 1002)],
            )
        )
        < 0.3
    )
    assert (
        len(set(scores(spark, rules, [None, "", " \n", ""]))) == 1
        and scores(spark, rules, []) == []
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], 0.5), ([("a", 1)] * 3, 0.8), ([("a", 1), ("a", 0), ("a", 0)], 0.4)],
)
def test_uninformative_training_data_falls_back_to_base_rate(spark, rows, expected):
    assert scores(
        spark, fit_quality_rules(spark, rows), ["any", None]
    ) == pytest.approx([expected] * 2)


def test_extracts_one_rule_per_tree_node():
    tree = """
     If (feature 0 <= 5.0)
      If (feature 0 <= 1.0E-4)
      Else (feature 0 > 1.0E-4)
     Else (feature 0 > 5.0)
    """
    rules = [[condition[1:] for condition in rule] for rule in extract_tree_rules(tree)]
    assert rules == [[("<=", 5)], [("<=", 1e-4)], [("<=", 5), (">", 1e-4)], [(">", 5)]]


def test_computes_statistics_over_full_text(spark):
    stats_df = make_documents_df(
        spark, [(1, "Aé aé!\n#1 b b.\n\n#1 b b.\nc c"), (2, None)]
    ).select(text_statistics(F.col("text")))
    text_stats, null_stats = (row[0] for row in stats_df.collect())
    assert text_stats == pytest.approx(
        (10, 1.7, 2.5, 0.6, 0.1, 0.25, 1 / 17, 2 / 17, 2 / 17, 0.2, 0.1, 0.2)
    )
    assert null_stats.asDict() == dict.fromkeys(STATISTICS, 0)


def test_plan_is_accurate_on_held_out_labels_without_leakage(
    spark, corpus_dir, tmp_path
):
    labels_df = plans.read_table(spark, corpus_dir, "labels")
    flipped_quality = F.expr("IF(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality)")
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{corpus_dir}/documents.parquet")
    rows, flipped_rows = (
        sorted(plans.quality_scores(spark, path).collect())
        for path in (corpus_dir, str(tmp_path))
    )
    true_labels = dict(labels_df.select("doc_id", "quality").collect())
    assert [row.score for row in rows] == pytest.approx(
        [row.score for row in flipped_rows]
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [
                row.predicted == true_labels[row.doc_id]
                for row in rows
                if row.held_out and row.doc_id in true_labels
            ]
        )
        > 0.9
    )
