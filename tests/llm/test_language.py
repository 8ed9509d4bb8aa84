import zlib

import numpy as np
import pyarrow as pa
import pytest

from spoolway.llm import plans
from spoolway.llm.language import LanguageModel, NgramHasher
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    with_conflicting_columns,
)

TRAINING_ROWS = [
    ("the weather is fine and the children are playing with their friends", "en"),
    ("das Wetter ist schön und die Kinder spielen mit ihren Freunden", "de"),
    ("das Wetter ist schön und die Kinder spielen mit ihren Freunden", "de"),
    ("погода хорошая и дети играют со своими друзьями", "ru"),
    ("no language is given", None),
    (None, "xx"),
    ("123", "yy"),
]


def fit_language_model(spark, rows, **options):
    return LanguageModel.fit(
        with_conflicting_columns(
            spark.createDataFrame(rows, "text string, lang string")
        ),
        **options,
    )


def predict_languages(spark, model, texts):
    predictions_df = model.predict(
        with_conflicting_columns(
            make_documents_df(spark, [(None, text) for text in texts])
        )
    )
    assert predictions_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "lang_pred",
    ]
    return [(row.lang_pred, row.score) for row in predictions_df.collect()]


def test_predicts_language_for_edge_case_texts(spark, crowded_spark):
    model = fit_language_model(spark, TRAINING_ROWS)
    mostly_german = "the children " * 1000 + "die Kinder " * 300_000
    texts = [
        None,
        "",
        " 12 … 😀",
        "THE CHILDREN!",
        "SCHÖN",
        "ДЕТИ",
        "ДЕТИ",
        mostly_german,
        "天気がいい",
    ]
    predictions = predict_languages(spark, model, texts)
    assert (
        model.languages == ["de", "en", "ru"] and predictions[:3] == [("und", 0.0)] * 3
    )
    assert [lang for lang, score in predictions if 0.5 < score <= 1] == [
        "en",
        "de",
        "ru",
        "ru",
        "de",
    ]
    assert predictions[-1][0] in model.languages and predictions[-1][1] < 0.1
    assert (
        predict_languages(crowded_spark, model, [None] * 40 + texts[3:7])[40:]
        == predictions[3:7]
    )
    assert predict_languages(spark, model, []) == []


def test_ties_resolve_to_first_language_and_empty_model_predicts_undetermined(spark):
    assert predict_languages(
        spark, fit_language_model(spark, [("same", "b"), ("same", "a")]), ["same"]
    ) == [("a", 0.5)]
    assert predict_languages(spark, fit_language_model(spark, []), ["text"]) == [
        ("und", 0.0)
    ]


def test_fit_counts_all_languages_and_raises_above_max_languages(crowded_spark):
    rows = [(chr(0x4E00 + i % 40) * 3, f"l{i % 40:02}") for i in range(200)]
    model = fit_language_model(crowded_spark, rows, ngrams=NgramHasher(size=1 << 14))
    assert np.allclose(model.log_priors, np.log(5))
    assert [
        lang
        for lang, _ in predict_languages(
            crowded_spark, model, [text for text, _ in rows]
        )
    ] == [lang for _, lang in rows]
    with pytest.raises(ValueError, match="more than 10"):
        fit_language_model(crowded_spark, rows, max_languages=10)


def test_ngrams_do_not_cross_word_boundaries():
    counts = NgramHasher(longest=3).counts(pa.array(["Ab, ab", "b"]))
    expected = {
        "a": 2,
        "b": 3,
        " a": 2,
        "ab": 2,
        "b ": 3,
        " b": 1,
        " ab": 2,
        "ab ": 2,
        " b ": 1,
    }
    assert sorted(counts[counts > 0]) == sorted(expected.values())


def test_plan_is_accurate_on_held_out_documents(spark, corpus_dir):
    true_labels = dict(
        plans.read_table(spark, corpus_dir, "documents")
        .select("doc_id", "lang")
        .collect()
    )
    rows = plans.document_languages(spark, corpus_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        key: zlib.crc32(b"%d" % key) % 5 == 0 for key in true_labels
    }
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )
