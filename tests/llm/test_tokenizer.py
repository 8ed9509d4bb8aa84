import heapq
import random
from functools import cache

import pytest
import sentencepiece
from pyspark.sql import functions as F

from spoolway.llm import plans
from spoolway.llm.tokenizer import PieceTokenizer, expand_segmentations
from tests.llm.corpus import (
    make_documents_df,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces \r\n",
    "a▁b",
    "<s><0x41></s>",
    "\0\ufeff𝒳 梦😀",
    "same",
    "same",
    "ab" * 3000,
]


@pytest.fixture(scope="module")
def tokenizer(spark, model_path):
    return PieceTokenizer(spark, model_path)


@pytest.fixture(scope="module")
def model(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


def brute_force_top_scores(model, text, count):
    """Return the top `count` segmentation scores for a text by recursively trying every prefix piece."""

    @cache
    def get_top_scores(suffix):
        prefixes = [
            (model.piece_to_id(suffix[:length]), length)
            for length in range(1, len(suffix) + 1)
        ]
        scores = (
            model.get_score(piece_id) + tail_score
            for piece_id, length in prefixes
            if piece_id
            for tail_score in get_top_scores(suffix[length:])
        )
        return heapq.nlargest(count, scores) if suffix else [0.0]

    return get_top_scores("▁" + text.replace(" ", "▁"))


def get_n_best_segmentations(spark, tokenizer, texts, count):
    encoded_col = tokenizer.encode(F.col("text"), count).alias("encoded")
    df = make_documents_df(spark, list(enumerate(texts))).select(encoded_col)
    return [
        row[0] for row in df.select(expand_segmentations(F.col("encoded"))).collect()
    ]


@pytest.mark.parametrize("count", [1, 2, 12])
def test_n_best_segmentations_match_brute_force(spark, tokenizer, model, count):
    rng = random.Random(count)
    fragments = [
        "the",
        "re",
        "ing",
        "inter",
        "national",
        "é",
        " ",
        "   ",
        ",",
        "7",
        "x",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(300)]
    for text, segmentations in zip(
        texts, get_n_best_segmentations(spark, tokenizer, texts, count)
    ):
        assert [
            segmentation.score for segmentation in segmentations
        ] == brute_force_top_scores(model, text, count)
        assert len({tuple(segmentation.ids) for segmentation in segmentations}) == len(
            segmentations
        )
        assert all(
            model.decode(ids) == text and sum(map(model.get_score, ids)) == score
            for score, ids in segmentations
        )


def test_segmentations_of_edge_case_texts_round_trip(spark, tokenizer, model):
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark,
            [(None, text) for text in [*EDGE_CASE_TEXTS, generate_text(0, 100_000)]],
        )
    )
    text = F.col("text")
    encoded_df = docs_df.select(
        text, tokenizer.encode(text, 3).alias("of"), tokenizer.count(text).alias("n")
    )
    best_token_count = F.array_size("of.ids").alias("best")
    segmentations_df = encoded_df.select(
        text, "n", best_token_count, F.inline_outer(expand_segmentations(F.col("of")))
    )
    rows = segmentations_df.withColumn(
        "decoded", tokenizer.decode(F.col("ids"))
    ).collect()
    assert all(row.decoded == row.text and row.n == row.best for row in rows)
    assert all(model.decode(row.ids) == row.text for row in rows if row.text)
    assert [row.ids for row in rows if not row.text] == [None, []]
    assert docs_df.limit(0).select(tokenizer.encode(F.col("text"))).isEmpty()


def test_standard_ids_match_sentencepiece_encoder(
    crowded_spark, tokenizer, model, corpus_dir
):
    corpus_df = plans.read_table(crowded_spark, corpus_dir, "documents").select(
        "doc_id", "text"
    )
    edge_cases_df = make_documents_df(
        crowded_spark,
        [(None, text) for text in [*EDGE_CASE_TEXTS, "▁", "▁▁ a▁", *[None, ""] * 30]],
    )
    ids = tokenizer.standard_ids(F.col("text"))
    count = tokenizer.standard_count(F.col("text"))
    encoded_df = with_conflicting_columns(corpus_df.union(edge_cases_df)).select(
        "text", ids.alias("ids"), count.alias("n")
    )
    for text, ids, n, decoded in encoded_df.withColumn(
        "decoded", tokenizer.decode(F.col("ids"))
    ).collect():
        assert decoded == text and n == (None if text is None else len(ids))
        assert text is None or "▁" in text or ids == model.encode(text)
    assert encoded_df.limit(0).isEmpty()


def test_segmentations_are_independent_of_batching(spark, crowded_spark, tokenizer):
    texts = [generate_text(seed, 6) * 3 for seed in range(60)] + [None] * 30 + [""] * 30
    assert (
        get_n_best_segmentations(spark, tokenizer, texts, 4)
        == get_n_best_segmentations(crowded_spark, tokenizer, texts[::-1], 4)[::-1]
    )


def test_decode_handles_special_and_invalid_ids(spark, tokenizer, model):
    word_id = model.piece_to_id("▁the")
    invalid_byte_id = model.piece_to_id("<0xFF>")
    ids_df = spark.createDataFrame(
        [([1, word_id, 2],), ([word_id, None, -5, 99_999, 0, invalid_byte_id],)],
        "ids array<int>",
    )
    assert [
        row[0] for row in ids_df.select(tokenizer.decode(F.col("ids"))).collect()
    ] == ["the", "the" + "�" * 5]


def test_plan_round_trips_all_documents_without_shuffle(spark, corpus_dir):
    result_df = plans.piece_segmentations(spark, corpus_dir)
    assert (
        result_df.where("round_trip").count()
        == plans.read_table(spark, corpus_dir, "documents").count()
    )
    assert "Exchange" not in get_executed_plan(result_df)
