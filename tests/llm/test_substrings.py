import math
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spoolway.llm import plans
from spoolway.llm.minhash import Banding, jaccard_matrix
from spoolway.llm.substrings import SubstringDedup
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    components,
    make_documents_df,
    replace_words,
    sort_rows,
    generate_text,
    with_conflicting_columns,
    words_of,
)

PASSAGE = generate_text("passage", 50)
PARAGRAPH = generate_text("paragraph", 200)
BRIEF = generate_text("brief", 60)


def jaccard(left, right):
    return len(left & right) / len(left | right)


def expected_retained_words(rows):
    """Yield each row's ID and the words retained after brute-force deduplication of all windows and paragraphs."""
    docs = [
        (math.inf if doc_id is None else doc_id, words_of(text))
        for doc_id, text in rows
    ]
    min_id_by_window, paragraphs = {}, {}
    for row_index, (doc_key, words) in enumerate(docs):
        for window in zip(*(words[offset:] for offset in range(50))):
            min_id_by_window[hash(window)] = min(
                doc_key, min_id_by_window.get(hash(window), doc_key)
            )
        start = 0
        for line in map(words_of, (rows[row_index][1] or "").split("\n")):
            if len(line) >= 50:
                paragraphs[doc_key, row_index, start, len(line)] = set(
                    map(hash, zip(*(line[offset:] for offset in range(5))))
                )
            start += len(line)
    removed_positions = [set() for _ in rows]
    clusters = components(
        paragraphs,
        lambda left, right: jaccard(paragraphs[left], paragraphs[right]) >= 0.8,
    )
    for (doc_key, row_index, start, length), members in clusters.items():
        if min(members)[0] < doc_key:
            removed_positions[row_index].update(range(start, start + length))
    for row_index, (doc_key, words) in enumerate(docs):
        for start, window in enumerate(zip(*(words[offset:] for offset in range(50)))):
            if min_id_by_window[hash(window)] < doc_key:
                removed_positions[row_index].update(range(start, start + 50))
        yield rows[row_index][0], [
            word
            for position, word in enumerate(words)
            if position not in removed_positions[row_index]
        ]


def test_removes_duplicates_near_duplicates_and_quoted_passages(spark):
    head = generate_text("head", 30)
    tail = generate_text("tail", 300)
    cases = [
        (f"{generate_text(1, 9)} {PASSAGE}\n{BRIEF}\n{BRIEF}",) * 2,
        (f"{head} {PASSAGE} {tail}", f"{head} {tail}"),
        (
            "😀 title\n" + PASSAGE.replace(" ", "\n", 20).replace("a", "A") + " end",
            "😀 title\nend",
        ),
        (f"intro\n{replace_words(BRIEF, 30)}\noutro\n", "intro\noutro\n"),
        (f" {PASSAGE}\nbetween\n{PASSAGE}\n", "between"),
        (PASSAGE, ""),
        (
            PASSAGE.rsplit(" ", 1)[0]
            + " is short by one word "
            + generate_text("rest", 30),
        )
        * 2,
        (replace_words(BRIEF, 10, 20, 40, 50),) * 2,
    ]
    result = sorted(
        SubstringDedup()
        .apply(make_documents_df(spark, list(enumerate(text for text, _ in cases))))
        .collect()
    )
    assert [row.text for row in result] == [expected for _, expected in cases]
    for row, (text, _) in zip(result, cases):
        for start, end in reversed(row.removed):
            assert re.fullmatch(r"(?s)\S.*\S", text[start:end])
            text = text[:start] + text[end:]
        assert words_of(text) == words_of(row.text)


def test_edge_cases_and_skewed_groups_match_brute_force(crowded_spark):
    rows = [
        *((100 + i, replace_words(BRIEF, *range(25, 25 + i))) for i in range(12)),
        *((200 + i, replace_words(PARAGRAPH, *range(i, 200, 45))) for i in range(30)),
        *(
            (1000 + i, f"{generate_text(i, 7)} {PASSAGE} {generate_text(-i, 3)}")
            for i in range(300)
        ),
        *((2000 + i, generate_text("copy", 55)) for i in range(300)),
        *[
            (1, None),
            (2, ""),
            (3, " \n "),
            (4, "short"),
            (5, "short"),
            (6, "la " * 400),
            (7, "La " * 50),
        ],
        *[(8, generate_text("twice", 70))] * 2,
        *[
            (8, generate_text("twice", 71)),
            (9, generate_text("twice", 72)),
            (9, generate_text("twice", 72)),
        ],
        *[
            (None, PASSAGE),
            (None, generate_text("no id", 80)),
            (None, None),
            (3000, f"{generate_text('long', 120_000)} {PASSAGE}"),
        ],
    ]
    result_df = SubstringDedup().apply(
        with_conflicting_columns(make_documents_df(crowded_spark, rows))
    )
    assert result_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    actual = result_df.collect()
    assert sort_rows((row.doc_id, words_of(row.text)) for row in actual) == sort_rows(
        expected_retained_words(rows)
    )
    assert {row.doc_id: row.text for row in actual if row.doc_id in (1, 2, 3)} == {
        1: None,
        2: "",
        3: " \n ",
    }
    assert all(row.owner == "owner" for row in actual)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "few words")]])
def test_empty_or_short_input_is_unchanged(spark, rows):
    assert sort_rows(
        SubstringDedup().apply(make_documents_df(spark, rows)).collect()
    ) == [(*row, []) for row in rows]


def test_repeated_passages_plan_matches_brute_force(spark, test_data_dir):
    data_dir = f"{test_data_dir}/sf0.001"
    rows = (
        plans.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = plans.repeated_passages(spark, data_dir).collect()
    assert sort_rows((row.doc_id, words_of(row.text)) for row in actual) == sort_rows(
        expected_retained_words(rows)
    )
    changed_ids = {row.doc_id for row in actual if row.text != dict(rows)[row.doc_id]}
    assert changed_ids and changed_ids == {
        row.doc_id for row in actual if row.removed_chars
    }


def test_tuned_banding_detects_pairs_at_similarity_threshold():
    banding = SubstringDedup().banding
    items = np.random.default_rng(0).integers(0, 1 << 64, (5000, 100), np.uint64)
    left_keys, right_keys = (
        banding.keys(part.ravel(), np.arange(5000) * 90)
        for part in (items[:, :90], items[:, 10:])
    )
    assert (left_keys == right_keys).any(axis=1).mean() > 0.997 and not (
        left_keys[1:] == right_keys[:-1]
    ).any()
    with pytest.raises(ValueError):
        Banding.tuned(0.1, 0.999, 8)


@settings(deadline=None)
@given(st.lists(st.sets(st.integers(0, 30), min_size=1), min_size=1, max_size=6))
def test_jaccard_matrix_is_exact(sets):
    assert jaccard_matrix(pa.array(list(map(list, sets)))).tolist() == [
        [jaccard(a, b) for b in sets] for a in sets
    ]
