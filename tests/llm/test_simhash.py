import random

import pytest
import xxhash

from spoolway.llm import plans
from spoolway.llm.simhash import SimHash
from tests.llm.corpus import (
    components,
    make_documents_df,
    replace_words,
    sort_rows,
    generate_text,
    with_conflicting_columns,
    words_of,
)

ALL_BITS = (1 << 64) - 1
BASE_TEXT = generate_text(0, 400)
EDGE_CASE_ROWS = [
    *((i + 10, replace_words(BASE_TEXT, i, 3 * i)) for i in range(40)),
    *[
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "One"),
        (5, "oNE"),
        (6, "one\vtwo"),
        (7, "É é"),
        (8, "a b c d"),
    ],
    *[(9, "twice the same row")] * 2,
    *[
        (9, "the same id again"),
        (None, "no id at all"),
        (None, "ONE two"),
        (99, generate_text(1, 70_000)),
    ],
]


def fingerprint(text, shingle_size=3):
    words = words_of(text)
    shingles = [
        words[i : i + shingle_size]
        for i in range(max(len(words) - shingle_size, 0) + 1)
        if words
    ]
    bit_columns = zip(
        *(
            f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}"
            for shingle in shingles
        )
    )
    return int(
        "0"
        + "".join("01"[2 * bits.count("1") > len(shingles)] for bits in bit_columns),
        2,
    )


def expected_groups(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    groups = components(
        {value for _, value in fingerprints},
        lambda left, right: (left ^ right).bit_count() <= 3,
    )
    rows_with_id = [
        (doc_id, value) for doc_id, value in fingerprints if doc_id is not None
    ]
    min_ids = {
        node: min(
            (doc_id for doc_id, value in rows_with_id if value in groups[node]),
            default=None,
        )
        for node in groups
    }
    return [(doc_id, value, min_ids[value]) for doc_id, value in fingerprints]


def test_edge_case_groups_match_brute_force(crowded_spark):
    actual = (
        SimHash()
        .groups(
            with_conflicting_columns(make_documents_df(crowded_spark, EDGE_CASE_ROWS))
        )
        .collect()
    )
    unsigned_rows = [
        (doc_id, value & ALL_BITS, min_id) for doc_id, value, min_id in actual
    ]
    assert sort_rows(unsigned_rows) == sort_rows(expected_groups(EDGE_CASE_ROWS))


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_links_all_pairs_within_hamming_distance_regardless_of_bit_position(
    crowded_spark, distance
):
    rng = random.Random(distance)
    values = [0, ALL_BITS]
    for _ in range(300):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    nodes_df = crowded_spark.createDataFrame(
        [(value - (value >> 63 << 64),) for value in set(values)], "node long"
    )
    components_df = (
        SimHash(max_distance=distance)
        .components(nodes_df)
        .groupBy("component")
        .agg({"node": "collect_list"})
    )
    expected = components(
        values, lambda left, right: (left ^ right).bit_count() <= distance
    ).values()
    groups = {
        frozenset(value & ALL_BITS for value in group)
        for _, group in components_df.collect()
    }
    assert groups == {frozenset(group) for group in expected if len(group) > 1}


def test_deduplicate_keeps_one_row_per_group_and_preserves_schema(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS[:-1])
    ).selectExpr("*", "map(1, 2) AS tags")
    deduplicated_df = SimHash().deduplicate(docs_df)
    expected = {
        (doc_id, value)
        for doc_id, value, min_id in expected_groups(EDGE_CASE_ROWS[:-1])
        if doc_id == min_id
    }
    assert deduplicated_df.schema == docs_df.schema
    assert sort_rows(
        (row.doc_id, fingerprint(row.text)) for row in deduplicated_df.collect()
    ) == sort_rows(expected)


def test_empty_input_has_no_groups(spark):
    assert (
        SimHash().groups(make_documents_df(spark, [])).isEmpty()
        and SimHash().deduplicate(make_documents_df(spark, [])).isEmpty()
    )


def test_plan_matches_brute_force(spark, corpus_dir):
    expected = expected_groups(
        plans.read_table(spark, corpus_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = plans.near_duplicate_groups(spark, corpus_dir).collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, f"{value:016x}", min_id) for doc_id, value, min_id in expected
    )
