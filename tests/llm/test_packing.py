import random
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spoolway.llm import plans
from spoolway.llm.packing import BestFitPacker, assemble_sequences, best_fit
from tests.llm.corpus import sort_rows, with_conflicting_columns


def items(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(
            rows, "doc_id long, n_tokens long, source string, cluster long"
        )
    )


def validate_bins(placements, capacity):
    """Group placements by bin, assert that no bin has gaps, overflow or conflicts, and return the bins."""
    bins = defaultdict(list)
    for chunk in sorted(placements, key=lambda chunk: chunk.bin_offset):
        assert (
            chunk.bin_offset
            == sum(prev.n_tokens for prev in bins[chunk.bin_id])
            <= capacity - chunk.n_tokens
        )
        for col_name in ("source", "cluster"):
            assert chunk[col_name] is None or chunk[col_name] not in [
                prev[col_name] for prev in bins[chunk.bin_id]
            ]
        bins[chunk.bin_id].append(chunk)
    return bins


@given(st.lists(st.tuples(st.integers(1, 10), st.integers(0, 15))))
def test_best_fit_selects_fullest_compatible_bin(chunks):
    bins, expected = [], []
    for size, mask in chunks:
        candidates = [
            i
            for i, (used, bin_mask) in enumerate(bins)
            if used + size <= 10 and not bin_mask & mask
        ]
        best_bin = max(candidates, key=lambda i: bins[i][0], default=len(bins))
        used, bin_mask = bins[best_bin] if candidates else (0, 0)
        bins[best_bin : best_bin + 1] = [(used + size, bin_mask | mask)]
        expected.append((best_bin, used))
    assert (
        best_fit([size for size, _ in chunks], [mask for _, mask in chunks], 10)
        == expected
    )


def test_packs_every_token_exactly_once_for_edge_case_rows(spark, crowded_spark):
    rng = random.Random(0)
    sources = ["hot", "hot", "a", "b", "c", None]
    rows = [
        (i, rng.randint(1, 150), rng.choice(sources), i % 3 and i) for i in range(600)
    ]
    rows += [
        (700, None, "a", 1),
        (701, 0, "a", 1),
        (702, -3, "a", 1),
        (None, 5, None, None),
        (703, 20_001, "a", None),
    ]
    rows += [(704, 7, None, 704)] * 300
    packer = BestFitPacker(capacity=100, shard_pieces=200)
    placements = packer.pack(items(spark, rows)).collect()
    validate_bins(placements, 100)
    chunks = [
        (key, start, min(100, size - start))
        for key, size, *_ in rows
        for start in range(0, size or 0, 100)
    ]
    assert Counter(
        (row.doc_id, row.token_start, row.n_tokens) for row in placements
    ) == Counter(chunks)
    assert max(Counter(row.bin_id >> 24 for row in placements).values()) < 260
    assert sort_rows(
        packer.pack(items(crowded_spark, rows[::-1])).collect()
    ) == sort_rows(placements)
    assert packer.pack(items(spark, [])).isEmpty()


def test_packing_is_near_optimal_with_skewed_source(spark):
    rng = random.Random(1)
    rows = [
        (i, int(rng.lognormvariate(6.3, 0.8)), f"s{i % 19}" if i % 3 else "hot", None)
        for i in range(3000)
    ]
    placements = BestFitPacker().pack(items(spark, rows)).collect()
    min_bins = sum(
        chunk.source == "hot" or chunk.n_tokens == 2048 for chunk in placements
    )
    assert len(validate_bins(placements, 2048)) <= 1.01 * min_bins


def test_constraints_can_be_disabled(spark):
    docs_df = items(spark, [(i, 10, "one", 1) for i in range(4)])
    option_sets = {}, {"source_col": None}, {"source_col": None, "cluster_col": None}
    packers = [BestFitPacker(40, **options) for options in option_sets]
    assert [
        packer.pack(docs_df).select("bin_id").distinct().count() for packer in packers
    ] == [4, 4, 1]


def test_plan_has_high_bin_utilization_and_sequences_preserve_tokens(spark, corpus_dir):
    placements_df = plans.packed_documents(spark, corpus_dir)
    token_ids_col = plans.load_tokenizer(spark).standard_ids(F.col("text"))
    tokens_df = plans.read_table(spark, corpus_dir, "documents").select(
        "doc_id", token_ids_col.alias("ids")
    )
    ids_by_doc = dict(tokens_df.collect())
    bins = validate_bins(placements_df.collect(), 2048)
    sequences = assemble_sequences(placements_df, tokens_df).collect()
    for row in sequences:
        assert row.ids == [
            token
            for chunk in bins[row.bin_id]
            for token in ids_by_doc[chunk.doc_id][chunk.token_start :][:2048]
        ]
    assert (
        sum(len(row.ids) for row in sequences)
        == sum(map(len, ids_by_doc.values()))
        > 0.98 * 2048 * len(bins)
    )
