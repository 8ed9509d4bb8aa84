"""Tests for PII detection and masking. All addresses and numbers are synthetic or published test values."""

import hashlib
import random
import re

from spoolway.llm import plans
from spoolway.llm.pii import detect_pii, mask_pii
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    get_executed_plan,
    with_conflicting_columns,
)


def digits(match):
    return [int(char) for char in match if char.isdigit()]


def is_card(match):
    luhn_digits = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits(match)))
    ]
    return 14 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 10 <= len(digits(match)) <= 15),
}


def base_spans(text):
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def find_pii_spans(spark, texts):
    return [
        row.spans
        for row in detect_pii(
            make_documents_df(spark, list(enumerate(texts)))
        ).collect()
    ]


def test_base_spans_match_reference_patterns(spark):
    fragments = [
        "4111111111111111",
        "4111 1111-1111 1111",
        "+1 (555) 555-0100",
        "a@b.example",
    ]
    fragments += ["10.0.0.255", "1.256", "000"]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices([*fragments, *"  ..-+@_7a😀é\n("], k=rng.randint(0, 25)))
        for _ in range(3000)
    ]
    actual = [
        [span[:3] for span in spans if span.base]
        for spans in find_pii_spans(spark, texts)
    ]
    assert actual == list(map(base_spans, texts))


def test_detection_uses_checksums_and_context_keywords(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 today": "pay <IBAN> today",
        "pay GB82 WEST 1234 5698 7654 33 today": None,
        "card 4111111111111112": None,
        "my SSN is 219-09-9999": "my SSN is <SSN>",
        "part 219-09-9999": None,
        "ssn 666-09-9999": None,
        "call 555-555-0100 now": "call <LOCAL_PHONE> now",
        "recall 555-555-0100": None,
        "+1 (555) 555-0100 4111111111111111": "<FORMATTED_PHONE> <ADJOINED_CARD>",
        "order 12 34 4111111111111111": None,
        "😀 a@10.0.0.1, version 10.0.0.2": "😀 <EMAIL>, version <IP>",
    }
    result = mask_pii(make_documents_df(spark, list(enumerate(cases)))).collect()
    assert [row.text for row in result] == [
        masked or text for text, masked in cases.items()
    ]
    scores = [
        spans[0].score
        for spans in find_pii_spans(
            spark, ["version 1.2.3.4", "1.2.3.4", "1.2.3.4 is the server"]
        )
    ]
    assert scores == [0.3, 0.6, 0.9]


def test_preserves_null_empty_and_duplicate_rows(spark):
    rows = [(1, None), (None, ""), (2, "a@b.example"), (2, "a@b.example")]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    expected = [
        (doc_id, text and "<EMAIL>", *CONFLICTING_COLUMNS) for doc_id, text in rows
    ]
    assert mask_pii(docs_df).collect() == expected
    assert [len(row.spans) for row in detect_pii(docs_df).collect()] == [0, 0, 1, 1]
    assert mask_pii(docs_df.limit(0)).isEmpty()


def test_handles_long_runs_and_many_matches_without_truncation(spark):
    long_runs = [
        "7" * 500_000,
        "1 " * 200_000,
        "a" * 500_000 + " @",
        "+1" + "(" * 200_000,
    ]
    texts = [*long_runs, "a@" + "b." * 100_000 + "c", "é😀 a@b.example " * 30_000]
    result = mask_pii(make_documents_df(spark, list(enumerate(texts)))).collect()
    assert [row.text for row in result] == [
        *long_runs,
        "<EMAIL>",
        "é😀 <EMAIL> " * 30_000,
    ]


def test_plan_hashes_base_spans_without_python_udfs_or_shuffle(spark, corpus_dir):
    texts = dict(
        plans.read_table(spark, corpus_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    report_df = plans.personal_data_report(spark, corpus_dir)
    rows = report_df.collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = base_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == pii_type for span in spans)
            for pii_type in REFERENCE_PATTERNS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(report_df))
