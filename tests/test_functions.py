"""Edge-case tests for column expressions, using synthetic records."""

import gzip
import struct

import numpy as np
import pytest

from spoolway.functions import binary, paths, records
from spoolway.functions.patterns import name_matches
from spoolway.jobs import formats
from spoolway.schemas import FEED_RECORDS_SCHEMA
from spoolway.sources.binary_records import read_binary_records
from tests.helpers import assert_same_rows, make_store, read_output_files


def apply_column_function(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function("value")).collect()]


def test_paths(spark):
    assert apply_column_function(
        spark, paths.parent, ["/", "/a", "/a/b\n", "/a\n/b"]
    ) == ["/", "/", "/a", "/a\n"]
    assert apply_column_function(spark, paths.self_and_ancestors, ["/", "/a/b"]) == [
        ["/"],
        ["/", "/a", "/a/b"],
    ]
    expected_paths = {
        "/": "/",
        "a/": "/home/a",
        "x://host": "/",
        "x:///a/": "/a",
        "1x://h": "/home/1x://h",
        "": None,
    }
    assert apply_column_function(
        spark, lambda name: paths.resolve_configured_path(name, "/home"), expected_paths
    ) == list(expected_paths.values())


@pytest.mark.parametrize(
    ("pattern", "matches"),
    [
        ("a", ["a"]),
        ("a|b.c", ["a", "b.c", "bxc"]),
        (r"\Qb.c", ["b.c"]),
        ("(?x) a # just a", ["a"]),
        ("(?i)A", ["a"]),
    ],
)
def test_name_pattern_requires_full_match(spark, pattern, matches):
    names = ["a", "a\n", "aa", "b.c", "bxc"]
    match_flags = apply_column_function(
        spark, lambda name: name_matches(spark, name, pattern), names
    )
    assert [name for name, is_match in zip(names, match_flags) if is_match] == matches


@pytest.mark.parametrize(
    ("kind", "dtype"), [("float", np.float32), ("double", np.float64)]
)
def test_plain_decimal_uses_shortest_representation(spark, kind, dtype):
    random_values = np.frombuffer(np.random.default_rng(1).bytes(16000), dtype)
    numbers = np.concatenate(
        [
            random_values[np.isfinite(random_values)],
            np.array([0, -0.0, 7, 1e7, 1e15, 2e23, 1e-3], dtype),
        ]
    )
    expected = [np.format_float_positional(number, trim="0") for number in numbers]
    assert apply_column_function(
        spark, records.plain_decimal, [*numbers.tolist(), None], kind
    ) == [*expected, None]


RECORD_SCHEMA = {
    "text": "string",
    "small": "int",
    "large": "bigint",
    "rough": "float",
    "fine": "double",
}
ROWS = [
    ("", -1, -(2**63), 0.5, 1e-300),
    (' {a="b"},\\ $1' + "é" * 70, 2**31 - 1, 7, -0.0, 2e23),
]


@pytest.mark.parametrize(
    ("write", "read"),
    [
        (records.format_csv, records.parse_csv),
        (records.format_literal, records.parse_literals),
    ],
)
def test_text_records_round_trip(spark, write, read):
    df = spark.createDataFrame(ROWS, ", ".join(map(" ".join, RECORD_SCHEMA.items())))
    assert_same_rows(
        read(df.select(write(RECORD_SCHEMA).alias("line_text")), RECORD_SCHEMA)
        .select(*RECORD_SCHEMA)
        .collect(),
        ROWS,
    )


@pytest.mark.parametrize("block_size", [1, 7, 4096])
def test_binary_records_round_trip_for_any_block_size(
    fine_spark, out, tmp_path, block_size
):
    df = fine_spark.createDataFrame(
        ROWS * 3, ", ".join(map(" ".join, RECORD_SCHEMA.items()))
    )
    data = b"".join(
        row[0] for row in df.select(binary.format_binary(RECORD_SCHEMA)).collect()
    )
    store = make_store(tmp_path, {"/f": data + b"\x80\xff\xff\xff\xff"})
    result = read_binary_records(
        fine_spark.sql("SELECT '/f' AS file_path"),
        store,
        out,
        RECORD_SCHEMA,
        block_size,
    )
    assert_same_rows(result.records.select(*RECORD_SCHEMA).collect(), ROWS * 3)
    assert result.failures.collect() == [("/f", len(data), "unparsed_rest")]


def test_parse_binary_decodes_random_bytes_per_utf8_and_ieee754(spark):
    rng = np.random.default_rng(2)
    edge_bytes = np.frombuffer(
        b"a\x80\x8f\x90\x9f\xa0\xbf\xc1\xc2\xe0\xe1\xed\xef\xf0\xf1\xf4\xf5", "u1"
    )
    fields = [(rng.choice(edge_bytes, 5).tobytes(), rng.bytes(12)) for _ in range(5000)]
    packed_df = spark.createDataFrame(
        [(b"\5" + text + numbers,) for text, numbers in fields], "packed binary"
    )
    assert_same_rows(
        binary.parse_binary(
            packed_df, {"text": "string", "rough": "float", "fine": "double"}
        ).collect(),
        [
            (text.decode("utf-8", "replace"), *struct.unpack(">fd", numbers))
            for text, numbers in fields
        ],
    )


def test_writes_all_feed_formats_and_quarantines_invalid_records(spark, out):
    feeds_df = spark.createDataFrame(
        [(2, 5, 'a"\n', -2, 0.5), (1, 5, "", 1, 7.0), (3, 5, None, 1, 1.0)],
        FEED_RECORDS_SCHEMA,
    )
    formats.write_gzip_csv(feeds_df, out)
    formats.write_binary_feeds(feeds_df, out)
    files = read_output_files(out)
    expected_csv = b'"",1,7.0\n"a\\"\n",-2,0.5\n'
    expected_binary = (
        b"\0" + struct.pack(">fi", 7, 1) + b'\3a"\n' + struct.pack(">fi", 0.5, -2)
    )
    assert gzip.decompress(files.pop("/feeds/5.csv.gz")) == expected_csv
    assert files == {
        "/feeds/5.csv": expected_csv,
        "/local/5.csv": expected_csv,
        "/local/5.bin": expected_binary,
        "/remote/5.bin": expected_binary,
    }
    assert [row.record_id for row in out.load("quarantine").collect()] == [3]
