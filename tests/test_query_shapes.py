"""Physical plan tests for column pruning, predicate pushdown and shuffle counts."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from spoolway.plans import reports, scanning, sinks
from spoolway.sources.tables import load_table
from spoolway.storage import MountedStore


@pytest.fixture
def data_dir(test_data_dir):
    return f"{test_data_dir}/sf0.001"


def get_query_plan(df):
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_plan_operators(operator, plan):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "sink",
    [sinks.ROW_COUNT_SINK, sinks.BYTE_SIZE_SINK, sinks.TIME_SINK, sinks.MARKER_SINK],
)
def test_sink_without_hot_keys_shuffles_and_sorts_once(spark, data_dir, sink):
    pieces = sink.pieces(sink.stream(load_table(spark, data_dir, "sink_tuples")))
    plan = get_query_plan(sink.write_pieces(pieces, MountedStore("/"), in_place=True))
    assert (
        count_plan_operators("Exchange", plan),
        count_plan_operators("Sort", plan),
    ) == (1, 1)
    assert "raw_name" not in re.search("ReadSchema: .*", plan)[0]


def test_scan_avoids_joins_and_pushes_down_directory_filter(spark, data_dir):
    plan = get_query_plan(scanning.scan_by_time_and_name(spark, data_dir))
    assert count_plan_operators("Exchange", plan) == 2 and "Join" not in plan
    assert (
        "is_dir" in re.search("PushedFilters: .*", plan)[0]
        and "byte_length" not in plan
    )


def test_content_summary_prunes_file_bytes_column(spark, data_dir):
    assert "file_bytes" not in get_query_plan(reports.content_summary(spark, data_dir))
