"""Tests for file sink output, using synthetic rows."""

import gzip
import hashlib
import os
from datetime import datetime, timedelta

import pytest
from pyspark import TaskContext

from spoolway.jobs import sinks
from spoolway.jobs.checkpointed import write_with_checkpoints
from spoolway.operators.rolling import RollPolicy
from spoolway.operators.sinks import FileSink, RuntimeContext
from spoolway.schemas import SINK_TUPLES_SCHEMA
from spoolway.storage import MountedStore
from tests.helpers import read_store_files, read_output_files

NOON = datetime(2024, 3, 4, 12)
MARKER = object()


def make_sink_tuples_df(spark, lines, file_names=None, sink_id=1, first_seq=0):
    rows = [
        (
            first_seq + n,
            sink_id,
            NOON + timedelta(seconds=n),
            line is MARKER,
            file_names and file_names[n],
        )
        + (None if line is MARKER else line,)
        for n, line in enumerate(lines)
    ]
    return spark.createDataFrame(rows[::-1], SINK_TUPLES_SCHEMA)


def get_output_sizes(out):
    return {path: len(data) for path, data in read_output_files(out).items()}


def test_write_buckets_splits_rows_into_four_named_files(spark, out):
    sinks.write_buckets(
        make_sink_tuples_df(spark, [f"This is tuple number {n}" for n in range(100)]),
        out,
    )
    assert get_output_sizes(out) == {
        "/1/firstFile0_20240304_120000.txt": 710,
        "/1/secondFile1_20240304_120030.txt": 720,
        "/1/thirdFile2_20240304_120100.txt": 720,
        "/1/fourthFile3_20240304_120130.txt": 240,
    }


def test_rolls_files_by_row_count(spark, out):
    lines = [f"{n}: " + "x" * 43 for n in range(100)]
    FileSink("out/output-%FILENUM.txt", RollPolicy(rows_per_file=10)).write(
        make_sink_tuples_df(spark, lines), out
    )
    assert get_output_sizes(out) == {
        f"/1/out/output-{n}.txt": 480 if n else 470 for n in range(10)
    }


def test_round_robin_distributes_rows_across_three_channels(spark, out):
    sinks.write_round_robin(
        make_sink_tuples_df(
            spark, [f"This is line number {n} of 100" for n in range(100)]
        ),
        out,
    )
    assert get_output_sizes(out) == {
        "/1/file0of3.txt": 1016,
        "/1/file1of3.txt": 987,
        "/1/file2of3.txt": 987,
    }


def test_rolls_file_when_another_row_of_same_size_would_exceed_byte_limit(spark, out):
    lines = ["aaa", "bbb", "c", "d" * 12, "e", "f", "g", "h", "i", ""]
    manifest_df = FileSink("%FILENUM", RollPolicy(bytes_per_file=10)).write(
        make_sink_tuples_df(spark, lines), out
    )
    assert get_output_sizes(out) == {"/1/0": 8, "/1/1": 15, "/1/2": 10, "/1/3": 1}
    file_checksums = {
        path: hashlib.md5(data).hexdigest()
        for path, data in read_output_files(out).items()
    }
    assert {
        row.path: row.content_md5 for row in manifest_df.collect()
    } == file_checksums


def test_rolls_files_on_markers_and_row_limit(spark, out):
    lines = [
        MARKER,
        MARKER,
        "a",
        "b",
        MARKER,
        "c",
        MARKER,
        MARKER,
        "d",
        "e",
        None,
        MARKER,
    ]
    FileSink("%FILENUM", RollPolicy(rows_per_file=2, close_on_marker=True)).write(
        make_sink_tuples_df(spark, lines), out
    )
    assert read_output_files(out) == {
        "/1/1": b"a\nb\n",
        "/1/2": b"c\n",
        "/1/3": b"d\ne\n",
        "/1/4": b"\n",
    }


def test_template_without_file_number_overwrites_earlier_files(spark, out):
    manifest_df = FileSink("same.txt", RollPolicy(rows_per_file=2)).write(
        make_sink_tuples_df(spark, list("abcde")), out
    )
    assert read_output_files(out) == {"/1/same.txt": b"e\n"}
    assert [row.status for row in manifest_df.orderBy("file_num").collect()] == [
        "replaced",
        "replaced",
        "written",
    ]


def test_dynamic_file_names_reject_path_traversal(spark, out):
    df = make_sink_tuples_df(
        spark, list("abcde"), ["../2/stolen", "/rooted", "", None, "folder/"]
    )
    manifest_df = sinks.write_by_file_name(df, FileSink(name_column="raw_name"), out)
    assert read_output_files(out) == {"/1/rooted": b"b\n"}
    assert {
        row.file_name for row in manifest_df.where("status = 'failed'").collect()
    } == {"../2/stolen", "folder/"}
    assert {row.line_text for row in out.load("quarantine").collect()} == {"c", "d"}
    assert spark.read.csv(f"{out.uri}/names").count() == 3


def test_all_template_variables_with_charset_and_gzip(spark, out):
    template = "%HOST/%PROCID-%PEID-%PELAUNCHNUM-%TIME-%FILENUM-%OTHER.gz"
    sink = FileSink(
        template,
        runtime=RuntimeContext("h", "9@h", 4, 2),
        time_format="HH",
        charset="windows-1252",
        gzip_level=1,
    )
    sink.write(make_sink_tuples_df(spark, ["é€📦\x81"]), out)
    ((path, data),) = read_output_files(out).items()
    assert (path, gzip.decompress(data)) == (
        "/1/h/9@h-4-2-12-0-%OTHER.gz",
        b"\xe9\x80??\n",
    )
    assert RuntimeContext.here().process_name.endswith(
        "@" + RuntimeContext.here().host_name
    )


@pytest.mark.parametrize(
    "make",
    [
        lambda: RollPolicy(rows_per_file=-1),
        lambda: RollPolicy(seconds_per_file=float("nan")),
        lambda: RollPolicy(rows_per_file=1, bytes_per_file=1),
        lambda: FileSink(),
        lambda: FileSink("a", name_column="b"),
        lambda: FileSink("%DATE.txt"),
        lambda: FileSink("a", charset="x-unknown"),
        lambda: FileSink("a", time_format=""),
        lambda: FileSink(policy=RollPolicy(bytes_per_file=1), name_column="b"),
    ],
)
def test_rejects_invalid_settings(make):
    with pytest.raises(ValueError):
        make()


def test_rejects_invalid_schema_before_writing(spark, out):
    with pytest.raises(ValueError, match="line_text must be string; seq is missing"):
        FileSink("a").write(
            spark.range(1).selectExpr("id AS sink_id", "id AS line_text"), out
        )
    assert not out.store.exists("/")


def test_ignores_extra_columns_but_rejects_reserved_key_name(spark, out):
    df = spark.sql(
        "SELECT 'k' AS customer, 1 AS id, 'text' AS data, 'Ohio' AS state, 'XL' AS size, 'x' AS position"
    )
    FileSink("a", key="customer", order=("id",), data_column="data").write(df, out)
    assert read_output_files(out) == {"/k/a": b"text\n"}
    with pytest.raises(ValueError, match="size is a reserved name"):
        FileSink("a", key="size", order=("id",), data_column="data").write(df, out)


def test_files_are_complete_after_task_retries(spark, tmp_path):
    class CrashingStore(MountedStore):
        def _finish(self, *args):
            if TaskContext.get().attemptNumber() == 0:
                os._exit(1)
            super()._finish(*args)

    sink = FileSink("%FILENUM", RollPolicy(bytes_per_file=4))
    store = CrashingStore(str(tmp_path))
    manifest = sink.write_pieces(
        sink.pieces(sink.stream(make_sink_tuples_df(spark, list("abcdef")))), store
    ).collect()
    assert len(manifest) == 3 and read_store_files(store) == {
        "/1/0": b"a\nb\n",
        "/1/1": b"c\nd\n",
        "/1/2": b"e\nf\n",
    }


@pytest.mark.parametrize(
    "sink",
    [
        FileSink("%FILENUM_%TIME", RollPolicy(bytes_per_file=7)),
        FileSink("%FILENUM", RollPolicy(rows_per_file=3), charset="UTF-16BE"),
        FileSink("%FILENUM", RollPolicy(seconds_per_file=4)),
        FileSink(name_column="raw_name"),
    ],
    ids=["bytes", "rows", "time", "names"],
)
def test_resume_from_any_checkpoint_matches_uninterrupted_run(spark, out, sink):
    lines = [
        MARKER,
        "a",
        MARKER,
        "b",
        "c",
        MARKER,
        MARKER,
        "d",
        "e",
        MARKER,
        "f",
        "g",
        MARKER,
    ]
    file_names = ["x%FILENUM"] * 4 + ["plain"] * 4 + ["x%FILENUM"] * 5
    df = make_sink_tuples_df(spark, lines, file_names).selectExpr(
        "* EXCEPT (sink_id)", "explode(array(0L, 2, 5, 6, 9, 12)) AS sink_id"
    )
    sink.write(df, out.child("uninterrupted"))
    checkpoints_df = write_with_checkpoints(df, sink, out)
    resumed_df = write_with_checkpoints(
        df, sink, out, resume_from=checkpoints_df.where("position <= sink_id")
    )
    assert read_output_files(out) == read_output_files(out.child("uninterrupted"))
    columns = ["sink_id", "position", "file_num", "open_rows", "open_size", "file_name"]
    expected_df = checkpoints_df.where("position > sink_id")
    assert sorted(resumed_df.select(columns).collect()) == sorted(
        expected_df.select(columns).collect()
    )


def test_path_collisions_are_resolved_in_stream_order_and_reported(spark, out, caplog):
    file_names = ["a.txt", "/a.txt", "./a.txt", "d", "d/x", "e/x", "e"]
    manifest_df = FileSink(name_column="raw_name").write(
        make_sink_tuples_df(spark, "1234567", file_names), out
    )
    assert read_output_files(out) == {
        "/1/a.txt": b"3\n",
        "/1/d": b"4\n",
        "/1/e/x": b"6\n",
    }
    statuses = [row.status for row in manifest_df.orderBy("file_num").collect()]
    assert statuses == [
        "replaced",
        "replaced",
        "written",
        "written",
        "failed",
        "written",
        "failed",
    ]
    assert (
        sinks.report_overwrites(manifest_df, out).count() == 7
        and out.load("overwritten").count() == 2
    )
    assert "4 files were replaced" in caplog.text and "2 rows were lost" in caplog.text


def test_stages_files_at_temp_path_outside_target_directory(spark, tmp_path):
    class TempPathCheckingStore(MountedStore):
        def _finish(self, staging_path, *args):
            assert staging_path == "/1/tmp/open" and all(
                name.isdigit() for name in os.listdir(f"{self.root}/1/out")
            )
            super()._finish(staging_path, *args)

    sink = FileSink("out/%FILENUM", RollPolicy(1), temp_file="tmp/open")
    store = TempPathCheckingStore(str(tmp_path))
    sink.write_pieces(
        sink.pieces(sink.stream(make_sink_tuples_df(spark, "abcdef"))), store
    ).collect()
    assert read_store_files(store) == {
        f"/1/out/{file_num}": f"{line}\n".encode()
        for file_num, line in enumerate("abcdef")
    }
