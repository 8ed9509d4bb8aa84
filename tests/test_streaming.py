"""Tests for streaming restarts, crash recovery and duplicate delivery. All rows and files are synthetic."""

import time
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from spoolway.operators.deployed_sinks import DeployedSinks
from spoolway.operators.metrics import compute_hourly_copy_counters
from spoolway.operators.rolling import RollPolicy
from spoolway.operators.sinks import FileSink
from spoolway.schemas import (
    COPY_REQUESTS_SCHEMA,
    DIR_LISTINGS_SCHEMA,
    OPERATOR_CONFIGS_SCHEMA,
    READ_REQUESTS_SCHEMA,
    SCAN_CONTROLS_SCHEMA,
    TRANSFER_LOG_SCHEMA,
)
from spoolway.streaming.flows import IngestFlow, ReadWriteFlow
from spoolway.streaming.replay import TableReplay
from spoolway.streaming.scanners import ControlledPollScanner
from spoolway.streaming.sink import RollingWriter
from spoolway.streaming.steps import start
from spoolway.streaming.upserts import UpsertTable
from spoolway.streaming.wall_clock import WallClockWriter
from spoolway.streaming.watcher import FolderWatcher
from tests.helpers import Crash, make_store, read_output_files
from tests.test_sinks import MARKER, NOON, make_sink_tuples_df


def test_open_files_survive_crashes_late_duplicates_and_empty_batches(
    spark, out, despite_crashes
):
    sink = FileSink("%FILENUM", RollPolicy(bytes_per_file=6, close_on_marker=True))
    df = make_sink_tuples_df(spark, [MARKER, "a", "b", "c", "d", MARKER, "e"])
    for step, seqs in enumerate([[0], [1, 0], [], [2, 2], [1, 3, 4], [5, 6, 3]]):
        despite_crashes(
            lambda: RollingWriter(sink, out).write(
                df.where(F.col("seq").isin(seqs)), str(step)
            )
        )
    assert read_output_files(out) == {"/1/1": b"a\nb\nc\n", "/1/2": b"d\n"}
    manifest_df = despite_crashes(lambda: RollingWriter(sink, out).finish())
    assert sorted(manifest_df.select("file_num", "closed_by").collect()) == [
        (1, "limit"),
        (2, "marker"),
        (3, "end"),
    ]
    assert read_output_files(out)["/1/3"] == b"e\n"


def test_batch_boundary_can_split_rows_tied_on_first_sort_column(spark, out):
    writer = RollingWriter(FileSink("all", key="state", order=("day", "id")), out)
    df = spark.range(4).selectExpr(
        "'Ohio' AS state", "1 AS day", "id", "string(id) AS line_text"
    )
    writer.write(df.where("id < 2"), "0")
    writer.write(df, "1")
    writer.finish()
    assert read_output_files(out) == {"/Ohio/all": b"0\n1\n2\n3\n"}


def test_finished_writer_resumes_with_new_files_and_removes_old_state(spark, out):
    writer = RollingWriter(FileSink(name_column="raw_name"), out)
    for step in range(2):
        writer.write(
            make_sink_tuples_df(
                spark, [str(step), "nameless"], ["n%FILENUM", ""], first_seq=2 * step
            ),
            str(step),
        )
        assert writer.finish().count() == writer.finish().count() == step + 1
    assert read_output_files(out) == {"/1/n0": b"0\n", "/1/n1": b"1\n"}
    assert writer.quarantine.read().count() == 2
    assert not any(
        map(out.store.exists, ("/state/0", "/open/0", "/pieces/0", "/pieces/1"))
    )


def test_scan_cursor_and_open_file_recover_together(
    spark, out, tmp_path, despite_crashes
):
    store = make_store(tmp_path / "in", {"/d/a.txt": b"1\n2\n3", "/d/b.txt": b"4\n5"})
    listings = [["a.txt"], ["a.txt", "b.txt", "gone.txt"]]
    for step, file_names in enumerate(listings):
        rows = [
            ("/d", NOON + timedelta(hours=step), name, False, 1, 7)
            for name in file_names
        ]
        polls_df = spark.createDataFrame(rows, DIR_LISTINGS_SCHEMA)
        despite_crashes(
            lambda: IngestFlow(store, out, RollPolicy(rows_per_file=2)).process(
                polls_df, str(step)
            )
        )
    flow = IngestFlow(store, out, RollPolicy(rows_per_file=2))
    despite_crashes(flow.writer.finish)
    assert read_output_files(out) == {
        "/d/output0.txt": b"1\n2\n",
        "/d/output1.txt": b"3\n4\n",
        "/d/output2.txt": b"5\n",
    }
    assert [row.file_path for row in flow.skipped.read().collect()] == ["/d/gone.txt"]


def test_read_write_flow_deduplicates_requests_across_batches(
    spark, out, tmp_path, despite_crashes
):
    store = make_store(tmp_path / "in", {"/a": b"A\r", "/empty": b"", "/b": b"B"})
    rows = [
        (request_id, 1, NOON, name)
        for request_id, name in enumerate(["a", "empty", None, "b", "a"])
    ]
    for step, batch in enumerate([rows[:3], rows]):
        requests_df = spark.createDataFrame(batch, READ_REQUESTS_SCHEMA)
        despite_crashes(
            lambda: ReadWriteFlow(store, out, "/").process(requests_df, str(step))
        )
    assert read_output_files(out) == {
        "/1/output0.txt": b"A\n",
        "/1/output1.txt": b"B\n",
        "/1/output2.txt": b"A\n",
    }


def test_counters_survive_crash_between_upsert_and_commit(spark, out):
    message = "5 bytes successfully copied from /a to b ."
    log_df = spark.createDataFrame(
        [(n, 1, NOON, message, 1) for n in range(9)], TRANSFER_LOG_SCHEMA
    )
    counters = UpsertTable(out.child("counters"), ["copier_id", "hour_start"])

    def upsert_and_crash(updates_df, step):
        counters.upsert(updates_df, step)
        raise Crash

    with TableReplay(log_df.union(log_df), F.col("log_id"), portions=2) as replay:
        for _ in replay.deliveries():
            with pytest.raises(StreamingQueryException, match="Crash"):
                start(
                    compute_hourly_copy_counters(replay.stream), upsert_and_crash, out
                ).awaitTermination()
            start(
                compute_hourly_copy_counters(replay.stream), counters.upsert, out
            ).awaitTermination()
    assert counters.current().collect() == [(1, NOON, 9, 45, 0)]


def test_wall_clock_writer_closes_file_on_empty_batch_after_restart(spark, out):
    sink = FileSink(
        "%FILENUM_%TIME", RollPolicy(seconds_per_file=60), time_format="mmss"
    )
    df = make_sink_tuples_df(spark, ["a", "b", "c"])
    batches = [
        (0, "seq = 0", 0),
        (59, "seq = 1", 0),
        (60, "false", 1),
        (500, "seq = 2", 1),
        (561, "false", 2),
    ]
    for step, (elapsed_seconds, predicate, expected_file_count) in enumerate(batches):
        WallClockWriter(sink, out).write(
            df.where(predicate), str(step), NOON + timedelta(seconds=elapsed_seconds)
        )
        assert len(read_output_files(out)) == expected_file_count
    assert read_output_files(out) == {"/1/0_0000": b"a\nb\n", "/1/1_0820": b"c\n"}


def test_idle_polls_leave_no_tables(out, tmp_path):
    watcher = FolderWatcher(
        make_store(tmp_path / "in", {"/a": b"one"}, {"/a": 1}), ["/"], out
    )
    for step in "012":
        watcher.read_new_files(step)
    assert [entry.file_path for entry in out.store.entries("/text")] == ["/text/0"]


def test_watcher_reads_new_and_modified_files_once_across_directory_switch_and_restart(
    out, tmp_path
):
    future_mtimes = {"/d/ahead.txt": int(time.time() + 3600) * 1000}
    store = make_store(
        tmp_path / "in",
        {"/d/.a.txt": b"one", "/d/b.bin": b"no", "/d/ahead.txt": b"no"},
        future_mtimes,
    )

    def run_watcher(on_caught_up=None):
        timing_options = {"sleep_time": 0.5, "init_delay": 0.2, "settle_time": 0.05}
        watcher = FolderWatcher(
            store, ["/d"], out, pattern=r".*\.txt", **timing_options
        )
        query = watcher.start()
        try:
            watcher.await_caught_up(query)
            if on_caught_up:
                on_caught_up(watcher)
                watcher.await_caught_up(query)
        finally:
            query.stop()
        return [
            row.line_text
            for row in watcher.flow.lines()
            .orderBy("polled_at", "emit_no", "line_no")
            .collect()
        ]

    def switch_to_new_directory(watcher):
        make_store(tmp_path / "in", {"/e/c.txt": b"elsewhere"})
        watcher.switch(["/e"])

    assert run_watcher(switch_to_new_directory) == ["one", "elsewhere"]
    make_store(tmp_path / "in", {"/d/.a.txt": b"one\ntwo", "/e/c.txt": b"still there"})
    assert run_watcher(lambda watcher: watcher.switch(["/d"])) == [
        "one",
        "elsewhere",
        "still there",
        "one",
        "two",
    ]
    with pytest.raises(FileNotFoundError):
        FolderWatcher(store, ["/gone"], out.child("other"), strict=True)


def test_replay_delivers_duplicates_in_later_batch(spark, out):
    batches = []
    with TableReplay(
        spark.range(4).union(spark.range(1)), F.col("id"), portions=2
    ) as replay:
        for _ in replay.deliveries():
            start(
                replay.stream,
                lambda batch_df, _: batches.append(sorted(batch_df.collect())),
                out,
            ).awaitTermination()
    assert batches == [[(0,), (1,)], [(0,), (2,), (3,)]]


def test_row_without_file_name_at_batch_end_is_quarantined_once(
    spark, out, despite_crashes
):
    df = make_sink_tuples_df(spark, ["a", "nameless", "b"], ["n", None, "n"])
    for step, predicate in enumerate(["seq < 2", "seq > 0"]):
        sink = FileSink(name_column="raw_name")
        despite_crashes(
            lambda: RollingWriter(sink, out).write(df.where(predicate), str(step))
        )
    assert [
        row.seq for row in RollingWriter(FileSink("a"), out).quarantine.read().collect()
    ] == [1]


def test_rows_for_misconfigured_sinks_are_reported_and_quarantined(spark, out):
    configs = [
        dict(
            operator_id=1,
            op_kind="sink",
            has_input=False,
            path_param="f",
            tuples_per_file=-1,
        )
    ]
    writer = RollingWriter(
        DeployedSinks(configs=spark.createDataFrame(configs, OPERATOR_CONFIGS_SCHEMA)),
        out,
    )
    for step in "01":
        writer.write(
            make_sink_tuples_df(spark, "ab").union(
                make_sink_tuples_df(spark, "c", sink_id=2, first_seq=2)
            ),
            step,
        )
    assert sorted(writer.rejected.read().collect()) == [
        (1, "negative_limit", 2),
        (2, "no_settings", 1),
    ]
    assert sorted(row.line_text for row in writer.quarantine.read().collect()) == [
        "a",
        "b",
        "c",
    ]


def copy_requests(spark, rows):
    return spark.createDataFrame(
        [(i, 1, NOON, *row) for i, row in enumerate(rows)], COPY_REQUESTS_SCHEMA
    )


def test_controlled_scanner_emits_once_despite_crashes_and_late_duplicates(
    spark, out, despite_crashes
):
    polls_df = spark.createDataFrame(
        [(path, NOON, "f", False, 1, ord(path[1])) for path in ("/d", "/e")],
        DIR_LISTINGS_SCHEMA,
    )
    controls = [(i, 1, NOON + timedelta(hours=i), name) for i, name in enumerate("de")]
    catalog_df = polls_df.selectExpr("dir_path AS file_path", "true AS is_dir")
    scanner = despite_crashes(
        lambda: ControlledPollScanner(polls_df, catalog_df, "/", out)
    )
    for step, batch in enumerate([controls[:1], controls, controls[:1]]):
        despite_crashes(
            lambda: scanner.follow(
                spark.createDataFrame(batch, SCAN_CONTROLS_SCHEMA), str(step)
            )
        )
    emissions_df = despite_crashes(scanner.finish).select("emit_no", "file_path")
    assert sorted(emissions_df.collect()) == [(1, "/d/f"), (2, "/e/f")]
