"""Tests for directory-watching and rate-limited streaming jobs, using synthetic files and rows."""

import time
from datetime import timedelta

import pytest
from spoolway.operators.rolling import RollPolicy
from spoolway.schemas import OPERATOR_CONFIGS_SCHEMA, SCAN_CONTROLS_SCHEMA
from spoolway.sources.listing import build_directory_table
from spoolway.streaming.flows import IngestFlow, TableFlow
from spoolway.streaming.handover import WriteAndScanFlow
from spoolway.streaming.pacing import RateLimitedGenerator
from spoolway.streaming.steering import ControlledFolderWatcher
from spoolway.streaming.watcher import FolderWatcher
from tests.helpers import make_store, read_output_files
from tests.test_sinks import NOON, make_sink_tuples_df


def test_reingested_file_replaces_its_rows_despite_crashes(
    spark, out, tmp_path, despite_crashes
):
    def poll(batch_id):
        flow = TableFlow(store, out, {"id": "int"})
        FolderWatcher(store, ["/"], out, flow).read_new_files(str(batch_id))
        return flow

    versions = [
        ({"/a": b"1\n2\nbad", "/b": b"3"}, [1, 2, 3]),
        ({"/a": b"4"}, [3, 4]),
        ({"/b": b""}, [4]),
    ]
    for batch_id, (files, expected) in enumerate(versions):
        store = make_store(tmp_path / "in", files, dict.fromkeys(files, batch_id + 1))
        flow = despite_crashes(lambda: poll(batch_id))
        assert sorted(row.id for row in flow.current().collect()) == expected
    assert flow.quarantine.read().collect() == [("/a", 1, 3, "bad")]


def test_first_poll_waits_for_initial_delay(out, tmp_path):
    store = make_store(tmp_path / "in", {"/a.txt": b"1\n2\n3"}, {"/a.txt": 1})
    flow = IngestFlow(store, out, RollPolicy(rows_per_file=2))
    watcher = FolderWatcher(
        store, ["/"], out, flow, sleep_time=0.5, init_delay=3, settle_time=0
    )
    started_at = time.time()
    with watcher.running() as query:
        watcher.await_caught_up(query)
    assert (
        flow.scanner.emissions()
        .selectExpr("unix_millis(timestamp(polled_at))")
        .first()[0]
        / 1000
        >= started_at + 3
    )
    assert read_output_files(out) == {"/output0.txt": b"1\n2\n"}


def test_controlled_watcher_keeps_directory_and_watermark_across_crashes_and_replays(
    spark, out, tmp_path, despite_crashes
):
    control_rows = [
        (n, 1, NOON + timedelta(hours=n), name)
        for n, name in enumerate(["d", "nowhere", "e/", "/d"])
    ]
    batches = [
        (control_rows[:2], {"/d/a": 5}),
        ([], {"/d/b": 6, "/d/late": 5}),
        (control_rows[:3], {"/e/c": 1}),
        (control_rows, {}),
    ]

    def process_controls(batch_id, rows):
        controls_df = spark.createDataFrame(rows, SCAN_CONTROLS_SCHEMA)
        watcher = ControlledFolderWatcher(
            store, build_directory_table(spark, "/d", "/e"), controls_df, out
        )
        watcher.follow(controls_df, str(batch_id))
        return watcher

    for batch_id, (rows, files) in enumerate(batches):
        store = make_store(
            tmp_path / "in", {path: path.encode() for path in files}, files
        )
        watcher = despite_crashes(lambda: process_controls(batch_id, rows))
    expected = [
        (0, "/d/a"),
        (0, "/d/b"),
        (2, "/e/c"),
        (3, "/d/a"),
        (3, "/d/b"),
        (3, "/d/late"),
    ]
    assert (
        sorted(watcher.lines().select("control_id", "line_text").collect()) == expected
    )
    assert watcher.ignored.read().select("control_id", "status").collect() == [
        (1, "missing")
    ]


def test_scanner_receives_only_closed_files_despite_crashes(
    spark, out, despite_crashes
):
    sink_configs = [(1, "out/open", None), (2, "tmp/%FILENUM", True)]
    rows = [
        dict(
            operator_id=sink_id,
            op_kind="sink",
            temp_file=temp_file,
            is_consistent=is_consistent,
        )
        for sink_id, temp_file, is_consistent in sink_configs
    ]
    flow = despite_crashes(
        lambda: WriteAndScanFlow(
            spark.createDataFrame(rows, OPERATOR_CONFIGS_SCHEMA), out, RollPolicy(2)
        )
    )
    for batch_id, lines in enumerate(["abc", "abcde"]):
        despite_crashes(
            lambda: flow.process(
                make_sink_tuples_df(spark, lines).union(
                    make_sink_tuples_df(spark, "x", sink_id=2)
                ),
                str(batch_id),
            )
        )
        assert (
            flow.received.read().count() == len(read_output_files(out)) == batch_id + 1
        )
    assert sorted(row.file_size for row in despite_crashes(flow.finish).collect()) == [
        2,
        4,
        4,
    ]
    assert sorted(read_output_files(out)) == [
        f"/1/out/output-{file_num}.txt" for file_num in range(3)
    ]
    assert [row.sink_id for row in out.load("refused").collect()] == [2]


def test_generator_emits_exactly_once_and_respects_rate_limit_across_restart(
    spark, out
):
    sizes_df = spark.createDataFrame(
        [("long", 30), ("short", 2), ("none", 0)], "feed string, size int"
    )
    batches = {}

    def collect_batch(batch_df, batch_id):
        is_new, batches[batch_id] = batch_id not in batches, batch_df.collect()
        if is_new and len(batches) == 2:
            raise InterruptedError

    earliest_start = time.time() + 1
    with pytest.raises(Exception, match="InterruptedError"):
        RateLimitedGenerator(sizes_df, "size", out, period_ms=100, init_delay=1).run(
            collect_batch
        )
    started_at = RateLimitedGenerator(sizes_df, "size", out, period_ms=100).run(
        collect_batch
    )
    rows = [row for batch in batches.values() for row in batch]
    assert sorted((row.feed, row.n) for row in rows) == [
        *(("long", n) for n in range(30)),
        ("short", 0),
        ("short", 1),
    ]
    assert all(
        row.ts >= started_at + timedelta(milliseconds=100 * row.n) for row in rows
    )
    assert (
        started_at - started_at.replace(1970, 1, 1, 0, 0, 0, 0)
    ).total_seconds() >= earliest_start


@pytest.mark.parametrize(
    ("size", "period_ms", "init_delay"), [(-1, 1, 0), (1, -1, 0), (1, 1, -1)]
)
def test_generator_rejects_negative_settings(spark, out, size, period_ms, init_delay):
    with pytest.raises(ValueError):
        RateLimitedGenerator(
            spark.sql(f"SELECT {size} AS size"),
            "size",
            out,
            period_ms=period_ms,
            init_delay=init_delay,
        )
