"""Tests for listing and reading files on disk, using synthetic valid and corrupt content."""

import gzip
import io
import os
import time
from contextlib import suppress
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spoolway.folders import Folder, pinned
from spoolway.functions import charsets
from spoolway.jobs import ingest, reading
from spoolway.operators.sinks import FileSink
from spoolway.schemas import DIR_LISTINGS_SCHEMA, READ_CHECKPOINTS_SCHEMA
from spoolway.sources.blocks import probe_files, read_blocks
from spoolway.sources.file_source import FileSource
from spoolway.sources.gzip_text import read_gzip_text
from spoolway.sources.listing import (
    build_directory_table,
    poll_folders,
    require_directory,
    walk_store,
)
from spoolway.sources.text import decode_span, read_text
from spoolway.storage import FileOpenError, MountedStore
from tests.helpers import assert_same_rows, make_store, read_output_files
from tests.model.common import split_lines

EDGE_CASE_BYTES = [
    b"\r",
    b"\n",
    b"\0",
    b"a",
    b"\xe2",
    b"\x82",
    b"\xac",
    b"\xd8",
    b"\xdc",
    b"\r\0\n\0",
    b"\0\r\0\n",
]


def names(spark, *paths):
    return spark.createDataFrame([(path,) for path in paths], "file_path string")


@settings(max_examples=2000, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(EDGE_CASE_BYTES), max_size=40).map(b"".join),
    st.sampled_from(["utf-8", "cp1252", "utf-16-le", "utf-16-be", "utf-16"]),
    st.sampled_from([b"\xff\xfe", b"\xfe\xff"]),
    st.integers(4, 20),
    st.integers(1, 20),
)
def test_decoded_lines_are_independent_of_split_boundaries(
    body, codec, bom, split_bytes, piece_bytes
):
    data = bom + body
    spans = (
        range(start, min(start + split_bytes, len(data)))
        for start in range(0, len(data), split_bytes)
    )
    pieces = [
        text
        for span in spans
        for text in decode_span(io.BytesIO(data), codec, span, len(data), piece_bytes)
    ]
    assert "".join(pieces).split("\n")[:-1] == split_lines(
        data.decode(codec, "replace")
    )


def test_reads_static_file_as_lines_and_blocks(spark, out, tmp_path):
    source = FileSource(
        make_store(tmp_path / "in", {"/f": b"x\r\n\xe9\rz\n\nlast"}), file="/f"
    )
    lines = (
        source.text(out, "iso-8859-1").lines().select("line_no", "line_text").collect()
    )
    assert sorted(lines) == [(1, "x"), (2, "é"), (3, "z"), (4, ""), (5, "last")]
    blocks = (
        source.blocks(spark, 5)
        .select("block_no", "byte_offset", "block_bytes")
        .collect()
    )
    assert_same_rows(
        blocks, [(0, 0, b"x\r\n\xe9\r"), (1, 5, b"z\n\nla"), (2, 10, b"st")]
    )


def test_missing_static_file_raises_but_invalid_dynamic_paths_are_reported(
    spark, out, tmp_path
):
    store = make_store(tmp_path / "in", {"/d/good": b"line", "/d/locked": b"secret"})
    (tmp_path / "in/d/locked").chmod(0o200)
    with pytest.raises(FileOpenError):
        FileSource(store, file="/gone").text(out)
    result = FileSource(
        store, names=names(spark, "/d/good", "/d/locked", "/d", "/gone")
    ).text(out)
    assert [row.line_text for row in result.lines().collect()] == ["line"]
    assert dict(result.failures.collect()) == {
        "/d/locked": "unreadable",
        "/d": "is_directory",
        "/gone": "missing",
    }


@pytest.mark.parametrize(
    "arguments",
    [{}, {"file": "/f", "names": object()}, {"file": "/f", "init_delay": -1}],
)
def test_file_source_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        FileSource(MountedStore("/"), **arguments)


def test_short_read_fails_instead_of_truncating(spark, out, tmp_path):
    class ShortReadFile(io.BytesIO):
        def read(self, size):
            return super().read(size)[:-1]

    class FaultyStore(MountedStore):
        def open(self, path):
            return ShortReadFile(b"one\ntwo\n")

    with pytest.raises(Exception, match="expected at least 8"):
        read_text(names(spark, "/f"), FaultyStore(str(tmp_path)), out)


def test_gzip_file_with_corrupt_trailer_yields_no_lines(fine_spark, tmp_path):
    valid_gzip = gzip.compress(b"some line\n" * 500)
    files = {
        "/whole": valid_gzip + valid_gzip,
        "/bad_sum": valid_gzip[:-5] + b"?" + valid_gzip[-4:],
        "/empty": b"",
        "/plain": b"text",
    }
    out = Folder(fine_spark, str(tmp_path / "out"))
    result = read_gzip_text(
        names(fine_spark, *files), make_store(tmp_path / "in", files), out
    )
    assert result.lines().groupBy("file_path").count().collect() == [("/whole", 1000)]
    assert {row.file_path for row in result.failures.collect()} == {
        "/bad_sum",
        "/empty",
        "/plain",
    }


def test_distributed_walk_lists_each_path_once(fine_spark, tmp_path):
    files = {f"/{a}/{b}/.{c}": b"" for a in "xyz" for b in "123456" for c in "ab"}
    listed_paths = [
        row.file_path
        for row in walk_store(fine_spark, make_store(tmp_path, files)).collect()
    ]
    assert sorted(listed_paths) == sorted(
        {path[:length] for path in files for length in (2, 4, 7)}
    )


def test_strict_mode_requires_existing_directory(tmp_path):
    store = make_store(tmp_path, {"/d/f": b""})
    require_directory(store, "/d")
    for path, error in (
        ("/gone", FileNotFoundError),
        ("", FileNotFoundError),
        ("/d/f", NotADirectoryError),
    ):
        with pytest.raises(error):
            require_directory(store, path)


def test_ingest_is_idempotent(spark, out, tmp_path):
    files = {
        "/d/_b.txt": b"third\r\n",
        "/d/.a.log": b"second",
        "/d/z.log": b"first\n",
        "/d/x.bin": b"no",
    }
    store = make_store(
        tmp_path / "in", files, {"/d/z.log": 1, "/d/.a.log": 2, "/d/_b.txt": 2}
    )
    listings_df = poll_folders(build_directory_table(spark, "/d", "/missing"), store)
    for _ in range(2):
        ingest.scan_read_write(listings_df, store, out, bytes_per_file=15)
        assert read_output_files(out) == {
            "/d/output0.txt": b"first\nsecond\n",
            "/d/output1.txt": b"third\n",
        }


def test_ingest_validates_input_before_writing(spark, out):
    listings_df = spark.createDataFrame([], DIR_LISTINGS_SCHEMA)
    store = MountedStore("/")
    invalid_inputs = [
        (listings_df.drop("is_dir"), {}),
        (listings_df, {"pattern": "*"}),
        (listings_df, {"bytes_per_file": -1}),
    ]
    for df, options in invalid_inputs:
        with pytest.raises(ValueError):
            ingest.scan_read_write(df, store, out, **options)
    assert not out.store.exists("/")


def test_tail_files_reads_only_bytes_appended_since_last_run(spark, out, tmp_path):
    store = make_store(tmp_path / "in", {"/d/f": b"0123456789"})
    polls = [
        ("/d", datetime(2024, 3, 4, hour), "f", False, size, 1)
        for hour, size in enumerate([3, 2, 7, 99])
    ]
    runs = [
        reading.tail_files(
            spark.createDataFrame(polls[:end], DIR_LISTINGS_SCHEMA), store, out
        )
        for end in (2, 4)
    ]
    assert [sorted(row.new_bytes for row in run.collect()) for run in runs] == [
        [b"012"],
        [b"3456", b"789"],
    ]


def test_resumed_readers_save_offsets_and_report_missing_files(spark, out, tmp_path):
    store = make_store(tmp_path / "in", {"/f": b"a\nb\nc\n"})
    readers = enumerate(
        [("/f", False), ("/gone", False), ("/f", True), ("/gone", True)]
    )
    checkpoints_df = spark.createDataFrame(
        [(n, n, datetime(2024, 3, 4), *reader, 1, 4) for n, reader in readers],
        READ_CHECKPOINTS_SCHEMA,
    )
    reading.resume_lines(checkpoints_df, store, out)
    assert out.load("positions").collect() == [(0, "/f", 3)]
    assert out.load("text").where("status = 'skipped'").select(
        "reader_id", "problem"
    ).collect() == [(1, "missing")]
    reading.resume_blocks(checkpoints_df, store, out)
    positions = (
        out.load("positions").select("reader_id", "bytes_done", "problem").collect()
    )
    assert sorted(positions) == [(2, 6, None), (3, 4, "missing")]


@pytest.mark.parametrize("opens_before", [2, 9])
@pytest.mark.parametrize("new_lines", [13, 200, 300])
def test_large_file_replaced_between_passes_is_read_consistently(
    fine_spark, tmp_path, opens_before, new_lines
):
    class FileReplacingStore(MountedStore):
        def open(self, path):
            with open(f"{self.root}/opens", "ab") as counter_file:
                counter_file.write(b".")
                should_replace = counter_file.tell() > opens_before
            with suppress(FileNotFoundError):
                if should_replace:
                    os.replace(f"{self.root}/next", self.root + path)
            return super().open(path)

    root = make_store(
        tmp_path / "in", {"/f": b"old line\n" * 200, "/next": b"new line\n" * new_lines}
    ).root
    lines_df = read_text(
        names(fine_spark, "/f"),
        FileReplacingStore(root),
        Folder(fine_spark, f"{tmp_path}/out"),
    ).lines()
    assert sorted(lines_df.select("line_no", "line_text").collect()) == [
        (n + 1, "new line") for n in range(new_lines)
    ]


def test_skipped_lines_are_not_stored(fine_spark, tmp_path):
    store = make_store(tmp_path / "in", {"/f": b"done\n" * 500 + b"due"})
    out = Folder(fine_spark, f"{tmp_path}/out")
    result = read_text(
        names(fine_spark, "/f").selectExpr("*", "500 AS done"),
        store,
        out,
        skip_lines="done",
    )
    assert result.lines().select("line_no", "line_text").collect() == [(501, "due")]
    assert (
        "".join(
            row.text
            for name in ("text", "text_continued")
            for row in out.load(name).collect()
        )
        == "due\n"
    )


def test_file_source_waits_for_initial_delay(spark, tmp_path):
    started_at = time.monotonic()
    FileSource(make_store(tmp_path, {"/f": b""}), file="/f", init_delay=1.5).blocks(
        spark
    )
    assert time.monotonic() - started_at >= 1.5


@pytest.mark.parametrize(
    ("charset", "text"), [("koi8-r", "да ©"), ("Shift_JIS", "日本語")]
)
def test_registered_charset_round_trip(spark, out, monkeypatch, charset, text):
    for registry in (charsets.READABLE_CHARSETS, charsets.WRITABLE_CHARSETS):
        monkeypatch.setitem(registry, charset.upper(), None)
    charsets.register_charset(charset)
    df = spark.createDataFrame(
        [(1, 1, text + "📦"), (1, 2, "")], "sink_id long, seq long, line_text string"
    )
    FileSink("f", charset=charset).write(df, out)
    assert read_output_files(out) == {"/1/f": f"{text}?\n\n".encode(charset)}
    assert (
        FileSource(out.files, file="/1/f").text(out, charset).lines().first().line_text
        == text + "?"
    )
    with pytest.raises(ValueError):
        charsets.register_charset("utf-32")


def test_read_blocks_fails_if_file_changed_after_probe(spark, tmp_path):
    store = make_store(tmp_path, {"/f": b"old"})
    probed_df = pinned(probe_files(names(spark, "/f"), store))
    make_store(tmp_path, {"/f": b"newer"})
    with pytest.raises(Exception, match="changed while it was being read"):
        read_blocks(
            probed_df.selectExpr(
                "file_path", "0L AS start", "file_length AS stop", "_version"
            ),
            store,
        ).collect()
