"""CLI tests using synthetic files on the local filesystem."""

import pytest

from spoolway.cli import main
from spoolway.jobs.upkeep import read_compacted
from spoolway.plans.index import PLANS
from tests.helpers import read_store_files, make_store, read_output_files

FILES = {"/d/a.log": b"one\r\ntwo", "/d/.b": b""}


@pytest.fixture
def run(out, tmp_path):
    source = make_store(tmp_path / "source", FILES)
    return lambda command, *options: main(
        [command, "--source", source.root, "--output", out.uri, *options]
    )


def test_plans_command_lists_all_plans(capsys):
    main(["plans"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        PLANS
    )


def test_run_command_saves_result_and_output_files(out, test_data_dir):
    main(
        [
            "run",
            "sink_roll_rows",
            "--data",
            f"{test_data_dir}/sf0.001",
            "--output",
            out.uri,
        ]
    )
    assert out.load("result").count() == len(read_output_files(out)) > 0


def test_missing_source_directory_exits_with_error(out, tmp_path):
    with pytest.raises(SystemExit, match="is not a folder"):
        main(["inventory", "--source", str(tmp_path / "nowhere"), "--output", out.uri])


def test_inventory(run, out):
    run("inventory", "--checksums", "--fs-uri", "file://")
    sizes = {row.file_path: row.file_size for row in out.load("catalog").collect()}
    assert sizes == {"/d": None, "/d/a.log": 8, "/d/.b": 0}


def test_ingest(run, out):
    run("ingest", "--dirs", "/d", "d/", "--pattern", r".*\.log", "--strict")
    assert read_output_files(out) == {"/d/output0.txt": b"one\ntwo\n"}


def test_compact(run, out):
    run("compact")
    assert read_output_files(out) == {"/d/compacted0.bin": FILES["/d/a.log"]}
    assert dict(read_compacted(out.load("index"), out.files).collect()) == FILES


def test_copy_and_sync(run, tmp_path):
    target = make_store(tmp_path / "target", {})
    (tmp_path / "requests.csv").write_text("1,/d/a.log,/x/\n2,/gone,/y\n")
    run("copy", "--target", target.root, "--requests", str(tmp_path / "requests.csv"))
    run("sync", "--target", target.root)
    assert read_store_files(target) == FILES | {"/x/a.log": FILES["/d/a.log"]}


def test_watch(run, capsys):
    run("watch", "--dirs", "/d", "--sleep-time", "0.5", "--until-caught-up")
    assert "two|" in capsys.readouterr().out


def test_roll(run, out):
    run(
        "roll",
        "--dirs",
        "/d",
        "--bytes-per-file",
        "4",
        "--sleep-time",
        "0.5",
        "--until-caught-up",
    )
    assert read_output_files(out) == {
        "/d/output0.txt": b"one\n",
        "/d/output1.txt": b"two\n",
    }


def test_fetch(run, out):
    run(
        "fetch",
        "--dirs",
        "/d",
        "--target",
        out.files.root,
        "--sleep-time",
        "0.5",
        "--until-caught-up",
    )
    assert read_output_files(out) == FILES


def test_generate(out):
    main(
        [
            "generate",
            "--output",
            out.uri,
            "--rows",
            "3",
            "1",
            "--period-ms",
            "1",
            "--rows-per-file",
            "2",
        ]
    )
    assert sorted(data.count(b"\n") for data in read_output_files(out).values()) == [
        1,
        1,
        2,
    ]
