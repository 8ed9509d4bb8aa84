"""Tests for stores and folders: literal paths, atomic writes, and cleanup limited to the current run's files."""

import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyarrow.fs import LocalFileSystem

from spoolway.folders import (
    Folder,
    Scratch,
    save_with_metrics,
    pinned,
    get_shared_root,
    workspace,
)
from spoolway.plans.index import PLANS
from spoolway.storage import (
    ArrowStore,
    FileCreateError,
    FileOpenError,
    HotFileCache,
    MountedStore,
    open_store,
    resolve_location,
)
from tests.helpers import assert_same_rows, read_store_files, make_store
from tests.model import MODELS, Tables

FILES = {
    "/d/.hidden": b"h",
    "/d/_empty": b"",
    "/d/50% + [x].gz": b"raw",
    "/d/sub/deep": b"deep",
}


@pytest.fixture(params=["mounted", "arrow"])
def store(request, tmp_path):
    mounted_store = make_store(tmp_path / "root", FILES)
    return (
        mounted_store
        if request.param == "mounted"
        else ArrowStore(LocalFileSystem(), mounted_store.root)
    )


def test_listing_includes_hidden_and_empty_files_and_is_not_recursive(store):
    listing = {
        entry.file_path: (entry.is_dir, entry.byte_length)
        for entry in store.entries("/d")
    }
    expected_files = {
        "/d/.hidden": (False, 1),
        "/d/_empty": (False, 0),
        "/d/50% + [x].gz": (False, 3),
    }
    assert listing == expected_files | {"/d/sub": (True, 0)}


@pytest.mark.parametrize(
    "path", ["/nowhere", "/d/.hidden", "/d/.hidden/x", "/d/../d", "", None]
)
def test_listing_non_directory_returns_no_entries(store, path):
    assert list(store.entries(path)) == []


@pytest.mark.parametrize(
    "path",
    ["/d//.hidden", "/d/./.hidden", "/d/.hidden/", "/../root/d/.hidden", "d/.hidden"],
)
def test_paths_are_not_normalised(store, path):
    with pytest.raises(FileOpenError, match="missing"):
        store.open(path)


def test_open_rejects_directory(store):
    with pytest.raises(FileOpenError, match="is_directory"):
        store.open("/d")


def test_published_file_is_visible_only_after_close(store):
    with store.publish("/d/50% + [x].gz") as handle:
        handle.write(b"new")
        with store.open("/d/50% + [x].gz") as reader:
            assert reader.read() == b"raw"
        assert len(list(store.entries("/d"))) == 4
    assert read_store_files(store) == FILES | {"/d/50% + [x].gz": b"new"}


def test_failed_write_leaves_store_unchanged(store):
    with pytest.raises(ZeroDivisionError), store.publish("/d/.hidden") as handle:
        handle.write(b"half")
        raise ZeroDivisionError
    assert read_store_files(store) == FILES


def test_rerun_reclaims_temp_file_from_killed_run(tmp_path):
    store = make_store(tmp_path, {})
    crash_script = f"""
import os
from spoolway.storage import open_store
with open_store({store.root!r}).publish("/new/file") as handle:
    handle.write(b"more than half" * 9999)
    os._exit(1)
"""
    subprocess.run([sys.executable, "-c", crash_script], cwd=Path(__file__).parents[1])
    assert len(read_store_files(store)) == 1 and list(store.entries("/new")) == []
    with store.publish("/new/file") as handle:
        handle.write(b"whole")
    assert read_store_files(store) == {"/new/file": b"whole"}


def test_concurrent_writes_to_same_path_are_isolated(store):
    with store.publish("/file") as first_writer:
        first_writer.write(b"a" * 20000)
        with pytest.raises(ZeroDivisionError), store.publish("/file") as second_writer:
            second_writer.write(b"b")
            raise ZeroDivisionError
        with store.publish("/file") as third_writer:
            third_writer.write(b"c")
        first_writer.write(b"a")
    assert read_store_files(store) == FILES | {"/file": b"a" * 20001}


@pytest.mark.parametrize(
    "path", ["/d/sub", "/d/.hidden/x", "/d/../x", "/d/", "/a\0b", "/" + "n" * 300]
)
def test_publish_rejects_invalid_paths(store, path):
    with pytest.raises(FileCreateError), store.publish(path) as handle:
        handle.write(b"x")
    assert read_store_files(store) == FILES


def test_hot_file_is_fetched_only_twice(store):
    opened_paths = []
    cache = HotFileCache(
        SimpleNamespace(open=lambda path: opened_paths.append(path) or store.open(path))
    )
    for path in ["/d/sub/deep"] * 9 + ["/d/.hidden"]:
        with cache.open(path) as handle:
            assert handle.read() == FILES[path]
    assert opened_paths == ["/d/sub/deep", "/d/sub/deep", "/d/.hidden"]


@pytest.mark.parametrize("uri", ["/a/100%25", "file:/a/100%25", "file:///a/100%25/"])
def test_local_uris_are_not_percent_decoded(uri):
    store = open_store(uri)
    assert isinstance(store, MountedStore) and store.root == "/a/100%25"


def test_resolve_location_requires_matching_file_system():
    assert resolve_location("/data", "hdfs://one:1") == "hdfs://one:1/data"
    assert resolve_location("hdfs://one:1/data", "hdfs://one:1") == resolve_location(
        "hdfs://one:1/data", None
    )
    for other_fs_uri in ("hdfs://two:1", "webhdfs://one:1"):
        with pytest.raises(ValueError, match="does not lie on"):
            resolve_location("hdfs://one:1/data", other_fs_uri)


def test_save_adds_version_and_load_ignores_incomplete_version(spark, out):
    assert out.load("table") is None
    first_version_df = out.save("table", spark.range(1))
    out.save("table", spark.range(2))
    out.store.make_dir("/table.3")
    assert (first_version_df.count(), out.load("table").count()) == (1, 2)


def test_folder_discards_only_tables_it_saved(spark, out):
    out.save("earlier", spark.range(1))
    next_run_folder = Folder(spark, out.uri)
    next_run_folder.save("own", spark.range(1))
    next_run_folder.discard(lambda name: True)
    assert [entry.file_path for entry in out.store.entries("/")] == ["/earlier"]


def test_scratch_and_materialized_tables_use_checkpoint_dir_and_are_cleaned_up(spark):
    with Scratch(spark) as scratch, workspace(spark):
        (table_file,) = pinned(spark.range(0, 3, 1, 1)).inputFiles()
        assert all(
            spark.conf.get("spark.checkpoint.dir") in uri
            for uri in (scratch.uri, table_file)
        )
        with pytest.raises(ValueError, match="leads out"):
            scratch.file_remover()("/../other")
    assert not scratch.store.exists("/") and not open_store(
        table_file.rpartition("/")[0]
    ).exists("/")


def test_metrics_fall_back_to_table_when_observation_is_missing(spark):
    df = spark.range(5)
    assert save_with_metrics(df, "max(id)", "count(*)")[1:] == (4, 5)
    assert save_with_metrics(df, "max(id)", "count(*)", save=lambda observed_df: df)[
        1:
    ] == (4, 5)


def test_cluster_requires_shared_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=sc, conf={}))


def test_store_preserves_mtime_and_permission_until_overwrite(store):
    with store.publish("/d/dated", mtime_ms=5, is_readable=False) as handle:
        handle.write(b"x")
    assert ("/d/dated", False, 1, 5, False) in set(store.entries("/d")) & {
        store.describe("/d/dated")
    }
    assert [entry.file_path for entry in store.entries("/")] == ["/d"]
    with pytest.raises(FileOpenError, match="unreadable"):
        store.open("/d/dated")
    with store.publish("/d/dated") as handle:
        handle.write(b"again")
    assert (
        store.describe("/d/dated").is_readable
        and store.describe("/d/dated").mtime_ms > 5
    )


@pytest.mark.parametrize("name", ["list_directories"])
def test_directory_listing_plans_support_arrow_file_systems(
    spark, test_data_dir, monkeypatch, name
):
    monkeypatch.setattr(
        "spoolway.folders.open_store",
        lambda uri: ArrowStore(LocalFileSystem(), open_store(uri).root),
    )
    data_dir = f"{test_data_dir}/sf0.001"
    assert_same_rows(
        PLANS[name](spark, data_dir).collect(), MODELS[name](Tables(data_dir))
    )
