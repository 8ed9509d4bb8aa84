"""Command-line interface for running a plan on a folder of tables, or a job on a file store."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoolway.folders import Folder, pinned, run_concurrently, workspace
from spoolway.jobs import ingest, transfers, upkeep
from spoolway.operators.copying import Copier, Name, Site
from spoolway.operators.rolling import RollPolicy
from spoolway.operators.scanning import DEFAULT_SLEEP_SECONDS
from spoolway.operators.sinks import FileSink
from spoolway.plans.index import PLANS
from spoolway.session import build_session
from spoolway.sources.blocks import checksums, read_ranges
from spoolway.sources.listing import (
    build_directory_table,
    poll_folders,
    require_directory,
    walk_store,
)
from spoolway.storage import Store, resolve_location
from spoolway.streaming.flows import IngestFlow, ScanFlow, TextFlow, VerifiedFetchFlow
from spoolway.streaming.pacing import RateLimitedGenerator
from spoolway.streaming.sink import RollingWriter
from spoolway.streaming.watcher import FolderWatcher


def _source(arguments: argparse.Namespace, out: Folder) -> Store:
    folder = Folder(out.spark, resolve_location(arguments.source, arguments.fs_uri))
    root = folder.store.describe("/")
    if not (root and root.is_dir):
        raise SystemExit(f"the source {folder.uri} is not a folder")
    return folder.store


def _run(arguments: argparse.Namespace, out: Folder) -> DataFrame:
    """Run a plan over a data folder and save its result."""
    plan = PLANS[arguments.plan]
    options = (
        {"output_dir": out.uri}
        if "output_dir" in inspect.signature(plan).parameters
        else {}
    )
    return out.save("result", plan(out.spark, arguments.data, **options))


def _inventory(arguments: argparse.Namespace, out: Folder) -> DataFrame:
    """Recursively list a folder and save the result as a catalog."""
    store = _source(arguments, out)
    catalog_df = walk_store(out.spark, store)
    return out.save(
        "catalog", checksums(catalog_df, store) if arguments.checksums else catalog_df
    )


def _ingest(arguments: argparse.Namespace, out: Folder) -> DataFrame:
    """Ingest lines from the files currently in the given directories into size-limited output files."""
    store = _source(arguments, out)
    for folder in arguments.dirs if arguments.strict else ():
        require_directory(store, folder)
    polls = poll_folders(build_directory_table(out.spark, *arguments.dirs), store)
    return ingest.scan_read_write(
        polls,
        store,
        out,
        pattern=arguments.pattern,
        bytes_per_file=arguments.bytes_per_file,
    )


def _compact(arguments: argparse.Namespace, out: Folder) -> DataFrame:
    """Compact the small files under a folder into larger files with an index. Source files are kept."""
    store = _source(arguments, out)
    small_files_df = walk_store(out.spark, store).where(
        f"is_readable AND byte_length < {arguments.smaller_than}"
    )
    ranges_df = small_files_df.selectExpr(
        "file_path", "mtime_ms", "0L AS start", "byte_length AS stop"
    )
    contents_df = pinned(
        read_ranges(ranges_df, store).withColumnRenamed("data", "file_bytes")
    )
    return upkeep.compact(
        contents_df,
        out,
        smaller_than=arguments.smaller_than,
        target_bytes=arguments.bytes_per_file,
    )


def _copy(arguments: argparse.Namespace, out: Folder) -> DataFrame:
    """Copy the files listed in a CSV file with request ID, source name and target name columns."""
    schema = "request_id bigint, source string, target string"
    requests_df = out.spark.read.csv(arguments.requests, schema, mode="FAILFAST")
    source = Site(_source(arguments, out))
    target = Site(Folder(out.spark, arguments.target).store)
    copier = Copier(source, target, Name(column="source"), Name(column="target"))
    return transfers.copy_listed(
        requests_df, copier, out, overwrite=arguments.overwrite
    )


def _sync(arguments: argparse.Namespace, out: Folder) -> DataFrame:
    """Sync a mirror folder with its source."""
    stores = _source(arguments, out), Folder(out.spark, arguments.target).store
    catalogs = run_concurrently(
        out.spark,
        lambda: walk_store(out.spark, stores[0]),
        lambda: walk_store(out.spark, stores[1]),
    )
    source, mirror = map(Site, stores, catalogs)
    return transfers.sync_mirror(source, "/", mirror, "/", out)


def _watch(arguments: argparse.Namespace, out: Folder) -> DataFrame | None:
    """Continuously read new and modified files from the given directories."""
    flow = TextFlow(_source(arguments, out), out)
    _run_watcher(arguments, out, flow)
    return flow.lines()


def _roll(arguments: argparse.Namespace, out: Folder) -> DataFrame | None:
    """Continuously ingest lines from new and modified files into size-limited rolling files."""
    flow = IngestFlow(
        _source(arguments, out),
        out,
        RollPolicy(bytes_per_file=arguments.bytes_per_file),
        pattern=None,
    )
    _run_watcher(arguments, out, flow)
    return flow.writer.finish()


def _fetch(arguments: argparse.Namespace, out: Folder) -> DataFrame | None:
    """Continuously copy new and modified files to another store and verify each copy."""
    target = Site(Folder(out.spark, arguments.target).store)
    flow = VerifiedFetchFlow(Site(_source(arguments, out)), target, "/", out)
    _run_watcher(arguments, out, flow)
    return flow.log.read()


def _generate(arguments: argparse.Namespace, out: Folder) -> DataFrame | None:
    """Write numbered lines at a fixed rate to generate load for a flow."""
    feed_sizes_df = out.spark.range(1).select(
        F.posexplode(F.lit(arguments.rows)).alias("feed", "rows")
    )
    rate_options = {
        "period_ms": arguments.period_ms,
        "init_delay": arguments.init_delay,
    }
    policy = RollPolicy(rows_per_file=arguments.rows_per_file)
    writer = RollingWriter(
        FileSink(
            "%FILENUM_%TIME.txt",
            policy,
            key="feed",
            order=("n",),
            data_column="message",
        ),
        out,
    )
    RateLimitedGenerator(feed_sizes_df, "rows", out, **rate_options).run(writer.write)
    return writer.finish()


def _run_watcher(arguments: argparse.Namespace, out: Folder, flow: ScanFlow) -> None:
    options = {
        name: getattr(arguments, name)
        for name in ("pattern", "strict", "sleep_time", "init_delay")
    }
    watcher = FolderWatcher(
        _source(arguments, out), arguments.dirs, out, flow, **options
    )
    with watcher.running() as query:
        if arguments.until_caught_up:
            watcher.await_caught_up(query)
        else:
            query.awaitTermination()


def _add_command(
    subparsers: argparse.Action,
    job: Callable,
    *,
    has_source: bool = True,
    has_dirs: bool = False,
) -> argparse.ArgumentParser:
    command = subparsers.add_parser(
        job.__name__.lstrip("_"), help=job.__doc__, description=job.__doc__
    )
    command.set_defaults(job=job)
    command.add_argument(
        "--output", required=True, help="folder for files, logs and checkpoints"
    )
    command.add_argument(
        "--local-cores",
        type=int,
        help="run on this machine, not on the submitted cluster",
    )
    if has_source:
        command.add_argument(
            "--source", required=True, help="path or URI of the store to read"
        )
        command.add_argument(
            "--fs-uri", help="scheme://authority that the source must lie on"
        )
    if has_dirs:
        command.add_argument(
            "--dirs", nargs="+", default=["/"], help="directories within the source"
        )
        command.add_argument(
            "--pattern", help="Java regular expression that whole file names must match"
        )
        command.add_argument(
            "--strict", action="store_true", help="fail if a directory does not exist"
        )
    return command


def _add_streaming_command(
    subparsers: argparse.Action, job: Callable
) -> argparse.ArgumentParser:
    command = _add_command(subparsers, job, has_dirs=True)
    command.add_argument(
        "--sleep-time",
        type=float,
        default=DEFAULT_SLEEP_SECONDS,
        help="least seconds between polls",
    )
    command.add_argument(
        "--init-delay", type=float, default=0.0, help="seconds before the first poll"
    )
    command.add_argument(
        "--until-caught-up",
        action="store_true",
        help="stop once the files there now are done",
    )
    return command


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spoolway", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("plans", help="List the plans that 'run' knows.")

    command = _add_command(subparsers, _run, has_source=False)
    command.add_argument("plan", choices=PLANS, metavar="PLAN")
    command.add_argument("--data", required=True, help="folder of Parquet tables")

    command = _add_command(subparsers, _inventory)
    command.add_argument(
        "--checksums",
        action="store_true",
        help="also read every file for its MD5 and CRC-32",
    )

    command = _add_command(subparsers, _ingest, has_dirs=True)
    command.add_argument("--bytes-per-file", type=int, default=128 << 20)

    command = _add_command(subparsers, _compact)
    command.add_argument(
        "--smaller-than",
        type=int,
        default=1 << 20,
        help="bytes below which a file is small",
    )
    command.add_argument("--bytes-per-file", type=int, default=128 << 20)

    command = _add_command(subparsers, _copy)
    command.add_argument(
        "--target", required=True, help="path or URI of the store to write"
    )
    command.add_argument("--requests", required=True, help="the CSV file")
    command.add_argument(
        "--overwrite", action="store_true", help="replace existing targets"
    )

    command = _add_command(subparsers, _sync)
    command.add_argument("--target", required=True, help="path or URI of the mirror")

    _add_streaming_command(subparsers, _watch)
    _add_streaming_command(subparsers, _roll).add_argument(
        "--bytes-per-file", type=int, default=128 << 20
    )
    _add_streaming_command(subparsers, _fetch).add_argument(
        "--target", required=True, help="path or URI to copy to"
    )

    command = _add_command(subparsers, _generate, has_source=False)
    command.add_argument(
        "--rows",
        type=int,
        nargs="+",
        required=True,
        help="the number of lines of each feed",
    )
    command.add_argument(
        "--period-ms", type=float, required=True, help="milliseconds between two lines"
    )
    command.add_argument(
        "--init-delay", type=float, default=0.0, help="seconds before the first line"
    )
    command.add_argument("--rows-per-file", type=int, default=100)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "plans":
        for name, plan in PLANS.items():
            print(f"{name:30}{plan.__doc__.splitlines()[0]}")
        return
    out = Folder(build_session(arguments.local_cores), arguments.output)
    with workspace(out.spark):
        result_df = arguments.job(arguments, out)
    if result_df is not None:
        result_df.show()
    print(f"Output is in {out.uri}")
