"""Tests for job I/O and shuffle volume, measured from completed stage metrics. All rows are synthetic."""

import os
import random
from collections import Counter
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spoolway import settings
from spoolway.folders import Folder, Scratch
from spoolway.operators.lineage import find_downstream_jobs
from spoolway.operators.rolling import RollPolicy
from spoolway.operators.sequences import ABSENT, FILE, FOLDER, resolve_request_outcomes
from spoolway.operators.sinks import FileSink
from spoolway.streaming.sink import RollingWriter
from spoolway.streaming.state import KeyedStateTable
from tests.helpers import read_store_files, make_store, read_output_files


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with small-input optimizations disabled, so it plans as it would for large tables."""
    session = spark.newSession()
    session.conf.set(settings.SMALL_INPUT_BYTES.key, 0)
    session.conf.set(settings.MIN_CHUNK_ROWS.key, 4000)
    session.conf.set(settings.MAX_CHUNK_ROWS.key, 4000)
    return session


@contextmanager
def work_done(spark):
    """Yield a counter filled on exit with the rows read, rows written and bytes shuffled by the block's stages."""
    sc, metrics = spark.sparkContext, Counter()
    sc.setLocalProperty(
        "spark.jobGroup.id", job_group_id := f"measured-{random.random()}"
    )
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo,
        sc.statusTracker().getJobIdsForGroup(job_group_id),
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if sc.statusTracker().getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.update(
                read=stage.inputRecords(),
                written=stage.outputRecords(),
                shuffled=stage.shuffleWriteBytes(),
            )


@pytest.mark.parametrize(
    "sink",
    [
        FileSink("%FILENUM", RollPolicy(0, 10_000)),
        FileSink("%FILENUM", RollPolicy(10)),
        FileSink(name_column="name"),
    ],
    ids=["bytes", "rows", "names"],
)
def test_skewed_sink_shuffles_payload_about_once(spark, cluster, tmp_path, sink):
    payload_expr = "array_join(transform(sequence(1, 16), part -> sha2(concat(id, '-', part), 256)), '') AS line_text"
    df = spark.range(20_000).selectExpr(
        "IF(id % 4 > 0, 0, id % 97) AS sink_id", "id AS seq", payload_expr
    )
    df = df.selectExpr(
        "*",
        "string(IF(sink_id = 0, seq DIV 10, 0)) AS name",
        "TIMESTAMP_NTZ '2024-03-04' AS ts",
    )
    df.write.parquet(f"{tmp_path}/in")
    baseline_out = Folder(spark, f"{tmp_path}/plain")
    split_out = Folder(cluster, f"{tmp_path}/split")
    sink.write(spark.read.parquet(f"{tmp_path}/in"), baseline_out)
    with work_done(spark) as metrics:
        sink.write(cluster.read.parquet(f"{tmp_path}/in"), split_out)
    assert read_output_files(split_out) == read_output_files(baseline_out)
    assert metrics["shuffled"] == pytest.approx(20_000 * 1024, rel=0.15)


def test_skewed_sink_plans_file_boundaries_from_materialized_projection(
    cluster, tmp_path
):
    df = cluster.range(20_000).selectExpr(
        "0L AS sink_id", "id AS seq", "'text' AS line_text"
    )
    df.write.parquet(f"{tmp_path}/in")
    stream = FileSink("%FILENUM").stream(cluster.read.parquet(f"{tmp_path}/in"))
    assert stream.is_split and not set(stream.hot_part().rows.inputFiles()) & set(
        stream.rows.inputFiles()
    )


def test_sink_reads_scale_with_batch_size_not_state_size(cluster, tmp_path):
    writer = RollingWriter(
        FileSink("%FILENUM", RollPolicy(2)), Folder(cluster, str(tmp_path))
    )
    read_counts = []
    for step in range(12):
        batch_df = cluster.range(50 * step, 50 * step + 50).selectExpr(
            "id AS sink_id", "id AS seq", "'x' AS line_text"
        )
        with work_done(cluster) as metrics:
            writer.write(batch_df, f"{step:02}")
        read_counts.append(metrics["read"])
    assert (
        min(read_counts[-3:]) <= 1.1 * read_counts[1] and writer.states().count() == 600
    )


def test_keyed_state_table_limits_write_amplification(cluster, tmp_path):
    table = KeyedStateTable(Folder(cluster, str(tmp_path)), ["id"])
    expected = {}
    with work_done(cluster) as metrics:
        for step in range(20):
            updates_df = cluster.range(9000 * step, 9000 * step + 10_000).withColumn(
                "step", F.lit(step)
            )
            table.upsert(f"{step:02}", lambda: updates_df)
            table.tidy(f"{step:02}")
            expected |= dict.fromkeys(range(9000 * step, 9000 * step + 10_000), step)
    assert metrics["written"] < 4 * 200_000 and len(list(tmp_path.iterdir())) <= 5
    assert dict(table.read().collect()) == expected and table.read().count() == len(
        expected
    )
    assert sorted(table.around(cluster.range(8999, 9001), "99").collect()) == [
        (8999, 0),
        (9000, 1),
    ]


def test_large_scratch_dir_is_deleted_on_executors_without_following_symlinks(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    removed_on_driver = []
    session.conf.set("spark.spoolway.removeEntries", 20)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    external_store = make_store(tmp_path, {"/d/file": b"stays"})
    initial_paths = set(checkpoint_dir.glob("spoolway/*"))

    def track_removals(remove_fn):
        return lambda path, **kwargs: removed_on_driver.append(path) or remove_fn(
            path, **kwargs
        )

    with Scratch(session) as scratch:
        make_store(
            scratch.store.root,
            {f"/top/{n % 30 if n % 2 else 'hot'}/{n}.dat": b"" for n in range(600)},
        )
        os.symlink(tmp_path / "d", f"{scratch.store.root}/top/hot/link")
        for name in ("remove", "unlink"):
            monkeypatch.setattr(os, name, track_removals(getattr(os, name)))
    assert sum(str(path).endswith(".dat") for path in removed_on_driver) <= 20
    assert set(checkpoint_dir.glob("spoolway/*")) == initial_paths and read_store_files(
        external_store
    ) == {"/d/file": b"stays"}


def test_long_chain_of_dependent_moves_resolves_in_few_passes(spark):
    source = "'a' || ((id + 1) DIV 2)", FILE, ABSENT, FILE
    target = "'t' || (id DIV 2)", ABSENT, FILE, ABSENT
    accesses_expr = f"stack(2, {', '.join(map(str, source + target))}) AS (place, accepts, leaves, state)"
    with work_done(spark) as metrics:
        resolved_df = resolve_request_outcomes(
            spark.range(1000).selectExpr("id AS request_id", accesses_expr)
        )
        outcomes = dict(resolved_df.select("request_id", "ok").collect())
    assert (
        outcomes == {request_id: request_id % 2 == 0 for request_id in range(1000)}
        and metrics["written"] < 8 * 2000
    )


def test_outcomes_match_sequential_execution_when_groups_are_chunked(spark):
    session = spark.newSession()
    rng = random.Random(0)
    session.conf.set(settings.FOLD_REQUESTS.key, 150)
    states, accesses, expected = {}, [], []
    for request_id in range(400):
        request_accesses = [
            (
                path,
                rng.choice([1, 2, 3, 9, 10, 11]),
                rng.choice([None, ABSENT, FILE, FOLDER]),
            )
            for path in rng.sample("abcdefgh", 2)
        ]
        prior_states = {
            path: states.get(path, ABSENT) for path, _, _ in request_accesses
        }
        succeeded = all(
            prior_states[path] & allowed_mask
            for path, allowed_mask, _ in request_accesses
        )
        states |= {
            path: next_state
            for path, _, next_state in request_accesses
            if succeeded and next_state
        }
        accesses += [(request_id, *access, ABSENT) for access in request_accesses]
        expected += [
            (request_id, path, succeeded, state) for path, state in prior_states.items()
        ]
    schema = "request_id long, place string, accepts int, leaves int, state int"
    resolved_df = resolve_request_outcomes(session.createDataFrame(accesses, schema))
    assert sorted(
        resolved_df.select("request_id", "place", "ok", "found").collect()
    ) == sorted(expected)


@pytest.mark.parametrize(("width", "depth"), [(1, 40), (12, 6)])
def test_lineage_is_exact_for_sparse_and_dense_graphs(spark, width, depth):
    layers = [range(layer * width, layer * width + width) for layer in range(depth)]
    edges = [
        (src, dst)
        for upstream, downstream in pairwise(layers)
        for src in upstream
        for dst in downstream
    ]
    lineage_rows = find_downstream_jobs(
        spark.createDataFrame(edges, "job_id long, downstream_job_id long")
    ).collect()
    assert len(lineage_rows) == width**2 * depth * (depth - 1) // 2
    assert all(hops == dst // width - src // width for src, dst, hops in lineage_rows)
