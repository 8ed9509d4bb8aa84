"""File lineage: the operators that read or write each fixed file, and the resulting job dependencies."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoolway.folders import save_with_metrics, materialize_result
from spoolway.functions import paths
from spoolway.operators.joins import fan_out_join

# The row budget for each iteration's join, as a multiple of the number of pairs found so far.
_JOIN_GROWTH_FACTOR = 4


def _get_fixed_file_operators(configs: DataFrame) -> DataFrame:
    return configs.where(
        "op_kind IN ('source', 'sink') AND NOT has_input AND path_param != ''"
    )


def build_file_registry(configs: DataFrame) -> DataFrame:
    """Return one row per reader or writer of a fixed file with a known server URI."""
    return (
        _get_fixed_file_operators(configs)
        .select(
            "operator_id",
            "job_id",
            F.expr("IF(op_kind = 'source', 'input', 'output') AS register_type"),
            paths.uri_path("path_param").alias("file_name"),
            F.coalesce("fs_uri", paths.uri_file_system("path_param")).alias(
                "server_uri"
            ),
        )
        .where("server_uri IS NOT NULL")
    )


def build_job_edges(configs: DataFrame, home_dir: str) -> DataFrame:
    """Return an edge from each job that writes a file to every other job that reads it."""
    operators = _get_fixed_file_operators(configs).withColumn(
        "path", paths.resolve_configured_path("path_param", home_dir)
    )
    writers = operators.where("op_kind = 'sink'").select("path", "job_id").distinct()
    readers = (
        operators.where("op_kind = 'source'")
        .selectExpr("path", "job_id AS downstream_job_id")
        .distinct()
    )
    edges = fan_out_join(readers, writers, ["path"], ["downstream_job_id"])
    return (
        edges.where("job_id != downstream_job_id")
        .select("job_id", "downstream_job_id")
        .distinct()
    )


def find_downstream_jobs(edges: DataFrame) -> DataFrame:
    """Pair each job with every other job reachable from it, with the shortest path length as ``hops``.

    Once all paths of up to n hops are known, every longer shortest path has a prefix of exactly n hops.
    Each iteration extends those prefixes with known paths of up to ``stride`` hops. In a sparse graph the
    stride doubles, so long paths take few iterations. In a dense graph it stays at one hop, so no join is
    much larger than the result.
    """
    return materialize_result(
        edges.sparkSession, lambda: _compute_transitive_closure(edges)
    )


def _compute_transitive_closure(edges: DataFrame) -> DataFrame:
    pair_keys = ["job_id", "downstream_job_id"]
    frontier, num_pairs, depth = save_with_metrics(
        edges.withColumn("hops", F.lit(1)), "count(*)", "max(hops)"
    )
    closure, max_hops = frontier, depth
    while num_pairs and max_hops == depth:
        prefixes = frontier.where(f"hops = {depth}").selectExpr(
            "job_id", "downstream_job_id AS via"
        )
        suffixes = closure.selectExpr("job_id AS via", "downstream_job_id", "hops")
        stride = (
            _max_hops_within_budget(prefixes, suffixes, _JOIN_GROWTH_FACTOR * num_pairs)
            if depth > 1
            else 1
        )
        extended_paths = fan_out_join(
            prefixes, suffixes.where(f"hops <= {stride}"), ["via"], ["job_id"]
        )
        extended_paths = extended_paths.where("job_id != downstream_job_id").selectExpr(
            *pair_keys, f"hops + {depth} AS hops"
        )
        new_paths = (
            closure.unionByName(extended_paths)
            .groupBy(pair_keys)
            .agg(F.expr("min(hops) AS hops"))
            .where(f"hops > {depth}")
        )
        frontier, num_added, max_hops = save_with_metrics(
            new_paths, "count(*)", "max(hops)"
        )
        closure = closure.unionByName(frontier)
        num_pairs = num_pairs + num_added
        depth = depth + stride
    return closure


def _max_hops_within_budget(
    prefixes: DataFrame, suffixes: DataFrame, row_budget: int
) -> int:
    """Return the maximum suffix length in hops (at least 1) that keeps the join within ``row_budget`` rows."""
    log2_bucket = F.ceil(F.log2("hops")).alias("octave")
    bucket_stats = (
        suffixes.groupBy("via", log2_bucket)
        .agg(F.count("*").alias("tails"), F.max("hops").alias("hops"))
        .join(prefixes.groupBy("via").agg(F.count("*").alias("heads")), "via", "left")
        .groupBy("octave")
        .agg(F.max("hops"), F.expr("coalesce(sum(double(heads) * tails), 0)"))
    )
    _, strides, costs = zip(*sorted(bucket_stats.collect()))
    return max(
        (
            stride
            for stride, cost in zip(strides, accumulate(costs))
            if cost <= row_budget
        ),
        default=1,
    )
