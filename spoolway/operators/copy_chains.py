"""Planning and lineage for a sequence of dependent uploads, downloads and moves between a local and a remote store.

A *location*, held in the ``place`` columns, is a path prefixed with ``/local`` or ``/remote``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spoolway.folders import save_with_metrics, pinned, materialize_result
from spoolway.functions.paths import parent, self_and_ancestors
from spoolway.operators.copying import Copier, Site
from spoolway.operators.joins import lookup_join
from spoolway.operators.sequences import (
    ABSENT,
    FILE,
    FOLDER,
    LOCKED,
    resolve_request_outcomes,
)
from spoolway.sources.listing import look_up_paths
from spoolway.storage import Store

_VISITS_SQL = f"""stack(2,
    'source', source_place, {FILE}, IF(deletes, {ABSENT}, NULL),
    'target', target_place, IF(overwrites, {ABSENT | FILE | LOCKED}, {ABSENT}), {FILE}
) AS (role, place, accepts, leaves)"""


def trace_file_lineage(requests: DataFrame, uploader: Copier) -> DataFrame:
    """Return every file that exists after all requests, with the original file that its content came from.

    Requests with ``is_upload`` follow the direction of ``uploader`` and overwrite only with ``allow_overwrite``. The
    others run in reverse and always overwrite. Only the initial state of the stores can block a target.
    """
    changes = materialize_result(
        requests.sparkSession, lambda: _get_latest_changes(requests, uploader)
    )
    original_files = _files(uploader.source, "local").unionByName(
        _files(uploader.target, "remote")
    )
    unchanged_files = original_files.join(changes, "place", "left_anti").selectExpr(
        "place", "place AS origin", "0 AS hops"
    )
    files = unchanged_files.unionByName(changes.where("origin IS NOT NULL"))
    origin_exprs = _split_location("origin", "origin_store", "origin_path")
    return files.selectExpr(
        *_split_location("place", "store", "file_path"), *origin_exprs, "hops"
    )


def plan_moves(requests: DataFrame, uploader: Copier, store: Store) -> DataFrame:
    """Plan ``trace_file_lineage``-style requests against a real file system, where new directories also block targets.

    Returns the requests with their paths, locations and ``status``. Those that are 'moved' or 'copied' also have an
    ``origin``: the current location of their content. ``origin_ends_as``, ``source_ends_as`` and
    ``target_ends_as`` are the final states of these locations, if they change. The catalogs of ``uploader`` are
    only used to determine which destinations refer to directories.
    """
    requests = pinned(_prepare_transfers(requests, uploader, Copier.resolve))
    visits = pinned(
        resolve_request_outcomes(
            _get_visits_with_state(requests.where("source_path IS NOT NULL"), store)
        )
    )
    final_states = pinned(
        _get_final_states(visits).selectExpr("place", "final_state AS ends_as")
    )
    origins = lookup_join(
        _resolve_origins(visits),
        final_states.toDF("origin", "origin_ends_as"),
        ["origin"],
        ["request_id"],
    )

    is_fatal = F.expr(
        f"bool_or(found & accepts = 0 AND (role != 'target' OR found = {FOLDER})) AS is_fatal"
    )
    final_state_exprs = [
        F.expr(f"max(IF(role = '{role}', ends_as, NULL)) AS {role}_ends_as")
        for role in ("source", "target")
    ]
    outcomes = lookup_join(visits, final_states, ["place"], ["request_id"]).groupBy(
        "request_id"
    )
    outcomes = outcomes.agg(F.bool_and("ok").alias("ok"), is_fatal, *final_state_exprs)
    status_expr = "CASE WHEN ok THEN IF(deletes, 'moved', 'copied') WHEN NOT is_fatal THEN 'conflict' ELSE 'failed' END"
    plan = requests.join(outcomes, "request_id", "left").join(
        origins, "request_id", "left"
    )
    return plan.selectExpr(
        *requests.columns,
        f"{status_expr} AS status",
        "origin",
        "origin_ends_as",
        "source_ends_as",
        "target_ends_as",
    )


def _get_visits_with_state(requests: DataFrame, store: Store) -> DataFrame:
    """Return a row for each request's source, target and directories to create, with their current ``state``."""
    endpoint_visits = requests.selectExpr("request_id", _VISITS_SQL)
    target_dirs = requests.select("request_id", parent("target_place").alias("folder"))
    ancestors = pinned(
        target_dirs.select("folder")
        .distinct()
        .withColumn("place", F.explode(self_and_ancestors("folder")))
    )
    state_expr = f"CASE WHEN is_dir THEN {FOLDER} WHEN is_readable THEN {FILE} ELSE {LOCKED} END AS state"
    existing_paths = look_up_paths(
        endpoint_visits.select("place").union(ancestors.select("place")), store
    )

    def with_state(df: DataFrame, salt_col: str) -> DataFrame:
        states = existing_paths.selectExpr("file_path AS place", state_expr)
        return lookup_join(df, states, ["place"], [salt_col]).fillna({"state": ABSENT})

    # Directories are never deleted, so existing ones cannot affect any request.
    missing_dirs = with_state(ancestors, "folder").where(f"state != {FOLDER}")
    missing_dirs = pinned(
        missing_dirs.groupBy("folder").agg(
            F.collect_list(F.struct("place", "state")).alias("lacking")
        )
    )
    ancestor_visits = lookup_join(
        target_dirs, missing_dirs, ["folder"], ["request_id"], "inner"
    ).selectExpr(
        "request_id",
        "inline(lacking)",
        "'above' AS role",
        f"{ABSENT | FOLDER} AS accepts",
        f"{FOLDER} AS leaves",
    )
    return with_state(endpoint_visits, "request_id").unionByName(ancestor_visits)


def _prepare_transfers(
    requests: DataFrame,
    uploader: Copier,
    prepare: Callable[[Copier, DataFrame], DataFrame],
) -> DataFrame:
    uploads = prepare(uploader, requests.where("is_upload"))
    downloads = prepare(uploader.reversed(), requests.where("NOT is_upload"))
    return uploads.unionByName(downloads).selectExpr(
        "*",
        "IF(is_upload, '/local', '/remote') || source_path AS source_place",
        "IF(is_upload, '/remote', '/local') || target_path AS target_place",
        "delete_source IS TRUE AS deletes",
        "NOT is_upload OR allow_overwrite IS TRUE AS overwrites",
    )


def _get_latest_changes(requests: DataFrame, uploader: Copier) -> DataFrame:
    """Return each location that the requests modify, with the ``origin`` and ``hops`` of its final file, if any."""
    valid_requests = _prepare_transfers(requests, uploader, Copier.plan).where(
        "source_path IS NOT NULL AND NOT target_blocked"
    )
    state_expr = f"IF(IF(role = 'source', source_readable, target_exists), {FILE}, {ABSENT}) AS state"
    visits = valid_requests.selectExpr(
        "request_id", "source_readable", "target_exists", _VISITS_SQL
    ).selectExpr("*", state_expr)
    visits = pinned(resolve_request_outcomes(visits))
    return (
        _get_final_states(visits)
        .join(_resolve_origins(visits), "request_id", "left")
        .select("place", "origin", "hops")
    )


def _get_final_states(visits: DataFrame) -> DataFrame:
    """Return each modified location's ``final_state`` and, if it is a file, the request that wrote it."""
    latest_exprs = F.expr("max(request_id) AS request_id"), F.expr(
        "max_by(leaves, request_id) AS final_state"
    )
    final_states = (
        visits.where("ok AND leaves IS NOT NULL").groupBy("place").agg(*latest_exprs)
    )
    return final_states.withColumn(
        "request_id", F.expr(f"IF(final_state = {FILE}, request_id, NULL)")
    )


def _resolve_origins(visits: DataFrame) -> DataFrame:
    """Trace each successful request's source back to the original file using pointer doubling.

    Only requests that read another request's output take part in the iterations.
    """
    sources = visits.where("ok AND role = 'source'")
    root_requests = pinned(
        sources.where("left_by IS NULL").selectExpr("request_id", "place AS origin")
    )
    chains = pinned(
        sources.where("left_by IS NOT NULL").selectExpr(
            "request_id", "left_by AS parent", "1 AS hops"
        )
    )
    advanced = True
    while advanced:
        parents = chains.selectExpr(
            "request_id AS parent", "struct(parent, hops) AS above"
        )
        extended_chains = lookup_join(
            chains, parents, ["parent"], ["request_id"]
        ).selectExpr(
            "request_id",
            "coalesce(above.parent, parent) AS parent",
            "hops + coalesce(above.hops, 0) AS hops",
            "above IS NOT NULL AS has_advanced",
        )
        chains, advanced = save_with_metrics(extended_chains, "count_if(has_advanced)")
    resolved_chains = lookup_join(
        chains, root_requests.toDF("parent", "origin"), ["parent"], ["request_id"]
    )
    return root_requests.selectExpr("*", "1 AS hops").union(
        resolved_chains.selectExpr("request_id", "origin", "hops + 1")
    )


def _files(site: Site, store_name: str) -> DataFrame:
    return site.catalog.where("NOT is_dir").selectExpr(
        f"'/{store_name}' || file_path AS place"
    )


def _split_location(
    location_col: str, store_col: str, path_col: str
) -> tuple[str, str]:
    return (
        f"split_part({location_col}, '/', 2) AS {store_col}",
        f"substring({location_col}, locate('/', {location_col}, 2)) AS {path_col}",
    )
