"""Runnable jobs: each reads the stored tables of a tenant folder and returns its result.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one Parquet table per
name (``workspaces.parquet``, ``snapshots.parquet``, ...). Jobs that write files put
them in a fresh folder below the session's checkpoint folder and return what they
stored; the library functions they call take explicit output paths for production use.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantmap.operators import access, critical, estate, graph, history, migration, nodes, recreated, versions
from tenantmap.plans import catalog as catalog_plans
from tenantmap.plans import crawl, nightly, publish
from tenantmap.session import materialize, new_work_dir
from tenantmap.sources import export, fetch, imports, responses
from tenantmap.tables import Catalog, read_table

# Default pair of exports compared by the two-export reports: the exports of these days.
DEFAULT_OLD_DAY = "2026-11-12"
DEFAULT_NEW_DAY = "2026-11-13"
# Default export minute of a publishing run.
DEFAULT_PUBLISH_TS = dt.datetime(2026, 12, 7, 12, 0, tzinfo=dt.timezone.utc)
# Default times of the look back at the lineage: Mondays at noon.
DEFAULT_AS_OF = tuple(dt.datetime(2026, 11, day, 12, 0, tzinfo=dt.timezone.utc) for day in (2, 9, 16, 23, 30))


def _cat(spark: SparkSession, root: str) -> Catalog:
    return Catalog.load(spark, root)


def _active(cat: Catalog) -> DataFrame:
    return nodes.active_workspaces(cat.workspaces, cat.users)


def _nodes(spark: SparkSession, root: str, names: Iterable[str] | None = None) -> DataFrame:
    return nodes.build_nodes(_cat(spark, root), names)


# Node table and its parts.

def build_nodes(spark: SparkSession, root: str, names: Iterable[str] | None = None) -> DataFrame:
    """The node table of the workspaces called ``names`` (default: all)."""
    return _nodes(spark, root, names)


def active_workspaces(spark: SparkSession, root: str) -> DataFrame:
    return _active(_cat(spark, root))


def missing_categories(spark: SparkSession, root: str) -> DataFrame:
    return nodes.missing_categories(_cat(spark, root))


def user_nodes(spark: SparkSession, root: str) -> DataFrame:
    cat = _cat(spark, root)
    return nodes.user_nodes(cat.users, _active(cat))


def workspace_nodes(spark: SparkSession, root: str) -> DataFrame:
    cat = _cat(spark, root)
    return nodes.workspace_nodes(_active(cat), cat.users)


def dataflow_nodes(spark: SparkSession, root: str) -> DataFrame:
    cat = _cat(spark, root)
    return nodes.dataflow_nodes(cat.dataflows, _active(cat))


def datasource_nodes(spark: SparkSession, root: str) -> DataFrame:
    cat = _cat(spark, root)
    return nodes.datasource_nodes(cat.datasources, _active(cat))


def upstream_rollup(spark: SparkSession, root: str) -> DataFrame:
    return nodes.upstream_rollup(read_table(spark, root, "upstream"))


def dataset_nodes(spark: SparkSession, root: str) -> DataFrame:
    cat = _cat(spark, root)
    return nodes.dataset_nodes(cat.datasets, cat.upstream, _active(cat))


def report_nodes(spark: SparkSession, root: str) -> DataFrame:
    cat = _cat(spark, root)
    return nodes.report_nodes(cat.reports, _active(cat))


def tile_rollup(spark: SparkSession, root: str) -> DataFrame:
    return nodes.tile_rollup(read_table(spark, root, "tiles"))


def dashboard_nodes(spark: SparkSession, root: str) -> DataFrame:
    cat = _cat(spark, root)
    return nodes.dashboard_nodes(cat.dashboards, cat.tiles, _active(cat))


def styled_nodes(spark: SparkSession, root: str) -> DataFrame:
    return nodes.styled_nodes(_nodes(spark, root), read_table(spark, root, "node_styles"))


def _flat(spark: SparkSession, root: str) -> DataFrame:
    return export.flat_nodes(styled_nodes(spark, root))


def export_nodes_csv(spark: SparkSession, root: str) -> DataFrame:
    """The CSV export as ``line_no, line``, also written as one file."""
    lines = export.csv_lines(_flat(spark, root))
    export.write_lines(lines, new_work_dir(spark, "export") + "/nodes.csv")
    return lines


def diagram_lines(spark: SparkSession, root: str) -> DataFrame:
    """The diagram-import text as ``line_no, section, line``, also written as one file."""
    lines = export.diagram_lines(_flat(spark, root))
    export.write_lines(lines, new_work_dir(spark, "diagram") + "/diagram.txt")
    return lines


def publish_diagram(spark: SparkSession, root: str, ts: dt.datetime = DEFAULT_PUBLISH_TS,
                    names: Iterable[str] | None = None) -> DataFrame:
    return publish.publish_diagram(spark, _cat(spark, root), read_table(spark, root, "node_styles"),
                                   new_work_dir(spark, "publish"), ts, names)


def workspace_diagrams(spark: SparkSession, root: str, names: Iterable[str] | None = None) -> DataFrame:
    """The node lines of one diagram per workspace, each also written as one file."""
    styled = nodes.styled_nodes(nodes.nodes_by_workspace(_cat(spark, root), names), read_table(spark, root, "node_styles"))
    lines = materialize(export.workspace_diagrams(export.flat_nodes(styled)))
    export.write_workspace_diagrams(lines, new_work_dir(spark, "workspace-diagrams"))
    return lines


# Graph.

def lineage_edges(spark: SparkSession, root: str) -> DataFrame:
    return graph.lineage_edges(_nodes(spark, root))


def resolved_edges(spark: SparkSession, root: str) -> DataFrame:
    return graph.resolved_edges(materialize(_nodes(spark, root)))


def top_degree_nodes(spark: SparkSession, root: str) -> DataFrame:
    return graph.top_degree_nodes(_nodes(spark, root))


def lineage_components(spark: SparkSession, root: str) -> DataFrame:
    return graph.lineage_components(_nodes(spark, root))


def lineage_depth(spark: SparkSession, root: str) -> DataFrame:
    return graph.lineage_depth(_nodes(spark, root))


def lineage_cycles(spark: SparkSession, root: str) -> DataFrame:
    return graph.lineage_cycles(_nodes(spark, root))


def lineage_downstream(spark: SparkSession, root: str) -> DataFrame:
    cat = _cat(spark, root)
    return graph.lineage_downstream(cat.dataflows, cat.upstream, cat.reports, cat.tiles)


# Catalog reports.

def lineage_upstream_sources(spark: SparkSession, root: str) -> DataFrame:
    cat = _cat(spark, root)
    return estate.lineage_upstream_sources(cat.reports, cat.upstream, cat.datasources)


def datasource_impact(spark: SparkSession, root: str) -> DataFrame:
    cat = _cat(spark, root)
    return estate.datasource_impact(cat.datasources, cat.upstream, cat.reports, cat.tiles)


def critical_sources(spark: SparkSession, root: str) -> DataFrame:
    return critical.critical_sources(_cat(spark, root))


def source_exposure(spark: SparkSession, root: str) -> DataFrame:
    cat = _cat(spark, root)
    return estate.source_exposure(cat.users, cat.reports, cat.upstream, cat.datasources)


def unused_datasets(spark: SparkSession, root: str) -> DataFrame:
    cat = _cat(spark, root)
    return estate.unused_datasets(cat.datasets, cat.reports, cat.tiles)


def unused_dataflows(spark: SparkSession, root: str) -> DataFrame:
    cat = _cat(spark, root)
    return estate.unused_dataflows(cat.dataflows, cat.upstream)


def dangling_references(spark: SparkSession, root: str) -> DataFrame:
    return estate.dangling_references(_cat(spark, root))


def cross_workspace_links(spark: SparkSession, root: str) -> DataFrame:
    cat = _cat(spark, root)
    return estate.cross_workspace_links(cat.reports, cat.datasets, cat.upstream)


def workspace_dependencies(spark: SparkSession, root: str) -> DataFrame:
    cat = _cat(spark, root)
    return estate.workspace_dependencies(cat.reports, cat.datasets, cat.upstream)


def migration_waves(spark: SparkSession, root: str) -> DataFrame:
    return migration.migration_waves(_cat(spark, root))


def workspace_inventory(spark: SparkSession, root: str) -> DataFrame:
    return estate.workspace_inventory(_cat(spark, root))


def user_access_summary(spark: SparkSession, root: str) -> DataFrame:
    return estate.user_access_summary(read_table(spark, root, "users"))


def workspaces_without_admin(spark: SparkSession, root: str) -> DataFrame:
    cat = _cat(spark, root)
    return estate.workspaces_without_admin(cat.workspaces, cat.users)


def owner_not_member(spark: SparkSession, root: str) -> DataFrame:
    cat = _cat(spark, root)
    return estate.owner_not_member(cat.datasets, cat.users)


def shared_datasources(spark: SparkSession, root: str) -> DataFrame:
    return estate.shared_datasources(read_table(spark, root, "datasources"))


def duplicate_dataset_names(spark: SparkSession, root: str) -> DataFrame:
    return estate.duplicate_dataset_names(read_table(spark, root, "datasets"))


def approx_distinct_members(spark: SparkSession, root: str) -> DataFrame:
    return estate.approx_distinct_members(read_table(spark, root, "users"))


def approx_reports_per_dataset(spark: SparkSession, root: str) -> DataFrame:
    cat = _cat(spark, root)
    return estate.approx_reports_per_dataset(cat.datasets, cat.reports)


# Exports over time.

def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "snapshots")


def clean_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return history.clean_snapshots(_snapshots(spark, root))


def latest_row_per_key(spark: SparkSession, root: str) -> DataFrame:
    return history.latest_row_per_key(_snapshots(spark, root))


def snapshot_inventory(spark: SparkSession, root: str) -> DataFrame:
    return history.snapshot_inventory(_snapshots(spark, root))


def latest_snapshot_pair(spark: SparkSession, root: str) -> DataFrame:
    return history.latest_snapshot_pair(_snapshots(spark, root))


def _default_pair(spark: SparkSession, root: str, old_day: str, new_day: str) -> tuple[DataFrame, DataFrame]:
    s = _snapshots(spark, root)
    return history.export_on(s, old_day), history.export_on(s, new_day)


def snapshot_diff(spark: SparkSession, root: str, old_day: str = DEFAULT_OLD_DAY,
                  new_day: str = DEFAULT_NEW_DAY) -> DataFrame:
    return history.snapshot_diff(*_default_pair(spark, root, old_day, new_day))


def diff_added(spark: SparkSession, root: str, old_day: str = DEFAULT_OLD_DAY,
               new_day: str = DEFAULT_NEW_DAY) -> DataFrame:
    return history.diff_added(*_default_pair(spark, root, old_day, new_day))


def diff_removed(spark: SparkSession, root: str, old_day: str = DEFAULT_OLD_DAY,
                 new_day: str = DEFAULT_NEW_DAY) -> DataFrame:
    return history.diff_removed(*_default_pair(spark, root, old_day, new_day))


def diff_changed(spark: SparkSession, root: str, old_day: str = DEFAULT_OLD_DAY,
                 new_day: str = DEFAULT_NEW_DAY) -> DataFrame:
    return history.diff_changed(*_default_pair(spark, root, old_day, new_day))


def diff_columns(spark: SparkSession, root: str) -> DataFrame:
    """Columns that the CSV exports gain or lose."""
    return imports.column_changes(read_table(spark, root, "export_files"))


def import_exports(spark: SparkSession, root: str) -> DataFrame:
    """The CSV exports as stored rows of a new snapshot store."""
    return imports.import_exports(spark, read_table(spark, root, "export_files"), new_work_dir(spark, "snapshot-store"))


def diff_latest(spark: SparkSession, root: str) -> DataFrame:
    return publish.diff_latest(spark, _snapshots(spark, root), new_work_dir(spark, "changes"))


def change_history(spark: SparkSession, root: str) -> DataFrame:
    return history.change_history(_snapshots(spark, root))


def change_summary(spark: SparkSession, root: str) -> DataFrame:
    return history.change_summary(_snapshots(spark, root))


def link_changes(spark: SparkSession, root: str) -> DataFrame:
    return history.link_changes(_snapshots(spark, root))


def lineage_as_of(spark: SparkSession, root: str, times: Iterable[dt.datetime] = DEFAULT_AS_OF) -> DataFrame:
    """The lineage links in force at each of ``times`` and how long they stayed."""
    return versions.lineage_as_of(_snapshots(spark, root), times)


def recreated_objects(spark: SparkSession, root: str) -> DataFrame:
    return recreated.recreated_objects(_snapshots(spark, root))


def duplicate_snapshot_keys(spark: SparkSession, root: str) -> DataFrame:
    return history.duplicate_snapshot_keys(_snapshots(spark, root))


def flapping_keys(spark: SparkSession, root: str) -> DataFrame:
    return history.flapping_keys(_snapshots(spark, root))


def node_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """The stored history after the newest export: earlier exports are loaded in bulk and
    stored, then the newest is merged as in a nightly run, and the result is stored as the next history."""
    snaps = _snapshots(spark, root)
    newest = snaps.agg(F.max("snapshot_ts")).first()[0]
    before, after = new_work_dir(spark, "history"), new_work_dir(spark, "history")
    history.node_history_scd2(snaps.where(F.col("snapshot_ts") < F.lit(newest))).write.parquet(before)
    history.merge_next(spark.read.parquet(before), snaps.where(F.col("snapshot_ts") == F.lit(newest)), newest).write.parquet(after)
    return spark.read.parquet(after)


# Responses and crawls.

def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return responses.parse_responses(read_table(spark, root, "responses"))


def validate_responses(spark: SparkSession, root: str) -> DataFrame:
    """Verdict per landed response; responses that are not 'ok' are also written to a
    quarantine table with their verdict."""
    raw = read_table(spark, root, "responses")
    checked = materialize(responses.parse_responses(raw).select(
        "request_id", "path", "status", "fetched_at", "endpoint", "workspace_id", "valid", "n_records"))
    verdicts = responses.validate_responses(checked)
    responses.quarantine_rows(verdicts, raw).write.parquet(new_work_dir(spark, "quarantine"))
    return verdicts


def _scan(spark: SparkSession, root: str, table: str) -> DataFrame:
    raw = responses.of_table(read_table(spark, root, "responses"), table)
    return responses.scan_entity(responses.counted_responses(responses.parse_responses(raw)), table)


def scan_workspaces(spark: SparkSession, root: str) -> DataFrame:
    return _scan(spark, root, "workspaces")


def scan_users(spark: SparkSession, root: str) -> DataFrame:
    return _scan(spark, root, "users")


def scan_dataflows(spark: SparkSession, root: str) -> DataFrame:
    return _scan(spark, root, "dataflows")


def scan_datasets(spark: SparkSession, root: str) -> DataFrame:
    return _scan(spark, root, "datasets")


def scan_upstream(spark: SparkSession, root: str) -> DataFrame:
    return _scan(spark, root, "upstream")


def scan_datasources(spark: SparkSession, root: str) -> DataFrame:
    return _scan(spark, root, "datasources")


def scan_reports(spark: SparkSession, root: str) -> DataFrame:
    return _scan(spark, root, "reports")


def scan_dashboards(spark: SparkSession, root: str) -> DataFrame:
    return _scan(spark, root, "dashboards")


def scan_tiles(spark: SparkSession, root: str) -> DataFrame:
    return _scan(spark, root, "tiles")


def ingest_catalog(spark: SparkSession, root: str) -> DataFrame:
    return catalog_plans.ingest_catalog(spark, read_table(spark, root, "responses"),
                                        new_work_dir(spark, "ingest"))


def crawl_plan(spark: SparkSession, root: str) -> DataFrame:
    return responses.crawl_plan(materialize(_parsed(spark, root).drop("body")))


def resume_crawl(spark: SparkSession, root: str) -> DataFrame:
    return responses.resume_crawl(materialize(_parsed(spark, root).drop("body")))


def crawl_changes(spark: SparkSession, root: str) -> DataFrame:
    return catalog_plans.crawl_changes(spark, _cat(spark, root), read_table(spark, root, "responses"))


def access_changes(spark: SparkSession, root: str) -> DataFrame:
    """Who gained, lost or changed access between the two stored crawls."""
    return access.access_changes(read_table(spark, root, "responses"), read_table(spark, root, "later_responses"))


def fetch_children(spark: SparkSession, root: str) -> DataFrame:
    """Datasource lists of every dataflow and dataset and tile lists of every dashboard,
    answered from the landed responses (this environment has no live API)."""
    cat = _cat(spark, root)
    fetcher = fetch.LandedFetcher(read_table(spark, root, "responses"))
    parts = [fetch.fetch_children(cat.dataflows, "dataflows", fetcher),
             fetch.fetch_children(cat.datasets, "datasets", fetcher),
             fetch.fetch_children(cat.dashboards, "dashboards", fetcher)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def crawl_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The two-round crawl of every stored workspace, answered from landed responses."""
    fetcher = fetch.LandedFetcher(read_table(spark, root, "responses"))
    return fetch.crawl_catalog(spark, read_table(spark, root, "workspaces"), fetcher,
                               new_work_dir(spark, "crawl"))


def refresh_catalog(spark: SparkSession, root: str) -> DataFrame:
    return catalog_plans.refresh_catalog(spark, _cat(spark, root), read_table(spark, root, "responses"),
                                         new_work_dir(spark, "refresh"))


def finish_crawl(spark: SparkSession, root: str) -> DataFrame:
    """The rest of the stopped crawl, answered from the responses of a later one."""
    fetcher = fetch.LandedFetcher(read_table(spark, root, "later_responses"))
    return crawl.finish_crawl(spark, read_table(spark, root, "responses"), fetcher, new_work_dir(spark, "finished-crawl"))


def nightly_changes(spark: SparkSession, root: str) -> DataFrame:
    """What changed in the lineage nodes over two nightly runs from the stored catalog on."""
    states, styles = new_work_dir(spark, "nightly"), read_table(spark, root, "node_styles")
    nightly.start_from(spark, _cat(spark, root), styles, states)
    for name in ("responses", "later_responses"):
        nightly.take_in(spark, read_table(spark, root, name), styles, states)
    return nightly.changes(spark, states)
