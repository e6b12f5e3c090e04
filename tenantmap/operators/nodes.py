"""Lineage node table: one node per workspace, member, dataflow, data source, dataset,
report and dashboard of the active workspaces.

The whole tenant is one lazy plan. ``workspace_id`` is part of every join and grouping
key, so no step loops over workspaces. Sets are aggregated before they are joined
(partial aggregation runs map-side), and the small active-workspace relation is joined
by the planner: adaptive execution broadcasts it when its measured size is below the
broadcast threshold and otherwise uses a sort-merge join with skew splitting, which
covers a workspace holding a large share of the rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantmap.functions import canonical_json, id_set
from tenantmap.tables import Catalog

NODE_COLUMNS = ("id", "name", "type", "parent", "relatives")

# The five content categories listed per workspace.
CATEGORIES = ("users", "dataflows", "datasets", "reports", "dashboards")


def _empty_list() -> Column:
    return F.array().cast("array<string>")


def select_workspaces(workspaces: DataFrame, names: Iterable[str] | None = None) -> DataFrame:
    """Workspaces whose name is one of ``names`` (exact, case-sensitive); all when empty."""
    names = list(names or [])
    if not names:
        return workspaces.select("id", "name")
    return workspaces.where(F.col("name").isin(names)).select("id", "name")


def active_workspaces(workspaces: DataFrame, users: DataFrame) -> DataFrame:
    """Workspaces with at least one member row that has an identifier.

    A workspace without such a member drops out of the graph with all its content.
    """
    members = users.where(F.col("identifier").isNotNull()).select(F.col("workspace_id").alias("id"))
    return workspaces.join(members, "id", "left_semi").select("id", "name")


def in_workspaces(df: DataFrame, active: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``workspace_id`` is one of the ``active`` workspace ids."""
    ids = active.select(F.col("id").alias("workspace_id"))
    return df.join(ids, "workspace_id", "left_semi")


def missing_categories(cat: Catalog) -> DataFrame:
    """Per workspace, the content categories that have no row at all."""
    present = None
    for name in CATEGORIES:
        part = cat.table(name).select("workspace_id").distinct().withColumn("category", F.lit(name))
        present = part if present is None else present.unionByName(part)
    expected = cat.workspaces.select(
        F.col("id").alias("workspace_id"),
        F.explode(F.array(*[F.lit(c) for c in CATEGORIES])).alias("category"),
    )
    return expected.join(present, ["workspace_id", "category"], "left_anti")


def _member_ids(users: DataFrame) -> DataFrame:
    """Role-qualified e-mail identities: ``access_right:identifier``."""
    return (users
            .where(F.col("identifier").contains("@") & F.col("access_right").isNotNull())
            .select("workspace_id",
                    F.concat("access_right", F.lit(":"), "identifier").alias("id"),
                    F.col("display_name").alias("name")))


def _once(df: DataFrame, dedupe: bool) -> DataFrame:
    return df.distinct() if dedupe else df


def user_nodes(users: DataFrame, active: DataFrame, dedupe: bool = True) -> DataFrame:
    """User nodes per workspace: ``workspace_id, id, name``; one person with two roles
    gives two ids, and identifiers without ``@`` give none.

    ``dedupe=False`` leaves repeated rows for a caller that removes them later (the
    node table does, once, over all node types)."""
    return _once(in_workspaces(_member_ids(users), active), dedupe)


def workspace_nodes(active: DataFrame, users: DataFrame) -> DataFrame:
    """One node per active workspace with the set of its user node ids as relatives."""
    members = (_member_ids(users).groupBy("workspace_id")
               .agg(id_set("id").alias("relatives"))
               .withColumnRenamed("workspace_id", "id"))
    return (active.join(members, "id", "left")
            .select("id", "name", F.coalesce("relatives", _empty_list()).alias("relatives")))


def dataflow_nodes(dataflows: DataFrame, active: DataFrame, dedupe: bool = True) -> DataFrame:
    """One node per dataflow of an active workspace, parented by that workspace."""
    return (_once(in_workspaces(dataflows.select("workspace_id", "id", "name"), active), dedupe)
            .withColumn("parent", F.array("workspace_id")))


def datasource_nodes(datasources: DataFrame, active: DataFrame) -> DataFrame:
    """One node per (workspace, owner type, connection, source type).

    The id is the connection object as canonical JSON, so key order and spacing never
    split a connection; the parents are the dataflows or datasets using it. The same
    connection in two workspaces gives two rows.
    """
    rows = (datasources
            .where(F.col("datasource_type").isNotNull() & F.col("connection_details").isNotNull())
            .select("workspace_id", "owner_type", "owner_id", "datasource_type",
                    F.coalesce(canonical_json("connection_details"),
                               F.col("connection_details")).alias("id")))
    return (in_workspaces(rows, active)
            .groupBy("workspace_id", "owner_type", "id", "datasource_type")
            .agg(id_set("owner_id").alias("parent"))
            .select("workspace_id",
                    F.concat(F.col("owner_type"), F.lit("_datasources")).alias("type"),
                    "id",
                    F.col("datasource_type").alias("name"),
                    "parent"))


def upstream_rollup(upstream: DataFrame) -> DataFrame:
    """Per dataset, the set of dataflows feeding it and the set of their workspaces."""
    return (upstream.groupBy("workspace_id", "dataset_id")
            .agg(id_set("dataflow_id").alias("dataflow_ids"),
                 id_set("dataflow_workspace_id").alias("dataflow_workspace_ids")))


def dataset_nodes(datasets: DataFrame, upstream: DataFrame, active: DataFrame, dedupe: bool = True) -> DataFrame:
    """Dataset nodes.

    Parents are the workspaces of the upstream dataflows, or the own workspace when
    there are none (a dataset fed only from other workspaces has no link to its own).
    Relatives are the configured owner, when known, then the upstream dataflows.
    """
    own = _once(in_workspaces(datasets.select("workspace_id", "id", "name", "configured_by"), active), dedupe)
    rollup = upstream_rollup(in_workspaces(upstream, active)).withColumnRenamed("dataset_id", "id")
    joined = own.join(rollup, ["workspace_id", "id"], "left")
    owner = F.when(F.col("configured_by").isNotNull(), F.array("configured_by")).otherwise(_empty_list())
    return joined.select(
        "workspace_id", "id", "name",
        F.when(F.size(F.coalesce("dataflow_workspace_ids", _empty_list())) > 0, F.col("dataflow_workspace_ids"))
         .otherwise(F.array("workspace_id")).alias("parent"),
        F.concat(owner, F.coalesce("dataflow_ids", _empty_list())).alias("relatives"),
    )


def report_nodes(reports: DataFrame, active: DataFrame, dedupe: bool = True) -> DataFrame:
    """Report nodes parented by their workspace and then their dataset, when bound."""
    own = _once(in_workspaces(reports.select("workspace_id", "id", "name", "dataset_id"), active), dedupe)
    return own.select("workspace_id", "id", "name",
                      F.array_compact(F.array("workspace_id", "dataset_id")).alias("parent"))


def tile_rollup(tiles: DataFrame) -> DataFrame:
    """Per dashboard, the sets of report ids and dataset ids its tiles show."""
    return (tiles.groupBy("workspace_id", "dashboard_id")
            .agg(id_set("report_id").alias("report_ids"), id_set("dataset_id").alias("dataset_ids")))


def dashboard_nodes(dashboards: DataFrame, tiles: DataFrame, active: DataFrame,
                    dedupe: bool = True) -> DataFrame:
    """Dashboard nodes parented by the reports then datasets of their tiles, or by
    their workspace when no tile names either."""
    own = _once(in_workspaces(dashboards.select("workspace_id", "id", "display_name"), active), dedupe)
    rollup = tile_rollup(in_workspaces(tiles, active)).withColumnRenamed("dashboard_id", "id")
    linked = F.concat(F.coalesce("report_ids", _empty_list()), F.coalesce("dataset_ids", _empty_list()))
    return (own.join(rollup, ["workspace_id", "id"], "left")
            .select("workspace_id", "id", F.col("display_name").alias("name"),
                    F.when(F.size(linked) > 0, linked).otherwise(F.array("workspace_id")).alias("parent")))


def _as_nodes(df: DataFrame, node_type: str | None = None) -> DataFrame:
    cols = {
        "workspace_id": F.col("workspace_id" if "workspace_id" in df.columns else "id"),
        "id": F.col("id"),
        "name": F.col("name"),
        "type": F.lit(node_type) if node_type else F.col("type"),
        "parent": F.col("parent") if "parent" in df.columns else _empty_list(),
        "relatives": F.col("relatives") if "relatives" in df.columns else _empty_list(),
    }
    return df.select(*[c.alias(n) for n, c in cols.items()])


def _node_rows(cat: Catalog, active: DataFrame) -> DataFrame:
    """The nodes of each active workspace with its ``workspace_id``; some rows repeat."""
    parts = [
        _as_nodes(workspace_nodes(active, cat.users), "workspaces"),
        _as_nodes(user_nodes(cat.users, active, dedupe=False), "users"),
        _as_nodes(dataflow_nodes(cat.dataflows, active, dedupe=False), "dataflows"),
        _as_nodes(datasource_nodes(cat.datasources, active)),
        _as_nodes(dataset_nodes(cat.datasets, cat.upstream, active, dedupe=False), "datasets"),
        _as_nodes(report_nodes(cat.reports, active, dedupe=False), "reports"),
        _as_nodes(dashboard_nodes(cat.dashboards, cat.tiles, active, dedupe=False), "dashboards"),
    ]
    nodes = parts[0]
    for part in parts[1:]:
        nodes = nodes.unionByName(part)
    return nodes


def build_nodes(cat: Catalog, names: Iterable[str] | None = None) -> DataFrame:
    """The lineage node table ``id, name, type, parent, relatives`` of the selected,
    active workspaces: one row per distinct node."""
    active = active_workspaces(select_workspaces(cat.workspaces, names), cat.users)
    return _node_rows(cat, active).select(*NODE_COLUMNS).distinct()


def nodes_by_workspace(cat: Catalog, names: Iterable[str] | None = None) -> DataFrame:
    """``workspace_id`` and the nodes that :func:`build_nodes` gives if only this workspace is kept,
    for every selected, active workspace. A node found in several has a row for each."""
    active = active_workspaces(select_workspaces(cat.workspaces, names), cat.users)
    return _node_rows(cat, active).distinct()


def styled_nodes(nodes: DataFrame, styles: DataFrame) -> DataFrame:
    """Attach ``fill`` and ``image`` by node type; both NULL for a type without style.

    If ``styles`` repeats a type, its least row counts. The planner broadcasts them if they
    are small.
    """
    one = styles.groupBy("type").agg(F.min(F.struct("fill", "image")).alias("s")).select("type", "s.fill", "s.image")
    return (nodes.join(one, "type", "left")
            .select(*nodes.columns, "fill", "image"))
