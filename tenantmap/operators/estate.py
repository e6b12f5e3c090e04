"""Governance and impact reports over the catalog tables.

Each report aggregates before it joins: per-key sets and counts are built with partial
(map-side) aggregation, so a shared workspace, a certified dataset used by many reports
or a connection behind a large share of sources adds rows to a few groups without
sending raw rows of one key to one task. Distinct counts that would otherwise need an
``Expand`` are computed as separate distinct relations and joined on their key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantmap.functions import canonical_json, id_set
from tenantmap.tables import Catalog

ROLES = ("Admin", "Member", "Contributor", "Viewer")
SKETCH_BITS = 16  # a standard error of 0.4 %


def normalized_identity(col: Column | str) -> Column:
    """Text without surrounding (Unicode) white space, lower-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def connections(datasources: DataFrame) -> DataFrame:
    """Datasource rows with a canonical ``connection`` text; rows without details skipped."""
    return (datasources.where(F.col("connection_details").isNotNull())
            .withColumn("connection", F.coalesce(canonical_json("connection_details"),
                                                 F.col("connection_details"))))


def _count_per(df: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    return df.select(key, value).distinct().groupBy(key).agg(F.count(F.lit(1)).alias(alias))


def datasource_impact(datasources: DataFrame, upstream: DataFrame, reports: DataFrame,
                      tiles: DataFrame) -> DataFrame:
    """Per connection, how many datasets, reports, dashboards and workspaces depend on it."""
    conn = connections(datasources)
    direct = (conn.where(F.col("owner_type") == "datasets")
              .select("connection", F.col("owner_id").alias("dataset_id")))
    via_flow = (conn.where(F.col("owner_type") == "dataflows")
                .select("connection", F.col("owner_id").alias("dataflow_id")).distinct()
                .join(upstream.select("dataflow_id", "dataset_id").distinct(), "dataflow_id")
                .select("connection", "dataset_id"))
    dep_datasets = direct.unionByName(via_flow).distinct()
    dep_reports = (dep_datasets
                   .join(reports.where(F.col("dataset_id").isNotNull())
                         .select("dataset_id", F.col("id").alias("report_id"), "workspace_id").distinct(),
                         "dataset_id")
                   .select("connection", "report_id", "workspace_id"))
    by_report = (dep_reports.select("connection", "report_id").distinct()
                 .join(tiles.where(F.col("report_id").isNotNull())
                       .select("report_id", "dashboard_id").distinct(), "report_id")
                 .select("connection", "dashboard_id"))
    by_dataset = (dep_datasets
                  .join(tiles.where(F.col("dataset_id").isNotNull())
                        .select("dataset_id", "dashboard_id").distinct(), "dataset_id")
                  .select("connection", "dashboard_id"))
    all_conn = conn.select("connection").distinct()
    out = (all_conn
           .join(_count_per(dep_datasets, "connection", "dataset_id", "n_datasets"), "connection", "left")
           .join(_count_per(dep_reports, "connection", "report_id", "n_reports"), "connection", "left")
           .join(_count_per(by_report.unionByName(by_dataset), "connection", "dashboard_id", "n_dashboards"),
                 "connection", "left")
           .join(_count_per(dep_reports, "connection", "workspace_id", "n_workspaces"), "connection", "left"))
    return out.select("connection", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                      for c in ("n_datasets", "n_reports", "n_dashboards", "n_workspaces")])


def lineage_upstream_sources(reports: DataFrame, upstream: DataFrame, datasources: DataFrame) -> DataFrame:
    """Per report, the source connections it reads through its dataset ('dataset') or
    through the dataflows feeding that dataset ('dataflow').

    Connections are resolved per dataset first, so a dataset shared by many reports is
    expanded once and then joined to its reports.
    """
    conn = connections(datasources)
    via_dataset = (conn.where(F.col("owner_type") == "datasets")
                   .select(F.col("owner_id").alias("dataset_id"), "connection", "datasource_type",
                           F.lit("dataset").alias("via")))
    via_flow = (conn.where(F.col("owner_type") == "dataflows")
                .select(F.col("owner_id").alias("dataflow_id"), "connection", "datasource_type").distinct()
                .join(upstream.select("dataset_id", "dataflow_id").distinct(), "dataflow_id")
                .select("dataset_id", "connection", "datasource_type", F.lit("dataflow").alias("via")))
    per_dataset = via_dataset.unionByName(via_flow).distinct()
    bound = (reports.where(F.col("dataset_id").isNotNull())
             .select(F.col("id").alias("report_id"), "dataset_id").distinct())
    return (bound.join(per_dataset, "dataset_id")
            .select("report_id", "connection", "datasource_type", "via").distinct())


def unused_datasets(datasets: DataFrame, reports: DataFrame, tiles: DataFrame) -> DataFrame:
    """Datasets that no report and no dashboard tile uses, anywhere in the tenant."""
    used = (reports.where(F.col("dataset_id").isNotNull()).select(F.col("dataset_id").alias("id"))
            .unionByName(tiles.where(F.col("dataset_id").isNotNull()).select(F.col("dataset_id").alias("id")))
            .distinct())
    return (datasets.join(used, "id", "left_anti")
            .select("workspace_id", F.col("id").alias("dataset_id"), "name"))


def unused_dataflows(dataflows: DataFrame, upstream: DataFrame) -> DataFrame:
    """Dataflows that feed no dataset."""
    used = upstream.select(F.col("dataflow_id").alias("id")).distinct()
    return (dataflows.join(used, "id", "left_anti")
            .select("workspace_id", F.col("id").alias("dataflow_id"), "name"))


def _dangling(kind: str, refs: DataFrame, targets: DataFrame) -> DataFrame:
    """``refs``: workspace_id, source_id, target_id; ``targets``: existing ids as ``target_id``."""
    return (refs.where(F.col("target_id").isNotNull())
            .join(targets, "target_id", "left_anti")
            .select(F.lit(kind).alias("kind"), "workspace_id", "source_id", "target_id"))


def dangling_references(cat: Catalog) -> DataFrame:
    """References to catalog objects that do not exist anywhere in the tenant."""
    dataset_ids = cat.datasets.select(F.col("id").alias("target_id")).distinct()
    report_ids = cat.reports.select(F.col("id").alias("target_id")).distinct()
    dataflow_ids = cat.dataflows.select(F.col("id").alias("target_id")).distinct()
    parts = [
        _dangling("report_dataset", cat.reports.select(
            "workspace_id", F.col("id").alias("source_id"), F.col("dataset_id").alias("target_id")), dataset_ids),
        _dangling("tile_report", cat.tiles.select(
            "workspace_id", F.col("dashboard_id").alias("source_id"), F.col("report_id").alias("target_id")),
            report_ids),
        _dangling("tile_dataset", cat.tiles.select(
            "workspace_id", F.col("dashboard_id").alias("source_id"), F.col("dataset_id").alias("target_id")),
            dataset_ids),
        _dangling("upstream_dataflow", cat.upstream.select(
            "workspace_id", F.col("dataset_id").alias("source_id"), F.col("dataflow_id").alias("target_id")),
            dataflow_ids),
        _dangling("upstream_dataset", cat.upstream.select(
            "workspace_id", F.col("dataset_id").alias("source_id"), F.col("dataset_id").alias("target_id")),
            dataset_ids),
        _dangling("datasource_owner", cat.datasources.where(F.col("owner_type") == "dataflows").select(
            "workspace_id", F.col("owner_id").alias("source_id"), F.col("owner_id").alias("target_id")),
            dataflow_ids),
        _dangling("datasource_owner", cat.datasources.where(F.col("owner_type") == "datasets").select(
            "workspace_id", F.col("owner_id").alias("source_id"), F.col("owner_id").alias("target_id")),
            dataset_ids),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def cross_workspace_links(reports: DataFrame, datasets: DataFrame, upstream: DataFrame) -> DataFrame:
    """Reports on another workspace's dataset and datasets fed by another workspace's dataflow."""
    ds = datasets.select(F.col("id").alias("to_id"), F.col("workspace_id").alias("to_workspace")).distinct()
    report_links = (reports.where(F.col("dataset_id").isNotNull())
                    .select(F.col("id").alias("from_id"), F.col("workspace_id").alias("from_workspace"),
                            F.col("dataset_id").alias("to_id"))
                    .join(ds, "to_id")
                    .where(F.col("from_workspace") != F.col("to_workspace"))
                    .select(F.lit("report_dataset").alias("kind"), "from_id", "from_workspace", "to_id",
                            "to_workspace"))
    flow_links = (upstream
                  .where(F.col("dataflow_workspace_id").isNotNull()
                         & (F.col("dataflow_workspace_id") != F.col("workspace_id")))
                  .select(F.lit("dataset_dataflow").alias("kind"), F.col("dataset_id").alias("from_id"),
                          F.col("workspace_id").alias("from_workspace"), F.col("dataflow_id").alias("to_id"),
                          F.col("dataflow_workspace_id").alias("to_workspace")))
    return report_links.unionByName(flow_links).distinct()


def workspace_inventory(cat: Catalog) -> DataFrame:
    """Per workspace: members, content counts, tiles and whether it is active."""
    def distinct_count(df: DataFrame, value: str, alias: str) -> DataFrame:
        return (df.where(F.col(value).isNotNull()).select("workspace_id", value).distinct()
                .groupBy("workspace_id").agg(F.count(F.lit(1)).alias(alias)))

    counts = [
        distinct_count(cat.users, "identifier", "n_members"),
        distinct_count(cat.dataflows, "id", "n_dataflows"),
        distinct_count(cat.datasets, "id", "n_datasets"),
        distinct_count(cat.reports, "id", "n_reports"),
        distinct_count(cat.dashboards, "id", "n_dashboards"),
        cat.tiles.groupBy("workspace_id").agg(F.count(F.lit(1)).alias("n_tiles")),
    ]
    out = cat.workspaces.select(F.col("id").alias("workspace_id"), "name")
    for c in counts:
        out = out.join(c, "workspace_id", "left")
    names = ("n_members", "n_dataflows", "n_datasets", "n_reports", "n_dashboards", "n_tiles")
    return out.select("workspace_id", "name",
                      *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in names],
                      (F.coalesce("n_members", F.lit(0)) > 0).alias("is_active"))


def user_access_summary(users: DataFrame) -> DataFrame:
    """Per person (case-insensitive e-mail), in how many workspaces they hold each role."""
    rows = (users.where(F.col("identifier").contains("@"))
            .select(normalized_identity("identifier").alias("identity"), "workspace_id", "access_right")
            .distinct())
    per_ws = rows.groupBy("identity", "workspace_id").agg(
        *[F.max((F.col("access_right") == r).cast("int")).alias(r) for r in ROLES])
    return per_ws.groupBy("identity").agg(
        F.count(F.lit(1)).alias("n_workspaces"),
        *[F.sum(F.coalesce(F.col(r), F.lit(0))).cast("bigint").alias(f"n_{r.lower()}") for r in ROLES])


def workspaces_without_admin(workspaces: DataFrame, users: DataFrame) -> DataFrame:
    """Workspaces where no member with an e-mail identity holds the Admin role."""
    admins = (users.where((F.col("access_right") == "Admin") & F.col("identifier").contains("@"))
              .select(F.col("workspace_id").alias("id")).distinct())
    members = (users.where(F.col("identifier").isNotNull()).select("workspace_id", "identifier").distinct()
               .groupBy("workspace_id").agg(F.count(F.lit(1)).alias("n_members"))
               .withColumnRenamed("workspace_id", "id"))
    return (workspaces.join(admins, "id", "left_anti").join(members, "id", "left")
            .select(F.col("id").alias("workspace_id"), "name",
                    F.coalesce("n_members", F.lit(0)).cast("bigint").alias("n_members")))


def owner_not_member(datasets: DataFrame, users: DataFrame) -> DataFrame:
    """Datasets whose configured owner is not a member of the dataset's workspace."""
    members = (users.where(F.col("identifier").isNotNull())
               .select("workspace_id", normalized_identity("identifier").alias("who")).distinct())
    owned = (datasets.where(F.col("configured_by").isNotNull())
             .withColumn("who", normalized_identity("configured_by")))
    return (owned.join(members, ["workspace_id", "who"], "left_anti")
            .select("workspace_id", F.col("id").alias("dataset_id"), "configured_by"))


def shared_datasources(datasources: DataFrame) -> DataFrame:
    """Connections used from at least two workspaces, with their dataflow and dataset owners."""
    conn = connections(datasources)
    ws = _count_per(conn, "connection", "workspace_id", "n_workspaces").where(F.col("n_workspaces") >= 2)
    flows = _count_per(conn.where(F.col("owner_type") == "dataflows"), "connection", "owner_id", "n_dataflows")
    sets = _count_per(conn.where(F.col("owner_type") == "datasets"), "connection", "owner_id", "n_datasets")
    return (ws.join(flows, "connection", "left").join(sets, "connection", "left")
            .select("connection", F.col("n_workspaces").cast("bigint"),
                    F.coalesce("n_dataflows", F.lit(0)).cast("bigint").alias("n_dataflows"),
                    F.coalesce("n_datasets", F.lit(0)).cast("bigint").alias("n_datasets")))


def duplicate_dataset_names(datasets: DataFrame) -> DataFrame:
    """Dataset names (trimmed, lower-cased) used in at least two workspaces."""
    keyed = (datasets.select(normalized_identity("name").alias("name_key"), "workspace_id", "id")
             .where(F.col("name_key").isNotNull() & (F.col("name_key") != "")))
    return (keyed.groupBy("name_key")
            .agg(id_set("id").alias("dataset_ids"),
                 F.count_distinct("workspace_id").cast("bigint").alias("n_workspaces"))
            .where(F.col("n_workspaces") >= 2)
            .select("name_key", F.size("dataset_ids").cast("bigint").alias("n_datasets"),
                    "n_workspaces", "dataset_ids"))


def approx_distinct_members(users: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct member identifiers per workspace, plus one row
    with ``workspace_id`` NULL for the whole tenant (mergeable sketches, one pass)."""
    return (users.rollup("workspace_id")
            .agg(F.approx_count_distinct("identifier", rsd).cast("double").alias("approx_members"),
                 F.grouping("workspace_id").alias("g"))
            .where((F.col("g") == 1) | F.col("workspace_id").isNotNull())
            .select("workspace_id", "approx_members"))


PERCENTILES = (0.5, 0.9, 0.99, 1.0)


def approx_reports_per_dataset(datasets: DataFrame, reports: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of the number of reports per dataset (0 when unused)."""
    per_dataset = (reports.where(F.col("dataset_id").isNotNull())
                   .groupBy(F.col("dataset_id").alias("id")).agg(F.count(F.lit(1)).alias("r")))
    r = (datasets.select("id").join(per_dataset, "id", "left")
         .select(F.coalesce("r", F.lit(0)).alias("r")))
    qs = F.percentile_approx("r", list(PERCENTILES), accuracy)
    return (r.agg(qs.alias("v"))
            .select(F.posexplode("v").alias("i", "value"))
            .select(F.element_at(F.array(*[F.lit(p) for p in PERCENTILES]), F.col("i") + 1).alias("p"),
                    F.col("value").cast("double").alias("value")))


def workspace_dependencies(reports: DataFrame, datasets: DataFrame, upstream: DataFrame) -> DataFrame:
    """Workspace-to-workspace dependencies: per ordered pair of workspaces and kind of
    link, how many distinct items in the first use content of the second.

    Built from :func:`cross_workspace_links` and aggregated per pair, so a shared
    workspace used from everywhere gives one row per user workspace, not one per link.
    Columns ``from_workspace, to_workspace, kind, n_items, n_targets``.
    """
    links = cross_workspace_links(reports, datasets, upstream)
    items = links.select("from_workspace", "to_workspace", "kind", "from_id").distinct()
    targets = links.select("from_workspace", "to_workspace", "kind", "to_id").distinct()
    keys = ["from_workspace", "to_workspace", "kind"]
    return (items.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_items"))
            .join(targets.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_targets")), keys)
            .select(*keys, "n_items", "n_targets"))


def source_exposure(users: DataFrame, reports: DataFrame, upstream: DataFrame, datasources: DataFrame) -> DataFrame:
    """``connection`` and ``approx_people``: about how many people can see its data through reports.

    People are the e-mail identities of a workspace's members, whatever their letter case and
    role. They see what the workspace's reports read. Each workspace's people are counted
    into one sketch, and the sketches of all workspaces that show a connection are merged, so
    people are never paired with connections. The error stays within 5 % (more than ten
    standard deviations); small numbers are exact.
    """
    person = normalized_identity("identifier")
    people = (users.where(F.col("identifier").contains("@")).groupBy("workspace_id")
              .agg(F.hll_sketch_agg(person, F.lit(SKETCH_BITS)).alias("people")))
    shown = (lineage_upstream_sources(reports, upstream, datasources).select("report_id", "connection").distinct()
             .join(reports.select(F.col("id").alias("report_id"), "workspace_id").distinct(), "report_id")
             .select("connection", "workspace_id").distinct())
    counted = (shown.join(people, "workspace_id").groupBy("connection")
               .agg(F.hll_sketch_estimate(F.hll_union_agg("people")).alias("n")))
    return (connections(datasources).select("connection").distinct().join(counted, "connection", "left")
            .select("connection", F.coalesce("n", F.lit(0)).cast("double").alias("approx_people")))
