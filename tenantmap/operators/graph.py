"""The lineage graph derived from the node table, and analyses over it.

Edges come from the node lists: a parent ``p`` of node ``n`` gives ``p -> n`` and a
relative ``r`` gives ``n -> r``. Components, depths and cycles are found in rounds, see
:mod:`tenantmap.operators.reach`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantmap.operators.reach import connected_groups, longest_chains, strong_groups
from tenantmap.session import materialize, stored


def lineage_edges(nodes: DataFrame) -> DataFrame:
    """Directed edges ``src, dst, kind, node_type``, one per distinct list element."""
    link = lambda src, dst, kind: F.struct(src.alias("src"), dst.alias("dst"), F.lit(kind).alias("kind"))
    node = F.col("id")
    links = F.concat(F.transform("parent", lambda p: link(p, node, "parent")), F.transform("relatives", lambda r: link(node, r, "relative")))
    return nodes.select(F.explode(links).alias("l"), F.col("type").alias("node_type")).select("l.*", "node_type").distinct()


def resolved_edges(nodes: DataFrame, edges: DataFrame | None = None) -> DataFrame:
    """Edges flagged by whether the referenced id (parent source or relative target) is
    the id of some node; unresolved edges are those a diagram would silently drop."""
    edges = lineage_edges(nodes) if edges is None else edges
    ids = nodes.select(F.col("id").alias("ref"), F.lit(True).alias("hit")).distinct()
    ref = F.when(F.col("kind") == "parent", F.col("src")).otherwise(F.col("dst"))
    return (edges.withColumn("ref", ref).join(ids, "ref", "left")
            .select("src", "dst", "kind", "node_type", F.coalesce("hit", F.lit(False)).alias("resolved")))


def top_degree_nodes(nodes: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` ids with the most distinct edges (by src, dst, kind), ties by id."""
    edges = lineage_edges(nodes).select("src", "dst", "kind").distinct()
    ends = edges.select(F.explode(F.array_distinct(F.array("src", "dst"))).alias("node_id"))
    degree = ends.groupBy("node_id").agg(F.count(F.lit(1)).alias("degree"))
    top = degree.orderBy(F.desc("degree"), F.asc("node_id")).limit(k)
    w = Window.orderBy(F.desc("degree"), F.asc("node_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "node_id", "degree")


def lineage_components(nodes: DataFrame) -> DataFrame:
    """Connected components of the undirected lineage graph, named by their smallest id in code point order."""
    linked = F.array_distinct(F.concat(F.array("id"), "parent", "relatives"))
    rows = nodes.where(F.col("id").isNotNull()).select(F.monotonically_increasing_id().alias("n"), linked.alias("linked"))
    return (connected_groups(rows.select("n", F.explode("linked").alias("v")))
            .select(F.col("v").alias("node_id"), F.col("c").alias("component_id"), "size"))


def _parent_links(nodes: DataFrame) -> DataFrame:
    return nodes.select(F.explode("parent").alias("src"), F.col("id").alias("dst")).distinct()


def lineage_depth(nodes: DataFrame) -> DataFrame:
    """Longest chain of parent links ending at each vertex; NULL on or below a cycle."""
    links = materialize(_parent_links(nodes))
    vertices = (nodes.select(F.col("id").alias("v")).unionByName(links.select(F.col("src").alias("v")))
                .unionByName(links.select(F.col("dst").alias("v"))).where(F.col("v").isNotNull()).distinct())
    return longest_chains(links, vertices).withColumnRenamed("v", "node_id")


def lineage_cycles(nodes: DataFrame) -> DataFrame:
    """The nodes that are their own ancestors by parent links: ``cycle_id, node_id, size``.

    These are why :func:`lineage_depth` has no depth for them and all below them. Nodes on
    cycles that share a node have one ``cycle_id``, the smallest id among them. A sound
    tenant has no rows.
    """
    links = stored(nodes.select(F.explode("parent").alias("src"), F.col("id").alias("dst")))
    alone = links.where("src = dst").select(F.col("src").alias("v"), F.col("src").alias("group_id"))
    members = materialize(strong_groups(links).unionByName(alone).groupBy("v").agg(F.min("group_id").alias("cycle_id")))
    sizes = members.groupBy("cycle_id").agg(F.count(F.lit(1)).alias("size"))
    return members.join(sizes, "cycle_id").select("cycle_id", F.col("v").alias("node_id"), "size")


def lineage_downstream(dataflows: DataFrame, upstream: DataFrame, reports: DataFrame,
                       tiles: DataFrame) -> DataFrame:
    """Everything that depends on each dataflow, with the fewest links to reach it.

    Links run dataflow -> dataset -> report -> dashboard and dataset -> dashboard, so
    the reachable set is found with a fixed number of joins: datasets at 1 link, their
    reports at 2, dashboards at 2 through a dataset tile or 3 through a report tile.
    """
    flows = dataflows.select(F.col("id").alias("dataflow_id")).distinct()
    ds = (upstream.select("dataflow_id", "dataset_id").distinct().join(flows, "dataflow_id", "left_semi"))
    rep = (ds.join(reports.where(F.col("dataset_id").isNotNull())
                   .select("dataset_id", F.col("id").alias("report_id")).distinct(), "dataset_id")
           .select("dataflow_id", "report_id").distinct())
    dash_ds = (ds.join(tiles.where(F.col("dataset_id").isNotNull())
                       .select("dataset_id", "dashboard_id").distinct(), "dataset_id")
               .select("dataflow_id", "dashboard_id", F.lit(2).alias("depth")))
    dash_rep = (rep.join(tiles.where(F.col("report_id").isNotNull())
                         .select("report_id", "dashboard_id").distinct(), "report_id")
                .select("dataflow_id", "dashboard_id", F.lit(3).alias("depth")))
    dash = (dash_ds.unionByName(dash_rep).groupBy("dataflow_id", "dashboard_id")
            .agg(F.min("depth").alias("depth")))
    return (ds.select("dataflow_id", F.col("dataset_id").alias("node_id"),
                      F.lit("datasets").alias("node_type"), F.lit(1).alias("depth"))
            .unionByName(rep.select("dataflow_id", F.col("report_id").alias("node_id"),
                                    F.lit("reports").alias("node_type"), F.lit(2).alias("depth")))
            .unionByName(dash.select("dataflow_id", F.col("dashboard_id").alias("node_id"),
                                     F.lit("dashboards").alias("node_type"), "depth"))
            .select("dataflow_id", "node_id", "node_type", F.col("depth").cast("int")))
