"""The order in which workspaces can move to another tenant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantmap.operators.reach import longest_chains, strong_groups
from tenantmap.session import materialize
from tenantmap.tables import Catalog

# Referring table, its column, and the table of the object it names.
REFERENCES = (("reports", "dataset_id", "datasets"), ("upstream", "dataflow_id", "dataflows"),
              ("tiles", "dataset_id", "datasets"), ("tiles", "report_id", "reports"))


def workspace_needs(cat: Catalog) -> DataFrame:
    """``workspace_id, needs``: each pair of different stored workspaces of which one uses content of the other.

    References count once per workspace and object before they meet the object's own row, so
    an object that the whole tenant uses joins one row per workspace.
    """
    used, owned = [], []
    for table, column, kind in REFERENCES:
        used.append(cat.table(table).select("workspace_id", F.lit(kind).alias("kind"), F.col(column).alias("id")))
    for kind in sorted({r[2] for r in REFERENCES}):
        owned.append(cat.table(kind).select(F.col("workspace_id").alias("needs"), F.lit(kind).alias("kind"), "id"))
    union = lambda parts: parts[0] if len(parts) == 1 else parts[0].unionByName(union(parts[1:]))
    stored = cat.workspaces.select("id").distinct()
    pairs = (union(used).where("id is not null").distinct().join(union(owned).distinct(), ["kind", "id"])
             .where("workspace_id <> needs").select("workspace_id", "needs").distinct())
    return (pairs.join(stored.withColumnRenamed("id", "workspace_id"), "workspace_id", "left_semi")
            .join(stored.withColumnRenamed("id", "needs"), "needs", "left_semi").select("workspace_id", "needs"))


def migration_waves(cat: Catalog) -> DataFrame:
    """Per workspace its group and wave: ``workspace_id, group_id, group_size, wave``.

    Workspaces that need each other, also around a longer circle, form a group, named by its
    smallest id, and move together. A group moves one wave after the last of the groups that
    it needs, or in wave 1. References to missing objects or workspaces don't count.
    """
    needs = materialize(workspace_needs(cat))
    circles = strong_groups(needs.select(F.col("needs").alias("src"), F.col("workspace_id").alias("dst")))
    groups = materialize(cat.workspaces.select(F.col("id").alias("v")).distinct().join(circles, "v", "left")
                         .select(F.col("v").alias("workspace_id"), F.coalesce("group_id", "v").alias("group_id")))
    links = materialize(needs.join(groups.withColumnRenamed("group_id", "dst"), "workspace_id")
                        .join(groups.select(F.col("workspace_id").alias("needs"), F.col("group_id").alias("src")), "needs")
                        .where("src <> dst").select("src", "dst").distinct())
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    waves = longest_chains(links, groups.select(F.col("group_id").alias("v")).distinct())
    return (groups.join(sizes, "group_id").join(waves.withColumnRenamed("v", "group_id"), "group_id")
            .select("workspace_id", "group_id", "group_size", (F.col("depth") + 1).alias("wave")))
