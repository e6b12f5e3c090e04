"""Single points of failure: objects that all data of a report or dashboard passes.

Data flows from connections to dataflows and datasets, from dataflows to datasets, from
datasets to reports and dashboards, and from reports to dashboards. A path holds at most
one object of each type, so at most one object of each type can lie on every path. An
object's critical ones are those that all its suppliers share, a supplier itself included:
one aggregation per level, with one column per type, finds them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantmap.operators.estate import connections
from tenantmap.session import materialize
from tenantmap.tables import Catalog

SUPPLIERS = ("datasources", "dataflows", "datasets", "reports")


def _shared(name: str) -> Column:
    """The value that all rows of a group have in ``name``, or NULL."""
    same = (F.count(name) == F.count(F.lit(1))) & (F.min(name) == F.max(name))
    return F.when(same, F.min(name)).alias(name)


def _level(*suppliers: DataFrame) -> DataFrame:
    """One row per ``id`` with the suppliers' common objects; each row of ``suppliers`` is a link to ``id``."""
    links = suppliers[0]
    for more in suppliers[1:]:
        links = links.unionByName(more, allowMissingColumns=True)
    return links.where(F.col("id").isNotNull()).groupBy("id").agg(*[_shared(c) for c in links.columns if c != "id"])


def _feeds(level: DataFrame, links: DataFrame, kind: str, target: str) -> DataFrame:
    """The objects of ``level`` as suppliers, themselves included as column ``kind``."""
    pairs = links.select(F.col(target).alias("target"), F.col(kind).alias("id")).distinct()
    return level.join(pairs, "id").withColumnRenamed("id", f"{kind}s").withColumnRenamed("target", "id")


def critical_sources(cat: Catalog) -> DataFrame:
    """Per report and dashboard, the objects without which no connection reaches it.

    Columns ``target_type, target_id, object_type, object_id``. Links with a NULL id or
    without connection details don't count, and repeated ones count once. A target that no
    connection reaches has no rows.
    """
    owned = connections(cat.datasources).select("owner_type", F.col("owner_id").alias("id"), F.col("connection").alias("datasources"))
    flows = _level(owned.where("owner_type = 'dataflows'").drop("owner_type"))
    upstream = cat.upstream.select("dataset_id", F.col("dataflow_id").alias("dataflow"))
    datasets = materialize(_level(_feeds(flows, upstream, "dataflow", "dataset_id"),
                                  owned.where("owner_type = 'datasets'").drop("owner_type")))
    bound = cat.reports.select(F.col("id").alias("report_id"), F.col("dataset_id").alias("dataset"))
    reports = materialize(_level(_feeds(datasets, bound, "dataset", "report_id")))
    tiles = cat.tiles.select("dashboard_id", F.col("dataset_id").alias("dataset"), F.col("report_id").alias("report"))
    dashboards = _level(_feeds(reports, tiles, "report", "dashboard_id"), _feeds(datasets, tiles, "dataset", "dashboard_id"))
    found = (reports.withColumn("target_type", F.lit("reports"))
             .unionByName(dashboards.withColumn("target_type", F.lit("dashboards")), allowMissingColumns=True))
    objects = F.array(*[F.struct(F.lit(c).alias("object_type"), F.col(c).alias("object_id")) for c in SUPPLIERS])
    return (found.select("target_type", F.col("id").alias("target_id"), F.explode(objects).alias("o"))
            .select("target_type", "target_id", "o.object_type", "o.object_id").where(F.col("object_id").isNotNull()))
