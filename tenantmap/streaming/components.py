"""Connected groups of the lineage graph, kept up to date as exports land.

The groups of an export follow from its links alone, so a late or repeated export changes no
other one. To find them with little work, each new export starts from the stored groups of
a neighbour in time:

* a group of the neighbour that lost no link and no vertex stays together;
* a group that lost some is taken apart, and only its own links are solved again;
* new links join the groups at their ends.

A vertex is stored as a link with itself, so that links and vertices are compared alike.

Layout below the output folder: ``links/stamp=<export>/epoch=<batch>/`` holds links with their
group, and ``exports/stamp=<export>/`` names the batch that counts.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tenantmap.operators.history import clean_rows
from tenantmap.operators.reach import connected_groups
from tenantmap.session import materialize
from tenantmap.sources import store
from tenantmap.streaming.changes import export_rows, marker_stream

INDEX_SCHEMA = "snapshot_ts TIMESTAMP, epoch BIGINT, stamp STRING"
RESULT_SCHEMA = "snapshot_ts TIMESTAMP, component_id STRING, size BIGINT"


def export_links(rows: DataFrame) -> DataFrame:
    """``snapshot_ts, a, b`` with ``a <= b``: the links of each export whatever their direction,
    and each vertex linked with itself. Empty list elements and ids are dropped."""
    nodes = clean_rows(rows)
    listed = (nodes.select("snapshot_ts", "id", F.explode(F.split(F.concat_ws(",", "parent", "relatives"), ",")).alias("other"))
              .where("other <> ''"))
    ends = nodes.select("snapshot_ts", F.col("id").alias("a")).unionByName(listed.select("snapshot_ts", F.col("other").alias("a")))
    links = listed.where("id is not null").select("snapshot_ts", F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b"))
    return links.unionByName(ends.where("a is not null").withColumn("b", F.col("a"))).distinct()


def grouped_links(links: DataFrame, before: DataFrame) -> DataFrame:
    """``links`` of some exports with the smallest vertex of their connected group as ``component``.

    ``before`` holds grouped links of another export for each ``snapshot_ts`` of ``links``, or
    nothing for some. They save work and don't change the result.
    """
    merged = materialize(links.withColumn("here", F.lit(True)).unionByName(before, allowMissingColumns=True)
                         .groupBy("snapshot_ts", "a", "b").agg(F.max("here").alias("here"), F.max("component").alias("component")))
    broken = merged.where("here is null").select("snapshot_ts", "component").distinct().withColumn("broken", F.lit(True))
    state = materialize(merged.where("here").join(broken, ["snapshot_ts", "component"], "left")
                        .select("snapshot_ts", "a", "b", F.when(F.col("broken").isNull(), F.col("component")).alias("component")))
    labels = materialize(state.where("a = b").select("snapshot_ts", "a", F.coalesce("component", "a").alias("label")))
    # Links that are new or of a broken group, between the labels of their ends.
    joined = (state.where("component is null and a <> b").join(labels, ["snapshot_ts", "a"])
              .join(labels.select("snapshot_ts", F.col("a").alias("b"), F.col("label").alias("other")), ["snapshot_ts", "b"])
              .where("label <> other").select("snapshot_ts", F.monotonically_increasing_id().alias("n"), F.array("label", "other").alias("ends")))
    least = connected_groups(joined.select("n", F.explode("ends").alias("label"), "snapshot_ts")
                             .select("n", F.struct("snapshot_ts", "label").alias("v")))
    joined_labels = least.select("v.snapshot_ts", "v.label", F.col("c.label").alias("least"))
    groups = (labels.join(joined_labels, ["snapshot_ts", "label"], "left")
              .select("snapshot_ts", "a", F.coalesce("least", "label").alias("component")))
    return state.drop("component").join(groups, ["snapshot_ts", "a"])


def component_sizes(grouped: DataFrame) -> DataFrame:
    """One row per export and group: ``snapshot_ts, component_id, size`` in vertices."""
    return (grouped.where("a = b").groupBy("snapshot_ts", F.col("component").alias("component_id"))
            .agg(F.count(F.lit(1)).alias("size")))


def _index(spark: SparkSession, out_root: str) -> DataFrame:
    try:
        return spark.read.schema(INDEX_SCHEMA).parquet(os.path.join(out_root, "exports"))
    except AnalysisException:
        return spark.createDataFrame([], INDEX_SCHEMA)


def neighbours(new: list[tuple], stored: list[tuple]) -> list[tuple]:
    """For each new ``(snapshot_ts, stamp)`` the stored ``(snapshot_ts, stamp, epoch)`` to start
    from, as ``(snapshot_ts, stamp, epoch)``: the newest earlier one, or else the oldest later one.
    Exports that are new themselves don't serve, since their rows may have changed."""
    usable = sorted(s for s in stored if s[1] not in {n[1] for n in new})
    found = []
    for ts, _ in new:
        earlier = [s for s in usable if s[0] < ts]
        if usable:
            found.append((ts, *(earlier[-1] if earlier else usable[0])[1:]))
    return found


def update_components(spark: SparkSession, batch: DataFrame, epoch: int, landing_root: str, out_root: str) -> None:
    """Find and store the groups of the exports whose markers are in ``batch``.

    Only lists of exports come to the driver, never their rows.
    """
    new = sorted({(r["snapshot_ts"], r["stamp"]) for r in batch.select("snapshot_ts", "stamp").distinct().collect()})
    if not new:
        return
    stored = [tuple(r) for r in _index(spark, out_root).select("snapshot_ts", "stamp", "epoch").collect()]
    bases = spark.createDataFrame(neighbours(new, stored), "snapshot_ts TIMESTAMP, stamp STRING, epoch BIGINT")
    links = export_links(export_rows(spark, landing_root, [stamp for _, stamp in new]))
    if stored:
        before = (spark.read.parquet(os.path.join(out_root, "links")).drop("snapshot_ts")
                  .join(F.broadcast(bases), ["stamp", "epoch"]).select("snapshot_ts", "a", "b", "component"))
    else:
        before = links.withColumn("component", F.col("a")).limit(0)
    exports = spark.createDataFrame([(ts, epoch, stamp) for ts, stamp in new], INDEX_SCHEMA)
    (grouped_links(links, before).join(F.broadcast(exports), "snapshot_ts")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("stamp", "epoch").parquet(os.path.join(out_root, "links")))
    (exports.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("stamp").parquet(os.path.join(out_root, "exports")))


def stream_components(spark: SparkSession, landing_root: str, out_root: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps the groups of every export in the store at ``landing_root``.

    With ``available_now`` it takes in every export landed so far and stops.
    """
    writer = (marker_stream(spark, landing_root).writeStream
              .foreachBatch(lambda df, epoch: update_components(spark, df, epoch, landing_root, out_root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_components(spark: SparkSession, out_root: str) -> DataFrame:
    """The groups of every export taken in so far: ``snapshot_ts, component_id, size``."""
    index = _index(spark, out_root)
    try:
        links = spark.read.parquet(os.path.join(out_root, "links"))
    except AnalysisException:
        return spark.createDataFrame([], RESULT_SCHEMA)
    return component_sizes(links.join(index.select("stamp", "epoch"), ["stamp", "epoch"], "left_semi"))
