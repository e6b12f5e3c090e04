"""Incremental change history and current-node table over a snapshot store.

Both streams read the store's marker folder, so an export is processed only after all
its rows are written. Each micro-batch touches only the exports around the new ones:

* change history: for a new export ``t`` with neighbours ``p < t < n`` among all
  completed exports, the pairs ``(p, t)`` and ``(t, n)`` are recomputed. Change sets
  are stored per pair; the pair index holds, for every ``new_ts``, the one ``old_ts``
  that currently precedes it, so the pair ``(p, n)`` that a late export splits is
  superseded by ``(t, n)`` and drops out of the result.
* current nodes: the export with the greatest time is written as the current table;
  an older export landing late never replaces it.

Writes overwrite partitions named by the exports they derive from, so replaying a
micro-batch after a failure (at-least-once ``foreachBatch``) gives the same files.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tenantmap.operators import history
from tenantmap.sources import store

CHANGE_COLUMNS = ("old_ts", "new_ts", "key", "change", "field", "old_value", "new_value")
CHANGE_SCHEMA = ("old_ts TIMESTAMP, new_ts TIMESTAMP, key STRING, change STRING, field STRING, "
                 "old_value STRING, new_value STRING")
NODE_VALUE_COLUMNS = ("snapshot_ts", "id", "name", "type", "parent", "relatives", "fill", "image")


def marker_stream(spark: SparkSession, landing_root: str) -> DataFrame:
    return (spark.readStream.schema(store.MARKER_SCHEMA)
            .option("maxFilesPerTrigger", 64)
            .json(os.path.join(landing_root, "markers")))


def export_rows(spark: SparkSession, landing_root: str, stamps: list[str]) -> DataFrame:
    """Rows of the named exports: a partition-pruned scan of each folder that holds some of them."""
    places = store.list_markers(spark, landing_root).where(F.col("stamp").isin(*stamps)).select("folder", "stamp").collect()
    rows = None
    for folder in sorted({r["folder"] or "snapshots" for r in places}):
        here = [r["stamp"] for r in places if (r["folder"] or "snapshots") == folder]
        part = store.read_exports(spark, landing_root, here, folder).select(*NODE_VALUE_COLUMNS)
        rows = part if rows is None else rows.unionByName(part)
    return rows


def affected_pairs(all_exports: list, new_stamps: set[str]) -> list[tuple]:
    """Pairs ``(old_ts, old_stamp, new_ts, new_stamp)`` to recompute for the new exports,
    given every completed export as ``(snapshot_ts, stamp)`` rows."""
    ordered = sorted({(r[0], r[1]) for r in all_exports})
    pairs = set()
    for i, (ts, stamp) in enumerate(ordered):
        if stamp not in new_stamps:
            continue
        if i > 0:
            pairs.add(ordered[i - 1] + (ts, stamp))
        if i + 1 < len(ordered):
            pairs.add((ts, stamp) + ordered[i + 1])
    return sorted(pairs)


def update_change_history(spark: SparkSession, batch: DataFrame, epoch: int, landing_root: str,
                          out_root: str) -> None:
    """Apply one micro-batch of markers to the stored change history.

    Change sets are written under the batch id, and the pair index names the batch
    that holds each pair's current change set, so a pair recomputed to no changes
    never shows an older set.
    """
    new_stamps = {r["stamp"] for r in batch.select("stamp").distinct().collect()}
    if not new_stamps:
        return
    # One row per completed export: the list of exports, not their rows.
    exports = store.list_markers(spark, landing_root).select("snapshot_ts", "stamp").collect()
    pairs = affected_pairs(exports, new_stamps)
    if not pairs:
        return
    stamps = sorted({p[1] for p in pairs} | {p[3] for p in pairs})
    rows = export_rows(spark, landing_root, stamps)
    pair_df = (spark.createDataFrame(pairs, "old_ts TIMESTAMP, old_stamp STRING, new_ts TIMESTAMP, new_stamp STRING")
               .withColumn("epoch", F.lit(epoch).cast("bigint")))
    changes = history.change_history_of_pairs(rows, pair_df.select("old_ts", "new_ts"))
    # The pair list has one row per recomputed pair; it names the partitions.
    (changes.join(F.broadcast(pair_df), ["old_ts", "new_ts"])
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("new_stamp", "old_stamp", "epoch").parquet(os.path.join(out_root, "changes")))
    (pair_df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("new_stamp").parquet(os.path.join(out_root, "pairs")))


def stream_changes(spark: SparkSession, landing_root: str, out_root: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Start the incremental change history over the store at ``landing_root``.

    With ``available_now`` the query processes every export landed so far and stops;
    otherwise it keeps running and picks up new exports as their markers land.
    """
    writer = (marker_stream(spark, landing_root).writeStream
              .foreachBatch(lambda df, epoch: update_change_history(spark, df, epoch, landing_root, out_root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_change_history(spark: SparkSession, out_root: str) -> DataFrame:
    """The stored change history: the current change set of every current pair."""
    try:
        pairs = spark.read.parquet(os.path.join(out_root, "pairs")).select("new_stamp", "old_stamp", "epoch")
        changes = spark.read.parquet(os.path.join(out_root, "changes"))
    except AnalysisException:
        return spark.createDataFrame([], CHANGE_SCHEMA)
    return changes.join(pairs, ["new_stamp", "old_stamp", "epoch"], "left_semi").select(*CHANGE_COLUMNS)


def update_latest_nodes(spark: SparkSession, batch: DataFrame, landing_root: str, out_root: str) -> None:
    """Write the newest export as the current table when this batch completed it."""
    new_stamps = {r["stamp"] for r in batch.select("stamp").distinct().collect()}
    newest = (store.list_markers(spark, landing_root)
              .orderBy(F.desc("snapshot_ts")).select("stamp").limit(1).collect())
    if not newest or newest[0]["stamp"] not in new_stamps:
        return
    stamp = newest[0]["stamp"]
    kept = history.latest_row_per_key(export_rows(spark, landing_root, [stamp]))
    (kept.withColumn("snapshot", F.lit(stamp))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot").parquet(os.path.join(out_root, "current")))


def stream_latest_nodes(spark: SparkSession, landing_root: str, out_root: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps the current-node table at the newest export."""
    writer = (marker_stream(spark, landing_root).writeStream
              .foreachBatch(lambda df, _epoch: update_latest_nodes(spark, df, landing_root, out_root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_latest_nodes(spark: SparkSession, out_root: str) -> DataFrame:
    """The current-node table: rows of the newest export written so far."""
    current = spark.read.parquet(os.path.join(out_root, "current"))
    newest = current.agg(F.max("snapshot").alias("snapshot"))
    return (current.join(newest, "snapshot", "left_semi")
            .select("id", "name", "type", "parent", "relatives", "fill", "image"))
