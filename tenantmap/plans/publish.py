"""Publishing the lineage: build, style, sort, store and export; compare the newest pair.

One ``ts`` names every output of a run. The styled node rows are ranked once and
written to the snapshot store; the CSV export and the diagram text are produced from
the stored rows, so the graph is computed once per run.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantmap.operators.history import latest_snapshot_pair, snapshot_diff
from tenantmap.operators.nodes import build_nodes, styled_nodes
from tenantmap.sources import export, store
from tenantmap.tables import Catalog

PUBLISHED_COLUMNS = ("snapshot_ts", "rank", "id", "name", "type", "parent", "relatives", "fill", "image")


def ranked_export(cat: Catalog, styles: DataFrame, names: Iterable[str] | None = None) -> DataFrame:
    """Styled, flattened nodes with ``rank`` in export order."""
    return export.ranked(export.flat_nodes(styled_nodes(build_nodes(cat, names), styles)))


def publish_diagram(spark: SparkSession, cat: Catalog, styles: DataFrame, root: str,
                    ts: dt.datetime, names: Iterable[str] | None = None) -> DataFrame:
    """Store the export for minute ``ts`` with its marker, then write the CSV export and
    the diagram text for the same minute. Returns the stored rows."""
    ts = ts.replace(second=0, microsecond=0)
    rows = ranked_export(cat, styles, names).withColumn("snapshot_ts", F.lit(ts).cast("timestamp"))
    store.write_export(spark, rows.select(*PUBLISHED_COLUMNS), root, ts)
    stored = store.read_export(spark, root, store.stamp_of(ts)).select(*PUBLISHED_COLUMNS)
    stamp = store.stamp_of(ts)
    export.write_lines(export.csv_lines_of_ranked(stored), os.path.join(root, "exports", f"{stamp}.csv"),
                       replace=True)
    export.write_lines(export.diagram_lines_of_ranked(stored).drop("section"),
                       os.path.join(root, "diagrams", f"{stamp}.txt"), replace=True)
    return stored


CHANGE_COLUMNS = ("old_ts", "new_ts", "key", "change", "field", "old_value", "new_value")
CHANGE_SCHEMA = ("old_ts TIMESTAMP, new_ts TIMESTAMP, key STRING, change STRING, field STRING, "
                 "old_value STRING, new_value STRING")


def diff_latest(spark: SparkSession, snapshots: DataFrame, root: str) -> DataFrame:
    """Compare the two newest exports and store the change set under the pair's name.

    With fewer than two exports nothing is written and the result is empty. Only the
    two exports' rows are read (a pushed-down filter on ``snapshot_ts``).
    """
    pair = latest_snapshot_pair(snapshots).collect()
    if not pair:
        return spark.createDataFrame([], CHANGE_SCHEMA)
    old_ts, new_ts = pair[0]["old_ts"], pair[0]["new_ts"]
    old = snapshots.where(F.col("snapshot_ts") == F.lit(old_ts))
    new = snapshots.where(F.col("snapshot_ts") == F.lit(new_ts))
    changes = snapshot_diff(old, new).select(
        F.lit(old_ts).cast("timestamp").alias("old_ts"), F.lit(new_ts).cast("timestamp").alias("new_ts"),
        "key", "change", "field", "old_value", "new_value")
    path = store.write_changes(changes, root, old_ts, new_ts)
    return spark.read.schema(CHANGE_SCHEMA).json(path)


def diff_latest_in_store(spark: SparkSession, root: str) -> DataFrame:
    """Compare the two newest completed exports of a snapshot store and store the
    change set under the pair's name.

    Exports are listed from their markers (one small row each) and read with a
    partition filter, so only the two exports' files are scanned.
    """
    try:
        newest = (store.list_markers(spark, root).orderBy(F.desc("snapshot_ts"))
                  .select("snapshot_ts", "stamp", "folder").limit(2).collect())
    except AnalysisException:
        newest = []
    if len(newest) < 2:
        return spark.createDataFrame([], CHANGE_SCHEMA)
    (new_ts, *new_place), (old_ts, *old_place) = newest[0], newest[1]
    columns = ("id", "name", "type", "parent", "relatives", "fill", "image")
    old = store.read_export(spark, root, *old_place).select(*columns)
    new = store.read_export(spark, root, *new_place).select(*columns)
    changes = snapshot_diff(old, new).select(
        F.lit(old_ts).cast("timestamp").alias("old_ts"), F.lit(new_ts).cast("timestamp").alias("new_ts"),
        "key", "change", "field", "old_value", "new_value")
    path = store.write_changes(changes, root, old_ts, new_ts)
    return spark.read.schema(CHANGE_SCHEMA).json(path)
