"""The snapshot store: node exports partitioned by export minute, with commit markers.

Layout below a root folder:

``snapshots/snapshot=<UTC time>/``         Parquet rows of one export
``markers/``                               one JSON record per completed export, appended
                                           after the export's data is written
``imports/<run>/snapshot=<UTC time>/``     Parquet rows of exports imported together
``imports/<run>/files/``                   what that import found in each file
``changes/pair=<new> VS <old>/``           JSON change set of one export pair

A second export of the same time replaces the first (dynamic partition overwrite);
rows that arrive in several parts for one export are added to it instead, and the last
part completes it.
An import never touches older files: its markers name its own folder, and the newest
marker of an export says where its rows are.
Readers list markers, never bare data folders, so a partly written export is never
diffed. Marker names do not start with ``_`` or ``.``, which Spark's listing skips.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenantmap.tables import NODE_FIELDS

MARKER_SCHEMA = T.StructType([
    T.StructField("snapshot_ts", T.TimestampType(), True),
    T.StructField("stamp", T.StringType(), True),
    T.StructField("n_rows", T.LongType(), True),
    T.StructField("folder", T.StringType(), True),
    T.StructField("written_at", T.TimestampType(), True),
])

# Rows of imported exports. All of them may be empty, which leaves no file to take a schema from.
IMPORTED_SCHEMA = "snapshot_ts TIMESTAMP, " + ", ".join(f"{c} STRING" for c in NODE_FIELDS) + ", snapshot STRING"
FILES_SCHEMA = "path STRING, snapshot_ts TIMESTAMP, columns ARRAY<STRING>, reason STRING"


def stamp_of(ts: dt.datetime) -> str:
    """Name of an export: its UTC minute, with seconds and microseconds only if it has any.

    A time without a zone is in the local time of this process, as Spark reads and returns it.
    """
    ts = ts.astimezone(dt.timezone.utc)
    return ts.strftime("%Y%m%dT%H%M%S%f" if ts.second or ts.microsecond else "%Y%m%dT%H%M")


def write_export(spark: SparkSession, rows: DataFrame, root: str, ts: dt.datetime) -> None:
    """Store one export for minute ``ts`` (replacing an earlier run of that minute),
    then write its commit marker."""
    stamp = stamp_of(ts)
    (rows.withColumn("snapshot", F.lit(stamp))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot").parquet(os.path.join(root, "snapshots")))
    n = spark.read.parquet(os.path.join(root, "snapshots")).where(F.col("snapshot") == stamp).count()
    marker = spark.createDataFrame([(ts, stamp, n, "snapshots", dt.datetime.now(dt.timezone.utc))], MARKER_SCHEMA)
    marker.coalesce(1).write.mode("append").json(os.path.join(root, "markers"))


def land_rows(spark: SparkSession, rows: DataFrame, root: str, ts: dt.datetime, complete: bool = True) -> None:
    """Add rows that arrived for the export of time ``ts``. An export may land in several
    parts; only the last one, landed with ``complete``, writes its marker."""
    stamp = stamp_of(ts)
    (rows.withColumn("snapshot", F.lit(stamp))
     .write.mode("append").partitionBy("snapshot").parquet(os.path.join(root, "snapshots")))
    if not complete:
        return
    n = spark.read.parquet(os.path.join(root, "snapshots")).where(F.col("snapshot") == stamp).count()
    marker = spark.createDataFrame([(ts, stamp, n, "snapshots", dt.datetime.now(dt.timezone.utc))], MARKER_SCHEMA)
    marker.coalesce(1).write.mode("append").json(os.path.join(root, "markers"))


def stamp_column(ts: Column | str) -> Column:
    """:func:`stamp_of` for a column of full minutes."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyyMMdd'T'HHmm")


def write_exports(spark: SparkSession, rows: DataFrame, files: DataFrame, root: str) -> DataFrame:
    """Store many exports in one job and return their rows, read back.

    ``files`` tells per file the export it belongs to, ``snapshot_ts``, or the ``reason`` why it is
    left out, and is stored too. An export that the store has already is replaced, also by one
    without rows.
    """
    folder = f"imports/{uuid.uuid4().hex}"
    files.write.parquet(os.path.join(root, folder, "files"))
    files = spark.read.schema(FILES_SCHEMA).parquet(os.path.join(root, folder, "files"))
    path = os.path.join(root, folder, "snapshots")
    (rows.withColumn("snapshot", stamp_column("snapshot_ts")).hint("rebalance", "snapshot")
     .write.partitionBy("snapshot").parquet(path))
    stored = spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
    exports = files.where(F.col("reason").isNull()).select("snapshot_ts").distinct()
    counts = stored.groupBy("snapshot_ts").agg(F.count(F.lit(1)).alias("n"))
    (exports.join(counts, "snapshot_ts", "left")
     .select("snapshot_ts", stamp_column("snapshot_ts").alias("stamp"), F.coalesce("n", F.lit(0)).alias("n_rows"),
             F.lit(f"{folder}/snapshots").alias("folder"), F.lit(dt.datetime.now(dt.timezone.utc)).alias("written_at"))
     .coalesce(1).write.mode("append").json(os.path.join(root, "markers")))
    return stored


def read_import_files(spark: SparkSession, root: str) -> DataFrame:
    """What all imports into this store found in each file; no rows without imports."""
    try:
        return spark.read.schema(FILES_SCHEMA).parquet(os.path.join(root, "imports", "*", "files"))
    except AnalysisException:
        return spark.createDataFrame([], FILES_SCHEMA)


def read_exports(spark: SparkSession, root: str, stamps: list[str], folder: str | None = None) -> DataFrame:
    """Rows of stored exports (a partition-pruned scan). ``folder`` is the one that their markers name."""
    folder = folder or "snapshots"
    reader = spark.read if folder == "snapshots" else spark.read.schema(IMPORTED_SCHEMA)
    return reader.parquet(os.path.join(root, folder)).where(F.col("snapshot").isin(*stamps))


def read_export(spark: SparkSession, root: str, stamp: str, folder: str | None = None) -> DataFrame:
    return read_exports(spark, root, [stamp], folder)


def list_markers(spark: SparkSession, root: str) -> DataFrame:
    """Completed exports, one row each: ``snapshot_ts, stamp``, and ``n_rows`` and ``folder`` of the newest marker."""
    written = F.coalesce("written_at", F.timestamp_seconds(F.lit(0)))
    return (spark.read.schema(MARKER_SCHEMA).json(os.path.join(root, "markers"))
            .groupBy("snapshot_ts", "stamp").agg(F.max(F.struct(written.alias("at"), "n_rows", "folder")).alias("m"))
            .select("snapshot_ts", "stamp", "m.n_rows", "m.folder"))


def pair_name(old_ts: dt.datetime, new_ts: dt.datetime) -> str:
    return f"{stamp_of(new_ts)} VS {stamp_of(old_ts)}"


def write_changes(changes: DataFrame, root: str, old_ts: dt.datetime, new_ts: dt.datetime) -> str:
    """Store the change set of one pair as JSON, replacing an earlier one of that pair."""
    path = os.path.join(root, "changes", f"pair={pair_name(old_ts, new_ts)}")
    changes.write.mode("overwrite").json(path)
    return path
