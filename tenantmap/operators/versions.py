"""Lineage links as versions with a time span, and the links in force at given times.

A link that stays unchanged over many exports is one version, so questions about the past
read one row per link and span instead of one per export.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantmap.operators.history import clean_rows, export_times

LINK = ("src", "dst", "kind")
BUCKET_DAYS = 7


def link_versions(snapshots: DataFrame) -> DataFrame:
    """Every unbroken run of exports with a link: ``src, dst, kind, valid_from, valid_to``.

    ``valid_to`` is the first export without the link, NULL if the newest still has it. A
    link that comes back starts a new version. Repeated rows and list elements count once;
    empty list elements and rows without an id give no link.
    """
    rows = clean_rows(snapshots).join(export_times(snapshots), "snapshot_ts")
    times = ["snapshot_ts", "next_ts", "seq"]
    parents = rows.select(*times, F.explode(F.split("parent", ",")).alias("src"), F.col("id").alias("dst"),
                          F.lit("parent").alias("kind"))
    relatives = rows.select(*times, F.col("id").alias("src"), F.explode(F.split("relatives", ",")).alias("dst"),
                            F.lit("relative").alias("kind"))
    links = parents.unionByName(relatives).where((F.col("src") != "") & (F.col("dst") != "")).distinct()
    # Within a run, the number of the export and the position among the link's exports grow alike.
    run = F.col("seq") - F.row_number().over(Window.partitionBy(*LINK).orderBy("seq"))
    return (links.withColumn("run", run).groupBy(*LINK, "run")
            .agg(F.min("snapshot_ts").alias("valid_from"), F.max(F.struct("seq", "next_ts"))["next_ts"].alias("valid_to"))
            .drop("run"))


def _bucket(time: Column, days: int) -> Column:
    return F.floor(F.unix_seconds(time) / F.lit(days * 86400))


def in_force(versions: DataFrame, times: Iterable[dt.datetime], bucket_days: int = BUCKET_DAYS) -> DataFrame:
    """The versions in force at each of ``times``, with that time as ``as_of``.

    ``versions`` has ``valid_from`` (inclusive) and ``valid_to`` (exclusive, NULL: still in
    force). Versions and times meet in buckets of ``bucket_days``: a version is listed in
    each bucket it touches between the first and the last time asked for, so the join has a
    key and never compares every version with every time.
    """
    asked = sorted(set(times))
    spark = versions.sparkSession
    points = spark.createDataFrame([(t,) for t in asked], "as_of timestamp").withColumn("bucket", _bucket(F.col("as_of"), bucket_days))
    if not asked:
        return points.drop("bucket").join(versions.limit(0), F.lit(True))
    first, last = F.lit(asked[0]), F.lit(asked[-1])
    touched = versions.where((F.col("valid_from") <= last) & (F.col("valid_to").isNull() | (F.col("valid_to") > first)))
    spread = touched.withColumn("bucket", F.explode(F.sequence(
        _bucket(F.greatest("valid_from", first), bucket_days), _bucket(F.least("valid_to", last), bucket_days))))
    return (spread.join(points, "bucket")
            .where((F.col("valid_from") <= F.col("as_of")) & (F.col("valid_to").isNull() | (F.col("as_of") < F.col("valid_to"))))
            .select("as_of", *versions.columns))


def lineage_as_of(snapshots: DataFrame, times: Iterable[dt.datetime]) -> DataFrame:
    """The lineage links in force at each time: ``as_of, src, dst, kind, valid_from, valid_to``.

    The export in force is the newest one not after the time, whenever it landed. Times
    before the first export give no rows.
    """
    return in_force(link_versions(snapshots), times)
