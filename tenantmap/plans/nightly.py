"""The nightly run: take in a crawl, rebuild and export the lineage nodes, report what changed.

Each run leads from one state of the catalog to the next. The ledger below the root folder
has one record per state, written when everything else of the run is stored:

``ledger/``                  number, crawl, folder and row count of every state
``states/<run>/catalog/``    the nine catalog tables
``states/<run>/export/``     the node export
``states/<run>/changes/``    the change set against the state before

A run that breaks off leaves no record, and the next one starts from the last recorded state.
A crawl is known by its responses, so taking it in again finds its record and changes nothing.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tenantmap.operators.history import snapshot_diff
from tenantmap.operators.nodes import build_nodes, styled_nodes
from tenantmap.plans.catalog import refreshed_tables
from tenantmap.sources.export import EXPORT_COLUMNS, flat_nodes
from tenantmap.tables import CATALOG_TABLES, Catalog, table_path

LEDGER_DDL = "state INT, crawl STRING, folder STRING, n_nodes BIGINT"
EXPORT_DDL = ", ".join(f"{c} STRING" for c in EXPORT_COLUMNS)
CHANGES_DDL = "step INT, key STRING, change STRING, field STRING, old_value STRING, new_value STRING"


def crawl_id(responses: DataFrame) -> str:
    """A name for a crawl that depends on its responses only, not on their order."""
    row = F.xxhash64("request_id", "path", "status", "fetched_at", "body").cast("decimal(38,0)")
    found = responses.agg(F.count(F.lit(1)).alias("n"), F.sum(row).alias("sum")).first()
    return f"{found['n']}:{found['sum'] or 0}"


def ledger(spark: SparkSession, root: str) -> DataFrame:
    """The recorded states, one row each."""
    try:
        return spark.read.schema(LEDGER_DDL).json(os.path.join(root, "ledger"))
    except AnalysisException:  # no run yet
        return spark.createDataFrame([], LEDGER_DDL)


def _last_state(spark: SparkSession, root: str) -> Row | None:
    return ledger(spark, root).orderBy(F.desc("state")).first()


def _record(spark: SparkSession, root: str, tables: dict[str, DataFrame], styles: DataFrame, before: Row | None, crawl: str) -> None:
    """Store the tables of a new state, its export and its changes, then enter it in the ledger."""
    state = before["state"] + 1 if before else 0
    folder = os.path.join("states", uuid.uuid4().hex)
    catalog, export = (os.path.join(root, folder, part) for part in ("catalog", "export"))
    for name, rows in tables.items():
        rows.write.option("compression", "zstd").parquet(table_path(catalog, name))
    flat_nodes(styled_nodes(build_nodes(Catalog.load(spark, catalog)), styles)).write.option("compression", "zstd").parquet(export)
    new = spark.read.schema(EXPORT_DDL).parquet(export)
    if before:
        old = spark.read.schema(EXPORT_DDL).parquet(os.path.join(root, before["folder"], "export"))
        snapshot_diff(old, new).withColumn("step", F.lit(state)).write.parquet(os.path.join(root, folder, "changes"))
    (spark.createDataFrame([(state, crawl, folder, new.count())], LEDGER_DDL).coalesce(1)
     .write.mode("append").json(os.path.join(root, "ledger")))


def start_from(spark: SparkSession, cat: Catalog, styles: DataFrame, root: str) -> None:
    """Record a stored catalog as state 0 of ``root``; nothing happens if it has states already."""
    if _last_state(spark, root) is None:
        _record(spark, root, {name: cat.table(name) for name in CATALOG_TABLES}, styles, None, "")


def take_in(spark: SparkSession, responses: DataFrame, styles: DataFrame, root: str) -> bool:
    """Refresh the last catalog with a crawl and store the new state, its export and its changes.

    Lists that failed or landed in part keep their old rows. Returns False, without any change,
    if this crawl was taken in before.
    """
    crawl, before = crawl_id(responses), _last_state(spark, root)
    if before is None:
        raise ValueError("there is no catalog yet: call start_from first")
    if not ledger(spark, root).where(F.col("crawl") == crawl).isEmpty():
        return False
    stored = Catalog.load(spark, os.path.join(root, before["folder"], "catalog"))
    tables, _ = refreshed_tables(spark, stored, responses)
    _record(spark, root, tables, styles, before, crawl)
    return True


def changes(spark: SparkSession, root: str) -> DataFrame:
    """All stored change sets: ``step, key, change, field, old_value, new_value``.

    ``step`` is the number of the newer state.
    """
    out = spark.createDataFrame([], CHANGES_DDL)
    for row in ledger(spark, root).where("state > 0").orderBy("state").collect():  # one row per nightly run
        out = out.unionByName(spark.read.schema(CHANGES_DDL).parquet(os.path.join(root, row["folder"], "changes")))
    return out
