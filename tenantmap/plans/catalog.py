"""Catalog maintenance from landed responses: ingest, refresh (upsert) and preview.

Bodies are parsed once per run: the parsed, body-free form of the responses is written
to the checkpoint folder and every output (tables, verdicts, counts) is read from it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantmap.session import materialize, new_work_dir
from tenantmap.sources.responses import (
    ENDPOINT_TABLE,
    complete_lists,
    counted_responses,
    endpoints_of,
    entity_columns,
    parse_responses,
    validate_responses,
)
from tenantmap.tables import CATALOG_SCHEMAS, CATALOG_TABLES, Catalog, table_path

# Columns that scope one list response in each table: the rows one list replaces.
LIST_SCOPE = {
    "workspaces": (),
    "users": ("workspace_id",),
    "dataflows": ("workspace_id",),
    "datasets": ("workspace_id",),
    "reports": ("workspace_id",),
    "dashboards": ("workspace_id",),
    "upstream": ("workspace_id",),
    "datasources": ("workspace_id", "owner_type", "owner_id"),
    "tiles": ("workspace_id", "dashboard_id"),
}



def _table_of_endpoint():
    return F.create_map(*[x for e, t in ENDPOINT_TABLE.items() for x in (F.lit(e), F.lit(t))])


def parsed_once(responses: DataFrame) -> DataFrame:
    """Parsed responses with bodies kept only where they are unusable, materialized."""
    parsed = parse_responses(responses).withColumn(
        "body", F.when(~F.col("valid"), F.col("body")))
    return materialize(parsed.withColumn("table_name", F.element_at(_table_of_endpoint(), F.col("endpoint"))))


def counted_by_table(spark: SparkSession, parsed: DataFrame, complete: bool = False) -> DataFrame:
    """The counted responses (latest valid per path) computed once, written partitioned
    by catalog table to the work folder and read back, so each table's rows are one
    partition-pruned scan instead of a fresh shuffle per table. With ``complete``, only
    those of lists that landed completely."""
    path = new_work_dir(spark, "counted")
    if complete:
        parsed = parsed.join(complete_lists(parsed), "base", "left_semi")
    counted = counted_responses(parsed).where(F.col("table_name").isNotNull())
    counted.write.option("compression", "zstd").partitionBy("table_name").parquet(path)
    # Without any valid response there are no files to take a schema from.
    return spark.read.schema(counted.schema).parquet(path)


def _of_table(counted: DataFrame, table: str) -> DataFrame:
    return counted.where((F.col("table_name") == table) & F.col("endpoint").isin(*endpoints_of(table)))


def _scope_frame(counted: DataFrame, table: str) -> DataFrame:
    """List scopes of ``table`` from counted responses: the scope columns plus ``base``."""
    c = _of_table(counted, table)
    cols = {
        "workspace_id": F.col("workspace_id"),
        "owner_type": F.when(F.col("endpoint") == "dataflow_datasources", F.lit("dataflows"))
                       .otherwise(F.lit("datasets")),
        "owner_id": F.col("parent_id"),
        "dashboard_id": F.col("parent_id"),
    }
    return c.select("base", *[cols[k].alias(k) for k in LIST_SCOPE[table]]).distinct()


def table_rows(counted: DataFrame, table: str) -> DataFrame:
    return (_of_table(counted, table)
            .select("endpoint", "workspace_id", "parent_id", F.explode("records").alias("r"))
            .select(*entity_columns(table)))


def ingest_catalog(spark: SparkSession, responses: DataFrame, out_root: str) -> DataFrame:
    """Write the nine catalog tables and a quarantine of invalid responses to the new
    folder ``out_root`` (existing tables there are never overwritten).

    Returns one row per table: ``rows_written``, ``paths_loaded`` (paths with a valid
    response) and ``paths_failed`` (paths with responses, none of them valid).
    """
    parsed = parsed_once(responses)
    counted = counted_by_table(spark, parsed)
    verdicts = validate_responses(parsed)
    (verdicts.where(F.col("verdict").isin("http_error", "malformed"))
     .join(parsed.select("request_id", "status", "fetched_at", "body"), "request_id")
     .write.mode("errorifexists").parquet(os.path.join(out_root, "quarantine")))
    for table in CATALOG_TABLES:
        table_rows(counted, table).write.mode("errorifexists").parquet(table_path(out_root, table))
    written = None
    for table in CATALOG_TABLES:
        n = (spark.read.schema(CATALOG_SCHEMAS[table]).parquet(table_path(out_root, table))
             .agg(F.count(F.lit(1)).alias("rows_written")).select(F.lit(table).alias("table_name"), "rows_written"))
        written = n if written is None else written.unionByName(n)
    paths = (parsed.where(F.col("table_name").isNotNull())
             .groupBy("table_name", "path").agg(F.max(F.col("valid").cast("int")).alias("ok"))
             .groupBy("table_name")
             .agg(F.sum("ok").cast("bigint").alias("paths_loaded"),
                  F.sum(1 - F.col("ok")).cast("bigint").alias("paths_failed")))
    return (written.join(paths, "table_name", "left")
            .select("table_name", "rows_written",
                    F.coalesce("paths_loaded", F.lit(0)).cast("bigint").alias("paths_loaded"),
                    F.coalesce("paths_failed", F.lit(0)).cast("bigint").alias("paths_failed")))


def _groups_complete(counted: DataFrame) -> bool:
    """Whether the workspace list has a valid response for every landed page (a scalar)."""
    return counted.where(F.col("endpoint") == "groups").limit(1).count() > 0


def refreshed_tables(spark: SparkSession, stored: Catalog, responses: DataFrame
                     ) -> tuple[dict[str, DataFrame], DataFrame]:
    """The stored catalog with every fully landed list replaced by its new records.

    A list counts when every landed page of it has a valid response; its records then
    replace the stored rows of its scope (workspace, datasource owner or dashboard),
    also when the list is empty. The workspace list is replaced only when every landed
    workspace page is valid. Returns the new tables and the applied lists per table.
    """
    parsed = parsed_once(responses)
    counted = counted_by_table(spark, parsed, complete=True)
    tables: dict[str, DataFrame] = {}
    applied = None
    for table in CATALOG_TABLES:
        scopes = _scope_frame(counted, table)
        new_rows = table_rows(counted, table)
        old_rows = stored.table(table)
        keys = list(LIST_SCOPE[table])
        if keys:
            kept = old_rows.join(scopes.select(*keys).distinct(), keys, "left_anti")
            tables[table] = kept.unionByName(new_rows)
        elif _groups_complete(counted):
            tables[table] = new_rows
        else:
            tables[table] = old_rows
            scopes = scopes.limit(0)
        part = scopes.select(F.lit(table).alias("table_name"), "base")
        applied = part if applied is None else applied.unionByName(part)
    return tables, applied


def refresh_catalog(spark: SparkSession, stored: Catalog, responses: DataFrame, out_root: str) -> DataFrame:
    """Upsert a crawl into the stored catalog and write the nine refreshed tables to the
    new folder ``out_root`` (the stored tables are read, never rewritten in place).

    Returns ``table_name, rows_before, rows_after, lists_replaced``.
    """
    tables, applied = refreshed_tables(spark, stored, responses)
    for table, df in tables.items():
        df.write.mode("errorifexists").parquet(table_path(out_root, table))
    summary = None
    for table in CATALOG_TABLES:
        after = spark.read.schema(CATALOG_SCHEMAS[table]).parquet(table_path(out_root, table))
        sides = (stored.table(table).select(F.lit(1).alias("b"), F.lit(0).alias("a"))
                 .unionByName(after.select(F.lit(0).alias("b"), F.lit(1).alias("a"))))
        row = sides.agg(F.lit(table).alias("table_name"),
                        F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("rows_before"),
                        F.coalesce(F.sum("a"), F.lit(0)).cast("bigint").alias("rows_after"))
        summary = row if summary is None else summary.unionByName(row)
    lists = applied.groupBy("table_name").agg(F.count_distinct("base").alias("lists_replaced"))
    return (summary.join(lists, "table_name", "left")
            .select("table_name", "rows_before", "rows_after",
                    F.coalesce("lists_replaced", F.lit(0)).cast("bigint").alias("lists_replaced")))


# Fields compared per entity by the crawl preview.
COMPARED_FIELDS = {
    "workspaces": ("name",),
    "dataflows": ("name",),
    "datasets": ("name", "configured_by"),
    "reports": ("name", "dataset_id"),
    "dashboards": ("display_name",),
}


def crawl_changes(spark: SparkSession, stored: Catalog, responses: DataFrame) -> DataFrame:
    """What a crawl would change in the stored catalog, per entity, id and field.

    Only lists with a valid response for every landed page are compared, each against
    the stored rows of the same table and workspace; a failed list compares nothing.
    """
    parsed = parsed_once(responses)
    counted = counted_by_table(spark, parsed, complete=True)
    out = None
    for table, fields in COMPARED_FIELDS.items():
        keys = list(LIST_SCOPE[table])
        new_rows = table_rows(counted, table)
        old_rows = stored.table(table)
        if keys:
            scopes = _scope_frame(counted, table).select(*keys).distinct()
            old_rows = old_rows.join(scopes, keys, "left_semi")
        elif not _groups_complete(counted):
            continue
        val = F.struct(*[F.col(f) for f in fields])
        tagged = (old_rows.select(*keys, "id", F.lit("old").alias("side"), val.alias("r"))
                  .unionByName(new_rows.select(*keys, "id", F.lit("new").alias("side"), val.alias("r"))))
        g = tagged.groupBy(*keys, "id").agg(
            F.max(F.when(F.col("side") == "old", F.col("r"))).alias("o"),
            F.max(F.when(F.col("side") == "new", F.col("r"))).alias("n"))
        none = F.lit(None).cast("string")
        diffs = F.filter(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"o.{f}").alias("old_value"),
                                            F.col(f"n.{f}").alias("new_value")) for f in fields]),
                         lambda x: ~x["old_value"].eqNullSafe(x["new_value"]))
        entries = (F.when(F.col("o").isNull(), F.array(F.struct(F.lit("added").alias("change"), none.alias("field"),
                                                                none.alias("old_value"), none.alias("new_value"))))
                   .when(F.col("n").isNull(), F.array(F.struct(F.lit("removed").alias("change"), none.alias("field"),
                                                               none.alias("old_value"), none.alias("new_value"))))
                   .otherwise(F.transform(diffs, lambda x: F.struct(F.lit("changed").alias("change"),
                                                                    x["field"], x["old_value"], x["new_value"]))))
        part = (g.select(F.lit(table).alias("entity"), "id", F.explode(entries).alias("e"))
                .select("entity", "id", "e.change", "e.field", "e.old_value", "e.new_value"))
        out = part if out is None else out.unionByName(part)
    return out
