"""Declared schemas of the catalog, response, export and style tables, and their loader.

All catalog columns are text. A table is read with its declared schema, so a column that
is absent from the stored data reads as NULL instead of failing the job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()


def _strings(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, _S, True) for n in names])


CATALOG_SCHEMAS: dict[str, T.StructType] = {
    "workspaces": _strings("id", "name"),
    "users": _strings("workspace_id", "identifier", "access_right", "display_name"),
    "dataflows": _strings("workspace_id", "id", "name"),
    "datasets": _strings("workspace_id", "id", "name", "configured_by"),
    "upstream": _strings("workspace_id", "dataset_id", "dataflow_id", "dataflow_workspace_id"),
    "datasources": _strings("workspace_id", "owner_type", "owner_id", "datasource_type",
                            "connection_details"),
    "reports": _strings("workspace_id", "id", "name", "dataset_id"),
    "dashboards": _strings("workspace_id", "id", "display_name"),
    "tiles": _strings("workspace_id", "dashboard_id", "report_id", "dataset_id"),
}

CATALOG_TABLES: tuple[str, ...] = tuple(CATALOG_SCHEMAS)

RESPONSES_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("path", _S, True),
    T.StructField("status", T.IntegerType(), True),
    T.StructField("fetched_at", T.TimestampType(), True),
    T.StructField("body", _S, True),
])

NODE_FIELDS: tuple[str, ...] = ("id", "name", "type", "parent", "relatives", "fill", "image")

SNAPSHOTS_SCHEMA = T.StructType(
    [T.StructField("snapshot_ts", T.TimestampType(), True),
     T.StructField("landed_at", T.TimestampType(), True)]
    + [T.StructField(n, _S, True) for n in NODE_FIELDS]
)

NODE_STYLES_SCHEMA = _strings("type", "fill", "image")

NODE_SCHEMA = T.StructType([
    T.StructField("id", _S, True),
    T.StructField("name", _S, True),
    T.StructField("type", _S, True),
    T.StructField("parent", T.ArrayType(_S, False), False),
    T.StructField("relatives", T.ArrayType(_S, False), False),
])

ALL_SCHEMAS: dict[str, T.StructType] = {
    **CATALOG_SCHEMAS,
    "responses": RESPONSES_SCHEMA,
    "later_responses": RESPONSES_SCHEMA,
    "export_files": _strings("path", "content"),
    "snapshots": SNAPSHOTS_SCHEMA,
    "node_styles": NODE_STYLES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(ALL_SCHEMAS[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class Catalog:
    """One DataFrame per catalog entity, covering all workspaces of the tenant."""

    workspaces: DataFrame
    users: DataFrame
    dataflows: DataFrame
    datasets: DataFrame
    upstream: DataFrame
    datasources: DataFrame
    reports: DataFrame
    dashboards: DataFrame
    tiles: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Catalog":
        return cls(**{name: read_table(spark, root, name) for name in CATALOG_TABLES})

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **tables: DataFrame) -> "Catalog":
        return Catalog(**{n: tables.get(n, self.table(n)) for n in CATALOG_TABLES})
