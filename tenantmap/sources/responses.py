"""Landed API responses: validation, entity scans, crawl bookkeeping.

A landed response is ``request_id, path, status, fetched_at, body``. A response is valid
when its status is 200 and its body is strictly one JSON object whose ``value`` is an
array; an error body, a truncated body, text after the JSON or a missing ``value`` is never
read as an empty list. Records are read with one declared schema that holds every field any
entity uses; fields a record lacks read as NULL.

For each path (query string included) only the latest valid response counts, ties
broken by the larger request id; pages of one list are separate paths that share a
base path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenantmap.functions import canonical_json, path_base

# Record fields read from list responses, as the API names them.
RECORD_FIELDS = (
    "id", "objectId", "name", "identifier", "groupUserAccessRight", "displayName",
    "configuredBy", "datasetObjectId", "dataflowObjectId", "workspaceObjectId",
    "datasourceType", "connectionDetails", "datasetId", "reportId",
)

RECORD_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in RECORD_FIELDS])
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_W = r"^groups/([^/]+)"
# Path shapes (without query string) and the endpoint each one names.
ENDPOINT_PATTERNS = (
    ("groups", r"^groups$"),
    ("users", _W + r"/users$"),
    ("dataflows", _W + r"/dataflows$"),
    ("datasets", _W + r"/datasets$"),
    ("reports", _W + r"/reports$"),
    ("dashboards", _W + r"/dashboards$"),
    ("upstream", _W + r"/datasets/upstreamdataflows$"),
    ("dataflow_datasources", _W + r"/dataflows/([^/]+)/datasources$"),
    ("dataset_datasources", _W + r"/datasets/([^/]+)/datasources$"),
    ("tiles", _W + r"/dashboards/([^/]+)/tiles$"),
)

# Catalog table filled by each endpoint.
ENDPOINT_TABLE = {
    "groups": "workspaces",
    "users": "users",
    "dataflows": "dataflows",
    "datasets": "datasets",
    "reports": "reports",
    "dashboards": "dashboards",
    "upstream": "upstream",
    "dataflow_datasources": "datasources",
    "dataset_datasources": "datasources",
    "tiles": "tiles",
}


def endpoint_of(base: Column) -> Column:
    expr = None
    for name, pattern in ENDPOINT_PATTERNS:
        cond = base.rlike(pattern)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add ``base, endpoint, workspace_id, parent_id, records, valid, n_records``.

    ``parent_id`` is the owner id of a datasource list or the dashboard id of a tile
    list; ``records`` is the parsed ``value`` array (NULL when the body is unusable).
    """
    base = path_base("path")
    # Inside an array, anything after the first JSON value shows: it adds elements or breaks the text.
    parsed = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), "ARRAY<STRUCT<value: ARRAY<STRING>>>", STRICT_JSON)
    value = F.when(F.size(parsed) == 1, F.get(parsed, F.lit(0))["value"])
    return (responses
            .withColumn("base", base)
            .withColumn("endpoint", endpoint_of(F.col("base")))
            .withColumn("workspace_id", F.when(F.col("endpoint") != "groups",
                                               F.regexp_extract("base", _W, 1)))
            .withColumn("parent_id", F.when(F.col("endpoint").isin(
                "dataflow_datasources", "dataset_datasources", "tiles"),
                F.regexp_extract("base", r"^groups/[^/]+/[^/]+/([^/]+)/", 1)))
            .withColumn("records", F.transform(value, lambda r: F.from_json(r, RECORD_SCHEMA, STRICT_JSON)))
            .withColumn("valid", F.coalesce(F.col("status") == 200, F.lit(False)) & F.col("records").isNotNull())
            .withColumn("n_records", F.when(F.col("valid"), F.size("records")).cast("int")))


def _latest_first() -> list[Column]:
    return [F.desc("fetched_at"), F.desc("request_id")]


def validate_responses(parsed: DataFrame) -> DataFrame:
    """Verdict per landed response: 'http_error', 'malformed', 'superseded' or 'ok'."""
    valid_first = F.when(F.col("valid"), F.lit(0)).otherwise(F.lit(1))
    w = Window.partitionBy("path").orderBy(valid_first, *_latest_first())
    ranked = parsed.withColumn("pos", F.row_number().over(w))
    verdict = (F.when(F.col("status") != 200, F.lit("http_error"))
               .when(~F.col("valid"), F.lit("malformed"))
               .when(F.col("pos") > 1, F.lit("superseded"))
               .otherwise(F.lit("ok")))
    return ranked.select("request_id", "path", "endpoint", "workspace_id", verdict.alias("verdict"),
                         "n_records")


def counted_responses(parsed: DataFrame) -> DataFrame:
    """The response that counts for each path: the latest valid one."""
    # A path has one base, so rows that are already together by base need no second shuffle.
    w = Window.partitionBy("base", "path").orderBy(*_latest_first())
    return (parsed.where(F.col("valid"))
            .withColumn("pos", F.row_number().over(w))
            .where(F.col("pos") == 1).drop("pos"))


def _records(counted: DataFrame, endpoints: tuple[str, ...]) -> DataFrame:
    return (counted.where(F.col("endpoint").isin(*endpoints))
            .select("path", "base", "endpoint", "workspace_id", "parent_id",
                    F.explode("records").alias("r")))


def _r(field: str) -> Column:
    return F.col(f"r.{field}")


def entity_columns(table: str) -> list[Column]:
    """Catalog columns of ``table`` computed from an exploded record ``r``."""
    cols = {
        "workspaces": [F.coalesce(_r("id"), _r("objectId")).alias("id"), _r("name").alias("name")],
        "users": [F.col("workspace_id"), _r("identifier").alias("identifier"),
                  _r("groupUserAccessRight").alias("access_right"), _r("displayName").alias("display_name")],
        "dataflows": [F.col("workspace_id"), F.coalesce(_r("objectId"), _r("id")).alias("id"),
                      _r("name").alias("name")],
        "datasets": [F.col("workspace_id"), _r("id").alias("id"), _r("name").alias("name"),
                     _r("configuredBy").alias("configured_by")],
        "upstream": [F.col("workspace_id"), _r("datasetObjectId").alias("dataset_id"),
                     _r("dataflowObjectId").alias("dataflow_id"),
                     _r("workspaceObjectId").alias("dataflow_workspace_id")],
        "datasources": [F.col("workspace_id"),
                        F.when(F.col("endpoint") == "dataflow_datasources", F.lit("dataflows"))
                        .otherwise(F.lit("datasets")).alias("owner_type"),
                        F.col("parent_id").alias("owner_id"),
                        _r("datasourceType").alias("datasource_type"),
                        F.coalesce(canonical_json(_r("connectionDetails")), _r("connectionDetails")).alias("connection_details")],
        "reports": [F.col("workspace_id"), _r("id").alias("id"), _r("name").alias("name"),
                    _r("datasetId").alias("dataset_id")],
        "dashboards": [F.col("workspace_id"), _r("id").alias("id"), _r("displayName").alias("display_name")],
        "tiles": [F.col("workspace_id"), F.col("parent_id").alias("dashboard_id"),
                  _r("reportId").alias("report_id"), _r("datasetId").alias("dataset_id")],
    }
    return cols[table]


def endpoints_of(table: str) -> tuple[str, ...]:
    return tuple(e for e, t in ENDPOINT_TABLE.items() if t == table)


def of_table(responses: DataFrame, table: str) -> DataFrame:
    """The raw responses of the lists that fill one catalog table, chosen by path before any body is parsed."""
    return responses.where(endpoint_of(path_base("path")).isin(*endpoints_of(table)))


def scan_entity(counted: DataFrame, table: str) -> DataFrame:
    """Rows of one catalog table from the counted responses of its endpoints."""
    return _records(counted, endpoints_of(table)).select(*entity_columns(table))


def required_requests(parsed: DataFrame) -> DataFrame:
    """Every request a full crawl of the landed workspaces needs: ``path, workspace_id``.

    Workspaces come from valid workspace lists; child lists are required for every
    dataflow, dataset and dashboard listed in a valid response, and the upstream list
    once for a workspace whose dataset list names any dataset.
    """
    valid = parsed.where(F.col("valid"))
    elems = valid.select("endpoint", "workspace_id", F.explode("records").alias("r"))
    ws = (elems.where(F.col("endpoint") == "groups")
          .select(F.coalesce(_r("id"), _r("objectId")).alias("w")).where(F.col("w").isNotNull()).distinct())
    per_ws = ws.select(F.col("w").alias("workspace_id"),
                       F.explode(F.array(*[F.lit(c) for c in
                                           ("users", "dataflows", "datasets", "reports", "dashboards")])).alias("c"))
    per_ws = per_ws.select(F.concat(F.lit("groups/"), "workspace_id", F.lit("/"), "c").alias("path"),
                           "workspace_id")

    def children(endpoint: str, id_col: Column, template: str) -> DataFrame:
        ids = (elems.where(F.col("endpoint") == endpoint)
               .select("workspace_id", id_col.alias("cid")).where(F.col("cid").isNotNull()).distinct())
        return ids.select(F.concat(F.lit("groups/"), "workspace_id", F.lit(template[0]), "cid",
                                   F.lit(template[1])).alias("path"), "workspace_id")

    flows = children("dataflows", F.coalesce(_r("objectId"), _r("id")), ("/dataflows/", "/datasources"))
    sets = children("datasets", _r("id"), ("/datasets/", "/datasources"))
    tiles = children("dashboards", _r("id"), ("/dashboards/", "/tiles"))
    upstream = (elems.where((F.col("endpoint") == "datasets") & _r("id").isNotNull())
                .select("workspace_id").distinct()
                .select(F.concat(F.lit("groups/"), "workspace_id", F.lit("/datasets/upstreamdataflows"))
                        .alias("path"), "workspace_id"))
    return per_ws.unionByName(flows).unionByName(sets).unionByName(tiles).unionByName(upstream).distinct()


def crawl_plan(parsed: DataFrame) -> DataFrame:
    """Required requests with their state: 'landed', 'failed' or 'missing'."""
    state = (parsed.groupBy(F.col("base").alias("path"))
             .agg(F.max(F.col("valid").cast("int")).alias("any_valid")))
    return (required_requests(parsed).join(state, "path", "left")
            .select("path", "workspace_id",
                    F.when(F.col("any_valid") == 1, F.lit("landed"))
                    .when(F.col("any_valid") == 0, F.lit("failed"))
                    .otherwise(F.lit("missing")).alias("state")))


def resume_crawl(parsed: DataFrame) -> DataFrame:
    """Required requests that have no valid response yet, with the status of their
    latest attempt (NULL when never requested): the request list of the next run."""
    per_path = (parsed.groupBy(F.col("base").alias("path"))
                .agg(F.max(F.col("valid").cast("int")).alias("any_valid"),
                     F.max_by("status", F.struct("fetched_at", "request_id")).alias("last_status")))
    return (required_requests(parsed).join(per_path, "path", "left")
            .where(F.coalesce(F.col("any_valid"), F.lit(0)) == 0)
            .select("path", "workspace_id", F.col("last_status").cast("int")))


def complete_lists(parsed: DataFrame) -> DataFrame:
    """Base paths whose every landed page has a valid response: ``base``."""
    pages = parsed.groupBy("base", "path").agg(F.max(F.col("valid").cast("int")).alias("ok"))
    return pages.groupBy("base").agg(F.min("ok").alias("ok")).where(F.col("ok") == 1).select("base")


def quarantine_rows(verdicts: DataFrame, responses: DataFrame,
                    kinds: tuple[str, ...] = ("http_error", "malformed", "superseded")) -> DataFrame:
    """Responses with a verdict in ``kinds``, with their verdict and raw body.

    The verdicts are joined back to the raw responses by request id, so bodies are read
    again but never parsed twice.
    """
    raw = responses.select("request_id", "status", "fetched_at", "body")
    return verdicts.where(F.col("verdict").isin(*kinds)).join(raw, "request_id")
