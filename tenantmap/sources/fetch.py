"""Fetching list responses: child lists per parent and the two-round catalog crawl.

A fetcher turns a table of request paths into landed responses
``request_id, path, status, fetched_at, body``:

* :class:`ApiFetcher` calls a ``path -> (status, body)`` function on the executors.
  The requests are hash-partitioned into ``concurrency`` partitions and each task sends
  its requests one after another, so at most ``concurrency`` requests are in flight.
  Authentication and retries belong to the function; tokens never enter a column.
* :class:`LandedFetcher` answers from responses that were landed earlier: an equi-join
  on the path (all pages of a list, with or without query string).

Responses are written once to the output folder as they land, so a task retry or a
re-evaluation of a lazy plan never sends a request twice for the same landing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantmap.functions import path_base
from tenantmap.sources.responses import parse_responses

RESPONSE_DDL = "request_id BIGINT, path STRING, status INT, fetched_at TIMESTAMP, body STRING"
ANSWER_COLUMNS = ["path", "status", "fetched_at", "body"]
HELD_CHARS = 8 << 20
CATEGORIES = ("users", "dataflows", "datasets", "reports", "dashboards")


class ApiFetcher:
    """Send requests from the executors through ``fetch(path) -> (status, body)``."""

    every_request_answers = True

    def __init__(self, fetch: Callable[[str], tuple[int, str | None]], concurrency: int = 8):
        self.fetch_one = fetch
        self.concurrency = concurrency

    def fetch(self, requests: DataFrame, keep_answers: bool = False) -> DataFrame:
        """Responses as they arrive; a task holds few bodies at a time.

        If the function raises, the job fails. With ``keep_answers`` the task sends no more
        requests instead and its answers so far stay, for callers that look for missing ones.
        """
        fetch_one = self.fetch_one

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            held, size = [], 0
            for path in (p for batch in batches for p in batch["path"]):
                try:
                    status, body = fetch_one(path)
                except Exception:
                    if not keep_answers:
                        raise
                    break
                held.append((path, int(status), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), body))
                size += len(body or "")
                if size > HELD_CHARS:
                    yield pd.DataFrame(held, columns=ANSWER_COLUMNS)
                    held, size = [], 0
            if held:
                yield pd.DataFrame(held, columns=ANSWER_COLUMNS)

        landed = (requests.select("path").distinct()
                  .repartition(self.concurrency, "path")
                  .mapInPandas(run, "path STRING, status INT, fetched_at TIMESTAMP, body STRING"))
        return landed.select(F.xxhash64("path", "fetched_at").alias("request_id"), "path", "status",
                             "fetched_at", "body")


class LandedFetcher:
    """Answer requests from landed responses (every response of the requested lists)."""

    every_request_answers = False

    def __init__(self, responses: DataFrame):
        self.responses = responses

    def fetch(self, requests: DataFrame, keep_answers: bool = False) -> DataFrame:
        wanted = requests.select(F.col("path").alias("base")).distinct()
        return (self.responses.withColumn("base", path_base("path"))
                .join(wanted, "base", "left_semi")
                .select("request_id", "path", "status", "fetched_at", "body"))


def child_requests(parents: DataFrame, kind: str) -> DataFrame:
    """Child list paths of catalog rows ``workspace_id, id``.

    ``kind`` is 'dataflows' or 'datasets' (their datasources) or 'dashboards' (tiles).
    """
    suffix = "/tiles" if kind == "dashboards" else "/datasources"
    return (parents.where(F.col("id").isNotNull())
            .select("workspace_id", F.col("id").alias("parent_id"),
                    F.concat(F.lit("groups/"), "workspace_id", F.lit(f"/{kind}/"), "id", F.lit(suffix))
                    .alias("path"))
            .distinct())


def fetch_children(parents: DataFrame, kind: str, fetcher) -> DataFrame:
    """Child lists (datasources or tiles) of every parent, fetched distributed."""
    return fetcher.fetch(child_requests(parents, kind))


def _land(df: DataFrame, out: str, round_no: int) -> DataFrame:
    df.withColumn("round", F.lit(round_no)).write.mode("append").parquet(out)
    return df.sparkSession.read.parquet(out).where(F.col("round") == round_no).drop("round")


def crawl_catalog(spark: SparkSession, workspaces: DataFrame, fetcher, out: str,
                  names: Iterable[str] | None = None) -> DataFrame:
    """Two-round crawl of the selected workspaces, landing every response once in ``out``.

    Round 1 fetches the five category lists of each workspace; round 2 the datasource
    lists of every listed dataflow and dataset, the upstream list of each workspace
    with datasets, and the tile list of every listed dashboard. Round 2 is planned from
    the responses landed in round 1, which are read back, not refetched.
    """
    names = list(names or [])
    selected = workspaces.where(F.col("name").isin(names)) if names else workspaces
    first = (selected.select(F.col("id").alias("workspace_id"))
             .where(F.col("workspace_id").isNotNull()).distinct()
             .select("workspace_id", F.explode(F.array(*[F.lit(c) for c in CATEGORIES])).alias("c"))
             .select("workspace_id", F.concat(F.lit("groups/"), "workspace_id", F.lit("/"), "c").alias("path")))
    round1 = _land(fetcher.fetch(first), out, 1)
    listed = (parse_responses(round1).where("valid")
              .select("endpoint", "workspace_id", F.explode("records").alias("r")))

    def ids(endpoint: str, id_col) -> DataFrame:
        return listed.where(F.col("endpoint") == endpoint).select("workspace_id", id_col.alias("id"))

    upstream = (ids("datasets", F.col("r.id")).where(F.col("id").isNotNull()).select("workspace_id").distinct()
                .select("workspace_id", F.concat(F.lit("groups/"), "workspace_id",
                                                 F.lit("/datasets/upstreamdataflows")).alias("path")))
    second = (child_requests(ids("dataflows", F.coalesce("r.objectId", "r.id")), "dataflows")
              .unionByName(child_requests(ids("datasets", F.col("r.id")), "datasets"))
              .unionByName(child_requests(ids("dashboards", F.col("r.id")), "dashboards"))
              .select("workspace_id", "path")
              .unionByName(upstream))
    round2 = _land(fetcher.fetch(second), out, 2)
    return round1.unionByName(round2)
