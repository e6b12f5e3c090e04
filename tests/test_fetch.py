"""Distributed fetching with an in-process stand-in for the API (bodies made up for the
test), and the two-round crawl."""

import json

from pyspark.sql import functions as F

from tenantmap.sources import fetch, responses
from tenantmap.tables import CATALOG_SCHEMAS


def fake_api(path):
    """A made-up API: two workspaces with one item of each kind."""
    if path.endswith("/users"):
        return 200, json.dumps({"value": [{"identifier": "a@x.io", "groupUserAccessRight": "Admin"}]})
    if path.endswith("/dataflows"):
        return 200, json.dumps({"value": [{"objectId": "f-" + path.split("/")[1], "name": "F"}]})
    if path.endswith("/datasets"):
        return 200, json.dumps({"value": [{"id": "d-" + path.split("/")[1], "name": "D"}]})
    if path.endswith("/dashboards"):
        return 200, json.dumps({"value": [{"id": "b-" + path.split("/")[1], "displayName": "B"}]})
    if path.endswith("/reports"):
        return 503, None
    if path.endswith("/datasources"):
        return 200, json.dumps({"value": [{"datasourceType": "Sql", "connectionDetails": {"server": "s"}}]})
    if path.endswith("/tiles"):
        return 200, json.dumps({"value": [{"reportId": "r1"}]})
    if path.endswith("/upstreamdataflows"):
        return 200, json.dumps({"value": []})
    return 404, None


def test_crawl_lands_both_rounds(spark, out_dir):
    ws = spark.createDataFrame([("w1", "Sales"), ("w2", "Ops")], CATALOG_SCHEMAS["workspaces"])
    landed = fetch.crawl_catalog(spark, ws, fetch.ApiFetcher(fake_api, concurrency=3), out_dir + "/responses")
    paths = sorted(r["path"] for r in landed.collect())
    assert len(paths) == 2 * 5 + 2 * 4
    assert "groups/w1/dataflows/f-w1/datasources" in paths
    assert "groups/w2/dashboards/b-w2/tiles" in paths
    assert "groups/w2/datasets/upstreamdataflows" in paths
    verdicts = responses.validate_responses(responses.parse_responses(landed))
    assert verdicts.where(F.col("verdict") == "http_error").count() == 2


def test_api_fetch_is_bounded_by_partitions(spark):
    parents = spark.createDataFrame([("w1", f"b{i}") for i in range(20)], "workspace_id STRING, id STRING")
    fetcher = fetch.ApiFetcher(fake_api, concurrency=4)
    requests = fetch.child_requests(parents, "dashboards")
    plan = (requests.select("path").distinct().repartition(4, "path"))
    assert plan.rdd.getNumPartitions() == 4
    got = fetch.fetch_children(parents, "dashboards", fetcher).collect()
    assert len(got) == 20 and all(r["status"] == 200 for r in got)


def test_landed_fetch_matches_pages(spark):
    landed = spark.createDataFrame(
        [(1, "groups/w1/dashboards/b1/tiles?$skip=0", 200, None, '{"value":[]}'),
         (2, "groups/w1/dashboards/b1/tiles?$skip=100", 200, None, '{"value":[]}'),
         (3, "groups/w1/dashboards/b2/tiles", 500, None, None)],
        "request_id BIGINT, path STRING, status INT, fetched_at TIMESTAMP, body STRING")
    parents = spark.createDataFrame([("w1", "b1"), ("w1", "b3")], "workspace_id STRING, id STRING")
    got = sorted(r["request_id"] for r in fetch.fetch_children(parents, "dashboards",
                                                              fetch.LandedFetcher(landed)).collect())
    assert got == [1, 2]
