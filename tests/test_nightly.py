"""Nightly runs, per-workspace diagrams and source exposure on the hand-made tenant. Responses are made up."""

import datetime as dt
import glob
import json
import os

from pyspark.sql import functions as F

import tenant
from tenantmap.operators import estate
from tenantmap.plans import nightly
from tenantmap.tables import CATALOG_SCHEMAS, NODE_STYLES_SCHEMA, RESPONSES_SCHEMA


def crawl_of(spark, day, *lists):
    at = dt.datetime(2026, 12, day)
    return spark.createDataFrame([(100 * day + i, path, status, at, body if isinstance(body, str) else json.dumps({"value": body}))
                                  for i, (path, status, body) in enumerate(lists)], RESPONSES_SCHEMA)


def styles(spark):
    return spark.createDataFrame([("reports", "#abcdef", "r.svg")], NODE_STYLES_SCHEMA)


def test_two_nights(spark, out_dir):
    nightly.start_from(spark, tenant.catalog(spark), styles(spark), out_dir)
    renamed = [{"id": "r1", "name": "Daily", "datasetId": "d1"}, {"id": "r2", "name": "Paginated"}]
    source = [{"datasourceType": "Sql", "connectionDetails": {"server": "a"}}]
    first = crawl_of(spark, 7, ("groups/w1/reports", 200, renamed), ("groups/w1/dataflows/f1/datasources", 200, source),
                     ("groups/w1/dashboards?$skip=0", 200, []), ("groups/w1/dashboards?$skip=9", 503, "{}"))
    second = crawl_of(spark, 8, ("groups/w1/reports", 200, renamed[:1]), ("groups/w1/datasets", 500, "{}"))
    assert nightly.take_in(spark, first, styles(spark), out_dir)
    assert nightly.take_in(spark, second, styles(spark), out_dir)
    want = {(1, "r1", "changed", "name", "Weekly", "Daily"), (2, "r2", "removed", None, None, None)}
    assert {tuple(r) for r in nightly.changes(spark, out_dir).collect()} == want
    # A crawl taken in again, in whatever order its rows come, changes nothing.
    files = sorted(glob.glob(os.path.join(out_dir, "**"), recursive=True))
    assert not nightly.take_in(spark, first.orderBy(F.desc("request_id")), styles(spark), out_dir)
    nightly.start_from(spark, tenant.catalog(spark), styles(spark), out_dir)
    assert sorted(glob.glob(os.path.join(out_dir, "**"), recursive=True)) == files


def test_people_count_once_per_source(spark):
    make = lambda name, rows: spark.createDataFrame(rows, CATALOG_SCHEMAS[name])
    crowd = [("w2", f"p{i}@x.io", "Viewer", None) for i in range(20_000)]
    users = make("users", [("w1", "Ann@x.io", "Admin", None), ("w1", " ann@X.io ", None, None), ("w1", "app-1", "Viewer", None),
                           ("w2", "ANN@x.io", "Member", None), ("w1", None, "Admin", None), *crowd])
    sources = make("datasources", [("w1", "datasets", "d1", "Sql", '{"a":1,"b":2}'), ("w1", "dataflows", "f1", None, '{ "b":2, "a":1 }'),
                                   ("w1", "datasets", "d2", "Web", '{"u":1}'), ("w1", "datasets", "d3", "Web", None), ("w1", "dataflows", "f1", "Web", '{"v":1}')])
    upstream = make("upstream", [("w1", "d2", "f1", "w1")])
    reports = make("reports", [("w1", "r1", "R", "d1"), ("w1", "r1", "R", "d1"), ("w2", "r2", "R", "d2"), ("w3", "r3", "R", None)])
    got = {r["connection"]: r["approx_people"] for r in estate.source_exposure(users, reports, upstream, sources).collect()}
    assert set(got) == {'{"a":1,"b":2}', '{"u":1}', '{"v":1}'}
    assert all(abs(n / 20_001 - 1) < 0.02 for n in got.values())
    small = estate.source_exposure(users, reports.where("id = 'r1'"), upstream, sources)
    assert {r["connection"]: r["approx_people"] for r in small.collect()} == {'{"a":1,"b":2}': 1.0, '{"u":1}': 0.0, '{"v":1}': 0.0}
