"""Response validation and scans on made-up landed responses (test data only)."""

import datetime as dt

from tenantmap.plans import catalog
from tenantmap.sources import responses
from tenantmap.tables import RESPONSES_SCHEMA

T = dt.datetime(2026, 12, 7, 1, 0)

# Invented responses: a good list, an error body, a truncated body, an empty list, a
# value that is not an array, a retry that supersedes an older good page, and two key
# orders of one connection.
ROWS = [
    (1, "groups?$skip=0", 200, T, '{"value":[{"id":"w1","name":"Sales"},{"objectId":"w2","name":"Ops"}]}'),
    (2, "groups/w1/users", 500, T, '{"error":{"code":"x"}}'),
    (3, "groups/w1/dataflows", 200, T, '{"value":[{"objectId":"f1","name":"Lo'),
    (4, "groups/w1/datasets", 200, T, '{"value":[]}'),
    (5, "groups/w1/reports", 200, T, '{"value":{"id":"r1"}}'),
    (6, "groups/w2/reports", 200, T, '{"value":[{"id":"r1","name":"Old"}]}'),
    (7, "groups/w2/reports", 200, T + dt.timedelta(hours=1), '{"value":[{"id":"r1","name":"New","datasetId":"d1"}]}'),
    (8, "groups/w2/datasets/d1/datasources", 200, T,
     '{"value":[{"datasourceType":"Sql","connectionDetails":{"server":"a","database":"b"}},'
     '{"datasourceType":"Sql","connectionDetails":{"database":"b", "server":"a"}},{"datasourceType":"Web"}]}'),
    (9, "groups/w2/users", 200, T, None),
]


def parsed(spark):
    return responses.parse_responses(spark.createDataFrame(ROWS, RESPONSES_SCHEMA))


def test_verdicts(spark):
    got = {r["request_id"]: (r["verdict"], r["n_records"]) for r in responses.validate_responses(parsed(spark)).collect()}
    assert got == {1: ("ok", 2), 2: ("http_error", None), 3: ("malformed", None), 4: ("ok", 0),
                   5: ("malformed", None), 6: ("superseded", 1), 7: ("ok", 1), 8: ("ok", 3),
                   9: ("malformed", None)}


def test_scans(spark):
    counted = responses.counted_responses(parsed(spark))
    ws = sorted(tuple(r) for r in responses.scan_entity(counted, "workspaces").collect())
    assert ws == [("w1", "Sales"), ("w2", "Ops")]
    reports = [tuple(r) for r in responses.scan_entity(counted, "reports").collect()]
    assert reports == [("w2", "r1", "New", "d1")]
    sources = sorted((r["connection_details"] or "") for r in responses.scan_entity(counted, "datasources").collect())
    assert sources == ["", '{"database":"b","server":"a"}', '{"database":"b","server":"a"}']
    assert responses.scan_entity(counted, "dataflows").count() == 0
    assert responses.scan_entity(counted, "datasets").count() == 0


def test_crawl_plan_and_resume(spark):
    p = parsed(spark)
    plan = {r["path"]: r["state"] for r in responses.crawl_plan(p).collect()}
    assert plan["groups/w1/users"] == "failed"
    assert plan["groups/w2/users"] == "failed"
    assert plan["groups/w2/reports"] == "landed"
    assert plan["groups/w2/dataflows"] == "missing"
    assert "groups/w1/datasets/upstreamdataflows" not in plan
    todo = {r["path"]: r["last_status"] for r in responses.resume_crawl(p).collect()}
    assert todo["groups/w1/users"] == 500 and todo["groups/w2/dataflows"] is None
    assert "groups/w2/reports" not in todo


def test_quarantine_keeps_every_response_that_is_not_ok(spark):
    raw = spark.createDataFrame(ROWS, RESPONSES_SCHEMA)
    verdicts = responses.validate_responses(responses.parse_responses(raw))
    got = {r["request_id"]: (r["verdict"], r["body"] is None)
           for r in responses.quarantine_rows(verdicts, raw).collect()}
    assert got == {2: ("http_error", False), 3: ("malformed", False), 5: ("malformed", False),
                   6: ("superseded", False), 9: ("malformed", True)}


def test_bodies_are_judged_strictly(spark):
    # Made-up bodies, most of them deliberately broken.
    bodies = [('{"value":[]}', 0), ('{"value":[1,{"id":"a"}]}', 2), ('{"value":[{"id":"a"}]} trailing', None),
              ("{'value':[]}", None), ('{"value":[NaN]}', None), ('{"value":{}}', None), ('{"error":{}}', None),
              ('{"value":[]},{"value":[]}', None), ("", None), (None, None), ('{"value":[{"id":"a"', None)]
    at = dt.datetime(2026, 1, 1)
    raw = spark.createDataFrame([(i, f"groups/w{i}/users", 200, at, b) for i, (b, _) in enumerate(bodies)], RESPONSES_SCHEMA)
    got = {r["request_id"]: r for r in responses.validate_responses(responses.parse_responses(raw)).collect()}
    for i, (body, n) in enumerate(bodies):
        assert (got[i]["verdict"], got[i]["n_records"]) == ("malformed" if n is None else "ok", n), body


def test_ingest_during_an_outage(spark, out_dir):
    raw = spark.createDataFrame([(1, "groups", 503, dt.datetime(2026, 1, 1), None)], RESPONSES_SCHEMA)
    rows = {r["table_name"]: r for r in catalog.ingest_catalog(spark, raw, out_dir + "/catalog").collect()}
    assert len(rows) == 9 and rows["workspaces"]["paths_failed"] == 1 and rows["workspaces"]["rows_written"] == 0
