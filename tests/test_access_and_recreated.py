"""Access changes between two crawls, and objects that return under a new id. All rows are made up."""

import datetime as dt
import json
from collections import Counter

from conftest import data_dir
from tenantmap.operators import access, recreated
from tenantmap.plans import jobs
from tenantmap.tables import RESPONSES_SCHEMA, SNAPSHOTS_SCHEMA

T0, T1 = dt.datetime(2026, 1, 1, 6), dt.datetime(2026, 1, 2, 6)


def crawl(spark, lists):
    """Responses ``(path, status, members)``; members are ``(identifier, right)`` or None for a broken body."""
    body = lambda members: None if members is None else json.dumps(
        {"value": [{k: v for k, v in (("identifier", i), ("groupUserAccessRight", r)) if v is not None} for i, r in members]})
    return spark.createDataFrame([(n, path, status, T0, body(m)) for n, (path, status, m) in enumerate(lists)], RESPONSES_SCHEMA)


def test_access_is_compared_on_complete_lists_only(spark):
    before = crawl(spark, [
        ("groups/a/users", 200, [("Ann@x.io ", "Admin"), ("bo@x.io", "Viewer"), ("cy@x.io", "Member"), ("app-1", None), (None, "Admin"), (" ", "Admin")]),
        ("groups/b/users", 200, [("ann@x.io", "Admin")]), ("groups/c/users", 200, [("ann@x.io", "Admin")]), ("groups/d/users", 200, [])])
    after = crawl(spark, [
        ("groups/a/users", 200, [("ann@X.io", "Admin"), ("ann@x.io", "Admin"), ("cy@x.io", "Viewer"), ("cy@x.io", "Member")]),
        ("groups/a/users?$skip=4", 200, [("dee@x.io", None)]),
        ("groups/b/users", 200, []), ("groups/b/users?$skip=1", 503, None), ("groups/d/users", 200, [("ann@x.io", "Admin")])])
    found = sorted(tuple(r) for r in access.access_changes(before, after).collect())
    assert found == [("a", "app-1", "revoked", [], []), ("a", "bo@x.io", "revoked", ["Viewer"], []),
                     ("a", "cy@x.io", "changed", ["Member"], ["Member", "Viewer"]), ("a", "dee@x.io", "granted", [], []),
                     ("d", "ann@x.io", "granted", [], ["Admin"])]


def test_objects_published_again_are_matched_once(spark):
    node = lambda ts, kind, i, name, parent=None, relatives=None: (ts, ts, i, name, kind, parent, relatives, None, None)
    rows = [
        # A workspace returns with its dataset and report, all under new ids.
        node(T0, "workspaces", "w1", "Sales"), node(T1, "workspaces", "w2", "Sales"),
        node(T0, "datasets", "d1", "Orders", "w1", "f"), node(T1, "datasets", "d2", "Orders", "w2", "f"),
        node(T0, "reports", "r1", "Weekly", "w1,d1"), node(T1, "reports", "r2", "Weekly", "d2,w2"),
        # Another report of that name is told apart by its parents.
        node(T0, "reports", "r3", "Weekly", "keep"), node(T1, "reports", "r4", "Weekly", "keep"),
        # Two equal ones on a side can't be told apart.
        node(T0, "reports", "s1", "Usage", "keep"), node(T0, "reports", "s2", "Usage", "keep"), node(T1, "reports", "s3", "Usage", "keep"),
        # Moved to another parent; other name; other type; no name; a person's new role.
        node(T0, "dataflows", "m1", "Load", "keep"), node(T1, "dataflows", "m2", "Load", "other"),
        node(T0, "dashboards", "x1", "Old", "keep"), node(T1, "dashboards", "x2", "New", "keep"), node(T1, "reports", "x3", "Old", "keep"),
        node(T0, "reports", "y1", None, "keep"), node(T1, "reports", "y2", None, "keep"),
        node(T0, "users", "Admin:ann", "Ann"), node(T1, "users", "Viewer:ann", "Ann"),
        node(T0, "workspaces", "keep", "Kept"), node(T1, "workspaces", "keep", "Kept"),
    ]
    found = recreated.recreated_objects(spark.createDataFrame(2 * rows, SNAPSHOTS_SCHEMA)).collect()
    assert sorted((r["old_id"], r["new_id"], r["same_parents"], r["same_relatives"], r["score"]) for r in found) == [
        ("d1", "d2", True, True, 1.0), ("m1", "m2", False, True, 0.7), ("r1", "r2", True, True, 1.0),
        ("r3", "r4", True, True, 1.0), ("w1", "w2", True, True, 1.0)]


def test_no_node_is_used_twice(spark):
    found = jobs.recreated_objects(spark, data_dir("sf0.01")).collect()
    for side in ("old_id", "new_id"):
        assert all(n == 1 for n in Counter((r["new_ts"], r[side]) for r in found).values())
