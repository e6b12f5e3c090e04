"""Keyed comparison of exports, change history and versioned history."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tenantmap.operators import history
from tenantmap.tables import SNAPSHOTS_SCHEMA

T0 = dt.datetime(2026, 1, 1, 6, 0)


def export_rows(ts, rows, landed=None):
    """Rows ``(id, name, parent)`` of one export at ``ts``."""
    landed = landed or ts
    return [(ts, landed, i, n, "reports", p, None, None, None) for i, n, p in rows]


def frame(spark, rows):
    return spark.createDataFrame(rows, SNAPSHOTS_SCHEMA)


def changes(df):
    return sorted((r["key"], r["change"], r["field"] or "", r["old_value"] or "", r["new_value"] or "")
                  for r in df.collect())


def test_keyed_diff_cases(spark):
    old = frame(spark, export_rows(T0, [("b", "Same", "w1"), ("c", "Old", "w1"), ("d", "Gone", "w1"),
                                        ("e", "Late", None), ("f", "Blank", None)]))
    t1 = T0 + dt.timedelta(days=1)
    new = frame(spark, export_rows(t1, [("a", "New", "w1"), ("c", "Renamed", "w2"), ("e", "Late", "w1"),
                                        ("f", "Blank", ""), ("b", "Same", "w1")]))
    assert changes(history.snapshot_diff(old, new)) == [
        ("a", "added", "", "", ""),
        ("c", "changed", "name", "Old", "Renamed"),
        ("c", "changed", "parent", "w1", "w2"),
        ("d", "removed", "", "", ""),
        ("e", "changed", "parent", "", "w1"),
    ]
    assert [r["id"] for r in history.diff_added(old, new).collect()] == ["a"]
    assert [r["id"] for r in history.diff_removed(old, new).collect()] == ["d"]


def test_quoted_ids_and_repeats_are_cleaned(spark):
    old = frame(spark, export_rows(T0, [('"x"', "X", ""), ('"x"', "X", "")]))
    new = frame(spark, export_rows(T0 + dt.timedelta(days=1), [("x", "X", None)]))
    assert history.snapshot_diff(old, new).count() == 0


def test_duplicate_ids_keep_the_greatest_row(spark):
    rows = export_rows(T0, [("k", "A", "p1"), ("k", "B", None), ("k", "B", "p0")])
    kept = history.latest_row_per_key(frame(spark, rows)).collect()
    assert [(r["name"], r["parent"]) for r in kept] == [("B", "p0")]


def random_exports(seed, n_exports=5, n_ids=8):
    rnd = random.Random(seed)
    rows = []
    for k in range(n_exports):
        ts = T0 + dt.timedelta(days=k)
        for i in range(n_ids):
            if rnd.random() < 0.75:
                name = rnd.choice(["a", "b", "", None])
                rows += export_rows(ts, [(f"id{i}", name, rnd.choice(["p", "q", None]))])
                if rnd.random() < 0.1:
                    rows += export_rows(ts, [(f'"id{i}"', name, "z")])
    return rows


def test_diff_properties(spark):
    rows = random_exports(3)
    s = frame(spark, rows)
    times = sorted({r[0] for r in rows})
    a, b = s.where(F.col("snapshot_ts") == times[0]), s.where(F.col("snapshot_ts") == times[1])
    assert history.snapshot_diff(a, a).count() == 0
    forward = changes(history.snapshot_diff(a, b))
    backward = changes(history.snapshot_diff(b, a))
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    assert sorted((k, swap[c], f, n, o) for k, c, f, o, n in backward) == forward


def test_change_history_is_every_consecutive_diff(spark):
    rows = random_exports(11)
    s = frame(spark, rows)
    times = sorted({r[0] for r in rows})
    expected = []
    for old_ts, new_ts in zip(times, times[1:]):
        d = history.snapshot_diff(s.where(F.col("snapshot_ts") == old_ts), s.where(F.col("snapshot_ts") == new_ts))
        expected += [(old_ts, new_ts) + c for c in changes(d)]
    got = [(r["old_ts"], r["new_ts"], r["key"], r["change"], r["field"] or "", r["old_value"] or "",
            r["new_value"] or "") for r in history.change_history(s).collect()]
    assert sorted(got) == sorted(expected)


def versions(df):
    rows = [(r["id"], r["valid_from"], r["valid_to"], r["name"], r["parent"]) for r in df.collect()]
    return sorted(rows, key=lambda t: tuple((v is not None, str(v)) for v in t))


def brute_versions(rows):
    """Versions by walking each id through the sorted export list in Python."""
    times = sorted({r[0] for r in rows})
    kept = {}
    for ts, _, i, n, t, p, rel, f, im in rows:
        i = i[1:-1] if len(i) >= 2 and i[0] == '"' and i[-1] == '"' else i
        vals = tuple(None if v == "" else v for v in (t, n, p, rel, f, im))
        key = (ts, i)
        order = tuple((v is not None, v or "") for v in vals)
        if key not in kept or order > kept[key][0]:
            kept[key] = (order, vals)
    out = []
    for i in sorted({k[1] for k in kept}):
        cur = None
        for idx, ts in enumerate(times):
            v = kept.get((ts, i), (None, None))[1]
            if cur and v != cur[1]:
                out.append((i, cur[0], ts, cur[1][1], cur[1][2]))
                cur = None
            if v is not None and cur is None:
                cur = (ts, v)
        if cur:
            out.append((i, cur[0], None, cur[1][1], cur[1][2]))
    return sorted(out, key=lambda t: tuple((v is not None, str(v)) for v in t))


def test_versions_match_brute_force(spark):
    rows = random_exports(5, n_exports=7)
    assert versions(history.node_history_scd2(frame(spark, rows))) == brute_versions(rows)


def test_incremental_merge_equals_batch_with_late_export_and_rerun(spark):
    rows = random_exports(9, n_exports=6)
    s = frame(spark, rows)
    times = sorted({r[0] for r in rows})
    # Land the exports out of order: the third one last, and the fifth one twice.
    order = [times[0], times[1], times[3], times[4], times[4], times[5], times[2]]
    hist = spark.createDataFrame([], "id STRING, valid_from TIMESTAMP, valid_to TIMESTAMP, name STRING, "
                                     "type STRING, parent STRING, relatives STRING, fill STRING, image STRING")
    merged = s.select("snapshot_ts").limit(0)
    for ts in order:
        hist, merged = history.merge_exports(hist, merged, s.where(F.col("snapshot_ts") == ts))
        hist, merged = hist.checkpoint(), merged.checkpoint()
    assert versions(hist) == versions(history.node_history_scd2(s))


def test_flapping_keys(spark):
    rows = (export_rows(T0, [("a", "A", None), ("b", "B", None)])
            + export_rows(T0 + dt.timedelta(days=1), [("b", "B", None)])
            + export_rows(T0 + dt.timedelta(days=2), [("b", "B", None)])
            + export_rows(T0 + dt.timedelta(days=3), [('"a"', "A", None)]))
    got = [(r["id"], r["n_missing"], r["n_returns"]) for r in history.flapping_keys(frame(spark, rows)).collect()]
    assert got == [("a", 2, 1)]


def test_latest_pair_needs_two_exports(spark):
    one = frame(spark, export_rows(T0, [("a", "A", None)]))
    assert history.latest_snapshot_pair(one).count() == 0
    two = one.unionByName(frame(spark, export_rows(T0 + dt.timedelta(days=1), [("a", "A", None)])))
    assert history.latest_snapshot_pair(two).collect()[0]["new_ts"] == T0 + dt.timedelta(days=1)


def test_merge_keeps_an_id_that_cleans_to_null(spark):
    rows = (export_rows(T0, [('""', "E", None), ("a", "A", None)])
            + export_rows(T0 + dt.timedelta(days=1), [('""', "E", None)])
            + export_rows(T0 + dt.timedelta(days=2), [('""', "F", None), ("a", "A", None)]))
    s = frame(spark, rows)
    hist = spark.createDataFrame([], "id STRING, valid_from TIMESTAMP, valid_to TIMESTAMP, name STRING, "
                                     "type STRING, parent STRING, relatives STRING, fill STRING, image STRING")
    merged = s.select("snapshot_ts").limit(0)
    for day in (2, 0, 1):
        ts = T0 + dt.timedelta(days=day)
        hist, merged = history.merge_exports(hist, merged, s.where(F.col("snapshot_ts") == ts))
        hist, merged = hist.checkpoint(), merged.checkpoint()
    assert versions(hist) == versions(history.node_history_scd2(s))
    assert sum(1 for v in versions(hist) if v[0] is None) == 2


def test_merging_exports_in_time_order(spark):
    rows = random_exports(33, n_exports=5)
    s = frame(spark, rows)
    times = sorted({r[0] for r in rows})
    merged = history.node_history_scd2(s.where(F.col("snapshot_ts") == times[0]))
    for ts in (*times[1:], times[-1]):
        merged = history.merge_next(merged, s.where(F.col("snapshot_ts") == ts), ts).checkpoint()
    assert versions(merged) == versions(history.node_history_scd2(s))


def test_corrected_newest_export_replaces_its_first_version(spark):
    t1, t2 = T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=2)
    first = export_rows(T0, [("a", "A", None), ("b", "B", None)]) + export_rows(t1, [("a", "A", None), ("b", "B2", None)])
    wrong, right = ([("a", "Typo", None), ("x", "Stray", None)], [("a", "A", None), ("b", "B3", None), ("c", "C", None)])
    merged = history.node_history_scd2(frame(spark, first))
    for rows in (wrong, right, right):
        merged = history.merge_next(merged, frame(spark, export_rows(t2, rows)), t2).checkpoint()
    assert versions(merged) == versions(history.node_history_scd2(frame(spark, first + export_rows(t2, right))))
