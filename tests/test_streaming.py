"""Streams over a snapshot store: late exports, reruns and restarts give the batch result."""

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from compare import spark_rows
from test_history import export_rows, frame, random_exports
from tenantmap.operators import history
from tenantmap.sources import store
from tenantmap.streaming import changes, ingest
from tenantmap.tables import RESPONSES_SCHEMA


def land(spark, s, root, ts):
    store.write_export(spark, s.where(F.col("snapshot_ts") == ts), root, ts)


def test_change_stream_with_late_export_and_restart(spark, out_dir):
    rows = random_exports(21, n_exports=6)
    s = frame(spark, rows)
    times = sorted({r[0] for r in rows})
    landing, out, ckpt = (os.path.join(out_dir, n) for n in ("landing", "out", "ckpt"))
    for ts in (times[0], times[1], times[3]):
        land(spark, s, landing, ts)
    changes.stream_changes(spark, landing, out, ckpt).awaitTermination()
    for ts in (times[4], times[5], times[2], times[4]):
        land(spark, s, landing, ts)
    changes.stream_changes(spark, landing, out, ckpt).awaitTermination()
    got = Counter(spark_rows(changes.read_change_history(spark, out))[1])
    assert got == Counter(spark_rows(history.change_history(s))[1])
    # A restart with nothing new changes nothing.
    changes.stream_changes(spark, landing, out, ckpt).awaitTermination()
    assert Counter(spark_rows(changes.read_change_history(spark, out))[1]) == got


def test_rerun_export_that_removes_all_changes(spark, out_dir):
    t0, t1 = dt.datetime(2026, 1, 1, 6), dt.datetime(2026, 1, 2, 6)
    landing, out, ckpt = (os.path.join(out_dir, n) for n in ("landing", "out", "ckpt"))
    store.write_export(spark, frame(spark, export_rows(t0, [("a", "A", None)])), landing, t0)
    store.write_export(spark, frame(spark, export_rows(t1, [("a", "B", None)])), landing, t1)
    changes.stream_changes(spark, landing, out, ckpt).awaitTermination()
    assert changes.read_change_history(spark, out).count() == 1
    store.write_export(spark, frame(spark, export_rows(t1, [("a", "A", None)])), landing, t1)
    changes.stream_changes(spark, landing, out, ckpt).awaitTermination()
    assert changes.read_change_history(spark, out).count() == 0


def test_latest_nodes_ignore_older_late_export(spark, out_dir):
    rows = random_exports(5, n_exports=4)
    s = frame(spark, rows)
    times = sorted({r[0] for r in rows})
    landing, out, ckpt = (os.path.join(out_dir, n) for n in ("landing", "out", "ckpt"))
    for ts in (times[0], times[3]):
        land(spark, s, landing, ts)
    changes.stream_latest_nodes(spark, landing, out, ckpt).awaitTermination()
    land(spark, s, landing, times[1])
    changes.stream_latest_nodes(spark, landing, out, ckpt).awaitTermination()
    expected = history.latest_row_per_key(s.where(F.col("snapshot_ts") == times[3])).drop("snapshot_ts")
    assert Counter(spark_rows(changes.read_latest_nodes(spark, out))[1]) == Counter(spark_rows(expected)[1])


def test_ingest_stream_replaces_superseded_records(spark, out_dir):
    t = dt.datetime(2026, 12, 7, 1)
    # Made-up responses: a page fetched twice with different bodies, and a failed retry.
    first = [(1, "groups/w1/reports", 200, t, '{"value":[{"id":"r1","name":"Old"},{"id":"r2","name":"Gone"}]}'),
             (2, "groups/w1/users", 200, t, '{"value":[{"identifier":"a@x.io"}]}')]
    second = [(3, "groups/w1/reports", 200, t + dt.timedelta(hours=1), '{"value":[{"id":"r1","name":"New"}]}'),
              (4, "groups/w1/users", 503, t + dt.timedelta(hours=2), None)]
    landing, out, ckpt = (os.path.join(out_dir, n) for n in ("landing", "out", "ckpt"))
    spark.createDataFrame(first, RESPONSES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    ingest.stream_ingest_responses(spark, landing, out, ckpt).awaitTermination()
    spark.createDataFrame(second, RESPONSES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    ingest.stream_ingest_responses(spark, landing, out, ckpt).awaitTermination()
    reports = [tuple(r) for r in ingest.ingested_table(spark, out, "reports").collect()]
    assert reports == [("w1", "r1", "New", None)]
    assert ingest.ingested_table(spark, out, "users").count() == 1
    summary = {r["table_name"]: (r["rows_written"], r["paths_loaded"]) for r in ingest.ingest_summary(spark, out).collect()}
    assert summary["reports"] == (1, 1) and summary["users"] == (1, 1) and summary["tiles"] == (0, 0)
    quarantined = spark.read.parquet(os.path.join(out, "quarantine")).collect()
    assert [r["request_id"] for r in quarantined] == [4]


def test_export_landing_in_parts(spark, out_dir):
    t0, t1 = dt.datetime(2026, 1, 1, 6), dt.datetime(2026, 1, 2, 6)
    landing, out, ckpt = (os.path.join(out_dir, n) for n in ("landing", "out", "ckpt"))
    store.land_rows(spark, frame(spark, export_rows(t0, [("a", "A", None), ("b", "B", None)])), landing, t0)
    store.land_rows(spark, frame(spark, export_rows(t1, [("a", "A", None)])), landing, t1, complete=False)
    changes.stream_changes(spark, landing, out, ckpt).awaitTermination()
    assert changes.read_change_history(spark, out).count() == 0
    # The rest of the newer export arrives later and completes it.
    store.land_rows(spark, frame(spark, export_rows(t1, [("b", "C", None)])), landing, t1)
    changes.stream_changes(spark, landing, out, ckpt).awaitTermination()
    assert [r["change"] for r in changes.read_change_history(spark, out).collect()] == ["changed"]


def test_exports_of_one_minute_stay_apart(spark, out_dir):
    t0, t1 = dt.datetime(2026, 1, 1, 6, 0, 5), dt.datetime(2026, 1, 1, 6, 0, 45)
    landing, out, ckpt = (os.path.join(out_dir, n) for n in ("landing", "out", "ckpt"))
    store.land_rows(spark, frame(spark, export_rows(t0, [("a", "A", None)])), landing, t0)
    store.land_rows(spark, frame(spark, export_rows(t1, [("b", "B", None)])), landing, t1)
    changes.stream_latest_nodes(spark, landing, out, ckpt).awaitTermination()
    assert [r["id"] for r in changes.read_latest_nodes(spark, out).collect()] == ["b"]


def test_ingest_stream_during_an_outage(spark, out_dir):
    landing, out, ckpt = (os.path.join(out_dir, n) for n in ("landing", "out", "ckpt"))
    assert ingest.ingest_summary(spark, out).count() == 9
    failed = [(1, "groups/w1/users", 503, dt.datetime(2026, 12, 7, 1), None)]
    spark.createDataFrame(failed, RESPONSES_SCHEMA).write.parquet(landing)
    ingest.stream_ingest_responses(spark, landing, out, ckpt).awaitTermination()
    assert {r["rows_written"] for r in ingest.ingest_summary(spark, out).collect()} == {0}


def test_ingest_summary_counts_records_before_responses_are_shuffled(spark, out_dir, monkeypatch):
    at, body = dt.datetime(2024, 1, 1), '{"value": [{"id": "made-up"}, {"id": "for this test"}]}'
    rows = [(i, "groups/w/reports", 200, at + dt.timedelta(hours=i), body) for i in range(2)]
    ingest.store_batch(spark.createDataFrame(rows, RESPONSES_SCHEMA), 0, out_dir)
    shuffled, counted = [], ingest.responses.counted_responses
    monkeypatch.setattr(ingest.responses, "counted_responses", lambda df: shuffled.append(df.columns) or counted(df))
    summary = {r["table_name"]: (r["rows_written"], r["paths_loaded"]) for r in ingest.ingest_summary(spark, out_dir).collect()}
    assert summary["reports"] == (2, 1) and len(shuffled) == 1 and "records" not in shuffled[0]
