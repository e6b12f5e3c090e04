"""Ingest and refresh of the catalog from made-up responses (test data only)."""

import datetime as dt
import os
from collections import Counter

import tenant
from tenantmap.plans import catalog as plans
from tenantmap.tables import CATALOG_TABLES, Catalog, RESPONSES_SCHEMA

T = dt.datetime(2026, 12, 7, 1)

# Invented crawl: w1's reports list is fetched again with one report renamed and one
# gone; w1's dashboards list fails; a tile list of b1 comes back empty; one page of a
# two-page list fails, so that list is not applied.
RESPONSES = [
    (1, "groups/w1/reports", 200, T, '{"value":[{"id":"r1","name":"Weekly v2","datasetId":"d1"}]}'),
    (2, "groups/w1/dashboards", 503, T, None),
    (3, "groups/w1/dashboards/b1/tiles", 200, T, '{"value":[]}'),
    (4, "groups/w1/datasets?$skip=0", 200, T, '{"value":[{"id":"d1","name":"Orders"}]}'),
    (5, "groups/w1/datasets?$skip=1", 500, T, None),
]


def test_refresh_replaces_only_valid_lists_and_is_idempotent(spark, out_dir):
    stored = tenant.catalog(spark)
    resp = spark.createDataFrame(RESPONSES, RESPONSES_SCHEMA)
    first = {r["table_name"]: tuple(r)[1:] for r in
             plans.refresh_catalog(spark, stored, resp, os.path.join(out_dir, "one")).collect()}
    assert first["reports"] == (3, 2, 1)
    assert first["tiles"] == (4, 1, 1)
    assert first["dashboards"] == (3, 3, 0)
    assert first["datasets"] == (3, 3, 0)
    again = Catalog.load(spark, os.path.join(out_dir, "one"))
    second = plans.refresh_catalog(spark, again, resp, os.path.join(out_dir, "two"))
    assert all(r["rows_before"] == r["rows_after"] for r in second.collect())
    for table in CATALOG_TABLES:
        a = Counter(map(tuple, again.table(table).collect()))
        b = Counter(map(tuple, Catalog.load(spark, os.path.join(out_dir, "two")).table(table).collect()))
        assert a == b, table


def test_crawl_changes_against_stored_catalog(spark):
    resp = spark.createDataFrame(RESPONSES, RESPONSES_SCHEMA)
    got = sorted(tuple(r) for r in plans.crawl_changes(spark, tenant.catalog(spark), resp).collect())
    assert got == [("reports", "r1", "changed", "name", "Weekly", "Weekly v2"),
                   ("reports", "r2", "removed", None, None, None)]


def test_ingest_writes_nine_tables_and_quarantine(spark, out_dir):
    resp = spark.createDataFrame(RESPONSES, RESPONSES_SCHEMA)
    summary = {r["table_name"]: tuple(r)[1:] for r in plans.ingest_catalog(spark, resp, out_dir).collect()}
    assert set(summary) == set(CATALOG_TABLES)
    assert summary["reports"] == (1, 1, 0)
    assert summary["datasets"] == (1, 1, 1)
    assert summary["dashboards"] == (0, 0, 1)
    assert spark.read.parquet(os.path.join(out_dir, "quarantine")).count() == 2
