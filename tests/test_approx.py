"""Approximate reports against exact values computed by DuckDB."""

import math

import duckdb

from conftest import data_dir
from tenantmap.plans import jobs


def test_distinct_members_within_five_percent(spark):
    root = data_dir("sf0.01")
    got = {r["workspace_id"]: r["approx_members"] for r in jobs.approx_distinct_members(spark, root).collect()}
    exact = dict(duckdb.sql(f"SELECT workspace_id, count(DISTINCT identifier) FROM '{root}/users.parquet' "
                            "GROUP BY ROLLUP (workspace_id)").fetchall())
    assert set(got) == set(exact)
    close = sum(1 for k, v in exact.items() if got[k] >= 0 and abs(got[k] - v) <= 0.05 * v)
    assert close >= 0.95 * len(exact)


def test_report_percentiles_within_one_percent_of_rank(spark):
    root = data_dir("sf0.01")
    got = {r["p"]: r["value"] for r in jobs.approx_reports_per_dataset(spark, root).collect()}
    counts = sorted(x[0] for x in duckdb.sql(
        f"SELECT (SELECT count(*) FROM '{root}/reports.parquet' r WHERE r.dataset_id = d.id) "
        f"FROM '{root}/datasets.parquet' d").fetchall())
    n = len(counts)
    assert sorted(got) == [0.5, 0.9, 0.99, 1.0]
    for p, value in got.items():
        want = math.ceil(p * n) - 1
        ranks = [i for i, c in enumerate(counts) if c == value]
        assert ranks and min(abs(i - want) for i in ranks) <= 0.01 * n
