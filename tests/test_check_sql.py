"""Every query with DuckDB check SQL gives the same rows as that SQL, on a regular
tenant and on one with NULLs, repeated rows and repeated keys."""

import os

import pytest

from compare import diff
from conftest import data_dir
from tenantmap import check_sql
from tenantmap.plans import jobs

CHECKS = check_sql.all_queries()
DATASETS = [d for d in ("sf0.01", "odd") if os.path.isdir(data_dir(d))]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(CHECKS))
def test_query_matches_check_sql(spark, name, dataset):
    root = data_dir(dataset)
    result = getattr(jobs, name)(spark, root)
    problem = diff(result, CHECKS[name], root)
    assert not problem, problem


def test_every_check_names_a_job():
    assert all(hasattr(jobs, name) for name in CHECKS)
