"""Every job that has a DuckDB statement returns the same rows as it."""

from __future__ import annotations

import pytest

from edgescore.plans import citation_jobs, ingest_jobs, metric_jobs, oracle_sql, pair_jobs, text_jobs
from tests.compare import assert_same_rows, duck_connection

STATEMENTS = oracle_sql.all_queries()
MODULES = (text_jobs, pair_jobs, metric_jobs, ingest_jobs, citation_jobs)


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, data_root, scale, name):
    folder = f"{data_root}/{scale}"
    con = duck_connection(folder)
    assert_same_rows(job(name)(spark, folder), con, STATEMENTS[name])
