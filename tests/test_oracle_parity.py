"""Every query with a DuckDB statement gives the same rows as that statement.

The Spark jobs publish a warehouse from the raw tables; the DuckDB statements
restate the load and each report in SQL over the same tables.
"""

import os

import pytest

import oracle
from starledger import jobs
from starledger.operators import profile_sql
from starledger.plans import reports_sql, star_schema_sql

STATEMENTS = {
    name.lower(): getattr(mod, name)
    for mod in (star_schema_sql, reports_sql, profile_sql)
    for name in dir(mod)
    if name.isupper() and not name.startswith("_") and hasattr(jobs, name.lower())
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, data_dir):
    """A data folder; each comparison opens its own DuckDB connection over it.

    The odd folder (nulls, repeated rows and keys) sits beside the sf folders.
    """
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} folder")
    return folder


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_duckdb(spark, source, name):
    folder = source
    problem = oracle.diff(getattr(jobs, name)(spark, folder), oracle.duck(folder), STATEMENTS[name])
    assert problem is None, problem
