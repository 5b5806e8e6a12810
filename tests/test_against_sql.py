"""Each job with a plain-SQL definition must return exactly that statement's rows (DuckDB)."""

from __future__ import annotations

import pytest
from compare import diff_results
from conftest import data_dir

from salesgrid import queries as Q
from salesgrid.sql_definitions import SQL_BY_QUERY


# The weekly grid has about 65 rows per series; comparing it row by row in Python is slow at the
# larger scale, so it is checked on the smallest tables only.
SMALL_ONLY = {"weekly_fact"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL_BY_QUERY))
def test_job_matches_sql_definition(spark, scale, name):
    if scale != "sf0.001" and name in SMALL_ONLY:
        pytest.skip("checked on sf0.001")
    folder = data_dir(scale)
    problem = diff_results(getattr(Q, name)(spark, folder), folder, SQL_BY_QUERY[name])
    assert problem == "", problem
