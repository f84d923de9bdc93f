"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import tables_dir
from tidemark.plans import tables
from tidemark.plans.expected import expected_sql, expected_sql_names


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", expected_sql_names())
def test_job_matches_reference_sql(spark, name, folder):
    where = tables_dir(folder)
    job = getattr(tables, name)
    actual = job(spark, where).toPandas()
    expected = duckdb_rows(where, expected_sql(name))
    assert_same_rows(actual, expected)
