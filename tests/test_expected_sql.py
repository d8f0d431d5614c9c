"""Every query with expected-result SQL returns the same rows in Spark as the SQL does in DuckDB."""

from __future__ import annotations

import pytest
from duck import run_sql
from framecheck import assert_same_rows

from stationseg import catalog
from stationseg.sql import available, query_sql

NAMES = available()


@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sql(spark, sf001, name):
    got = getattr(catalog, name)(spark, sf001).toPandas()
    want = run_sql(sf001, query_sql(name))
    assert_same_rows(got, want)


@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sql_on_dirty_tables(spark, odd_dir, name):
    got = getattr(catalog, name)(spark, odd_dir).toPandas()
    want = run_sql(odd_dir, query_sql(name))
    assert_same_rows(got, want)
