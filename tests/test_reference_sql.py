"""Every job with a reference SQL file returns the same bag of rows as DuckDB."""

from __future__ import annotations

import pytest

from arrears import jobs
from arrears.plans.sql import available, reference_sql

from .conftest import assert_same_bag, duck_for

NAMES = [n for n in available() if hasattr(jobs, n)]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same_bag(df, duck_for(sf001), reference_sql(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_dirty_rows(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    assert_same_bag(df, duck_for(odd_dir), reference_sql(name))
