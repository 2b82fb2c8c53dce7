"""Every job against its reference SQL on DuckDB, over the sf0.01 tables and the odd-row tables."""

import pytest

from compare import assert_same, duck
from rivulet.plans.catalog import JOBS
from rivulet.plans.sql import all_sql, is_estimate

SQL = all_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, sf_dir, name):
    actual = JOBS[name](spark, sf_dir).toPandas()
    expected = duck(sf_dir, SQL[name])
    assert_same(actual, expected, estimated=is_estimate(SQL[name]))


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    """The same on tables salted with NULLs, repeated rows and repeated keys."""
    actual = JOBS[name](spark, odd_dir).toPandas()
    expected = duck(odd_dir, SQL[name])
    assert_same(actual, expected, estimated=is_estimate(SQL[name]))


def test_every_sql_file_names_a_job():
    assert set(SQL) <= set(JOBS)
