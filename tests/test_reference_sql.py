"""Every job with reference SQL returns exactly the rows DuckDB computes from the raw tables."""

import os

import pytest

from compare import diff, duck_connection
from rowtide import jobs, expected_sql


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_connection(sf001)


@pytest.mark.parametrize("name", sorted(expected_sql.BY_QUERY))
def test_job_matches_reference_sql(spark, sf001, duck, name):
    only_spark, only_duck = diff(getattr(jobs, name)(spark, sf001), duck, expected_sql.BY_QUERY[name])
    assert not only_spark and not only_duck, (list(only_spark.items())[:3], list(only_duck.items())[:3])


@pytest.fixture(scope="module")
def odd_duck(data_root):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no dirty-row tables in the data folder")
    return odd, duck_connection(odd)


@pytest.mark.parametrize("name", sorted(expected_sql.BY_QUERY))
def test_job_matches_reference_sql_on_dirty_rows(spark, odd_duck, name):
    odd, duck = odd_duck
    only_spark, only_duck = diff(getattr(jobs, name)(spark, odd), duck, expected_sql.BY_QUERY[name])
    assert not only_spark and not only_duck
