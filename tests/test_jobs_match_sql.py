"""Compare each job that has a SQL equivalent against its reference query, run in DuckDB."""

from importlib import import_module

import pytest

from tabkit import streaming
from tabkit.plans import images, loans, prices, runs
from tests.helpers import assert_same_rows, run_sql

CASES = [
    pytest.param(getattr(package, name), sql, id=name)
    for package in (loans, prices, images, runs, streaming)
    for name in package.__all__
    if (
        sql := getattr(
            import_module(f"{package.__name__}.expected_sql"), name.upper(), None
        )
    )
]


@pytest.mark.parametrize(("job", "sql"), CASES)
def test_matches_sql_on_sample_tables(spark, sample_dir, job, sql):
    expected = run_sql(sample_dir, sql)
    assert expected.num_rows
    assert_same_rows(job(spark, sample_dir), expected)


@pytest.mark.parametrize(("job", "sql"), CASES)
def test_matches_sql_on_edge_cases_across_many_partitions(
    spark, many_tasks, awkward_dir, job, sql
):
    expected = run_sql(awkward_dir, sql)
    assert expected.num_rows
    assert_same_rows(job(spark, awkward_dir), expected)


@pytest.mark.parametrize(("job", "sql"), CASES)
def test_matches_sql_on_empty_tables(spark, empty_dir, job, sql):
    assert_same_rows(job(spark, empty_dir), run_sql(empty_dir, sql))
