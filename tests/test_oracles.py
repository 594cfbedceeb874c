"""Every query with an exact result agrees with its DuckDB statement.

The DuckDB statements are written independently of the Spark code (three
filtered scans and a UNION ALL for the reason rules, ``row_number`` for the
merge of the change feed), so agreement checks both.
"""

from __future__ import annotations

import pytest
from conftest import odd_tables, tables
from oracle_compare import compare

from rescind import jobs
from rescind.oracle import oracle_queries

ORDERED = {"weekly_summary_ly", "sort_chronological"}
SQL = oracle_queries()


def job_for(name: str):
    return getattr(jobs, f"{name}_job", None) or getattr(jobs, name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_duckdb_smallest_tables(spark, name):
    folder = tables("sf0.001")
    problems = compare(job_for(name)(spark, folder), SQL[name], folder, ordered=name in ORDERED)
    assert not problems, problems


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_duckdb_odd_tables(spark, name):
    folder = odd_tables()
    if folder is None:
        pytest.skip("no odd tables beside the test data")
    problems = compare(job_for(name)(spark, folder), SQL[name], folder, ordered=name in ORDERED)
    assert not problems, problems
