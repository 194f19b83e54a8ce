"""Every job against its independent SQL statement, at a small scale."""

import pytest

from spotframe.plans import jobs
from spotframe.plans.expected_sql import STATEMENTS
from tests.compare import assert_same_rows, duckdb_result

# Columns compared where part of a job's output is free text.
SUBSET = {"ingest_report": ["request_id", "zone", "day", "kind"]}


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, tables_dir, name):
    job = getattr(jobs, f"{name}_job")
    expected = duckdb_result(tables_dir, STATEMENTS[name])
    assert_same_rows(job(spark, tables_dir), expected, SUBSET.get(name))


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql_on_odd_rows(spark, odd_tables_dir, name):
    """The copy of the tables with NULLs, repeated rows and repeated keys."""
    job = getattr(jobs, f"{name}_job")
    expected = duckdb_result(odd_tables_dir, STATEMENTS[name])
    assert_same_rows(job(spark, odd_tables_dir), expected, SUBSET.get(name))
