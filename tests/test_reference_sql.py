"""Every query with reference SQL gives the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import os

import pytest

from incident_lakehouse import jobs
from incident_lakehouse.compare import diff
from incident_lakehouse.oracles import oracle_queries, reference_sql

REFERENCES = reference_sql()


@pytest.mark.parametrize("name", sorted(REFERENCES))
def test_query_matches_reference_sql(spark, small_root, name):
    ref = REFERENCES[name]
    result = getattr(jobs, name)(spark, small_root)
    assert diff(result, small_root, ref.sql, ref.runtime_columns) is None


@pytest.mark.parametrize("name", sorted(REFERENCES))
def test_odd_rows_match_reference_sql(spark, name):
    """The small tables with NULLs, repeated rows and repeated keys."""
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(root):
        pytest.skip("no odd-row tables")
    ref = REFERENCES[name]
    assert diff(getattr(jobs, name)(spark, root), root, ref.sql, ref.runtime_columns) is None


def test_oracles_leave_out_run_time_columns():
    exact = oracle_queries()
    assert "orphan_impact_rows" in exact
    assert "silver_incidents" not in exact and "fact_incident_build" not in exact
