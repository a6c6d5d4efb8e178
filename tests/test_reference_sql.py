"""Every query with reference SQL returns the same rows as DuckDB on the same tables."""

import pytest

from tests.compare import assert_same
from tripstats.jobs import JOBS
from tripstats.plans.reference_sql import reference_sql

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, medium_dir, name):
    assert_same(JOBS[name](spark, medium_dir), SQL[name], medium_dir)
