"""Every query whose result SQL can state equals that SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from cases import sql_cases
from oracle import diff

CASES = sql_cases()


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_oracle_sf001(spark, sf001, name):
    job, sql = CASES[name]
    assert diff(job(spark, sf001), sql, sf001) is None


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_oracle_odd(spark, odd_dir, name):
    job, sql = CASES[name]
    assert diff(job(spark, odd_dir), sql, odd_dir) is None


def test_every_sql_has_a_job():
    assert len(CASES) >= 85
