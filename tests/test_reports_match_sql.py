"""Each report that has a SQL statement returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from tests.compare import duck_over
from tripforge.plans import lake, trips


@pytest.fixture(scope="module")
def con(tables_small):
    return duck_over(tables_small)


def test_double_sums_within_tolerance_of_exact(spark, tables_small):
    exact = {(r.year, r.month): r for r in trips.monthly_fact(spark, tables_small).collect()}
    plain = {(r.year, r.month): r for r in trips.monthly_fact_double_sums(spark, tables_small).collect()}
    assert exact.keys() == plain.keys()
    for key, e in exact.items():
        p = plain[key]
        assert p.total_trips == e.total_trips
        for col in e.__fields__[3:]:
            a, b = p[col], e[col]
            tol = 1e-6 if b == 0 else 1e-9 * abs(b)
            assert abs(a - b) <= tol, (key, col, a, b)
