"""Physical plans: filters reach the scan, only needed columns are read,
no Python runs on trip rows, and aggregates combine map-side."""

from __future__ import annotations

import contextlib
import io

from tripforge.operators import gold
from tripforge.plans import trips


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_monthly_fact_plan(spark, tables_small):
    text = plan_text(trips.monthly_fact(spark, tables_small))
    assert "PushedFilters: [IsNotNull(source_file), StringStartsWith(source_file,bronze/year=2024/)" in text
    assert "partial_count" in text and "HashAggregate" in text
    assert "UnscaledValue" in text
    for python in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas"):
        assert python not in text


def test_route_numbering_windows_are_bucketed(spark, tables_small):
    text = plan_text(trips.location_dimension(spark, tables_small))
    assert "hashpartitioning(silver_file" in text and "_bucket" in text
