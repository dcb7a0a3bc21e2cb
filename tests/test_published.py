"""Star tables published together, compared row by row, and exported in ranges."""

from __future__ import annotations

import pytest
from tripforge.operators.quality import compare_rows
from tripforge.sinks import published


def test_rows_are_compared_with_their_repetitions(spark):
    schema = "a int, b string"
    gold = spark.createDataFrame([(1, "x"), (1, "x"), (None, None), (2, None)], schema)
    held = spark.createDataFrame([(1, "x"), (None, None), (None, None), (3, "y")], schema)
    assert tuple(compare_rows(gold, held).first()) == (4, 4, 2, 2)
    assert tuple(compare_rows(gold, gold.limit(0)).first()) == (4, 0, 4, 0)
    assert tuple(compare_rows(gold.limit(0), gold.limit(0)).first()) == (0, 0, 0, 0)
