"""Changed, corrected and retried files. All trips, and the damage to files, are made up."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.lake_builder import trip_row, write_trips
from tripforge.jobs import corrections


def key(month: int, name: str = "trips") -> str:
    return f"bronze/year=2024/month={month:02d}/{name}.parquet"


def contents(folder: str) -> dict[str, int]:
    return {os.path.join(d, n): os.stat(os.path.join(d, n)).st_mtime_ns for d, _, names in os.walk(folder) for n in names}


def test_correction_reaches_the_star_tables_once(spark, scratch):
    lake, house, record = f"{scratch}/lake", f"{scratch}/house", f"{scratch}/record"
    write_trips(lake, key(1), [trip_row(0, 1), trip_row(1, 1, total_amount=1.0)])
    write_trips(lake, key(2), [trip_row(0, 2), trip_row(0, 5)])
    assert corrections.publish_year(spark, lake, house, f"{scratch}/w1", record)
    assert not corrections.publish_year(spark, lake, house, f"{scratch}/w2", record)
    write_trips(f"{scratch}/inbox", key(2), [trip_row(0, 1, total_amount=0.25), trip_row(0, 2), trip_row(1, 2)])

    def corrected(work: str) -> list[tuple]:
        return sorted(tuple(r) for r in corrections.apply_corrections(
            spark, f"{scratch}/inbox", lake, house, f"{scratch}/{work}", record).collect())

    assert corrected("w3") == [(2024, 1, 2, 3, 13.5, 13.75), (2024, 2, 1, 2, 12.5, 26.0), (2024, 5, 1, None, 12.5, None)]
    before = contents(lake) | contents(house)
    assert corrected("w4") == [(2024, 1, 3, 3, 13.75, 13.75), (2024, 2, 2, 2, 26.0, 26.0)]
    assert contents(lake) | contents(house) == before
