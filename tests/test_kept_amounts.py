"""Amounts, months and batches that an earlier design could lose."""

from __future__ import annotations

import datetime as dt

import pytest
from tripforge.functions.missing import mean_skip_missing, sum_skip_missing
from tripforge.operators import trends
from tripforge.sinks.star_tables import append_rows, create_star_tables, empty_batches, read_star_table


@pytest.mark.parametrize("amounts", [[999999.996], [1e16, 2.5], [float("inf")], [1e30, -3.25], [999999.99, 0.01]])
def test_every_amount_enters_the_sum(spark, amounts):
    rows = spark.createDataFrame([(a,) for a in [*amounts, None, float("nan")]], "v double")
    total, mean = rows.agg(sum_skip_missing("v"), mean_skip_missing("v")).first()
    assert total == pytest.approx(sum(amounts)) and mean == pytest.approx(sum(amounts) / len(amounts))


def test_stray_pickups_form_no_season(spark):
    days = [dt.datetime(2024, 1, d, 8) for d in range(1, 29)] + [dt.datetime(2008, 12, 31, 23)]
    trips = spark.createDataFrame([(d, 5.0) for d in days], "tpep_pickup_datetime timestamp_ntz, total_amount double")
    months = spark.createDataFrame([(2024, 1)], "year int, month int")
    found = trends.seasonal_pattern(trips, months).where("period = 'month'").collect()
    assert [(r.bucket, r.days, r.revenue) for r in found] == [(1, 28, 140.0)]


def test_batches_without_rows_are_emptied(spark, scratch):
    create_star_tables(spark, scratch)
    rows = spark.createDataFrame([(dt.date(2024, 1, 1), 0, 1, 2024, "Regular", b) for b in ("R 1", "R-2")],
                                 "date date, day_of_week long, month long, year long, holiday_flag string, batch string")
    append_rows(rows, scratch, "TimeDimension")
    empty_batches(spark, spark.createDataFrame([("R 1",), ("new",)], "batch string"), scratch, "TimeDimension")
    assert [r.batch for r in read_star_table(spark, scratch, "TimeDimension").collect()] == ["R-2"]
