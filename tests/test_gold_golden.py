"""Hand-worked gold tables over ten trip rows in two files.

The rows cover a Monday New Year, a null in an unused column, a NaN distance,
a pickup outside its folder's month, a refund, a leap day, a January trip in
the February file and an exact repeat.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tripforge.operators import cleaning, gold
from tripforge.schemas import SOURCE_FILE, SOURCE_ROW, TRIP_COLUMNS, TRIP_SCHEMA
from pyspark.sql import types as T

JAN = "bronze/year=2024/month=01/trips.parquet"
FEB = "bronze/year=2024/month=02/trips.parquet"
NAN = float("nan")

# (file, row, vendor, pickup, distance, PU, DO, fare, tip, tolls, congestion, airport, total, passengers)
ROWS = [
    (JAN, 0, 1, "2024-01-01 08:00:00", 2.0, 100, 200, 10.0, 2.0, 0.0, 2.5, 0.0, 14.5, 1),
    (JAN, 1, 2, "2024-01-01 09:00:00", 4.0, 100, 200, 20.0, 0.0, 0.0, 2.5, 0.0, 22.5, 2),
    (JAN, 2, 1, "2024-01-02 10:00:00", 1.0, 100, 201, 5.0, 1.0, 0.0, 2.5, 0.0, 8.5, None),
    (JAN, 3, 2, "2024-01-07 23:59:59", 10.0, 132, 200, 40.0, 8.0, 6.5, 0.0, 1.75, 56.25, 1),
    (JAN, 4, 1, "2024-01-08 07:00:00", NAN, 100, 203, 9.0, 0.0, 0.0, 0.0, 0.0, 9.0, 1),
    (JAN, 5, 2, "2023-12-31 23:30:00", 3.0, 100, 202, 15.0, 3.0, 0.0, 2.5, 0.0, 20.5, 1),
    (JAN, 6, 2, "2024-01-07 12:00:00", 0.0, 132, 200, -40.0, 0.0, 0.0, 0.0, -1.75, -41.75, 1),
    (FEB, 0, 1, "2024-02-29 12:00:00", 6.0, 100, 202, 30.0, 5.0, 0.0, 2.5, 0.0, 37.5, 1),
    (FEB, 1, 2, "2024-01-31 23:55:00", 4.0, 161, 100, 18.0, 0.0, 0.0, 2.5, 0.0, 20.5, 3),
    (FEB, 2, 1, "2024-02-29 12:00:00", 6.0, 100, 202, 30.0, 5.0, 0.0, 2.5, 0.0, 37.5, 1),
]


@pytest.fixture(scope="module")
def silver(spark):
    recs = []
    for (f, r, v, pu, dist, pul, dol, fare, tip, toll, cong, apt, tot, pax) in ROWS:
        ts = dt.datetime.fromisoformat(pu)
        recs.append((v, ts, ts + dt.timedelta(minutes=20), pax, dist, 1, "N", pul, dol, 1,
                     fare, 0.0, 0.5, tip, toll, 1.0, tot, cong, apt, f, r))
    schema = T.StructType(TRIP_SCHEMA.fields + [T.StructField(SOURCE_FILE, T.StringType()),
                                                T.StructField(SOURCE_ROW, T.LongType())])
    bronze = spark.createDataFrame(recs, schema).repartition(3)
    return cleaning.to_silver(bronze).cache()


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_silver_keeps_eight(silver):
    assert silver.count() == 8
    assert set(silver.columns) == set(TRIP_COLUMNS) | {"silver_file", "source_row"}


def test_monthly_fact_all(silver):
    got = rows(gold.monthly_fact(silver), ["year", "month", "total_trips", "total_revenue",
                                            "total_fare", "total_tips", "total_tolls",
                                            "total_congestion_surcharge", "total_airport_fee",
                                            "avg_trip_distance", "avg_fare_per_trip"])
    assert got == [
        (2023, 12, 1, 20.5, 15.0, 3.0, 0.0, 2.5, 0.0, 3.0, 15.0),
        (2024, 1, 5, 72.0, 48.0, 10.0, 6.5, 7.5, 0.0, 4.0, 9.6),
        (2024, 2, 2, 75.0, 60.0, 10.0, 0.0, 5.0, 0.0, 6.0, 30.0),
    ]


def test_monthly_fact_last_file(silver):
    got = rows(gold.monthly_fact(gold.last_file(silver)),
               ["year", "month", "total_trips", "total_revenue", "total_fare", "avg_fare_per_trip"])
    assert got == [(2024, 1, 1, 20.5, 18.0, 18.0), (2024, 2, 2, 75.0, 60.0, 30.0)]


def test_pickup_location_fact(silver):
    cols = ["PULocationID", "total_trips", "total_revenue", "total_fare",
            "avg_trip_distance", "avg_fare_per_trip"]
    assert rows(gold.pickup_location_fact(silver), cols) == [
        (100, 5, 132.5, 105.0, 4.2, 21.0), (132, 2, 14.5, 0.0, 5.0, 0.0),
        (161, 1, 20.5, 18.0, 4.0, 18.0)]
    assert rows(gold.pickup_location_fact(gold.last_file(silver)), cols) == [
        (100, 2, 75.0, 60.0, 6.0, 30.0), (161, 1, 20.5, 18.0, 4.0, 18.0)]


def test_time_dimension(silver):
    cols = ["date", "day_of_week", "month", "year", "holiday_flag"]
    d = dt.date.fromisoformat
    assert rows(gold.time_dimension(silver), cols) == [
        (d("2023-12-31"), 6, 12, 2023, "Holiday"), (d("2024-01-01"), 0, 1, 2024, "Regular"),
        (d("2024-01-07"), 6, 1, 2024, "Regular"), (d("2024-01-31"), 2, 1, 2024, "Regular"),
        (d("2024-02-29"), 3, 2, 2024, "Regular")]
    assert rows(gold.time_dimension(gold.last_file(silver)), cols) == [
        (d("2024-01-31"), 2, 1, 2024, "Regular"), (d("2024-02-29"), 3, 2, 2024, "Regular")]


@pytest.mark.parametrize("bucket_rows", [1, 2, 1 << 20])
def test_location_dimension(silver, bucket_rows):
    cols = ["location_id", "PULocationID", "DOLocationID"]
    got = rows(gold.location_dimension(silver, bucket_rows=bucket_rows), cols)
    assert got == [(1, 100, 200), (3, 132, 200), (4, 100, 202), (7, 161, 100)]
    last = rows(gold.location_dimension(gold.last_file(silver), restart_per_file=True,
                                        bucket_rows=bucket_rows), cols)
    assert last == [(1, 100, 202), (2, 161, 100)]


def test_per_file_location_ids_restart(silver):
    got = rows(gold.location_dimension(silver, restart_per_file=True, by=["silver_file"]),
               ["silver_file", "location_id", "PULocationID", "DOLocationID"])
    jan, feb = JAN.replace("bronze/", "silver/"), FEB.replace("bronze/", "silver/")
    assert got == sorted([(jan, 1, 100, 200), (jan, 3, 132, 200), (jan, 4, 100, 202),
                          (feb, 1, 100, 202), (feb, 2, 161, 100)])
