"""Quality reports against brute-force pandas, and the dashboard views on
series built by the tests."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import pandas as pd
from pyspark.sql import functions as F
import pytest

from tripforge.operators import quality, trends
from tripforge.plans import trips
from tripforge.schemas import TRIP_COLUMNS


@pytest.fixture(scope="module")
def odd_dir() -> str:
    import os
    return str(Path(os.environ["TEST_DATA_DIR"]) / "odd")


def _missing(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT or \
        (not isinstance(v, str) and pd.isna(v))


def test_cleaning_summary_brute_force(spark, odd_dir):
    got = {r.source_file: r for r in trips.cleaning_summary(spark, odd_dir).collect()}
    pdf = pd.concat([
        pd.read_parquet(f"{odd_dir}/trip_records.parquet"),
        pd.read_parquet(f"{odd_dir}/legacy_trips.parquet").rename(columns={"airport_fee": "Airport_fee"}),
    ])
    for source, part in pdf.groupby("source_file"):
        miss = {c: int(part[c].map(_missing).sum()) for c in TRIP_COLUMNS}
        kept = int((~part[TRIP_COLUMNS].map(_missing).any(axis=1)).sum())
        row = got[source]
        assert row.rows_read == len(part)
        assert row.rows_kept == kept
        assert row.rows_dropped == len(part) - kept
        assert dict(row.null_cells) == {c: n for c, n in miss.items() if n > 0}
        assert row.processed == (source.startswith("bronze/year=2024/") and "month=" in source
                                 and source.endswith(".parquet"))


def test_duplicate_groups_with_nan_and_null(spark):
    base = dict(zip(TRIP_COLUMNS, [None] * 19))
    a = {**base, "VendorID": 1, "trip_distance": float("nan")}
    b = {**base, "VendorID": 2}
    recs = [("f2", 5, a), ("f1", 9, a), ("f1", 3, a), ("f1", 1, b), ("f3", 0, {**b, "VendorID": 3})]
    from tripforge.schemas import TRIP_SCHEMA
    from pyspark.sql import types as T
    schema = T.StructType(TRIP_SCHEMA.fields + [T.StructField("source_file", T.StringType()),
                                                T.StructField("source_row", T.LongType())])
    df = spark.createDataFrame(
        [tuple(r[c] for c in TRIP_COLUMNS) + (f, n) for f, n, r in recs], schema)
    got = [(r.VendorID, r.copies, r.files, r.first_file, r.first_row)
           for r in quality.duplicate_trip_rows(df).collect()]
    assert got == [(1, 3, 2, "f1", 3)]


def test_forecast_extrapolates_a_linear_series(spark):
    # A made-up monthly series growing by exactly 100 trips a month.
    months = [(2024, m) for m in range(1, 9)]
    fact = spark.createDataFrame(
        [(y, m, 1000 + 100 * i, 5000.0 + 250.0 * i) for i, (y, m) in enumerate(months)],
        "year long, month long, total_trips long, total_revenue double")
    basis = fact.select("year", "month").where("month <= 6")
    out = {(r.year, r.month): r for r in trends.demand_forecast(fact, basis, horizon=2).collect()}
    held_out = {(2024, 7): (1600, 6500.0), (2024, 8): (1700, 6750.0)}
    for key, (trips_true, rev_true) in held_out.items():
        assert out[key].trips_forecast == pytest.approx(trips_true)
        assert out[key].revenue_forecast == pytest.approx(rev_true)
        assert out[key].basis_months == 6


def test_seasonal_pattern_brute_force(spark):
    start = dt.datetime(2024, 1, 1, 9)
    recs = []
    for d in range(60):
        for k in range(1 + d % 7):
            recs.append((start + dt.timedelta(days=d, minutes=k), 10.0 + k))
    df = spark.createDataFrame(recs, "tpep_pickup_datetime timestamp_ntz, total_amount double")
    got = {(r.period, r.bucket): r for r in trends.seasonal_pattern(df).collect()}
    pdf = pd.DataFrame(recs, columns=["ts", "amt"])
    pdf["date"] = pdf.ts.dt.date
    daily = pdf.groupby("date").agg(trips=("amt", "size"), revenue=("amt", "sum")).reset_index()
    daily["dow"] = pd.to_datetime(daily.date).dt.dayofweek
    overall = daily.trips.mean()
    for dow, part in daily.groupby("dow"):
        row = got[("day_of_week", dow)]
        assert row.days == len(part)
        assert row.avg_daily_trips == pytest.approx(part.trips.mean())
        assert row.trips_index == pytest.approx(part.trips.mean() / overall)
    assert sum(r.share_of_trips for k, r in got.items() if k[0] == "month") == pytest.approx(1.0)


def test_hourly_demand_brute_force(spark):
    start = dt.datetime(2024, 1, 1, 0, 30)
    recs = [(start + dt.timedelta(hours=3 * i), float(i)) for i in range(100)] + [(None, 5.0)]
    df = spark.createDataFrame(recs, "tpep_pickup_datetime timestamp_ntz, total_amount double")
    df = df.withColumn("trip_distance", F.lit(2.0))
    got = {(r.day_of_week, r.hour): (r.trips, r.revenue) for r in trends.hourly_demand(df).collect()}
    want = {}
    for ts, amt in recs:
        if ts is None:
            continue
        k = (ts.weekday(), ts.hour)
        n, s = want.get(k, (0, 0.0))
        want[k] = (n + 1, s + amt)
    assert got == want


def test_duplicates_treat_negative_zero_as_zero(spark):
    from pyspark.sql import types as T
    from tripforge.schemas import TRIP_SCHEMA
    schema = T.StructType(TRIP_SCHEMA.fields + [T.StructField("source_file", T.StringType()),
                                                T.StructField("source_row", T.LongType())])
    base = [None] * 19
    pos, neg = list(base), list(base)
    pos[4], neg[4] = 0.0, -0.0
    other = list(base)
    other[0] = 7
    df = spark.createDataFrame([tuple(pos) + ("a", 1), tuple(neg) + ("b", 0),
                                tuple(other) + ("a", 2)], schema)
    got = [(r.copies, r.files, r.first_file, r.first_row)
           for r in quality.duplicate_trip_rows(df).collect()]
    assert got == [(2, 2, "a", 1)]


def test_zone_trends_show_gaps_ties_and_zones_without_trips(spark):
    def trip(year, month, zone):
        return dt.datetime(year, month, 5), zone, 10.0

    # November 2023 is not covered; zone 2 has no trip in January.
    recs = [trip(2023, 12, 1), trip(2023, 12, 2), trip(2024, 1, 1), trip(2024, 1, 1), trip(2024, 3, 2),
            trip(2023, 11, 3)]
    df = spark.createDataFrame(recs, "tpep_pickup_datetime timestamp_ntz, PULocationID long, total_amount double")
    months = [(2023, 12), (2024, 1), (2024, 3), (2024, 4)]
    assert {tuple(r) for r in trends.zone_trends(df, months).collect()} == {
        (2023, 12, 1, 1, 10.0, 0.5, None, None, 1), (2023, 12, 2, 1, 10.0, 0.5, None, None, 1),
        (2024, 1, 1, 2, 20.0, 1.0, 1, 1.0, 1), (2024, 1, 2, 0, 0.0, 0.0, -1, -1.0, 2),
        (2024, 3, 1, 0, 0.0, 0.0, None, None, 2), (2024, 3, 2, 1, 10.0, 1.0, None, None, 1),
        (2024, 4, 1, 0, 0.0, None, 0, None, 1), (2024, 4, 2, 0, 0.0, None, -1, -1.0, 1)}
    assert trends.zone_trends(df, []).count() == 0
