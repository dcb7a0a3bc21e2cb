"""Facts over generated trips (NULLs, NaN, refunds, values of a million and
more) equal a plain-Python computation and do not depend on partitioning."""

from __future__ import annotations

import datetime as dt
import math
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from tripforge.operators import gold, quality

MONEY = ["total_amount", "fare_amount", "tip_amount", "tolls_amount", "congestion_surcharge",
         "Airport_fee"]
money = st.one_of(st.none(), st.just(float("nan")),
                  st.integers(-500000, 500000).map(lambda c: c / 100),
                  st.integers(99_999_000, 100_000_500).map(lambda c: c / 100))
row = st.fixed_dictionaries({
    "VendorID": st.one_of(st.none(), st.integers(1, 2)),
    "tpep_pickup_datetime": st.one_of(st.none(), st.datetimes(dt.datetime(2023, 11, 1),
                                                              dt.datetime(2024, 3, 1))),
    "PULocationID": st.one_of(st.none(), st.integers(1, 4)),
    "trip_distance": money,
    **{m: money for m in MONEY},
})
SCHEMA = ("VendorID long, tpep_pickup_datetime timestamp_ntz, PULocationID long, "
          "trip_distance double, " + ", ".join(f"{m} double" for m in MONEY))
COLS = ["VendorID", "tpep_pickup_datetime", "PULocationID", "trip_distance", *MONEY]


def cents(v):
    if v is None or math.isnan(v):
        return None
    return Decimal(repr(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def expected_month(rows):
    groups = {}
    for r in rows:
        if r["tpep_pickup_datetime"] is None:
            continue
        key = (r["tpep_pickup_datetime"].year, r["tpep_pickup_datetime"].month)
        groups.setdefault(key, []).append(r)
    out = {}
    for key, rs in groups.items():
        sums = {m: sum((cents(r[m]) for r in rs if cents(r[m]) is not None), Decimal(0))
                for m in MONEY + ["trip_distance"]}
        n_dist = sum(1 for r in rs if cents(r["trip_distance"]) is not None)
        n_fare = sum(1 for r in rs if cents(r["fare_amount"]) is not None)
        out[key] = (sum(1 for r in rs if r["VendorID"] is not None),
                    float(sums["total_amount"]), float(sums["fare_amount"]),
                    float(sums["tip_amount"]), float(sums["tolls_amount"]),
                    float(sums["congestion_surcharge"]), float(sums["Airport_fee"]),
                    float(sums["trip_distance"]) / n_dist if n_dist else None,
                    float(sums["fare_amount"]) / n_fare if n_fare else None)
    return out


def close(a, b):
    if a is None or b is None:
        return a is b
    return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))


@settings(max_examples=12, deadline=None)
@given(st.lists(row, min_size=0, max_size=30), st.integers(1, 5))
def test_monthly_fact_matches_python(spark, rows, parts):
    df = spark.createDataFrame([tuple(r[c] for c in COLS) for r in rows], SCHEMA).repartition(parts)
    got = {(r.year, r.month): tuple(r)[2:] for r in gold.monthly_fact(df).collect()}
    want = expected_month(rows)
    assert set(got) == set(want)
    for key, values in want.items():
        assert got[key][0] == values[0]
        assert all(close(a, b) for a, b in zip(got[key][1:], values[1:])), (got[key], values)


@settings(max_examples=8, deadline=None)
@given(st.lists(row, min_size=1, max_size=30))
def test_facts_reconcile_when_no_key_is_missing(spark, rows):
    rows = [r for r in rows if r["tpep_pickup_datetime"] is not None and r["PULocationID"] is not None]
    df = spark.createDataFrame([tuple(r[c] for c in COLS) for r in rows], SCHEMA)
    rec = quality.fact_reconciliation(gold.monthly_fact(df), gold.pickup_location_fact(df))
    assert all(r.agree for r in rec.collect())
