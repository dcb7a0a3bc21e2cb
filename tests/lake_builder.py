"""Small bronze lakes written with pyarrow for job tests."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from tripforge.schemas import TRIP_COLUMNS


def trip_row(i: int, month: int, **over) -> dict:
    ts = dt.datetime(2024, month, 1 + i % 27, 8, i % 60)
    row = {
        "VendorID": 1 + i % 2, "tpep_pickup_datetime": ts,
        "tpep_dropoff_datetime": ts + dt.timedelta(minutes=10), "passenger_count": 1,
        "trip_distance": 1.0 + i, "RatecodeID": 1, "store_and_fwd_flag": "N",
        "PULocationID": 100 + i % 3, "DOLocationID": 200 + i % 2, "payment_type": 1,
        "fare_amount": 10.0 + i, "extra": 0.0, "mta_tax": 0.5, "tip_amount": 1.0,
        "tolls_amount": 0.0, "improvement_surcharge": 1.0, "total_amount": 12.5 + i,
        "congestion_surcharge": 2.5, "Airport_fee": 0.0,
    }
    row.update(over)
    return row


CURRENT = pa.schema([
    ("VendorID", pa.int64()), ("tpep_pickup_datetime", pa.timestamp("us")),
    ("tpep_dropoff_datetime", pa.timestamp("us")), ("passenger_count", pa.int64()),
    ("trip_distance", pa.float64()), ("RatecodeID", pa.int64()),
    ("store_and_fwd_flag", pa.string()), ("PULocationID", pa.int64()),
    ("DOLocationID", pa.int64()), ("payment_type", pa.int64()), ("fare_amount", pa.float64()),
    ("extra", pa.float64()), ("mta_tax", pa.float64()), ("tip_amount", pa.float64()),
    ("tolls_amount", pa.float64()), ("improvement_surcharge", pa.float64()),
    ("total_amount", pa.float64()), ("congestion_surcharge", pa.float64()),
    ("Airport_fee", pa.float64()),
])

LEGACY = pa.schema([
    (f.name if f.name != "Airport_fee" else "airport_fee",
     pa.int32() if f.name in ("VendorID", "PULocationID", "DOLocationID")
     else pa.float64() if f.name in ("passenger_count", "RatecodeID") else f.type)
    for f in CURRENT
])


def write_trips(root: str, key: str, rows: list[dict], schema: pa.Schema = CURRENT) -> None:
    path = os.path.join(root, key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    cols = {}
    for f in schema:
        src = "Airport_fee" if f.name == "airport_fee" else f.name
        cols[f.name] = [r.get(src) for r in rows]
    pq.write_table(pa.table(cols, schema=schema), path)


def write_bytes(root: str, key: str, data: bytes) -> None:
    path = os.path.join(root, key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


assert len(CURRENT) == len(TRIP_COLUMNS)
