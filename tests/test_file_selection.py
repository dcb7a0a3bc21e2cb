"""Listing resolution and key selection over made-up object listings."""

from __future__ import annotations

import datetime as dt

import pytest

from tripforge.operators import files

T0 = dt.datetime(2024, 1, 1)
ROWS = [
    ("bronze/year=2024/month=01/yellow_tripdata_2024-01.parquet", "bronze", 100, T0, "a" * 32),
    ("bronze/year=2024/month=01/yellow_tripdata_2024-01.parquet", "bronze", 100, T0, "a" * 32),
    ("bronze/year=2024/month=02/yellow_tripdata_2024-02.parquet", "bronze", 5, T0, "b" * 32),
    ("bronze/year=2024/month=02/yellow_tripdata_2024-02.parquet", "bronze", 7,
     T0 + dt.timedelta(days=1), "c" * 32),
    ("bronze/year=2024/month=03/YELLOW.PARQUET", "bronze", 9, T0, "d" * 32),
    ("bronze/year=2024/month=03/x.parquet.tmp", "bronze", 9, T0, "d" * 32),
    ("bronze/year=20245/month=01/x.parquet", "bronze", 9, T0, "d" * 32),
    ("bronze/year=2024/README.parquet", "bronze", 9, T0, "d" * 32),
    ("bronze/year=2024/month=04/empty.parquet", "bronze", 0, T0, "e" * 32),
    ("silver/year=2024/month=01/yellow_tripdata_2024-01.parquet", "silver", 80,
     T0 + dt.timedelta(days=2), "f" * 32),
    ("silver/year=2024/month=02/yellow_tripdata_2024-02.parquet", "silver", 80, T0, "g" * 32),
    ("gold/_temporary/0/part-0.csv", "gold", 1, T0, "h" * 32),
    ("gold/sparkHistoryLogs/app-1", "gold", 1, T0, "i" * 32),
    ("gold/batch=7/time_dim/yearly/TIME_DIMENSION.CSV", "gold", 1, T0, "j" * 32),
    ("gold/batch=7/summary/daily.csv", "gold", 1, T0, "k" * 32),
    ("gold/batch=7/notes.txt", "gold", 1, T0, "l" * 32),
    ("https://trip-data.example.net/yellow/yellow_tripdata_2024-03.parquet", "source", 11, T0,
     "m" * 32),
]


@pytest.fixture(scope="module")
def listing(spark):
    return spark.createDataFrame(
        ROWS, "path string, store string, size_bytes long, last_modified timestamp_ntz, etag string")


def test_list_layer_files_newest_entry(listing):
    got = {r.path: (r.length, r.etag) for r in files.list_layer_files(listing, "bronze").collect()}
    assert len(got) == 7
    assert got["bronze/year=2024/month=02/yellow_tripdata_2024-02.parquet"] == (7, "c" * 32)
    assert files.list_layer_files(listing, "bronze", prefix="bronze/year=2024/month=0").count() == 5
    assert files.list_layer_files(listing, "nothing").count() == 0


def test_filter_layer_paths_is_case_sensitive(listing):
    kept = {r.path for r in files.filter_layer_paths(
        files.list_layer_files(listing, "bronze"), "bronze", 2024).collect()}
    assert kept == {"bronze/year=2024/month=01/yellow_tripdata_2024-01.parquet",
                    "bronze/year=2024/month=02/yellow_tripdata_2024-02.parquet",
                    "bronze/year=2024/month=04/empty.parquet"}


def test_manifest_and_skip_landed(spark, listing):
    manifest = files.month_manifest(spark, 2024, [1, 2, 3])
    first = manifest.orderBy("month").first()
    assert first.url == "https://trip-data.example.net/yellow/yellow_tripdata_2024-01.parquet"
    assert first.key == "bronze/year=2024/month=01/yellow_tripdata_2024-01.parquet"
    todo = [r.month for r in files.skip_landed(manifest, listing).collect()]
    assert todo == [3]
    plan = {r.month: r.status for r in files.ingest_plan(
        files.month_manifest(spark, 2024, [1, 3, 4]), listing).collect()}
    assert plan == {1: "skipped", 3: "landed", 4: "failed"}


def test_skip_processed_files(listing):
    b = files.list_layer_files(listing, "bronze")
    s = files.list_layer_files(listing, "silver")
    chosen = {r.path for r in files.skip_processed_files(b, s, 2024).collect()}
    assert chosen == {"bronze/year=2024/month=02/yellow_tripdata_2024-02.parquet",
                      "bronze/year=2024/month=04/empty.parquet"}


def test_gold_store_inventory(listing):
    kinds = {r.path: (r.kind, r.batch) for r in
             files.gold_store_inventory(files.list_layer_files(listing, "gold")).collect()}
    assert kinds == {
        "gold/_temporary/0/part-0.csv": ("temporary", None),
        "gold/sparkHistoryLogs/app-1": ("log", None),
        "gold/batch=7/time_dim/yearly/TIME_DIMENSION.CSV": ("export", "7"),
        "gold/batch=7/summary/daily.csv": ("unknown_csv", "7"),
        "gold/batch=7/notes.txt": ("other", "7"),
    }
