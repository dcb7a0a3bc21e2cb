"""Cleaning, gold, ingest and streaming jobs over small lakes built per test."""

from __future__ import annotations

import math
import os

import pytest

from tests.lake_builder import LEGACY, trip_row, write_bytes, write_trips
from tripforge.jobs import ingest
from tripforge.operators import files, gold
from tripforge.sinks.dead_letters import read_dead_letters
from tripforge.sources.lake import isolate_bad_files, list_store

JAN = "bronze/year=2024/month=01/yellow_tripdata_2024-01.parquet"
FEB = "bronze/year=2024/month=02/yellow_tripdata_2024-02.parquet"
MAR = "bronze/year=2024/month=03/yellow_tripdata_2024-03.parquet"


def build_lake(root: str) -> None:
    write_trips(root, JAN, [trip_row(0, 1), trip_row(1, 1, passenger_count=None),
                            trip_row(2, 1, trip_distance=math.nan), trip_row(3, 1),
                            trip_row(3, 1)])
    write_trips(root, FEB, [trip_row(i, 2) for i in range(4)] + [trip_row(9, 1, fare_amount=-5.0)])
    write_trips(root, MAR, [trip_row(0, 3, VendorID=None)])
    write_trips(root, "bronze/year=2023/month=12/yellow_tripdata_2023-12.parquet",
                [trip_row(0, 12)], LEGACY)
    # Deliberately corrupted and empty objects, made up for the test.
    write_bytes(root, "bronze/year=2024/month=02/yellow_tripdata_2024-02-damaged.parquet",
                b"not parquet at all")
    write_bytes(root, "bronze/year=2024/month=03/retry.parquet", b"")
    write_bytes(root, "bronze/year=2024/month=03/notes.txt", b"hello")
    write_trips(root, "bronze/year=2024/backfill/yellow_tripdata_2024-02.parquet", [trip_row(0, 2)])


@pytest.fixture()
def lake(scratch):
    root = f"{scratch}/lake"
    build_lake(root)
    return root


def test_isolate_bad_files(spark, lake):
    keys = files.list_layer_files(list_store(spark, lake, "bronze"), "bronze")
    got = {r.path: r.status for r in isolate_bad_files(keys, lake).collect()}
    assert got["bronze/year=2024/month=02/yellow_tripdata_2024-02-damaged.parquet"] == "unreadable"
    assert got["bronze/year=2024/month=03/retry.parquet"] == "empty"
    assert got["bronze/year=2024/month=03/notes.txt"] == "unreadable"
    assert got[JAN] == "ok"
    assert got["bronze/year=2023/month=12/yellow_tripdata_2023-12.parquet"] == "ok"


def test_land_files_copies_bytes_atomically(spark, scratch):
    src = f"{scratch}/publisher"
    # Made-up publisher payload for the test.
    write_bytes(src, "yellow_tripdata_2024-01.parquet", b"PAR1" + bytes(range(256)) * 40)
    todo = files.month_manifest(spark, 2024, [1, 2]).select("key", "url")
    out = {r.key: r for r in ingest.land_files(todo, f"{scratch}/lake", fetch_root=src).collect()}
    jan = out["bronze/year=2024/month=01/yellow_tripdata_2024-01.parquet"]
    assert (jan.status, jan.bytes) == ("landed", 4 + 256 * 40)
    with open(f"{scratch}/lake/{jan.key}", "rb") as fh:
        assert fh.read() == b"PAR1" + bytes(range(256)) * 40
    feb = out["bronze/year=2024/month=02/yellow_tripdata_2024-02.parquet"]
    assert feb.status == "failed" and feb.error
    assert not os.path.exists(f"{scratch}/lake/{feb.key}")
    leftovers = [n for _, _, names in os.walk(f"{scratch}/lake") for n in names if ".tmp" in n]
    assert leftovers == []


def test_ingest_skips_landed_and_dead_letters_failures(spark, scratch):
    src = f"{scratch}/publisher"
    write_bytes(src, "yellow_tripdata_2024-02.parquet", b"made-up bytes")
    lake = f"{scratch}/lake"
    write_bytes(lake, "bronze/year=2024/month=01/yellow_tripdata_2024-01.parquet", b"")
    manifest = files.month_manifest(spark, 2024, [1, 2, 3])
    first = {r.month: r.status for r in ingest.ingest_bronze(
        spark, manifest, list_store(spark, lake, "bronze"), lake, f"{scratch}/w1",
        fetch_root=src, dead_letter_path=f"{scratch}/dl").collect()}
    assert first == {1: "skipped", 2: "landed", 3: "failed"}
    second = {r.month: r.status for r in ingest.ingest_bronze(
        spark, manifest, list_store(spark, lake, "bronze"), lake, f"{scratch}/w2",
        fetch_root=src).collect()}
    assert second == {1: "skipped", 2: "skipped", 3: "failed"}
    dl = read_dead_letters(spark, f"{scratch}/dl").collect()
    assert [(r.stage, r.source_key) for r in dl] == [
        ("ingest", "https://trip-data.example.net/yellow/yellow_tripdata_2024-03.parquet")]


def test_land_files_retry_after_a_finished_copy(spark, scratch):
    src, lake = f"{scratch}/publisher", f"{scratch}/lake"
    key = "bronze/year=2024/month=01/yellow_tripdata_2024-01.parquet"
    # Made-up payload; the bronze object stands for an earlier attempt's finished copy.
    write_bytes(src, "yellow_tripdata_2024-01.parquet", b"x" * 100)
    write_bytes(lake, key, b"x" * 100)
    todo = files.month_manifest(spark, 2024, [1]).select("key", "url")
    row = ingest.land_files(todo, lake, fetch_root=src).first()
    assert (row.status, row.bytes) == ("landed", 100)
    write_bytes(lake, key, b"y" * 10)
    row = ingest.land_files(todo, lake, fetch_root=src).first()
    assert row.status == "skipped"
    with open(f"{lake}/{key}", "rb") as fh:
        assert fh.read() == b"y" * 10


def test_lake_root_as_file_uri(spark, lake, scratch):
    keys = files.list_layer_files(list_store(spark, "file:" + lake, "bronze"), "bronze")
    got = {r.path: r.status for r in isolate_bad_files(keys, "file:" + lake).collect()}
    assert got[JAN] == "ok" and len(got) == 8
    same = {r.path for r in list_store(spark, "file://" + lake, "bronze").collect()}
    assert same == set(got)


def test_command_line_clean_and_gold(spark, lake, scratch, capsys):
    import json
    from tripforge.cli import main
    assert main(["clean", "--lake", lake, "--work", f"{scratch}/w1"]) == 0
    cleaned = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert cleaned == {"files": 5, "bad_files": 2, "rows_written": 8}
    assert main(["gold", "--lake", lake, "--gold", f"{scratch}/gold", "--work", f"{scratch}/w2"]) == 0
    tables = {json.loads(line)["table"] for line in capsys.readouterr().out.strip().splitlines()}
    assert tables == {"TotalAggregatedFact", "LocationAggregatedFact", "TimeDimension",
                      "LocationDimension"}
