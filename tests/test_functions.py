"""Column functions: calendar parts, pickup-time coercion and key rewrites."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripforge.functions.calendar import day_of_week, holiday_flag, pickup_time
from tripforge.functions.keys import folder_number, in_month_folders, mirror_key


def test_pickup_time_and_calendar(spark):
    df = spark.createDataFrame([("2024-01-01 08:00:00",), ("2023-12-31 23:59:59",)], "t string")
    got = df.select(pickup_time("t").alias("ts")).select(
        "ts", day_of_week("ts").alias("d"), holiday_flag(F.month("ts")).alias("h")).collect()
    assert [(r.ts, r.d, r.h) for r in got] == [
        (dt.datetime(2024, 1, 1, 8), 0, "Regular"), (dt.datetime(2023, 12, 31, 23, 59, 59), 6, "Holiday")]
    assert dict(df.select(pickup_time("t").alias("ts")).dtypes)["ts"] == "timestamp_ntz"


def test_unreadable_pickup_time_fails(spark):
    if spark.conf.get("spark.sql.ansi.enabled") != "true":
        pytest.skip("needs ANSI mode")
    df = spark.createDataFrame([("not a time",)], "t string")
    with pytest.raises(Exception):
        df.select(pickup_time("t")).collect()


def test_keys(spark):
    keys = ["bronze/year=2024/month=01/a.parquet", "bronze/year=2024/backfill/a.parquet",
            "bronze/year=20245/month=01/a.parquet", "bronze/year=2024/month=03/A.PARQUET"]
    rows = spark.createDataFrame([(k,) for k in keys], "k string").select(
        "k", in_month_folders("k", "bronze", 2024).alias("m"), mirror_key("k").alias("s"),
        folder_number("k", "year").alias("y"), folder_number("k", "month").alias("mo")).collect()
    got = {r.k: (r.m, r.s, r.y, r.mo) for r in rows}
    assert got[keys[0]] == (True, "silver/year=2024/month=01/a.parquet", 2024, 1)
    assert got[keys[1]][0] is False and got[keys[1]][3] is None
    assert got[keys[2]][0] is False and got[keys[2]][2] == 20245
    assert got[keys[3]][0] is False
