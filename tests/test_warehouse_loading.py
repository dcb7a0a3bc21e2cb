"""Parsing, routing, mapping, typing and loading of exported gold CSV text.

All CSV lines below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tripforge.jobs.warehouse import load_warehouse
from tripforge.sinks.star_tables import read_star_table

BOM = "﻿"
B1 = "gold/batch=001-0001/"
B2 = "gold/batch=002-0002/"
FILES = {
    # quoted header names with spaces, BOM, CRLF, year printed as a double
    B1 + "aggregated/yearly/total_aggregated_data.csv": [
        BOM + 'tpep_pickup_datetime, month ,total_trips,total_revenue,"run_note"\r',
        '2024.0,1,10,1.2E7,"a, ""quoted"" note"\r',
        "2024,2,,NaN,x\r",
        "",
    ],
    B1 + "time_dim/yearly/TIME_DIMENSION.csv": [
        "date,day_of_week,month,year,holiday_flag",
        '"2024-01-05",4,1,2024,Régular',
        "2024-12-24,1,12,2024,Holiday ",
    ],
    B1 + "location_dim/yearly/location_dimension.csv": [
        "PULocationID,location_id,DOLocationID",
        "5,1,7,extra",
        "6,2",
    ],
    B1 + "location_aggregated/yearly/location_aggregated_data.csv": [
        "PULocationID,total_trips",
        "5,3",
    ],
    B1 + "_temporary/0/part-00000.csv": ["x" * 50],
    B2 + "aggregated/yearly/total_aggregated_data.csv": [
        "year,tpep_pickup_datetime,month,total_trips",
        "2023,1999,12,4",
    ],
    B2 + "time_dim/yearly/time_dimension.csv": [
        "date,day_of_week,month,year,holiday_flag",
        "2024-02-30,3,2,2024,Regular",
    ],
    B2 + "location_dim/yearly/location_dimension.csv": ["location_id,PULocationID,DOLocationID"],
    B2 + "summary/yearly/daily_summary.csv": ["a,b", "1,2"],
}


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(p, i + 1, text) for p, texts in FILES.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "path string, line_no long, line string").repartition(3)


def test_load_replace_and_append(spark, lines, scratch):
    root, work = f"{scratch}/wh", f"{scratch}/work"
    first = {r.batch: r for r in load_warehouse(spark, lines, root, f"{work}/1").collect()}
    assert first["002-0002"].status == "rejected" and first["002-0002"].total_rows is None
    assert (first["001-0001"].status, first["001-0001"].total_rows, first["001-0001"].time_rows,
            first["001-0001"].route_rows, first["001-0001"].location_fact_rows) == (
        "loaded", 2, 2, 2, 1)
    load_warehouse(spark, lines, root, f"{work}/2", "replace")
    assert read_star_table(spark, root, "TimeDimension").count() == 2
    load_warehouse(spark, lines, root, f"{work}/3", "append")
    assert read_star_table(spark, root, "TimeDimension").count() == 4
    assert read_star_table(spark, root, "LocationDimension").where("batch = '002-0002'").count() == 0


def test_star_tables_in_the_catalog(spark, lines, scratch):
    from tripforge.sinks.star_tables import register_star_tables
    root = f"{scratch}/wh"
    load_warehouse(spark, lines, root, f"{scratch}/work")
    spark.sql("CREATE DATABASE IF NOT EXISTS star_test")
    names = register_star_tables(spark, root, "star_test")
    assert len(names) == 4
    t = spark.table("star_test.TimeDimension")
    assert t.count() == 2
    assert dict(t.dtypes)["date"] == "date" and dict(t.dtypes)["batch"] == "string"
    spark.sql("DROP DATABASE star_test CASCADE")
