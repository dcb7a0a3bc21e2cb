"""The route dimension that grows, and the daily fact that refers to it."""

from __future__ import annotations

from tests.lake_builder import trip_row
from tripforge.jobs import routes
from tripforge.operators import gold
from tripforge.plans import trips as reports
from tripforge.schemas import TRIP_SCHEMA
from tripforge.sinks.published import write_load

SCHEMA = "PULocationID long, DOLocationID long, silver_file string, source_row long"


def kept(spark, root):
    return {(r.PULocationID, r.DOLocationID): r.location_id for r in routes.read_routes(spark, root).collect()}


def test_known_routes_keep_their_ids(spark, scratch):
    february = spark.createDataFrame([(1, 2, "b", 0), (1, 2, "b", 1), (3, None, "b", 2)], SCHEMA)
    january = spark.createDataFrame([(9, 9, "a", 7), (1, 2, "a", 0), (5, 5, "a", 7 + (1 << 21)), (9, 9, "a", 8),
                                     (3, None, "a", 1), (4, 4, "A", 9), (4, 4, "a", 0)], SCHEMA)
    assert kept(spark, scratch) == {} and routes.extend_routes(spark, february.limit(0), scratch) == 0
    routes.replace_routes(gold.location_dimension(february), scratch)
    assert kept(spark, scratch) == {(1, 2): 1, (3, None): 3}
    assert routes.extend_routes(spark, january, scratch) == 3
    want = {(1, 2): 1, (3, None): 3, (4, 4): 4, (9, 9): 5, (5, 5): 6}
    assert kept(spark, scratch) == want
    assert routes.extend_routes(spark, january.union(february), scratch) == 0 and kept(spark, scratch) == want


def test_first_routes_are_numbered_from_one_and_unfinished_loads_are_not_read(spark, scratch):
    trips = spark.createDataFrame([(7, 7, "a", 5), (8, 8, "a", 3)], SCHEMA)
    write_load({routes.TABLE: gold.location_dimension(trips)}, scratch, "stopped")
    assert kept(spark, scratch) == {}
    assert routes.extend_routes(spark, trips, scratch) == 2
    assert kept(spark, scratch) == {(8, 8): 1, (7, 7): 2}


def test_daily_totals_of_unknown_routes_stay(spark):
    rows = [tuple(trip_row(i, 1)[f.name] for f in TRIP_SCHEMA.fields) for i in range(6)]
    trips = spark.createDataFrame(rows, TRIP_SCHEMA)
    none = spark.createDataFrame([], "location_id long, PULocationID long, DOLocationID long")
    fact = gold.daily_route_fact(trips, none).collect()
    assert sum(r.total_trips for r in fact) == 6 and {r.location_id for r in fact} == {None}
    assert gold.daily_route_fact(trips.limit(0), none).count() == 0


def test_daily_fact_adds_up_to_the_other_facts(spark, tables_tiny):
    fact = reports.daily_route_fact(spark, tables_tiny).cache()
    months = fact.selectExpr("year(date) AS y", "month(date) AS m", "*").groupBy("y", "m").sum("total_trips", "total_revenue").collect()
    monthly = {(r.year, r.month): r for r in reports.monthly_fact(spark, tables_tiny).collect()}
    assert {(r.y, r.m): r["sum(total_trips)"] for r in months} == {k: r.total_trips for k, r in monthly.items()}
    assert all(abs(r["sum(total_revenue)"] - monthly[r.y, r.m].total_revenue) < 1e-6 for r in months)
    joined = (fact.join(reports.time_dimension(spark, tables_tiny), "date")
              .join(reports.location_dimension(spark, tables_tiny), "location_id"))
    assert joined.count() == fact.count()
