"""The gold star schema: two facts and two dimensions over silver trips.

All four accept an optional list of extra grouping keys (``by``), which builds
the tables separately per file (``by=["silver_file"]``) without a loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripforge.functions.calendar import (date_of, day_of_week, holiday_flag, month_of,
                                          year_of)
from tripforge.functions.missing import (count_present, exact_sum_sql, mean_skip_missing,
                                         oversized_sum_sql, sum_skip_missing)
from tripforge.schemas import SILVER_FILE, SOURCE_ROW

# Rows per numbering bucket: positions are ranked inside buckets of at most
# this many rows, so no task ever sorts a whole (possibly huge) file.
NUMBERING_BUCKET_ROWS = 1 << 20

_POS = "pos"


def monthly_fact(trips: DataFrame, by: Sequence[str] = (), exact: bool = True) -> DataFrame:
    """TotalAggregatedFact: nine measures per pickup year and month.

    Rows without a pickup time have no month and are left out. ``total_trips``
    counts present VendorID values; sums skip NULL and NaN and are 0 when
    nothing is left; means divide by the number of present values.
    """
    ts = "tpep_pickup_datetime"
    keyed = trips.where(F.col(ts).isNotNull()).withColumns(
        {"year": year_of(ts), "month": month_of(ts)})
    out = keyed.groupBy(*by, "year", "month").agg(
        F.count("VendorID").alias("total_trips"),
        sum_skip_missing("total_amount", exact).alias("total_revenue"),
        sum_skip_missing("fare_amount", exact).alias("total_fare"),
        sum_skip_missing("tip_amount", exact).alias("total_tips"),
        sum_skip_missing("tolls_amount", exact).alias("total_tolls"),
        sum_skip_missing("congestion_surcharge", exact).alias("total_congestion_surcharge"),
        sum_skip_missing("Airport_fee", exact).alias("total_airport_fee"),
        mean_skip_missing("trip_distance", exact).alias("avg_trip_distance"),
        mean_skip_missing("fare_amount", exact).alias("avg_fare_per_trip"),
    )
    return out


# Columns of the monthly fact and the trip columns they sum up.
_MONTHLY_SUMS = {"total_revenue": "total_amount", "total_fare": "fare_amount", "total_tips": "tip_amount",
                 "total_tolls": "tolls_amount", "total_congestion_surcharge": "congestion_surcharge",
                 "total_airport_fee": "Airport_fee"}
_MONTHLY_MEANS = {"avg_trip_distance": "trip_distance", "avg_fare_per_trip": "fare_amount"}


def monthly_totals(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Totals from which :func:`combined_monthly_fact` gives the monthly fact.

    Totals of different trips can be stored and added later: per pickup year and month
    they hold exact sums, sums of amounts too large for those, and counts.
    """
    ts = "tpep_pickup_datetime"
    keyed = trips.where(F.col(ts).isNotNull()).withColumns({"year": year_of(ts), "month": month_of(ts)})
    totals = [F.count("VendorID").alias("total_trips")]
    for name in dict.fromkeys([*_MONTHLY_SUMS.values(), *_MONTHLY_MEANS.values()]):
        totals += [F.expr(exact_sum_sql(name)).alias(f"{name}_exact"), F.expr(oversized_sum_sql(name)).alias(f"{name}_rest"),
                   count_present(name).alias(f"{name}_count")]
    return keyed.groupBy(*by, "year", "month").agg(*totals)


def combined_monthly_fact(totals: DataFrame) -> DataFrame:
    """The monthly fact over all trips that ``totals`` were taken of."""
    def total(name: str):
        return F.sum(f"{name}_exact").cast("double") + F.sum(f"{name}_rest")

    def mean(name: str):
        return F.when(F.sum(f"{name}_count") > 0, total(name) / F.sum(f"{name}_count"))

    return totals.groupBy("year", "month").agg(
        F.sum("total_trips").alias("total_trips"), *[total(c).alias(n) for n, c in _MONTHLY_SUMS.items()],
        *[mean(c).alias(n) for n, c in _MONTHLY_MEANS.items()])


def zone_demand(trips: DataFrame) -> DataFrame:
    """Trips and revenue per pickup hour (wall-clock) and pickup zone."""
    ts = F.col("tpep_pickup_datetime")
    hour = date_of(ts).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(ts))
    return trips.groupBy(hour.alias("hour_start"), "PULocationID").agg(
        F.count(F.lit(1)).alias("trips"), sum_skip_missing("total_amount").alias("revenue"))


def pickup_location_fact(trips: DataFrame, by: Sequence[str] = (),
                         exact: bool = True) -> DataFrame:
    """LocationAggregatedFact: five measures per pickup zone (NULL zones left out)."""
    return trips.where(F.col("PULocationID").isNotNull()).groupBy(*by, "PULocationID").agg(
        F.count("VendorID").alias("total_trips"),
        sum_skip_missing("total_amount", exact).alias("total_revenue"),
        sum_skip_missing("fare_amount", exact).alias("total_fare"),
        mean_skip_missing("trip_distance", exact).alias("avg_trip_distance"),
        mean_skip_missing("fare_amount", exact).alias("avg_fare_per_trip"),
    )


def daily_route_fact(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Trips, revenue and distance per pickup date and route id.

    ``routes`` is a route dimension. Trips are totalled before they meet it, so what is
    joined is a row per date and route. Totals of routes that it lacks stay, without an id.
    """
    route = ["PULocationID", "DOLocationID"]
    totals = trips.groupBy(date_of("tpep_pickup_datetime").alias("date"), *route).agg(
        F.count(F.lit(1)).alias("total_trips"),
        *[sum_skip_missing(column).alias(name) for name, column in _MONTHLY_SUMS.items()],
        sum_skip_missing("trip_distance").alias("total_distance"))
    known = routes.select("location_id", *[F.col(c).alias(f"known_{c}") for c in route])
    same = [F.col(c).eqNullSafe(F.col(f"known_{c}")) for c in route]
    return totals.join(known, same, "left").select("date", "location_id", *[c for c in totals.columns if c not in ("date", *route)])


def trip_calendar(trips: DataFrame, keys: Sequence[str] = (SILVER_FILE, SOURCE_ROW)) -> DataFrame:
    """Calendar attributes of every trip's pickup time."""
    ts = F.col("tpep_pickup_datetime")
    return trips.select(
        *keys,
        date_of(ts).alias("pickup_date"),
        year_of(ts).alias("year"),
        month_of(ts).alias("month"),
        day_of_week(ts).alias("day_of_week"),
        holiday_flag(month_of(ts)).alias("holiday_flag"),
    )


def time_dimension(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """TimeDimension: one row per pickup date that occurs (not a gap-free calendar).

    Dates are de-duplicated first (a partial aggregate), and the attributes are
    derived from the distinct dates only.
    """
    dates = trips.select(*by, date_of("tpep_pickup_datetime").alias("date")).distinct()
    return dates.select(
        *by,
        "date",
        day_of_week("date").alias("day_of_week"),
        month_of("date").alias("month"),
        year_of("date").alias("year"),
        holiday_flag(month_of("date")).alias("holiday_flag"),
    )


def distinct_routes(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct (PULocationID, DOLocationID) pairs; NULLs compare equal."""
    return trips.select(*by, "PULocationID", "DOLocationID").distinct()


def _ranked(trips: DataFrame, file_col: str, row_col: str, bucket_rows: int) -> DataFrame:
    """Adds ``_bucket`` and ``_rank``, the 1-based rank of the row inside its
    (file, bucket) in row order. Window partitions hold at most ``bucket_rows``
    rows, however large one file is."""
    keyed = trips.withColumn("_bucket", F.floor(F.col(row_col) / F.lit(bucket_rows)))
    w = Window.partitionBy(file_col, "_bucket").orderBy(row_col)
    return keyed.withColumn("_rank", F.row_number().over(w))


def _bucket_offsets(trips: DataFrame, file_col: str, row_col: str, bucket_rows: int,
                    restart_per_file: bool) -> DataFrame:
    """Rows before each (file, bucket) in (file, row) order.

    The per-bucket counts are one row per ``bucket_rows`` input rows, so the
    running sum over them is small even when it runs in a single partition.
    """
    counts = (trips.withColumn("_bucket", F.floor(F.col(row_col) / F.lit(bucket_rows)))
              .groupBy(file_col, "_bucket").agg(F.count(F.lit(1)).alias("_n")))
    if restart_per_file:
        w = Window.partitionBy(file_col).orderBy("_bucket")
    else:
        w = Window.orderBy(file_col, "_bucket")
    w = w.rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(file_col, "_bucket",
                         F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))


def number_rows(trips: DataFrame, file_col: str = SILVER_FILE, row_col: str = SOURCE_ROW,
                restart_per_file: bool = False,
                bucket_rows: int = NUMBERING_BUCKET_ROWS) -> DataFrame:
    """Adds ``pos``: the 1-based position of each row when rows are ordered by
    file (code-point order) and then row; restarts at 1 per file on request.

    (file, row) must identify a row. No window ever spans more than one bucket
    of ``bucket_rows`` rows.
    """
    ranked = _ranked(trips, file_col, row_col, bucket_rows)
    offsets = _bucket_offsets(trips, file_col, row_col, bucket_rows, restart_per_file)
    return (ranked.join(offsets, [file_col, "_bucket"])
            .withColumn(_POS, (F.col("_offset") + F.col("_rank")).cast("bigint"))
            .drop("_bucket", "_rank", "_offset"))


def _places_before(trips: DataFrame, file_col: str, row_col: str, bucket_rows: int,
                   restart_per_file: bool) -> DataFrame:
    """Which rows of a file exist, 64 to a number, and how many come before them.

    ``_word`` counts the 64s of a file, ``_bits`` has a bit for each row that exists and
    ``_before`` is the number of existing rows before the first of them.
    """
    row = F.col(row_col)
    words = trips.groupBy(file_col, F.floor(row / 64).alias("_word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, CAST(pmod(`{row_col}`, 64) AS INT))")).alias("_bits"))
    words = words.withColumns({"_n": F.bit_count("_bits"), "_bucket": F.floor(F.col("_word") * 64 / bucket_rows)})
    counts = words.groupBy(file_col, "_bucket").agg(F.sum("_n").alias("_n"))
    earlier = Window.orderBy(file_col, "_bucket") if not restart_per_file else (
        Window.partitionBy(file_col).orderBy("_bucket"))
    offsets = counts.select(file_col, "_bucket", F.coalesce(
        F.sum("_n").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(file_col, "_bucket").orderBy("_word").rowsBetween(Window.unboundedPreceding, -1)
    return words.withColumn("_inside", F.coalesce(F.sum("_n").over(within), F.lit(0))).join(
        offsets, [file_col, "_bucket"]).select(file_col, "_word", "_bits", (F.col("_offset") + F.col("_inside")).alias("_before"))


def location_dimension(trips: DataFrame, file_col: str = SILVER_FILE,
                       row_col: str = SOURCE_ROW, restart_per_file: bool = False,
                       by: Sequence[str] = (),
                       bucket_rows: int = NUMBERING_BUCKET_ROWS) -> DataFrame:
    """LocationDimension: one row per route with the position of its first trip.

    Rows are numbered in (file, row) order; a route's id is the number of its
    first row, so ids are unique with gaps. No trip is moved or sorted for that:
    each file gives its first row per route and one number for every 64 rows that
    tells which of them exist, and the ids are counted from these.
    """
    route = [*by, "PULocationID", "DOLocationID"]
    firsts = (trips.groupBy(*dict.fromkeys([*route, file_col])).agg(F.min(row_col).alias("_row"))
              .withColumn("_word", F.floor(F.col("_row") / 64)))
    places = _places_before(trips, file_col, row_col, bucket_rows, restart_per_file)
    # The route's own row counts, and those below it among the 64.
    upto = F.expr("bit_count(_bits & shiftrightunsigned(-1L, CAST(63 - pmod(_row, 64) AS INT)))")
    ids = (firsts.join(places, [file_col, "_word"])
           .groupBy(*route).agg(F.min(F.col("_before") + upto).alias("location_id")))
    return ids.select(*by, F.col("location_id").cast("bigint"), "PULocationID", "DOLocationID")


def unknown_routes(trips: DataFrame, routes: DataFrame, last_id: int, file_col: str = SILVER_FILE,
                   row_col: str = SOURCE_ROW) -> DataFrame:
    """The routes of ``trips`` that the dimension ``routes`` lacks, as further rows of it.

    Their ids are the whole numbers after ``last_id``, in the order of each route's first
    trip by file and row.
    """
    route = ["PULocationID", "DOLocationID"]
    firsts = (trips.groupBy(*route, file_col).agg(F.min(row_col).alias(row_col))
              .groupBy(*route).agg(F.min(F.struct(file_col, row_col)).alias("first")))
    known = routes.select(*[F.col(c).alias(f"known_{c}") for c in route])
    same = [F.col(c).eqNullSafe(F.col(f"known_{c}")) for c in route]
    unknown = firsts.join(known, same, "left_anti").select(*route, "first.*")
    return number_rows(unknown, file_col, row_col).select((F.col(_POS) + last_id).alias("location_id"), *route)


def last_file(trips: DataFrame, file_col: str = SILVER_FILE,
              files: DataFrame | None = None) -> DataFrame:
    """Rows of the file whose key is greatest in code-point order.

    ``files`` lists the keys to choose from in a column of the same name, so
    that a last file without any row gives no rows; by default only files with
    rows count. The greatest key is a one-row aggregate, broadcast into a semi
    join.
    """
    greatest = (trips if files is None else files).agg(F.max(file_col).alias(file_col))
    return trips.join(F.broadcast(greatest), file_col, "left_semi")
