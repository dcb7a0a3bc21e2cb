"""Dashboard views over the gold facts: seasonality and a demand forecast.

Both work on small aggregates (per day, per month) built by partial
aggregation from the trips, and fit their models with SQL aggregate
functions, so no trip row and no series leaves the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripforge.functions.calendar import date_of, day_of_week, month_of, year_of
from tripforge.functions.missing import exact_sum_sql, mean_skip_missing, oversized_sum_sql, sum_skip_missing


def daily_totals(trips: DataFrame) -> DataFrame:
    """Trips and exact revenue (DECIMAL, values taken to two decimals) per
    pickup date, for dates with a pickup only; amounts too large for a decimal
    are in ``oversized``."""
    return (trips.where(F.col("tpep_pickup_datetime").isNotNull())
            .groupBy(date_of("tpep_pickup_datetime").alias("date"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.expr(exact_sum_sql("total_amount")).alias("revenue"),
                 F.expr(oversized_sum_sql("total_amount")).alias("oversized")))


def seasonal_pattern(trips: DataFrame, months: DataFrame | None = None) -> DataFrame:
    """Average trips and revenue per day for each weekday and each month of
    the year, with an index against the overall daily average (1.0 = typical).

    Columns: period ('day_of_week' or 'month'), bucket (Monday 0..Sunday 6, or
    1..12), days, trips, revenue, avg_daily_trips, avg_daily_revenue,
    trips_index, revenue_index, share_of_trips. Only the (year, month) pairs of
    ``months`` count when it is given, so that stray pickups outside the
    processed files form no season of their own.
    """
    daily = daily_totals(trips)
    if months is not None:
        daily = daily.withColumns({"year": F.year("date"), "month": F.month("date")}).join(
            months, ["year", "month"], "left_semi")
    keyed = daily.select(
        "date", "trips", "revenue", "oversized",
        F.explode(F.array(
            F.struct(F.lit("day_of_week").alias("period"), day_of_week("date").alias("bucket")),
            F.struct(F.lit("month").alias("period"), month_of("date").alias("bucket")),
        )).alias("k")).select("k.period", "k.bucket", "date", "trips", "revenue", "oversized")
    per_bucket = keyed.groupBy("period", "bucket").agg(
        F.count(F.lit(1)).alias("days"), F.sum("trips").alias("trips"),
        (F.sum("revenue").cast("double") + F.sum("oversized")).alias("revenue"))
    whole = Window.partitionBy("period")
    avg_trips = F.col("trips") / F.col("days")
    avg_rev = F.col("revenue") / F.col("days")
    overall_trips = F.sum("trips").over(whole) / F.sum("days").over(whole)
    overall_rev = F.sum("revenue").over(whole) / F.sum("days").over(whole)
    return per_bucket.select(
        "period", "bucket", "days", "trips", "revenue",
        avg_trips.alias("avg_daily_trips"), avg_rev.alias("avg_daily_revenue"),
        (avg_trips / overall_trips).alias("trips_index"),
        F.when(overall_rev != 0, avg_rev / overall_rev).alias("revenue_index"),
        (F.col("trips") / F.sum("trips").over(whole)).alias("share_of_trips"))


def demand_forecast(monthly: DataFrame, basis: DataFrame, horizon: int = 3,
                    z: float = 1.96) -> DataFrame:
    """Trips and revenue forecast for the ``horizon`` months after the last
    basis month, from a least-squares linear trend over the basis months.

    ``monthly`` is the monthly fact; ``basis`` lists the (year, month) pairs
    the trend is fitted on (months with a full file of trips, so stray and
    late pickups do not bend it). The band is ``z`` residual standard
    deviations wide on each side.
    """
    t = F.col("year") * 12 + F.col("month") - 1
    series = monthly.join(basis, ["year", "month"], "left_semi").select(
        t.alias("t"), F.col("total_trips").cast("double").alias("trips"),
        F.col("total_revenue").alias("revenue"))
    # The series has one row per basis month, so one window over all of it is small.
    w = Window.partitionBy(F.lit(0))
    fitted = series.select(
        "t", "trips", "revenue",
        F.coalesce(F.regr_slope("trips", "t").over(w), F.lit(0.0)).alias("b_trips"),
        F.coalesce(F.regr_intercept("trips", "t").over(w), F.avg("trips").over(w)).alias("a_trips"),
        F.coalesce(F.regr_slope("revenue", "t").over(w), F.lit(0.0)).alias("b_rev"),
        F.coalesce(F.regr_intercept("revenue", "t").over(w), F.avg("revenue").over(w)).alias("a_rev"),
        F.max("t").over(w).alias("last_t"), F.count(F.lit(1)).over(w).alias("basis_months"))
    with_sd = fitted.select(
        "*",
        F.stddev_samp(F.col("trips") - (F.col("a_trips") + F.col("b_trips") * F.col("t")))
        .over(w).alias("sd_trips"),
        F.stddev_samp(F.col("revenue") - (F.col("a_rev") + F.col("b_rev") * F.col("t")))
        .over(w).alias("sd_rev"))
    model = with_sd.where(F.col("t") == F.col("last_t"))
    ahead = model.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    ft = F.col("last_t") + F.col("step")
    trips_hat = F.col("a_trips") + F.col("b_trips") * ft
    rev_hat = F.col("a_rev") + F.col("b_rev") * ft
    sd_t = F.coalesce("sd_trips", F.lit(0.0))
    sd_r = F.coalesce("sd_rev", F.lit(0.0))
    return ahead.select(
        F.floor(ft / 12).cast("bigint").alias("year"),
        (ft % 12 + 1).cast("bigint").alias("month"),
        F.greatest(trips_hat, F.lit(0.0)).alias("trips_forecast"),
        F.greatest(trips_hat - z * sd_t, F.lit(0.0)).alias("trips_low"),
        (trips_hat + z * sd_t).alias("trips_high"),
        rev_hat.alias("revenue_forecast"),
        (rev_hat - z * sd_r).alias("revenue_low"),
        (rev_hat + z * sd_r).alias("revenue_high"),
        F.col("basis_months").cast("bigint").alias("basis_months"),
        F.lit("linear_trend").alias("method"))


def hourly_demand(trips: DataFrame) -> DataFrame:
    """Trips, revenue and average distance per weekday (Monday 0) and pickup
    hour, with each cell's share of the week's trips: the intraday view of
    the dashboard. Trips without a pickup time are left out."""
    ts = F.col("tpep_pickup_datetime")
    cells = trips.where(ts.isNotNull()).groupBy(
        day_of_week(ts).alias("day_of_week"), F.hour(ts).cast("bigint").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        sum_skip_missing("total_amount").alias("revenue"),
        mean_skip_missing("trip_distance").alias("avg_trip_distance"))
    week = Window.partitionBy(F.lit(0))
    return cells.withColumn("share_of_trips", F.col("trips") / F.sum("trips").over(week))


def zone_trends(trips: DataFrame, months: list[tuple[int, int]]) -> DataFrame:
    """Trips and revenue of each pickup zone per month, its share of the month's
    trips, its rank, and the change against the calendar month before.

    Only the (year, month) pairs of ``months`` count. A zone with a trip in any
    of them has a row in all of them. Changes are null where the month before is
    not among them, and ``growth`` also where the zone had no trip then.
    """
    covered = F.array(*[F.struct(F.lit(y).alias("year"), F.lit(m).alias("month")) for y, m in months]).cast(
        "array<struct<year:bigint,month:bigint>>")
    ts = F.col("tpep_pickup_datetime")
    month = ["year", "month"]
    counted = (trips.withColumns({"year": year_of(ts), "month": month_of(ts)})
               .where(F.array_contains(covered, F.struct(*month)))
               .groupBy(*month, "PULocationID")
               .agg(F.count(F.lit(1)).alias("trips"), sum_skip_missing("total_amount").alias("revenue")))
    # From here on there is one row per zone and month.
    by_zone = counted.groupBy("PULocationID").agg(F.map_from_entries(F.collect_list(
        F.struct(F.struct(*month), F.struct("trips", "revenue")))).alias("known"))
    cells = (by_zone.select("PULocationID", "known", F.explode(covered).alias("at"))
             .withColumn("cell", F.try_element_at("known", F.col("at")))
             .select("at.year", "at.month", "PULocationID", F.coalesce("cell.trips", F.lit(0)).alias("trips"),
                     F.coalesce("cell.revenue", F.lit(0.0)).alias("revenue")))
    number = F.col("year") * 12 + F.col("month")
    zone, whole = Window.partitionBy("PULocationID").orderBy(number), Window.partitionBy(*month)
    before = F.when(F.lag(number).over(zone) == number - 1, F.lag("trips").over(zone))
    total = F.sum("trips").over(whole)
    change = F.col("trips") - F.col("before")
    return (cells.withColumn("before", before)
            .select(*month, "PULocationID", "trips", "revenue",
                    F.when(total > 0, F.col("trips") / total).alias("share"), change.alias("trips_change"),
                    F.when(F.col("before") > 0, change / F.col("before")).alias("growth"),
                    F.rank().over(whole.orderBy(F.desc("trips"))).cast("bigint").alias("rank")))
