"""Reports over trip records: cleaning, the gold star schema and its variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.functions.keys import folder_number
from tripforge.operators import cleaning, gold, quality, trends
from tripforge.schemas import SILVER_FILE, SOURCE_FILE, SOURCE_ROW, TRIP_COLUMNS
from tripforge.sources.tables import read_table
from tripforge.sources.trips import union_layouts

DEFAULT_YEAR = 2024


def bronze_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every bronze trip file, uncleaned."""
    return read_table(spark, tables_dir, "trip_records")


def scan_parquet(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Records of the month files of one year (the backfill copy and other
    stray files are not read)."""
    return cleaning.select_month_files(bronze_rows(spark, tables_dir), "bronze", year).select(
        *TRIP_COLUMNS, SOURCE_FILE, SOURCE_ROW)


def silver_rows(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The silver layer: complete rows of the processed month files."""
    return cleaning.to_silver(scan_parquet(spark, tables_dir, year))


def drop_any_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All trip records with no missing trip column."""
    return cleaning.drop_any_null(bronze_rows(spark, tables_dir), TRIP_COLUMNS)


def drop_required_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All trip records that have a fare, a total and a distance."""
    return cleaning.drop_required_null(bronze_rows(spark, tables_dir))


def trip_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar attributes of every silver trip."""
    return gold.trip_calendar(silver_rows(spark, tables_dir))


def distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct route pairs of the silver trips."""
    return gold.distinct_routes(silver_rows(spark, tables_dir))


def scan_mixed_schemas(spark: SparkSession, tables_dir: str,
                       years: tuple[int, ...] = (2023, 2024)) -> DataFrame:
    """Trip files of both layouts as one table in the current schema."""
    both = union_layouts(read_table(spark, tables_dir, "trip_records"),
                         read_table(spark, tables_dir, "legacy_trips"))
    p = F.col(SOURCE_FILE)
    in_years = None
    for y in years:
        cond = p.startswith(f"bronze/year={y}/")
        in_years = cond if in_years is None else in_years | cond
    return both.where(in_years & p.contains("month=") & p.endswith(".parquet"))


def cleaning_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bronze file of both layouts: rows read, kept and lost per column."""
    both = union_layouts(read_table(spark, tables_dir, "trip_records"),
                         read_table(spark, tables_dir, "legacy_trips"))
    return quality.cleaning_summary(both)


def duplicate_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of exactly repeated trip records."""
    return quality.duplicate_trip_rows(bronze_rows(spark, tables_dir))


def pickup_month_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup months per bronze file of both layouts."""
    both = union_layouts(read_table(spark, tables_dir, "trip_records"),
                         read_table(spark, tables_dir, "legacy_trips"))
    return quality.pickup_month_by_file(both)


def count_non_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows against present vendor ids and distances per pickup month."""
    return quality.count_non_null(bronze_rows(spark, tables_dir))


def sum_skip_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surcharge and tip totals per payment type over raw trips."""
    return quality.surcharge_totals(bronze_rows(spark, tables_dir))


def mean_skip_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance, fare and surcharge means per payment type over raw trips."""
    return quality.payment_means(bronze_rows(spark, tables_dir))


def monthly_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TotalAggregatedFact over all silver trips."""
    return gold.monthly_fact(silver_rows(spark, tables_dir))


def monthly_fact_double_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TotalAggregatedFact with plain floating-point sums."""
    return gold.monthly_fact(silver_rows(spark, tables_dir), exact=False)


def pickup_location_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LocationAggregatedFact over all silver trips."""
    return gold.pickup_location_fact(silver_rows(spark, tables_dir))


def time_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TimeDimension over all silver trips."""
    return gold.time_dimension(silver_rows(spark, tables_dir))


def location_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LocationDimension over all silver trips, ids from file order."""
    return gold.location_dimension(silver_rows(spark, tables_dir))


def daily_route_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, revenue and distance of silver trips per pickup date and route id."""
    silver = silver_rows(spark, tables_dir)
    return gold.daily_route_fact(silver, gold.location_dimension(silver))


def first_occurrence_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position of every silver trip in (silver_file, source_row) order."""
    rows = silver_rows(spark, tables_dir).select(SILVER_FILE, SOURCE_ROW)
    return gold.number_rows(rows)


def _last_silver_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows of the last processed file, none if it has no complete row.

    Its key is looked up first, so the scan can skip the other files' rows.
    """
    processed = scan_parquet(spark, tables_dir)
    last = processed.agg(F.max(SOURCE_FILE)).first()[0]
    return cleaning.to_silver(processed.where(F.col(SOURCE_FILE) == F.lit(last)))


def monthly_fact_last_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TotalAggregatedFact of the last silver file only."""
    return gold.monthly_fact(_last_silver_file(spark, tables_dir))


def pickup_location_fact_last_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LocationAggregatedFact of the last silver file only."""
    return gold.pickup_location_fact(_last_silver_file(spark, tables_dir))


def time_dimension_last_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TimeDimension of the last silver file only."""
    return gold.time_dimension(_last_silver_file(spark, tables_dir))


def location_dimension_last_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LocationDimension of the last silver file, numbered within that file."""
    return gold.location_dimension(_last_silver_file(spark, tables_dir), restart_per_file=True)


def monthly_fact_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TotalAggregatedFact computed per silver file, tagged by file."""
    return gold.monthly_fact(silver_rows(spark, tables_dir), by=[SILVER_FILE])


def _required_2024(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.drop_required_null(scan_parquet(spark, tables_dir))


def monthly_fact_uncleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TotalAggregatedFact straight from raw 2024 trips that carry the required measures."""
    return gold.monthly_fact(_required_2024(spark, tables_dir))


def pickup_location_fact_uncleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LocationAggregatedFact straight from raw 2024 trips that carry the required measures."""
    return gold.pickup_location_fact(_required_2024(spark, tables_dir))


def fact_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall trips, revenue and fare compared between the two facts."""
    silver = silver_rows(spark, tables_dir)
    return quality.fact_reconciliation(gold.monthly_fact(silver), gold.pickup_location_fact(silver))


def monthly_fact_all_years(spark: SparkSession, tables_dir: str,
                           years: tuple[int, ...] = (2023, 2024)) -> DataFrame:
    """TotalAggregatedFact over the complete rows of month files of several
    years, read from both file layouts."""
    rows = scan_mixed_schemas(spark, tables_dir, years)
    return gold.monthly_fact(cleaning.drop_any_null(rows, TRIP_COLUMNS))


def seasonal_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday and month-of-year seasonality of silver trips and revenue, over
    the months of the processed files."""
    silver = silver_rows(spark, tables_dir)
    return trends.seasonal_pattern(silver, _file_months(silver))


def _file_months(silver: DataFrame) -> DataFrame:
    """The (year, month) pairs of the processed files."""
    return silver.select(folder_number(SILVER_FILE, "year").alias("year"),
                         folder_number(SILVER_FILE, "month").alias("month")).distinct()


def demand_forecast(spark: SparkSession, tables_dir: str, horizon: int = 3) -> DataFrame:
    """Trips and revenue for the months after the last processed month, from
    the linear trend of the monthly fact over the processed files' months."""
    silver = silver_rows(spark, tables_dir)
    return trends.demand_forecast(gold.monthly_fact(silver), _file_months(silver), horizon)


def hourly_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue of silver trips per weekday and pickup hour."""
    return trends.hourly_demand(silver_rows(spark, tables_dir))


def zone_trends(spark: SparkSession, tables_dir: str, years: tuple[int, ...] = (2023, 2024)) -> DataFrame:
    """Monthly development of every pickup zone over the months that have files."""
    rows = scan_mixed_schemas(spark, tables_dir, years)
    # One pair per month folder.
    months = (rows.select(folder_number(SOURCE_FILE, "year").alias("year"),
                          folder_number(SOURCE_FILE, "month").alias("month")).dropna().distinct().collect())
    return trends.zone_trends(cleaning.drop_any_null(rows, TRIP_COLUMNS), sorted((m.year, m.month) for m in months))
