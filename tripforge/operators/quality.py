"""Data-quality views over raw trips: what the cleaning drops, repeated
records, late and stray pickups, and the missing-value rules of the measures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripforge.functions.calendar import month_of, year_of
from tripforge.functions.keys import folder_number, in_month_folders
from tripforge.functions.missing import (count_present, is_missing, plain_mean,
                                         sum_skip_missing)
from tripforge.operators.cleaning import complete, floating_columns
from tripforge.schemas import SOURCE_FILE, SOURCE_ROW, TRIP_COLUMNS


def cleaning_summary(bronze: DataFrame, layer: str = "bronze", year: int = 2024) -> DataFrame:
    """Per file: rows read, kept by the complete-row cleaning, dropped, and the
    number of rows in which each trip column is missing (only counts above 0).

    One aggregation pass; the per-column counts are partial sums, so a file of
    any size is summarised without gathering its rows.
    """
    floating = floating_columns(bronze)
    counts = [F.sum(is_missing(c, c in floating).cast("bigint")).alias(c)
              for c in TRIP_COLUMNS]
    per_file = bronze.groupBy(SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.sum(complete(bronze, TRIP_COLUMNS).cast("bigint")).alias("rows_kept"),
        *counts,
    )
    entries = F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).alias("v")) for c in TRIP_COLUMNS])
    nonzero = F.filter(entries, lambda e: e["v"] > 0)
    return per_file.select(
        SOURCE_FILE,
        "rows_read",
        "rows_kept",
        (F.col("rows_read") - F.col("rows_kept")).alias("rows_dropped"),
        F.map_from_entries(nonzero).alias("null_cells"),
        in_month_folders(SOURCE_FILE, layer, year).alias("processed"),
    )


def duplicate_trip_rows(trips: DataFrame) -> DataFrame:
    """Groups of records equal in all trip columns (NULL equals NULL, NaN equals
    NaN), with at least two members: size, distinct files, and the smallest
    (file, row) of the group.

    Most records are unique, so the exact grouping only sees candidates: a
    64-bit hash of the trip columns is counted first (a hash aggregate with
    map-side combining, even for a group holding a large share of all rows),
    and only rows whose hash occurs twice or more are grouped exactly. A hash
    collision only adds candidates, which the exact grouping then drops.
    """
    floating = floating_columns(trips)
    # Adding 0.0 turns -0.0 into 0.0, which grouping already treats as equal.
    hashed = F.xxhash64(*[(F.col(c) + F.lit(0.0)) if c in floating else F.col(c)
                          for c in TRIP_COLUMNS])
    keyed = trips.withColumn("_h", hashed)
    candidates = keyed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") >= 2).select("_h")
    rows = keyed.join(candidates, "_h", "left_semi")
    first = F.min(F.struct(F.col(SOURCE_FILE).alias("f"), F.col(SOURCE_ROW).alias("r")))
    groups = rows.groupBy(*TRIP_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(SOURCE_FILE).alias("files"),
        first.alias("_first"),
    )
    return groups.where(F.col("copies") >= 2).select(
        *TRIP_COLUMNS, "copies", "files",
        F.col("_first.f").alias("first_file"), F.col("_first.r").alias("first_row"))


def pickup_month_by_file(trips: DataFrame) -> DataFrame:
    """How each file's trips spread over pickup months, against the file's folder."""
    ts = "tpep_pickup_datetime"
    grouped = trips.groupBy(SOURCE_FILE, year_of(ts).alias("pickup_year"),
                            month_of(ts).alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("trips"))
    fy, fm = folder_number(SOURCE_FILE, "year"), folder_number(SOURCE_FILE, "month")
    return grouped.select(
        SOURCE_FILE, "pickup_year", "pickup_month",
        fy.alias("file_year"), fm.alias("file_month"), "trips",
        F.coalesce((F.col("pickup_year") == fy) & (F.col("pickup_month") == fm),
                   F.lit(False)).alias("in_folder_month"),
    )


def count_non_null(trips: DataFrame) -> DataFrame:
    """Rows, present VendorID values and present distances per pickup month;
    NULL pickups form their own group."""
    ts = "tpep_pickup_datetime"
    return trips.groupBy(year_of(ts).alias("year"), month_of(ts).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("VendorID").alias("vendor_count"),
        count_present("trip_distance").alias("distance_count"),
    )


def surcharge_totals(trips: DataFrame) -> DataFrame:
    """Per payment type: congestion, airport and tip totals skipping missing
    values, each 0 when nothing is present."""
    return trips.groupBy("payment_type").agg(
        sum_skip_missing("congestion_surcharge").alias("congestion_total"),
        sum_skip_missing("Airport_fee").alias("airport_fee_total"),
        sum_skip_missing("tip_amount").alias("tip_total"),
    )


def payment_means(trips: DataFrame) -> DataFrame:
    """Per payment type: plain means of distance, fare and congestion surcharge
    over present values; NULL when a group has none."""
    return trips.groupBy("payment_type").agg(
        plain_mean("trip_distance").alias("avg_trip_distance"),
        plain_mean("fare_amount").alias("avg_fare"),
        plain_mean("congestion_surcharge").alias("avg_congestion"),
    )


def fact_reconciliation(monthly: DataFrame, by_zone: DataFrame,
                        rel_tol: float = 1e-9) -> DataFrame:
    """Compare overall trips, revenue and fare between the two facts."""
    measures = ["total_trips", "total_revenue", "total_fare"]
    m = monthly.agg(*[F.sum(F.col(c).cast("double")).alias(c) for c in measures])
    z = by_zone.agg(*[F.sum(F.col(c).cast("double")).alias(c) for c in measures])

    def stack(df: DataFrame, name: str) -> DataFrame:
        cells = [F.struct(F.lit(c).alias("measure"), F.coalesce(F.col(c), F.lit(0.0)).alias(name))
                 for c in measures]
        return df.select(F.explode(F.array(*cells)).alias("s")).select("s.*")

    joined = stack(m, "by_month").join(stack(z, "by_zone"), "measure")
    diff = F.col("by_month") - F.col("by_zone")
    scale = F.greatest(F.abs("by_month"), F.abs("by_zone"), F.lit(1.0))
    return joined.select("measure", "by_month", "by_zone", diff.alias("difference"),
                         (F.abs(diff) <= F.lit(rel_tol) * scale).alias("agree"))


def compare_rows(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """One row telling how two tables with the same columns differ.

    ``expected_rows`` and ``actual_rows`` count their rows, ``missing`` those that
    ``actual`` lacks and ``surplus`` those that it has too many. Rows are equal when all
    columns are, nulls included; each repetition counts.
    """
    columns = expected.columns
    sides = expected.select(*columns, F.lit(1).alias("_e"), F.lit(0).alias("_a")).union(
        actual.select(*columns, F.lit(0), F.lit(1)))
    counts = sides.groupBy(*columns).agg(F.sum("_e").alias("_e"), F.sum("_a").alias("_a"))

    def total(value):
        return F.coalesce(F.sum(value), F.lit(0)).cast("bigint")

    return counts.agg(total(F.col("_e")).alias("expected_rows"), total(F.col("_a")).alias("actual_rows"),
                      total(F.greatest(F.col("_e") - F.col("_a"), F.lit(0))).alias("missing"),
                      total(F.greatest(F.col("_a") - F.col("_e"), F.lit(0))).alias("surplus"))
