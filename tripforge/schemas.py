"""Column lists and Spark schemas shared by every layer."""

from __future__ import annotations

from pyspark.sql import types as T

# The nineteen columns of a yellow-taxi trip record, in file order, with the
# types the current (2024) file layout uses.
TRIP_FIELDS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.LongType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.LongType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.LongType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.LongType()),
    ("DOLocationID", T.LongType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("Airport_fee", T.DoubleType()),
]
TRIP_COLUMNS: list[str] = [name for name, _ in TRIP_FIELDS]
TRIP_TYPES: dict[str, T.DataType] = dict(TRIP_FIELDS)
TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRIP_FIELDS])
DOUBLE_TRIP_COLUMNS: list[str] = [n for n, t in TRIP_FIELDS if isinstance(t, T.DoubleType)]

# Lineage columns: where a row came from.
SOURCE_FILE = "source_file"
SOURCE_ROW = "source_row"
SILVER_FILE = "silver_file"

# Columns a trip must carry for the gold build to use it.
GOLD_INPUT_COLUMNS: list[str] = [
    "VendorID", "tpep_pickup_datetime", "trip_distance", "PULocationID", "DOLocationID",
    "fare_amount", "tip_amount", "tolls_amount", "congestion_surcharge", "Airport_fee",
    "total_amount",
]

# Columns without which a trip cannot be measured at all.
REQUIRED_MEASURES: list[str] = ["fare_amount", "total_amount", "trip_distance"]

# The four gold tables of the star schema, with their warehouse column types.
STAR_TABLES: dict[str, list[tuple[str, T.DataType]]] = {
    "TotalAggregatedFact": [
        ("year", T.LongType()),
        ("month", T.LongType()),
        ("total_trips", T.LongType()),
        ("total_revenue", T.DoubleType()),
        ("total_fare", T.DoubleType()),
        ("total_tips", T.DoubleType()),
        ("total_tolls", T.DoubleType()),
        ("total_congestion_surcharge", T.DoubleType()),
        ("total_airport_fee", T.DoubleType()),
        ("avg_trip_distance", T.DoubleType()),
        ("avg_fare_per_trip", T.DoubleType()),
    ],
    "LocationAggregatedFact": [
        ("PULocationID", T.LongType()),
        ("total_trips", T.LongType()),
        ("total_revenue", T.DoubleType()),
        ("total_fare", T.DoubleType()),
        ("avg_trip_distance", T.DoubleType()),
        ("avg_fare_per_trip", T.DoubleType()),
    ],
    "TimeDimension": [
        ("date", T.DateType()),
        ("day_of_week", T.LongType()),
        ("month", T.LongType()),
        ("year", T.LongType()),
        ("holiday_flag", T.StringType()),
    ],
    "LocationDimension": [
        ("location_id", T.LongType()),
        ("PULocationID", T.LongType()),
        ("DOLocationID", T.LongType()),
    ],
}
STAR_TABLE_NAMES: list[str] = list(STAR_TABLES)


def star_schema(table: str) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in STAR_TABLES[table]])


# Folder names of the gold export; each holds the token the loader routes by.
GOLD_FOLDERS: dict[str, str] = {
    "TotalAggregatedFact": "aggregated/yearly/total_aggregated_data",
    "LocationAggregatedFact": "location_aggregated/yearly/location_aggregated_data",
    "TimeDimension": "time_dim/yearly/time_dimension",
    "LocationDimension": "location_dim/yearly/location_dimension",
}

# Sort keys of each gold table in its export.
GOLD_ORDER: dict[str, list[str]] = {
    "TotalAggregatedFact": ["year", "month"],
    "LocationAggregatedFact": ["PULocationID"],
    "TimeDimension": ["date"],
    "LocationDimension": ["location_id"],
}

DEAD_LETTER_SCHEMA = T.StructType([
    T.StructField("stage", T.StringType(), False),
    T.StructField("source_key", T.StringType(), True),
    T.StructField("error_message", T.StringType(), True),
])
