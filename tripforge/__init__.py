"""tripforge: a Spark-native lakehouse for city taxi-trip records.

Monthly trip files land in a bronze layer, are cleaned into a silver layer and
summarised into a gold star schema (two facts, two dimensions) that is exported
as CSV and loaded into typed warehouse tables. Every step is a DataFrame,
Spark SQL or Structured Streaming job; the package never pulls trip rows onto
the Spark driver.
"""

__version__ = "0.1.0"
