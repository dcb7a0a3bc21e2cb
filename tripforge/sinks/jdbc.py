"""Row-level trips to a relational table over JDBC (append only)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripforge.schemas import TRIP_COLUMNS


def jdbc_options(url: str, table: str, driver: str | None = None, user: str | None = None,
                 password: str | None = None) -> dict[str, str]:
    opts = {"url": url, "dbtable": table}
    if driver:
        opts["driver"] = driver
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    return opts


def jdbc_append(rows: DataFrame, url: str, table: str, driver: str | None = None,
                user: str | None = None, password: str | None = None,
                batch_size: int = 10_000) -> None:
    """Append the trip columns of ``rows`` to ``table`` (created when absent),
    matched by name; nothing is ever deleted. Lineage and folder columns are
    not written."""
    opts = jdbc_options(url, table, driver, user, password)
    (rows.select(*TRIP_COLUMNS).write.format("jdbc").options(**opts)
     .option("batchsize", batch_size).mode("append").save())


def jdbc_read(spark: SparkSession, url: str, table: str, driver: str | None = None,
              user: str | None = None, password: str | None = None) -> DataFrame:
    """Read a JDBC table back, timestamps without time zone."""
    opts = jdbc_options(url, table, driver, user, password)
    return (spark.read.format("jdbc").options(**opts)
            .option("preferTimestampNTZ", "true").load())
