"""Writers: silver Parquet, gold CSV, the typed star tables, JDBC targets and
the dead-letter table."""
