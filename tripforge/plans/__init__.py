"""Ready-made reports over a folder of trip tables.

Each function takes a SparkSession and the folder holding ``trip_records``,
``legacy_trips``, ``object_listing`` and ``gold_csv_lines`` (one Parquet
dataset each) and returns a lazy DataFrame. ``trip_records`` is the bronze
layer as scanned: every record of every bronze file with ``source_file`` (its
key) and ``source_row`` (its 0-based position in the file).
"""
