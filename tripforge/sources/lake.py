"""Objects of a lake folder: listing, per-file checks and trip-file scans.

A lake root holds the stores as folders (``bronze/``, ``silver/``, ``gold/``);
an object's key is its path below the root. The root may be any filesystem
URI that pyarrow and Spark both understand (local paths, ``file://``,
``hdfs://``, ``s3://``/``s3a://`` with the matching configuration).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripforge.operators.cleaning import drop_any_null, trip_columns_of
from tripforge.schemas import GOLD_INPUT_COLUMNS, SOURCE_FILE, SOURCE_ROW, TRIP_COLUMNS
from tripforge.sources.trips import conform_trips, failed_conversions, nanoseconds_as_time

LISTING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("store", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("last_modified", T.TimestampNTZType()),
    T.StructField("etag", T.StringType()),
])

FILE_CHECK_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("file_columns", T.ArrayType(T.StringType())),
    T.StructField("error", T.StringType()),
    T.StructField("file_types", T.ArrayType(T.StringType())),
])


def _uri(root: str) -> str:
    """A lake root as a URI that pyarrow understands."""
    import os
    if root.startswith("file:") and not root.startswith("file://"):
        root = root[len("file:"):]
    uri = root if "://" in root else "file://" + os.path.abspath(root)
    # Spark's s3a:// and s3n:// name the same objects as pyarrow's s3://.
    for alias in ("s3a://", "s3n://"):
        if uri.startswith(alias):
            uri = "s3://" + uri[len(alias):]
    return uri


def filesystem_of(root: str):
    """(pyarrow filesystem, path inside it) for a lake root URI or local path."""
    from pyarrow import fs as pafs
    return pafs.FileSystem.from_uri(_uri(root))


def replace_objects(files: DataFrame, source_root: str, lake_root: str) -> DataFrame:
    """Copy each listed key (``path``) from one root to the other where the bytes differ.

    Returns ``path`` and ``replaced`` per key. The copies run on the executors; each is
    written beside its key and renamed into place, so a key never holds a part of one.
    """
    def replace(batches):
        import uuid
        import pandas as pd
        from pyarrow import fs as pafs

        def same(a, b):
            while True:
                one, other = a.read(8 << 20), b.read(8 << 20)
                if one != other or not one:
                    return one == other

        (source, source_base), (target, base) = (pafs.FileSystem.from_uri(u) for u in (source_uri, target_uri))
        for batch in batches:
            out = []
            for key in batch["path"]:
                origin, final = f"{source_base.rstrip('/')}/{key}", f"{base.rstrip('/')}/{key}"
                held = target.get_file_info(final)
                if held.type == pafs.FileType.File and held.size == source.get_file_info(origin).size:
                    with source.open_input_stream(origin) as a, target.open_input_stream(final) as b:
                        if same(a, b):
                            out.append((key, False))
                            continue
                folder, name = final.rsplit("/", 1)
                target.create_dir(folder, recursive=True)
                temp = f"{folder}/.{name}.{uuid.uuid4().hex}.tmp"
                pafs.copy_files(origin, temp, source_filesystem=source, destination_filesystem=target)
                target.move(temp, final)
                out.append((key, True))
            yield pd.DataFrame(out, columns=["path", "replaced"])

    source_uri, target_uri = _uri(source_root), _uri(lake_root)
    paths = files.select("path").distinct()
    n = max(1, min(paths.sparkSession.sparkContext.defaultParallelism * 2, 1000))
    return paths.repartition(n, "path").mapInPandas(replace, "path string, replaced boolean")


def list_store(spark: SparkSession, lake_root: str, store: str) -> DataFrame:
    """Listing of one store of the lake (same columns as an object listing).

    Listing is metadata work done once on the Spark driver, as Spark's own file
    index does; only paths, sizes and times travel, never file content.
    """
    from pyarrow import fs as pafs
    filesystem, base = filesystem_of(lake_root)
    selector = pafs.FileSelector(f"{base.rstrip('/')}/{store}", recursive=True,
                                 allow_not_found=True)
    rows = []
    for info in filesystem.get_file_info(selector):
        if info.type != pafs.FileType.File:
            continue
        key = info.path[len(base.rstrip('/')) + 1:]
        mtime = info.mtime.replace(tzinfo=None) if info.mtime is not None else None
        rows.append((key, store, int(info.size or 0), mtime, None))
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def _check_files(lake_root: str, required: list[str], read_data: bool = False):
    """Executor-side file check. Self-contained (standard library, pandas
    and pyarrow only) so executors need nothing but those installed."""
    uri = _uri(lake_root)

    def check(batches):
        import pandas as pd
        import pyarrow.parquet as pq
        from pyarrow import fs as pafs
        filesystem, base = pafs.FileSystem.from_uri(uri)
        base = base.rstrip("/")
        need = {c.lower() for c in required}
        for batch in batches:
            out = []
            for key in batch["path"]:
                full = f"{base}/{key}"
                try:
                    size = filesystem.get_file_info(full).size
                    if not size:
                        out.append((key, "empty", None, "zero-byte object", None))
                        continue
                    with filesystem.open_input_file(full) as handle:
                        file = pq.ParquetFile(handle)
                        schema = file.schema_arrow
                        for _ in file.iter_batches() if read_data else ():
                            pass
                    names, types = list(schema.names), [str(t) for t in schema.types]
                except Exception as exc:
                    out.append((key, "unreadable", None, f"{type(exc).__name__}: {exc}", None))
                    continue
                missing = sorted(need - {n.lower() for n in names})
                if missing:
                    out.append((key, "missing_columns", names,
                                "missing columns: " + ", ".join(missing), types))
                else:
                    out.append((key, "ok", names, None, types))
            yield pd.DataFrame(out, columns=["path", "status", "file_columns", "error", "file_types"])
    return check


def isolate_bad_files(files: DataFrame, lake_root: str,
                      required: list[str] = GOLD_INPUT_COLUMNS,
                      read_data: bool = False) -> DataFrame:
    """Check every listed file before reading it: 'empty' (zero bytes),
    'unreadable' (not Parquet), 'missing_columns' (lacks a required column,
    names compared ignoring case) or 'ok', with the file's column names and types.

    The checks read only Parquet footers, or all data with ``read_data``, which
    also finds damaged pages. They run on the executors, spread over the
    listing; one bad file never stops the others.
    """
    paths = files.select("path").distinct()
    n = max(1, min(paths.sparkSession.sparkContext.defaultParallelism * 4, 10_000))
    return paths.repartition(n, "path").mapInPandas(
        _check_files(lake_root, required, read_data), FILE_CHECK_SCHEMA)


def _files_by_layout(checks: DataFrame) -> list[tuple[list[str], list[str]]]:
    """Keys of the 'ok' files, one list per file layout (column names and types), each
    with the layout's columns of nanosecond times.

    The layouts and their keys are file metadata, small enough to plan with.
    """
    groups: dict[tuple, list[str]] = {}
    for row in checks.where(F.col("status") == "ok").select(
            "path", "file_columns", "file_types").collect():
        groups.setdefault(tuple(zip(row.file_columns, row.file_types, strict=True)), []).append(row.path)
    return [(sorted(keys), [name for name, kind in layout if kind.startswith("timestamp[ns")])
            for layout, keys in groups.items()]


def _file_key(layer: str) -> Column:
    """Key of the file that a scanned row comes from."""
    # The path is that of a URI, in which a plus sign stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.regexp_extract(path, rf".*/({layer}/year=[^/]*/.*)$", 1)


def _read_layout(spark: SparkSession, lake_root: str, keys: list[str], nanoseconds: list[str] = ()) -> DataFrame:
    """The files' trip columns as stored, with ``source_file`` (the key, taken from the
    path) and ``source_row`` (0-based position in the file).

    Spark has no nanosecond times: such columns are read as whole numbers and converted.
    """
    reader = spark.read.schema(_stored_schema(lake_root, keys[0], nanoseconds)) if nanoseconds else spark.read
    rows = reader.parquet(*[f"{lake_root.rstrip('/')}/{k}" for k in keys])
    trips = trip_columns_of(rows)
    rows = rows.select(*[F.col(f"`{c}`") for c in trips], _file_key(keys[0].split("/", 1)[0]).alias(SOURCE_FILE),
                       F.col("_metadata.row_index").alias(SOURCE_ROW))
    return rows.withColumns({name: nanoseconds_as_time(name) for name in nanoseconds if name in trips})


def _stored_schema(lake_root: str, key: str, nanoseconds: list[str]) -> T.StructType:
    """The trip columns of a file, those of nanoseconds as whole numbers."""
    from pyarrow import parquet as pq
    from pyspark.sql.pandas.types import from_arrow_type
    filesystem, base = filesystem_of(lake_root)
    wanted = {c.lower() for c in TRIP_COLUMNS}
    return T.StructType([
        T.StructField(f.name, T.LongType() if f.name in nanoseconds else from_arrow_type(f.type, True))
        for f in pq.read_schema(f"{base.rstrip('/')}/{key}", filesystem=filesystem) if f.name.lower() in wanted])


def mark_unconvertible_files(spark: SparkSession, lake_root: str, checks: DataFrame) -> DataFrame:
    """The checks with status 'unconvertible' for each 'ok' file that holds a
    value its trip column's type cannot take, such as a pickup time that is no
    time. Only complete rows count, as no others are kept, and only files that store
    a column in another type are read."""
    found = None
    for keys, nanoseconds in _files_by_layout(checks):
        raw = _read_layout(spark, lake_root, keys, nanoseconds)
        failing = failed_conversions(raw)
        if not failing:
            continue
        names = F.concat_ws(", ", *[F.when(F.max(c), F.lit(n)) for n, c in failing.items()])
        bad = (drop_any_null(raw, trip_columns_of(raw)).groupBy(F.col(SOURCE_FILE).alias("path"))
               .agg(names.alias("columns")).where("columns <> ''"))
        found = bad if found is None else found.union(bad)
    if found is None:
        return checks
    error = F.concat(F.lit("values that do not convert in: "), F.col("columns"))
    return checks.join(found, "path", "left").select(
        "path", F.when(F.col("columns").isNull(), F.col("status")).otherwise("unconvertible").alias("status"),
        "file_columns", F.coalesce(error, "error").alias("error"), "file_types")


def read_trip_files(spark: SparkSession, lake_root: str, keys: list[str], nanoseconds: list[str] = (),
                    complete_rows_only: bool = False) -> DataFrame:
    """Read trip files of one layout as one DataFrame in the current schema,
    adding ``source_file`` (the key) and ``source_row`` (0-based position in
    the file), both taken from the file metadata of the scan.

    ``nanoseconds`` names the layout's columns of nanosecond times.
    ``complete_rows_only`` keeps rows with none of the file's own trip columns
    missing, tested before the layout is conformed (so a column a layout lacks
    does not empty the file).
    """
    rows = _read_layout(spark, lake_root, keys, nanoseconds)
    if complete_rows_only:
        rows = drop_any_null(rows, trip_columns_of(rows))
    return conform_trips(rows)


def read_checked_trip_files(spark: SparkSession, lake_root: str, checks: DataFrame,
                            complete_rows_only: bool = False) -> DataFrame | None:
    """Read the 'ok' files of :func:`isolate_bad_files`, one scan per file
    layout (column names and types), combined by name. None when no file is ok."""
    frames = [read_trip_files(spark, lake_root, keys, nanoseconds, complete_rows_only)
              for keys, nanoseconds in _files_by_layout(checks)]
    if not frames:
        return None
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_text_lines(spark: SparkSession, lake_root: str, prefix: str,
                    suffix: str = ".csv") -> DataFrame:
    """Lines of the text files under ``<lake_root>/<prefix>`` whose names end
    in ``suffix`` (any case): ``path`` (key below the root), ``line_no``
    (1-based) and ``line``. Line order within a file follows the byte offset
    of its split and the position inside the split."""
    root = lake_root.rstrip("/")
    raw = (spark.read.option("recursiveFileLookup", True).text(f"{root}/{prefix}")
           .where(F.lower("_metadata.file_path").endswith(suffix.lower()))
           .select(F.col("_metadata.file_path").alias("_file"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_seq"), F.col("value").alias("line")))
    top = prefix.split("/", 1)[0]
    key = F.regexp_extract("_file", rf".*/({top}/.*)$", 1)
    rows = raw.withColumn("path", key)
    w = Window.partitionBy("_file").orderBy("_block", "_seq")
    return rows.select("path", F.row_number().over(w).cast("bigint").alias("line_no"), "line")
