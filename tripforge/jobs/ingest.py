"""Source to bronze: land each wanted month's trip file unless its key exists.

Copies run on the executors (one task per group of files), each written to a
temporary key and renamed into place, so a bronze key never holds a partial
object and a rerun re-lands exactly the months still missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripforge.operators.files import PUBLISHER_ROOT, skip_landed
from tripforge.sinks.dead_letters import append_dead_letters, dead_letters

LANDING_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("error", T.StringType()),
])

_CHUNK = 8 << 20


def _copier(lake_root: str, publisher_root: str, fetch_root: str | None, timeout: float):
    """Executor-side copy. Self-contained (standard library, pandas and
    pyarrow only) so executors need nothing but those installed."""
    chunk_size = _CHUNK

    def copy(batches):
        import os
        import urllib.request
        import uuid
        import pandas as pd
        from pyarrow import fs as pafs

        def open_source(location):
            if location.startswith(("http://", "https://")):
                return urllib.request.urlopen(location, timeout=timeout)
            if location.startswith("file:") and not location.startswith("file://"):
                location = location[len("file:"):]
            src_uri = location if "://" in location else "file://" + os.path.abspath(location)
            for alias in ("s3a://", "s3n://"):
                if src_uri.startswith(alias):
                    src_uri = "s3://" + src_uri[len(alias):]
            src_fs, src_path = pafs.FileSystem.from_uri(src_uri)
            return src_fs.open_input_stream(src_path)

        root = lake_root
        if root.startswith("file:") and not root.startswith("file://"):
            root = root[len("file:"):]
        uri = root if "://" in root else "file://" + os.path.abspath(root)
        # Spark's s3a:// and s3n:// name the same objects as pyarrow's s3://.
        for alias in ("s3a://", "s3n://"):
            if uri.startswith(alias):
                uri = "s3://" + uri[len(alias):]
        filesystem, base = pafs.FileSystem.from_uri(uri)
        base = base.rstrip("/")
        pub = publisher_root.rstrip("/")
        for batch in batches:
            out = []
            for key, url in zip(batch["key"], batch["url"]):
                source = url
                if fetch_root and url.startswith(pub + "/"):
                    source = fetch_root.rstrip("/") + url[len(pub):]
                final = f"{base}/{key}"
                parent, name = final.rsplit("/", 1)
                temp = f"{parent}/.{name}.{uuid.uuid4().hex}.tmp"
                try:
                    filesystem.create_dir(parent, recursive=True)
                    copied = 0
                    with open_source(source) as src, filesystem.open_output_stream(temp) as dst:
                        while True:
                            chunk = src.read(chunk_size)
                            if not chunk:
                                break
                            dst.write(chunk)
                            copied += len(chunk)
                    existing = filesystem.get_file_info(final)
                    if existing.type != pafs.FileType.NotFound:
                        # Never overwrite. An object of the same size is this copy's
                        # own earlier attempt (a retried task), so it still counts as landed.
                        filesystem.delete_file(temp)
                        same = existing.size == copied
                        out.append((key, url, "landed" if same else "skipped",
                                    copied if same else None, None))
                        continue
                    filesystem.move(temp, final)
                    out.append((key, url, "landed", copied, None))
                except Exception as exc:
                    try:
                        if filesystem.get_file_info(temp).type != pafs.FileType.NotFound:
                            filesystem.delete_file(temp)
                    except Exception:
                        pass
                    out.append((key, url, "failed", None,
                                f"{type(exc).__name__}: {exc}" or "copy failed"))
            yield pd.DataFrame(out, columns=["key", "url", "status", "bytes", "error"])
    return copy


def land_files(todo: DataFrame, lake_root: str, publisher_root: str = PUBLISHER_ROOT,
               fetch_root: str | None = None, timeout: float = 30.0) -> DataFrame:
    """Copy each (key, url) row's bytes unchanged to ``<lake_root>/<key>``.

    ``fetch_root`` replaces ``publisher_root`` in URLs when fetching (a mirror
    or a cache). One row per input row: status 'landed' with the byte count,
    or 'failed' with the error; a failure never stops the other copies. The
    result is materialised by the caller's action; run it once.
    """
    n = max(1, min(todo.sparkSession.sparkContext.defaultParallelism * 2, 1000))
    return todo.select("key", "url").repartition(n, "key").mapInPandas(
        _copier(lake_root, publisher_root, fetch_root, timeout), LANDING_SCHEMA)


def ingest_bronze(spark: SparkSession, manifest: DataFrame, bronze_listing: DataFrame,
                  lake_root: str, work_dir: str, publisher_root: str = PUBLISHER_ROOT,
                  fetch_root: str | None = None,
                  dead_letter_path: str | None = None) -> DataFrame:
    """Land every manifest month whose bronze key does not exist yet.

    Returns one row per manifest month (year, month, url, key, status, error):
    'skipped' when the key existed, else 'landed' or 'failed'. Failed months
    are appended to the dead-letter table (stage 'ingest', the URL). The copy
    results are written to ``work_dir`` once, so nothing is copied twice.
    """
    todo = skip_landed(manifest, bronze_listing)
    results_path = f"{work_dir.rstrip('/')}/landing"
    land_files(todo, lake_root, publisher_root, fetch_root).write.mode("overwrite").parquet(
        results_path)
    landed = spark.read.parquet(results_path)
    out = (manifest.join(landed.select("key", "status", "error"), "key", "left")
           .select("year", "month", "url", "key",
                   F.coalesce("status", F.lit("skipped")).alias("status"), "error"))
    if dead_letter_path:
        failed = out.where(F.col("status") == "failed")
        append_dead_letters(dead_letters(failed, "ingest", "url", "error"), dead_letter_path)
    return out
