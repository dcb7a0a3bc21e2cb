"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, sf_dir)`` and
returns a DataFrame that the next step reads back from Parquet; all but the last
keep the columns of ``documents``. ``run`` applies them to a folder of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.llm import benchmark_leaks, near_copies, queries, secret_scan, toxic_spans
from tripforge.llm.packing import pack_documents
from tripforge.workspace import new_work_dir


def _beside_text(docs: DataFrame) -> DataFrame:
    """``text`` and the other columns as one, so that no name clashes with an operator's own."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    return docs.select("text", F.struct(F.lit(True), *others).alias("others"))


def _restored(nested: DataFrame, columns: list[str]) -> DataFrame:
    return nested.select([F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the toxicity model does not reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    model = toxic_spans.fit_on(docs, labels)
    return _restored(toxic_spans.tag_documents(_beside_text(docs), model).where("predicted = 0"), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, whatever their doc_ids are."""
    settings = near_copies.Settings(shingle_words=5)
    path = f"{new_work_dir(spark, 'numbered')}/documents"
    # Written, so that every later read finds the same numbers.
    _beside_text(docs).withColumn("doc_id", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    copies = near_copies.near_copy_groups(spark, rows.select("doc_id", "text"), settings).where("NOT kept")
    return _restored(rows.join(copies, "doc_id", "left_anti"), docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _restored(benchmark_leaks.without_leaks(_beside_text(docs), benchmark), docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep all documents, with credentials masked and lengths brought up to date."""
    masked = _restored(secret_scan.mask_secrets(_beside_text(docs)), docs.columns)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of 1024."""
    return pack_documents(spark, docs, queries.tokenizer_path("byte_bpe_50k.json"), end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the packed pieces."""
    work = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
