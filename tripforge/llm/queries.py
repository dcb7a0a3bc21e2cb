"""The operators over whole tables, with outputs reduced to comparable columns."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.llm import (
    benchmark_leaks,
    language_mix,
    learned_partitions,
    near_copies,
    packing,
    pseudonyms,
    secret_scan,
    token_store,
    toxic_spans,
    url_rules,
    vector_links,
)
from tripforge.workspace import new_work_dir


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """Which fold of the labelled documents a row belongs to."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; every fifth is held out of the training."""
    documents = _table(spark, sf_dir, "documents")
    labels = _table(spark, sf_dir, "labels").select("doc_id", "toxic")
    model = toxic_spans.fit_on(documents.where(_fold(5) != 0), labels)
    return (toxic_spans.tag_documents(documents.select("doc_id", "text"), model)
            .select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted", "toxic_spans"))


def token_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' token ids to a store and summarise what it gives back."""
    store = f"{new_work_dir(spark, 'token-store')}/documents"
    token_store.write_tokens(spark, _table(spark, sf_dir, "documents"), store,
                             tokenizer_path("word_bpe_49k.json"), end_id=1)

    def digest(doc_ids: list, starts: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        ids = ids.astype("<u4")
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        return pa.RecordBatch.from_arrays(
            [pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(np.diff(offsets), pa.int64()),
             pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return token_store.read_documents(spark, store, "doc_id long, start long, n_tokens long, ids_crc32 long",
                                      digest)


def leaked_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return benchmark_leaks.find_leaks(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in sequences of at most 1024 tokens."""
    return packing.pack_documents(spark, _table(spark, sf_dir, "documents"),
                                  tokenizer_path("byte_bpe_50k.json"), end_id=2)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Likely credentials of every document: counts, a digest and all spans."""
    found = secret_scan.find_secrets(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["kind"] != secret_scan.RANDOM)

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def near_copies_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_copies.near_copy_groups(spark, _table(spark, sf_dir, "documents"))


def linked_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of all embeddings at cosine 0.9."""
    return vector_links.link_vectors(spark, _table(spark, sf_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest others of every twentieth embedding."""
    return learned_partitions.nearest_vectors(spark, _table(spark, sf_dir, "embeddings"), "vec_id % 20 = 0")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document; every third is held out of the training."""
    documents = _table(spark, sf_dir, "documents")
    model = language_mix.learn(documents.where(_fold(3) != 1))
    return (language_mix.identify(documents.select("doc_id", "text"), model)
            .select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
                    "lang_mix"))


# Rules of the page filter: host, path, verdict.
PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict of the page filter on every page."""
    rules = spark.createDataFrame(PAGE_RULES, url_rules.RULE_SCHEMA)
    return url_rules.judge_urls(_table(spark, sf_dir, "pages").select("page_id", "url"), rules).drop("url")


def pseudonymous_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms.

    The key comes from PSEUDONYM_KEY; without it, results are for trial only.
    """
    key = os.environ.get("PSEUDONYM_KEY", "trial key, not secret")
    return pseudonyms.pseudonymise(_table(spark, sf_dir, "documents").select("doc_id", "text"), key)
