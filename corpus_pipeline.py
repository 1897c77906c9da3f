"""A corpus from raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents that the stage before kept, and the folder of the stored
tables. All but the last return documents with the columns they came with, whatever these are called. Repeated rows
leave one of them; no documents give no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapclean.llm import exact_dedup, ngram_join, packing, quality, secret_scan
from snapclean.llm.queries import held_out, table, tokenizer
from snapclean.llm.selection import free_name, with_ids, with_own_ids, with_texts
from snapclean.session import work_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. Null and empty texts are scored like others; without
    labels all stay."""
    model = quality.fit_model(docs, table(spark, sf_dir, "labels"), learnable=~held_out(F.col("doc_id")))
    return quality.keep_good(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of those with equal texts; null texts count as empty."""
    return with_texts(docs, exact_dedup.exact_groups(docs).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that overlapping shingles link. Documents without words link with
    nothing and stay."""
    original = free_name(docs, "original_id")
    own = with_own_ids(docs, original)
    kept = with_ids(own, ngram_join.near_groups(own).filter("doc_id = component_id"))
    return kept.withColumn("doc_id", F.col(original)).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; all documents stay."""
    return secret_scan.mask(docs, secret_scan.fit_network(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences; a null or empty text is its end mark alone."""
    return packing.pack(docs, tokenizer("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of all stored documents. What each stage keeps is written to the shared
    work folder and read again, so a lost executor never costs more than the current stage."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
