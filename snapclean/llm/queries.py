"""Corpus operators over stored tables.

``base_dir`` holds ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels`` (``doc_id``, ``quality``) and
``pages`` (``page_id``, ``url``), one Parquet file or folder each. Tokenizer files are read from the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapclean.llm import (
    exact_dedup,
    minhash_join,
    ngram_join,
    packing,
    piece_encoding,
    quality,
    search,
    secret_scan,
    sharding,
    source_divergence,
    token_counts,
    tokenizer_alignment,
    url_filter,
)

SHARDS = 8
TOKEN_LIMIT = 4096
URL_RULES = [
    url_filter.Rule("net", "/", "block"),
    url_filter.Rule("example.net", "/en/", "allow"),
    url_filter.Rule("example.com", "/de/", "block"),
    url_filter.Rule("org", "/fr/", "allow"),
]


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """A third of all documents, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents most like each one whose id is divisible by 100, among all documents."""
    documents = table(spark, base_dir, "documents")
    return search.similar_documents(documents, documents.filter("doc_id % 100 = 0"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 2048 tokens."""
    return packing.pack(table(spark, base_dir, "documents"), tokenizer("byte_bpe_50k.tiktoken"))


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's shard and slot among eight shards, and its shard if a ninth is added."""
    return sharding.shard(table(spark, base_dir, "documents"), sharding.even_tree(SHARDS))


def secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document."""
    documents = table(spark, base_dir, "documents")
    return secret_scan.scan(documents, secret_scan.fit_network(documents))


def token_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of every document, and how much of it fits the limit."""
    return token_counts.count_tokens(table(spark, base_dir, "documents"), tokenizer("piece_bpe_32k.model"), TOKEN_LIMIT)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of those not held out."""
    documents = table(spark, base_dir, "documents")
    model = quality.fit_model(documents, table(spark, base_dir, "labels"), learnable=~held_out(F.col("doc_id")))
    return quality.score(documents, model).select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", "predicted")


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of equal texts and the document of each that stays."""
    return exact_dedup.exact_groups(table(spark, base_dir, "documents"))


def piece_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document as SentencePiece ids."""
    return piece_encoding.encode(table(spark, base_dir, "documents"), tokenizer("piece_bpe_32k.model"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's url is allowed, by rule or by its characters."""
    return url_filter.judge(table(spark, base_dir, "pages"), URL_RULES)


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents linked by word shingles that overlap by three quarters."""
    return ngram_join.near_groups(table(spark, base_dir, "documents"))


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary line up in every document."""
    return tokenizer_alignment.align(table(spark, base_dir, "documents"), tokenizer("byte_bpe_50k.tiktoken"), tokenizer("piece_bpe_32k.model"))


def source_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each source's words are from those of other sources, and which words are typical of it."""
    return source_divergence.divergence(table(spark, base_dir, "documents"))


def signature_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose word shingles overlap by 85%, found by their signatures."""
    return minhash_join.near_groups(table(spark, base_dir, "documents"))
