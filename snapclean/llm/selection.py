"""Choosing whole documents by what an operator decided on.

Documents may have any columns. What the functions add for a join is named apart from all of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapclean.session import cut_lineage


def free_name(documents: DataFrame, name: str) -> str:
    """``name``, or with underscores behind it if the documents have such a column."""
    taken = {column.lower() for column in documents.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose ``doc_id`` is in ``ids``, one for each id. Rows without an id
    cannot be decided on and stay."""
    found = documents.filter("doc_id is not null").join(ids.select("doc_id"), "doc_id", "left_semi")
    return found.dropDuplicates(["doc_id"]).unionByName(documents.filter("doc_id is null")).select(documents.columns)


def with_texts(documents: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose ``doc_id`` and text are in ``kept`` (``doc_id`` and
    ``text_sha256``, hex, of the text with A-Z lower-cased), one for each. A null id is like any other."""
    names, digest = documents.columns, free_name(documents, "digest")
    at = names.index("text")

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = [hashlib.sha256((text or "").encode().lower()).hexdigest() for text in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(digests, pa.string())], names=[*names, digest])

    rows = documents.mapInArrow(digested, documents.select("*", F.lit("").alias(digest)).schema)
    kept = kept.select(F.col("doc_id").alias("_kept_id"), F.col("text_sha256").alias("_kept_sha256"))
    found = rows.join(kept, rows["doc_id"].eqNullSafe(kept["_kept_id"]) & (rows[digest] == kept["_kept_sha256"]), "left_semi")
    return found.dropDuplicates(["doc_id", digest]).select(names)


def with_own_ids(documents: DataFrame, original: str) -> DataFrame:
    """``documents`` with a ``doc_id`` of its own for each text, and the id it came with as ``original``.
    Ids that are missing or shared by several rows are replaced by numbers above all others."""
    shared = cut_lineage(documents.groupBy("doc_id").count().filter("count > 1 or doc_id is null").select(F.col("doc_id").alias("_shared_id")))
    documents = documents.withColumn(original, F.col("doc_id"))
    if shared.isEmpty():
        return documents
    above = max(documents.agg(F.max("doc_id")).first()[0] or 0, 0) + 1
    digest = F.sha2(F.coalesce(documents["text"], F.lit("")), 256)
    texts = documents.join(shared, documents["doc_id"].eqNullSafe(shared["_shared_id"]), "left_semi").select(F.col("doc_id").alias("_shared_id"), digest.alias("_digest")).distinct()
    numbers = cut_lineage(texts.withColumn("_number", F.monotonically_increasing_id() + above))
    numbered = documents.join(numbers, documents["doc_id"].eqNullSafe(numbers["_shared_id"]) & (digest == numbers["_digest"]), "left")
    own = F.coalesce(numbers["_number"], documents["doc_id"]).alias("doc_id")
    return numbered.select(*[own if c == "doc_id" else documents[c] for c in documents.columns])
