"""SentencePiece encoding and decoding of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapclean.llm.pieces import PieceModel, read_model


def encode(documents: DataFrame, model_path: str) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``n_tokens`` and ``ids``, as the model's own library
    encodes the text (see ``pieces``). A null or empty text has no ids. Only ``doc_id`` and
    ``text`` are read; repeated rows stay repeated, and no rows give no rows.

    The work is one narrow stage: nothing is shuffled, and a task holds one batch of texts and a
    bounded memory of words.
    """
    proto = read_model(model_path)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel.load(proto)
        for batch in batches:
            found = [np.array(model.encode(text or ""), dtype=np.int32) for text in batch.column(1).to_pylist()]
            sizes = np.array([len(x) for x in found], dtype=np.int64)
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found) if found else np.zeros(0, np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), ids], names=["doc_id", "n_tokens", "ids"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encoded, "doc_id long, n_tokens long, ids array<int>")


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Per row of ``encoded`` (``doc_id``, ``ids``): ``doc_id`` and the ``text`` of its ids. Null
    ids give a null text. Encoding and decoding returns the text exactly, but that the separator
    character ``▁`` comes back as a space."""
    proto = read_model(model_path)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel.load(proto)
        for batch in batches:
            texts = [None if ids is None else model.decode(ids) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")).mapInArrow(decoded, "doc_id long, text string")
