"""Exact token counts of whole texts and of every prefix of them.

A dynamic programme over prefixes (``pieces.PieceModel.prefixes``) gives, for each prefix of a word,
how many tokens it has. Words are tokenised independently, so a text's prefix has the tokens of the
words before plus those of the word's prefix: truncation and budget questions need no new encoding.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapclean.llm.pieces import LONGEST_REMEMBERED, SPACE, PieceModel, read_model

#: Distinct words whose prefix counts a task remembers before it starts afresh; bounds memory only.
REMEMBERED = 600_000


class PrefixCounts:
    """Token counts at every prefix of texts, with the counts of known words remembered."""

    def __init__(self, model: PieceModel):
        self.model = model
        self._known: dict[str, tuple[int, ...]] = {}

    def of_word(self, word: str) -> tuple[int, ...]:
        """Counts after 0, 1, ... characters of a word as ``PieceModel.words`` gives it, its
        leading separator included."""
        found = self._known.get(word)
        if found is None:
            found = tuple(self.model.prefixes(word if word.startswith(SPACE) else SPACE + word)[1])
            if len(word) > LONGEST_REMEMBERED:
                return found
            if len(self._known) >= REMEMBERED:
                self._known.clear()
            self._known[word] = found
        return found

    def total(self, text: str) -> int:
        known, total = self._known, 0
        for word in self.model.words(text):
            total += (known.get(word) or self.of_word(word))[-1]
        return total

    def every_prefix(self, text: str) -> list[int]:
        """Token counts of ``text[:0]``, ``text[:1]``, ... ``text``."""
        counts = [0]
        for word in self.model.words(text):
            before = counts[-1]
            counts.extend(before + n for n in self.of_word(word)[1:])
        return [0, *counts[2:]]  # the first separator is not a character of the text

    def fitting(self, text: str, budget: int) -> int:
        """The most characters that a prefix of the text with at most ``budget`` tokens has. A
        longer prefix can have fewer tokens than a shorter one, so the last fitting one counts."""
        total, at, best = 0, -1, 0
        for word in self.model.words(text):
            counts = self.of_word(word)
            if total + max(counts) <= budget:
                best = at + len(counts) - 1
            elif total > budget:
                break
            else:
                best = max([best, *(at + i for i, n in enumerate(counts) if total + n <= budget)])
            total, at = total + counts[-1], at + len(counts) - 1
        return max(best, 0)


def count_tokens(documents: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit``
    (more than ``limit`` tokens) and ``fitting_chars``, how many characters may stay so that the
    text has at most ``limit`` tokens.

    A null text counts as empty. Only ``doc_id`` and ``text`` are read; repeated rows stay
    repeated, and no rows give no rows. One narrow stage, nothing is shuffled.
    """
    proto = read_model(model_path)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = PrefixCounts(PieceModel.load(proto))
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            totals = [counts.total(text) for text in texts]
            fitting = [len(text) if n <= limit else counts.fitting(text, limit) for text, n in zip(texts, totals, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(totals, pa.int64()), pa.array([n > limit for n in totals], pa.bool_()), pa.array(fitting, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit", "fitting_chars"],
            )

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return rows.mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fitting_chars long")
