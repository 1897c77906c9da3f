"""Packing of tokenised documents into fixed-length training sequences.

Placement follows the sum-of-squares rule: an arriving piece goes to the fill level at which the sum
of squared counts of partially filled windows grows least. The counts are kept in an array indexed by
level, so a placement is one vectorised pass over it. The rule keeps all levels about equally common,
so that most windows find a piece that fills them exactly.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Byte-level pre-tokenisation: contractions, then runs of letters, digits or signs with a space before,
#: then white space up to the last before other text. That is ``\s+(?!\S)``, taken in steps of 4096
#: first, as the matcher gives up on texts with a million blanks in a row otherwise.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
    r"|\s(?!\S)(?:(?>\s{4096})(?!\S))*(?>(?:\s(?!\S))*)|\s"
)
END_OF_TEXT = "<|endoftext|>"
SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class LevelPacker:
    """Open windows by fill level; ``place`` picks the level for one item."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, dtype=np.int64)
        self.windows: list[list[list]] = [[] for _ in range(capacity + 1)]

    def place(self, size: int, item) -> list | None:
        """Put ``item`` (1 to capacity - 1 long) into a window; returns the window's items if that fills it."""
        levels = self.counts[: self.capacity - size + 1]
        # Leaving level h changes the sum by 1 - 2 n[h], reaching h + size by 1 + 2 n[h + size].
        growth = 2 * (self.counts[size:] - levels) + 2
        growth[0] = 2 * self.counts[size] + 1  # a new window leaves no level
        growth[-1] -= 1  # a full window counts no more
        growth[1:][levels[1:] == 0] = np.iinfo(np.int64).max
        level = len(growth) - 1 - int(np.argmin(growth[::-1]))  # of equals, the fullest
        window = self.windows[level].pop() if level else []
        self.counts[level] -= level > 0
        window.append(item)
        if level + size == self.capacity:
            return window
        self.windows[level + size].append(window)
        self.counts[level + size] += 1
        return None

    def rest(self) -> list[list]:
        """The windows still open, the fullest first."""
        return [window for level in reversed(self.windows) for window in level]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file (about 1 MB)."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}


def pack(documents: DataFrame, ranks_path: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Tokenise every document with the byte-level vocabulary at ``ranks_path``, end it with
    ``end_id``, and pack the ids into sequences of ``capacity``.

    Returns one row per piece: ``doc_id``, ``start`` (ids of its document before it), ``length``,
    ``ids_crc32`` (of its ids as little-endian unsigned 32-bit numbers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. Every id lies in exactly one piece.

    A document's full windows are sequences of their own; what remains of it is placed by
    ``LevelPacker``. Windows that no piece has filled when a task ends are joined and cut anew, so
    that each task leaves at most one sequence short. A null or empty text is ``end_id`` alone;
    repeated rows are packed each; no rows give no rows. Only ``doc_id`` and ``text`` are read. One
    narrow stage: nothing is shuffled, and a task holds one batch and its open windows.
    """
    ranks = read_ranks(ranks_path)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
        packer, rows, sequence = LevelPacker(capacity), [], TaskContext.get().partitionId() << 36

        def put(window: list[tuple]) -> None:
            nonlocal sequence
            offset = 0
            for doc_id, start, ids, total in window:
                rows.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes()), total, sequence, offset))
                offset += len(ids)
            sequence += 1

        def out() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) or [()] * 7
            rows.clear()
            names = [x.split()[0] for x in SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names=names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = np.append(encoding.encode_to_numpy(text or "", allowed_special="all"), end_id).astype("<u4")
                whole = len(ids) - len(ids) % capacity
                for start in range(0, whole, capacity):
                    put([(doc_id, start, ids[start : start + capacity], len(ids))])
                if whole < len(ids):
                    full = packer.place(len(ids) - whole, (doc_id, whole, ids[whole:].copy(), len(ids)))
                    if full:
                        put(full)
            yield out()
        window, room = [], capacity
        for doc_id, start, ids, total in (item for left in packer.rest() for item in left):
            while len(ids):
                window.append((doc_id, start, ids[:room], total))
                start, ids, room = start + min(room, len(ids)), ids[room:], room - min(room, len(ids))
                if not room:
                    put(window)
                    window, room = [], capacity
        if window:
            put(window)
        yield out()

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(packed, SCHEMA)
