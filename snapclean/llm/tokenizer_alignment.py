"""How the tokens of two tokenizers line up in the same texts.

Every document is encoded by both. Where a token of each ends at the same byte, the two are linked, and the
links of an id pair are counted over the whole corpus. Counting spills: a task sums its pairs in memory and
leaves them as sorted runs, radix-partitioned by the second tokenizer's id and compressed with zstd. A heap
merges all runs of a part. As they come in the order of that id, its most frequent partner is known as soon as
its last pair has passed.

Linked tokens spell the end of the same bytes, so one is a suffix of the other. A token has no more suffixes
than bytes, which bounds the distinct pairs by the length of both vocabularies (about half a million for two
of the usual size), however large the corpus is. The counts are therefore sent to all tasks, and stream back
to the links of each document; a pair in every document is never gathered anywhere.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapclean.llm.packing import SPLIT, read_ranks
from snapclean.llm.pieces import SPACE, read_model
from snapclean.session import work_dir

PARTS = 64
#: Links that a task gathers before it sums them, and runs that wait for a merge. Both bound memory only.
GATHERED, WAITING = 4_000_000, 64
ENCODED = pa.schema(
    [("doc_id", pa.int64()), *[(c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")], ("groups_sha256", pa.string()), ("links", pa.binary()), ("part", pa.int32()), ("run", pa.binary())]
)


class TokenizerPair:
    """Byte-level ranks (A) and a SentencePiece model (B), with what each id spells."""

    def __init__(self, ranks: dict[bytes, int], proto: bytes):
        import sentencepiece
        import tiktoken

        self._a = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_proto=proto)
        self.size_a, self.size_b = max(ranks.values()) + 1, self._b.get_piece_size()
        self.spelled_a = [b""] * self.size_a
        for token, i in ranks.items():
            self.spelled_a[i] = token
        pieces = map(self._b.id_to_piece, range(self.size_b))
        self.spelled_b = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self._lengths_a, self._lengths_b = (np.array([len(t) for t in spelled], dtype=np.int64) for spelled in (self.spelled_a, self.spelled_b))
        # Ids as text with what follows them: a comma, or the sign that ends a side or a group.
        self._texts = np.array([b"%d%c" % (i, end) for size, ends in ((self.size_a, b",|"), (self.size_b, b",;")) for i in range(size) for end in ends])
        self.links_type = np.min_scalar_type(self.size_a * self.size_b)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids by A of a space and the text, and by B of the text; None unless both spell these bytes."""
        if not text:
            return None
        spaced = " " + text
        b = self._b.encode(text)
        if b"".join(map(self.spelled_b.__getitem__, b)) != spaced.encode():
            return None
        # Byte-level ranks always spell their text.
        return self._a.encode_to_numpy(spaced, disallowed_special=()).astype(np.int64), np.array(b, dtype=np.int64)

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, bytes]:
        """The links, each as ``b * size_a + a``, and the groups as ``a1,a2|b1;a3|b2``."""
        ends_a, ends_b = np.cumsum(self._lengths_a[a]), np.cumsum(self._lengths_b[b])
        ends = np.zeros(ends_a[-1] + 1, dtype=np.uint8)
        ends[ends_a] = 1
        ends[ends_b] += 1
        last_a, last_b = np.flatnonzero(ends[ends_a] == 2), np.flatnonzero(ends[ends_b] == 2)
        order = np.empty(len(a) + len(b), dtype=np.int64)
        # Before a group's first A token stand the B tokens of earlier groups; before its B tokens its own A tokens too.
        sizes_a, sizes_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        place_a = np.arange(len(a)) + np.repeat(last_b + 1 - sizes_b, sizes_a)
        place_b = np.arange(len(b)) + np.repeat(last_a + 1, sizes_b)
        order[place_a], order[place_b] = 2 * a, 2 * (b + self.size_a)
        order[place_a[last_a]] += 1
        order[place_b[last_b]] += 1
        return (b[last_b] * self.size_a + a[last_a]).astype(self.links_type), self._texts[order].tobytes().translate(None, b"\0")[:-1]


def _with_links(pairs: np.ndarray, counts: np.ndarray, links: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted pairs and their counts with those of more links."""
    found, more = np.unique(np.concatenate([*links, np.zeros(0, links[0].dtype if links else np.int64)]), return_counts=True)
    every = np.union1d(pairs, found.astype(np.int64))
    sums = np.zeros(len(every), dtype=np.int64)
    sums[np.searchsorted(every, pairs)] = counts
    sums[np.searchsorted(every, found)] += more
    return every, sums


def merge_runs(runs: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted pairs with their counts summed over all runs."""
    arrived = heapq.merge(*(zip(keys.tolist(), counts.tolist(), strict=True) for keys, counts in runs))
    totals = [(key, sum(n for _, n in same)) for key, same in groupby(arrived, key=lambda x: x[0])]
    return tuple(np.array(x, dtype=np.int64) for x in zip(*totals, strict=True))


def _encoded(ranks: dict[bytes, int], proto: bytes):
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, pack = TokenizerPair(ranks, proto), zstandard.ZstdCompressor().compress
        sums, links_held, gathered = (np.zeros(0, np.int64), np.zeros(0, np.int64)), [], 0

        def out(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [()] * len(ENCODED)
            return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(columns, ENCODED, strict=True)], schema=ENCODED)

        for batch in batches:
            rows = []
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                ids = pair.encode(text)
                if ids is None:
                    rows.append((doc_id, 0, 0, 0, 0, "", b"", None, None))
                    continue
                links, groups = pair.align(*ids)
                rows.append((doc_id, len(ids[0]), len(ids[1]), len(links), len(links), hashlib.sha256(groups).hexdigest(), links.tobytes(), None, None))
                links_held.append(links)
                gathered += len(links)
                if gathered >= GATHERED:
                    sums, links_held, gathered = _with_links(*sums, links_held), [], 0
            yield out(rows)
        if links_held or len(sums[0]):
            found = np.stack(_with_links(*sums, links_held))
            edges = np.searchsorted(found[0] // pair.size_a * PARTS // pair.size_b, np.arange(PARTS + 1))
            runs = [(part, found[:, x:y].tobytes()) for part, (x, y) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if y > x]
            yield out([(*[None] * 7, part, pack(run)) for part, run in runs])

    return encoded


def _counted(size_a: int):
    """Of each part: sorted pairs, their counts, and whether no pair of the same B id has a higher one."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        arrived = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        for _, rows in groupby(arrived, key=lambda row: row[0]):
            waiting = []
            for _, run in rows:
                waiting.append(tuple(np.frombuffer(unpack(run), dtype=np.int64).reshape(2, -1)))
                if len(waiting) == WAITING:
                    waiting = [merge_runs(waiting)]
            keys, counts = merge_runs(waiting)
            starts = np.flatnonzero(np.diff(keys // size_a, prepend=-1))
            highest = np.repeat(np.maximum.reduceat(counts, starts), np.diff(starts, append=len(keys)))
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (keys, counts, counts == highest)], names=["pairs", "counts", "best"])

    return counted


def align(documents: DataFrame, ranks_path: str, model_path: str) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, tokens by the byte-level vocabulary at ``ranks_path`` (``n_a``, of
    the text after a space) and by the SentencePiece model at ``model_path`` (``n_b``), ``n_groups`` between
    common token ends, ``n_links``, ``n_best`` (links whose pair is as frequent as any of its second id),
    ``count_sum`` (corpus-wide counts of the links' pairs, summed) and ``groups_sha256`` (hex, of the groups as
    ``a1,a2|b1;a3|b2``).

    Texts that are null or empty, or that the tokens do not spell byte by byte, have no tokens: zeros, and an
    empty digest. Repeated rows count again; no rows give no rows. Only ``doc_id`` and ``text`` are read. The
    documents' links are kept in the shared work folder between the two passes.
    """
    spark, ranks, proto = documents.sparkSession, read_ranks(ranks_path), read_model(model_path)
    pair = TokenizerPair(ranks, proto)
    size_a, links_type = pair.size_a, pair.links_type
    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary, part int, run binary"
    path = work_dir(spark, "aligned-tokens")
    documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_encoded(ranks, proto), schema).write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)

    runs = stored.filter("part is not null").select("part", "run").repartition("part").sortWithinPartitions("part")
    parts = runs.mapInArrow(_counted(size_a), "pairs binary, counts binary, best binary").collect()  # bounded by the vocabularies
    pairs, counts = (np.concatenate([np.frombuffer(row[c], dtype=np.int64) for row in parts] or [np.zeros(0, np.int64)]) for c in ("pairs", "counts"))
    best = np.concatenate([np.frombuffer(row.best, dtype=bool) for row in parts] or [np.zeros(0, bool)])
    order = np.argsort(pairs)
    pairs, counts, best = pairs[order].astype(links_type), counts[order], best[order]

    def contributed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [np.frombuffer(x, dtype=links_type) for x in batch.column(6).to_pylist()]
            places = [np.searchsorted(pairs, x) for x in links]
            sums = [pa.array([int(of[at].sum()) for at in places], pa.int64()) for of in (best, counts)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *sums, batch.column(5)], names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    rows = stored.filter("part is null").drop("part", "run")
    return rows.mapInArrow(contributed, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
