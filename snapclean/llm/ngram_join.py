"""Groups of documents whose word shingles overlap by at least three quarters, found exactly.

Shingles have one global order, the rarest first. A document can only link with another if they share
a shingle among its first quarter (and one more) in that order; shingles that occur once come first, so
most documents are ruled out by counting alone. The rest meet by shared prefix shingles and are joined
in a prefix tree: sets with a common beginning share a path, one traversal carries the overlap so far
down to all of them, and a subtree is left out as soon as its lengths rule out enough overlap.

Counting works on whole columns of hashes: a task sends each part of the hash space one row with all
its shingles there, so that a passage in a third of all documents costs one entry per document and no
key is hot. Documents with equal sets are one class from the start and joined once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapclean.operators.components import components
from snapclean.llm.shingles import Shingler
from snapclean.session import cut_lineage

#: Least overlap of two linked sets, in hundredths of their union.
PERCENT = 75
#: Shingles, and documents, of one chunk that is counted together.
CHUNK_SHINGLES, CHUNK_DOCUMENTS = 2_000_000, 60_000
#: Shingles that one task joins at most; larger candidate groups are joined in pairs of blocks.
BLOCK_SHINGLES = 1_000_000
DOCUMENT = np.dtype([("id", "<i8"), ("null", "?"), ("n", "<i4"), ("digest", "V16")])
LOW = 56  # bits of a hash that are sent; the part has at least the other 8


def _rows(names: list[str], kinds: list[pa.DataType], rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows, strict=True) if rows else [()] * len(kinds), kinds, strict=True)], names=names)


PARTS = ("part long, chunk long, refs binary, hashes binary, counts binary, documents binary", ["part", "chunk", "refs", "hashes", "counts", "documents"], [pa.int64(), pa.int64(), *[pa.binary()] * 4])


def _spread(bits: int):
    """Chunks of documents as one row per part of the hash space, and one with the documents."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, chunk = Shingler(), TaskContext.get().partitionId() << 32
        documents, sets, digests, held = [], [], {}, 0

        def out() -> pa.RecordBatch:
            hashes = np.concatenate([*sets, np.zeros(0, np.uint64)])
            refs = np.repeat(np.array(list(digests.values()), dtype=np.uint16), [len(s) for s in sets])
            parts = (hashes >> np.uint64(64 - bits)).astype(np.uint16)
            order = np.argsort(parts, kind="stable")
            ends = np.cumsum(np.bincount(parts, minlength=1 << bits))
            low = np.ascontiguousarray(hashes[order]).view(np.uint8).reshape(-1, 8)[:, : LOW // 8]
            rows = [(-1 - chunk, chunk, None, None, None, np.array(documents, dtype=DOCUMENT).tobytes())]
            for part, (start, end) in enumerate(zip([0, *ends[:-1]], ends, strict=True)):
                if end > start:
                    rows.append((part, chunk, refs[order[start:end]].tobytes(), low[start:end].tobytes(), None, None))
            return _rows(*PARTS[1:], rows)

        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for doc_id, found in zip(doc_ids, shingler.sets(batch.column(1).to_pylist()), strict=True):
                digest = xxhash.xxh3_128_digest(found.tobytes())
                if len(found) and digest not in digests:  # copies within a chunk count once
                    digests[digest] = len(documents)
                    sets.append(found)
                    held += len(found)
                documents.append((doc_id or 0, doc_id is None, len(found), digest))
                if held >= CHUNK_SHINGLES or len(documents) >= CHUNK_DOCUMENTS:
                    yield out()
                    documents, sets, digests, held, chunk = [], [], {}, 0, chunk + 1
        if documents:
            yield out()

    return spread


def _runs(batches: Iterator[pa.RecordBatch], keys: int = 1) -> Iterator[list[tuple]]:
    """Rows of equal first columns, which follow each other."""
    run: list[tuple] = []
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if run and run[0][:keys] != row[:keys]:
                yield run
                run = []
            run.append(row)
    if run:
        yield run


def _shared(bits: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each part, the shingles that occur in several documents, with counts, by chunk."""
    for run in _runs(batches):
        if run[0][0] < 0:
            yield _rows(*PARTS[1:], run)
            continue
        low = np.frombuffer(b"".join(row[3] for row in run), dtype=np.uint8).reshape(-1, LOW // 8)
        hashes = np.zeros((len(low), 8), dtype=np.uint8)
        hashes[:, : LOW // 8] = low
        hashes = hashes.view(np.uint64)[:, 0]
        order = np.argsort(hashes)
        new = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
        sizes = np.diff(new, append=len(order))
        counts = np.empty(len(order), dtype=np.uint8)
        counts[order] = np.repeat(np.minimum(sizes, 255), sizes)
        tokens, rows, start = hashes | np.uint64(run[0][0] << (64 - bits)), [], 0
        for part, chunk, refs, _, _, _ in run:
            refs = np.frombuffer(refs, dtype=np.uint16)
            shared = np.flatnonzero(counts[start : start + len(refs)] > 1)
            if len(shared):
                rows.append((part, chunk, refs[shared].tobytes(), tokens[start + shared].tobytes(), counts[start + shared].tobytes(), None))
            start += len(refs)
        yield _rows(*PARTS[1:], rows)


SETS = ("doc_id long, n_shingles long, digest binary, tokens binary, prefix array<long>", ["doc_id", "n_shingles", "digest", "tokens", "prefix"], [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64())])


def _linkable(percent: int):
    """A row per document of each chunk. ``tokens`` (its shared shingles, the rarest first) and
    ``prefix`` are null unless enough of its shingles are shared for it to link with any other."""

    def linkable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches):
            documents = np.frombuffer(next(row[5] for row in run if row[5] is not None), dtype=DOCUMENT)
            joined = lambda i, kind: np.frombuffer(b"".join(row[i] for row in run if row[5] is None), dtype=kind)
            refs, tokens, counts = joined(2, np.uint16), joined(3, np.uint64), joined(4, np.uint8)
            order = np.lexsort((tokens, counts, refs))
            tokens, ends = tokens[order].view(np.int64), np.cumsum(np.bincount(refs, minlength=len(documents)))
            rows = []
            for i, (doc_id, null, n, digest) in enumerate(documents.tolist()):
                own = tokens[ends[i - 1] if i else 0 : ends[i]]
                # The prefix holds one more than may be missing; shingles of no other document come first in it.
                prefix = n - -(-percent * n // 100) + 1 - (n - len(own))
                some = n > 0 and len(own) > 0 and prefix > 0
                rows.append((None if null else doc_id, n, digest if n else None, own.tobytes() if some else None, own[:prefix].tolist() if some else None))
                if len(rows) == 4096:
                    yield _rows(*SETS[1:], rows)
                    rows = []
            yield _rows(*SETS[1:], rows)

    return linkable


class Branch:
    """A stretch of shingles that all sets below share; ``only`` is a document below if all are known
    to be connected with it, and None if they are not. ``empty`` is true until the first is stored."""

    __slots__ = ("label", "members", "children", "ends", "fewest", "most", "only", "empty")

    def __init__(self, label: list[int], size: int, length: int, only: int | None, empty: bool = False):
        self.label, self.members, self.children, self.ends = label, frozenset(label), {}, []
        self.fewest, self.most, self.only, self.empty = size, length, only, empty


class PrefixTree:
    """Sets joined one after the other; ``roots`` has each document's smallest connected one."""

    def __init__(self, percent: int = PERCENT):
        self.percent, self.top, self.roots = percent, Branch([], 1 << 60, 0, None, empty=True), {}

    def root(self, doc: int) -> int:
        while self.roots[doc] != doc:
            self.roots[doc] = doc = self.roots[self.roots[doc]]
        return doc

    def add(self, doc: int, size: int, tokens: list[int]) -> None:
        """Link a set of ``size`` shingles with those in the tree, then store it. ``tokens`` are its
        shingles that others may have, in the global order."""
        self.roots[doc] = doc
        self._link(doc, size, frozenset(tokens))
        self._store(doc, size, tokens)

    def _link(self, doc: int, size: int, own: frozenset) -> None:
        waiting = [(self.top, 0, 0)]
        while waiting:
            branch, shared, depth = waiting.pop()
            if branch.only is not None and self.root(branch.only) == self.root(doc):
                continue
            shared, depth = shared + len(own & branch.members), depth + len(branch.label)
            # 100 o >= percent (a + b - o) for the overlap o that is still possible
            possible = shared + min(len(own) - shared, branch.most - depth)
            if (100 + self.percent) * possible < self.percent * (size + branch.fewest):
                continue
            for other, other_size in branch.ends:
                if (100 + self.percent) * shared >= self.percent * (size + other_size):
                    a, b = self.root(doc), self.root(other)
                    self.roots[max(a, b)] = min(a, b)
            waiting.extend((child, shared, depth) for child in branch.children.values())

    def _store(self, doc: int, size: int, tokens: list[int]) -> None:
        branch, at = self.top, 0
        while True:
            branch.fewest, branch.most = min(branch.fewest, size), max(branch.most, len(tokens))
            if branch.empty:
                branch.only, branch.empty = doc, False
            elif branch.only is not None and self.root(branch.only) != self.root(doc):
                branch.only = None
            if at == len(tokens):
                branch.ends.append((doc, size))
                return
            child = branch.children.get(tokens[at])
            if child is None:
                child = branch.children[tokens[at]] = Branch(tokens[at:], size, len(tokens), doc)
                child.ends.append((doc, size))
                return
            label = child.label
            same = next((i for i, (a, b) in enumerate(zip(label, tokens[at:])) if a != b), min(len(label), len(tokens) - at))
            if same < len(label):
                upper = Branch(label[:same], child.fewest, child.most, child.only)
                child.label, child.members = label[same:], frozenset(label[same:])
                upper.children[child.label[0]] = child
                branch.children[tokens[at]] = child = upper
            branch, at = child, at + same


def _joined(percent: int):
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches, keys=3):
            tree = PrefixTree(percent)
            for _, _, _, doc, size, tokens in run:
                tree.add(doc, size, np.frombuffer(tokens, dtype=np.int64)[::-1].tolist())  # common ones first: longer shared paths
            yield _rows(["a", "b"], [pa.int64(), pa.int64()], [(doc, tree.root(doc)) for doc in tree.roots if tree.root(doc) != doc])

    return joined


def near_groups(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``n_shingles`` (distinct shingles of five words, A-Z
    lower-cased) and ``component_id``, the smallest ``doc_id`` that it reaches by links. Two
    documents link if their shingles' intersection is at least ``percent`` hundredths of the union.

    A text with fewer words is one shingle. A null text or one without words has none and links with
    nothing. Rows without a ``doc_id`` get a null component unless others with an id have their
    shingles; repeated rows fall together; no rows give no rows. Only ``doc_id`` and ``text`` are read.

    Candidate groups beyond ``BLOCK_SHINGLES`` are cut into blocks by a hash, and every two blocks are
    joined in a task of their own: memory stays bounded and no link is lost.
    """
    bits = min(16, max(8, math.ceil(math.log2(documents.count() / 4000 + 1))))
    texts = documents.select(F.col("doc_id").cast("long"), F.encode(F.coalesce(F.col("text").cast("string"), F.lit("")), "UTF-8").alias("text"))
    parts = texts.mapInArrow(_spread(bits), PARTS[0]).repartition("part").sortWithinPartitions("part")
    chunks = parts.mapInArrow(partial(_shared, bits), PARTS[0]).select("chunk", "part", "refs", "hashes", "counts", "documents").repartition("chunk").sortWithinPartitions("chunk")
    sets = cut_lineage(chunks.mapInArrow(_linkable(percent), SETS[0]))

    classes = sets.filter("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("class_id"))
    once = sets.filter("tokens is not null").dropDuplicates(["digest"]).join(classes, "digest").filter("class_id is not null")
    once = cut_lineage(once.select("class_id", "n_shingles", "tokens", "prefix"))
    met = once.select("class_id", F.explode("prefix").alias("token"))
    first = met.groupBy("token").agg(F.min("class_id").alias("b"))
    groups = components(met.join(first, "token").select(F.col("class_id").alias("a"), "b"))
    candidates = once.drop("prefix").join(groups.withColumnRenamed("node", "class_id"), "class_id", "left").withColumn("root", F.coalesce("root", "class_id"))
    blocks = candidates.groupBy("root").agg(F.ceil(F.sum(F.octet_length("tokens")) / (8 * BLOCK_SHINGLES)).alias("blocks"), F.count("*").alias("documents")).filter("documents > 1")
    own = F.pmod(F.xxhash64("class_id"), F.col("blocks"))
    paired = candidates.join(blocks, "root").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    tasks = paired.select("root", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "class_id", "n_shingles", "tokens")
    links = tasks.repartition("root", "one", "two").sortWithinPartitions("root", "one", "two", "class_id").mapInArrow(_joined(percent), "a long, b long")
    linked = classes.join(components(links).withColumnRenamed("node", "class_id"), "class_id", "left").select("digest", F.coalesce("root", "class_id").alias("component_id"))
    return sets.select("doc_id", "n_shingles", "digest").join(linked, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
