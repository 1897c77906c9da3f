"""Exact deduplication of texts with compressed radix (Patricia) tries.

Texts are equal if their bytes are, after lower-casing A-Z. Each task first puts the texts it reads
into a trie of its own, so that copies meet before anything is shuffled: a text leaves a task once,
however many rows hold it. Texts then go to partitions by length and content hash, arrive there sorted,
and full byte strings are inserted into a trie per length and hash, whose terminal node holds the id
that stays. Decisions rest on whole texts, never on a hash alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapclean.session import cut_lineage

#: Bytes of text a task's trie may hold before its heaviest subtree leaves for the shuffle.
HELD_BYTES = 64 << 20


class Node:
    __slots__ = ("label", "children", "value")

    def __init__(self, label: bytes, value=None):
        self.label, self.value = label, value
        self.children: dict[int, Node] = {}


def common(a: bytes, b: bytes) -> int:
    """Length of the common prefix, by bisection over slices."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


class Trie:
    """A compressed trie over byte strings; each terminal node has a value."""

    def __init__(self):
        self.root, self.bytes = Node(b""), 0

    def node(self, key: bytes) -> Node:
        """The terminal node of ``key``, made if it is missing (its value is then None)."""
        node, at = self.root, 0
        while at < len(key):
            child = node.children.get(key[at])
            if child is None:
                self.bytes += len(key) - at
                child = node.children[key[at]] = Node(key[at:])
                return child
            if not key.startswith(child.label, at):
                same = common(child.label, key[at : at + len(child.label)])
                upper = Node(child.label[:same])
                child.label = child.label[same:]
                upper.children[child.label[0]] = child
                node.children[key[at]] = child = upper
            node, at = child, at + len(child.label)
        return node

    @staticmethod
    def walk(node: Node, before: bytes = b"") -> Iterator[tuple[bytes, object]]:
        """Keys and values below ``node``."""
        waiting = [(node, before)]
        while waiting:
            node, before = waiting.pop()
            key = before + node.label
            if node.value is not None:
                yield key, node.value
            waiting.extend((child, key) for child in node.children.values())

    def spill(self) -> Iterator[tuple[bytes, object]]:
        """Remove the heaviest subtree below the root and return its keys and values."""
        weigh = lambda node: sum(len(key) for key, _ in self.walk(node))
        first = max(self.root.children, key=lambda b: weigh(self.root.children[b]))
        gone = self.root.children.pop(first)
        self.bytes = sum(weigh(node) for node in self.root.children.values())
        return self.walk(gone)


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal texts of one task as one row: its greatest id, all its ids, and the text."""
    trie = Trie()

    def out(found: Iterator[tuple[bytes, list]]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for text, ids in found:
            ids = sorted((i for i in ids if i is not None), reverse=True) + [None] * ids.count(None)
            rows.append((len(text), xxhash.xxh3_64_intdigest(text) - (1 << 63), ids[0], ids, text))
            held += len(text)
            if held > 4 << 20:
                yield as_batch(rows)
                rows, held = [], 0
        if rows:
            yield as_batch(rows)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary())
        names = ["length", "hash", "keep_id", "ids", "text"]
        return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            node = trie.node(text.lower())  # of bytes: A-Z only
            if node.value is None:
                node.value = []
            node.value.append(doc_id)
            if trie.bytes > HELD_BYTES:
                yield from out(trie.spill())
    yield from out(trie.walk(trie.root))


def _owned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by length, hash and falling id: the first of a text brings the id that stays."""
    run, trie = None, Trie()
    for batch in batches:
        length, hashed, owner, ids, text = (column.to_pylist() for column in batch.columns)
        keep, digest, first = [], [], []
        for key, own, whole in zip(zip(length, hashed, strict=True), owner, text, strict=True):
            if key != run:
                run, trie = key, Trie()
            node = trie.node(whole)
            first.append(node.value is None)
            if node.value is None:
                node.value = (own, hashlib.sha256(whole).digest())
            keep.append(node.value[0])
            digest.append(node.value[1])
        yield pa.RecordBatch.from_arrays(
            [batch.column(3), pa.array(keep, pa.int64()), pa.array(digest, pa.binary()), pa.array(first, pa.bool_())],
            names=["ids", "keep_id", "digest", "first"],
        )


def exact_groups(documents: DataFrame) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``keep_id`` (the greatest id of those with its text),
    ``group_size``, ``kept`` and ``text_sha256`` (hex, of the text with A-Z lower-cased).

    A null text counts as empty, a null id as smaller than any other. Of rows that repeat the id that
    stays, one is kept. No rows give no rows; only ``doc_id`` and ``text`` are read.

    However many rows share a text, at most one row per task and text is shuffled with it. Sizes are
    summed over those rows and joined back, which splits a skewed text's rows if need be.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.encode(F.coalesce(F.col("text").cast("string"), F.lit("")), "UTF-8").alias("text"))
    met = texts.mapInArrow(_met, "length long, hash long, keep_id long, ids array<long>, text binary")
    sorted_texts = met.repartition("length", "hash").sortWithinPartitions("length", "hash", F.col("keep_id").desc_nulls_last())
    owned = cut_lineage(sorted_texts.mapInArrow(_owned, "ids array<long>, keep_id long, digest binary, first boolean"))
    sizes = owned.groupBy("digest").agg(F.sum(F.size("ids")).cast("long").alias("group_size"))
    return owned.join(sizes, "digest").select("*", F.posexplode("ids").alias("at", "doc_id")).select(
        "doc_id", "keep_id", "group_size", (F.col("first") & (F.col("at") == 0)).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )
