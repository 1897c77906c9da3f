"""Groups of near copies, found by the coordinates that their MinHash signatures share.

A signature has one coordinate for each of 64 hash functions: the least hash of the document's shingles. Two
documents agree in a coordinate with a probability equal to their overlap, so those that overlap by 85% agree in
at least 34 of 64, but for one pair in a billion. Every document is posted under each coordinate and its value.

Collisions are counted in two steps. Merging: a document's rarest postings come first, and of those only so many
that two documents with 34 collisions must meet in one; lists of the same documents are merged once. Skipping:
other lists are not read, as whoever meets looks up the remaining coordinates in the other's signature, and
documents that are known to be connected are passed over. Pairs above the threshold form candidate groups, whose
full sets of shingles then decide.

Large lists and groups are cut into blocks (see ``block_links``), so that no task holds more than two.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapclean.operators.components import components, dealt_anew
from snapclean.llm.shingles import Shingler
from snapclean.session import stored

#: Least overlap of two linked sets, in hundredths of their union.
PERCENT = 85
COORDINATES = 64
#: Linked pairs with fewer matches than the threshold, at most.
MISSED = 1e-9
#: Bytes of signatures, and of shingles, that make up a block.
SIGNATURE_BLOCK, SHINGLE_BLOCK = 1_000_000, 8_000_000
_DRAWN = np.random.default_rng(31).integers(1, 1 << 63, (2, COORDINATES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def least_matches(percent: int) -> int:
    """The match threshold: linked pairs have fewer equal coordinates with a probability under ``MISSED``."""
    p, below = percent / 100, 0.0
    for matches in range(COORDINATES + 1):
        below += math.comb(COORDINATES, matches) * p**matches * (1 - p) ** (COORDINATES - matches)
        if below > MISSED:
            return matches
    return COORDINATES


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The signature of every set (none is empty), one row each, as 32-bit values."""
    values, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    columns = [np.minimum.reduceat((values ^ a) * b, starts) >> np.uint64(32) for a, b in _DRAWN.T]
    return np.stack(columns, axis=1).astype(np.uint32)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shingler, coordinate = Shingler(), np.arange(COORDINATES, dtype=np.int64) << 32
    for batch in batches:
        sets = list(shingler.sets(batch.column(2).to_pylist()))
        some = [i for i, found in enumerate(sets) if len(found)]
        digests, postings = [None] * len(sets), [None] * len(sets)
        at = 0
        while at < len(some):  # together as long as they are short
            upto, held = at + 1, len(sets[some[at]])
            while upto < len(some) and held < 1_000_000:
                held, upto = held + len(sets[some[upto]]), upto + 1
            for i, values in zip(some[at:upto], signatures([sets[i] for i in some[at:upto]]), strict=True):
                digests[i], postings[i] = xxhash.xxh3_128_digest(sets[i].tobytes()), values | coordinate
            at = upto
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array([len(x) for x in sets], pa.int64()), pa.array(digests, pa.binary()), pa.array(postings, pa.list_(pa.int64()))],
            names=["doc_id", "text_key", "n_shingles", "digest", "postings"],
        )


class Signatures:
    """Compares single bytes of the coordinates: equal ones always match, others once in 256 times."""

    def __init__(self, least: int, rows: list[bytes]):
        self.least, self.rows = least, np.frombuffer(b"".join(rows), dtype=np.uint8).reshape(len(rows), -1)

    def linked(self, one: int, others: np.ndarray) -> np.ndarray:
        return (self.rows[others] == self.rows[one]).sum(axis=1) >= self.least


class ShingleSets:
    """Compares whole sets of shingles."""

    def __init__(self, percent: int, rows: list[bytes]):
        self.percent, self.sizes = percent, np.array([len(row) // 8 for row in rows])
        self.ends = np.cumsum(self.sizes)
        self.ids = np.unique(np.frombuffer(b"".join(rows), dtype=np.uint64), return_inverse=True)[1]
        self.seen = np.zeros(len(self.ids), dtype=bool)

    def _ids(self, one: int) -> np.ndarray:
        return self.ids[self.ends[one] - self.sizes[one] : self.ends[one]]

    def linked(self, one: int, others: np.ndarray) -> np.ndarray:
        self.seen[self._ids(one)] = True
        if len(others) == 1:
            shared = np.array([self.seen[self._ids(others[0])].sum()])
        else:
            upto = others[-1] + 1
            shared = np.add.reduceat(self.seen[self.ids[: self.ends[upto - 1]]], self.ends[:upto] - self.sizes[:upto], dtype=np.int64)[others]
        self.seen[self._ids(one)] = False
        return 100 * shared >= self.percent * (self.sizes[one] + self.sizes[others] - shared)


def connect(labels: np.ndarray, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all rows which links connect. Rows with equal ``labels`` are connected already; a
    row is compared with the last row before it first, which spares most comparisons among many copies."""
    found = []
    for one in range(1, len(labels)):
        others = np.flatnonzero(labels[:one] != labels[one])
        for some in (others[-1:], others):
            some = some[labels[some] != labels[one]]
            if len(some):
                for other in some[linked(one, some)]:
                    if labels[other] != labels[one]:
                        found.append((one, int(other)))
                        labels[labels == labels[other]] = labels[one]
    return found


def _linked(compared: Callable[[list[bytes]], Signatures | ShingleSets]):
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrived = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        links = []
        for _, rows in groupby(arrived, key=lambda row: row[:3]):
            nodes, roots, data = zip(*{row[3]: row[3:] for row in rows}.values(), strict=True)
            if len(nodes) > 1:
                labels = np.unique(np.array(roots, dtype=np.int64), return_inverse=True)[1]
                links += [(nodes[i], nodes[j]) for i, j in connect(labels, compared(data).linked)]
            if len(links) >= 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links, strict=True)], names=["a", "b"])
                links = []
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*links, strict=True) if links else ((), ()))], names=["a", "b"])

    return linked


def block_links(rows: DataFrame, compared: Callable[[list[bytes]], Signatures | ShingleSets], block_bytes: int) -> DataFrame:
    """Links (``a``, ``b``) that connect the linked nodes among ``rows`` (``key``, ``node``, ``data``) of each key.

    A key with more than ``block_bytes`` of data is cut into blocks. First every block is compared with the
    first one, which connects nearly all copies of one text however many they are; then only nodes outside
    their key's largest connected part are compared with all others."""

    def joined(tasks: DataFrame) -> DataFrame:
        dealt = tasks.select("key", "one", "two", "node", "root", "data").repartition("key", "one", "two").sortWithinPartitions("key", "one", "two", "node")
        return dealt.mapInArrow(_linked(compared), "a long, b long")

    sizes = rows.groupBy("key").agg(F.count("*").alias("nodes"), F.ceil(F.sum(F.octet_length("data")) / block_bytes).alias("blocks")).filter("nodes > 1")
    large = stored(sizes.filter("blocks > 1").select("key", "blocks"))
    small = dealt_anew(rows, "key").join(dealt_anew(sizes.filter("blocks = 1").select("key"), "key"), "key")
    links = joined(small.select("*", F.lit(0).alias("one"), F.lit(0).alias("two"), F.col("node").alias("root")))
    if large.isEmpty():
        return links

    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    cut = stored(dealt_anew(rows, "key").join(dealt_anew(large, "key"), "key").withColumn("own", own))
    every = F.sequence(F.lit(1).cast("long"), F.col("blocks") - 1)
    with_first = cut.withColumn("two", F.explode(F.when(F.col("own") == 0, every).otherwise(F.array("own"))))
    links = stored(links.unionByName(joined(with_first.select("*", F.lit(0).alias("one"), F.col("node").alias("root")))))
    rooted = cut.join(components(links).withColumnRenamed("node", "child"), F.col("node") == F.col("child"), "left").withColumn("root", F.coalesce("root", "node"))
    largest = rooted.groupBy("key", "root").count().groupBy("key").agg(F.max_by("root", F.struct("count", "root")).alias("main"))
    rooted = stored(dealt_anew(rooted, "key").join(dealt_anew(largest, "key"), "key"))
    outside = rooted.filter("root <> main")
    rest = dealt_anew(outside.groupBy("key").agg(F.ceil(F.sum(F.octet_length("data")) / block_bytes).alias("others")), "key")
    mine = F.pmod(F.xxhash64("node", F.lit(1)), F.col("others"))
    sought = outside.join(rest, "key").withColumn("one", mine).withColumn("two", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    searched = dealt_anew(rooted, "key").join(rest, "key").withColumn("one", F.explode(F.sequence(F.lit(0).cast("long"), F.col("others") - 1))).withColumn("two", F.col("own"))
    return links.unionByName(joined(sought.select(*rows.columns, "root", "one", "two").unionByName(searched.select(*rows.columns, "root", "one", "two"))))


def near_groups(documents: DataFrame, percent: int = PERCENT, signature_block: int = SIGNATURE_BLOCK, shingle_block: int = SHINGLE_BLOCK) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``n_shingles`` (distinct shingles of five words, A-Z lower-cased),
    ``component_id``, the smallest ``doc_id`` that it reaches by links, and ``kept``, whether that is its own.
    Two documents link if their shingles' intersection is at least ``percent`` hundredths of the union.

    A text with fewer words is one shingle. A null text or one without words has none and links with nothing.
    Rows without a ``doc_id`` get a null component, and are not kept, unless others with an id are linked with
    them; repeated rows fall together; no rows give no rows. Only ``doc_id`` and ``text`` are read.
    """
    least = least_matches(percent)
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    texts = documents.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    signed = stored(texts.mapInArrow(_signed, "doc_id long, text_key long, n_shingles long, digest binary, postings array<long>"), "signatures")

    # One node for each distinct set, with a row to read its text from again.
    held_by = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("row")
    nodes = signed.filter("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("class_id"), held_by, F.first("postings").alias("postings"))
    nodes = stored(nodes.select(F.monotonically_increasing_id().alias("node"), "digest", "class_id", "row.doc_id", "row.text_key", "postings"), "nodes")

    posted = nodes.select("node", F.explode("postings").alias("posting"))
    shared = posted.groupBy("posting").count().filter("count > 1")
    rarest = F.sort_array(F.collect_list(F.struct("count", "posting"))).alias("rarest")
    met = dealt_anew(posted, "posting").join(dealt_anew(shared, "posting"), "posting").groupBy("node").agg(rarest).filter(F.size("rarest") >= least)
    prefix = F.slice("rarest.posting", 1, F.size("rarest") - least + 1)
    lists = stored(met.select("node", F.explode(prefix).alias("key")))
    hashed = F.xxhash64("node")
    members = [F.count("*").alias("n"), F.min("node"), F.max("node"), F.bit_xor(hashed), F.sum(F.shiftright(hashed, 20))]
    distinct = lists.groupBy("key").agg(*members).filter("n > 1")
    distinct = distinct.groupBy(*distinct.columns[1:]).agg(F.min("key").alias("key")).select("key")
    single_bytes = F.to_binary(F.array_join(F.transform("postings", lambda p: F.lpad(F.hex(p.bitwiseAND(255)), 2, "0")), ""), F.lit("hex"))
    merged = dealt_anew(lists, "key").join(dealt_anew(distinct, "key"), "key").join(nodes.select("node", single_bytes.alias("data")), "node")
    groups = components(block_links(stored(merged), lambda rows: Signatures(least, rows), signature_block))

    groups = stored(groups.unionByName(groups.select(F.col("root").alias("node"), "root").distinct()))
    wanted = nodes.join(groups, "node").select("node", F.col("root").alias("key"), F.col("doc_id").alias("held_by"), F.col("text_key").alias("held_key"))
    found = texts.join(wanted, (F.col("text_key") == F.col("held_key")) & F.col("doc_id").eqNullSafe(F.col("held_by")))

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            sets = [x.tobytes() for x in shingler.sets(batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(sets, pa.binary())], names=["key", "node", "data"])

    whole = stored(found.select("key", "node", "text").mapInArrow(shingled, "key long, node long, data binary"))
    linked = components(block_links(whole, lambda rows: ShingleSets(percent, rows), shingle_block))

    rooted = nodes.select("node", "digest", "class_id").join(linked, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = rooted.groupBy("root").agg(F.min("class_id").alias("component_id"))
    named = dealt_anew(rooted, "root").join(dealt_anew(smallest, "root"), "root").select("digest", "component_id")
    rows = signed.select("doc_id", "n_shingles", "digest").join(named, "digest", "left")
    component = F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return rows.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
