"""Exact top-k BM25 search over an inverted index in shards.

The index is a table: one row per shard and term with the term's postings, and one row per shard with
its documents. Statistics come from the whole index, so scores mean the same in every shard, and the
best of all shards' best are the best of all. Every posting of a query's terms is scored, as array sums:
with whole texts as queries, nearly every block of documents could hold a result by its bounds, so
looking for blocks to skip costs more than it saves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapclean.llm.shingles import NOT_ALPHANUMERIC, TOGETHER, Shingler
from snapclean.session import cut_lineage, work_dir

#: BM25's saturation of counts in documents, its length correction, and its saturation in queries.
K1, B, K3 = 1.2, 0.75, 8.0
#: Words, and documents, of one shard at most (a longer text is a shard by itself).
SHARD_WORDS, SHARD_DOCUMENTS = 8_000_000, 60_000
#: What a row sent to a search task holds, in the order in which the task reads them.
DOCUMENTS, POSTINGS, QUERIES = 0, 1, 2
POSTING = np.dtype([("ref", "<u2"), ("count", "<u4")])
DOCUMENT = np.dtype([("id", "<i8"), ("words", "<i8")])
SCHEMA = "shard long, term long, documents long, words long, entries binary"


def _binaries(data: np.ndarray, firsts: np.ndarray) -> pa.Array:
    """Stretches of an array, each from one of ``firsts`` to the next, as binary values."""
    offsets = (np.append(firsts, len(data)) * data.dtype.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(firsts), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data.tobytes())])


def _terms(shingler: Shingler, texts: list[bytes]) -> Iterator[np.ndarray]:
    """The terms of each text: runs of letters, digits and all characters beyond ASCII."""
    at = 0
    while at < len(texts):
        upto, size = at + 1, len(texts[at])
        while upto < len(texts) and size + len(texts[upto]) < TOGETHER // 2:
            size += len(texts[upto]) + 1
            upto += 1
        hashes, firsts = shingler.words(texts[at:upto])
        for first, end in zip(firsts[:-1], firsts[1:], strict=True):
            yield hashes[first:end]
        at = upto


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shingler, shard = Shingler(NOT_ALPHANUMERIC), TaskContext.get().partitionId() << 32
    documents, terms, held = [], [], 0

    def out() -> pa.RecordBatch:
        sizes = np.array([len(t) for t in terms])
        words, refs = np.concatenate(terms), np.repeat(np.arange(len(terms), dtype=np.uint16), sizes)
        terms.clear()
        order = np.argsort(words, kind="stable")  # by term, then document
        words, refs = words[order], refs[order]
        new = np.ones(len(words), dtype=bool)
        new[1:] = (words[1:] != words[:-1]) | (refs[1:] != refs[:-1])
        at = np.flatnonzero(new)
        postings = np.zeros(len(at), dtype=POSTING)
        postings["ref"], postings["count"] = refs[at], np.diff(at, append=len(words))
        words = words[at].view(np.int64)
        firsts = np.flatnonzero(np.diff(words, prepend=~words[:1]))
        held_by = np.diff(firsts, append=len(at))
        table = np.zeros(len(documents), dtype=DOCUMENT)
        table["id"], table["words"] = documents, sizes
        entries = pa.concat_arrays([pa.array([table.tobytes()], pa.binary()), _binaries(postings, firsts)])
        count = len(firsts)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.full(count + 1, shard)),
                pa.array(np.append(0, words[firsts]), mask=np.arange(count + 1) == 0),
                pa.array(np.append(len(documents), held_by).astype(np.int64)),
                pa.array(np.append(sizes.sum(), np.zeros(count)).astype(np.int64)),
                entries,
            ],
            names=["shard", "term", "documents", "words", "entries"],
        )

    for batch in batches:
        for doc_id, found in zip(batch.column(0).to_pylist(), _terms(shingler, batch.column(1).to_pylist()), strict=True):
            if documents and (held + len(found) > SHARD_WORDS or len(documents) == SHARD_DOCUMENTS):
                yield out()
                documents, terms, held, shard = [], [], 0, shard + 1
            documents.append(doc_id)
            terms.append(found)
            held += len(found)
    if documents:
        yield out()


def _texts(documents: DataFrame) -> DataFrame:
    text = F.encode(F.coalesce(F.col("text").cast("string"), F.lit("")), "UTF-8").alias("text")
    return documents.select(F.col("doc_id").cast("long"), text).filter("doc_id is not null")


def write_index(documents: DataFrame, path: str) -> DataFrame:
    """Index every document with an id at ``path`` and return the index."""
    _texts(documents).mapInArrow(_indexed, SCHEMA).write.parquet(path)
    return documents.sparkSession.read.schema(SCHEMA).parquet(path)


def query_terms(queries: DataFrame) -> DataFrame:
    """``query_id``, ``term`` and ``count`` of every term in the whole text of every query document."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(NOT_ALPHANUMERIC)
        for batch in batches:
            found = [np.unique(t.view(np.int64), return_counts=True) for t in _terms(shingler, batch.column(1).to_pylist())]
            ids = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), [len(t) for t, _ in found])
            joined = [np.concatenate([*(f[i] for f in found), np.zeros(0, np.int64)]) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *map(pa.array, joined)], names=["query_id", "term", "count"])

    return _texts(queries).mapInArrow(counted, "query_id long, term long, count long")


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` greatest scores above 0; of equal scores, those with the smaller ids."""
    least = np.partition(scores, len(scores) - k)[len(scores) - k] if len(scores) > k else 0.0
    places = np.flatnonzero((scores >= least) & (scores > 0))
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


class Part:
    """The postings of one or more shards, joined term by term, with each posting's score before the
    term's weight. Documents come first, then postings by term."""

    def __init__(self, average: float):
        self.average = average
        self.shards: list[int] = []
        self.tables: list[np.ndarray] = []
        self.chunks: list[tuple[np.ndarray, ...]] = []
        self.ids = np.zeros(0, np.int64)

    def add_documents(self, shards: list[int], entries: list[bytes]) -> None:
        self.shards += shards
        self.tables += [np.frombuffer(e, dtype=DOCUMENT) for e in entries]

    def _lay_out(self) -> None:
        table = np.concatenate(self.tables)
        self.ids, self.norms = table["id"], K1 * (1 - B + B * table["words"] / self.average)
        self.order = np.argsort(self.shards)
        self.sorted_shards = np.array(self.shards)[self.order]
        self.bases = np.cumsum([0, *map(len, self.tables)])[:-1][self.order]

    def add_postings(self, shards: np.ndarray, terms: np.ndarray, entries: pa.Array) -> None:
        if not len(self.ids):
            self._lay_out()
        postings = np.frombuffer(b"".join(entries.to_pylist()), dtype=POSTING)
        sizes = pc.binary_length(entries).to_numpy(zero_copy_only=False) // POSTING.itemsize
        refs = postings["ref"] + np.repeat(self.bases[np.searchsorted(self.sorted_shards, shards)], sizes)
        counts = postings["count"].astype(np.float64)
        self.chunks.append((terms, sizes, refs, counts * (K1 + 1) / (counts + self.norms[refs])))

    def close(self) -> None:
        """Call once after the last postings."""
        terms, sizes, refs, scores = zip(*self.chunks, strict=True)
        self.chunks = []
        self.refs = np.concatenate(refs)
        del refs
        self.scores = np.concatenate(scores)
        del scores
        terms, ends = np.concatenate(terms), np.cumsum(np.concatenate(sizes))
        last = np.flatnonzero(np.append(terms[1:] != terms[:-1], True))
        self.terms, self.ends = terms[last], ends[last]
        self.firsts = np.append(0, self.ends[:-1])

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents. Every posting of every term counts."""
        places = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        held = self.terms[places] == terms
        places, total = places[held], np.zeros(len(self.ids))
        for first, end, weight in zip(self.firsts[places].tolist(), self.ends[places].tolist(), weights[held].tolist(), strict=True):
            np.add.at(total, self.refs[first:end], self.scores[first:end] * weight)
        found = _best(total, self.ids, k)
        return self.ids[found], total[found]


def _searched(k: int, average: float):
    """Rows sorted by part: first its shards' documents, then their postings by term, then all queries."""

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, part, closed = None, None, False
        for batch in batches:
            parts = batch.column(0).to_numpy(zero_copy_only=False)
            kinds = batch.column(1).to_numpy(zero_copy_only=False)
            edges = np.flatnonzero(np.append(True, (parts[1:] != parts[:-1]) | (kinds[1:] != kinds[:-1]))) if len(parts) else []
            found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
            for first, end in zip(edges, [*edges[1:], len(parts)], strict=True):
                rows = batch.slice(first, end - first)
                keys, terms = (rows.column(i).to_numpy(zero_copy_only=False) for i in (2, 3))
                if parts[first] != at:
                    at, part, closed = parts[first], Part(average), False
                if kinds[first] == DOCUMENTS:
                    part.add_documents(keys.tolist(), rows.column(4).to_pylist())
                elif kinds[first] == POSTINGS:
                    part.add_postings(keys, terms, rows.column(4))
                elif closed or part.chunks:
                    if not closed:
                        part.close()
                        closed = True
                    for i, query in enumerate(keys.tolist()):
                        ids, scores = part.search(*(rows.column(c)[i].values.to_numpy(zero_copy_only=False) for c in (5, 6)), k)
                        found.append((np.full(len(ids), query), ids, scores))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], names=["query_id", "doc_id", "score"])

    return searched


def sent_rows(index: DataFrame, weighed: DataFrame, placed: DataFrame) -> DataFrame:
    """What the search tasks read, dealt and sorted by ``part``: its shards' documents, their postings by term,
    and all queries.

    Rows that are no queries have empty lists, not nulls. Arrow measures a batch after every row, and for that
    it goes through all nulls at the end of a list column again: the time would grow with the square of a batch."""
    none = lambda kind: F.lit(None).cast(kind)
    empty = lambda kind: F.array().cast(f"array<{kind}>")
    kind = F.when(F.col("term").isNull(), DOCUMENTS).otherwise(POSTINGS).alias("kind")
    held = index.join(F.broadcast(placed), "shard").select("part", kind, F.col("shard").alias("key"), "term", "entries", empty("long").alias("terms"), empty("double").alias("weights"))
    asking = weighed.join(F.broadcast(placed.select("part").distinct())).select("part", F.lit(QUERIES).alias("kind"), F.col("query_id").alias("key"), none("long").alias("term"), none("binary").alias("entries"), F.col("terms.term").alias("terms"), F.col("terms.weight").alias("weights"))
    return held.unionByName(asking).repartition("part").sortWithinPartitions("part", "kind", "term", "key")


def similar_documents(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For every row of ``queries`` (documents themselves) its ``k`` best documents by BM25:
    ``query_id``, ``rank`` (from 1), ``doc_id`` and ``score``. A document also finds itself.

    A query is every term of its whole text, weighing its saturated count times the inverse document
    frequency. Equal scores rank by ``doc_id``. Null or empty texts are indexed without terms and find
    nothing; rows without an id are left out; a repeated row is a result of its own. Only ``doc_id``
    and ``text`` are read.

    Neighbouring shards are searched together, in parts of about ``SHARD_WORDS`` words, so that small
    shards do not multiply the queries sent. Postings are sent once, queries once per part.
    """
    spark = documents.sparkSession
    index = write_index(documents, work_dir(spark, "search-index"))
    tables = index.filter("term is null")
    total = tables.agg(F.sum("documents").alias("documents"), F.sum("words").alias("words")).first()
    size, words = total.documents or 0, total.words or 0
    parts = max(spark.sparkContext.defaultParallelism, words // SHARD_WORDS + 1)

    asked = cut_lineage(query_terms(queries.dropDuplicates(["doc_id"])))
    frequency = index.filter("term is not null").select("term", "documents").join(asked.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("documents").alias("df"))
    weight = (K3 + 1) * F.col("count") / (K3 + F.col("count")) * F.log(1 + (size - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weighed = asked.join(frequency, "term").groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct("term", weight.alias("weight")))).alias("terms"))
    before = F.sum("words").over(Window.orderBy("shard")) - F.col("words")
    placed = cut_lineage(tables.select("shard", "words").select("shard", F.floor(before * parts / max(words, 1)).cast("long").alias("part")))

    together = sent_rows(index, weighed, placed)
    found = together.mapInArrow(_searched(k, (words / (size or 1)) or 1.0), "query_id long, doc_id long, score double")
    ranked = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
