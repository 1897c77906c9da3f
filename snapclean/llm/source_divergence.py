"""How the words of each source differ from those of its language and of other sources.

Term frequencies come from an index that is built in one pass. A task counts the terms of its documents in
memory; when the block is full it leaves as a run sorted by term, cut into one chunk for each hash shard.
Spark brings a shard's chunks together in the order of their first terms, and a heap merges them while they
arrive, so that a task only holds the chunks that overlap at the current term. A word in every document costs
one posting per block and source, never one per document.

Two sources are then compared over all terms without listing the terms that neither has: the value for absent
terms is known in advance, and only terms that occur add corrections to it.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush, heapreplace
from itertools import chain, groupby
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from snapclean.session import cut_lineage

#: Postings that a task counts in memory before they leave as a sorted run.
BLOCK_POSTINGS = 400_000
SCALE = 1_000_000_000
#: Letters are lower-cased, other ASCII separates terms, bytes of other characters stay.
TERM_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
#: A chunk's terms, which hold no space, are joined by spaces; ``postings`` has three rows of numbers: which of
#: ``sources``, how often, and in how many documents.
CHUNKS = pa.schema([("shard", pa.int32()), ("lang", pa.string()), ("first", pa.binary()), ("terms", pa.binary()), ("sources", pa.list_(pa.string())), ("postings", pa.binary())])
FREQUENCIES = pa.schema([("lang", pa.string()), ("term", pa.string()), ("sources", pa.list_(pa.string())), ("counts", pa.list_(pa.int64()))])


def terms_of(text: bytes) -> list[bytes]:
    """Runs of letters and non-ASCII characters of a UTF-8 text, with A-Z lower-cased."""
    return text.translate(TERM_BYTES).split()


def _sorted_runs(shards: int, block: int):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, documents = defaultdict(Counter), defaultdict(Counter)

        def run() -> pa.RecordBatch:
            chunks, names = defaultdict(list), sorted({source for _, source in counts})
            for (lang, source), found in counts.items():
                holding, number = documents[lang, source], names.index(source)
                for term, n in found.items():
                    chunks[crc32(term) % shards, lang].append((term, number, n, holding[term]))
            counts.clear()
            documents.clear()
            rows = []
            for (shard, lang), postings in chunks.items():
                postings.sort()
                terms, *numbers = zip(*postings, strict=True)
                numbers = np.array(numbers, dtype=np.int64)
                used, numbers[0] = np.unique(numbers[0], return_inverse=True)
                rows.append((shard, lang, terms[0], b" ".join(terms), [names[i] for i in used], numbers.tobytes()))
            return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), CHUNKS, strict=True)], schema=CHUNKS)

        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                words = terms_of(text)
                if words:
                    counts[lang, source].update(words)
                    documents[lang, source].update(set(words))
                    if sum(map(len, counts.values())) >= block:
                        yield run()
        if counts:
            yield run()

    return runs


def merged(chunks: Iterable[tuple], least_documents: int) -> Iterator[tuple[bytes, dict[str, int]]]:
    """Terms in order, with their counts by source, that at least ``least_documents`` documents hold. A chunk
    has parallel lists of terms, sources, counts and documents; it is sorted, and chunks arrive in the order of
    their first terms."""
    heap: list[tuple] = []
    term, documents, held = None, 0, []

    def by_source() -> dict[str, int]:
        sums = Counter()
        for (_, sources, counts, _), at in held:
            sums[sources[at]] += counts[at]
        return dict(sums)

    for number, chunk in enumerate(chain(chunks, [None])):
        while heap and (chunk is None or heap[0][0] < chunk[0][0]):
            smallest, of, at, postings = heap[0]
            following = at + 1
            if following < len(postings[0]):
                heapreplace(heap, (postings[0][following], of, following, postings))
            else:
                heappop(heap)
            if smallest == term:
                documents += postings[3][at]
                held.append((postings, at))
            else:
                if documents >= least_documents:
                    yield term, by_source()
                term, documents, held = smallest, postings[3][at], [(postings, at)]
        if chunk is not None:
            heappush(heap, (chunk[0][0], number, 0, chunk))
    if held and documents >= least_documents:
        yield term, by_source()


def _lists(terms: bytes, sources: list[str], postings: bytes) -> tuple[list, list, list, list]:
    """A chunk as parallel lists."""
    of, counts, documents = np.frombuffer(postings, dtype=np.int64).reshape(3, -1).tolist()
    return terms.split(b" "), [sources[i] for i in of], counts, documents


def _frequencies(least_documents: int):
    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [()] * len(FREQUENCIES)
            return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(columns, FREQUENCIES, strict=True)], schema=FREQUENCIES)

        arrived = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        rows = []
        for (_, lang), chunks in groupby(arrived, key=lambda row: row[:2]):
            for term, counts in merged((_lists(*row[3:]) for row in chunks), least_documents):
                rows.append((lang, term.decode(), list(counts), list(counts.values())))
                if len(rows) == 4096:
                    yield out(rows)
                    rows = []
        yield out(rows)

    return frequencies


def term_frequencies(documents: DataFrame, least_documents: int = 10, block: int = BLOCK_POSTINGS) -> DataFrame:
    """``lang``, ``term``, ``sources`` and ``counts`` (parallel arrays) of every term that at least
    ``least_documents`` documents of the language hold. Null columns count as empty."""
    shards = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    empty = F.lit("")
    texts = documents.select(*[F.coalesce(F.col(c).cast("string"), empty).alias(c) for c in ("lang", "source")], F.coalesce(F.col("text").cast("string"), empty).cast("binary").alias("text"))
    chunks = texts.mapInArrow(_sorted_runs(shards, block), "shard int, lang string, first binary, terms binary, sources array<string>, postings binary")
    return chunks.repartition("shard").sortWithinPartitions("shard", "lang", "first").mapInArrow(
        _frequencies(least_documents), "lang string, term string, sources array<string>, counts array<bigint>"
    )


def _share(count: str, total: str) -> Column:
    """A term's smoothed share in billionths, 1 + floor(10^9 (count + 2) / (total + 2 n_terms)), exactly."""
    scaled = f"CAST({SCALE} AS DECIMAL(10,0)) * CAST({count} + 2 AS DECIMAL(20,0))"
    return F.expr(f"1 + ({scaled}) div nullif(CAST({total} + 2 * n_terms AS DECIMAL(20,0)), 0)")


def _distance(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) div ({p} + {q}))"


def divergence(documents: DataFrame, least_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """Per group (``lang`` and ``source``) of ``documents``, as rows of ``part``, ``item``, ``value`` and ``rank``:

    * ``pair``: every other source of the language, by how much its term shares differ from the group's;
    * ``term``: the ``top_terms`` terms that the group uses more than its language does, by how much.

    Terms are those in at least ``least_documents`` documents of the language. Shares p and q are smoothed and
    counted in billionths; they differ by floor((p - q)^2 / (p + q)), for a pair summed over all terms. Ranks
    start at 1; of equal values the smaller item comes first.

    Null ``text``, ``lang`` and ``source`` count as empty; repeated rows count again; a group without terms has
    its ``pair`` rows all the same, and no rows give no rows. Other columns are not read. Whole texts count, and
    all sums are exact.
    """
    frequencies = cut_lineage(term_frequencies(documents, least_documents))
    empty = F.lit("")
    groups = documents.select(*[F.coalesce(F.col(c).cast("string"), empty).alias(c) for c in ("lang", "source")]).distinct()
    used = frequencies.select("lang", "term", F.expr("aggregate(counts, 0L, (a, b) -> a + b)").alias("n"), F.explode(F.arrays_zip("sources", "counts")).alias("of"))
    used = used.select("lang", "term", "n", F.col("of.sources").alias("source"), F.col("of.counts").alias("count"))
    langs = frequencies.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum(F.expr("aggregate(counts, 0L, (a, b) -> a + b)")).alias("lang_total"))
    totals = groups.join(used.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left").join(langs, "lang", "left")
    totals = totals.fillna(0, ["total", "n_terms", "lang_total"]).withColumn("absent", _share("0", "total"))
    groups = cut_lineage(totals)

    shares = used.join(groups, ["lang", "source"]).select("lang", "term", "source", "absent", _share("count", "total").alias("p"), _share("n", "lang_total").alias("q"))
    typical = shares.filter("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr(_distance("p", "q")).alias("value"))

    # Unordered pairs: all terms as if absent from both, then corrections for terms in one, and in both.
    other = groups.select("lang", F.col("source").alias("other"), F.col("absent").alias("other_absent"))
    ordered = [F.least("source", "other").alias("a"), F.greatest("source", "other").alias("b")]
    neither = groups.join(other, "lang").filter("source < other").select(
        "lang", *ordered, F.expr(f"coalesce(n_terms * {_distance('absent', 'other_absent')}, 0)").alias("value")
    )
    alike = shares.groupBy("lang", "source", "absent", "p").agg(F.count("*").alias("n"))
    one = alike.join(other, "lang").filter("source <> other").select(
        "lang", *ordered, F.expr(f"n * ({_distance('p', 'other_absent')} - {_distance('absent', 'other_absent')})").alias("value")
    )
    by_term = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "absent")).alias("users"))
    met = by_term.select("lang", "users", F.explode("users").alias("x")).select("lang", "x", F.explode("users").alias("y")).filter("x.source < y.source")
    both = met.select("lang", F.col("x.source").alias("a"), F.col("y.source").alias("b"), F.expr(
        f"{_distance('x.p', 'y.p')} - {_distance('x.p', 'y.absent')} - {_distance('x.absent', 'y.p')} + {_distance('x.absent', 'y.absent')}"
    ).alias("value"))
    sums = neither.unionByName(one).unionByName(both).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    ends = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item")))).alias("ends")
    pairs = sums.select("lang", "value", ends).select("lang", "ends.source", F.lit("pair").alias("part"), "ends.item", "value")

    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(order))
    return ranked(pairs).unionByName(ranked(typical).filter(F.col("rank") <= top_terms))
