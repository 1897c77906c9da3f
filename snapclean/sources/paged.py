"""Paginated API source: follows ``next`` links on the executors.

``spark.read.format("paged_api")`` reads one or more link chains. Each chain (one start link) is
one input partition, so chains are fetched in parallel by the executors while each chain is
walked in order, as a ``next`` chain must be. Where pages are numbered, the option ``page_parameter`` names the
query parameter with the number: a chain is then cut into ranges of ``pages_per_task`` pages (50), which are
fetched side by side and must join up without a gap. Rows are ``(start, page, url, body)``: the start
link, the 1-based page number, the link fetched and the response text.

A chain ends where ``next`` is null, empty or absent. An HTTP error, a body that is not a JSON
object, a missing ``results`` list or a link that loops back fails the read, so a partial chain
is never returned. Transports: ``http`` (default; standard library, with a timeout) and
``file``, which serves each link from ``<base>/<quoted link>`` - useful for replaying captured
pages.
"""

from __future__ import annotations

import json
import os
import sys
import urllib.parse
import urllib.request
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from snapclean.functions.pages import as_object, keep_last_of_repeated_keys, parse_body, result_texts
from snapclean.operators.pages import exploded_records
from snapclean.session import cut_lineage

SCHEMA = "start string, page int, url string, body string"


class ChainPartition(InputPartition):
    """Pages of the chain that begins at ``start``: from link ``url``, its page number ``first``, to the page
    before link ``end``, or to the end of the chain."""

    def __init__(self, start: str, url: str, first: int = 1, end: str | None = None):
        super().__init__(start)
        self.start, self.url, self.first, self.end = start, url, first, end


def numbered_link(url: str, parameter: str, number: int) -> str:
    """``url`` with the query parameter ``parameter`` set to ``number``."""
    parts = urllib.parse.urlsplit(url)
    query = [(k, str(number) if k == parameter else v) for k, v in urllib.parse.parse_qsl(parts.query, keep_blank_values=True)]
    return urllib.parse.urlunsplit(parts._replace(query=urllib.parse.urlencode(query)))


def page_ranges(start: str, first_page: dict, parameter: str, pages_per_task: int) -> list[ChainPartition]:
    """The chain at ``start`` in ranges of ``pages_per_task`` numbered pages, planned from its first page: the
    records announced and those on it give the number of pages. A chain whose first link onwards is not page 2
    by ``parameter`` stays whole. The last range goes on to the end, however many pages have been added."""
    following, results, count = first_page.get("next"), first_page.get("results"), first_page.get("count")
    planned = isinstance(following, str) and isinstance(results, list) and results and isinstance(count, int)
    if not planned or not following or numbered_link(following, parameter, 2) != following or numbered_link(following, parameter, 3) == following:
        return [ChainPartition(start, start)]
    firsts = range(1, -(-count // len(results)) + 1, pages_per_task) or [1]
    links = [start, *(numbered_link(following, parameter, first) for first in firsts[1:]), None]
    return [ChainPartition(start, url, first, end) for url, first, end in zip(links, firsts, links[1:])]


def link_file(base: str, url: str) -> str:
    """Where the ``file`` transport keeps the body of ``url``."""
    return os.path.join(base, urllib.parse.quote(url, safe="") + ".json")


def _fetch(url: str, options: dict) -> str:
    transport = options.get("transport", "http")
    if transport == "file":
        path = link_file(options["base"], url)
        if not os.path.exists(path):
            raise RuntimeError(f"HTTP 404 for {url}")
        with open(path, encoding="utf-8") as fh:
            return fh.read()
    if urllib.parse.urlsplit(url).scheme.lower() not in ("http", "https"):
        raise RuntimeError(f"not a web link: {url}")
    timeout = float(options.get("timeout", "30"))
    with urllib.request.urlopen(url, timeout=timeout) as resp:
        if resp.status >= 400:
            raise RuntimeError(f"HTTP {resp.status} for {url}")
        return resp.read().decode("utf-8")


def _decoded(url: str, options: dict) -> tuple[str, dict]:
    """The page at ``url`` as text and decoded; fails unless it is an object with a results list."""
    body = _fetch(url, options)
    try:
        doc = json.loads(body)
    except ValueError as e:
        raise RuntimeError(f"bad JSON at {url}") from e
    if not isinstance(doc, dict) or not isinstance(doc.get("results"), list):
        raise RuntimeError(f"no results list at {url}")
    return body, doc


class PagedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.starts = json.loads(self.options["starts"])

    def partitions(self):
        parameter = self.options.get("page_parameter")
        if not parameter:
            return [ChainPartition(start, start) for start in self.starts]
        per_task = int(self.options.get("pages_per_task", "50"))
        with ThreadPoolExecutor(max_workers=16) as pool:
            firsts = pool.map(lambda start: _decoded(start, self.options)[1], self.starts)
            return [part for start, page in zip(self.starts, firsts) for part in page_ranges(start, page, parameter, per_task)]

    def read(self, partition: ChainPartition) -> Iterator[tuple]:
        url, seen = partition.url, set()
        while url and url != partition.end:
            if url in seen:
                raise RuntimeError(f"page chain from {partition.start} loops back to {url}")
            seen.add(url)
            body, doc = _decoded(url, self.options)
            yield (partition.start, partition.first + len(seen) - 1, url, body)
            nxt = doc.get("next")
            url = nxt if isinstance(nxt, str) and nxt else None
        if url != partition.end:
            raise RuntimeError(f"page chain from {partition.start} ends before {partition.end}")


class PagedApiDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedReader(self.options)


# Shipped by value, so executors need not have this package installed to run the reader.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_pages(spark: SparkSession, starts: list[str], **options: str) -> DataFrame:
    """Pages of every chain in ``starts``, fetched on the executors."""
    spark.dataSource.register(PagedApiDataSource)
    reader = spark.read.format("paged_api").option("starts", json.dumps(list(starts)))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def page_records(pages: DataFrame) -> DataFrame:
    """Records of fetched pages in chain then array order: ``start``, ``seq`` (1-based), ``record`` (JSON
    text). A page that was fetched but does not decode fails the read, so that a chain never lands
    without some of its records.

    Records are numbered by the counts of the pages before theirs, so only one small row per page is
    brought together for each chain.
    """
    keep_last_of_repeated_keys(pages.sparkSession)
    results = F.try_variant_get(as_object(parse_body(F.col("body")))["results"], "$", "array<variant>")
    failure = F.raise_error(F.concat(F.lit("page does not decode: "), F.col("url"))).cast("array<variant>")
    decoded = pages.select("start", "page", F.coalesce(results, failure).alias("results"), result_texts(F.col("body")).alias("texts"))
    decoded = cut_lineage(exploded_records(decoded, "start", "page"))
    before = Window.partitionBy("start").orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    offsets = decoded.groupBy("start", "page").count().select("start", "page", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    return decoded.join(offsets, ["start", "page"]).select("start", (F.col("offset") + F.col("pos") + 1).alias("seq"), "record")
