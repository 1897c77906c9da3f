"""Checks and extraction over the API fetch log (one row per page request).

Page chains are linked lists: each page names the next one. Walking them one hop per step
would take as many Spark jobs as the longest chain, and gathering a run's pages into one task
would put an unbounded run on one executor. :func:`walk_chains` instead uses pointer doubling:
after level ``k`` every page knows the page ``2**k`` hops ahead, so all chains are walked in
``log2(longest chain)`` rounds of joins over compact page metadata (no bodies).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from snapclean.functions.pages import PAGE_RECORD_FIELDS, as_object, element_text, keep_last_of_repeated_keys, page_columns, parse_body, result_texts
from snapclean.session import cut_lineage

PAGE_KEYS = ("fetch_id", "run_id", "start_url", "page_url", "http_status")


def decode_pages(pages: DataFrame) -> DataFrame:
    """Pages with ``problem``, ``valid``, ``results`` (array<variant>), their ``texts``, ``n_results``,
    ``next_kind``, ``next_url`` and ``announced``."""
    keep_last_of_repeated_keys(pages.sparkSession)
    parsed = pages.select(*PAGE_KEYS, as_object(parse_body(F.col("body"))).alias("_obj"), result_texts(F.col("body")).alias("texts"))
    cols = page_columns(F.col("body"), F.col("http_status"))
    out = parsed.select(
        *PAGE_KEYS,
        cols["problem"].alias("problem"),
        cols["results"].alias("results"),
        "texts",
        cols["next_kind"].alias("next_kind"),
        cols["next_url"].alias("next_url"),
        cols["announced"].alias("announced"),
    )
    return out.withColumns(
        {
            "valid": F.col("problem").isNull(),
            "n_results": F.when(F.col("problem").isNull(), F.size("results").cast("int")),
        }
    )


def exploded_records(pages: DataFrame, *keys: str) -> DataFrame:
    """``keys``, ``pos`` and ``record`` (JSON text) for every element of decoded pages' results."""
    elements = F.arrays_zip("results", F.coalesce("texts", F.array().cast("array<string>")).alias("texts"))
    return pages.select(*keys, F.posexplode(elements).alias("pos", "_r")).select(
        *keys, F.col("pos").cast("int").alias("pos"), element_text(F.col("_r.results"), F.col("_r.texts")).alias("record")
    )


def page_validation(pages: DataFrame) -> DataFrame:
    """Every fetched page: valid, problem, result count, and how it links on."""
    return decode_pages(pages).select("fetch_id", "valid", "problem", "n_results", "next_kind")


def page_records_flatten(pages: DataFrame) -> DataFrame:
    """Every element of every readable page, in array order, as JSON text; duplicates kept."""
    return exploded_records(decode_pages(pages).filter(F.col("valid")), "fetch_id", "run_id")


def page_record_schema_check(pages: DataFrame) -> DataFrame:
    """Per run and required field: elements missing the key, null, text, other, not objects."""
    decoded = decode_pages(pages).select("run_id", F.when(F.col("valid"), F.col("results")).alias("results"))
    elems = decoded.select("run_id", F.explode_outer("results").alias("_e")).withColumn(
        "_o", as_object(F.col("_e"))
    )
    present = F.col("_e").isNotNull()
    is_obj = F.col("_o").isNotNull()
    aggs = [
        F.count_if(present & ~is_obj).alias("n_not_object"),
        F.count_if(is_obj).alias("n_objects"),
    ]
    for f in PAGE_RECORD_FIELDS:
        val = F.col("_o")[f]
        has = F.map_contains_key(F.col("_o"), f)
        schema = F.schema_of_variant(val)
        aggs += [
            F.count_if(is_obj & ~has).alias(f"{f}__missing"),
            F.count_if(is_obj & has & F.is_variant_null(val)).alias(f"{f}__null"),
            F.count_if(is_obj & has & (schema == "STRING")).alias(f"{f}__text"),
            F.count_if(is_obj & has & ~F.is_variant_null(val) & (schema != "STRING")).alias(
                f"{f}__other"
            ),
        ]
    per_run = elems.groupBy("run_id").agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f).alias("field"),
                F.col(f"{f}__missing").alias("n_missing"),
                F.col(f"{f}__null").alias("n_null"),
                F.col(f"{f}__text").alias("n_text"),
                F.col(f"{f}__other").alias("n_other"),
            )
            for f in PAGE_RECORD_FIELDS
        ]
    )
    return per_run.select("run_id", "n_not_object", "n_objects", F.inline(rows)).select(
        "run_id",
        "field",
        "n_missing",
        "n_null",
        "n_text",
        "n_other",
        "n_not_object",
        (F.col("n_missing") == F.col("n_objects")).alias("all_missing"),
    )


def cross_page_duplicates(pages: DataFrame) -> DataFrame:
    """Person links that occur at two or more record positions across one run's pages."""
    readable = decode_pages(pages).filter(F.col("valid"))
    elems = readable.select("run_id", "fetch_id", F.explode("results").alias("_e")).withColumn(
        "_o", as_object(F.col("_e"))
    )
    url = F.col("_o")["url"]
    keyed = elems.filter(F.col("_o").isNotNull() & (F.schema_of_variant(url) == "STRING")).select(
        "run_id",
        "fetch_id",
        F.try_variant_get(url, "$", "string").alias("url"),
        # VARIANT objects store keys sorted, so this text is the same for equal records.
        F.to_json("_e").alias("_canon"),
    )
    return (
        keyed.groupBy("run_id", "url")
        .agg(
            F.count(F.lit(1)).alias("n_copies"),
            F.count_distinct("fetch_id").cast("int").alias("n_pages"),
            F.count_distinct("_canon").cast("int").alias("n_variants"),
        )
        .filter(F.col("n_copies") >= 2)
    )


# --- chain walking -----------------------------------------------------------------------------


def chain_nodes(pages: DataFrame) -> DataFrame:
    """One node per run and page link (greatest fetch_id wins), with its successor link.

    Columns: run_id, page_url, fetch_id, valid, problem, n_results, next_url, succ (the next
    page if the page is readable and the next page is logged, else null), dangling (a readable
    page whose next link names no logged page).
    """
    meta = decode_pages(pages).drop("results", "texts", "announced")
    best = F.max_by(
        F.struct("fetch_id", "valid", "problem", "n_results", "next_url"), F.col("fetch_id")
    )
    nodes = meta.groupBy("run_id", "page_url").agg(best.alias("_b")).select(
        "run_id", "page_url", "_b.*"
    )
    targets = nodes.select("run_id", F.col("page_url").alias("_target"))
    linked = nodes.join(
        targets,
        (nodes.run_id == targets.run_id) & (nodes.next_url == targets._target),
        "left",
    ).select(nodes["*"], targets._target)
    return linked.select(
        "run_id",
        "page_url",
        "fetch_id",
        "valid",
        "problem",
        "n_results",
        "next_url",
        F.when(F.col("valid"), F.col("_target")).alias("succ"),
        (F.col("valid") & F.col("next_url").isNotNull() & F.col("_target").isNull()).alias(
            "dangling"
        ),
    )


def run_starts(pages: DataFrame) -> DataFrame:
    """One row per run: its start link."""
    return pages.groupBy("run_id").agg(F.min("start_url").alias("start_url"))


def walk_chains(spark: SparkSession, nodes: DataFrame, starts: DataFrame) -> DataFrame:
    """Position (0-based) of every page on its run's chain, first visits only.

    Level ``k`` holds ``jump_k(page) = page advanced 2**k hops``. Positions found so far cover
    distances ``0 .. 2**k - 1``; joining them with ``jump_k`` adds ``2**k .. 2**(k+1) - 1``.
    Keeping the smallest distance per page drops revisits, so a looping chain lists each page
    once. Every level is checkpointed, which bounds the plan and the lineage.
    """
    edges = nodes.select("run_id", F.col("page_url").alias("node"), F.col("succ").alias("to"))
    longest = nodes.groupBy("run_id").count().agg(F.max("count")).first()[0] or 0
    levels = max(1, int(longest).bit_length())
    logged = nodes.select("run_id", F.col("page_url").alias("node"))
    pos = starts.join(logged, (starts.run_id == logged.run_id) & (starts.start_url == logged.node), "inner").select(
        starts.run_id, logged.node, F.lit(0).cast("long").alias("d")
    )
    jump = edges
    for k in range(levels):
        step = 1 << k
        moved = (
            pos.join(jump, ["run_id", "node"], "inner")
            .filter(F.col("to").isNotNull())
            .select("run_id", F.col("to").alias("node"), (F.col("d") + step).alias("d"))
        )
        pos = pos.unionByName(moved).groupBy("run_id", "node").agg(F.min("d").alias("d"))
        if k + 1 < levels:
            ahead = jump.select("run_id", F.col("node").alias("to"), F.col("to").alias("to2"))
            jump = jump.join(ahead, ["run_id", "to"], "left").select(
                "run_id", "node", F.col("to2").alias("to")
            )
            jump = cut_lineage(jump)
        pos = cut_lineage(pos)
    return pos.select("run_id", F.col("node").alias("page_url"), F.col("d").alias("position"))


def chains(spark: SparkSession, pages: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(nodes, starts, chain)``: chain pages with 1-based ``position`` and node attributes."""
    nodes = cut_lineage(chain_nodes(pages))
    starts = run_starts(pages)
    walked = walk_chains(spark, nodes, starts)
    chain = walked.join(nodes, ["run_id", "page_url"], "inner").withColumn(
        "position", (F.col("position") + 1).cast("int")
    )
    return nodes, starts, chain


def page_chain_order(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Each run's pages in the order the extractor walks them from the start link."""
    _, _, chain = chains(spark, pages)
    return chain.select("run_id", "position", "page_url", "fetch_id", "next_url")


def run_outcomes(spark: SparkSession, pages: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(report, chain, nodes)``; report has one row per run: status, reason, pages, records.

    The walk stops at the first failure, so the last chain page decides the outcome: an
    unreadable page fails with its problem; a readable page linking to a page never logged is
    ``missing_page``; one linking to a logged page that is already on the chain is ``cycle``; a
    clean end with no records is ``no_records``.
    """
    nodes, starts, chain = chains(spark, pages)
    tail = chain.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_pages"),
        F.sum(F.coalesce("n_results", F.lit(0))).cast("bigint").alias("_records"),
        F.max_by(F.struct("valid", "problem", "next_url", "succ", "dangling"), F.col("position")).alias("_last"),
    )
    report = starts.join(tail, "run_id", "left")
    last = F.col("_last")
    reason = (
        F.when(F.col("n_pages").isNull(), F.lit("missing_page"))
        .when(~last["valid"], last["problem"])
        .when(last["dangling"], F.lit("missing_page"))
        .when(last["succ"].isNotNull(), F.lit("cycle"))
        .when(F.col("_records") == 0, F.lit("no_records"))
    )
    report = report.select(
        "run_id",
        F.when(reason.isNull(), F.lit("landed")).otherwise(F.lit("failed")).alias("status"),
        reason.alias("reason"),
        F.coalesce(F.col("n_pages"), F.lit(0)).cast("int").alias("n_pages"),
        F.when(reason.isNull(), F.col("_records")).otherwise(F.lit(0)).cast("bigint").alias("n_records"),
    )
    return report, chain, nodes


def extract_run_report(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Status of every run in the fetch log: landed or failed, why, pages and records."""
    report, _, _ = run_outcomes(spark, pages)
    return report


def extract_completeness(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Per landed run: the record count its first page announced, the records its chain delivered and
    the distinct ones among them, and whether these are ``complete``, ``short``, ``over`` or
    ``unknown`` (nothing announced). An API that changes while it is read shows up here."""
    report, chain, _ = run_outcomes(spark, pages)
    landed = chain.join(report.filter(F.col("status") == "landed").select("run_id"), "run_id", "left_semi")
    bodies = decode_pages(pages).select("fetch_id", "results", "announced")
    recs = landed.select("run_id", "fetch_id", "position").join(bodies, "fetch_id").select(
        "run_id", F.when(F.col("position") == 1, F.col("announced")).alias("announced"), F.posexplode_outer("results").alias("pos", "_e")
    )
    # VARIANT objects store keys sorted, so equal records have equal text. Copies meet before the count.
    distinct = recs.groupBy("run_id", F.sha2(F.to_json("_e"), 256).alias("_digest"), F.col("pos").isNull().alias("_none")).agg(
        F.max("announced").alias("announced"), F.count("pos").alias("n")
    )
    n_distinct = F.col("n_distinct")
    status = (
        F.when(F.col("n_announced").isNull(), "unknown")
        .when(n_distinct < F.col("n_announced"), "short")
        .when(n_distinct > F.col("n_announced"), "over")
        .otherwise("complete")
    )
    return distinct.groupBy("run_id").agg(
        F.max("announced").alias("n_announced"), F.sum("n").alias("n_records"), F.count_if(~F.col("_none")).alias("n_distinct")
    ).withColumn("status", status)


def page_chain_anomalies(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Runs whose chains loop, name pages never fetched, or leave fetched pages off the chain."""
    report, chain, nodes = run_outcomes(spark, pages)
    loops = report.filter(F.col("reason") == "cycle").select(
        "run_id", F.lit("cycle").alias("anomaly"), F.lit(1).alias("n_pages")
    )
    missing = report.filter(F.col("reason") == "missing_page").select(
        "run_id", F.lit("missing_page").alias("anomaly"), F.lit(1).alias("n_pages")
    )
    off = (
        nodes.select("run_id", "page_url")
        .join(chain.select("run_id", "page_url"), ["run_id", "page_url"], "left_anti")
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).cast("int").alias("n_pages"))
        .select("run_id", F.lit("off_chain").alias("anomaly"), "n_pages")
    )
    return loops.unionByName(missing).unionByName(off)


def landed_records(spark: SparkSession, pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(records, report)``: every record of every landed run, numbered in chain then array
    order, as ``(snapshot_id, seq, record)`` with the record as JSON text.

    Each chain page's record offset is a running sum over the run's compact chain rows; the
    bodies are then joined back by fetch id and exploded, so no run is gathered in one task.
    """
    report, chain, _ = run_outcomes(spark, pages)
    landed = report.filter(F.col("status") == "landed").select("run_id")
    w = Window.partitionBy("run_id").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chain.join(landed, "run_id", "left_semi").select(
        "run_id",
        "fetch_id",
        F.coalesce(F.sum("n_results").over(w), F.lit(0)).alias("_offset"),
    )
    bodies = decode_pages(pages).select("fetch_id", "results", "texts")
    recs = exploded_records(offsets.join(bodies, "fetch_id", "inner"), "run_id", "_offset")
    seq = (F.col("_offset") + F.col("pos") + 1).cast("bigint")
    return recs.select(F.col("run_id").alias("snapshot_id"), seq.alias("seq"), "record"), report
