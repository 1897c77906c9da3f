"""One identity for each real person, whatever sources and links list them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapclean.functions.parsing import parse_decimal, trim_ws
from snapclean.functions.rules import ERA_MARKER, SENTINELS
from snapclean.operators.components import components

# Nodes of the graph are texts: a person's or a mark's two parts behind a letter that sorts persons first. The
# separator sorts before every other character, so persons compare by source and then by url.
PERSON, MARK, SEPARATOR = "a", "b", "\x00"


def _node(kind: str, first: str, second: str) -> Column:
    return F.concat(F.lit(kind), F.col(first), F.lit(SEPARATOR), F.col(second))


def person_marks(records: DataFrame) -> DataFrame:
    """Each person (``source``, ``url``) with the distinct pairs of ``name``, trimmed and in lower case, and
    ``year`` of birth that their records carry. Placeholders, empty names and unreadable years give none."""
    year = parse_decimal(F.replace(F.col("birth_year"), F.lit(ERA_MARKER), F.lit("")), "float")
    marks = records.filter(F.col("url").isNotNull()).select("source", "url", F.lower(trim_ws(F.col("name"))).alias("name"), year.alias("year"))
    finite = F.abs("year") < F.lit(float("inf"))
    # Zero is written in one way, so that -0 and 0 are the same year.
    text = F.when(F.col("year") == 0, "0.0").otherwise(F.col("year").cast("string"))
    named = ~F.col("name").isin("", *SENTINELS)
    return marks.filter(named & finite).withColumn("year", text).distinct()


def unify_persons(records: DataFrame) -> DataFrame:
    """Every person with the group of persons who are the same: those who share a name and year of birth, over
    any number of steps. The group is named by its smallest source and url.

    Persons and marks are the two kinds of nodes of one graph. An edge joins a person to a mark, never two
    persons, so a mark that very many persons share costs one edge for each of them."""
    persons = records.filter(F.col("url").isNotNull()).select("source", "url").distinct()
    persons = persons.withColumn("node", _node(PERSON, "source", "url"))
    edges = person_marks(records).select(_node(PERSON, "source", "url").alias("a"), _node(MARK, "name", "year").alias("b"))
    grouped = persons.join(components(edges), "node", "left").select("source", "url", F.coalesce("root", "node").alias("root"))
    per_source = grouped.groupBy("root", "source").agg(F.count(F.lit(1)).alias("n"))
    sizes = per_source.groupBy("root").agg(F.sum("n").alias("n_persons"), F.count(F.lit(1)).alias("n_sources"))
    main = F.substring(F.col("root"), F.lit(len(PERSON) + 1), F.length("root"))
    return grouped.join(sizes, "root").select(
        "source",
        "url",
        F.substring_index(main, SEPARATOR, 1).alias("main_source"),
        F.substring(main, F.instr(main, SEPARATOR) + 1, F.length(main)).alias("main_url"),
        "n_persons",
        "n_sources",
    )
