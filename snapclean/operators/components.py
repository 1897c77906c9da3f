"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapclean.session import stored


def dealt_anew(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with the number or text ``key`` computed again, so that a join on it shuffles them afresh.
    Adaptive execution splits a hot key only where both sides of a join come from a shuffle of their own."""
    same = F.concat(F.col(key), F.lit("")) if dict(rows.dtypes)[key] == "string" else F.col(key).bitwiseXOR(F.lit(0))
    return rows.withColumn(key, same)


def _with_least(pairs: DataFrame, least: DataFrame) -> DataFrame:
    return dealt_anew(pairs, "a").join(dealt_anew(least, "a"), "a")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every node of ``edges``
    (``a``, ``b``, whole numbers or texts) that is not its component's root itself.

    Alternates two steps until each node hangs on its root directly: every node gives its greater
    neighbours its least one, then its smaller neighbours. Both are an aggregate and a join that splits hot
    keys, so a node with very many neighbours is never gathered in one place; the rounds grow with the
    logarithm of a component's size."""
    pairs = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now = stored(pairs.distinct())
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        up = stored(_with_least(both, least).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        met = _with_least(up, up.groupBy("a").agg(F.min("b").alias("least")))
        down = met.select("a", F.col("least").alias("b")).unionByName(met.filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")))
        now = stored(down.distinct())
        parents = now.select(F.col("b").alias("a")).distinct()
        if now.join(parents, "a", "left_semi").isEmpty() and now.groupBy("a").count().filter("count > 1").isEmpty():
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
