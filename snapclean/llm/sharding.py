"""Assignment of documents to shards by a hierarchy of weighted hash draws.

Regions hold racks and racks hold shards. A document descends from the root: at each node every child
draws a number from the hash of the document's id and the child, scaled by the child's weight, and the
smallest draw wins. A child's draws do not depend on its siblings, so when a weight changes, documents
move only into or out of the subtree whose weight changed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows numbered together; every shard's rows are cut into about this many.
NUMBERED_TOGETHER = 4096


class Shard(NamedTuple):
    region: int
    rack: int
    number: int
    weight: float = 1.0


def even_tree(shards: int, racks_per_region: int = 2, shards_per_rack: int = 2) -> list[Shard]:
    """``shards`` equal shards in full racks and regions."""
    racks = [i // shards_per_rack for i in range(shards)]
    return [Shard(rack // racks_per_region, rack, i) for i, rack in enumerate(racks)]


def grown(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, in a region of its own: no other subtree's weight changes, so
    documents move into the new shard only."""
    return [*tree, Shard(max((s.region for s in tree), default=-1) + 1, max((s.rack for s in tree), default=-1) + 1, max((s.number for s in tree), default=-1) + 1, weight)]


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """The number of the shard that ``key`` belongs to; a null key is hashed like any other."""
    levels = ("region", "rack", "number")

    def descend(shards: list[Shard], depth: int) -> Column:
        if depth == len(levels):
            return F.lit(shards[0].number)
        children: dict[int, list[Shard]] = {}
        for shard in shards:
            children.setdefault(getattr(shard, levels[depth]), []).append(shard)
        if len(children) == 1:
            return descend(shards, depth + 1)
        draws = []
        for child, below in sorted(children.items()):
            # 52 bits of the hash as a number in (0, 1); its negative logarithm over the weight is
            # an exponential draw, and the least of those falls to each child by its weight.
            bits = F.shiftrightunsigned(F.xxhash64(F.lit(f"{levels[depth]} {child}"), key), 12)
            draws.append(F.struct((-F.log((bits + 0.5) / float(1 << 52)) / sum(s.weight for s in below)).alias("draw"), F.lit(child).alias("child")))
        winner = F.array_min(F.array(*draws))["child"]
        picked = None
        for child, below in sorted(children.items()):
            picked = (F.when if picked is None else picked.when)(winner == child, descend(below, depth + 1))
        return picked

    weighted = [shard for shard in tree if shard.weight > 0]
    if not weighted:
        raise ValueError("a tree needs a shard with a positive weight")
    return descend(weighted, 0).cast("int")


def shard(documents: DataFrame, tree: list[Shard]) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1),
    ``text_crc32``, ``law`` (``key``: id and tree alone decide), ``shard``, ``slot`` (the row's
    place in its shard, gapless from 0) and ``grown_shard``, where it goes if the tree grows by one.

    A null text counts as empty. Repeated rows land in one shard, in slots of their own. Slots are
    numbered in parallel: each shard's rows are cut by a hash of the id, every part is numbered by
    itself, and starts after the parts before it. The parts' sizes come from a scan of the ids alone.
    """
    ids = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    parts = F.lit(max(1, documents.count() // NUMBERED_TOGETHER))
    placed = ids.select(
        "doc_id",
        (F.octet_length("text") + F.lit(1).cast("long")).alias("size"),
        F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"),
        shard_of(F.col("doc_id"), tree).alias("shard"),
        shard_of(F.col("doc_id"), grown(tree)).alias("grown_shard"),
        F.pmod(F.xxhash64("doc_id"), parts).alias("part"),
    )
    sizes = placed.groupBy("shard", "part").count()
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    order = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    return (
        placed.withColumn("place", F.row_number().over(order) - 1)
        .join(starts, ["shard", "part"])
        .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", (F.col("first") + F.col("place")).alias("slot"), "grown_shard")
    )
