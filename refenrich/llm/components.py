"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refenrich.llm.scratch import Scratch


def _mark(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a, b) that is not itself
    the smallest of its component; root is that smallest node.

    Alternates two steps until nothing changes: every node tells its larger
    neighbours, then its smaller ones, of its smallest neighbour.  Minimums
    are pre-aggregated, so a node with very many links is no burden.
    """
    current = scratch.keep(links.select(F.greatest("a", "b").alias("node"),
                                        F.least("a", "b").alias("root"))
                           .where("node > root").distinct())
    mark = _mark(current)
    while mark[0]:
        both = current.union(current.select("root", "node"))
        lowest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
        upward = (both.where("root > node").join(lowest, "node")
                  .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct())
        lowest = upward.groupBy("node").agg(F.min("root").alias("low"))
        downward = (upward.join(lowest, "node")
                    .select(F.col("root").alias("node"), F.col("low").alias("root"))
                    .where("node > root").union(lowest).distinct())
        following = scratch.keep(downward)
        scratch.drop(current)
        current, before, mark = following, mark, _mark(following)
        if mark == before:
            break
    return current
