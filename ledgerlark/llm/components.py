"""Connected components of a link table, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlark.session import shared_folder


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """Per node, the smallest node among itself and its neighbours."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    return lowest.select("a", F.least("a", "low").alias("low"))


def _both_ways(links: DataFrame) -> DataFrame:
    ends = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    return links.select(F.inline(ends))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is its smallest node.

    Each round links every node's larger neighbours, then its smaller ones, to
    the smallest node it sees, which turns each component into a star around its
    smallest node in a few rounds. Rounds are cut by checkpoints in the shared
    folder, so a lost executor costs one round. Self-links, repeated links and
    links with a null end are allowed: a node linked only to itself is its own
    component, and null ends are left out.
    """
    shared_folder(links.sparkSession)
    known = links.where("a is not null and b is not null").distinct().checkpoint()
    nodes = known.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    stars = known.where("a <> b")
    state = None
    while True:
        both = _both_ways(stars)
        larger = both.join(_smallest_neighbour(both), "a").where("b > a")
        stars = larger.select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = _smallest_neighbour(stars)
        smaller = stars.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = smaller.union(lowest).where("a <> b").distinct().checkpoint()
        seen = stars.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if seen == state:
            break
        state = seen
    members = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.join(members, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
