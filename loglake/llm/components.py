"""Connected components of a graph kept in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglake.llm.storage import stored


def _to_smallest(links: DataFrame, upward: bool) -> DataFrame:
    """Hang the neighbours of each node u on its smallest neighbour or itself: those above u when
    ``upward``, else u and those below it. Components stay as they are."""
    if upward:
        sides = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = links
    # Stored, so that the links of a node with very many can be split in the join.
    least = stored(sides.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least")), "links")
    joined = sides.join(least, "a")
    if upward:
        hung = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        hung = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    # Repeated links change nothing in the second contraction, so only its own are merged.
    return hung.where("a > b") if upward else hung.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """For links (a, b) between nodes of one orderable type: every linked node except the smallest
    of its component, as ``node``, with that smallest node as ``root``. Alternates two star
    contractions until nothing moves, which takes about log(n) turns; each is one table on disk,
    and no node's neighbours are ever gathered in a task."""
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b").distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        links = stored(_to_smallest(_to_smallest(links, upward=True), upward=False), "links")
