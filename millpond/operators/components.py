"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millpond.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component_id`` for every id that occurs in ``links`` (columns ``low`` < ``high``).

    ``component_id`` is the smallest id that can be reached.  Each round hangs all
    neighbours of an id below the lowest of them, first the larger ones, then the
    smaller ones, until every component is one star; long chains shorten by a
    constant factor per round.  Each round is stored, so a lost executor costs one round.
    """
    links = cut_lineage(links.select("low", "high").distinct(), "links")
    mark = None
    while True:
        both = links.unionByName(links.select(F.col("high").alias("low"), F.col("low").alias("high")))
        # Larger neighbours of each id move below the lowest neighbour (or the id itself).
        roots = both.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root")) \
            .select("node", F.least("node", "root").alias("root"))
        larger = links.join(roots, links["low"] == roots["node"]) \
            .select(F.col("root").alias("low"), "high").distinct()
        # Smaller neighbours of each id, and the id itself, move below the lowest one.
        star = larger.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root"))
        joined = larger.join(star, larger["high"] == star["node"])
        links = cut_lineage(
            joined.select(F.explode(F.array(
                F.struct(F.col("root").alias("low"), F.col("low").alias("high")),
                F.struct(F.col("root").alias("low"), F.col("high")))).alias("link"))
            .select("link.*").where("low < high").distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if state == mark:
            break
        mark = state
    members = links.select(F.col("high").alias("id"), F.col("low").alias("component_id"))
    return members.unionByName(members.select(F.col("component_id").alias("id"), "component_id").distinct())
