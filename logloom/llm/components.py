"""Connected components of a link table of any size.

Links turn into stars around the smallest id of each component: every round hooks a
node's larger neighbours, then its smaller ones, to the smallest of them. The number of
rounds grows with the logarithm of a component's size, and no group, component or link
list is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.store import written


def _hook(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or smaller) neighbours of each node to its smallest neighbour."""
    down = links.select(F.col("a").alias("u"), F.col("b").alias("v"))  # a > b
    seen = down.unionByName(down.select(F.col("v").alias("u"), F.col("u").alias("v"))) \
        if larger else down
    least = seen.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    hooked = seen.join(least, "u")
    if larger:
        hooked = hooked.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        hooked = hooked.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
            least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return hooked.where("a <> b").distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component_id) for every node with a link; component_id is the smallest node.

    Repeated links, links in both directions and links of a node to itself do no harm;
    links with a null end are ignored. An empty table gives an empty result.
    """
    links = written(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "components")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        links = written(_hook(_hook(links, larger=True), larger=False), "components")
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component_id")).unionByName(
        roots.select("node", F.col("node").alias("component_id")))
