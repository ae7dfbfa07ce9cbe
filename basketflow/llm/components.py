"""Connected components of a link table, computed on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.storage import written


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of each node to its smallest neighbour (or to itself).

    ``larger`` moves only the neighbours above the node, the other step the
    node itself and those below it.
    """
    if larger:
        around = edges.union(edges.select("low", "high")).toDF("node", "next")
    else:
        around = edges.toDF("node", "next")
    # Grouping leaves rows by node. Dealing them otherwise gives the joins a shuffle of their own on
    # this side too, without which adaptive execution cannot split a node that has many links.
    least = around.groupBy("node").agg(F.min("next").alias("least")).repartition(F.xxhash64("node"))
    if larger:
        least = least.select("node", F.least("node", "least").alias("least"))
        return around.where("next > node").join(least, "node").select(F.col("next").alias("high"), F.col("least").alias("low"))
    moved = around.join(least, "node").where("next != least").select(F.col("next").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select(F.col("node").alias("high"), F.col("least").alias("low")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node in a table of two columns of linked nodes.

    Large-star and small-star steps alternate until nothing changes, which
    takes a number of rounds that grows with the logarithm of the longest
    chain. Every round's links are a written table, so no round is repeated.
    Links with a null end, or from a node to itself, say nothing and are left out.
    """
    a, b = links.columns
    edges = written(
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct(),
        "links",
    )
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        edges = written(_stars(_stars(edges, True), False).distinct(), "links")
    tops = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(tops)
