"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for each node of ``edges(a, b)``.

    Alternates the large-star and small-star steps: every node hands its
    neighbours to the smallest node it knows, until each component is a star
    around its smallest node. The edge count never grows, a hub's edges are
    pre-aggregated and joined back rather than gathered, and each step is
    checkpointed, so lost executors cost at most one step. Edges with a null
    end are ignored; an edge from a node to itself names a component of one.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL")
    graph = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    nodes = graph.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    links = graph.where("a != b")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        joined = large.join(lowest, "a")
        small = joined.select("a", F.col("low").alias("b")).union(joined.where("b != low").select("b", "low"))
        links = small.distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return nodes.join(links.withColumnRenamed("a", "node"), "node", "left").select(
        "node", F.coalesce("b", "node").alias("component")
    )
