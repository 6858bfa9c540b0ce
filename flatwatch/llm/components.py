"""Connected components of a graph held in a DataFrame, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatwatch.session import run_dir
from flatwatch.sources.store import write_table


def _star(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node around it.

    ``edges`` holds (node, other) with node > other.  The large star moves a
    node's larger neighbours, the small star its smaller ones; both keep the
    components as they are.
    """
    if larger_only:
        around = edges.select("node", "other").union(edges.select(F.col("other"), F.col("node")))
    else:
        around = edges
    least = around.groupBy("node").agg(F.min("other").alias("least")).withColumn(
        "least", F.least("least", "node"))
    moved = around.join(least, "node")
    if larger_only:
        moved = moved.filter("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    else:
        moved = moved.select(F.col("other").alias("node"), F.col("least").alias("other")).union(
            least.select("node", F.col("least").alias("other")))
    return moved.filter("node != other").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b); component is its smallest reachable node.

    Each round is a few joins and sums over the edges left, written to the
    shared folder; the number of rounds grows with the logarithm of the
    longest chain.  Nodes without an edge to another node are not returned.
    """
    spark = edges.sparkSession
    root = run_dir(spark, "components")
    links = edges.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    links = write_table(links.distinct(), f"{root}/0")
    before, step = None, 0
    while True:
        step += 1
        links = write_table(_star(_star(links, True), False), f"{root}/{step}")
        # The same edges as before the round: every component is a star around its smallest node.
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select("node", F.col("other").alias("component"))
        before = state
