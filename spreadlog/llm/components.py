"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadlog.llm.tables import cut


def _to_least(edges: DataFrame) -> DataFrame:
    """(a, b, least): each edge with the smallest node among ``a`` and its neighbours."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(least, "a").withColumn("least", F.least("a", "least"))


def components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each node of ``edges`` (a, b) can reach.

    Every round ties the larger neighbours of each node, then the smaller
    ones, to the smallest of them, until the edges are stars around their
    smallest nodes.  Rounds grow with the logarithm of the longest path; the
    number of edges never grows.  Each round's edges are written, so none is
    computed twice.
    """
    now = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = F.struct(F.count(F.lit(1)), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0)))
    now, before = cut(now, "edges"), None
    while (after := now.agg(state).first()[0]) != before:
        before = after
        both = now.union(now.select("b", "a"))
        up = _to_least(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        down = _to_least(up)
        now = cut(
            down.filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(down.select("a", "least")).distinct(),
            "edges",
        )
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
