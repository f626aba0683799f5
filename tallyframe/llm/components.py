"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.joins import join_totals, written


def _least_neighbour(pairs: DataFrame) -> DataFrame:
    """Pairs (a, b) with the least b of each a as ``low``; the aggregate combines before it shuffles."""
    return join_totals(pairs, pairs.groupBy("a").agg(F.min("b").alias("low")), "a")


def _kept(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """Edges written to the work folder, and their number and a sum over them, which tell whether a round changed any."""
    edges = written(edges.distinct(), "components")
    return edges, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def _pairs(*pairs: tuple[str, str]) -> Column:
    """For each row, a row with each of the pairs of columns as ``a, b``."""
    return F.inline(F.array(*(F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in pairs)))


def components(edges: DataFrame) -> DataFrame:
    """Rows ``node, component`` for every node of the edges ``a, b``; a component is named by its least node.

    Alternates the two star operations of Kiveris et al., "Connected components
    in MapReduce and beyond" (2014), which shorten every path until each node
    hangs off the least one.  The rounds grow with the logarithm of the longest
    path; each is written to the session's work folder.
    """
    edges, state = _kept(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    before = None
    while state != before:
        before = state
        around = _least_neighbour(edges.select(_pairs(("a", "b"), ("b", "a")))).filter("b > a")
        large = around.select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        edges, state = _kept(_least_neighbour(large).select(_pairs(("a", "low"), ("b", "low"))).filter("a <> b"))
    return edges.select(_pairs(("a", "b"), ("b", "b"))).distinct().toDF("node", "component")
