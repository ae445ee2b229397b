"""Connected components of a graph of any size, as joins and aggregates."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.llm.corpus import keep


def are_stars(edges: DataFrame) -> bool:
    """Whether every node hangs on one smaller node that itself hangs on none."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")).union(edges.select("b", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
    return not nodes.agg(F.max(F.expr("hangs > 1 or (hangs > 0 and holds > 0)"))).first()[0]


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of links (a, b): the smallest node that
    can be reached, the node itself included.

    Every round hangs each node's larger neighbours, then each node itself and
    its smaller neighbours, on the smallest node it knows. Chains shrink fast, and
    what is left are stars. Links of nulls and of a node to itself say nothing;
    repeated links count once.
    """
    edges = keep(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not are_stars(edges):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        hung = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = keep(hung.union(least).distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def groups_within(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """Smallest row that links (a, b) reach from each of `count` rows."""
    least = np.arange(count)
    while True:
        low = np.minimum(least[a], least[b])
        new = least.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == least).all():
            return least
        least = new
