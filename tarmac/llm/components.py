"""Connected components of a graph given as links, without bringing it to one place."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import saved


def spanning_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same components as the links ``(a, b)`` with one link per node, to its smallest."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = at[: len(a)], at[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        new = new[new]
        if (new == label).all():
            own = label != np.arange(len(nodes))
            return nodes[own], nodes[label[own]]
        label = new


def connected_components(links: DataFrame) -> DataFrame:
    """Per node that has a link to another: ``node`` and ``component``, the smallest node that
    can be reached. ``links`` has two columns of the same type; order, repeats and links of a
    node to itself do not matter.

    Each turn first hangs the larger neighbours of every node under the smallest of its
    neighbourhood, then the smaller ones, until nothing moves; the number of turns grows with
    the logarithm of the longest path. Each turn is written to shared storage."""
    a, b = (F.col(c) for c in links.columns)
    links = saved(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "components")
    before = None
    while (now := _signature(links)) != before:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b > low").select("b", "low")
        links, before = saved(smaller.union(lowest).toDF("a", "b").distinct(), "components"), now
    return links.toDF("node", "component")


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
