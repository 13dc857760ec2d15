"""Connected components of a link table, by contraction towards smaller ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import written


def local_roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0..count-1 linked pairwise, the smallest node each one can reach."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[left], root[right])
        after = root.copy()
        np.minimum.at(after, root[left], low)
        np.minimum.at(after, root[right], low)
        np.minimum.at(after, left, low)
        np.minimum.at(after, right, low)
        after = after[after]
        if np.array_equal(after, root):
            return root
        root = after


def components(links: DataFrame) -> DataFrame:
    """Return (node, root) for every node of ``links`` (columns a, b): root is the smallest node reachable.

    Each round points every node to its smallest neighbour, follows those pointers once more and contracts the
    links. The number of rounds grows with the logarithm of the nodes; all tables stay distributed.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = written(pairs.distinct(), "links")
    roots = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct().withColumn("root", F.col("node"))
    while not pairs.isEmpty():
        near = pairs.union(pairs.select("b", "a")).groupBy("a").agg(F.min("b").alias("b"))
        near = written(near.select(F.col("a").alias("node"), F.least("a", "b").alias("up")), "parents")
        onward = near.select(F.col("node").alias("up"), F.col("up").alias("top"))
        up = written(near.join(onward, "up").select("node", "top"), "parents")
        roots = written(
            roots.join(up.select(F.col("node").alias("root"), "top"), "root", "left").select(
                "node", F.coalesce("top", "root").alias("root")
            ),
            "roots",
        )
        pairs = (
            pairs.join(up.select(F.col("node").alias("a"), F.col("top").alias("x")), "a")
            .join(up.select(F.col("node").alias("b"), F.col("top").alias("y")), "b")
            .where("x <> y")
            .select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b"))
            .distinct()
        )
        pairs = written(pairs, "links")
    return roots
