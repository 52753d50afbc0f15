"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtables.session import scratch_path


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of a[i] and b[i] for every i, in place.

    ``labels`` gives each item an item of its group with a number not above its own; items
    that are their own label are the groups.
    """
    while len(a):
        a, b = labels[a], labels[b]
        apart = a != b
        a, b = np.maximum(a[apart], b[apart]), np.minimum(a[apart], b[apart])
        np.minimum.at(labels, a, b)
        while (nearer := labels[labels]).tobytes() != labels.tobytes():
            labels[:] = nearer


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) reaches: node, root.

    Every round first links each node's larger neighbours to its smallest one, then its
    smaller neighbours, which keeps the components and soon makes each of them a star.
    A round is a few small shuffles, partly summed before them, so one node with very many
    neighbours is no burden; each round's edges are written down.  Nulls must not occur.
    """
    spark, path = edges.sparkSession, scratch_path(edges.sparkSession, "components")
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    done = 0
    while True:
        links.distinct().write.parquet(f"{path}/{done}")
        links, done = spark.read.parquet(f"{path}/{done}"), done + 1
        # a star forest: no node has two links, and none that is linked to links on
        if links.groupBy("a").count().where("count > 1").isEmpty() and links.join(links.select(F.col("b").alias("a")), "a", "left_semi").isEmpty():
            break
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = small.unionByName(least.select("a", F.col("least").alias("b")))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
