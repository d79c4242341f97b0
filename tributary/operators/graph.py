"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.session import ship_package

# Up to so many edges, some tens of megabytes, fit one task; beyond that all tasks share the rounds.
ONE_TASK_EDGES = 1_000_000


def _in_one_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Least node reachable from each node of all the edges given."""
    edges = pd.concat(list(batches) or [pd.DataFrame({"a": [], "b": []})])
    if edges.empty:
        return
    place, nodes = pd.factorize(np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]), sort=True)
    a, b = place.reshape(2, -1)
    root = np.arange(len(nodes))
    while True:
        new = root.copy()
        np.minimum.at(new, a, root[b])
        np.minimum.at(new, b, root[a])
        new = new[new]
        if (new == root).all():
            break
        root = new
    yield pd.DataFrame({"node": nodes, "component": nodes[root]})


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", one_task_edges: int = ONE_TASK_EDGES) -> DataFrame:
    """``(node, component)`` for every node of an edge; the component is its least node.

    Each round offers every node its neighbours' labels and keeps the least, then lets
    it adopt its label's own label (pointer jumping), so long chains need about
    log-many rounds. Rounds go on until nothing changes. The edges and each round's
    labels are checkpointed in the shared folder: lineage stays short, and a lost
    executor costs one round. Edges few enough for one task, by their count, are followed
    there with the same result. An empty table of edges gives an empty result.
    """
    forth = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    forth = forth.distinct().checkpoint()
    if forth.count() <= one_task_edges:
        ship_package(edges.sparkSession)
        kind = forth.schema["a"].dataType.simpleString()
        return forth.repartition(1).mapInPandas(_in_one_task, f"node {kind}, component {kind}").checkpoint()
    both = forth.union(forth.select("b", "a")).where("a != b").distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component"))
    loops = forth.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    labels = labels.union(loops).groupBy("node").agg(F.min("component").alias("component")).checkpoint()
    while True:
        offers = both.join(labels, both["a"] == labels["node"]).select(F.col("b").alias("node"), "component")
        own = labels.select("node", "component", F.col("component").alias("old"))
        least = own.unionByName(offers.withColumn("old", F.lit(None).cast(labels.schema["node"].dataType)))
        least = least.groupBy("node").agg(F.min("component").alias("component"), F.max("old").alias("old"))
        above = labels.select(F.col("node").alias("component"), F.col("component").alias("next"))
        new = least.join(above, "component").select("node", F.least("component", "next").alias("component"), "old").checkpoint()
        settled = new.where("component != old").isEmpty()
        labels = new.select("node", "component")
        if settled:
            return labels
