"""Connected components by repeated contraction."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.session import materialise


#: With so many edges or fewer left, one task joins up the rest; that saves the rounds over a small graph.
FEW_EDGES = 1 << 20


def _smallest_reached(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of a small graph reaches: a, to."""

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        codes, nodes = pd.factorize(np.concatenate([table["a"].to_numpy(), table["b"].to_numpy()]), sort=True)
        a, b = np.split(codes, 2)
        reached = np.arange(len(nodes))
        while True:
            before = reached.copy()
            smaller = np.minimum(reached[a], reached[b])
            np.minimum.at(reached, before[a], smaller)
            np.minimum.at(reached, before[b], smaller)
            reached = reached[reached]
            if (before == reached).all():
                break
        kind = table.schema.field("a").type
        yield pa.RecordBatch.from_arrays([pa.array(nodes, kind), pa.array(nodes[reached], kind)], names=["a", "to"])

    kind = edges.schema["a"].dataType.simpleString()
    return edges.coalesce(1).mapInArrow(follow, f"a {kind}, to {kind}")


def _follow(labels: DataFrame, target: DataFrame) -> DataFrame:
    """Labels replaced by what ``target`` gives for them, if anything."""
    moved = labels.join(target.withColumnRenamed("a", "label"), "label", "left")
    return moved.select("node", F.coalesce("to", "label").alias("label"))


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component: node, label.

    ``nodes`` has one column ``node``; ``links`` has ``node`` and ``token``:
    two nodes are connected when they share a token. Each round gives the nodes random
    ranks, points every node to the lowest-ranked of itself and its neighbours, and merges nodes that
    reach the same target in two steps. That takes away a fixed share of the nodes on
    average, whatever the graph looks like, and ends when few edges are left.
    Minima are combined before they are shuffled, and written before they are joined, which lets
    Spark split the rows of a token or node that has very many.
    """
    labels = nodes.select("node", F.col("node").alias("label")).distinct()
    links = links.select("node", "token").filter(F.col("node").isNotNull() & F.col("token").isNotNull())
    centres = links.groupBy("token").agg(F.min("node").alias("centre"), F.max("node").alias("last"))
    centres = materialise(centres.filter(F.col("centre") != F.col("last")).drop("last"), "centres")
    edges = links.join(centres, "token").select(F.col("node").alias("a"), F.col("centre").alias("b"))
    for turn in count():
        edges = materialise(edges.filter(F.col("a") != F.col("b")).distinct(), "edges")
        left = edges.count()
        if left <= FEW_EDGES:
            if left:
                labels = _follow(labels, _smallest_reached(edges))
            break
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        ranked = F.least(*(F.struct(F.xxhash64(F.col(c), F.lit(turn)).alias("rank"), F.col(c).alias("node")) for c in ("a", "b")))
        nearest = materialise(both.groupBy("a").agg(F.min(ranked).alias("to")).select("a", F.col("to.node").alias("to")), "nearest")
        onwards = nearest.select(F.col("a").alias("to"), F.col("to").alias("end"))
        target = materialise(nearest.join(onwards, "to").select("a", F.col("end").alias("to")), "targets")
        labels = _follow(labels, target)
        ends = [target.select(F.col("a").alias(side), F.col("to").alias(f"new_{side}")) for side in ("a", "b")]
        edges = edges.join(ends[0], "a").join(ends[1], "b").select(
            F.greatest("new_a", "new_b").alias("a"), F.least("new_a", "new_b").alias("b"))
    labels = materialise(labels, "labels")
    smallest = materialise(labels.groupBy("label").agg(F.min("node").alias("smallest")), "smallest")
    return labels.join(smallest, "label").select("node", F.col("smallest").alias("label"))
