"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node merges into the node with the lowest hash among itself and its neighbours. This removes
a constant fraction of the nodes on average, regardless of topology, so even a long chain takes a logarithmic number
of iterations, each processing only the remaining edges. The first iteration compares node IDs instead of hashes,
which collapses a star of any size in one step if its centre has the lowest ID.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tillworks.sources.scratch import checkpoint, checkpoint_iteration


def _find_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each ``node`` in the edge list to the ``target`` it merges into in this iteration."""

    def build_sort_key(endpoint: str) -> Column:
        priority = lit(0) if iteration == 1 else xxhash64(endpoint, lit(iteration))
        return struct(priority.alias("draw"), col(endpoint).alias("id"))

    a, b = build_sort_key("a"), build_sort_key("b")
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), least(a, b).alias("lowest")
    )
    return endpoints.groupBy("node").agg(F.min("lowest")["id"].alias("target"))


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Replace each endpoint with its merge target, then drop self-loops and duplicate edges."""
    for endpoint in "ab":
        edges = (
            edges.join(targets.toDF(endpoint, "target"), endpoint)
            .withColumn(endpoint, col("target"))
            .drop("target")
        )
    remaining = edges.filter(col("a") != col("b"))
    return remaining.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per ``node`` in a two-column edge list, labelled with its ``component``."""
    edges = checkpoint(edges.toDF("a", "b"))
    merges = []
    for iteration in count(1):
        merges.append(checkpoint(_find_merge_targets(edges, iteration)))
        edges = checkpoint_iteration(_contract_edges(edges, merges[-1]), iteration)
        if edges.isEmpty():
            break

    # A component is labelled by its final node and the iteration that completed it. Labels propagate backwards
    # through the iterations, so the smallest joins run first.
    labels = None
    for iteration, targets in reversed(list(enumerate(merges))):
        component = struct(lit(iteration).alias("completed"), "target")
        if labels is not None:
            targets = targets.join(labels.toDF("target", "later"), "target", "left")
            component = coalesce("later", component)
        labels = targets.select("node", component.alias("component"))
    return labels
