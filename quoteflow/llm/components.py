"""Connected components of a graph too large for one machine, by contraction.

In each round every node joins the neighbour (or itself) with the smallest
random priority of that round; edges are then redrawn between the joined
nodes. The number of edges falls by a constant factor on average, whatever
the shape of the graph, so long chains need few rounds too. Each round is a
grouped minimum and two joins; no node's neighbours are ever gathered. The
joins shuffle: broadcast tables of all rounds together could fill the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.session import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` for every node of ``edges`` (``a``, ``b``).

    ``component`` is one of the component's own nodes. Loops, repeated edges
    and either direction are fine; edges with a null end are ignored.
    """
    edges = edges.select("a", "b").where("a != b").distinct()
    edges = materialise(edges, "edges")
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        priority = F.struct(F.xxhash64("b", F.lit(len(steps))), F.col("b"))
        both = edges.union(edges.select("b", "a")).union(edges.select("a", "a")).union(edges.select("b", "b"))
        step = both.groupBy(F.col("a").alias("node")).agg(F.min_by("b", priority).alias("to"))
        step = materialise(step, "component-step").hint("merge")
        steps.append(step)
        redrawn = (
            edges.join(step.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
            .join(step.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
            .where("x != y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct()
        )
        edges = materialise(redrawn, "edges")
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = steps[-1].select("node", F.col("to").alias("component"))
    for step in reversed(steps[:-1]):
        later = labels.select(F.col("node").alias("to"), "component")
        labels = step.join(later.hint("merge"), "to", "left").select("node", F.coalesce("component", "to").alias("component"))
    return labels
