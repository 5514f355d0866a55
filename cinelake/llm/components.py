"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.tables import checkpointed


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of an edge; a component is named by its smallest node.

    Every round links each node's larger neighbours to its smallest neighbour,
    then each node's smaller neighbours to its smallest. No round adds edges,
    and the graph becomes stars in about log2 of the longest path rounds. The
    join of edges with the smallest neighbours is an ordinary one, so that
    adaptive execution can split the edges of a node with very many.
    Null ends and self-loops are ignored.
    """
    links = checkpointed(_canonical(edges.select(F.col(a).alias("a"), F.col(b).alias("b"))))
    previous = None
    while True:
        both = links.union(links.select("b", "a")).toDF("node", "other")
        # Larger neighbours move to the smallest node around, which may be the node itself.
        smallest = both.groupBy("node").agg(F.min("other").alias("least"))
        larger = (
            both.where("other > node")
            .join(smallest, "node")
            .select(F.least("node", "least").alias("a"), F.col("other").alias("b"))
        )
        larger = _canonical(larger)
        # Smaller neighbours and the node itself move to the smallest of them.
        roots = larger.groupBy("b").agg(F.min("a").alias("least"))
        moved = larger.join(roots, "b")
        links = checkpointed(
            _canonical(
                moved.select(F.col("least").alias("a"), F.col("a").alias("b")).union(
                    roots.select(F.col("least").alias("a"), "b")
                )
            )
        )
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == previous:
            return links.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
                links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
            )
        previous = state


def _canonical(links: DataFrame) -> DataFrame:
    return links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
