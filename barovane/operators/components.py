"""Connected components of a graph represented as an edge list."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, struct, xxhash64

from barovane import scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with a representative node as its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): each node is replaced by the
    node with the lowest hash among itself and its neighbours, until no edges remain. The graph
    shrinks by a constant factor per iteration, so even long chains converge quickly, and no step
    collects a whole component into a single task.
    """
    mappings = []
    for iteration in itertools.count():
        symmetric_edges = edges.selectExpr(
            "inline(array(struct(a, b), struct(b AS a, a AS b)))"
        )
        hashed_nodes = [
            struct(xxhash64(lit(iteration), end), col(end).alias("node"))
            for end in "ab"
        ]
        representative = F.min(least(*hashed_nodes))["node"].alias("component")
        mapping = scratch.materialize(
            symmetric_edges.groupBy(col("a").alias("node")).agg(representative)
        )
        mappings.append(mapping)
        edges, metrics = scratch.materialize_measured(
            edges.join(mapping.toDF("a", "new_a"), "a")
            .join(mapping.toDF("b", "new_b"), "b")
            .filter("new_a != new_b")
            .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
            .distinct(),
            edges=count("*"),
        )
        if not metrics["edges"]:
            break
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = mapping.join(
            labels.toDF("component", "final"), "component", "left"
        ).selectExpr("node", "coalesce(final, component) AS component")
    return labels
