"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations is logarithmic in the length of the longest path, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tapehouse.scale.joins import salted_lookup_join
from tapehouse.scale.scratch import materialize, materialize_for_reuse


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute connected components from undirected edges `(a, b)`, returning `(node, root)` rows.

    `root` is the minimum node ID in the component. Roots and isolated nodes get no row.
    """
    directed_edges = materialize(
        edges.filter(col("a") != col("b"))
        .select(greatest("a", "b").alias("node"), least("a", "b").alias("root"))
        .distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = materialize(
            _small_star(materialize_for_reuse(_large_star(directed_edges)))
        )
    return directed_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    joined = salted_lookup_join(edges, min_neighbours, ["root"], spread_by="node")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = salted_lookup_join(edges, min_neighbours, ["node"], spread_by="root")
    return joined.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has degree 1."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("has_root", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("has_root").alias("has_root"), count("*").alias("n")
    )
    return degrees.filter((col("has_root") == 1) & (col("n") > 1)).isEmpty()
