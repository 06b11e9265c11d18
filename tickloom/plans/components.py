"""Connected components using the alternating large-star/small-star algorithm.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
edge count never grows, and a path graph converges in a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.plans.rows import join_summary
from tickloom.sources.files import materialize


def smallest_connected(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the two-column ``edges`` to ``root``, its component's minimum node.

    Root nodes have no row of their own in the result.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    edges = materialize(
        edges.where(F.col("high") != F.col("low")).distinct(), "components"
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "components")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    joined_df = join_summary(edges, min_neighbours, ["low"], "left")
    return joined_df.select("high", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        edges.join(min_neighbours, "high")
        .select(new_high.alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("points", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"), F.max("points").alias("points")
    )
    return degrees.where((F.col("points") == 1) & (F.col("edges") > 1)).isEmpty()
