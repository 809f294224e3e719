"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.skew import skew_aware_join
from landfall.scratch import CHANGED, iterate_until_converged


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must be materialized, with ``low`` < ``high``. They are rewired until every component is
    a star centred on its root. The edge count never grows, the iteration count grows with the
    logarithm of the component size, and no adjacency lists are collected.
    """
    stars = iterate_until_converged(
        edges, lambda state, _: _small_star(_large_star(state))
    )
    return stars.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("least")
    )
    joined = skew_aware_join(
        edges, min_neighbours.withColumnRenamed("node", "low"), ["low"], "left"
    )
    return joined.select(
        "high",
        F.coalesce("least", "low").alias("low"),
        F.col("least").isNotNull().alias(CHANGED),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest node in its neighbourhood."""
    joined = edges.join(edges.groupBy("high").agg(F.min("low").alias("least")), "high")
    needs_update = F.col("low") != F.col("least")
    updated_edges = joined.select(
        F.when(needs_update, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("least").alias("low"),
        (needs_update | F.col(CHANGED)).alias(CHANGED),
    )
    return updated_edges.groupBy("high", "low").agg(F.bool_or(CHANGED).alias(CHANGED))
