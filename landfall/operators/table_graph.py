"""Foreign key graph operations: topological load order, transitive closure and connected components.

All databases are traversed together using iterative joins, so no graph has to fit in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.operators.schemas import get_latest_captures
from landfall.operators.skew import skew_aware_join, materialize_for_size_stats
from landfall.scratch import (
    CHANGED,
    materialize,
    expand_frontier,
    iterate_until_converged,
)

_DATABASE = "table_schema"
_TABLE = [_DATABASE, "table_name"]
_PARENT = [_DATABASE, "parent"]
# Cap on path length; only cyclic paths reach it.
_INFINITE_DEPTH = 2**29


class TableGraph:
    """Graph of tables and foreign keys built from each database's latest capture in ``columns_df``."""

    def __init__(self, columns_df: DataFrame):
        target = F.nullif(F.col("referenced_table"), F.col("table_name"))
        # In addition to its edges, each table has one vertex row with a null parent.
        parent_or_null = F.explode(F.array(target, F.lit(None))).alias("parent")
        graph = materialize(
            get_latest_captures(columns_df, "referenced_table")
            .select(*_TABLE, parent_or_null)
            .distinct()
        )
        self._tables = graph.filter(F.col("parent").isNull()).select(_TABLE)
        self._links = graph.filter(F.col("parent").isNotNull())

    def load_waves(self) -> DataFrame:
        """Return each table's ``parent_count`` and load ``wave``, its topological level with parents first.

        Tables that are part of a cycle, or depend on one, are marked ``blocked`` and have a null wave.
        """
        graph = self._inner_links()
        remaining, paths = expand_frontier(
            graph.withColumn("length", F.lit(0)),
            lambda paths, _: _compress_paths(paths),
        )
        waves = (
            paths.filter(F.col("parent").isNull())
            .groupBy(_TABLE)
            .agg(F.max("length").alias("wave"))
        )
        blocked = (
            remaining.filter(F.col("parent").isNotNull())
            .select(*_TABLE, F.lit(True).alias("blocked"))
            .distinct()
        )
        parent_counts = graph.groupBy(_TABLE).agg(
            F.count("parent").cast("int").alias("parent_count")
        )
        load_order = (
            parent_counts.join(waves, _TABLE)
            .join(blocked, _TABLE, "left")
            .fillna({"blocked": False})
        )
        return load_order.withColumn("wave", F.when(~F.col("blocked"), F.col("wave")))

    def linked_groups(self) -> DataFrame:
        """Return the label (minimum table name) and size of each table's weakly connected component."""
        return _find_connected_components(materialize(self._inner_links())).select(
            *_TABLE, "group_name", "group_size"
        )

    def closure(self, table_lists: DataFrame, owner: str) -> DataFrame:
        """Return the transitive dependency closure for each row of ``owner``, ``table_schema`` and array ``listed``.

        ``distance`` is the shortest path length from a listed table. Tables missing from the capture
        are still returned, with ``in_capture`` set to false.
        """

        def get_next_frontier(frontier: DataFrame, visited: DataFrame) -> DataFrame:
            parents = skew_aware_join(frontier, self._links, _TABLE).select(
                owner, *_PARENT, F.col("distance") + 1
            )
            unvisited = (
                parents.toDF(*visited.columns)
                .distinct()
                .join(visited, [owner, *_TABLE], "left_anti")
            )
            return unvisited.withColumn(CHANGED, F.lit(True))

        seeds = table_lists.select(
            owner,
            _DATABASE,
            F.explode("listed").alias("table_name"),
            F.lit(0).alias("distance"),
        )
        _, visited = expand_frontier(seeds, get_next_frontier)
        captured_tables = self._tables.withColumn("in_capture", F.lit(True))
        return skew_aware_join(visited, captured_tables, _TABLE, "left").select(
            owner,
            "table_name",
            "distance",
            F.col("in_capture").isNotNull().alias("in_capture"),
        )

    def _inner_links(self) -> DataFrame:
        """Return the vertex rows and the edges whose target table is in the capture."""
        internal_edges = skew_aware_join(
            self._links, self._tables.toDF(*_PARENT), _PARENT, "left_semi"
        )
        return self._tables.unionByName(internal_edges, allowMissingColumns=True)


def _compress_paths(paths: DataFrame) -> DataFrame:
    """Run one iteration of path compression for tables whose load wave is still unresolved.

    ``length`` is a lower bound on the wave for a vertex row, and the number of skipped tables for an
    edge. An edge to a resolved table becomes a lower bound. An edge to a table with a single parent
    jumps to that parent (pointer jumping), so a chain resolves in a logarithmic number of iterations.
    """
    is_edge = F.col("parent").isNotNull()
    tables = paths.groupBy(_TABLE).agg(
        F.count("parent").alias("links"),
        F.max(F.when(~is_edge, F.col("length"))).alias("least_wave"),
        F.max("parent").alias("onward"),
        F.max(F.when(is_edge, F.col("length"))).alias("onward_length"),
    )
    compressible = tables.filter(F.col("links") <= 1).withColumnRenamed(
        "table_name", "parent"
    )
    joined = skew_aware_join(paths.filter(is_edge), compressible, _PARENT, "left")

    def extend_path(parent: Column, extra_length: Column) -> Column:
        length = F.least(F.col("length") + extra_length, F.lit(_INFINITE_DEPTH))
        return F.struct("table_name", parent.alias("parent"), length.alias("length"))

    null_parent = F.lit(None).cast("string").alias("parent")
    min_wave_row = extend_path(null_parent, F.col("least_wave") + 1)
    # Keep a resolved table while it has dependents, since edges that skip over them will point to it next.
    resolved_parent = F.struct(
        F.col("parent").alias("table_name"),
        null_parent,
        F.col("least_wave").alias("length"),
    )
    next_paths = (
        F.when(F.col("links") == 0, F.array(min_wave_row, resolved_parent))
        .when(
            F.col("links") == 1,
            F.array(
                min_wave_row, extend_path(F.col("onward"), F.col("onward_length") + 1)
            ),
        )
        .otherwise(F.array(extend_path(F.col("parent"), F.lit(0))))
    )
    unresolved = tables.filter(F.col("links") > 0).select(
        *_TABLE, F.col("least_wave").alias("length")
    )
    return (
        joined.select(
            _DATABASE, F.inline(next_paths), (F.col("links") == 0).alias(CHANGED)
        )
        .unionByName(unresolved, allowMissingColumns=True)
        .groupBy(*_TABLE, "parent")
        .agg(F.max("length").alias("length"), F.bool_or(CHANGED).alias(CHANGED))
    )


def _find_connected_components(graph: DataFrame) -> DataFrame:
    """Find connected components by propagating the minimum table name as the component label.

    Following labels as well as edges shortcuts long chains, so the number of iterations is logarithmic.
    """
    edges = graph.filter(F.col("parent").isNotNull()).select(*_TABLE, "parent")
    edges = edges.union(edges.select(_DATABASE, "parent", "table_name"))

    def propagate_labels(labels: DataFrame, _: int) -> DataFrame:
        parent_labels = labels.toDF(*_PARENT, "offer")
        neighbour_labels = (
            skew_aware_join(edges, parent_labels, _PARENT)
            .groupBy(_TABLE)
            .agg(F.min("offer").alias("offer"))
        )
        forwarded_labels = neighbour_labels.join(labels, _TABLE).select(
            _DATABASE, "group_name", "offer"
        )
        shortcut_labels = skew_aware_join(
            labels.toDF(*_TABLE, "parent"), parent_labels, _PARENT
        ).select(*_TABLE, "offer")
        min_labels = (
            neighbour_labels.union(forwarded_labels)
            .union(shortcut_labels)
            .groupBy(_TABLE)
            .agg(F.min("offer").alias("offer"))
        )
        return labels.join(min_labels, _TABLE).select(
            *_TABLE,
            F.col("offer").alias("group_name"),
            (F.col("offer") < F.col("group_name")).alias(CHANGED),
        )

    initial_labels = graph.filter(F.col("parent").isNull()).select(
        *_TABLE, F.col("table_name").alias("group_name")
    )
    labels = iterate_until_converged(initial_labels, propagate_labels)
    component_keys = [_DATABASE, "group_name"]
    return skew_aware_join(
        labels,
        materialize_for_size_stats(
            labels.groupBy(component_keys).agg(
                F.count(F.lit(1)).cast("int").alias("group_size")
            )
        ),
        component_keys,
    )
