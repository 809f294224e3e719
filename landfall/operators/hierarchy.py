"""Self-referencing tables, whose rows reference a parent row in the same table and database.

Traversals use pointer doubling, so a chain of a million rows takes twenty iterations and cycles
need no special handling. Joins on the parent key are salted, since many rows may share a parent.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.lineage import SOURCE_SCHEMA
from landfall.operators.ordered import OrderedGroups
from landfall.operators.pooled import lookup_by_source
from landfall.operators.skew import skew_aware_join
from landfall.runtime import union_all
from landfall.scratch import CHANGED, materialize, iterate_until_converged
from landfall.settings import Source


@dataclass(frozen=True)
class Hierarchy:
    """A parent-child table. ``key`` is unique and non-null within a ``database``; ``parent`` is unconstrained."""

    rows: DataFrame
    database: str
    key: str
    parent: str

    def roots(self) -> DataFrame:
        """Return each row's ``root_id``, ``depth`` and traversal ``state``.

        ``state`` is ``rooted`` if the path ends at a row with a null parent, ``dangling`` if it ends at a row
        whose parent does not exist, and ``cycle``, with a null root and depth, if it never ends.
        """
        database, key = self.database, self.key
        is_unresolved = F.col("state").isNull()

        def extend_paths(paths: DataFrame, ancestor_paths: DataFrame) -> DataFrame:
            """Extend each unresolved path with the one in ``ancestor_paths`` that starts at its next row."""
            path_struct = F.struct("state", "root_id", "depth", "_next")
            ancestors = ancestor_paths.select(
                database, F.col(key).alias("_next"), path_struct.alias("_above")
            )
            ancestor = F.col("_above")
            state = F.when(ancestor.isNull(), "dangling").otherwise(ancestor["state"])
            extended = skew_aware_join(
                paths.filter(is_unresolved), ancestors, [database, "_next"], "left"
            ).select(
                database,
                key,
                state.alias("state"),
                F.coalesce(ancestor["root_id"], "root_id").alias("root_id"),
                F.coalesce(F.col("depth") + 1 + ancestor["depth"], "depth").alias(
                    "depth"
                ),
                ancestor["_next"].alias("_next"),
                # While any acyclic path is unresolved, the one nearest its end resolves in this iteration.
                state.isNotNull().alias(CHANGED),
            )
            return extended.unionByName(
                paths.filter(~is_unresolved).withColumn(CHANGED, F.lit(False))
            )

        initial = self.rows.select(
            database,
            key,
            F.when(F.col(self.parent).isNull(), "rooted").alias("state"),
            F.col(key).alias("root_id"),
            F.lit(0).cast("bigint").alias("depth"),
            F.col(self.parent).alias("_next"),
        )
        # Most rows are leaves, so exclude them from the iteration and resolve them in one final step.
        parents = self.rows.select(database, F.col(self.parent).alias(key)).distinct()
        internal_nodes = initial.join(parents, [key, database], "left_semi")
        resolved = iterate_until_converged(
            internal_nodes, lambda paths, _: extend_paths(paths, paths)
        )
        return extend_paths(initial, resolved).select(
            database,
            key,
            F.coalesce("state", F.lit("cycle")).alias("state"),
            F.when(~is_unresolved, F.col("root_id")).alias("root_id"),
            F.when(~is_unresolved, F.col("depth")).cast("int").alias("depth"),
        )

    def closure(self, is_seed: Column) -> DataFrame:
        """Return the full rows matching ``is_seed`` and their ancestors, with the ``distance`` to the nearest seed."""
        database, key = self.database, self.key

        def propagate_distances(state: DataFrame, iteration: int) -> DataFrame:
            # Invariant: ``_ancestor`` is 2**iteration levels up, and all shorter distances are known.
            edges = state.filter(F.col("_ancestor").isNotNull())
            next_edges = edges.select(
                database,
                F.col(key).alias("_ancestor"),
                F.col("_ancestor").alias("_further"),
            )
            doubled_edges = skew_aware_join(
                edges.select(database, key, "_ancestor"),
                next_edges,
                [database, "_ancestor"],
            )
            visited = state.filter(F.col("distance").isNotNull())
            candidates = visited.select(
                database,
                F.col("_ancestor").alias(key),
                F.col("distance") + 2**iteration,
            )
            # Unvisited rows with no ancestor that far up are dropped, so the state keeps shrinking.
            distances = visited.select(database, key, "distance").union(
                candidates.dropna()
            )
            return (
                union_all([distances, doubled_edges.drop("_ancestor")])
                .groupBy(database, key)
                .agg(
                    F.max("_further").alias("_ancestor"),
                    F.min("distance").alias("distance"),
                )
                .withColumn(CHANGED, F.col("distance") >= 2**iteration)
            )

        initial = self.rows.select(
            database,
            key,
            F.col(self.parent).alias("_ancestor"),
            F.when(is_seed, 0).cast("bigint").alias("distance"),
        )
        reachable = iterate_until_converged(initial, propagate_distances).filter(
            F.col("distance").isNotNull()
        )
        distances = reachable.select(database, key, F.col("distance").cast("int"))
        return self.rows.join(distances, [key, database]).select(
            *self.rows.columns, "distance"
        )


def assign_global_ids(
    df: DataFrame, sources: Sequence[Source], key: str, parent: str
) -> DataFrame:
    """Assign ids that are unique across sources to rows with lineage columns, and map ``parent`` to those ids.

    ``global_id`` interleaves the per-source row numbers, so unlike a hash it is both collision-free
    and deterministic for any keys. ``id_sources`` counts the sources that use the key.
    """
    offsets = {
        source: offset
        for offset, source in enumerate(sorted(sources, key=lambda source: source.name))
    }
    ranked = OrderedGroups.of(df, [SOURCE_SCHEMA], [key]).row_number(df, "global_id")
    global_id = (
        (F.col("global_id") - 1) * len(offsets)
        + lookup_by_source(sources, offsets.get, "int")
        + 1
    )
    with_ids = materialize(ranked.withColumn("global_id", global_id))
    parents = with_ids.select(
        SOURCE_SCHEMA,
        F.col(key).alias(parent),
        F.col("global_id").alias("parent_global_id"),
    )
    # A key occurs at most once per source, which bounds the window partition size.
    id_sources = F.count(F.lit(1)).over(Window.partitionBy(key))
    return skew_aware_join(with_ids, parents, [SOURCE_SCHEMA, parent], "left").select(
        *with_ids.columns, "parent_global_id", id_sources.alias("id_sources")
    )
