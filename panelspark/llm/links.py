"""Build duplicate clusters from similarity links without materializing all pairs in a cluster.

Exact duplicates are collapsed to one representative before comparison. Each task that compares representatives
emits only their link counts and a spanning forest, and the forests are merged into connected components.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.operators.joins import join_lookup
from panelspark.workspace import ScratchScope, stage

LINK_STATS_SCHEMA = "id long, n_links long, root long"


class LinkAccumulator:
    """Track one task's link counts and union-find forest. Memory scales with the number of rows, not links."""

    def __init__(self, rows: pa.Table):
        self.ids = rows["id"].to_numpy()
        self.n_copies = rows["n_copies"].to_numpy()
        self.n_links = np.zeros(len(self.ids), np.int64)
        self.roots = np.arange(len(self.ids))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Count links and union the trees they connect. Pass each link once, as a pair of row indices."""
        np.add.at(self.n_links, left, self.n_copies[right])
        np.add.at(self.n_links, right, self.n_copies[left])
        while (roots_differ := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[roots_differ]]
            right = self.roots[right[roots_differ]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def to_table(self) -> pa.Table:
        """Return the linked rows in ``LINK_STATS_SCHEMA``; ``root`` is the minimum id in each row's tree."""
        min_ids = self.ids.copy()
        np.minimum.at(min_ids, self.roots, self.ids)
        link_stats = pa.table(
            {"id": self.ids, "n_links": self.n_links, "root": min_ids[self.roots]}
        )
        return link_stats.filter(self.n_links > 0)


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Return ``id, component_id`` for every non-root node, where the root is the minimum id in its component.

    Each iteration attaches a node to its smallest neighbour's smallest neighbour and rewires every other edge to the
    parents of its endpoints. Tree depth halves each time, so long chains converge in O(log n) iterations, and the edge
    count never grows. An iteration's staged edges are freed as soon as the next iteration's are written.
    """
    edges = edges.select(
        F.greatest(left, right).alias("high"), F.least(left, right).alias("low")
    ).where("high > low")
    previous_scope = ScratchScope()
    while True:
        parents = edges.groupBy("high").agg(F.min("low").alias("high_parent"))
        with_parents = join_lookup(
            join_lookup(edges, parents, "high"),
            parents.toDF("low", "low_parent"),
            "low",
        )
        src = F.when(F.col("low") == F.col("high_parent"), F.col("high")).otherwise(
            F.col("high_parent")
        )
        dst = F.coalesce("low_parent", "low")
        rewired = with_parents.select(
            F.greatest(src, dst).alias("high"),
            F.least(src, dst).alias("low"),
            ((src != F.col("high")) | (dst != F.col("low"))).alias("moved"),
        )
        with ScratchScope() as current_scope:
            merged = stage(
                rewired.where("high > low")
                .groupBy("high", "low")
                .agg(F.max("moved").alias("moved")),
                "edges",
            )
        previous_scope.free()
        edges = merged.drop("moved")
        previous_scope = current_scope
        if merged.where("moved").isEmpty():
            return edges.toDF("id", "component_id")


@dataclass(frozen=True)
class ExactDuplicateGroups:
    """Items deduplicated by id, and one representative (``fingerprint, id, n_copies``) per exact-duplicate group."""

    items: DataFrame
    representatives: DataFrame

    @classmethod
    def of(cls, rows: DataFrame) -> ExactDuplicateGroups:
        """Group ``id, size, fingerprint`` rows. Ids with only null or with conflicting fingerprints get no links."""
        unique_fingerprint = F.when(
            F.min("fingerprint") == F.max("fingerprint"), F.min("fingerprint")
        )
        by_id = rows.where(F.col("id").isNotNull()).groupBy("id")
        items = stage(
            by_id.agg(
                F.max("size").alias("size"), unique_fingerprint.alias("fingerprint")
            ),
            "items",
        )
        groups = items.where(F.col("fingerprint").isNotNull()).groupBy(
            "fingerprint", "size"
        )
        return cls(
            items,
            stage(
                groups.agg(F.min("id").alias("id"), F.count("*").alias("n_copies")),
                "copy-classes",
            ),
        )

    def resolve(self, link_stats: DataFrame) -> DataFrame:
        """Return ``id, size, n_links, component_id`` for every item, given the representatives' staged link stats."""
        degrees = link_stats.groupBy("id").agg(F.sum("n_links").alias("n_links"))
        components = connected_components(link_stats, "id", "root")
        groups = self.representatives.join(degrees, "id", "left").join(
            components, "id", "left"
        )
        groups = groups.select(
            "fingerprint",
            (F.coalesce("n_links", F.lit(0)) + F.col("n_copies") - 1).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
        return join_lookup(self.items, groups, "fingerprint", salt=True).select(
            "id",
            "size",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
