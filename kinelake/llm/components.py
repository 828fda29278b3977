"""Distributed connected components for graphs that may not fit on a single machine."""

from __future__ import annotations

from collections.abc import Hashable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from kinelake.llm.frames import Columns, map_groups
from kinelake.operators.skew import LookupTable
from kinelake.runtime import materialize


class DisjointSets:
    """Union-find with path halving. Items that have never been merged are singleton sets."""

    def __init__(self) -> None:
        self._parents: dict[Hashable, Hashable] = {}

    def root(self, item: Hashable) -> Hashable:
        while (parent := self._parents.get(item, item)) != item:
            self._parents[item] = item = self._parents.get(parent, parent)
        return item

    def join(self, left: Hashable, right: Hashable) -> None:
        """Merge two sets under the smaller root, so the result is independent of merge order."""
        smaller, larger = sorted((self.root(left), self.root(right)))
        self._parents[larger] = smaller


def connected_components(
    links: DataFrame, *, links_per_task: int = 200_000, seed: int = 0
) -> DataFrame:
    """Return each ``node`` of the (``one``, ``other``) edges with its ``component`` representative.

    Uses randomized graph contraction: each node merges into the neighbour that ranks first in a
    random order. Each round removes a constant fraction of the nodes in expectation regardless of
    topology, so the number of rounds is logarithmic. Contraction stops once the remaining edges
    fit in a single task.
    """
    links = materialize(links)
    if links.count() <= links_per_task:
        node_type = links.schema["one"].dataType.simpleString()
        schema = f"node {node_type}, component {node_type}"
        return map_groups(
            links.withColumn("rest", lit(True)), ["rest"], _local_components, schema
        )

    endpoints = array("one", "other")
    min_endpoint = least(
        *(
            struct(
                xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("node")
            )
            for endpoint in ("one", "other")
        )
    )
    neighbours = links.select(
        explode(endpoints).alias("node"), min_endpoint.alias("first")
    )
    merge_targets = LookupTable(
        neighbours.groupBy("node").agg(F.min("first")["node"].alias("into")), ["node"]
    )
    for endpoint, opposite in (("one", "other"), ("other", "one")):
        joined = merge_targets.join(
            links.withColumnRenamed(endpoint, "node"), spread_by=opposite
        )
        links = joined.select(col("into").alias(endpoint), opposite)
    contracted = (
        links.filter(col("one") != col("other"))
        .select(array_min(endpoints).alias("one"), array_max(endpoints).alias("other"))
        .distinct()
    )
    components = connected_components(
        contracted, links_per_task=links_per_task, seed=seed + 1
    )
    component_lookup = LookupTable(
        components.withColumnRenamed("node", "into"), ["into"]
    )
    labelled = component_lookup.join(merge_targets.rows, "left", spread_by="node")
    return labelled.select("node", coalesce("component", "into").alias("component"))


def _local_components(links: pa.Table) -> Columns:
    src_nodes = links["one"].to_pylist()
    dst_nodes = links["other"].to_pylist()
    union_find = DisjointSets()
    for src, dst in zip(src_nodes, dst_nodes, strict=True):
        union_find.join(src, dst)
    nodes = sorted({*src_nodes, *dst_nodes})
    return {"node": nodes, "component": list(map(union_find.root, nodes))}
