"""Represent fitted models as node tables and apply them as native column expressions.

In a node table the root of a tree is node 1, and an internal node ``n`` routes a row to ``2n`` if
the split feature is at most the threshold, otherwise to ``2n + 1``. A forest uses hard majority
voting, with one vote per tree. (Spark ML's ``transform`` sums class probabilities instead.)
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, expr, lit, transform

from kinelake.functions.labels import majority_label, count_votes
from kinelake.runtime import create_local_df
from kinelake.schemas import FEATURES, MODEL_NODES
from kinelake.settings import ACTIVITIES

LEAF = -1
ROOT = 1


class InvalidModelError(ValueError):
    """Raised when a node table describes incomplete or malformed trees."""


class Node(NamedTuple):
    feature_index: int
    threshold: float
    activity: int


Tree = Mapping[int, Node]


@dataclass(frozen=True)
class TreeModel:
    """One or more decision trees, keyed by tree number and then node number."""

    name: str
    trees: Mapping[int, Tree]

    def __post_init__(self) -> None:
        for tree_no, tree in self.trees.items():
            if ROOT not in tree or not all(
                _is_valid_node(tree, node_no) for node_no in tree
            ):
                raise InvalidModelError(
                    f"Tree {tree_no} of model {self.name!r} is malformed."
                )

    def leaves(self) -> Column:
        """Return an array column of the leaf reached in each tree, in the order of ``trees``."""
        return self._descend(lambda node_no, _: f"{node_no}L")

    def labels(self) -> Column:
        """Return an array column of each tree's predicted label."""
        return self._descend(lambda _, node: str(node.activity))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Convert the model to a node table."""
        rows = (
            (self.name, tree_no, node_no, *node)
            for tree_no, tree in self.trees.items()
            for node_no, node in tree.items()
        )
        return create_local_df(spark, rows, MODEL_NODES)

    def _descend(self, leaf_to_sql: Callable[[int, Node], str]) -> Column:
        """Build an array column with the value of the leaf reached in each tree."""

        def subtree_to_sql(tree: Tree, node_no: int) -> str:
            node = tree[node_no]
            if node.feature_index == LEAF:
                return leaf_to_sql(node_no, node)
            condition = f"{FEATURES[node.feature_index]} <= {node.threshold!r}D"
            return f"if({condition}, {subtree_to_sql(tree, 2 * node_no)}, {subtree_to_sql(tree, 2 * node_no + 1)})"

        values = array(
            *(expr(subtree_to_sql(tree, ROOT)) for tree in self.trees.values())
        )
        # Whole-stage codegen would inline all trees into one method, too large for the JVM to
        # compile. A no-op lambda disables it for this projection, so Spark emits smaller methods.
        return concat(values, transform(array(), lambda x: x))


def with_votes(
    windows: DataFrame, model: TreeModel | None, name: str = "votes"
) -> DataFrame:
    """Add an array column of vote counts per label, or null if there is no model."""
    if model is None:
        return windows.withColumn(name, lit(None).cast("array<int>"))
    return windows.withColumn(name, model.labels()).withColumn(
        name, count_votes(col(name))
    )


def with_prediction(
    windows: DataFrame, model: TreeModel | None, name: str = "predicted"
) -> DataFrame:
    """Add the majority-vote label, or null if there is no model. Ties go to the lowest label."""
    return with_votes(windows, model, name).withColumn(name, majority_label(col(name)))


def predict_leaf(model: TreeModel | None) -> Column:
    """Return the leaf a row reaches in a single-tree model, or null if there is no model."""
    return model.leaves()[0] if model else lit(None).cast("long")


def models_from_nodes(nodes: DataFrame | pa.Table) -> dict[str, TreeModel]:
    """Collect a node table into models keyed by name. Its size is bounded by config, not data volume."""
    if isinstance(nodes, DataFrame):
        rows = nodes.select(*MODEL_NODES.names).collect()
    else:
        rows = [tuple(map(row.get, MODEL_NODES.names)) for row in nodes.to_pylist()]
    if any(None in tuple(row) for row in rows):
        raise InvalidModelError("The node table has missing values.")
    models: dict[str, dict[int, dict[int, Node]]] = defaultdict(
        lambda: defaultdict(dict)
    )
    for name, tree_no, node_no, *node in sorted(rows):
        models[name][tree_no][node_no] = Node(*node)
    return {name: TreeModel(name, dict(trees)) for name, trees in models.items()}


def _is_valid_node(tree: Tree, node_no: int) -> bool:
    node = tree[node_no]
    if node.feature_index == LEAF:
        return node.activity in ACTIVITIES
    return (
        0 <= node.feature_index < len(FEATURES)
        and math.isfinite(node.threshold)
        and 2 * node_no in tree
        and 2 * node_no + 1 in tree
    )
