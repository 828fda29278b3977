"""Evaluate fitted models against labelled examples."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import product, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    length,
    lit,
    posexplode,
    sequence,
    struct,
    try_divide,
    when,
)

from kinelake.functions.labels import count_misclassified, label_counts
from kinelake.models.training import filter_examples
from kinelake.models.trees import LEAF, TreeModel, with_prediction
from kinelake.runtime import create_local_df
from kinelake.schemas import MODEL_NODES
from kinelake.settings import ACTIVITIES

# Models keyed by the prefix of their output columns. ``None`` marks a missing model.
NamedModels = Mapping[str, TreeModel | None]


def with_predictions(windows: DataFrame, models: NamedModels) -> DataFrame:
    """Add a column ``<name>_predicted`` for each model."""
    for name, model in models.items():
        windows = with_prediction(windows, model, f"{name}_predicted")
    return windows


def error_counts(
    windows: DataFrame, models: NamedModels, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_windows`` and, for each model, ``<name>_wrong`` and ``<name>_error_rate``.

    Only labelled examples are counted. Metrics are null for a missing model.
    """
    error_aggs = {
        name: (
            count_misclassified(f"{name}_predicted")
            if model
            else lit(None).cast("long")
        )
        for name, model in models.items()
    }
    error_rates = {
        f"{name}_error_rate": try_divide(f"{name}_wrong", "n_windows")
        for name in models
    }
    return (
        with_predictions(filter_examples(windows), models)
        .groupBy(*by)
        .agg(
            count("*").alias("n_windows"),
            *(error_aggs[n].alias(f"{n}_wrong") for n in models),
        )
        .withColumns(error_rates)
    )


def count_errors(windows: DataFrame, models: NamedModels) -> dict[str, int | None]:
    """Count each model's misclassified examples in a single pass."""
    totals = error_counts(windows, models).first()
    return {name: totals[f"{name}_wrong"] for name in models}


def confusion_matrix(windows: DataFrame, models: NamedModels) -> DataFrame:
    """Return one row per model, true label and predicted label, including zero-count cells."""

    def count_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("n"))), lit(0))

    def build_cell(name: str, activity: int, predicted: int) -> Column:
        prediction_col = col(f"{name}_predicted")
        in_class = col("activity") == activity
        n_windows = count_where(in_class & (prediction_col == predicted))
        n_errors = count_where(prediction_col != col("activity"))
        return struct(
            lit(name).alias("model_name"),
            lit(activity).alias("activity"),
            lit(predicted).alias("predicted"),
            n_windows.alias("n_windows"),
            try_divide(n_windows, count_where(in_class)).alias("class_share"),
            try_divide(n_errors, count_where(prediction_col.isNotNull())).alias(
                "error_rate"
            ),
        )

    cells = starmap(build_cell, product(models, ACTIVITIES, ACTIVITIES))
    return (
        with_predictions(filter_examples(windows), models)
        .groupBy("activity", *(f"{name}_predicted" for name in models))
        .agg(count("*").alias("n"))
        .agg(array(*cells).alias("cells"))
        .select(inline("cells"))
    )


def node_statistics(windows: DataFrame, models: Sequence[TreeModel]) -> DataFrame:
    """Compute per-label example counts and Gini impurity for every node.

    Examples are aggregated at the leaves only. That small result is then rolled up to the
    ancestors, whose node numbers are binary prefixes of the leaf's number.
    """
    spark = windows.sparkSession
    tree_key = ["model_name", "tree_no"]
    count_cols = [f"n_{label}" for label in ACTIVITIES]
    tree_ids = [
        struct(lit(model.name), lit(tree_no))
        for model in models
        for tree_no in model.trees
    ]
    tree_lookup = array(*tree_ids).cast(
        "array<struct<model_name: string, tree_no: bigint>>"
    )
    leaves = concat(
        array().cast("array<bigint>"), *(model.leaves() for model in models)
    )
    node_counts = (
        filter_examples(windows)
        .select("activity", posexplode(leaves).alias("tree_index", "leaf_no"))
        .groupBy("tree_index", "leaf_no")
        .agg(*label_counts("activity"))
        .withColumn("tree", tree_lookup[col("tree_index")])
        .withColumn("levels_up", explode(sequence(lit(0), _node_depth("leaf_no"))))
        .withColumn(
            "node_no", call_function("shiftright", col("leaf_no"), col("levels_up"))
        )
        .groupBy(*(f"tree.{name}" for name in tree_key), "node_no")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    nodes = reduce(
        DataFrame.unionByName,
        (model.to_frame(spark) for model in models),
        create_local_df(spark, [], MODEL_NODES),
    )
    n_examples = sum(col(name) for name in count_cols)
    return nodes.join(node_counts, [*tree_key, "node_no"], "left").select(
        *tree_key,
        "node_no",
        _node_depth("node_no").alias("depth"),
        (col("feature_index") == LEAF).alias("is_leaf"),
        *(coalesce(name, lit(0)).alias(name) for name in count_cols),
        (1 - sum((col(name) / n_examples) ** 2 for name in count_cols)).alias("gini"),
    )


def _node_depth(node_no: str) -> Column:
    return length(F.bin(node_no)) - 1
