"""Fit the random forest and decision tree with Spark ML. To save them, use ``models.registry``."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Model
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, col, xxhash64

from kinelake.models.trees import LEAF, ROOT, Node, TreeModel
from kinelake.runtime import cached, create_local_df, run_concurrently, new_temp_path
from kinelake.schemas import DOUBLE, FEATURES, INT, LONG, STRING, build_schema
from kinelake.settings import ACTIVITIES, FOREST, CLASSIFIER_CONFIGS, ClassifierConfig

# The partition count depends only on the training set size, so a given seed produces the same
# model regardless of the cluster or storage layout.
_EXAMPLES_PER_PARTITION = 500_000
_MIN_PARTITIONS = 8

_IMPORTANCES_SCHEMA = build_schema(
    feature_name=STRING,
    feature_index=INT,
    n_examples=LONG,
    importance=DOUBLE,
    importance_rank=INT,
)


@dataclass(frozen=True)
class FitResult:
    """Fitted models by name and the training set size. An empty training set yields no models."""

    models: dict[str, TreeModel]
    n_examples: int

    def by_name(
        self, configs: Sequence[ClassifierConfig] = CLASSIFIER_CONFIGS
    ) -> dict[str, TreeModel | None]:
        """Map each classifier name to its model, or to ``None`` if it was not fitted."""
        return {config.name: self.models.get(config.name) for config in configs}


def filter_examples(windows: DataFrame) -> DataFrame:
    """Keep the windows labelled with a known activity class."""
    return windows.filter(col("activity").isin(*ACTIVITIES))


def with_feature_vectors(windows: DataFrame) -> DataFrame:
    """Return the labelled examples with ``label`` as a double and the eleven ``features`` as an array."""
    return filter_examples(windows).withColumns(
        {"label": col("activity").cast("double"), "features": array(*FEATURES)}
    )


def fit_models(
    windows: DataFrame, configs: Sequence[ClassifierConfig] = CLASSIFIER_CONFIGS
) -> FitResult:
    """Fit all classifiers concurrently on the same examples. ``windows`` is scanned twice."""
    spark = windows.sparkSession
    with arranged_examples(windows) as (examples, n_examples):
        training_set = to_ml_input(examples)

        def fit(config: ClassifierConfig) -> TreeModel:
            return to_tree_model(
                spark, config.name, build_estimator(config).fit(training_set)
            )

        fit_tasks = [partial(fit, config) for config in configs if n_examples]
        return FitResult(
            {model.name: model for model in run_concurrently(spark, *fit_tasks)},
            n_examples,
        )


def feature_importances(
    windows: DataFrame, config: ClassifierConfig = FOREST
) -> DataFrame:
    """Fit a new model and rank the features by their share of the impurity decrease."""
    importances = [0.0] * len(FEATURES)
    with arranged_examples(windows) as (examples, n_examples):
        training_set = to_ml_input(examples)
        if n_examples:
            importances = (
                build_estimator(config)
                .fit(training_set)
                .featureImportances.toArray()
                .tolist()
            )
    ranked_indices = sorted(
        range(len(FEATURES)), key=lambda index: (-importances[index], index)
    )
    rows = [
        (FEATURES[index], index, n_examples, importances[index], rank)
        for rank, index in enumerate(ranked_indices, start=1)
    ]
    return create_local_df(windows.sparkSession, rows, _IMPORTANCES_SCHEMA)


def build_estimator(
    config: ClassifierConfig,
) -> DecisionTreeClassifier | RandomForestClassifier:
    """Build the Spark ML estimator for a classifier config."""
    common_params = {
        "impurity": "gini",
        "maxDepth": config.max_depth,
        "maxBins": config.max_bins,
        "seed": config.seed,
    }
    if config.n_trees == 1:
        return DecisionTreeClassifier(**common_params)
    return RandomForestClassifier(
        numTrees=config.n_trees, featureSubsetStrategy="sqrt", **common_params
    )


def to_ml_input(windows: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Convert examples to Spark ML input. Metadata declares three classes even if one is absent."""
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(ACTIVITIES)}}
    features_metadata = {"ml_attr": {"num_attrs": len(features)}}
    return filter_examples(windows).select(
        col("activity").cast("double").alias("label", metadata=label_metadata),
        array_to_vector(array(*features)).alias("features", metadata=features_metadata),
    )


def to_tree_model(spark: SparkSession, name: str, ml_model: Model) -> TreeModel:
    """Convert a fitted Spark ML tree or forest. PySpark exposes its nodes only in the saved files."""
    location = new_temp_path(spark, "fitted")
    ml_model.write().save(location)
    nodes_by_tree: dict[int, dict[int, Row]] = {}
    for row in spark.read.parquet(f"{location}/data").collect():
        tree_no, node = (row.treeID, row.nodeData) if "treeID" in row else (0, row)
        nodes_by_tree.setdefault(tree_no, {})[node.id] = node
    return TreeModel(
        name,
        {
            i: dict(_renumber_nodes(nodes_by_tree[i], 0, ROOT))
            for i in sorted(nodes_by_tree)
        },
    )


def _renumber_nodes(
    nodes_by_id: dict[int, Row], node_id: int, node_no: int
) -> Iterator[tuple[int, Node]]:
    node = nodes_by_id[node_id]
    label = int(node.prediction)
    if node.leftChild < 0:
        yield node_no, Node(LEAF, 0.0, label)
        return
    yield node_no, Node(
        node.split.featureIndex, node.split.leftCategoriesOrThreshold[0], label
    )
    yield from _renumber_nodes(nodes_by_id, node.leftChild, 2 * node_no)
    yield from _renumber_nodes(nodes_by_id, node.rightChild, 2 * node_no + 1)


def training_partitions(n_examples: int, min_partitions: int = 1) -> int:
    """Return the training set's partition count, which caps the parallelism of a single fit."""
    return max(min_partitions, n_examples // _EXAMPLES_PER_PARTITION)


@contextmanager
def arranged_examples(
    windows: DataFrame, *, min_partitions: int = _MIN_PARTITIONS
) -> Iterator[tuple[DataFrame, int]]:
    """Yield deterministically partitioned examples, cached within the context, and their count.

    The random forest samples rows by position. Partitioning and sorting by content hash ensures
    that a partition recomputed after executor loss produces the same samples.
    """
    examples = filter_examples(windows)
    n_examples = examples.count()
    n_partitions = training_partitions(n_examples, min_partitions)
    partitioned = (
        examples.select(
            xxhash64(*sorted(windows.columns)).alias("place"), "activity", *FEATURES
        )
        .repartition(n_partitions, "place")
        .sortWithinPartitions("place")
    )
    with cached(partitioned.drop("place")) as cached_df:
        yield cached_df, n_examples
