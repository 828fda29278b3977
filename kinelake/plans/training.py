"""Queries that train, deploy and inspect new models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kinelake.functions.labels import majority_label, vote_columns
from kinelake.jobs.ingest import store_readings, store_records
from kinelake.jobs.recognize import predict_windows, recognize
from kinelake.jobs.train import fit_and_save, train, training_windows
from kinelake.models.evaluation import count_errors, error_counts, with_predictions
from kinelake.models.training import filter_examples, feature_importances
from kinelake.models.trees import TreeModel, predict_leaf, with_prediction, with_votes
from kinelake.operators.history import history_windows
from kinelake.plans.inputs import load_deployed_models, create_registry, create_store
from kinelake.runtime import (
    create_local_df,
    materialize,
    run_concurrently,
    new_temp_path,
)
from kinelake.schemas import (
    HISTORY_WINDOWS,
    LONG,
    RECORD_KEY,
    STRING,
    WINDOW_KEY,
    build_schema,
)
from kinelake.settings import FOREST, TREE, ClassifierConfig
from kinelake.sources.tables import read_table, get_table_path

_COMPARISON = build_schema(
    model_name=STRING,
    n_examples=LONG,
    n_new_examples=LONG,
    old_wrong=LONG,
    new_wrong=LONG,
)


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the forest, and return its votes and prediction for each example."""
    examples, forest = _train_and_load(spark, data_dir, FOREST)
    votes = col("votes")
    return with_votes(examples, forest).select(
        *RECORD_KEY,
        "activity",
        *vote_columns(votes),
        majority_label(votes).alias("predicted"),
    )


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the decision tree, and return its leaf and prediction for each example."""
    examples, tree = _train_and_load(spark, data_dir, TREE)
    return with_prediction(examples, tree).select(
        *RECORD_KEY, "activity", predict_leaf(tree).alias("leaf_no"), "predicted"
    )


def train_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save both models on windows of the raw sample history, and classify them."""
    windows = history_windows(read_table(spark, data_dir, "stored_samples"))
    examples = materialize(filter_examples(windows).select(*HISTORY_WINDOWS.names))
    predictions = with_predictions(
        examples, fit_and_save(examples, create_registry(spark)).by_name()
    )
    return predictions.select(
        *WINDOW_KEY, "n_samples", "forest_predicted", "tree_predicted"
    )


def cold_start_recognition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the uploads into an empty store, train the forest, and classify all requests."""
    store = create_store(spark, data_dir)
    registry = create_registry(spark)
    uploads = read_table(spark, data_dir, "uploads")

    def store_features_and_train() -> int:
        store_records(store, uploads)
        return fit_and_save(store.features.read(), registry, [FOREST]).n_examples

    _, n_examples = run_concurrently(
        spark, lambda: store_readings(store, uploads), store_features_and_train
    )
    forest = registry.load(FOREST.name)
    n_errors = count_errors(store.features.read(), {"forest": forest})["forest"]
    error_pct = 100 * n_errors / n_examples if forest else None
    requests = read_table(spark, data_dir, "recognition_requests")
    return predict_windows(requests, "request_id", forest).select(
        "request_id",
        "window_start",
        "predicted",
        lit(n_examples).cast("long").alias("n_examples"),
        lit(error_pct).cast("double").alias("train_error_pct"),
    )


def recognize_or_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all JSON requests with an empty registry, so the job trains a model from the store."""
    store = create_store(spark, data_dir, "samples", "features")
    registry = create_registry(spark)
    replies = recognize(
        spark,
        get_table_path(data_dir, "request_bodies"),
        registry.location,
        new_temp_path(spark, "replies"),
        store_location=store.location,
    )
    source, windows = training_windows(store)
    metrics = error_counts(windows, {"forest": registry.load(FOREST.name)}).first()
    return replies.drop("received_at").withColumns(
        {
            "source": lit(source),
            "n_examples": lit(metrics.n_windows).cast("long"),
            "n_wrong": lit(metrics.forest_wrong).cast("long"),
        }
    )


def refresh_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the uploads, retrain the deployed models, and compare old and new error counts."""
    store = create_store(spark, data_dir, "features")
    registry = create_registry(spark, data_dir)
    old_models = load_deployed_models(spark, data_dir)
    n_new = filter_examples(
        store_records(store, read_table(spark, data_dir, "uploads"))
    ).count()

    records = store.features.read()
    fit_result = fit_and_save(records, registry)
    all_models = {
        **{f"old_{name}": model for name, model in old_models.items()},
        **{f"new_{name}": fit_result.models.get(name) for name in old_models},
    }
    errors = (
        count_errors(records, all_models)
        if fit_result.models
        else dict.fromkeys(all_models, 0)
    )
    rows = [
        (
            name,
            fit_result.n_examples,
            n_new,
            errors[f"old_{name}"],
            errors[f"new_{name}"],
        )
        for name in old_models
    ]
    return create_local_df(spark, rows, _COMPARISON)


def export_forest_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest and publish it as a node table that the recognition jobs can load."""
    registry = create_registry(spark)
    fit_and_save(read_table(spark, data_dir, "stored_features"), registry, [FOREST])
    return registry.nodes(FOREST.name)


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest and rank the eleven features by importance."""
    return feature_importances(read_table(spark, data_dir, "stored_features"))


def _train_and_load(
    spark: SparkSession, data_dir: str, learner: ClassifierConfig
) -> tuple[DataFrame, TreeModel | None]:
    """Train on the feature table, and return the training examples and the reloaded model."""
    store = create_store(spark, data_dir, "features")
    registry = create_registry(spark)
    train(spark, store.location, registry.location, [learner])
    return filter_examples(store.features.read()), registry.load(learner.name)
