"""Queries that run inference with the deployed models and evaluate them against labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kinelake.functions.labels import majority_label, vote_columns, vote_margin
from kinelake.jobs.recognize import predict_windows, recognize
from kinelake.models.evaluation import confusion_matrix, error_counts, node_statistics
from kinelake.models.trees import (
    TreeModel,
    predict_leaf,
    models_from_nodes,
    with_prediction,
    with_votes,
)
from kinelake.operators.history import history_windows
from kinelake.operators.timelines import (
    compute_activity_runs,
    check_session_labels,
    check_upload_labels,
    add_window_numbers,
    aggregate_daily_activity_time,
)
from kinelake.plans.inputs import load_deployed_models
from kinelake.runtime import new_temp_path
from kinelake.schemas import RECORD_KEY
from kinelake.sources.tables import read_table, get_table_path


def recognize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deployed forest's predicted activities for each JSON recognition request."""
    responses = recognize(
        spark,
        get_table_path(data_dir, "request_bodies"),
        get_table_path(data_dir, "model_nodes"),
        new_temp_path(spark, "replies"),
    )
    return responses.drop("received_at", "n_windows")


def recognize_with_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deployed tree's prediction and leaf node for each request window."""
    tree = load_deployed_models(spark, data_dir)["tree"]
    windows = predict_windows(
        read_table(spark, data_dir, "recognition_requests"), "request_id", tree
    )
    return add_window_numbers(windows, "request_id").select(
        "request_id",
        "window_start",
        "window_no",
        predict_leaf(tree).alias("leaf_no"),
        "predicted",
    )


def recognized_activity_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each request's consecutive windows into runs of the same predicted activity."""
    return compute_activity_runs(
        _predict_request_windows(spark, data_dir), "request_id"
    )


def daily_activity_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total duration per device, day and predicted activity."""
    return aggregate_daily_activity_time(
        _predict_request_windows(spark, data_dir), "request_id"
    )


def recognize_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the deployed forest's predictions on the raw history with each session's label."""
    windows = history_windows(read_table(spark, data_dir, "stored_samples"))
    return check_session_labels(
        with_prediction(windows, _load_deployed_forest(spark, data_dir))
    )


def upload_label_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each upload's label with the deployed forest's predictions."""
    uploads = read_table(spark, data_dir, "uploads")
    return check_upload_labels(
        predict_windows(uploads, "upload_id", _load_deployed_forest(spark, data_dir))
    )


def forest_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forest's votes per stored feature record and whether the single tree agrees."""
    models = load_deployed_models(spark, data_dir)
    votes = with_votes(read_table(spark, data_dir, "stored_features"), models["forest"])
    scored = with_prediction(votes, models["tree"], "tree_predicted")
    return scored.withColumn("forest_predicted", majority_label(col("votes"))).select(
        *RECORD_KEY,
        "activity",
        *vote_columns(col("votes")),
        "forest_predicted",
        vote_margin(col("votes")).alias("margin"),
        "tree_predicted",
        (col("forest_predicted") == col("tree_predicted")).alias("models_agree"),
    )


def model_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployed model's confusion matrix and error rate on the feature table."""
    records = read_table(spark, data_dir, "stored_features")
    return confusion_matrix(records, load_deployed_models(spark, data_dir))


def device_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both deployed models' error rates per device to find where they underperform."""
    records = read_table(spark, data_dir, "stored_features")
    return error_counts(records, load_deployed_models(spark, data_dir), by=["imei"])


def model_node_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labelled windows reaching each deployed node to find unused or impure branches."""
    models = models_from_nodes(read_table(spark, data_dir, "model_nodes"))
    return node_statistics(
        read_table(spark, data_dir, "stored_features"), list(models.values())
    )


def _load_deployed_forest(spark: SparkSession, data_dir: str) -> TreeModel | None:
    return load_deployed_models(spark, data_dir)["forest"]


def _predict_request_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "recognition_requests")
    return predict_windows(
        requests, "request_id", _load_deployed_forest(spark, data_dir)
    )
