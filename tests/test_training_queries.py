"""Test the invariants of model training queries and their accuracy on the sample data."""

from __future__ import annotations

import pytest

from kinelake.models.evaluation import count_errors
from kinelake.models.trees import models_from_nodes
from kinelake.plans import history_sql, shared_sql, store_sql, streams_sql, training
from kinelake.plans.streams import stream_recognize_while_retraining
from kinelake.schemas import FEATURES, RECORD_KEY, WINDOW_KEY
from kinelake.sources.tables import read_table
from tests.builders import to_sorted_tuples
from tests.comparison import assert_same_rows, run_sql


def error_rate(pdf, prediction_col="predicted"):
    return (pdf[prediction_col] != pdf["activity"]).mean()


def assert_columns_match_sql(result_df, columns, data_dir, sql):
    expected = run_sql(data_dir, f"SELECT {', '.join(columns)} FROM ({sql})")
    assert_same_rows(result_df.select(*columns), expected)


def test_forest_predicts_every_example_by_majority_vote(spark, sample_dir):
    result_df = training.train_random_forest(spark, sample_dir)
    assert_columns_match_sql(
        result_df, [*RECORD_KEY, "activity"], sample_dir, shared_sql.TRAINING_EXAMPLES
    )
    pdf = result_df.toPandas()
    votes = pdf[["votes_0", "votes_1", "votes_2"]].to_numpy()
    assert (votes.sum(axis=1) == 10).all()
    assert (votes.argmax(axis=1) == pdf.predicted).all()
    assert error_rate(pdf) < 0.1


def test_each_tree_leaf_predicts_its_most_frequent_label(spark, sample_dir):
    pdf = training.train_decision_tree(spark, sample_dir).toPandas()
    assert 1 < pdf.leaf_no.nunique() <= 512
    for _, leaf_pdf in pdf.groupby("leaf_no"):
        (label,) = set(leaf_pdf.predicted)
        assert label in set(leaf_pdf.activity.mode())
    assert error_rate(pdf) < 0.1


def test_forest_and_tree_trained_on_history_are_accurate(spark, sample_dir):
    result_df = training.train_from_history(spark, sample_dir)
    examples_sql = f"FROM ({history_sql.HISTORY_FEATURES}) WHERE activity IN (0, 1, 2)"
    assert_columns_match_sql(
        result_df, [*WINDOW_KEY, "n_samples"], sample_dir, examples_sql
    )
    pdf = result_df.toPandas()
    assert (
        max(error_rate(pdf, "forest_predicted"), error_rate(pdf, "tree_predicted"))
        < 0.1
    )


def compare_with_deployed_forest(result_df, data_dir):
    join_keys = ["request_id", "window_start"]
    assert_columns_match_sql(
        result_df, join_keys, data_dir, streams_sql.STREAM_RECOGNIZE
    )
    deployed_pdf = run_sql(data_dir, streams_sql.STREAM_RECOGNIZE).to_pandas()
    joined_pdf = result_df.toPandas().merge(deployed_pdf, on=join_keys)
    return joined_pdf.assign(agrees=joined_pdf.predicted_x == joined_pdf.predicted_y)


def test_cold_start_mostly_agrees_with_deployed_forest(spark, sample_dir):
    result_df = training.cold_start_recognition(spark, sample_dir)
    pdf = compare_with_deployed_forest(result_df, sample_dir)
    stored_records_sql = f"""
        SELECT DISTINCT ON (imei, timestamp_start) activity
        FROM ({shared_sql.UPLOAD_RECORDS}) ORDER BY received_at, id"""
    n_examples = run_sql(
        sample_dir, f"FROM ({stored_records_sql}) WHERE activity IN (0, 1, 2)"
    ).num_rows
    assert set(pdf.n_examples) == {n_examples}
    assert pdf.train_error_pct.max() < 15
    assert pdf.agrees.mean() > 0.75


def test_later_requests_are_scored_by_retrained_forests(spark, sample_dir):
    result_df = stream_recognize_while_retraining(spark, sample_dir)
    pdf = compare_with_deployed_forest(result_df, sample_dir).sort_values("received_at")
    assert pdf.model_version.is_monotonic_increasing and pdf.model_version.max() > 1
    assert pdf[pdf.model_version == 1].agrees.all()
    assert pdf.agrees.mean() > 0.75


def test_refreshed_models_are_at_least_as_accurate_as_deployed_models(
    spark, sample_dir
):
    merged_examples_sql = (
        f"FROM ({store_sql.INSERT_FEATURES_IF_ABSENT}) WHERE activity IN (0, 1, 2)"
    )
    expected_sql = f"""
        SELECT model_name, count(*) AS n_examples,
               count(*) - (SELECT count(*) FROM ({shared_sql.TRAINING_EXAMPLES})) AS n_new_examples,
               count(*) FILTER (predicted <> activity) AS old_wrong
        FROM ({shared_sql.unpivot_by_model(merged_examples_sql)}) GROUP BY model_name"""
    result_df = training.refresh_models(spark, sample_dir)
    assert_same_rows(result_df.drop("new_wrong"), run_sql(sample_dir, expected_sql))
    for row in result_df.collect():
        assert row.new_wrong <= row.old_wrong and row.new_wrong < 0.1 * row.n_examples


def test_exported_forest_can_be_loaded_and_is_accurate(spark, sample_dir):
    result_df = training.export_forest_nodes(spark, sample_dir)
    nodes_pdf = result_df.toPandas()
    assert set(nodes_pdf.tree_no) == set(range(10)) and nodes_pdf.node_no.max() < 1024
    assert nodes_pdf.groupby("feature_index").threshold.nunique().max() <= 31
    assert (nodes_pdf[nodes_pdf.feature_index == -1].threshold == 0).all()

    records_df = read_table(spark, sample_dir, "stored_features")
    error_counts = count_errors(records_df, models_from_nodes(result_df))
    assert (
        error_counts["forest"]
        < 0.1 * run_sql(sample_dir, shared_sql.TRAINING_EXAMPLES).num_rows
    )


def test_predictive_features_have_highest_importance(spark, odd_dir):
    result_df = training.forest_feature_importance(spark, odd_dir)
    pdf = result_df.toPandas().sort_values("importance_rank")
    assert list(pdf.importance_rank) == list(range(1, 12))
    assert (
        pdf.importance.is_monotonic_decreasing
        and pdf.importance.sum() == pytest.approx(1)
    )
    assert [FEATURES[index] for index in pdf.feature_index] == list(pdf.feature_name)
    assert pdf[pdf.feature_name.str.startswith("variance")].importance.sum() > 0.7


@pytest.mark.parametrize(
    "query",
    [
        training.train_random_forest,
        training.train_decision_tree,
        training.train_from_history,
        training.cold_start_recognition,
        training.export_forest_nodes,
        stream_recognize_while_retraining,
    ],
)
def test_empty_training_set_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_empty_training_set_reports_zero_metrics(spark, empty_dir):
    comparison_df = training.refresh_models(spark, empty_dir)
    assert to_sorted_tuples(comparison_df) == [
        ("forest", 0, 0, 0, 0),
        ("tree", 0, 0, 0, 0),
    ]
    importance_df = training.forest_feature_importance(spark, empty_dir)
    assert to_sorted_tuples(
        importance_df, "importance_rank", "feature_index", "importance"
    ) == [(index + 1, index, 0.0) for index in range(len(FEATURES))]
