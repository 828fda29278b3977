"""Column expressions for activity labels and majority voting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_remove,
    col,
    count_if,
    size,
    sort_array,
)

from kinelake.settings import ACTIVITIES


def count_votes(labels: Column) -> Column:
    """Convert an array of labels to an array with one vote count per label."""
    return array(
        *(size(labels) - size(array_remove(labels, label)) for label in ACTIVITIES)
    )


def majority_label(votes: Column) -> Column:
    """Return the label with the most votes, breaking ties by lowest label."""
    return (array_position(votes, array_max(votes)) - 1).cast("int")


def vote_margin(votes: Column) -> Column:
    """Return the difference between the two highest vote counts."""
    sorted_votes = sort_array(votes, asc=False)
    return sorted_votes[0] - sorted_votes[1]


def vote_columns(votes: Column) -> list[Column]:
    """Expand the vote array into one ``votes_<label>`` column per label."""
    return [votes[label].alias(f"votes_{label}") for label in ACTIVITIES]


def label_counts(column: str) -> list[Column]:
    """Return ``n_<label>`` aggregates that count the occurrences of each label in ``column``."""
    return [count_if(col(column) == label).alias(f"n_{label}") for label in ACTIVITIES]


def count_misclassified(prediction_col: str) -> Column:
    """Return an aggregate that counts rows where ``prediction_col`` differs from ``activity``."""
    return count_if(col(prediction_col) != col("activity"))
