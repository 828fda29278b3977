"""Default parameters for windowing, sessions, peak detection, retraining and both classifiers.

Operators take them as keyword arguments, with these values as defaults.
"""

from __future__ import annotations

from dataclasses import dataclass

# Length of a feature window.
WINDOW_MS = 5000
# A window is kept only if its request extends more than this past the window start.
MIN_LAST_WINDOW_MS = 2500
# A gap longer than this between consecutive samples ends a recording session.
SESSION_GAP_MS = 400
# A (device, activity) series needs more samples than this to be used for training.
SAMPLE_THRESHOLD = 100
# A peak is a reading above this fraction of the window's maximum y.
PEAK_RATIO = 0.9
# The models are retrained once more than this many feature records have arrived.
RETRAIN_THRESHOLD = 100
# Window length for the short CSV recordings.
RECORDING_WINDOW_MS = 500
# Number of random 50/50 train/test splits used to estimate the error.
HOLDOUT_REPEATS = 25
# Random seed for the forest and all random splits.
SEED = 12345

# The class labels that the models predict. Other labels are stored but excluded from training.
ACTIVITIES = (0, 1, 2)

# Endpoints for labelled uploads and recognition requests from phones.
UPLOAD_ENDPOINT = "/data"
RECOGNITION_ENDPOINT = "/recognize"


@dataclass(frozen=True)
class ClassifierConfig:
    """Hyperparameters of a Gini random forest, or of a decision tree if ``n_trees`` is 1."""

    name: str
    n_trees: int
    max_depth: int = 9
    max_bins: int = 32
    seed: int = SEED


FOREST = ClassifierConfig("forest", n_trees=10)
TREE = ClassifierConfig("tree", n_trees=1)
CLASSIFIER_CONFIGS = (FOREST, TREE)
