"""Trained models used to benchmark the rules, which do not use labels.

Each module provides ``train``, which persists the model to a warehouse, and a scoring function that loads the
persisted model, so scoring can run as a separate job.
"""

from ledgersift.settings import STEPS_PER_DAY

HOLDOUT_START_STEP = 20 * STEPS_PER_DAY
