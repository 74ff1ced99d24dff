"""Business rules and their defaults. Jobs accept these config objects, so every threshold can be overridden."""

import math
from dataclasses import dataclass

# The rating scale, and the minimum rating that counts as a like.
MIN_RATING = 0.5
MAX_RATING = 5.0
RATING_STEP = 0.5
LIKED_RATING = 4.0

# Labels of the stored splits.
TRAIN = "train"
TEST = "test"

# One cycle consists of the weekly batches batch_w1 to batch_w8.
BATCH_PREFIX = "batch_w"
BATCHES_PER_CYCLE = 8

# Feature names of the three drift tests in the alert log.
KS_FEATURE = "rating_distribution_ks"
MEAN_FEATURE = "rating_mean"
STD_FEATURE = "rating_std"
DRIFT_FEATURES = (KS_FEATURE, MEAN_FEATURE, STD_FEATURE)


@dataclass(frozen=True)
class DriftThresholds:
    """Drift is detected when at least ``min_votes`` metrics strictly exceed their thresholds.

    ``mean_change`` and ``std_change`` are relative to the baseline. With fewer than ``min_rows``
    new rows, no drift decision is made.
    """

    ks_statistic: float = 0.05
    mean_change: float = 0.10
    std_change: float = 0.15
    min_rows: int = 10_000
    min_votes: int = 1


@dataclass(frozen=True)
class ErrorBudget:
    """Expected MAE and RMSE of the served model, and the relative tolerance for exceeding them."""

    expected_mae: float = 0.79
    expected_rmse: float = 1.02
    tolerance: float = 0.10


@dataclass(frozen=True)
class RetrainingCriteria:
    """Minimum number of recently triggered alerts and minimum buffer size, both required for retraining."""

    lookback_hours: int = 168
    min_triggered_alerts: int = 1
    min_buffer_rows: int = 50_000


@dataclass(frozen=True)
class MinimumActivity:
    """Minimum number of ratings required to keep a user or a movie."""

    min_user_rows: int = 20
    min_item_rows: int = 10


@dataclass(frozen=True)
class ALSSettings:
    """ALS matrix factorisation hyperparameters: latent factors, regularisation and iteration count."""

    factors: int = 10
    penalty: float = 0.1
    iterations: int = 5
    seed: int = 7


@dataclass(frozen=True)
class GradientDescentSettings(ALSSettings):
    """Hyperparameters for fitting biases and factors jointly. Each iteration is one epoch over the ratings."""

    factors: int = 100
    penalty: float = 0.08
    iterations: int = 10
    learning_rate: float = 0.12


@dataclass(frozen=True)
class AcceptanceThresholds:
    """Thresholds that a trained model must meet on the test set before it can be served.

    ``max_rmse_vs_mean`` is a ratio to the RMSE of a baseline that always predicts the training mean,
    and ``max_rmse_vs_best`` is a ratio to the lowest RMSE ever logged.
    """

    min_coverage: float = 0.5
    max_rmse_vs_mean: float = 0.95
    max_rmse_vs_best: float = 1.10
    max_mean_error: float = 0.25


# Release validation only requires the model to stay within the error budget and beat the mean baseline.
# To be promoted, it must also be the best model so far.
RELEASE_THRESHOLDS = AcceptanceThresholds(
    min_coverage=0.0,
    max_rmse_vs_mean=math.nextafter(1, 0),
    max_rmse_vs_best=math.inf,
    max_mean_error=math.inf,
)
