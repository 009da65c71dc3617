"""Tuning and training settings, validated on construction."""

from dataclasses import asdict, dataclass
from typing import Any

DEFAULT_SEED = 42


def require(condition: bool, message: str) -> None:
    """Raise ``ValueError`` with the message unless the condition holds."""
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class TreeParams:
    """The six tunable hyperparameters of the gradient-boosted trees."""

    learning_rate: float = 0.3
    max_depth: int = 6
    subsample: float = 1.0
    """Fraction of rows sampled for each tree."""
    colsample_bytree: float = 1.0
    """Fraction of features considered for a split."""
    gamma: float = 0.0
    """Minimum gain required to split a node."""
    min_child_weight: int = 1
    """Minimum leaf weight, where each row has a weight of 0.25."""

    def __post_init__(self) -> None:
        for name in ("learning_rate", "subsample", "colsample_bytree"):
            require(
                0 < getattr(self, name) <= 1, f"{name} must be above 0 and at most 1"
            )
        require(1 <= self.max_depth <= 30, "max_depth must be from 1 to 30")
        require(self.gamma >= 0, "gamma must not be negative")
        require(self.min_child_weight >= 0, "min_child_weight must not be negative")


@dataclass(frozen=True)
class FixedFit:
    """Settings for training with fixed hyperparameters and a fixed number of boosting rounds."""

    rounds: int
    params: TreeParams = TreeParams()

    def __post_init__(self) -> None:
        require(self.rounds >= 1, "rounds must be at least 1")

    def as_config(self) -> dict[str, Any]:
        """Return the training config that is saved with the model."""
        return {
            "objective": "binary:logistic",
            **asdict(self.params),
            "rounds": self.rounds,
        }


@dataclass(frozen=True)
class Search:
    """Settings for tuning hyperparameters and boosting rounds by cross-validation."""

    trials: int = 1000
    folds: int = 5
    max_rounds: int = 1000
    patience: int = 20
    """Stop boosting early after this many consecutive rounds without a lower validation loss."""
    random_trials: int = 10
    """Number of random startup trials before the search is guided by earlier losses."""
    parallel_trials: int = 4
    """Number of trials to run concurrently, each with all its folds."""
    stall_trials: int = 0
    """Stop after this many consecutive guided trials without improvement; 0 disables this."""
    min_gain: float = 0.01
    """Minimum relative decrease in the best loss that counts as an improvement."""

    def __post_init__(self) -> None:
        for name in (
            "trials",
            "max_rounds",
            "patience",
            "random_trials",
            "parallel_trials",
        ):
            require(getattr(self, name) >= 1, f"{name} must be at least 1")
        require(self.folds >= 2, "folds must be at least 2")
        require(self.stall_trials >= 0, "stall_trials must not be negative")
        require(0 <= self.min_gain < 1, "min_gain must be from 0 to below 1")

    @property
    def first_steered_trial(self) -> int:
        """Return the first guided trial's index; the first parallel batch has no prior results."""
        return max(self.random_trials, self.parallel_trials)


@dataclass(frozen=True)
class Approximation:
    """Settings for approximate nearest neighbour search. The defaults give an exact search."""

    slack: float = 0.0
    """Maximum relative distance error compared with the true neighbour of the same rank."""
    probes: int | None = None
    """Maximum number of other cells probed per row. Limits work but voids the error bound."""

    def __post_init__(self) -> None:
        require(self.slack >= 0, "slack must not be negative")
        require(self.probes is None or self.probes >= 1, "probes must be at least 1")


EXACT = Approximation()


@dataclass(frozen=True)
class TrainingSettings:
    """Complete configuration for a training run, excluding the input data."""

    fit: Search | FixedFit = Search()
    test_share: float = 0.25
    seed: int = DEFAULT_SEED
    oversample: bool = True
    oversample_within_folds: bool = False
    """Oversample per fold during tuning so held-out rows cannot leak into synthetic rows."""
    neighbours: Approximation = EXACT
    validation_share: float = 0.0
    """Fraction of training rows held out for threshold selection; 0 uses the test set instead."""

    def __post_init__(self) -> None:
        require(0 < self.test_share < 1, "test_share must lie between 0 and 1")
        require(
            0 <= self.validation_share < 1, "validation_share must be from 0 to below 1"
        )
