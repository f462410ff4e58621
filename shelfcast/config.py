"""Forecast configuration: dates, weights, adjustment factors and model hyperparameters.

Weeks are indexed backwards from the anchor date: week 0 is the seven days ending on the anchor,
week 1 is the week before, and week -1 starts the day after the anchor.
"""

from __future__ import annotations

import tomllib
from dataclasses import dataclass
from datetime import date, timedelta

TRAIN = "train"
SCORE = "score"


@dataclass(frozen=True)
class Smoother:
    """Variances of the Kalman smoother's local-level model."""

    level_variance: float = 1.0
    noise_variance: float = 1.0
    initial_variance: float = 1.0

    def __post_init__(self) -> None:
        if min(self.level_variance, self.noise_variance, self.initial_variance) <= 0:
            raise ValueError("smoother variances must be positive")


@dataclass(frozen=True)
class TreeParams:
    """Hyperparameters of the gradient-boosted tree regressor."""

    trees: int = 70
    max_depth: int = 3
    learning_rate: float = 0.1
    max_bins: int = 128
    seed: int = 666


@dataclass(frozen=True)
class SequenceParams:
    """Architecture and training hyperparameters of the sequence model.

    Each epoch trains `networks` replicas, each in a task with its own targets, and averages them.
    """

    weeks: int = 16
    width: int = 16
    networks: int = 8
    epochs: int = 6
    step_size: float = 0.01
    seed: int = 666


@dataclass(frozen=True)
class Frame:
    """A feature window over a SKU's history, with its lag offset and optional label week."""

    name: str
    offset: int
    as_of: date
    level_weights: tuple[float, ...]
    label_week: int | None = None


@dataclass(frozen=True)
class ForecastConfig:
    """Configuration for one forecast run."""

    # Last day of history, and the lead time in days from order to warehouse.
    anchor: date = date(2018, 3, 16)
    lead_days: int = 45

    # Number of weekly lags in a frame.
    lags: int = 8

    # Adjustment factors for market-wide peaks and dips in weeks 0-14.
    week_factors: tuple[float, ...] = (
        1,
        1,
        1,
        1,
        1,
        1,
        1,
        1,
        1.1,
        1.2,
        1,
        0.6,
        0.7,
        0.8,
        0.9,
    )

    # Weights of the smoothed lags in the demand level, most recent first.
    train_level_weights: tuple[float, ...] = (13, 7, 6, 5, 4, 5, 0, 1)
    score_level_weights: tuple[float, ...] = (13, 7, 6, 5, 4, 3, 2, 1)

    # (season code, demand multiplier) pairs; unlisted codes leave demand unchanged.
    season_factors: tuple[tuple[int, float], ...] = (
        (1, 0.9),
        (2, 0.9),
        (3, 0.9),
        (4, 0.5),
    )

    # Demand of each forecast week relative to the season-adjusted base demand.
    horizon_factors: tuple[float, ...] = (1, 1.3, 1.7, 2.23125, 0.74375)

    # Number of CSV output files for the published forecast.
    forecast_files: int = 4

    smoother: Smoother = Smoother()
    trees: TreeParams = TreeParams()
    sequence: SequenceParams = SequenceParams()

    def __post_init__(self) -> None:
        if len(self.week_factors) != self.history_weeks:
            raise ValueError(
                f"week_factors needs one value for each of {self.history_weeks} weeks"
            )
        for weights in (self.train_level_weights, self.score_level_weights):
            if len(weights) != self.lags or sum(weights) <= 0:
                raise ValueError(
                    f"level weights must be {self.lags} values with a positive sum"
                )

    @property
    def lead_weeks(self) -> int:
        """Number of weeks from the latest observed week to the first forecast week."""
        return self.lead_days // 7 + 1

    @property
    def history_weeks(self) -> int:
        """Number of weeks spanned by the training and scoring frames together."""
        return self.lead_weeks + self.lags

    @property
    def horizons(self) -> range:
        """The 1-based indices of the forecast weeks."""
        return range(1, len(self.horizon_factors) + 1)

    @property
    def reach(self) -> int:
        """Number of weeks from the latest observed week to the last forecast week."""
        return self.weeks_ahead(self.horizons[-1])

    @property
    def forecast_columns(self) -> list[str]:
        """Column names of the forecast weeks."""
        return [f"week{k}" for k in self.horizons]

    @property
    def train_frame(self) -> Frame:
        """The training frame: week 0 units are the label, and lags end one lead time earlier."""
        return Frame(
            TRAIN, self.lead_weeks, self.anchor, self.train_level_weights, label_week=0
        )

    @property
    def score_frame(self) -> Frame:
        """The scoring frame: the latest lags, with product age as of the end of forecast week 1."""
        as_of = self.anchor + timedelta(days=self.lead_days + 7)
        return Frame(SCORE, 0, as_of, self.score_level_weights)

    @property
    def frames(self) -> tuple[Frame, Frame]:
        """The training frame and the scoring frame."""
        return self.train_frame, self.score_frame

    def weeks_ahead(self, horizon: int) -> int:
        """Return the number of weeks from the latest observed week to forecast week `horizon`."""
        return self.lead_weeks + horizon - 1

    @classmethod
    def from_toml(cls, text: str) -> ForecastConfig:
        """Parse a config from TOML whose keys are field names; missing keys use their defaults."""
        settings = {
            name: _lists_to_tuples(value) for name, value in tomllib.loads(text).items()
        }
        sections = {
            "smoother": Smoother,
            "trees": TreeParams,
            "sequence": SequenceParams,
        }
        for name, section_cls in sections.items():
            settings[name] = section_cls(**settings.get(name, {}))
        return cls(**settings)


def _lists_to_tuples(value):
    return (
        tuple(_lists_to_tuples(item) for item in value)
        if isinstance(value, list)
        else value
    )


DEFAULT_CONFIG = ForecastConfig()
