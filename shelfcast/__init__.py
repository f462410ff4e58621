"""Weekly demand forecasts for the SKUs of an online shop, computed with Spark."""

from shelfcast.config import (
    DEFAULT_CONFIG,
    ForecastConfig,
    SequenceParams,
    Smoother,
    TreeParams,
)

__all__ = [
    "DEFAULT_CONFIG",
    "ForecastConfig",
    "SequenceParams",
    "Smoother",
    "TreeParams",
]
