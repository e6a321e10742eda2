"""Model predictions together with their evaluation metrics on held-out data."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluated:
    """``predictions`` and named ``metrics``. A metric is ``None`` if it lacks usable test data."""

    model: str
    predictions: DataFrame
    metrics: dict[str, float | None]

    def logged(self) -> "Evaluated":
        """Log the metrics and return ``self``."""
        _log.info("%s: %s", self.model, self.metrics)
        return self


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]`` so that outliers do not skew a fit. Preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
