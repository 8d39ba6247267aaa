"""Estimate a room's typical rent from its condo, size and floor.

The target, ``rate`` (log rent per square metre), is modelled as a per-condo intercept (``level``)
plus a linear term in the features. The intercepts stay in a DataFrame because the number of condos
grows with the data. Only the few aggregates needed to fit the slopes are collected to the driver.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomsift.functions.columns import alias_columns
from roomsift.operators.joins import lookup
from roomsift.sources.scratch import materialize

# Features that predict the rate. Missing values are imputed with those of a typical room. Extreme
# values are clipped to avoid extrapolating; the estimated rent still scales with the unclipped area.
FEATURE_EXPRS = {
    "log_area": "ln(least(greatest(area_sqm, 5), 1000))",
    "height": "least(nvl(floor_no, 15), 80) / 10",
    "beds": "double(least(nvl(bedrooms, 1), 6))",
    "baths": "double(least(nvl(bathrooms, 1), 6))",
}
VARIABLES = (*FEATURE_EXPRS, "rate")

# A rent more than this factor above or below its condo's median is treated as a sale price or a typo.
OUTLIER_FACTOR = 2
# A condo median more than this factor above or below the global median falls back to the global median.
CONDO_FACTOR = 5
# Prior weight, in rooms, for shrinking each condo's intercept towards the global intercept.
PRIOR_ROOMS = 0.25
RIDGE_PENALTY = 1.0


@dataclass(frozen=True)
class RentModel:
    """Slopes for ``FEATURE_EXPRS``, intercepts as (condo_name, level), and a fallback for unseen condos."""

    slopes: Sequence[float]
    levels: DataFrame
    overall_level: float

    @classmethod
    def fit(cls, rooms: DataFrame) -> Self | None:
        """Fit on rooms with a positive price and area; return ``None`` if there are none."""
        training_data = _with_features(rooms).withColumn(
            "rate", F.expr("ln(price_value / area_sqm)")
        )
        median_rate = training_data.select(F.percentile_approx("rate", 0.5)).first()[0]
        if median_rate is None:
            return None
        condo_stats = materialize(
            _condo_moments(_remove_outliers(training_data, median_rate))
        )
        slopes, global_intercept = _fit_pooled_ridge(condo_stats)
        raw_intercept = F.col("rate") - _linear_term(slopes)
        weight = F.col("rooms")
        intercept = (weight * raw_intercept + PRIOR_ROOMS * global_intercept) / (
            weight + PRIOR_ROOMS
        )
        return cls(
            slopes,
            condo_stats.select("condo_name", intercept.alias("level")),
            global_intercept,
        )

    def estimate(self, rooms: DataFrame) -> DataFrame:
        """Add ``estimated_rent``, which is positive and finite for any room with an area."""
        rate = F.coalesce("level", F.lit(self.overall_level)) + _linear_term(
            self.slopes
        )
        return lookup(
            _with_features(rooms), self.levels, ["condo_name"], "left"
        ).select(
            *rooms.columns, (F.exp(rate) * F.col("area_sqm")).alias("estimated_rent")
        )


def _with_features(rooms: DataFrame) -> DataFrame:
    return rooms.select("*", *alias_columns(**FEATURE_EXPRS))


def _linear_term(slopes: Sequence[float]) -> Column:
    return sum(slope * F.col(feature) for slope, feature in zip(slopes, FEATURE_EXPRS))


def _remove_outliers(training_data: DataFrame, median_rate: float) -> DataFrame:
    condo_median = F.percentile_approx("rate", 0.5)
    is_plausible = F.abs(condo_median - median_rate) <= math.log(CONDO_FACTOR)
    baseline = F.when(is_plausible, condo_median).otherwise(median_rate)
    with_baseline = lookup(
        training_data,
        training_data.groupBy("condo_name").agg(baseline.alias("usual")),
        ["condo_name"],
    )
    return with_baseline.filter(F.expr("abs(rate - usual)") <= math.log(OUTLIER_FACTOR))


def _condo_moments(training_data: DataFrame) -> DataFrame:
    """Compute the room count, variable means and scatter matrix for each condo."""
    scatter = ", ".join(
        f"covar_pop({a}, {b}) * count(*)" for a in VARIABLES for b in VARIABLES
    )
    means = {variable: f"avg({variable})" for variable in VARIABLES}
    return training_data.groupBy("condo_name").agg(
        *alias_columns(rooms="count(*)", scatter=f"array({scatter})", **means)
    )


def _fit_pooled_ridge(condo_stats: DataFrame) -> tuple[list[float], float]:
    """Fit a ridge regression on within-condo variation; return the slopes and the mean condo intercept."""
    size = len(VARIABLES)
    totals = condo_stats.selectExpr(
        *(f"avg({variable})" for variable in VARIABLES),
        *(f"sum(scatter[{n}])" for n in range(size * size)),
    ).first()
    means = np.array(totals[:size])
    scatter = np.reshape(totals[size:], (size, size))
    slopes = np.linalg.solve(
        scatter[:-1, :-1] + RIDGE_PENALTY * np.eye(size - 1), scatter[:-1, -1]
    )
    return slopes.tolist(), float(means[-1] - slopes @ means[:-1])
