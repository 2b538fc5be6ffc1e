"""How popularity changes with each audio feature while the others stay the same."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, functions as F

from setlist.operators.moments import Moments, moments

AUDIO_FEATURES = ["danceability", "energy", "loudness", "speechiness", "acousticness", "instrumentalness", "liveness", "valence", "tempo"]
#: The least eigenvalue of the features' correlation matrix with which they count as independent.
INDEPENDENT = 1e-10


def least_squares(found: Moments) -> list[tuple[float | None, ...]]:
    """``coefficient, effect, std_error, r_squared`` of each column but the last, which is fitted with an intercept.

    All are null if the rows don't determine every coefficient.
    """
    features = len(found.means) - 1
    undetermined = [(None,) * 4] * features
    if found.rows <= features or found.constant[:-1].any():
        return undetermined
    deviation = np.sqrt(np.diag(found.products)[:-1])
    correlations = found.products[:-1, :-1] / np.outer(deviation, deviation)
    if np.linalg.eigvalsh(correlations)[0] < INDEPENDENT:
        return undetermined
    inverse = np.linalg.inv(correlations)
    scaled = inverse @ (found.products[:-1, -1] / deviation)
    total = found.products[-1, -1]
    error = max(total - scaled @ (found.products[:-1, -1] / deviation), 0.0)
    free = found.rows - features - 1
    r_squared = None if found.constant[-1] else float(1 - error / total)
    return [(float(s / d), float(s / math.sqrt(found.rows - 1)), math.sqrt(error / free * own) / float(d) if free else None, r_squared)
            for s, d, own in zip(scaled, deviation, np.diag(inverse))]


def popularity_drivers(features: DataFrame) -> DataFrame:
    """``feature, coefficient, effect, std_error, r_squared`` of a linear fit of ``popularity`` to all audio features.

    ``effect`` is the change in popularity with one standard deviation of the feature.
    Rows with an infinite feature are left out.
    """
    finite = features.where(" AND ".join(f"abs({c}) < double('Infinity')" for c in AUDIO_FEATURES))
    fitted = least_squares(moments(finite, [*AUDIO_FEATURES, "popularity"]))
    return features.sparkSession.createDataFrame(
        [(name, *values) for name, values in zip(AUDIO_FEATURES, fitted)],
        "feature string, coefficient double, effect double, std_error double, r_squared double")
