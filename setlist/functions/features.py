"""Derived track features as column expressions.

The band edges follow the catalogue's published definitions, gaps included:
popularity 31..70 is ``Moderate`` and valence 0.31..0.6 is ``Neutral``, so a
valence strictly between 0.3 and 0.31 falls through to ``Upbeat``.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from setlist.functions.text import col

# Duration bands in milliseconds: below SHORT is Short, up to LONG inclusive is Medium.
DURATION_SHORT_MS = 150_000
DURATION_LONG_MS = 300_000
# Popularity bands: up to 30 Niche, 31 to 70 Moderate, else Popular.
POPULARITY_NICHE_MAX = 30
POPULARITY_MODERATE = (31, 70)
# Valence bands: up to 0.3 Melancholic, 0.31 to 0.6 Neutral, else Upbeat.
VALENCE_MELANCHOLIC_MAX = 0.3
VALENCE_NEUTRAL = (0.31, 0.6)
# Liveness strictly above this marks a likely live recording.
LIVENESS_LIVE_MIN = 0.8


def duration_minutes(c: Column | str = "duration_ms") -> Column:
    """Whole minutes, rounded down (floor, also for negative values)."""
    return F.floor(col(c) / F.lit(60000))


def duration_sec(c: Column | str = "duration_ms") -> Column:
    return col(c) / F.lit(1000.0)


def duration_label(c: Column | str = "duration_ms") -> Column:
    c = col(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(c < DURATION_SHORT_MS, "Short")
        .when(c <= DURATION_LONG_MS, "Medium")
        .otherwise("Long")
    )


def popularity_tier(c: Column | str = "popularity") -> Column:
    c = col(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(c <= POPULARITY_NICHE_MAX, "Niche")
        .when(c.between(*POPULARITY_MODERATE), "Moderate")
        .otherwise("Popular")
    )


def inferred_mood(c: Column | str = "valence") -> Column:
    c = col(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(c <= VALENCE_MELANCHOLIC_MAX, "Melancholic")
        .when(c.between(*VALENCE_NEUTRAL), "Neutral")
        .otherwise("Upbeat")
    )


def likely_live(c: Column | str = "liveness") -> Column:
    return col(c) > LIVENESS_LIVE_MIN
