"""Recovering an award's credited artist from its free-text fields.

Each rule is a column expression over the whole table, so the cascade runs
inside whole-stage code generation with no Python per row. ``resolve_artist``
takes the first non-null of the existing ``artist`` and rules 1 to 5; an
empty string counts as a value and stops the cascade.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, functions as F

from setlist.functions.text import col, strip_ws

# Text of the first "(...)" that closes on the same line.
PARENTHESES_PATTERN = r"\(([^\n]*?)\)"


def _quote(term: str) -> str:
    """A regex literal for ``term`` (Java ``\\Q...\\E`` quoting)."""
    return r"\Q" + term.replace(r"\E", r"\E\\E\Q") + r"\E"


def role_alternation(roles: Sequence[str]) -> str:
    """Role words as one alternation, in the given (matching) order."""
    if not roles:
        raise ValueError("at least one role word is needed")
    return "|".join(_quote(r) for r in roles)


def role_capture_pattern(roles: Sequence[str]) -> str:
    """Names followed by a comma and a role word, case-insensitive."""
    return r"(?iU)([^;]+?)\s*,\s*(?:" + role_alternation(roles) + ")"


def artist_from_nominee(workers: Column, nominee: Column) -> Column:
    """Rule 1: the nominee itself when there are no credits at all."""
    return F.when(workers.isNull(), nominee)


def artist_from_parentheses(workers: Column) -> Column:
    """Rule 2: text inside the first parentheses closing on its line, unstripped."""
    return F.when(
        workers.rlike(PARENTHESES_PATTERN), F.regexp_extract(workers, PARENTHESES_PATTERN, 1)
    )


def artist_from_plain_credit(workers: Column) -> Column:
    """Rule 3: the whole credit when it has no ``;`` and no ``,``."""
    return F.when(~workers.rlike("[;,]"), workers)


def artist_from_first_segment(workers: Column, roles: Sequence[str]) -> Column:
    """Rule 4: the stripped text before the first ``;`` when it names no role."""
    segment = strip_ws(F.substring_index(workers, ";", 1))
    no_role = ~F.lower(segment).rlike(role_alternation(roles))
    return F.when(~segment.contains(",") & no_role, segment)


def artists_by_role(workers: Column, roles: Sequence[str]) -> Column:
    """Rule 5: every name credited with a role word, stripped, joined by ``, ``."""
    found = F.regexp_extract_all(workers, F.lit(role_capture_pattern(roles)), 1)
    return F.when(F.size(found) > 0, F.array_join(F.transform(found, strip_ws), ", "))


def resolve_artist(
    roles: Sequence[str],
    artist: Column | str = "artist",
    nominee: Column | str = "nominee",
    workers: Column | str = "workers",
) -> Column:
    """The first non-null of the artist and the five credit rules."""
    artist, nominee, workers = col(artist), col(nominee), col(workers)
    return F.coalesce(
        artist,
        artist_from_nominee(workers, nominee),
        artist_from_parentheses(workers),
        artist_from_plain_credit(workers),
        artist_from_first_segment(workers, roles),
        artists_by_role(workers, roles),
    )


def fill_new_artist(
    artist: Column | str = "artist",
    nominee: Column | str = "nominee",
    category: Column | str = "category",
    new_artist_category: str = "Best New Artist",
) -> Column:
    """A missing artist in the new-artist category is the nominee."""
    artist, nominee, category = col(artist), col(nominee), col(category)
    return F.coalesce(artist, F.when(category == new_artist_category, nominee))
