"""Text normalisation as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Leading or trailing white space as Python's ``str.strip`` sees it: Unicode
# white space plus the four information separators U+001C..U+001F. Spark's
# ``trim`` removes only U+0020, so stripping goes through a regex.
_WS = r"[\s\x1c-\x1f]"
STRIP_PATTERN = rf"(?U)^{_WS}+|{_WS}+\z"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.regexp_replace(col(c), STRIP_PATTERN, "")


def normalize_key(c: Column | str) -> Column:
    """Join key for titles and names: text, lower-cased, then stripped."""
    return strip_ws(F.lower(col(c).cast("string")))


def primary_artist_key(c: Column | str, sep: str = ",") -> Column:
    """Normalised text of an artist credit before its first ``sep``."""
    return normalize_key(F.substring_index(col(c).cast("string"), sep, 1))


def is_missing(c: Column | str, floating: bool) -> Column:
    """Null, or NaN for a floating-point column."""
    c = col(c)
    return (c.isNull() | F.isnan(c)) if floating else c.isNull()
