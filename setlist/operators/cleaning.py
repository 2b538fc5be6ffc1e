"""Projections, filters and null handling."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, functions as F, types as T

from setlist.functions.text import is_missing

_FLOATING = (T.DoubleType, T.FloatType)


def is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, _FLOATING)


def drop_columns_if_present(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop the listed columns, ignoring names the frame does not have."""
    present = [c for c in columns if c in df.columns]
    return df.drop(*present)


def drop_columns_strict(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop the listed columns; an absent one is an error."""
    columns = list(columns)
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    return df.drop(*columns)


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    return df


def any_missing(df: DataFrame, columns: Sequence[str]):
    """Column that is true when any of ``columns`` is null (or NaN if floating)."""
    conds = [is_missing(c, is_floating(df, c)) for c in columns]
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def drop_rows_any_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep rows with no null, nor NaN in floating columns, among ``columns``."""
    columns = list(columns) if columns is not None else df.columns
    return df.where(~any_missing(df, columns))


def drop_rows_null_subset(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.dropna(how="any", subset=list(columns))


def rows_with_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating column."""
    return df.select(
        *[
            (F.when(F.isnan(c), F.lit(None).cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c)
             if is_floating(df, c) else F.col(c))
            for c in df.columns
        ]
    )


def drop_uncredited(df: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Drop rows with neither artist nor workers in one of ``categories``.

    A null category never matches, so such rows stay.
    """
    uncredited = F.col("artist").isNull() & F.col("workers").isNull()
    listed = F.coalesce(F.col("category").isin(list(categories)), F.lit(False))
    return df.where(~(uncredited & listed))


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill nulls of the present columns; absent columns are skipped."""
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items() if c in df.columns}
    )


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Numeric (non-boolean) columns in schema order, minus ``exclude``."""
    skip = set(exclude)
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name not in skip
    ]
