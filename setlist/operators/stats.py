"""Profiling and distribution statistics as distributed aggregates.

Everything here is built from grouped aggregates, small joins on natural
keys and windows over small derived tables; nothing collects base rows to
the driver. Wide inputs are first reduced to ``(group, value, count)``
triples so later steps scale with the number of distinct values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from setlist.functions.text import is_missing
from setlist.operators.cleaning import is_floating
from setlist.session import shared_dir


def to_long(df: DataFrame, columns: Sequence[str], name: str = "column_name", value: str = "value",
            ids: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` (cast to double) into ``(ids..., name, value)`` rows."""
    cast = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns])
    return cast.unpivot(list(ids), list(columns), name, value)


def value_counts(long_df: DataFrame, groups: Sequence[str], value: str = "value") -> DataFrame:
    """Distinct non-null values per group with their multiplicity ``_n``."""
    return (
        long_df.where(F.col(value).isNotNull())
        .groupBy(*groups, value)
        .agg(F.count(F.lit(1)).alias("_n"))
    )


def _lerp(a: Column, b: Column, t: Column) -> Column:
    # Linear interpolation written the way NumPy does it, to agree at t >= 0.5.
    return F.when(t >= 0.5, b - (b - a) * (1 - t)).otherwise(a + (b - a) * t)


SORTED_DISTINCT_LIMIT = 200_000

# Above this many value ranges the range table is shuffle-joined, not broadcast.
BROADCAST_RANGE_LIMIT = 500_000


def exact_quantiles(
    counts: DataFrame,
    groups: Sequence[str],
    probs: Sequence[float],
    value: str = "value",
    buckets: int = 1024,
    sort_limit: int = SORTED_DISTINCT_LIMIT,
    stored: bool = False,
) -> DataFrame:
    """Exact, linearly interpolated quantiles per group.

    ``counts`` holds ``(groups..., value, _n)`` as made by ``value_counts``.
    The q-quantile sits at rank position q(n-1) of the sorted values.
    Returns ``(groups..., q0, q1, ...)``, one column per entry of ``probs``.

    No group is held or sorted whole, whatever its size:
    ``range_bucketed_quantiles`` does the work.

    ``counts`` is read several times (for the ranges, then for the values
    in them), so it is checkpointed first and the base table is scanned
    once; pass ``stored=True`` when it already is.
    """
    groups = list(groups)
    if not stored:
        counts = stored_counts(counts)
    return range_bucketed_quantiles(counts, groups, probs, value, buckets, sort_limit)


def stored_counts(counts: DataFrame) -> DataFrame:
    """``counts`` written once to the checkpoint folder, so that every later
    read starts from the stored rows instead of rescanning the base table."""
    shared_dir(counts.sparkSession)
    return counts.checkpoint(eager=True)


def _materialize(ranges: DataFrame) -> tuple[DataFrame, int, int]:
    """Checkpoint a small range table; return it with its widest ``_d`` and row count."""
    shared_dir(ranges.sparkSession)
    ranges = ranges.checkpoint(eager=True)
    widest, rows = ranges.agg(F.max("_d"), F.count(F.lit(1))).first()
    return ranges, widest or 0, rows


def _values_in(counts: DataFrame, ranges: DataFrame, rows: int, groups: list[str], value: str) -> DataFrame:
    """Rows of ``counts`` whose value lies in one of its group's ``[_lo, _hi]`` ranges."""
    side = F.broadcast(ranges) if rows <= BROADCAST_RANGE_LIMIT else ranges
    return counts.join(side, groups).where(F.col(value).between(F.col("_lo"), F.col("_hi")))


def range_bucketed_quantiles(
    counts: DataFrame,
    groups: Sequence[str],
    probs: Sequence[float],
    value: str = "value",
    buckets: int = 1024,
    sort_limit: int = SORTED_DISTINCT_LIMIT,
    max_rounds: int = 16,
) -> DataFrame:
    """Exact quantiles without holding or sorting any group whole.

    Every wanted rank starts in its group's whole value range. While a range
    holds more than ``sort_limit`` distinct values it is cut into
    ``buckets`` equal-width sub-ranges; a prefix sum over the small table of
    sub-range counts finds the sub-range holding each rank, and its smallest
    to largest value becomes the new range. One far outlier therefore costs
    an extra round instead of one huge sort. Only the final ranges, each
    with at most ``sort_limit`` distinct values, are sorted. The range table
    has a few rows per group; it is checkpointed between rounds.
    """
    names = list(groups)
    # One struct key: struct join keys match null fields, so a null group
    # keeps its rows through the joins below.
    counts = counts.select(F.struct(*names).alias("_grp"), value, "_n")
    groups = ["_grp"]
    v = F.col(value)
    ranges, widest, rows = _materialize(counts.groupBy(*groups).agg(
        F.min(value).alias("_lo"), F.max(value).alias("_hi"),
        F.lit(0).cast("bigint").alias("_base"), F.sum("_n").cast("bigint").alias("_tot"),
        F.count(F.lit(1)).alias("_d"),
    ))
    pos = [F.lit(float(p)) * (F.col("_tot") - 1) for p in probs]
    wanted = ranges.select(*groups, F.explode(F.array_distinct(F.array(
        *[F.floor(x) for x in pos], *[F.ceil(x) for x in pos]
    ))).alias("_rank"))
    positions = ranges.select(*groups, F.posexplode(F.array(*pos)).alias("_qi", "_pos"))

    rounds = max_rounds if buckets > 1 else 0
    while widest > sort_limit and rounds > 0:
        rounds -= 1
        span = F.col("_hi") - F.col("_lo")
        sub = F.when(span == 0, F.lit(0)).otherwise(
            F.least(F.floor((v - F.col("_lo")) / span * buckets), F.lit(buckets - 1))
        )
        wide = ranges.where(F.col("_d") > sort_limit)
        inside = _values_in(counts, wide.select(*groups, "_lo", "_hi", "_base"), rows, groups, value)
        subs = inside.groupBy(*groups, "_lo", "_hi", "_base", sub.cast("int").alias("_s")).agg(
            F.sum("_n").alias("_cnt"), F.count(F.lit(1)).alias("_sd"),
            F.min(value).alias("_smin"), F.max(value).alias("_smax"),
        )
        earlier = Window.partitionBy(*groups, "_lo", "_hi").orderBy("_s").rowsBetween(
            Window.unboundedPreceding, -1
        )
        subs = subs.withColumn("_start", F.col("_base") + F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)))
        hit = subs.join(wanted, groups).where(
            (F.col("_rank") >= F.col("_start")) & (F.col("_rank") < F.col("_start") + F.col("_cnt"))
        )
        narrowed = hit.select(
            *groups, F.col("_smin").alias("_lo"), F.col("_smax").alias("_hi"),
            F.col("_start").cast("bigint").alias("_base"), F.col("_cnt").cast("bigint").alias("_tot"),
            F.col("_sd").alias("_d"),
        ).distinct()
        ranges, widest, rows = _materialize(ranges.where(F.col("_d") <= sort_limit).unionByName(narrowed))

    inside = _values_in(counts, ranges.select(*groups, "_lo", "_hi", "_base"), rows, groups, value)
    before = Window.partitionBy(*groups, "_lo", "_hi").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    inside = inside.withColumn("_vstart", F.col("_base") + F.coalesce(F.sum("_n").over(before), F.lit(0)))
    picked = inside.join(wanted, groups).where(
        (F.col("_rank") >= F.col("_vstart")) & (F.col("_rank") < F.col("_vstart") + F.col("_n"))
    )
    at = picked.groupBy(*groups).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("_rank"), v))).alias("_at")
    )
    lo = F.col("_at")[F.floor("_pos")]
    hi = F.col("_at")[F.ceil("_pos")]
    q = positions.join(at, groups).select(
        *groups, "_qi", _lerp(lo, hi, F.col("_pos") - F.floor("_pos")).alias("_q")
    )
    found = q.groupBy(*groups).agg(
        *[F.max(F.when(F.col("_qi") == i, F.col("_q"))).alias(f"q{i}") for i in range(len(probs))]
    )
    return found.select(*[F.col("_grp")[n].alias(n) for n in names],
                        *[f"q{i}" for i in range(len(probs))])


def _wide_moments(df: DataFrame, columns: list[str], name: str) -> DataFrame:
    """``(position, name, count, mean, std, min, max)`` from one wide aggregate."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__std"), F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    stack = F.explode(F.array(*[
        F.struct(
            F.lit(i).alias("position"), F.lit(c).alias(name),
            F.col(f"{c}__count").alias("count"), F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__std").alias("std"), F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__max").alias("max"),
        ) for i, c in enumerate(columns)
    ]))
    return df.agg(*aggs).select(stack.alias("s")).select("s.*")


def counted_moments(counts: DataFrame, group: str, value: str = "value",
                    few_groups: bool = False) -> DataFrame:
    """``(group, count, mean, std, min, max)`` from ``(group, value, _n)`` triples.

    The deviation (n - 1 in the denominator) is a second pass over the
    triples around each group's mean: the two-pass form, at least as stable
    as a streaming update. Both passes read distinct values, not rows.
    ``few_groups`` says the groups are a short fixed list (column names),
    so their means are broadcast and the triples are never shuffled for it.
    """
    v, n = F.col(value), F.col("_n")
    # Joined on a one-field struct so that a null group keeps its row.
    keyed = counts.withColumn("_gk", F.struct(group))
    sums = keyed.groupBy("_gk").agg(
        F.sum(n).alias("count"), (F.sum(v * n) / F.sum(n)).alias("mean"),
        F.min(v).alias("min"), F.max(v).alias("max"),
    )
    means = sums.select("_gk", F.col("mean").alias("_mean"))
    spread = keyed.join(F.broadcast(means) if few_groups else means, "_gk").groupBy("_gk").agg(
        F.sum(n * (v - F.col("_mean")) * (v - F.col("_mean"))).alias("_ss")
    )
    return sums.join(spread, "_gk").select(
        F.col("_gk")[group].alias(group), "count", "mean",
        F.when(F.col("count") > 1, F.sqrt(F.col("_ss") / (F.col("count") - 1))).alias("std"),
        "min", "max",
    )


def _counted_moments(counts: DataFrame, columns: list[str], name: str) -> DataFrame:
    """``counted_moments`` per column, in column order; a column without
    values keeps its row with a count of 0."""
    positions = counts.sparkSession.createDataFrame(
        list(enumerate(columns)), f"position INT, {name} STRING"
    )
    return positions.join(counted_moments(counts, name, few_groups=True), name, "left").select(
        "position", name, F.coalesce(F.col("count"), F.lit(0)).alias("count"), "mean", "std", "min", "max",
    )


def describe(df: DataFrame, columns: Sequence[str], name: str = "column_name",
             quantiles: str = "exact") -> DataFrame:
    """count, mean, std (n-1), min, q25, q50, q75 and max per column.

    Exact: the input is unpivoted and reduced once to stored ``(column,
    value, count)`` triples, and every statistic, quartiles included
    (``exact_quantiles``), is computed from them, so the input's plan runs
    a single time. ``quantiles="approx"``: moments from one wide aggregate
    and quartiles from ``percentile_approx``, whose sketch has a fixed
    memory bound, in one job that never stores the distinct values.
    """
    columns = list(columns)
    long_df = to_long(df, columns, name)
    if quantiles == "approx":
        moments = _wide_moments(df, columns, name)
        q = long_df.groupBy(name).agg(
            F.percentile_approx("value", [0.25, 0.5, 0.75], 10000).alias("_q")
        ).select(name, *[F.col("_q")[i].alias(f"q{i}") for i in range(3)])
    else:
        counts = stored_counts(value_counts(long_df, [name]))
        moments = _counted_moments(counts, columns, name)
        q = exact_quantiles(counts, [name], [0.25, 0.5, 0.75], stored=True)
    out = moments.join(q, name, "left")
    return out.orderBy("position").select(
        name, F.col("count").cast("bigint").alias("count"), "mean", "std", "min",
        F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"), "max",
    )


def histogram(long_df: DataFrame, bins: int, feature: str = "feature", value: str = "value") -> DataFrame:
    """Equal-width histogram per feature: ``(feature, bin, lower, upper, rows)``.

    Bin i covers [lo + i*w, lo + (i+1)*w) with w = (hi - lo) / bins, the last
    bin also holds hi, and a constant feature spans lo - 0.5 to lo + 0.5.
    Every bin appears, empty ones with 0 rows.
    """
    counts = value_counts(long_df, [feature], value)
    raw = counts.groupBy(feature).agg(F.min(value).alias("_min"), F.max(value).alias("_max"))
    flat = F.col("_max") == F.col("_min")
    edges = raw.select(
        feature,
        F.when(flat, F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo"),
        F.when(flat, F.col("_min") + 0.5).otherwise(F.col("_max")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)

    def edge(i: Column) -> Column:
        return F.col("_lo") + i * F.col("_w")

    guess = F.least(F.greatest(F.floor((F.col(value) - F.col("_lo")) / F.col("_w")), F.lit(0)),
                    F.lit(bins - 1))
    # One row of edges per feature (an unpivoted column name): broadcast.
    placed = counts.join(F.broadcast(edges), feature).withColumn("_g", guess)
    fixed = (
        F.when((F.col(value) < edge(F.col("_g"))) & (F.col("_g") > 0), F.col("_g") - 1)
        .when((F.col(value) >= edge(F.col("_g") + 1)) & (F.col("_g") < bins - 1), F.col("_g") + 1)
        .otherwise(F.col("_g"))
    )
    binned = placed.groupBy(feature, fixed.cast("int").alias("bin")).agg(
        F.sum("_n").alias("rows")
    )
    grid = edges.select(feature, "_lo", "_w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(binned, [feature, "bin"], "left").select(
        feature,
        F.col("bin").cast("int").alias("bin"),
        edge(F.col("bin")).alias("lower"),
        edge(F.col("bin") + 1).alias("upper"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def kernel_density(long_df: DataFrame, points: int = 200, hist_bins: int = 50,
                   feature: str = "feature", value: str = "value") -> DataFrame:
    """Gaussian kernel density per feature, scaled to ``hist_bins``-bin counts.

    Bandwidth is the sample standard deviation times n^(-1/5) (Scott's
    rule). Each distinct value contributes to every grid point; the grid is
    a fixed ``points`` long, so the work is distinct values x points, summed
    with a partial aggregate. Features with fewer than two values or zero
    spread give no rows.
    """
    counts = value_counts(long_df, [feature], value)
    # Features are unpivoted column names: a short list, so its means are broadcast.
    stats = counted_moments(counts, feature, value, few_groups=True).select(
        feature, F.col("count").alias("_n"), F.col("min").alias("_lo"), F.col("max").alias("_hi"),
        F.col("std").alias("_s"),
    ).where((F.col("_n") >= 2) & (F.col("_s") > 0))
    stats = stats.withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), -0.2))
    step = (F.col("_hi") - F.col("_lo")) / (points - 1)
    grid = F.posexplode(F.sequence(F.lit(0), F.lit(points - 1)))
    contrib = (
        counts.withColumnRenamed("_n", "_c").join(F.broadcast(stats), feature)
        .select(feature, value, "_c", "_lo", "_hi", "_h", step.alias("_step"), grid)
        .withColumn("x", F.col("_lo") + F.col("col") * F.col("_step"))
        .withColumn("z", (F.col("x") - F.col(value)) / F.col("_h"))
        .withColumn("phi", F.col("_c") * F.exp(-0.5 * F.col("z") * F.col("z")) / math.sqrt(2 * math.pi))
    )
    width = (F.col("_hi") - F.col("_lo")) / hist_bins
    return contrib.groupBy(feature, F.col("col").alias("point"), "x", "_lo", "_hi", "_h").agg(
        F.sum("phi").alias("_sum")
    ).select(
        feature, F.col("point").cast("int").alias("point"), "x",
        (width / F.col("_h") * F.col("_sum")).alias("density_count"),
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair, over pairwise-complete rows.

    Each row is turned into one ``(a, b, x, y)`` row per unordered column
    pair, with both values nulled unless both are present, and a grouped
    aggregate computes each pair's sample covariance and standard
    deviations (numerically stable, merged map-side; only one row per pair
    and task is shuffled). A constant column or fewer than two complete
    rows gives null, never a division error.
    """
    columns = list(columns)
    x = {c: F.col(c).cast("double") for c in columns}
    entries = []
    for i, a in enumerate(columns):
        for b in columns[i:]:
            both = x[a].isNotNull() & x[b].isNotNull()
            entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                    F.when(both, x[a]).alias("x"), F.when(both, x[b]).alias("y")))
    pairs = df.select(F.inline(F.array(*entries)))
    stats = pairs.groupBy("col_a", "col_b").agg(
        F.covar_samp("x", "y").alias("cov"), F.stddev_samp("x").alias("sx"), F.stddev_samp("y").alias("sy")
    )
    ok = (F.col("sx") > 0) & (F.col("sy") > 0)
    raw = F.try_divide(F.col("cov"), F.col("sx") * F.col("sy"))
    corr = F.when(ok & (F.col("col_a") == F.col("col_b")), F.lit(1.0)).when(
        ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw))
    )
    forward = F.struct(F.col("col_a"), F.col("col_b"), corr.alias("corr"))
    backward = F.struct(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), corr.alias("corr"))
    both = F.when(F.col("col_a") == F.col("col_b"), F.array(forward)).otherwise(F.array(forward, backward))
    return stats.select(F.inline(both))


def box_stats(df: DataFrame, group: str, value: str, few_groups: bool = False) -> DataFrame:
    """Box-plot statistics of ``value`` per ``group``.

    ``(group, rows, q1, median, q3, iqr, whisker_low, whisker_high,
    outliers)``: quartiles interpolate linearly, whiskers are the furthest
    values within 1.5 IQR of the box, outliers the values beyond them.
    ``few_groups`` says the groups are a short known list (a flag, the top
    k values), so the quartiles are broadcast to the value counts.
    """
    counts = stored_counts(value_counts(df.select(group, F.col(value).cast("double").alias("value")), [group]))
    q = exact_quantiles(counts, [group], [0.25, 0.5, 0.75], stored=True).select(
        group, F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3")
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    low_fence = F.col("q1") - 1.5 * F.col("iqr")
    high_fence = F.col("q3") + 1.5 * F.col("iqr")
    v = F.col("value")
    # Joined on a one-field struct so that a null group finds its quartiles.
    quartiles = q.withColumn("_gk", F.struct(group)).drop(group)
    joined = counts.withColumn("_gk", F.struct(group)).join(
        F.broadcast(quartiles) if few_groups else quartiles, "_gk"
    )
    return joined.groupBy(group, "q1", "median", "q3", "iqr").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.min(F.when(v >= low_fence, v)).alias("whisker_low"),
        F.max(F.when(v <= high_fence, v)).alias("whisker_high"),
        F.coalesce(F.sum(F.when((v < low_fence) | (v > high_fence), F.col("_n"))), F.lit(0))
        .cast("bigint").alias("outliers"),
    ).select(group, "rows", "q1", "median", "q3", "iqr", "whisker_low", "whisker_high", "outliers")


def sql_type_name(dt: T.DataType) -> str:
    return dt.simpleString().upper()


def column_profile(df: DataFrame, table_name: str | None = None, distinct: bool = False,
                   longest: bool = False) -> DataFrame:
    """Per column: position, type, non-null and null counts, optional extras.

    A value is missing when null, or NaN in a floating column. ``distinct``
    adds exact distinct non-missing counts; ``longest`` the longest text
    length in characters (text columns only). One wide aggregate, then an
    unpivot; ``table_rows`` and ``table_columns`` repeat the table shape.
    Distinct values are counted column by column: in one aggregate, each value
    would take the room of a whole row in memory and in the shuffle.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in df.columns:
        miss = is_missing(c, is_floating(df, c))
        aggs.append(F.count(F.when(~miss, F.lit(1))).alias(f"{c}__nn"))
        if longest:
            if isinstance(df.schema[c].dataType, T.StringType):
                aggs.append(F.max(F.length(c)).cast("bigint").alias(f"{c}__len"))
            else:
                aggs.append(F.lit(None).cast("bigint").alias(f"{c}__len"))
    wide = df.agg(*aggs)
    entries = []
    for i, f in enumerate(df.schema.fields):
        fields = [
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(sql_type_name(f.dataType)).alias("data_type"),
            F.col(f"{f.name}__nn").cast("bigint").alias("non_null"),
            (F.col("__rows") - F.col(f"{f.name}__nn")).cast("bigint").alias("nulls"),
        ]
        if longest:
            fields.append(F.col(f"{f.name}__len").alias("longest_text"))
        entries.append(F.struct(*fields))
    out = wide.select(
        F.col("__rows").cast("bigint").alias("table_rows"), F.explode(F.array(*entries)).alias("e")
    ).select("e.*", "table_rows", F.lit(len(df.columns)).cast("int").alias("table_columns"))
    if distinct:
        counts = [df.where(~is_missing(c, is_floating(df, c))).select(c).distinct().agg(F.count(F.lit(1)).alias("distinct_values")).select(
            F.lit(c).alias("column_name"), "distinct_values") for c in df.columns]
        out = out.join(F.broadcast(reduce(DataFrame.unionByName, counts)), "column_name")
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), "*")
    return out


def value_shares(df: DataFrame, column: str) -> DataFrame:
    """``(value, rows, pct)`` per non-null value; pct of the non-null rows.

    The total is a window over the per-value counts, so one task sees one
    row per distinct value: meant for flags and other bounded domains.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias("rows")
    )
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(
        F.col(column).cast("string").alias("value"), F.col("rows").cast("bigint").alias("rows"),
        (F.lit(100.0) * F.col("rows") / total).alias("pct"),
    )
