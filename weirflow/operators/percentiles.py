"""Exact percentiles per day or hour, without sorting or collecting an entire period."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, percentile_approx, when

from weirflow.operators.skew import join_periods


def nearest_rank(count: Column, percent: int) -> Column:
    """Return a percentile's 1-based rank in `count` sorted values: ceil(count * percent / 100)."""
    return call_function("div", count * percent + 99, lit(100))


def exact_percentiles(
    df: DataFrame,
    period_keys: Sequence[str],
    value_column: str,
    percents: Mapping[str, int],
    sums: Mapping[str, Column] | None = None,
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute `value_count`, the named nearest-rank percentiles and the named sums per period.

    `value_column` must not contain nulls. The first pass uses a quantile sketch per period to find
    a narrow interval guaranteed to contain each percentile. The second pass only counts the values
    between intervals. Values inside an interval, about 6 / `accuracy` of the period's rows per
    interval, are grouped by exact value and sorted. The sketch therefore affects performance but
    never the result.
    """
    sums, margin = sums or {}, 3 / accuracy
    quantiles = [percent / 100 for percent in percents.values()]
    bound_quantiles = [
        min(max(q + offset, 0.0), 1.0)
        for q in quantiles
        for offset in (-margin, margin)
    ]
    numeric_value = col(value_column).cast("double")
    bounds = df.groupBy(*period_keys).agg(
        percentile_approx(numeric_value, bound_quantiles, accuracy).alias("_ends")
    )

    lower_bounds, upper_bounds = (
        [col("_ends")[i] for i in range(offset, len(bound_quantiles), 2)]
        for offset in (0, 1)
    )
    is_in_bounds = reduce(
        operator.or_, map(numeric_value.between, lower_bounds, upper_bounds)
    )
    gap_index = sum((numeric_value > upper).cast("int") for upper in upper_bounds)
    histogram = (
        join_periods(df, bounds, period_keys)
        .groupBy(
            *period_keys,
            gap_index.alias("_gap"),
            when(is_in_bounds, col(value_column)).alias("_kept"),
        )
        .agg(
            F.min(value_column).alias("_least"),
            F.count("*").alias("_count"),
            *(F.sum(expr).alias(name) for name, expr in sums.items()),
        )
    )

    running_window = Window.partitionBy(*period_keys).orderBy("_least")
    period_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = histogram.withColumns(
        {
            "_through": F.sum("_count").over(running_window),
            "_all": F.sum("_count").over(period_window),
        }
    )

    def compute_percentile(percent: int) -> Column:
        reaches_rank = col("_through") >= nearest_rank(col("_all"), percent)
        return F.min(when(reaches_rank, col("_least")))

    return ranked.groupBy(*period_keys).agg(
        F.sum("_count").alias("value_count"),
        *(
            compute_percentile(percent).alias(name)
            for name, percent in percents.items()
        ),
        *(F.sum(name).alias(name) for name in sums),
    )
