"""Skew-resistant window operations over each key's ordered rows.

A window partitioned by key alone sorts all rows of a hot key in a single task. These operators
split the order column's range into slices and partition by key and slice instead. Results that
cross slice boundaries are combined using one or two summary rows per slice, and are exact for
any slicing.

The slice expression must be monotonically non-decreasing in the order column. Keys and the order
column must not be null.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count_if,
    desc,
    desc_nulls_first,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    unix_micros,
)

from skyledger.functions.clock import to_micros, time_bucket_index
from skyledger.session import get_shuffle_partitions

DEFAULT_SLICE = timedelta(hours=6)


class PartialAggregate(NamedTuple):
    """An aggregate whose partial results can be merged. `how` is `sum`, `min` or `max`."""

    how: str
    value: Column | str

    def of(self, value: Column | str) -> Column:
        """Apply the aggregate function to `value`, which may hold raw values or partial results."""
        return _AGGREGATES[self.how](value)

    def merge(self, left: Column, right: Column) -> Column:
        """Merge two partial results, treating null as an empty input."""
        return _MERGE_FUNCTIONS[self.how](left, right)


_AGGREGATES: dict[str, Callable] = {"sum": F.sum, "min": F.min, "max": F.max}
_MERGE_FUNCTIONS: dict[str, Callable] = {
    "sum": lambda left, right: coalesce(left + right, left, right),
    "min": least,
    "max": greatest,
}


def time_slice(timestamp_col: str, width: timedelta = DEFAULT_SLICE) -> Column:
    """Return a slice expression that assigns timestamps to fixed-width time buckets."""
    return time_bucket_index(timestamp_col, width)


def quantile_slice(
    df: DataFrame, order_col: str, num_slices: int | None = None
) -> Column:
    """Return a slice expression that balances row counts using approximate quantiles.

    Intended for integer order columns that have no natural bucket width.
    """
    num_slices = num_slices or min(4 * get_shuffle_partitions(df.sparkSession), 1024)
    probs = [i / num_slices for i in range(1, num_slices)]
    bounds = sorted(
        {int(q) for q in df.approxQuantile(order_col, probs, 0.25 / num_slices)}
    )
    # Run the binary search as a loop; unrolled branches would be too large for the JIT compiler.
    steps = [2**power for power in reversed(range(num_slices.bit_length()))]
    return expr(f"""aggregate(
            array({", ".join(map(str, steps))}), 0,
            (below, step) -> IF(
                {order_col} > get(array({", ".join(map(str, bounds))}), below + step - 1),
                below + step, below
            )
        )""")


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    slice_expr: Column,
    before: Mapping[str, PartialAggregate] | None = None,
    after: Mapping[str, PartialAggregate] | None = None,
) -> DataFrame:
    """Add per-key running aggregates over the rows strictly `before` or `after` the current row.

    Ties in `order_col` are ordered nondeterministically. The maximum `struct(order_col, ...)` over
    preceding rows gives the previous row; adding a condition on the value gives an as-of lookup.
    """
    aggs = [(name, agg, asc_nulls_first) for name, agg in (before or {}).items()]
    aggs += [(name, agg, desc_nulls_first) for name, agg in (after or {}).items()]
    slice_keys = [*keys, "_slice"]

    def accumulate(
        input_df: DataFrame, partition_cols: Sequence[str], sort_col: str
    ) -> DataFrame:
        return input_df.withColumns(
            {
                name: agg.of(name).over(
                    _preceding_rows_window(partition_cols, sort_fn(sort_col))
                )
                for name, agg, sort_fn in aggs
            }
        )

    sliced = df.withColumns(
        {"_slice": slice_expr, **{name: _as_column(agg.value) for name, agg, _ in aggs}}
    )
    totals = sliced.groupBy(*slice_keys).agg(
        *(agg.of(name).alias(name) for name, agg, _ in aggs)
    )
    # Seed each slice with one row that aggregates the preceding or following slices. Its order
    # column is null, so it sorts first in both directions.
    seeds = accumulate(totals, keys, "_slice")
    result = accumulate(
        sliced.unionByName(seeds, allowMissingColumns=True), slice_keys, order_col
    )
    return result.filter(isnotnull(order_col)).drop("_slice")


def _preceding_rows_window(keys: Sequence[str], order: Column) -> WindowSpec:
    # Spark evaluates expanding frames in one pass but recomputes shrinking frames for every row.
    return (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    slice_expr: Column,
    same: Sequence[str] = (),
    max_gap: timedelta | None = None,
    folds: Mapping[str, PartialAggregate] | None = None,
) -> DataFrame:
    """Collapse each maximal run of a key's consecutive rows into one row (gaps and islands).

    A run ends when a `same` column changes (null-safe comparison) or, for timestamps, when the gap
    exceeds `max_gap`. The result contains the keys, the `same` columns, `run_start`, `run_end`,
    `run_rows` and the aggregates in `folds`.
    """
    aggs = {
        "run_start": PartialAggregate("min", order_col),
        "run_end": PartialAggregate("max", order_col),
        "run_rows": PartialAggregate("sum", lit(1)),
        **(folds or {}),
    }

    def merge_runs(
        runs: DataFrame, partition_col: str, can_merge: Column, *extra_aggs: Column
    ) -> DataFrame:
        window = Window.partitionBy(*keys, partition_col).orderBy("run_start")
        merge_conditions = [
            lag(name).over(window).eqNullSafe(col(name)) for name in same
        ]
        if max_gap is not None:
            gap = unix_micros("run_start") - unix_micros(lag("run_end").over(window))
            merge_conditions.append(gap <= to_micros(max_gap))
        flagged = runs.withColumns(
            {
                "_is_new": ~reduce(and_, merge_conditions, can_merge),
                "_is_first": isnull(lag("run_start").over(window)),
                "_is_last": isnull(lead("run_start").over(window)),
            }
        )
        return (
            flagged.withColumn("_run", count_if("_is_new").over(window))
            .groupBy(*keys, partition_col, "_run", *same)
            .agg(*(agg.of(name).alias(name) for name, agg in aggs.items()), *extra_aggs)
        )

    single_row_runs = df.select(
        *keys, *same, slice_expr, *(agg.value for agg in aggs.values())
    )
    slice_runs = merge_runs(
        single_row_runs.toDF(*keys, *same, "_slice", *aggs),
        "_slice",
        lit(True),
        expr("max(_is_first) AS _opens_slice"),
        expr("max(_is_last) AS _closes_slice"),
    )
    # Only boundary runs can merge across slices, so interior runs stay partitioned by slice.
    regrouped = slice_runs.withColumn(
        "_lane", expr("IF(_opens_slice OR _closes_slice, NULL, _slice)")
    )
    return merge_runs(regrouped, "_lane", col("_opens_slice")).select(
        *keys, *same, *aggs
    )


def with_rolling_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    lookback: timedelta,
    folds: Mapping[str, PartialAggregate],
    num_slices: int = 4,
) -> DataFrame:
    """Add per-key rolling aggregates over `(t - lookback, t]`, where `t` is the row's timestamp.

    Spark recomputes a sliding frame for every row, which is quadratic for a hot key. Instead, time
    is bucketed so that `lookback` spans exactly `num_slices` slices. Each frame then consists of a
    prefix of the current slice, some full slices, and a suffix of the slice one `lookback` earlier.
    Slice totals are replicated to the following slices, a copy of each row is shifted forward by
    `lookback`, and two running aggregates in opposite directions combine the three parts.
    """
    width, remainder = divmod(to_micros(lookback), num_slices)
    if remainder:
        raise ValueError(f"{lookback} cannot be cut into {num_slices} equal slices")
    slice_keys = [*keys, "_slice"]
    values = {name: _as_column(agg.value) for name, agg in folds.items()}
    sliced = df.withColumns({"_at": unix_micros(timestamp_col), **values}).withColumn(
        "_slice", expr(f"(_at - pmod(_at, {width})) DIV {width}")
    )
    shifted = sliced.selectExpr(
        *keys,
        f"_slice + {num_slices} AS _slice",
        f"_at + {to_micros(lookback)} AS _at",
        *(f"{name} AS _echo_{name}" for name in folds),
    )
    totals = sliced.groupBy(*slice_keys).agg(
        *(agg.of(name).alias(name) for name, agg in folds.items())
    )
    next_slices_sql = (
        f"slice(sequence(_slice, _slice + {num_slices}), 2, {num_slices - 1})"
    )
    replicated_totals = totals.withColumn("_slice", explode(expr(next_slices_sql)))

    # Totals have a null timestamp, so they sort first and fall in every row's frame in the slice.
    slice_window = Window.partitionBy(*slice_keys)
    prefix_window = slice_window.orderBy(asc_nulls_first("_at"))
    suffix_window = slice_window.orderBy(desc("_at")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    rolling_aggs = {
        name: agg.merge(
            agg.of(name).over(prefix_window),
            agg.of(f"_echo_{name}").over(suffix_window),
        )
        for name, agg in folds.items()
    }
    return (
        sliced.unionByName(shifted, allowMissingColumns=True)
        .unionByName(replicated_totals, allowMissingColumns=True)
        .withColumns(rolling_aggs)
        .filter(isnotnull(timestamp_col))
        .select(*df.columns, *folds)
    )


def _as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
