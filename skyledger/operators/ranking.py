"""Top-k selections and exact medians."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, lit, pmod, when, xxhash64


def top_rows(df: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the top `limit` rows by `order_by`, with a 1-based `position` as the first column.

    Each task keeps only its own top rows, which avoids a full sort and leaves at most `limit`
    rows for the unpartitioned window.
    """
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(position.alias("position"), "*")


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank: str,
) -> DataFrame:
    """Return the top `limit` rows per group by `order_by`, numbered from 1 in the column `rank`.

    Spark pushes a small limit below the shuffle, so a hot key shuffles only `limit` rows per task.
    Above the threshold for that optimization, a salted top-k pass reduces each group first.
    """
    conf = df.sparkSession.conf

    def select_top_k(candidates_df: DataFrame, *salt: Column) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*keys, *salt).orderBy(*order_by)
        )
        return candidates_df.withColumn(rank, row_number).filter(col(rank) <= limit)

    if limit > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        num_salts = int(conf.get("spark.sql.shuffle.partitions"))
        df = select_top_k(df, pmod(xxhash64(*df.columns), lit(num_salts)))
    return select_top_k(df)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest values in the `order_by` columns."""
    latest_first = [desc(name) for name in order_by]
    return top_per_group(df, keys, latest_first, 1, rank="_rank").drop("_rank")


def with_median(
    histogram_df: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add each group's exact `median` to a histogram with one row per group and `value_col`.

    For an even count, the two middle values are averaged; nulls are ignored. Using a histogram
    bounds each group by its number of distinct values, and the sort can spill to disk, whereas
    Spark's `median` would hold the group in memory.
    """
    ordered_window = Window.partitionBy(*keys).orderBy(value_col)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weight = when(col(value_col).isNotNull(), col(count_col))
    cumulative_df = histogram_df.withColumns(
        {
            "_through": F.sum(weight).over(ordered_window),
            "_half": F.sum(weight).over(full_window) / 2,
        }
    )
    is_median_row = col("_half").between(col("_through") - weight, col("_through"))
    median = avg(when(is_median_row, col(value_col))).over(full_window)
    return cumulative_df.withColumn("median", median).drop("_through", "_half")
