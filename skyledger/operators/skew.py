"""Join and partitioning utilities for skewed data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from skyledger.functions.sql_text import quoted, type_name
from skyledger.session import get_core_count
from skyledger.workspace import checkpoint

# For rows with a few fixed-width columns, this limits a broadcast to tens of megabytes.
MAX_BROADCAST_ROWS = 500_000
# A key outside the top 10,000 accounts for under 0.01% of the rows and does not need salting.
_MAX_SALTED_KEYS = 10_000
# Each key sets one bit per word of its Bloom filter block, for a false positive rate under 1%.
_BLOCK_WORDS = [f"_word_{i}" for i in range(4)]
_KEYS_PER_BLOCK = 16


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with few splits before costly per-row work. Large inputs are unchanged."""
    num_cores = get_core_count(df.sparkSession)
    return (
        df.repartition(num_cores) if df.rdd.getNumPartitions() * 2 <= num_cores else df
    )


def broadcast_if_small(df: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its row `count` is within the limit.

    Without the hint, Spark would only choose a broadcast join after shuffling the large side.
    """
    return broadcast(df) if count <= MAX_BROADCAST_ROWS else df


def semi_join_keys(df: DataFrame, keys_df: DataFrame, count: int) -> DataFrame:
    """Semi join `df` to a narrow `keys_df` of `count` rows, shuffling almost no unmatched rows."""
    if count <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(keys_df), keys_df.columns, "left_semi").select(
            _quoted_columns(df)
        )
    candidates, _ = _split_by_bloom_filter(df, keys_df, count)
    # Use an inner join because Spark would push a semi join below the Bloom filter.
    return candidates.join(keys_df.distinct().hint("merge"), keys_df.columns).select(
        _quoted_columns(df)
    )


def anti_join_keys(
    df: DataFrame, keys_df: DataFrame, count: int
) -> tuple[DataFrame, DataFrame]:
    """Anti join `df` to a narrow `keys_df` of `count` rows and return the result in two parts.

    The first holds nearly all rows and keeps the input partitioning. Only the second is shuffled.
    """
    if count <= MAX_BROADCAST_ROWS:
        unmatched = df.join(broadcast(keys_df), keys_df.columns, "left_anti")
        return unmatched.select(_quoted_columns(df)), df.limit(0)
    candidates, unmatched = _split_by_bloom_filter(df, keys_df, count)
    # Use a left join because Spark would push an anti join below the Bloom filter.
    flagged_keys = keys_df.distinct().withColumn("_listed", lit(True)).hint("merge")
    false_positives = candidates.join(flagged_keys, keys_df.columns, "left").filter(
        "_listed IS NULL"
    )
    return unmatched, false_positives.select(_quoted_columns(df))


def _split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, count: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches using a blocked Bloom filter.

    The filter size is capped at the broadcast limit. Beyond that, the false positive rate rises,
    but there are never false negatives.
    """
    num_blocks = max(min(count // _KEYS_PER_BLOCK, MAX_BROADCAST_ROWS), 1)
    cast_keys = (
        f"try_cast({quoted(name)} AS {type_name(df.schema[name].dataType)})"
        for name in keys_df.columns
    )
    key_hash = expr(f"xxhash64({', '.join(cast_keys)})").alias("_hash")
    block = expr(f"pmod(_hash >> {6 * len(_BLOCK_WORDS)}, {num_blocks})")
    masks = {
        word: f"shiftleft(1L, int(_hash >> {6 * i} & 63))"
        for i, word in enumerate(_BLOCK_WORDS)
    }
    hashed_keys = (
        keys_df.select(key_hash).withColumn("_block", block).repartition("_block")
    )
    word_aggs = (expr(f"bit_or({mask}) AS {word}") for word, mask in masks.items())
    bloom_df = broadcast(hashed_keys.groupBy("_block").agg(*word_aggs))
    joined = (
        df.select("*", key_hash)
        .withColumn("_block", block)
        .join(bloom_df, "_block", "left")
    )
    may_match = " AND ".join(
        f"(coalesce({word}, 0) & {mask}) != 0" for word, mask in masks.items()
    )
    columns = _quoted_columns(df)
    return joined.filter(may_match).select(columns), joined.filter(
        f"NOT ({may_match})"
    ).select(columns)


def _quoted_columns(df: DataFrame) -> list[str]:
    return [quoted(name) for name in df.columns]


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    rows_per_salt: int = 1_000_000,
) -> DataFrame:
    """Perform an inner or left equi-join, salting the hot keys of `left_df`.

    The hash of `spread_by` assigns rows to salt buckets of about `rows_per_salt` rows. Only the
    rows of `right_df` that match a hot key are replicated, once per salt value.
    """
    join_keys = list(join_keys)
    hot_keys = broadcast(
        left_df.groupBy(*join_keys)
        .agg(ceil(F.count("*") / rows_per_salt).alias("_salts"))
        .filter("_salts > 1")
        .orderBy(desc("_salts"), *join_keys)
        .limit(_MAX_SALTED_KEYS)
    )
    num_salts = expr("coalesce(_salts, 1)")
    salted = left_df.join(hot_keys, join_keys, "left").withColumn(
        "_salt", pmod(xxhash64(spread_by), num_salts)
    )
    replicated = right_df.join(hot_keys, join_keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    count: int | None = None,
) -> DataFrame:
    """Join `df` to a narrow lookup table, broadcasting it if small and salting the join otherwise.

    The lookup table is checkpointed and counted first, unless its row `count` is provided.
    """
    if count is None:
        lookup_df = checkpoint(lookup_df)
        count = lookup_df.count()
    if count <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), list(join_keys), how)
    return salted_join(df, lookup_df, join_keys, spread_by, how)
