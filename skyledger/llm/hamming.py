"""Candidate generation for Hamming radius search over 64-bit fingerprints.

If the bits are split into more than `radius` blocks, two fingerprints within the radius differ in
at most `radius` blocks (Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007). Each
combination of matching blocks defines one table. Grouping by the masked bits gives the same buckets
as permuting those blocks to the front and sorting. Only DataFrame operations are used.
"""

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    lower,
    lpad,
    sort_array,
)

from skyledger.llm.frames import checkpoint_and_clean_shuffles
from skyledger.operators.skew import lookup_join

BITS = 64
_BUCKET_KEY = ["mask", "key"]


def distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two fingerprints."""
    return bit_count(left.bitwiseXOR(right))


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lowercase hex digits."""
    return lower(lpad(F.hex(fingerprint), 16, "0"))


def build_candidate_buckets(
    fingerprints: DataFrame, radius: int, num_blocks: int, max_bucket_size: int
) -> DataFrame:
    """Bucket fingerprints into sorted `members` arrays so any pair within `radius` shares a bucket.

    The `fingerprint` column must be unique. A bucket larger than `max_bucket_size` is split into
    `radius + 1` tables on the bits that still vary within it, repeating until every bucket fits.
    Splitting never drops a matching pair.
    """
    if not 0 <= radius < num_blocks <= BITS or max_bucket_size < 2**radius:
        raise ValueError(
            "Need 0 <= radius < blocks <= 64, and buckets of 2 ** radius members"
        )
    masks = array(
        *(lit(mask).cast("long") for mask in _table_masks(radius, num_blocks))
    )
    entries = _assign_bucket_keys(fingerprints, masks)
    completed_dfs = []
    while True:
        oversized = checkpoint_and_clean_shuffles(
            entries.groupBy(*_BUCKET_KEY)
            .agg(
                count("*").alias("size"),
                expr("bit_or(fingerprint) ^ bit_and(fingerprint)").alias("varying"),
            )
            .filter(col("size") > max_bucket_size)
            .select(*_BUCKET_KEY, _refine_masks(radius).alias("finer"))
        )
        if not (num_oversized := oversized.count()):
            break
        joined = lookup_join(
            entries, oversized, _BUCKET_KEY, "fingerprint", "left", num_oversized
        )
        completed_dfs.append(joined.filter("finer IS NULL").drop("finer"))
        entries = checkpoint_and_clean_shuffles(
            _assign_bucket_keys(joined, col("finer")).distinct()
        )
    return (
        reduce(DataFrame.unionByName, completed_dfs, entries)
        .repartition(*_BUCKET_KEY)
        .groupBy(*_BUCKET_KEY)
        .agg(sort_array(collect_set("fingerprint")).alias("members"))
        .filter("size(members) > 1")
        .select("members")
    )


def _table_masks(radius: int, num_blocks: int) -> list[int]:
    """Return the bitmask of each table's key blocks as a signed 64-bit integer."""
    bounds = [BITS * block // num_blocks for block in range(num_blocks + 1)]
    block_masks = [(1 << high) - (1 << low) for low, high in zip(bounds, bounds[1:])]
    masks = map(sum, combinations(block_masks, num_blocks - radius))
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def _refine_masks(radius: int) -> Column:
    """Build masks that each combine the constant bits with a disjoint subset of `varying` bits."""
    varying_bits = f"filter(sequence(0, {BITS - 1}), bit -> getbit(varying, bit) = 1)"
    bit_subset = f"filter({varying_bits}, (bit, turn) -> turn % {radius + 1} = part)"
    mask = (
        f"aggregate({bit_subset}, ~varying, (bits, bit) -> bits | shiftleft(1L, bit))"
    )
    return expr(f"transform(sequence(0, {radius}), part -> {mask})")


def _assign_bucket_keys(fingerprints: DataFrame, masks: Column) -> DataFrame:
    exploded = fingerprints.select("fingerprint", explode(masks).alias("mask"))
    return exploded.withColumn("key", expr("fingerprint & mask"))
