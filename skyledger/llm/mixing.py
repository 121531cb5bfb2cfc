"""Resample sources to target sizes using entropy balancing.

Among all sampling rates that meet each source's target, entropy balancing picks those with the
lowest relative entropy to sampling every document once (Hainmueller, "Entropy Balancing for Causal
Effects", 2012). The rates are exponentially tilted: min(limit, exp(tilt * size)), with one Lagrange
multiplier per source. The multipliers minimise a convex dual whose gradient is the expected size
minus the target. Each Newton step computes the gradient and diagonal Hessian in one aggregation.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from skyledger.llm.frames import (
    compact,
    checkpoint_and_clean_shuffles,
    unpack_with_results,
)

# Weights are configured per source, and one row per source is collected and broadcast.
MAX_SOURCES = 100_000
_TOLERANCE = 1e-6
_MAX_STEPS = 200
# Each source is rounded in partitions, with these approximate limits on document count and size.
_DOCUMENTS_PER_PARTITION = 1000
_PARTITION_SIZE = 2_000_000

Source = str | None
Amounts = Mapping[Source, float]


def source_sizes(docs: DataFrame, size: Column) -> dict[Source, int]:
    """Return the total `size` per `source`, sorted by source in code point order, nulls last."""
    totals = (
        docs.groupBy("source")
        .agg(F.sum(_non_negative_size(size)))
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"A mix can weigh at most {MAX_SOURCES} sources; group them first"
        )
    return dict(sorted(map(tuple, totals), key=lambda item: (item[0] is None, item[0])))


def allocate_by_weight(
    budget: float, weights: Amounts, limits: Amounts
) -> dict[Source, float]:
    """Allocate `budget` by weight, redistributing any excess over a source's limit to the rest."""
    targets = dict.fromkeys(weights, 0.0)
    active_sources = [source for source, weight in weights.items() if weight > 0]
    remaining_weight = sum(weights[source] for source in active_sources)
    for source in sorted(
        active_sources, key=lambda source: limits[source] / weights[source]
    ):
        targets[source] = float(
            min(limits[source], budget * weights[source] / remaining_weight)
        )
        budget -= targets[source]
        remaining_weight -= weights[source]
    return targets


def mix_sources(
    docs: DataFrame,
    size: Column,
    compute_targets: Callable[[Amounts], Amounts],
    max_copies: int = 2,
) -> DataFrame:
    """Compute how many `copies` of each row are needed for its `source` to reach its target size.

    `compute_targets` maps the result of `source_sizes` to target sizes. If a target exceeds
    `max_copies` times the source size, the whole source is repeated `max_copies` times. Adds
    `size`, `source_size`, `target`, the tilted `rate` and `copies` (the rate rounded up or down).

    Null is treated as a regular source, and missing targets default to 0. A null size counts as 0,
    and rows of size 0 are never sampled. Duplicate rows count separately, and ids may be null.
    Ties are broken by a hash of the id, so the result does not depend on partitioning.
    Documents are never split, regardless of length. Empty input produces an empty result.
    """
    if max_copies < 1:
        raise ValueError("max_copies must be at least 1")
    sized_df = docs.withColumn("size", _non_negative_size(size))
    histogram = checkpoint_and_clean_shuffles(
        sized_df.groupBy("source", "size").count()
    )
    allocations_df = _solve_source_allocations(
        compact(histogram, histogram.count()), compute_targets, max_copies
    )

    rows_df = sized_df.select(
        struct("*").alias("row"), "size", xxhash64("doc_id").alias("draw")
    )
    rates_df = rows_df.join(
        broadcast(allocations_df), expr("row.source <=> source")
    ).select(
        *"row size draw source source_size target".split(),
        _sampling_rate(col("tilt"), max_copies).alias("rate"),
        pmod(xxhash64("draw", "size"), "parts").alias("part"),
    )
    schema = rates_df.withColumn("copies", lit(0).cast("long")).schema
    rounded_df = rates_df.groupBy("source", "part").applyInArrow(
        _round_partition_rates, schema
    )
    return unpack_with_results(
        rounded_df, ["size", "source_size", "target", "rate", "copies"]
    )


def explode_copies(mixed_df: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, adding a zero-based `copy` index."""
    sampled_df = mixed_df.filter("copies > 0")
    return sampled_df.withColumn("copy", explode(sequence(lit(0), col("copies") - 1)))


def round_rates(sizes: np.ndarray, rates: np.ndarray) -> np.ndarray:
    """Round rates to copy counts, roughly preserving the total size. Sizes must be descending.

    Each rounding error is carried over to the next, smaller document. If the remaining documents
    cannot compensate for a rounding decision, round in the direction that ends closer to the total.
    """
    copies = np.floor(rates).astype(np.int64)
    fractional_sizes = (rates - copies) * sizes
    fractional_rows = np.flatnonzero(fractional_sizes > 0)
    remaining_target = fractional_sizes.sum()
    remaining_size = sizes[fractional_rows].sum()
    carried_error = 0.0
    for row in fractional_rows:
        size = sizes[row]
        remaining_size -= size
        carried_error += fractional_sizes[row]
        excess = max(size - remaining_target, 0)
        shortfall = max(remaining_target - remaining_size, 0)
        if excess < shortfall or excess == shortfall and 2 * carried_error >= size:
            copies[row] += 1
            remaining_target -= size
            carried_error -= size
    return copies


@dataclass
class _Multiplier:
    """A source's Lagrange multiplier (`tilt`) and the interval bracketing its optimal value."""

    target: float
    tilt: float = 0.0
    low: float = -math.inf
    high: float = math.inf

    def step(self, expected_size: float, curvature: float) -> bool:
        """Take a Newton step, or bisect if it leaves the bracket. Return False once converged."""
        gradient = expected_size - self.target
        if math.isinf(self.tilt) or abs(gradient) <= _TOLERANCE * self.target:
            return False
        if gradient > 0:
            self.high = self.tilt
        else:
            self.low = self.tilt
        newton_tilt = self.tilt - gradient / curvature if curvature else math.nan
        self.tilt = (
            newton_tilt
            if self.low < newton_tilt < self.high
            else (self.low + self.high) / 2
        )
        return True


def _solve_source_allocations(
    histogram: DataFrame, compute_targets: Callable[[Amounts], Amounts], max_copies: int
) -> DataFrame:
    """Return `source_size`, `target`, `tilt` and `parts` (rounding partition count) per source."""
    size, count = col("size"), col("count")
    sizes = source_sizes(histogram, size * count)
    targets, multipliers = compute_targets(sizes), {}
    for source, total in sizes.items():
        target = float(targets.get(source, 0))
        tilt = (
            -math.inf
            if target <= 0
            else math.inf if target >= max_copies * total else 0.0
        )
        multipliers[source] = _Multiplier(target, tilt)

    rate = _sampling_rate(col("tilt"), max_copies)
    below_limit = col("tilt") * size <= math.log(max_copies)
    for _ in range(_MAX_STEPS):
        tilts = pa.table(
            {
                "name": pa.array(list(multipliers), pa.string()),
                "target": np.array([m.target for m in multipliers.values()], float),
                "tilt": np.array([m.tilt for m in multipliers.values()], float),
            }
        )
        tilts_df = broadcast(histogram.sparkSession.createDataFrame(tilts))
        stats_df = (
            histogram.join(tilts_df, expr("source <=> name"))
            .groupBy("source", "target", "tilt")
            .agg(
                F.sum(rate * size * count).alias("expected"),
                F.sum(rate * size * size * count * below_limit.cast("int")).alias(
                    "curvature"
                ),
                F.sum(size * count).alias("source_size"),
                ceil(
                    F.sum(
                        count / _DOCUMENTS_PER_PARTITION
                        + size * count / _PARTITION_SIZE
                    )
                ).alias("parts"),
            )
        )
        stats = compact(stats_df, len(multipliers)).toArrow()
        updated = [
            multipliers[row["source"]].step(row["expected"], row["curvature"])
            for row in stats.to_pylist()
        ]
        if not any(updated):
            return histogram.sparkSession.createDataFrame(stats)
    raise ArithmeticError(
        f"The rates did not meet their targets within {_MAX_STEPS} steps"
    )


def _non_negative_size(size: Column) -> Column:
    return greatest(size.cast("long"), lit(0))


def _sampling_rate(tilt: Column, max_copies: int) -> Column:
    capped_rate = least(exp(tilt * col("size")), lit(float(max_copies)))
    return when(col("size") > 0, capped_rate).otherwise(0.0)


def _round_partition_rates(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([("size", "descending"), ("draw", "ascending")])
    copies = round_rates(rows["size"].to_numpy(), rows["rate"].to_numpy())
    return rows.append_column("copies", pa.array(copies))
