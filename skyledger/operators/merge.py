"""Key-based merges (upsert and delete+insert) and high-water marks for incremental loads."""

from collections.abc import Sequence
from datetime import datetime
from enum import StrEnum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from skyledger.functions.clock import timestamp_ntz_literal
from skyledger.functions.sql_text import quoted

# High-water mark for an empty table.
DEFAULT_HIGH_WATER_MARK = datetime(1900, 1, 1)

OUTCOME = "_outcome"


class Outcome(StrEnum):
    """The outcome of an upsert for one source row."""

    INSERT = auto()
    UPDATE = auto()
    # The target row has the same version (REPEAT) or a newer one (STALE).
    REPEAT = auto()
    STALE = auto()


IS_WRITTEN = f"{OUTCOME} IN ('{Outcome.INSERT}', '{Outcome.UPDATE}')"


def high_water_mark_expr(local_ts: Column | str) -> Column:
    """Return the high-water mark aggregate: the max local timestamp, or the default if none."""
    return coalesce(F.max(local_ts), timestamp_ntz_literal(DEFAULT_HIGH_WATER_MARK))


def high_water_mark(df: DataFrame, local_ts: Column | str) -> datetime:
    """Compute the high-water mark eagerly, so filters can use a literal and be pushed down."""
    return df.agg(high_water_mark_expr(local_ts)).first()[0]


def replace_by_key(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop target rows whose key is in the source, then append all source rows, even duplicates."""
    columns = [quoted(name) for name in target_df.columns]
    unmatched_df = target_df.join(source_df.select(*keys), list(keys), "left_anti")
    return unmatched_df.selectExpr(*columns).union(source_df.selectExpr(*columns))


def resolve_upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    keep: Sequence[str] = (),
    version: str | None = None,
) -> DataFrame:
    """Return the source rows as an upsert would write them, each with its `OUTCOME`.

    Both sides must have one row per key. An update overwrites every column, even with null, except
    the `keep` columns, which retain their target values. If both rows have a `version`, the source
    row is written only if its version is greater. A source row with a null version is always
    written and inherits the target's version. This prevents replays and late-arriving data from
    undoing a correction. Only the `keys`, `keep` and `version` columns are read from `target_df`.
    """
    lookup_cols = [*keep, version] if version else keep
    lookup_df = target_df.select(
        *keys, struct(lit(True), *lookup_cols).alias("_stored")
    )
    # Force a sort-merge join: keys compress so well that Spark would broadcast a large target.
    joined_df = source_df.join(lookup_df.hint("merge"), list(keys), "left")
    existing = col("_stored")
    overrides = {
        name: when(existing.isNotNull(), existing[name]).otherwise(col(name))
        for name in keep
    }
    outcome = when(existing.isNull(), Outcome.INSERT.value)
    if version:
        overrides[version] = coalesce(version, existing[version])
        outcome = outcome.when(col(version) == existing[version], Outcome.REPEAT.value)
        outcome = outcome.when(col(version) < existing[version], Outcome.STALE.value)
    resolved_df = joined_df.withColumns(
        {**overrides, OUTCOME: outcome.otherwise(Outcome.UPDATE.value)}
    )
    return resolved_df.drop("_stored")


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    keep: Sequence[str] = (),
    version: str | None = None,
) -> DataFrame:
    """Return `target_df` with `source_df` upserted into it; see `resolve_upsert` for the rules."""
    changes_df = resolve_upsert(target_df, source_df, keys, keep, version).filter(
        IS_WRITTEN
    )
    return replace_by_key(target_df, changes_df, keys)
