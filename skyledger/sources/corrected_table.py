"""A merge-on-read table for frequent small upserts, where a load writes at most its input rows.

Inserts are appended to the base table. Updates are appended to a small companion corrections
table, with an increasing revision per load. Reads replace each base row with its latest correction,
until `fold_corrections` compacts all pending corrections in one rewrite of the affected partitions.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StructField, StructType

from skyledger.functions.sql_text import quoted
from skyledger.operators.merge import OUTCOME, Outcome
from skyledger.operators.ranking import latest_per_key
from skyledger.operators.skew import anti_join_keys
from skyledger.sources.table import Partition, Table, Upsert

REVISION = "revision"


@dataclass(frozen=True, eq=False, kw_only=True)
class CorrectedTable(Table):
    """A `Table` that is unique on `keys` and stores updates in `corrections` until compaction."""

    keys: Sequence[str]

    @cached_property
    def corrections(self) -> Table:
        """The updates pending compaction. Every key also exists in the base table."""
        name = (
            f"{self.name.partition('.')[0]}.{self.path.rpartition('/')[2]}_corrections"
        )
        path = f"{self.path}_corrections"
        return Table(self.spark, name, path, self.partition_column, self.partition_of)

    @cached_property
    def uncorrected(self) -> Table:
        """The base table, without pending corrections applied."""
        return Table(
            self.spark, self.name, self.path, self.partition_column, self.partition_of
        )

    def create_if_absent(self, schema: StructType) -> None:
        super().create_if_absent(schema)
        self.corrections.create_if_absent(
            StructType([*schema, StructField(REVISION, LongType())])
        )

    def read(
        self,
        partitions: Collection[Partition] | None = None,
        since: Column | date | None = None,
    ) -> DataFrame:
        """Return the current rows. Only partitions with corrections require a join."""
        requested = self.partitions() if partitions is None else set(partitions)
        corrected = requested & self.corrections.partitions()
        if not corrected:
            return super().read(partitions, since)
        base = super().read(corrected, since)
        updates = self.corrections.read(corrected, since)
        unshuffled, shuffled = anti_join_keys(
            base, updates.select(*self.keys), updates.count()
        )
        latest = latest_per_key(updates, self.keys, [REVISION]).drop(REVISION)
        return (
            super()
            .read(requested - corrected, since)
            .union(unshuffled)
            .union(shuffled)
            .unionByName(latest)
        )

    def view_text(self) -> str:
        """Return the SQL for a view of the current rows, including the partition column."""
        columns = ", ".join(map(quoted, self.spark.table(self.name).columns))
        join_keys = ", ".join([*self.keys, self.partition_column])
        rank_expr = (
            f"row_number() OVER (PARTITION BY {join_keys} ORDER BY {REVISION} DESC)"
        )
        return f"""
            SELECT {columns} FROM {self.name} ANTI JOIN {self.corrections.name} USING ({join_keys})
            UNION ALL
            SELECT {columns} FROM (SELECT *, {rank_expr} AS turn FROM {self.corrections.name})
            WHERE turn = 1"""

    def count(self) -> int:
        return self.uncorrected.count()

    def summary(self, aggregate: str) -> dict[Partition, int | None]:
        """Aggregate per partition, caching on both tables so a write to either invalidates it."""
        cache_key = f"corrected {aggregate}"
        partitions = self.partitions()
        caches = (self._summaries, self.corrections._summaries)
        base_stats, correction_stats = (cache.recall(cache_key) for cache in caches)
        cached = dict(base_stats.items() & correction_stats.items())
        computed = self._aggregate(
            aggregate, {p for p in partitions if str(p) not in cached}
        )
        if computed:
            cached |= {str(partition): value for partition, value in computed.items()}
            for cache in caches:
                cache.remember(cache_key, cached)
        return {partition: cached[str(partition)] for partition in partitions}

    def latest(self, timestamp_column: str) -> dict[Partition, int]:
        """Return the maximum timestamp per partition, including superseded rows.

        This avoids the join, and is accurate as long as updates never decrease the timestamp.
        """
        max_micros = self.uncorrected.latest(timestamp_column)
        for partition, micros in self.corrections.latest(timestamp_column).items():
            max_micros[partition] = max(micros, max_micros.get(partition, micros))
        return max_micros

    def fold_corrections(self, min_share: float = 0) -> None:
        """Compact corrections into their base partitions, then clear those corrections.

        Partitions whose ratio of corrections to base rows is below `min_share` are skipped. A
        failure between the two steps is harmless: the leftover corrections match their base rows.
        """
        pending_counts = self.corrections.summary("count(*)")
        base_counts = self.uncorrected.summary("count(*)") if pending_counts else {}
        to_compact = {
            p
            for p, n in pending_counts.items()
            if (n or 0) >= min_share * (base_counts.get(p) or 0)
        }
        if to_compact:
            self.overwrite(self.read(to_compact), partitions=to_compact)
            self.corrections.empty_partitions(to_compact)

    def _look_up(
        self, partitions: Collection[Partition], keys_df: DataFrame | None
    ) -> DataFrame:
        base = self.uncorrected._look_up(partitions, keys_df)
        corrected = set(partitions) & self.corrections.partitions()
        if not corrected:
            return base
        versions = base.withColumn(REVISION, lit(0)).unionByName(
            self.corrections._look_up(corrected, keys_df)
        )
        return latest_per_key(versions, self.keys, [REVISION])

    def _store(self, upsert: Upsert, keys: Sequence[str]) -> None:
        # Orphaned corrections for a missing base partition must not override its reloaded rows.
        self.corrections.empty_partitions(
            upsert.partitions(Outcome.INSERT)
            & self.corrections.partitions() - self.partitions()
        )
        super()._store(upsert.only(Outcome.INSERT), keys)
        if updated_partitions := upsert.partitions(Outcome.UPDATE):
            revisions = self.corrections.summary(f"max({REVISION})").values()
            revision = lit(max(filter(None, revisions), default=0) + 1)
            updates = upsert.rows.filter(col(OUTCOME) == Outcome.UPDATE.value)
            versioned = updates.withColumn(REVISION, revision)
            row_count = upsert.count(Outcome.UPDATE)
            self.corrections.append(
                versioned, partitions=updated_partitions, size=row_count
            )
