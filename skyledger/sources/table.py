"""Keyed writes to partitioned Parquet tables in the session's catalog.

A row's partition is derived from its key, so a key never changes partition and a write only has to
scan the partitions of the incoming rows. Of those, partitions in which no existing row changes are
appended to, and only the rest are rewritten.

Spark's dynamic partition overwrite commits partitions only after the whole job succeeds, so a
failed job leaves the table unchanged. There are no transactions: use one writer at a time.
"""

import uuid
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit
from pyspark.sql.types import StructType

from skyledger.functions.sql_text import is_in, quoted, string_literal, type_name
from skyledger.operators.conform import conform_to_schema
from skyledger.operators.merge import IS_WRITTEN, OUTCOME, Outcome, resolve_upsert
from skyledger.operators.ranking import latest_per_key
from skyledger.operators.skew import MAX_BROADCAST_ROWS, anti_join_keys
from skyledger.session import get_core_count, scoped_settings
from skyledger.sources.description import Description
from skyledger.sources.folders import (
    any_path_matches,
    get_file_count_and_size,
    list_subfolders_containing,
    make_folder,
)
from skyledger.sources.summaries import PartitionStatsCache
from skyledger.workspace import checkpoint

Partition = date | int

LARGE_FILE_BYTES = 16 * 1024 * 1024

_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
# Parquet is more compact than shuffle data; this yields reasonably sized output files.
_MAX_TASK_BYTES = 256 * 1024 * 1024
_MIN_TASK_BYTES = 4 * 1024 * 1024
# Approximate size of a value in a compressed shuffle. Only affects the number of tasks.
_BYTES_PER_VALUE = 4
_TASKS_PER_CORE = 2

_WRITE_SETTINGS = {
    # The default INT96 has no statistics, so timestamp filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    _ADVISORY_PARTITION_SIZE_KEY: str(_MAX_TASK_BYTES),
    # Opening a file per partition dominates the cost of small writes, so use all cores for them.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    # Rewriting a byte costs far more than scanning it. At the default of 4 MB, tasks would get
    # equal numbers of small files, and one task would get all the largest ones.
    "spark.sql.files.openCostInBytes": "128k",
}


@dataclass(frozen=True)
class Upsert:
    """The latest source row per key with its outcome, plus row counts by partition and outcome."""

    rows: DataFrame
    counts: Mapping[tuple[Partition, Outcome], int]

    @property
    def written(self) -> DataFrame:
        """The rows that were inserted or updated."""
        return self.rows.filter(IS_WRITTEN).drop(OUTCOME)

    @property
    def new_keys(self) -> int:
        """The number of source keys that were not yet in the table."""
        return self.count(Outcome.INSERT)

    @property
    def known_keys(self) -> int:
        """The number of source keys that were already in the table."""
        return self.count(*Outcome) - self.new_keys

    def count(self, *outcomes: Outcome) -> int:
        """Return the number of rows with any of the given outcomes."""
        return sum(
            count for (_, outcome), count in self.counts.items() if outcome in outcomes
        )

    def partitions(self, outcome: Outcome) -> set[Partition]:
        """Return the partitions that contain rows with the given outcome."""
        return {
            partition
            for partition, row_outcome in self.counts
            if row_outcome == outcome
        }

    def sizes(self, *outcomes: Outcome) -> dict[Partition, int]:
        """Return per-partition row counts for the given outcomes, omitting partitions with none."""
        row_counts = Counter()
        for (partition, outcome), count in self.counts.items():
            if outcome in outcomes:
                row_counts[partition] += count
        return dict(row_counts)

    def only(self, outcome: Outcome) -> "Upsert":
        """Return this result filtered to the given outcome."""
        counts = {
            group: count for group, count in self.counts.items() if group[1] == outcome
        }
        return Upsert(self.rows.filter(f"{OUTCOME} = '{outcome}'"), counts)


@dataclass(frozen=True, eq=False)
class Table:
    """An external table at `path`, partitioned by the expression `partition_of`, usually a date.

    The partition column is managed internally: callers read and write rows without it. Writes
    first rebalance rows by partition, splitting large partitions across several tasks. Pass
    `gather=False` to skip that shuffle if the data is already clustered by partition. Passing the
    affected `partitions` keeps the cached stats of the others valid. Passing the row count as
    `size` spreads the write across all cores, even if all rows belong to one partition.
    """

    spark: SparkSession
    name: str
    path: str
    partition_column: str
    partition_of: Column
    description: Description = Description()

    def exists(self) -> bool:
        """Return whether the table exists, registering its files if it is not in the catalog."""
        is_registered = self.spark.catalog.tableExists(self.name)
        return is_registered or attach(
            self.spark, self.name, self.path, self.description
        )

    def rescan(self) -> None:
        """Sync the catalog's partition metadata to pick up writes from other processes."""
        with table_settings(self.spark):
            self.spark.sql(f"REPAIR TABLE {self.name} SYNC PARTITIONS")

    def create_if_absent(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self._register(self._with_partition(self._no_rows(schema)).schema)

    def read(
        self,
        partitions: Collection[Partition] | None = None,
        since: Column | date | None = None,
    ) -> DataFrame:
        """Read the table, optionally pruned to `partitions` or to those from `since` onward."""
        df = self.spark.table(self.name)
        if partitions is not None:
            df = df.filter(is_in(self.partition_column, partitions))
        if since is not None:
            df = df.filter(col(self.partition_column) >= since)
        return df.drop(self.partition_column)

    def count(self) -> int:
        """Return the row count, scanning only partitions that changed since the last count."""
        return sum(filter(None, self.summary("count(*)").values()))

    def latest(self, timestamp_col: str) -> dict[Partition, int]:
        """Return the maximum timestamp per partition in epoch microseconds, omitting nulls."""
        maxima = self.summary(f"unix_micros(max({timestamp_col}))")
        return {
            partition: micros
            for partition, micros in maxima.items()
            if micros is not None
        }

    def summary(self, agg_expr: str) -> dict[Partition, int | None]:
        """Return an integer SQL aggregate per partition, computing it only on cache misses."""
        stats, partitions = self._summaries.recall(agg_expr), self.partitions()
        new_stats = self._aggregate(
            agg_expr, {p for p in partitions if str(p) not in stats}
        )
        if new_stats:
            stats |= {str(partition): value for partition, value in new_stats.items()}
            self._summaries.remember(agg_expr, stats)
        return {partition: stats[str(partition)] for partition in partitions}

    def location(self) -> str:
        """Return the current data directory, which is `path` until a schema migration."""
        return _current_location(self.spark, self.path)

    def partitions(self) -> set[Partition]:
        """Return the table's partitions from the catalog, without reading any files."""
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {_parse_partition(row.partition) for row in partition_rows}

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Collect the distinct partition values of `df`: one per day, regardless of row count."""
        with table_settings(df.sparkSession):
            return {row[0] for row in df.select(self.partition_of).distinct().collect()}

    def small_partitions(self) -> set[Partition]:
        """Return partitions that are small or have more small files than one write produces."""
        prefix = f"{self.location()}/{self.partition_column}"
        num_tasks = get_core_count(self.spark)

        def is_small(partition: Partition) -> bool:
            num_files, total_bytes = get_file_count_and_size(
                self.spark, f"{prefix}={partition}"
            )
            return total_bytes < LARGE_FILE_BYTES * (
                1 if num_files <= num_tasks else num_files
            )

        return set(filter(is_small, self.partitions()))

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` by partition, ready for a write with `gather=False`."""
        return self._laid_out(df, gather=True).drop(self.partition_column)

    def append(
        self,
        df: DataFrame,
        gather: bool = True,
        partitions: Collection[Partition] | None = None,
        size: int | None = None,
    ) -> None:
        """Append `df` to the table as new files."""
        self._insert(self._laid_out(df, gather), partitions, overwrite=False, size=size)

    def overwrite(
        self,
        df: DataFrame,
        gather: bool = True,
        sort_by: Sequence[str] = (),
        partitions: Collection[Partition] | None = None,
    ) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        self._insert(
            self._laid_out(df, gather), partitions, overwrite=True, sort_by=sort_by
        )

    def empty_partitions(self, partitions: Collection[Partition]) -> None:
        """Truncate and drop the given partitions, which a dynamic overwrite cannot do."""
        if partitions:
            self._summaries.forget(partitions)
        for partition in partitions:
            spec = f"PARTITION ({self.partition_column} = '{partition}')"
            empty_df = self._no_rows(self.read().schema)
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} {spec} TABLE {{rows}}", rows=empty_df
            )
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {spec}")

    def rebuild(
        self, df: DataFrame, gather: bool = True, size: int | None = None
    ) -> None:
        """Replace the table's entire contents and schema with those of `df`.

        `df` may be derived from the table itself.
        """
        if not self.exists():
            self._register(self._with_partition(df).schema)
            self.append(df, gather, size=size)
            return
        if df.dtypes != self.read().dtypes:
            self._move_to_new_schema(self._laid_out(df, gather))
            return
        stale_partitions = self.partitions() - self.partitions_of(df)
        self._insert(self._laid_out(df, gather), None, overwrite=True, size=size)
        self.empty_partitions(stale_partitions)

    def replace(
        self, df: DataFrame, keys: Sequence[str], key_may_exist: Column | None = None
    ) -> None:
        """Delete existing rows whose key appears in `df`, and insert all rows of `df`.

        If given, `key_may_exist` must be true for every row whose key is already in the table;
        partitions without such a row are only appended to. `df` is evaluated more than once, so it
        must not be derived from this table.
        """
        any_key_may_exist = lit(True) if key_may_exist is None else F.max(key_may_exist)
        stats = (
            df.groupBy(self.partition_of).agg(any_key_may_exist, F.count("*")).collect()
        )
        self._write_keyed(
            df,
            keys,
            sizes={partition: row_count for partition, _, row_count in stats},
            clashing={
                partition for partition, may_conflict, _ in stats if may_conflict
            },
        )

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        keep: Sequence[str] = (),
        version: str | None = None,
    ) -> Upsert:
        """Upsert the latest row per key, ranked by `order_by`, and return each key's outcome.

        See `resolve_upsert` for `keep` and `version`.
        """
        source_df = latest_per_key(df, keys, order_by).selectExpr(
            *map(quoted, self.read([]).columns)
        )
        with table_settings(df.sparkSession):
            row_counts = dict(df.groupBy(self.partition_of).count().collect())
        # For small loads, broadcast the keys to filter the scan and avoid shuffling whole days.
        can_broadcast = sum(row_counts.values()) <= MAX_BROADCAST_ROWS
        keys_df = broadcast(df.select(*keys)) if can_broadcast else None
        target_df = self._look_up(self.partitions() & row_counts.keys(), keys_df)
        # Checkpoint first, because the outcomes depend on files that are about to change.
        resolved_df = checkpoint(
            resolve_upsert(target_df, source_df, keys, keep, version)
        )
        counts = resolved_df.groupBy(self.partition_of, OUTCOME).count().collect()
        result = Upsert(
            resolved_df, {(day, Outcome(outcome)): n for day, outcome, n in counts}
        )
        self._store(result, keys)
        return result

    @property
    def _summaries(self) -> PartitionStatsCache:
        return PartitionStatsCache(self.spark, f"{self.path}/_summaries.json")

    def _aggregate(
        self, agg_expr: str, partitions: Collection[Partition]
    ) -> dict[Partition, int | None]:
        if not partitions:
            return {}
        with table_settings(self.spark):
            grouped = self.read(partitions).groupBy(self.partition_of)
            agg_rows = grouped.agg(expr(agg_expr)).collect()
        return dict.fromkeys(partitions) | {
            day: int(n) for day, n in agg_rows if n is not None
        }

    def _look_up(
        self, partitions: Collection[Partition], keys_df: DataFrame | None
    ) -> DataFrame:
        """Read the given partitions, filtered to the keys in `keys_df` if provided."""
        df = self.read(partitions)
        return df if keys_df is None else df.join(keys_df, keys_df.columns, "left_semi")

    def _store(self, upsert: Upsert, keys: Sequence[str]) -> None:
        row_counts = upsert.sizes(Outcome.INSERT, Outcome.UPDATE)
        self._write_keyed(
            upsert.written, keys, row_counts, upsert.partitions(Outcome.UPDATE)
        )

    def _write_keyed(
        self,
        df: DataFrame,
        keys: Sequence[str],
        sizes: Mapping[Partition, int],
        clashing: set[Partition],
    ) -> None:
        """Write `df` (`sizes` rows per partition), rewriting partitions where keys may conflict."""
        existing, affected = self.partitions(), set(sizes)
        # New partitions are overwritten too, in case a run crashed before registering them.
        to_append = (existing & affected) - clashing
        to_overwrite = affected - to_append
        # Append first, so a crash in between cannot advance the high-water mark past missing rows.
        if to_append:
            row_count = sum(sizes[partition] for partition in to_append)
            self.append(
                self._within(df, to_append), partitions=to_append, size=row_count
            )
        if not to_overwrite:
            return
        row_count = sum(sizes[partition] for partition in to_overwrite)
        target_df = self.read(existing & to_overwrite)
        source_df = self._within(df, to_overwrite).selectExpr(
            *map(quoted, target_df.columns)
        )
        if not existing & to_overwrite:
            rebalanced_df = self._laid_out(source_df, gather=True)
            self._insert(rebalanced_df, to_overwrite, overwrite=True, size=row_count)
            return
        # Existing rows are the bulk of the data, so copy them between files without a shuffle.
        unshuffled_df, shuffled_df = anti_join_keys(
            target_df, source_df.select(*keys), row_count
        )
        rebalanced_df = self._laid_out(shuffled_df.union(source_df), gather=True)
        merged_df = self._laid_out(unshuffled_df, gather=False).unionByName(
            rebalanced_df
        )
        self._insert(merged_df, to_overwrite, overwrite=True, size=row_count)

    def _move_to_new_schema(self, df: DataFrame) -> None:
        """Write `df` to a new directory, then point the table name at it.

        The old directory is untouched, so a crash at any point leaves the old table or the new one.
        """
        version = len(_list_migrated_locations(self.spark, self.path)) + 1
        location = f"{self.path}.v{version:05}-{uuid.uuid4().hex[:8]}"
        staging_table = f"{self.name}_{uuid.uuid4().hex[:8]}"
        self._summaries.forget()
        with table_settings(df.sparkSession):
            df.write.parquet(location, partitionBy=self.partition_column)
            _create_table(
                self.spark, staging_table, location, df.schema, self.description
            )
            self.spark.catalog.recoverPartitions(staging_table)
        self.spark.sql(f"DROP TABLE {self.name}")
        self.spark.sql(f"ALTER TABLE {staging_table} RENAME TO {self.name}")

    def _no_rows(self, schema: StructType) -> DataFrame:
        return conform_to_schema(self.spark.range(0), schema)

    def _with_partition(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.partition_column, self.partition_of)

    def _within(self, df: DataFrame, partitions: Collection[Partition]) -> DataFrame:
        return self._with_partition(df).filter(is_in(self.partition_column, partitions))

    def _laid_out(self, df: DataFrame, gather: bool) -> DataFrame:
        df = self._with_partition(df)
        return df.hint("rebalance", self.partition_column) if gather else df

    def _insert(
        self,
        df: DataFrame,
        partitions: Collection[Partition] | None,
        overwrite: bool,
        sort_by: Sequence[str] = (),
        size: int | None = None,
    ) -> None:
        self._summaries.forget(partitions)
        aligned_df = df.selectExpr(*map(quoted, self.spark.table(self.name).columns))
        writer = aligned_df.sortWithinPartitions(self.partition_column, *sort_by).write
        size_conf = (
            {}
            if size is None
            else {
                _ADVISORY_PARTITION_SIZE_KEY: str(_target_task_bytes(aligned_df, size))
            }
        )
        with table_settings(df.sparkSession), scoped_settings(
            df.sparkSession, size_conf
        ):
            writer.insertInto(self.name, overwrite)
        # A micro-batch writes through its own session, leaving this session's file listing stale.
        self.spark.catalog.refreshTable(self.name)

    def _register(self, schema: StructType) -> None:
        _create_table(self.spark, self.name, self.location(), schema, self.description)


def attach(
    spark: SparkSession, name: str, path: str, description: Description = Description()
) -> bool:
    """Register the partitioned files of the table at `path`, and return whether any were found."""
    location = _current_location(spark, path)
    if not any_path_matches(spark, f"{location}/*=*"):
        return False
    with table_settings(spark):
        _create_table(
            spark, name, location, spark.read.parquet(location).schema, description
        )
        spark.catalog.recoverPartitions(name)
    return True


def _current_location(spark: SparkSession, path: str) -> str:
    return [path, *_list_migrated_locations(spark, path)][-1]


def _list_migrated_locations(spark: SparkSession, path: str) -> list[str]:
    """List the fully written directories created by a table's schema migrations, oldest first."""
    layer_dir, _, table_name = path.rpartition("/")
    committed_dirs = list_subfolders_containing(spark, layer_dir, "_SUCCESS")
    return [
        f"{layer_dir}/{name}"
        for name in committed_dirs
        if name.startswith(f"{table_name}.v")
    ]


def _create_table(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType,
    description: Description,
) -> None:
    """Create an external Parquet table partitioned by the last column of `schema`."""
    make_folder(spark, location)
    col_defs = ", ".join(
        f"{quoted(field.name)} {type_name(field.dataType)} {description.column_clause(field.name)}"
        for field in schema
    )
    spark.sql(
        f"CREATE TABLE {name} ({col_defs}) USING parquet OPTIONS (partitionOverwriteMode 'dynamic') "
        f"PARTITIONED BY ({schema.names[-1]}) LOCATION {string_literal(location)} "
        f"{description.relation_clauses()}"
    )


def table_settings(spark: SparkSession) -> AbstractContextManager:
    """Temporarily apply the Spark settings for listing, copying and writing partitioned tables."""
    # By default Spark launches a task per directory to list it or gather stats, which costs far
    # more than the listing itself.
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_core_count(spark)
        ),
        "spark.sql.hive.gatherFastStats": "false",
    }
    return scoped_settings(spark, _WRITE_SETTINGS | listing_conf)


def _target_task_bytes(df: DataFrame, row_count: int) -> int:
    """Estimate the shuffle bytes per task that spread `row_count` rows across all cores."""
    num_tasks = _TASKS_PER_CORE * get_core_count(df.sparkSession)
    bytes_per_task = row_count * len(df.columns) * _BYTES_PER_VALUE // num_tasks
    return min(max(bytes_per_task, _MIN_TASK_BYTES), _MAX_TASK_BYTES)


def _parse_partition(partition_spec: str) -> Partition:
    value = partition_spec.partition("=")[2]
    return int(value) if value.lstrip("-").isdigit() else date.fromisoformat(value)
