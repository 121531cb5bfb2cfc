"""Compact the small files created by frequent appends without changing the data."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, count_distinct, pmod

from skyledger.errors import RowCountError
from skyledger.plans.warehouse import Warehouse
from skyledger.schema import OBSERVATION_KEY
from skyledger.session import get_core_count
from skyledger.sources.table import Partition, Table, table_settings
from skyledger.workspace import checkpoint

TARGET_FILE_BYTES = 128 * 1024 * 1024


def file_layout(table: Table) -> DataFrame:
    """Return `files`, `bytes` and `row_count` totals per partition without reading data columns."""
    metadata = table.spark.table(table.name).select(
        table.partition_column, "_metadata.file_path", "_metadata.file_size"
    )
    file_stats = metadata.groupBy(*metadata.columns).count()
    return file_stats.groupBy(table.partition_column).agg(
        count("*").alias("files"),
        F.sum("file_size").alias("bytes"),
        F.sum("count").alias("row_count"),
    )


def compact(
    table: Table, sort_by: Sequence[str], target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Rewrite only the partitions that have more files than needed at `target_bytes` per file.

    Rows are hash-partitioned into files and sorted by `sort_by`, normally the table's key. They are
    checkpointed to shared storage, and row counts are verified before any old file is replaced.
    Returns the `file_layout` from before compaction.
    """
    with table_settings(table.spark):
        layout_before = checkpoint(file_layout(table))
    fragmented = (
        layout_before.withColumn("wanted", ceil(col("bytes") / target_bytes))
        .filter("files > wanted")
        .select(table.partition_column, "wanted", "row_count", "bytes")
        .collect()
    )
    if not fragmented:
        return layout_before

    target_files = {row[0]: row.wanted for row in fragmented}
    num_full_files = sum(row.bytes for row in fragmented) // target_bytes
    num_tasks = max(
        get_core_count(table.spark), 2 * num_full_files, *target_files.values()
    )
    with table_settings(table.spark):
        staged = checkpoint(
            _repartition_for_target_files(table, target_files, sort_by, num_tasks)
        )
    expected_counts = {row[0]: row.row_count for row in fragmented}
    if dict(staged.groupBy(table.partition_of).count().collect()) != expected_counts:
        raise RowCountError(
            f"{table.name} changed during compaction and was left as it is"
        )
    table.overwrite(staged, gather=False, sort_by=sort_by, partitions=target_files)
    return layout_before


def compact_raw(
    warehouse: Warehouse, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Merge corrections into the raw table, compact it and return statistics for each UTC day."""
    with warehouse.writing():
        warehouse.raw.fold_corrections()
        layout_before = compact(warehouse.raw, OBSERVATION_KEY, target_bytes)
    day_col = warehouse.raw.partition_column
    daily_stats = (
        warehouse.spark.table(warehouse.raw.name)
        .groupBy(day_col)
        .agg(
            count("*").alias("row_count"),
            count_distinct("city_id").alias("cities"),
            F.min("datetime").alias("first_observed"),
            F.max("datetime").alias("last_observed"),
        )
    )
    return daily_stats.join(
        layout_before.selectExpr(day_col, "files AS files_before"), day_col
    ).join(
        file_layout(warehouse.raw).selectExpr(day_col, "files AS files_after"), day_col
    )


def _repartition_for_target_files(
    table: Table,
    target_files: Mapping[Partition, int],
    spread_by: Sequence[str],
    num_tasks: int,
) -> DataFrame:
    """Read the given table partitions and distribute each across one task per target file.

    The broadcast file plan has only one row per table partition.
    """
    file_plan = pa.table(
        {
            "_partition": list(target_files),
            "_files": list(target_files.values()),
            "_last_file": list(accumulate(target_files.values())),
        }
    )
    df = table.read(target_files).withColumn("_partition", table.partition_of)
    joined = df.join(broadcast(table.spark.createDataFrame(file_plan)), "_partition")
    file_index = col("_last_file") - pmod(F.hash(*spread_by), "_files")
    return joined.repartitionById(num_tasks, file_index.cast("int")).drop(
        *file_plan.column_names
    )
