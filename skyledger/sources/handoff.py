"""The Parquet hand-off: a staging area that lets transform and load run as separate tasks."""

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, timestamp_seconds, when

from skyledger.functions.clock import LAST_EPOCH_SECOND
from skyledger.schema import HANDOFF_SCHEMA, TIMESTAMP
from skyledger.session import scoped_settings
from skyledger.sources.folders import list_subfolders_containing, write_text
from skyledger.workspace import checkpoint

# Sort key for hand-offs written without `seq`. Takes precedence over the row index within a file.
FILE_ORDER = "_file_name"
_LOADED = "_LOADED"


@dataclass(frozen=True)
class HandoffFolder:
    """One subfolder per delivery, containing its hand-off and, once loaded, a marker file."""

    spark: SparkSession
    path: str

    def write(self, name: str, rows: DataFrame) -> str:
        """Overwrite the named hand-off with `rows`, and return its path."""
        return write_handoff(rows, f"{self.path}/{name}")

    def read(self, *names: str) -> DataFrame:
        """Read the named hand-offs, which must have the same columns."""
        return read_handoff(
            self.spark, *(handoff_path(f"{self.path}/{name}") for name in names)
        )

    def mark_loaded(self, *names: str) -> None:
        """Mark the named deliveries as loaded into the raw table."""
        for name in names:
            write_text(self.spark, f"{self.path}/{name}/{_LOADED}", "")

    def loaded(self) -> list[str]:
        """Return the names of the deliveries marked as loaded."""
        return list_subfolders_containing(self.spark, self.path, _LOADED)

    def waiting(self) -> list[str]:
        """Return the names of fully written hand-offs that are not yet loaded, oldest first."""
        written = list_subfolders_containing(self.spark, self.path, "handoff/_SUCCESS")
        return sorted({*written} - {*self.loaded()})


def write_handoff(rows: DataFrame, folder: str) -> str:
    """Overwrite the batch staged in `folder` with `rows`, and return its path."""
    path = handoff_path(folder)
    rows.write.mode("overwrite").parquet(path)
    return path


def handoff_path(folder: str) -> str:
    """Return the batch path, a dedicated subfolder so that overwrites cannot delete other files."""
    return f"{folder}/handoff"


def read_handoff(spark: SparkSession, *paths: str) -> DataFrame:
    """Read a hand-off without enforcing a schema, so that the load can validate its columns.

    External tools do not write `seq`, so their rows are ranked by file name and row index.
    Nanosecond timestamps, as written by pandas, are truncated to microseconds.
    """
    try:
        return _with_file_order(spark.read.parquet(*paths))
    except AnalysisException as error:
        if error.getCondition() != "PARQUET_TYPE_ILLEGAL":
            raise
    # The setting applies at scan time, so materialise the result while it is in effect.
    with scoped_settings(spark, {"spark.sql.legacy.parquet.nanosAsLong": "true"}):
        return checkpoint(
            _convert_epoch_timestamps(_with_file_order(spark.read.parquet(*paths)))
        )


def stream_handoff(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return a streaming DataFrame of the hand-off files added to `folder`."""
    reader = spark.readStream.schema(HANDOFF_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _with_file_order(rows: DataFrame) -> DataFrame:
    if "seq" in rows.columns:
        return rows
    metadata = col("_metadata")
    return rows.withColumns(
        {FILE_ORDER: metadata["file_name"], "seq": metadata["row_index"]}
    )


def _convert_epoch_timestamps(rows: DataFrame) -> DataFrame:
    """Convert BIGINT timestamp columns from epoch seconds if in range, else from nanoseconds."""
    timestamp_columns = {
        field.name for field in HANDOFF_SCHEMA if field.dataType == TIMESTAMP
    }
    converted = {
        name: when(F.abs(name) <= LAST_EPOCH_SECOND, timestamp_seconds(name)).otherwise(
            expr(f"timestamp_micros(({name} - pmod({name}, 1000)) DIV 1000)")
        )
        for name, dtype in rows.dtypes
        if name in timestamp_columns and dtype == "bigint"
    }
    return rows.withColumns(converted)
