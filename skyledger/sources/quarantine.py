"""Quarantine storage for rejected rows and their rejection reasons, kept for manual review."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skyledger.workspace import scratch_path


@dataclass(frozen=True)
class Quarantine:
    """An append-only folder with one Parquet table per category of rejected row."""

    spark: SparkSession
    path: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Quarantine":
        """Create an empty quarantine in the shared scratch folder, for jobs without a warehouse."""
        return cls(spark, scratch_path(spark, "quarantine"))

    def add(self, category: str, rows: DataFrame) -> None:
        """Append `rows` to the quarantine table for `category`."""
        rows.write.mode("append").parquet(f"{self.path}/{category}")

    def read(self, category: str) -> DataFrame:
        """Read the quarantined rows for `category`, deduplicated in case a job was retried."""
        return self.spark.read.parquet(f"{self.path}/{category}").distinct()
