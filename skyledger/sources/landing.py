"""The landing folder, which stores every raw response so that any load can be replayed."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from skyledger.functions.clock import utc_now
from skyledger.operators.conform import conform_to_schema
from skyledger.operators.reshape import require_columns
from skyledger.schema import INT, RESPONSE_SCHEMA, struct_of
from skyledger.sources.folders import list_subfolders_containing, make_folder

# `attempts` is the number of requests made to get a response, if known.
LANDED_SCHEMA = StructType([*RESPONSE_SCHEMA, *struct_of(attempts=INT)])
CORRUPT_RECORD_COLUMN = "damaged_line"

_WRITE_OPTIONS = {
    # Spark's default format would truncate timestamps to milliseconds.
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    # Records are mostly repeated field names, so even the fastest level compresses well.
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    # Gzip is not splittable, so write large deliveries as multiple files for parallel reads.
    "maxRecordsPerFile": "25000",
}
# Bodies are arbitrary, but we write the enclosing records, so a malformed one means a corrupt file.
_READ_OPTIONS = {"recursiveFileLookup": "true", "mode": "FAILFAST"}
_PERMISSIVE_READ_OPTIONS = _READ_OPTIONS | {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}
_PERMISSIVE_SCHEMA = StructType(
    [*LANDED_SCHEMA, StructField(CORRUPT_RECORD_COLUMN, StringType())]
)


def new_delivery_name() -> str:
    """Generate a unique delivery name that sorts chronologically."""
    return f"{utc_now():%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class LandingFolder:
    """An append-only folder of JSON Lines: one record per response, one subfolder per delivery.

    Files are written with gzip compression. Uncompressed files can also be read.
    """

    spark: SparkSession
    path: str

    def land(self, responses: DataFrame) -> str:
        """Write `responses` as a new delivery, with bodies unchanged, and return its name."""
        require_columns(responses, RESPONSE_SCHEMA.names)
        delivery = new_delivery_name()
        records = conform_to_schema(responses, LANDED_SCHEMA)
        records.write.options(**_WRITE_OPTIONS).json(f"{self.path}/{delivery}")
        return delivery

    def deliveries(self) -> list[str]:
        """Return the names of fully written deliveries, oldest first."""
        return list_subfolders_containing(self.spark, self.path, "_SUCCESS")

    def read(self, delivery: str | None = None) -> DataFrame:
        """Read the responses from one delivery, or from all by default. Fail on corrupt records."""
        reader = self.spark.read.schema(LANDED_SCHEMA).options(**_READ_OPTIONS)
        return reader.json(f"{self.path}/{delivery}" if delivery else self.path)

    def salvage(self, delivery: str | None = None) -> DataFrame:
        """Like `read`, but keep corrupt records, with their raw text in `CORRUPT_RECORD_COLUMN`."""
        reader = self.spark.read.schema(_PERMISSIVE_SCHEMA).options(
            **_PERMISSIVE_READ_OPTIONS
        )
        return reader.json(f"{self.path}/{delivery}" if delivery else self.path)

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read responses as a stream. `files_per_batch` splits a backlog into micro-batches."""
        make_folder(self.spark, self.path)
        reader = self.spark.readStream.schema(LANDED_SCHEMA).options(**_READ_OPTIONS)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.json(self.path)
