"""Base class for streaming jobs, with a checkpoint in the warehouse and two trigger modes."""

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.clock import to_micros
from skyledger.plans.warehouse import Warehouse

FIVE_MINUTES = timedelta(minutes=5)


class StreamingJob(ABC):
    """A job that writes micro-batches to a warehouse and resumes from its checkpoint on restart."""

    name: str

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        warehouse.create_layers()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Update the target tables with one micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(
        self, stream_df: DataFrame, every: timedelta | None = FIVE_MINUTES
    ) -> StreamingQuery:
        """Start the query with trigger interval `every`, or an `availableNow` trigger if `None`."""
        writer = (
            self.prepare(stream_df)
            .writeStream.option(
                "checkpointLocation", f"{self.warehouse.root}/streams/{self.name}"
            )
            .foreachBatch(lambda batch_df, _: self.apply(batch_df))
        )
        if every is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(
            processingTime=f"{to_micros(every) // 1000} milliseconds"
        ).start()

    def drain(self, stream_df: DataFrame) -> None:
        """Block until all available data is processed, raising if a micro-batch fails."""
        self.start(stream_df, every=None).awaitTermination()
