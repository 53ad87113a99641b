"""Shared source, checkpoint and execution logic for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Stream existing and new Parquet files from ``path``, a directory or a single file."""
    # The file source requires a directory unless given a glob, so wrap the name in braces.
    parent, separator, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(f"{parent}{separator}{{{name}}}", recursiveFileLookup=True)


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under ``root``.

    On restart, Spark replays the unfinished batch to ``write_batch`` with the same rows and batch
    ID. Each write is committed under that ID only when complete, giving exactly-once semantics.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Spark manages the state of any aggregation here.

        Filters and projections belong here too, since those in ``write_batch`` are not pushed down
        to the scan.
        """
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the output of ``prepare``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query.

        Runs every ``trigger_interval`` (e.g. ``"5 minutes"``) if given. Otherwise, processes all
        available data and stops.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(stream_df)
            .writeStream.foreachBatch(self.write_batch)
            .outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.root}/_checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, and return ``result``."""
        self.start(stream_df).awaitTermination()
        return self.result()
