"""Shared file source, checkpointing and exactly-once sink for the streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cargolink.rules import DEFAULT_RULES, Rules
from cargolink.sources.inputs import Inputs
from cargolink.sources.schemas import INPUT_SCHEMAS
from cargolink.sources.scratch import scratch_scope, stage
from cargolink.sources.tables import Change, Table, TableSet


def read_stream(
    spark: SparkSession,
    input_folder: str,
    name: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the input table ``name`` from Parquet files arriving in ``input_folder``."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(input_folder)


class StreamJob(ABC):
    """Base class for streaming jobs that keep their tables and checkpoint in ``output_folder``.

    Each micro-batch updates all tables in one commit, labelled with the batch ID. When Spark
    replays a batch after a failure, the label shows whether it has already been applied.

    Attributes:
        tables: The tables that the job maintains; the first is its result table.
    """

    tables: Mapping[str, Table]

    def __init__(
        self, inputs: Inputs, output_folder: str, rules: Rules = DEFAULT_RULES
    ):
        self.inputs = inputs
        self.output_folder = output_folder
        self.rules = rules

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query.

        ``every`` sets the trigger interval. If omitted, process all available data and stop.
        """
        self.prepare()
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.transform(*streams)
            .writeStream.foreachBatch(self.commit_batch)
            .option("checkpointLocation", f"{self.output_folder}/_checkpoint")
            .trigger(**trigger)
            .start()
        )

    def stored(self) -> TableSet:
        """Return a snapshot of the job's tables as of the last committed batch."""
        return TableSet(self.inputs.spark, self.output_folder, self.tables)

    def result(self) -> DataFrame:
        """Return the job's result table as of the last committed batch."""
        return self.stored().read(next(iter(self.tables)))

    def prepare(self) -> None:
        """Precompute the static data shared by all batches. Called once per start."""

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, before ``foreachBatch``."""
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, snapshot: TableSet, change: Change) -> None:
        """Write the table updates for one transformed micro-batch to ``change``."""

    def commit_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply and commit a micro-batch, skipping a replay of the last committed batch."""
        spark = self.inputs.spark
        snapshot = self.stored()
        label = f"batch {batch_id}"
        if snapshot.label == label:
            return
        with scratch_scope(spark):
            change = snapshot.begin()
            # Read the batch back in the job's session, since its own session has AQE disabled.
            self.apply(stage(batch_df, spark), snapshot, change)
            change.commit(label)
