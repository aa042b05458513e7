"""Streaming source for a folder of incoming Parquet files."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from filmlake.sources.datasets import Dataset, to_schema_ddl
from filmlake.storage.namespace import Namespace


@dataclass(frozen=True)
class Arrivals:
    """An input folder, scanned recursively, with its trigger and micro-batch size settings.

    With an ``interval`` such as ``"5 minutes"``, the query runs until it is stopped. Without one, it
    processes all available files and terminates.
    """

    folder: str
    interval: str | None = None
    max_bytes_per_batch: int | None = None

    def follow(
        self,
        dataset: Dataset,
        target: Namespace,
        query_name: str,
        process_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint.

        The checkpoint is stored alongside the target tables. An interrupted micro-batch is replayed
        with the same batch id, so ``process_batch`` must be idempotent.
        """
        reader = target.spark.readStream.schema(to_schema_ddl(dataset.columns))
        if self.max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes_per_batch)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            reader.parquet(self.folder, recursiveFileLookup=True)
            .writeStream.foreachBatch(process_batch)
            .queryName(f"{target.name}_{query_name}")
            .option(
                "checkpointLocation", f"{target.folder.path}/_checkpoints/{query_name}"
            )
            .trigger(**trigger)
            .start()
        )
