"""Base classes for streaming jobs. Each job keeps its checkpoint and store in one folder."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from nearloci.session import temporary_conf, task_count
from nearloci.sinks.store import Transaction, KeyedStore
from nearloci.workspace import scoped_scratch

_ROCKSDB_STATE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(ABC):
    """Applies each micro-batch to a store in a single transaction.

    A job restarted on the same folder resumes from its checkpoint. Jobs don't use watermarks, because
    late rows must never be dropped.
    """

    output_mode = "append"
    rereads_batch = True

    def __init__(
        self,
        stream: DataFrame,
        folder: str,
        keys: Sequence[str],
        n_buckets: int | None = None,
    ):
        self.stream = stream
        self.folder = folder
        spark = stream.sparkSession
        self.store = KeyedStore(
            spark, f"{folder}/store", keys, n_buckets or task_count(spark)
        )

    @abstractmethod
    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        """Write the entries and rows for the keys affected by the batch."""

    @abstractmethod
    def table(self) -> DataFrame:
        """Return the result table as of the last committed batch."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a batch idempotently, skipping it if it was already committed before a restart."""
        label = f"batch{batch_id}"
        if self.store.has(label):
            # The batch must still be consumed so that Spark updates its own state store.
            batch.write.format("noop").mode("append").save()
            return
        txn = self.store.begin(label)
        try:
            with scoped_scratch(batch.sparkSession):
                self.apply(batch.persist() if self.rereads_batch else batch, txn)
        finally:
            batch.unpersist()
        txn.commit()

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``, or with ``availableNow`` by default."""
        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self.process
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def catch_up(self) -> DataFrame:
        """Process all available input and return the result table."""
        self.start().awaitTermination()
        return self.table()


class AggregateJob(StreamJob):
    """Maintains a streaming aggregate in Spark's off-heap state store and upserts the rows changed by each batch."""

    output_mode = "update"
    rereads_batch = False

    def start(self, interval: str | None = None) -> StreamingQuery:
        with temporary_conf(
            self.stream.sparkSession,
            "spark.sql.streaming.stateStore.providerClass",
            _ROCKSDB_STATE,
        ):
            return super().start(interval)

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        txn.write_entries(batch)

    def table(self) -> DataFrame:
        return self.store.entries()
