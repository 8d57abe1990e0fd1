"""A streaming query paired with its sink table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kithrank.session import temporary_settings
from kithrank.sources.batch_tables import AppendTable
from kithrank.sources.scratch import scratch_scope

# Use RocksDB to keep per-tweet state on disk instead of the heap. Explicit session settings take precedence.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """Passes each micro-batch of ``rows`` to ``write``, which must commit it to ``table`` as its final step.

    Spark may replay the last batch after a restart. The table skips committed batches, giving exactly-once
    semantics. The checkpoint is stored in the table's folder because neither is valid without the other.
    """

    rows: DataFrame
    table: AppendTable
    write: Callable[[DataFrame, int], None]
    output_mode: str = "append"

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the stream. Keyword arguments are passed to ``DataStreamWriter.trigger``."""
        spark = self.rows.sparkSession
        writer = self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
            self._on_batch
        )
        defaults = {
            name: value
            for name, value in _STATE_DEFAULTS.items()
            if spark.conf.get(name, None) is None
        }
        with temporary_settings(spark, defaults):
            configured_writer = writer.trigger(**trigger) if trigger else writer
            return configured_writer.start(
                checkpointLocation=f"{self.table.path}/_checkpoint"
            )

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            # The batch is already committed, but Spark only commits its state store if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            with scratch_scope():
                self.write(batch_df, batch_id)
