"""Write a stream to a store with exactly-once semantics for each micro-batch."""

from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spokeflow import settings
from spokeflow.maintenance.compaction import compact_fragmented_days
from spokeflow.sinks.scratch import materialize
from spokeflow.sinks.store import Transaction, Store

LAST_BATCH_KEY = "last_batch"

# Spark's default keeps all state on the heap, so RocksDB is used unless the session configures a provider.
_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# Tracking the state row count costs a lookup per write and is only useful for monitoring a running query.
_DISABLE_ROW_TRACKING_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"
}

# A query copies the session config at startup, so only one job at a time may apply its temporary overrides.
_start_lock = Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame (`rows`) and a function (`apply`) that writes each micro-batch to a store's tables.

    Set `stateful` when `rows` is the output of an aggregation. Each batch then contains the updated groups.
    """

    rows: DataFrame
    apply: Callable[[Transaction, DataFrame], None]
    stateful: bool = False

    def start(
        self, store: Store, state_partitions: int | None = None, **trigger: bool | str
    ) -> StreamingQuery:
        """Start or resume the job on a dedicated store, which also holds its checkpoint.

        On restart, Spark redelivers the unfinished batch. The batch ID is committed atomically with the
        batch's writes, so an already committed batch is skipped. `state_partitions` only takes effect on
        the first start and defaults to the session's shuffle partitions.
        """
        return self._start(store, state_partitions, trigger, {})

    def drain(self, store: Store, state_partitions: int | None = None) -> None:
        """Process all available input, then stop."""
        with settings.tuned(store.spark):
            self._start(
                store,
                state_partitions,
                {"availableNow": True},
                _DISABLE_ROW_TRACKING_CONF,
            ).awaitTermination()

    def _start(
        self,
        store: Store,
        state_partitions: int | None,
        trigger: dict,
        extra_conf: dict[str, str],
    ) -> StreamingQuery:
        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            with store.change() as txn:
                if self.stateful:
                    # State is committed when the batch is fully consumed, which must happen exactly once. Read
                    # the materialized copy in the store's session, because AQE is disabled in the stream's.
                    batch = materialize(batch, store.spark)
                if batch_id > txn.notes.get(LAST_BATCH_KEY, -1):
                    self.apply(txn, batch)
                    txn.notes[LAST_BATCH_KEY] = batch_id
            compact_fragmented_days(store)

        # Updates never wait for the watermark, so a no-data micro-batch would have nothing to emit.
        query_conf = {
            "spark.sql.streaming.noDataMicroBatches.enabled": "false",
            **extra_conf,
        }
        query_conf[_STATE_PROVIDER_KEY] = store.spark.conf.get(
            _STATE_PROVIDER_KEY, _ROCKSDB_PROVIDER
        )
        if self.stateful and state_partitions:
            query_conf[settings.SHUFFLE_PARTITIONS] = str(state_partitions)
        with _start_lock, settings.overridden(store.spark, query_conf):
            return (
                self.rows.writeStream.outputMode(
                    "update" if self.stateful else "append"
                )
                .option("checkpointLocation", f"{store.path}/_checkpoint")
                .trigger(**trigger)
                .foreachBatch(commit_batch)
                .start()
            )
