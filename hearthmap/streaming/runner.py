"""Run streaming queries that write to tables through ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hearthmap.scratch import short_lived_steps
from hearthmap.session import task_count, unless_configured
from hearthmap.sources.tables import WriteLabel, Outputs

# State never expires and would outgrow the heap, so store it in RocksDB with changelog checkpointing.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Batch size and trigger settings. With ``poll_seconds``, the stream keeps polling for files instead of stopping."""

    files_per_batch: int | None = None
    poll_seconds: int | None = None


CATCH_UP_TRIGGER = Pace()


def run_stream(
    rows: DataFrame,
    outputs: Outputs,
    name: str,
    handler: Callable[[DataFrame, WriteLabel], object],
    trigger_config: Pace,
) -> None:
    """Call ``handler`` on each micro-batch of new or updated rows, with a label that is stable across replays.

    The last batch may be replayed after a restart, so ``handler`` must be idempotent.
    """
    spark = rows.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with short_lived_steps(spark):
            handler(batch_df, WriteLabel(query_id, str(batch_id)))

    trigger_options = (
        {"processingTime": f"{trigger_config.poll_seconds} seconds"}
        if trigger_config.poll_seconds
        else {"availableNow": True}
    )
    writer = (
        rows.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger_options)
    )
    with unless_configured(
        spark,
        {**STATE_STORE_CONFIG, "spark.sql.shuffle.partitions": str(task_count(spark))},
    ):
        query = writer.start(checkpointLocation=f"{outputs.folder}/_checkpoints/{name}")
    query.awaitTermination()
