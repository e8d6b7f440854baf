"""Starting streaming jobs over folders of log files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

BatchFn = Callable[[DataFrame, int], None]
ADAPTIVE = "spark.sql.adaptive.enabled"


def _planned_by_size(on_batch: BatchFn, adaptive: str) -> BatchFn:
    """``on_batch`` with adaptive execution as in the session that starts the stream.

    A streaming query turns it off in its own session, because its state has a fixed number of
    partitions.  The jobs of a batch would then run as many tasks in every
    stage as the session has shuffle partitions, however small the batch.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        conf = batch.sparkSession.conf
        before = conf.get(ADAPTIVE)
        conf.set(ADAPTIVE, adaptive)
        try:
            on_batch(batch, batch_id)
        finally:
            conf.set(ADAPTIVE, before)

    return run


def start(stream: DataFrame, on_batch: BatchFn, checkpoint_dir: str, name: str,
          output_mode: str = "append", available_now: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    """Start ``stream`` with a ``foreachBatch`` sink and a checkpoint.

    ``available_now`` processes every file present at start in as many
    micro-batches as the source allows and stops; otherwise the job runs on a
    processing-time trigger until stopped.
    """
    on_batch = _planned_by_size(on_batch, stream.sparkSession.conf.get(ADAPTIVE))
    writer = (stream.writeStream.queryName(name).outputMode(output_mode)
              .option("checkpointLocation", checkpoint_dir).foreachBatch(on_batch))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_until_done(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` job to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
