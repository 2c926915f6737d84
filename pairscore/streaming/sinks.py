"""A ``foreachBatch`` sink for exactly-once writes to versioned tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    folder: str,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch and its batch id to ``write_batch``, resuming from ``checkpoint`` in ``folder``.

    If ``every`` sets a trigger interval, such as ``"1 minute"``, the query runs until stopped. Otherwise it
    processes all available data and terminates. On restart Spark may replay the last batch with the same id,
    which ``VersionedTable.append`` skips if that batch was already committed.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(write_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{folder}/checkpoint").start()
