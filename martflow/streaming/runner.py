"""Starting stream jobs and running them over what is available."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

# Jobs keep the parsed micro-batch for several outputs, so a task should hold a limited part of it.
ROWS_PER_TASK = 200_000


def start(stream: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None],
          name: str | None = None, available_now: bool = False,
          interval: str = "5 seconds", output_mode: str = "append",
          spread_key: str | None = None) -> StreamingQuery:
    """Start ``stream`` into the ``foreachBatch`` function ``sink``.

    ``available_now`` processes everything present and stops (backfills and
    tests); otherwise the query runs continuously with the given trigger
    interval. Progress lives in ``checkpoint``, so a restart resumes where the
    last committed batch ended. With ``spread_key``, a micro-batch whose rows arrive
    in fewer partitions than the cluster has cores, or in parts of more than
    ``ROWS_PER_TASK`` rows, is hash-spread on that key before the sink parses it.
    """
    if spread_key is not None:
        inner = sink

        def sink(df: DataFrame, batch_id: int) -> None:
            # Splits of a large file may be empty: all rows of a row group go to one of them.
            sizes = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
            cores = df.sparkSession.sparkContext.defaultParallelism
            if len(sizes) < cores or max(sizes) > ROWS_PER_TASK:
                df = df.repartition(max(cores, -(-sum(sizes) // ROWS_PER_TASK)), spread_key)
            inner(df, batch_id)

    w = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    w = w.outputMode(output_mode)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()


def run_available(stream: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None],
                  name: str | None = None, output_mode: str = "append",
                  spread_key: str | None = None) -> None:
    """Process all input available now, then return."""
    q = start(stream, checkpoint, sink, name, available_now=True, output_mode=output_mode,
              spread_key=spread_key)
    q.awaitTermination()
