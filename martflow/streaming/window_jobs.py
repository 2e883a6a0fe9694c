"""Stream jobs over sensor windows that carry unfinished windows from batch to batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions import clock
from martflow.operators import windows as W
from martflow.sources.sensor import valid_readings
from martflow.sources.tables import stream_table
from martflow.streaming import runner
from martflow.streaming.sinks import BATCH_COL, read_batches, write_batch

GROUP_SCHEMA = "id string, group_no bigint, readings bigint, min_temperature double, ts bigint, line_no bigint"
REVISION_SCHEMA = "id string, window_start timestamp, revision bigint, min_temperature double, ts bigint, line_no bigint"
_OPEN_SCHEMA = "id string, window_start timestamp, min_temperature double, ts bigint, line_no bigint"


def _go(spark, source, checkpoint, sink, name, available_now, max_files_per_trigger):
    run = runner.run_available if available_now else runner.start
    return run(stream_table(spark, source, "sensor_log", max_files_per_trigger), checkpoint, sink, name,
               spread_key="line_no")


def run_count_windows(spark: SparkSession, source: str, out: str, checkpoint: str, n: int = 10,
                      available_now: bool = True, max_files_per_trigger: int | None = None):
    """Emit the minimum of every ``n`` consecutive readings of a sensor when the last of
    them arrives.

    ``out/groups`` receives each full group once. ``out/open`` keeps, per micro-batch, the
    group that each of its sensors has begun; the next one that holds the sensor goes on
    from there, also after a restart.
    """
    def sink(df: DataFrame, batch_id: int) -> None:
        begun = (read_batches(df.sparkSession, f"{out}/open", GROUP_SCHEMA).where(F.col(BATCH_COL) < batch_id)
                 .groupBy("id").agg(F.max_by(F.struct("group_no", "readings", "min_temperature", "ts", "line_no"),
                                             BATCH_COL).alias("g")).select("id", "g.*"))
        # Cut off from the open groups, which the next write adds to.
        groups = W.count_groups(valid_readings(df), begun, n).checkpoint(eager=True)
        write_batch(groups.where(F.col("readings") == n), batch_id, f"{out}/groups")
        write_batch(W.open_groups(groups, n), batch_id, f"{out}/open")

    return _go(spark, source, checkpoint, sink, "count_windows", available_now, max_files_per_trigger)


def read_count_windows(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/groups", GROUP_SCHEMA).drop("readings", BATCH_COL)


def highest_ts(spark: SparkSession, marks: str, batch_id: int | None = None) -> int | None:
    """The largest reading time stored in ``marks``, before ``batch_id`` if one is given."""
    stored = read_batches(spark, marks, "hwm bigint")
    if batch_id is not None:
        stored = stored.where(F.col(BATCH_COL) < batch_id)
    return stored.agg(F.max("hwm")).first()[0]


def run_window_revisions(spark: SparkSession, source: str, out: str, checkpoint: str,
                         window_s: int = W.WINDOW_S, delay_s: int = W.DELAY_S,
                         lateness_s: int = W.LATENESS_S, available_now: bool = True,
                         max_files_per_trigger: int | None = None):
    """Append the minimum of each sensor window to ``out/revisions`` when the watermark
    passes its end, and a further revision for every late reading accepted afterwards.

    The on-time readings of windows that are still open wait in ``out/open``, as one
    partial result per window and micro-batch. Both tables are read only back to the
    oldest window that can still change. Each reading is judged by the largest time of
    all lines before it, so the series is the same in whatever portions the lines come.
    """
    def since(table: DataFrame, batch_id: int, mark: int | None, back: int) -> DataFrame:
        # Windows that ended no more than ``back`` seconds before the watermark.
        table = table.where(F.col(BATCH_COL) < batch_id)
        if mark is None:
            return table
        return table.where(F.col("window_start") > clock.instant_from_seconds(F.lit(mark - delay_s - window_s - back)))

    def sink(df: DataFrame, batch_id: int) -> None:
        session = df.sparkSession
        before = highest_ts(session, f"{out}/marks", batch_id)
        classified = W.lateness_classes(valid_readings(df), window_s, delay_s, lateness_s, before=before).persist()
        try:
            highest = max((m for m in (before, classified.agg(F.max("ts")).first()[0]) if m is not None), default=None)
            if highest is None:
                return
            new = W.on_time_windows(classified)
            waiting = since(read_batches(session, f"{out}/open", _OPEN_SCHEMA), batch_id, before, 0).drop(BATCH_COL)
            ended = F.col("window_start") <= clock.instant_from_seconds(F.lit(highest - delay_s - window_s))
            closed = W.merge_windows(waiting.unionByName(new)).where(ended)
            late = classified.where("class = 'late'")
            earlier = (since(read_batches(session, f"{out}/revisions", REVISION_SCHEMA), batch_id, before, lateness_s)
                       .join(late.select("id", "window_start").distinct(), ["id", "window_start"], "left_semi")
                       .groupBy("id", "window_start")
                       .agg(F.max_by(F.struct("revision", "min_temperature", "ts", "line_no"), "revision").alias("r"))
                       .select("id", "window_start", "r.*"))
            # Cut off from the tables that the writes below add to.
            revisions = W.window_revisions(closed, late, earlier).checkpoint(eager=True)
            write_batch(revisions, batch_id, f"{out}/revisions")
            write_batch(new, batch_id, f"{out}/open")
            write_batch(session.createDataFrame([(highest,)], "hwm bigint"), batch_id, f"{out}/marks")
        finally:
            classified.unpersist()

    return _go(spark, source, checkpoint, sink, "window_revisions", available_now, max_files_per_trigger)


def read_window_revisions(spark: SparkSession, out: str, ended: bool = False, window_s: int = W.WINDOW_S,
                          delay_s: int = W.DELAY_S) -> DataFrame:
    """The revisions so far. With ``ended`` no more readings will come, so the windows that
    are still open count as closed."""
    revisions = read_batches(spark, f"{out}/revisions", REVISION_SCHEMA).drop(BATCH_COL)
    mark = highest_ts(spark, f"{out}/marks") if ended else None
    if mark is None:
        return revisions
    waiting = read_batches(spark, f"{out}/open", _OPEN_SCHEMA).drop(BATCH_COL).where(
        F.col("window_start") > clock.instant_from_seconds(F.lit(mark - delay_s - window_s)))
    return revisions.unionByName(W.merge_windows(waiting).withColumn("revision", F.lit(0).cast("long")))
