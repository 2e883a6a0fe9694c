"""Stream jobs that fold changes into stored rows: the life of each order and the versions
of each dimension row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators import cdc as C
from martflow.operators import facts as Ft
from martflow.sources.tables import spread, stream_table
from martflow.streaming import runner
from martflow.streaming.cdc_jobs import CHANGE_SCHEMA, QUARANTINE_SCHEMA
from martflow.streaming.sinks import BATCH_COL, multi_output, read_batches, write_batch

ORDER_CHANGE_SCHEMA = ("id bigint, body_key string, msg_offset bigint, op string, ts bigint, user_id bigint, "
                       "order_status string, create_time timestamp, final_total_amount decimal(18,2), "
                       "expire_time timestamp, block bigint")
LIFECYCLE_SCHEMA = ("order_id bigint, user_id bigint, order_status string, create_time timestamp, paid_at timestamp, "
                    "cancelled_at timestamp, shipped_at timestamp, received_at timestamp, returned_at timestamp")
_STORED_ORDER_SCHEMA = f"{LIFECYCLE_SCHEMA}, final_total_amount decimal(18,2), expire_time timestamp"
ALERT_SCHEMA = ("order_id bigint, user_id bigint, final_total_amount decimal(18,2), expire_time timestamp, "
                "paid_at timestamp, overdue boolean")
HISTORY_SCHEMA = ("id bigint, versions array<struct<valid_from:bigint,valid_to:bigint,name:string,row:string>>, tab string")
_BLOCK = 1_000_000  # order ids that are stored together


def run_order_lifecycle(spark: SparkSession, feeds: list[str], out: str, checkpoint: str, alerts: bool = False,
                        available_now: bool = True, max_files_per_trigger: int | None = None):
    """Keep a row per order in ``out/orders`` from the order changes of several logs and,
    with ``alerts``, the orders whose payment is overdue in ``out/alerts``.

    Distinct changes are stored by block of order ids; ids rise, so a micro-batch, which
    mostly changes recent orders, reads few blocks. The rows of its orders are derived
    anew from all their changes, so late, repeated and reordered messages do no harm. Bodies
    that do not parse go to ``out/quarantine``.
    """
    stream = stream_table(spark, feeds[0], "maxwell_log", max_files_per_trigger)
    for feed in feeds[1:]:
        stream = stream.union(stream_table(spark, feed, "maxwell_log", max_files_per_trigger))

    def sink(df: DataFrame, batch_id: int) -> None:
        new = Ft.fact_changes(df, "order_info", ("insert", "update")).withColumn("block", F.expr(f"id div {_BLOCK}"))
        write_batch(new, batch_id, f"{out}/changes", ["block"])
        stored = read_batches(df.sparkSession, f"{out}/changes", ORDER_CHANGE_SCHEMA).where(F.col(BATCH_COL) <= batch_id)
        touched = stored.where(F.col(BATCH_COL) == batch_id).select("block", "id").distinct()
        blocks = [r[0] for r in touched.select("block").distinct().collect()]
        changes = stored.where(F.col("block").isin(blocks)).join(touched.select("id"), "id", "left_semi")
        write_batch(Ft.order_lifecycle(Ft.distinct_changes(changes.drop("block", BATCH_COL))), batch_id, f"{out}/orders")
        write_batch(Ft.unusable_orders(df), batch_id, f"{out}/quarantine")
        if alerts:
            _update_alerts(df.sparkSession, out, batch_id, new.agg(F.max("ts")).first()[0])

    run = runner.run_available if available_now else runner.start
    return run(stream, checkpoint, multi_output(sink), "order_lifecycle", spread_key="msg_offset")


def _newest(rows: DataFrame) -> DataFrame:
    fields = [c for c in rows.columns if c not in ("order_id", BATCH_COL)]
    return rows.groupBy("order_id").agg(F.max_by(F.struct(*fields), BATCH_COL).alias("r")).select("order_id", "r.*")


def _update_alerts(spark: SparkSession, out: str, batch_id: int, newest_ts: int | None) -> None:
    """Judge the orders that changed and those whose deadline the clock has just passed. The
    clock is the largest time in the logs, so a replay judges alike."""
    before = read_batches(spark, f"{out}/clock", "ts bigint").where(F.col(BATCH_COL) < batch_id).agg(F.max("ts")).first()[0]
    now = max((t for t in (before, newest_ts) if t is not None), default=None)
    if now is None:
        return
    write_batch(spark.createDataFrame([(now,)], "ts bigint"), batch_id, f"{out}/clock")
    stored = read_batches(spark, f"{out}/orders", _STORED_ORDER_SCHEMA).where(F.col(BATCH_COL) <= batch_id)
    passed = F.col("expire_time") < F.timestamp_seconds(F.lit(now))
    if before is not None:
        passed &= F.col("expire_time") >= F.timestamp_seconds(F.lit(before))
    due = stored.where((F.col(BATCH_COL) == batch_id) | passed).select("order_id").distinct()
    rows = _newest(stored.join(due, "order_id", "left_semi")).withColumn("overdue", Ft.overdue(F.lit(now)))
    write_batch(rows.select("order_id", "user_id", "final_total_amount", "expire_time", "paid_at", "overdue"),
                batch_id, f"{out}/alerts")


def read_unpaid_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alerts that stand; one that a later message disproved is withdrawn."""
    return _newest(read_batches(spark, f"{out}/alerts", ALERT_SCHEMA)).where("overdue").drop("overdue")


def read_order_lifecycle(spark: SparkSession, out: str) -> DataFrame:
    """The newest row of every order."""
    return _newest(read_batches(spark, f"{out}/orders", LIFECYCLE_SCHEMA))


def read_unusable_orders(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/quarantine", QUARANTINE_SCHEMA).drop(BATCH_COL)


def run_dimension_history(spark: SparkSession, bootstrap: str, feed: str, out: str, checkpoint: str,
                          available_now: bool = True, max_files_per_trigger: int | None = None):
    """Keep all versions of each dimension row in ``out/history/tab=<name>``, one history per
    key: the initial load first, then the feed.

    A change closes the version that was open at its time, also when it arrives late: the
    history of each key that a micro-batch touches is derived anew from the key's stored
    changes (``out/changes``). A key has few changes; tables without news are not read.
    """
    def keep(df: DataFrame, batch_id: int) -> None:
        write_batch(C.distinct_changes(C.change_rows(df)), batch_id, f"{out}/changes", ["tab"])
        stored = read_batches(df.sparkSession, f"{out}/changes", CHANGE_SCHEMA).where(F.col(BATCH_COL) <= batch_id)
        touched = stored.where(F.col(BATCH_COL) == batch_id).select("tab", "id").distinct()
        tabs = [r[0] for r in touched.select("tab").distinct().collect()]
        changes = stored.where(F.col("tab").isin(tabs)).join(touched, ["tab", "id"], "left_semi")
        history = C.dimension_history(C.distinct_changes(changes.drop(BATCH_COL)))
        # A key whose only change is a delete has an empty history.
        listed = touched.join(history.groupBy("tab", "id").agg(F.array_sort(F.collect_list(
            F.struct("valid_from", "valid_to", "name", "row"))).alias("versions")), ["tab", "id"], "left")
        write_batch(listed, batch_id, f"{out}/history", ["tab"])

    # The initial load comes before the stream's first micro-batch.
    keep(spread(spark.read.parquet(bootstrap), "msg_offset"), -1)
    run = runner.run_available if available_now else runner.start
    return run(stream_table(spark, feed, "maxwell_log", max_files_per_trigger), checkpoint, keep,
               "dimension_history", spread_key="msg_offset")


def read_dimension_history(spark: SparkSession, out: str) -> DataFrame:
    rows = read_batches(spark, f"{out}/history", HISTORY_SCHEMA)
    # The newest history of a key stands for all; a null one is kept apart from none.
    newest = rows.groupBy("tab", "id").agg(F.max_by(F.struct("versions"), BATCH_COL).alias("r"))
    return newest.select("tab", "id", F.inline("r.versions"))
