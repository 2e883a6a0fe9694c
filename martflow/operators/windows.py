"""Event-time windows over sensor readings, lateness classes and timer alerts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martflow.functions import clock
from martflow.operators import scan

WINDOW_S = 5
DELAY_S = 3
LATENESS_S = 60


def _event_time(df: DataFrame) -> DataFrame:
    return df.withColumn("_et", clock.instant_from_seconds(F.col("ts")))


def _window_min(df: DataFrame, window_col) -> DataFrame:
    return (df.groupBy("id", window_col.alias("w"))
            .agg(F.min("temperature").alias("min_temperature"),
                 F.max_by("ts", "line_no").alias("ts")))


def tumbling_min(readings: DataFrame, length_s: int = WINDOW_S) -> DataFrame:
    """Per sensor and ``[k*L, (k+1)*L)`` window: min temperature and the ts of
    the last-arrived reading (partial aggregation before the shuffle)."""
    r = _window_min(_event_time(readings), F.window("_et", f"{length_s} seconds"))
    return r.select("id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "min_temperature", "ts")


def sliding_min(readings: DataFrame, length_s: int = 15, slide_s: int = 5) -> DataFrame:
    """As :func:`tumbling_min` over windows of ``length_s`` sliding by ``slide_s``."""
    r = _window_min(_event_time(readings),
                    F.window("_et", f"{length_s} seconds", f"{slide_s} seconds"))
    return r.select("id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "min_temperature", "ts")


def session_min(readings: DataFrame, gap_s: int = 10, chunk_s: int = 1 << 16) -> DataFrame:
    """Per sensor session (a new one after strictly more than ``gap_s`` seconds
    without readings): ``[first ts, last ts + gap)``, min temperature, ts of
    the last-arrived reading.

    Session starts are found from each reading's previous time (by ``ts``,
    then ``line_no``) and numbered by a running count; both are chunked scans
    over ranges of event time, so a sensor with a large share of the readings
    is still split across tasks. The per-session aggregate then combines
    partially before its shuffle.
    """
    r = scan.previous_value(readings, ["id"], ["ts", "line_no"], "ts", "_prev_ts", "ts", chunk_s)
    r = r.withColumn("_starts", (F.col("_prev_ts").isNull()
                                 | (F.col("ts") - F.col("_prev_ts") > F.lit(gap_s))).cast("long"))
    r = scan.running_sum(r, ["id"], ["ts", "line_no"], "_starts", "_session", "ts", chunk_s)
    g = r.groupBy("id", "_session").agg(
        F.min("ts").alias("_first"), F.max("ts").alias("_last"),
        F.min("temperature").alias("min_temperature"), F.max_by("ts", "line_no").alias("ts"))
    return g.select("id", clock.instant_from_seconds(F.col("_first")).alias("session_start"),
                    clock.instant_from_seconds(F.col("_last") + F.lit(gap_s)).alias("session_end"),
                    "min_temperature", "ts")


def count_window_min(readings: DataFrame, n: int = 10,
                     chunk: int = scan.DEFAULT_CHUNK) -> DataFrame:
    """Per sensor, groups of ``n`` consecutive readings (arrival order); only
    full groups are emitted."""
    r = scan.running_count(readings, ["id"], ["line_no"], "_k", "line_no", chunk)
    r = r.withColumn("group_no", F.floor((F.col("_k") - 1) / F.lit(n)).cast("bigint"))
    g = r.groupBy("id", "group_no").agg(
        F.min("temperature").alias("min_temperature"), F.max_by("ts", "line_no").alias("ts"),
        F.count(F.lit(1)).alias("_n"))
    return g.where(F.col("_n") == n).drop("_n")


def lateness_classes(readings: DataFrame, window_s: int = WINDOW_S, delay_s: int = DELAY_S,
                     lateness_s: int = LATENESS_S, chunk: int = scan.DEFAULT_CHUNK,
                     before: int | None = None) -> DataFrame:
    """Add ``wm``, ``window_start`` and ``class`` to each reading.

    ``wm`` is the largest ts of all earlier readings (by line_no) minus the
    delay - the watermark the reading meets. The window's end decides:
    ``on_time`` when ``wm < end`` (or no watermark yet), ``late`` when
    ``end <= wm < end + lateness``, else ``too_late``. ``before`` is the largest ts
    of readings that came before all of these.
    """
    r = scan.prior_max(readings, "line_no", "ts", "_prior", chunk)
    if before is not None:
        r = r.withColumn("_prior", F.greatest("_prior", F.lit(before)))
    start = F.floor(F.col("ts") / F.lit(window_s)).cast("bigint") * window_s
    end = start + window_s
    wm = F.col("_prior") - F.lit(delay_s)
    cls = (F.when(wm.isNull() | (wm < end), "on_time")
           .when(wm < end + F.lit(lateness_s), "late")
           .otherwise("too_late"))
    return r.select("*", wm.alias("wm"), clock.instant_from_seconds(start).alias("window_start"),
                    cls.alias("class")).drop("_prior")


def allowed_lateness_min(classified: DataFrame) -> DataFrame:
    """Final per-window results over the readings counted (on time or late)."""
    return (classified.where(F.col("class") != "too_late")
            .groupBy("id", "window_start")
            .agg(F.min("temperature").alias("min_temperature"),
                 F.max_by("ts", "line_no").alias("ts")))


def too_late_readings(classified: DataFrame) -> DataFrame:
    return (classified.where(F.col("class") == "too_late")
            .select("line_no", "id", "temperature", "ts"))


def on_time_windows(classified: DataFrame) -> DataFrame:
    """Per window its on-time readings: minimum, and ts and line number of the last."""
    return merge_windows(classified.where("class = 'on_time'")
                         .select("id", "window_start", F.col("temperature").alias("min_temperature"), "ts", "line_no"))


def merge_windows(parts: DataFrame) -> DataFrame:
    """Partial results of windows brought together."""
    return parts.groupBy("id", "window_start").agg(
        F.min("min_temperature").alias("min_temperature"), F.max_by("ts", "line_no").alias("ts"),
        F.max("line_no").alias("line_no"))


def window_revisions(closed: DataFrame, late: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """``(id, window_start, revision, min_temperature, ts, line_no)``: a row for each of the
    ``closed`` windows and one for each ``late`` reading, numbered per window in order of
    arrival, with the minimum so far. ``earlier`` holds the last revision of windows that
    have been emitted before.

    One window of one sensor is sorted in a task; it takes readings for a minute or so.
    """
    new = closed.select("*", F.lit(None).cast("long").alias("revision")).unionByName(
        late.select("id", "window_start", F.col("temperature").alias("min_temperature"), "ts", "line_no",
                    F.lit(None).cast("long").alias("revision")))
    rows = new if earlier is None else new.unionByName(earlier)
    so_far = (Window.partitionBy("id", "window_start").orderBy("line_no")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = rows.select(
        "id", "window_start", F.col("revision").alias("_emitted"),
        (F.coalesce(F.max("revision").over(so_far), F.lit(-1)) + F.count_if(F.col("revision").isNull()).over(so_far))
        .cast("long").alias("revision"), F.min("min_temperature").over(so_far).alias("min_temperature"), "ts", "line_no")
    return numbered.where("_emitted is null").drop("_emitted")


def count_groups(readings: DataFrame, begun: DataFrame, n: int = 10, chunk: int = scan.DEFAULT_CHUNK) -> DataFrame:
    """Groups of ``n`` consecutive readings per sensor, going on from those ``begun``:
    ``(id, group_no, readings, min_temperature, ts, line_no)``, the last of each sensor
    possibly unfinished. Sensors without a new reading are left out."""
    columns = ["id", "group_no", "readings", "min_temperature", "ts", "line_no"]
    r = scan.running_count(readings, ["id"], ["line_no"], "_k", "line_no", chunk)
    before = begun.select("id", (F.col("group_no") * n + F.col("readings")).alias("_before"))
    r = r.join(before, "id", "left")
    place = F.col("_k") - 1 + F.coalesce("_before", F.lit(0))
    parts = r.select("id", F.floor(place / n).cast("long").alias("group_no"), F.lit(1).cast("long").alias("readings"),
                     F.col("temperature").alias("min_temperature"), "ts", "line_no")
    own = begun.where("readings > 0").join(readings.select("id").distinct(), "id", "left_semi").select(*columns)
    return parts.unionByName(own).groupBy("id", "group_no").agg(
        F.sum("readings").alias("readings"), F.min("min_temperature").alias("min_temperature"),
        F.max_by("ts", "line_no").alias("ts"), F.max("line_no").alias("line_no"))


def open_groups(groups: DataFrame, n: int = 10) -> DataFrame:
    """Where each sensor goes on: its unfinished group, or the next one without readings."""
    last = groups.groupBy("id").agg(F.max_by(F.struct(*groups.columns[1:]), "group_no").alias("g")).select("id", "g.*")
    full = F.col("readings") == n
    return last.select("id", F.when(full, F.col("group_no") + 1).otherwise(F.col("group_no")).alias("group_no"),
                       F.when(full, F.lit(0).cast("long")).otherwise(F.col("readings")).alias("readings"),
                       F.when(~full, F.col("min_temperature")).alias("min_temperature"), "ts", "line_no")


# --- sustained rise ------------------------------------------------------------

def sustained_rise_alerts(readings: DataFrame, interval_s: int = 10,
                          chunk_s: int = 1 << 16, segments_per_task: int = 1024) -> DataFrame:
    """``(id, armed_at, fired_at)``: a strict rise arms a timer (if none is
    armed), a strict fall cancels it, and a timer fires ``interval_s`` after it
    was armed - before a reading at that time is handled, or at the end of
    input. Readings of a sensor are taken by ``(ts, line_no)``.

    Every fall resets the state to "disarmed", so a sensor's readings split at
    falls into independent segments. The previous temperature and segment
    numbers come from chunked scans; runs of ``segments_per_task`` consecutive
    segments then go through the rules in one grouped pandas call, so no
    sensor's whole history meets in one task.
    """
    def fire_segment(pdf: pd.DataFrame) -> pd.DataFrame:
        # Defined here so it is shipped to the Python workers by value.
        pdf = pdf.sort_values(["ts", "line_no"])
        ts = pdf["ts"].to_numpy()
        temp = pdf["temperature"].to_numpy()
        prev = pdf["prev"].to_numpy(dtype="float64", na_value=np.nan)
        armed = None
        fired: list[int] = []
        for i in range(len(ts)):
            t = int(ts[i])
            if armed is not None and armed + interval_s <= t:
                fired.append(armed)
                armed = None
            if not np.isnan(prev[i]):
                if temp[i] > prev[i] and armed is None:
                    armed = t
                elif temp[i] < prev[i]:
                    armed = None
        if armed is not None:
            # Only a sensor's last segment can end armed (the others end in a
            # fall); its timer fires at the end of input.
            fired.append(armed)
        return pd.DataFrame({
            "id": pd.Series([pdf["id"].iloc[0]] * len(fired), dtype=object),
            "armed_at": pd.Series(fired, dtype="int64"),
            "fired_at": pd.Series([a + interval_s for a in fired], dtype="int64")})

    r = scan.previous_value(readings, ["id"], ["ts", "line_no"], "temperature", "prev",
                            "ts", chunk_s)
    r = r.withColumn("_fall", (F.col("prev").isNotNull()
                               & (F.col("temperature") < F.col("prev"))).cast("long"))
    # A segment closes with its fall: number segments by the falls strictly before.
    r = scan.running_sum(r, ["id"], ["ts", "line_no"], "_fall", "_falls", "ts", chunk_s)
    r = r.withColumn("segment", F.col("_falls") - F.col("_fall"))
    r = r.select("id", F.floor(F.col("segment") / F.lit(segments_per_task)).alias("run"),
                 "line_no", "ts", "temperature", "prev")
    return r.groupBy("id", "run").applyInPandas(
        fire_segment,
        schema="id string, armed_at bigint, fired_at bigint")
