"""Sensor jobs over the raw CSV line table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators import sensors as S
from martflow.operators import windows as W
from martflow.sources.sensor import parse_sensor_lines, valid_readings
from martflow.sources.tables import read_table


def _readings(spark, folder):
    return valid_readings(read_table(spark, folder, "sensor_log"))


def sensor_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return parse_sensor_lines(read_table(spark, folder, "sensor_log")).select(
        "line_no", "id", "ts", "temperature", "ok")


def sensor_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid lines, verbatim."""
    p = parse_sensor_lines(read_table(spark, folder, "sensor_log"))
    return p.where(~F.col("ok")).select("line_no", "line")


def sensor_high_low_split(spark: SparkSession, folder: str, threshold: float = 30.0,
                          tags=("high", "low")) -> DataFrame:
    return S.select_tags(S.tag_high_low(_readings(spark, folder), threshold), tags)


def sensor_side_output_split(spark: SparkSession, folder: str,
                             threshold: float = 30.0) -> DataFrame:
    return S.side_output_split(_readings(spark, folder), threshold).select(
        "line_no", "output", "id", "ts", "temperature")


def union_streams(spark: SparkSession, folder: str) -> DataFrame:
    return S.union_high_all_low(_readings(spark, folder)).select(
        "source", "line_no", "id", "ts", "temperature")


def connect_comap(spark: SparkSession, folder: str) -> DataFrame:
    return S.connect_comap(_readings(spark, folder))


def sensor_running_min(spark: SparkSession, folder: str) -> DataFrame:
    return S.running_min_first_ts(_readings(spark, folder))


def sensor_running_min_latest_ts(spark: SparkSession, folder: str) -> DataFrame:
    return S.running_min_own_ts(_readings(spark, folder))


def sensor_jump_alert(spark: SparkSession, folder: str, threshold: float = 10.0) -> DataFrame:
    return S.jump_alerts(_readings(spark, folder), threshold)


def keyed_state_profile(spark: SparkSession, folder: str) -> DataFrame:
    return S.keyed_profile(_readings(spark, folder))


def sensor_temperature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return S.temperature_quantiles(_readings(spark, folder))


def window_tumbling_min(spark: SparkSession, folder: str) -> DataFrame:
    return W.tumbling_min(_readings(spark, folder))


def window_sliding_min(spark: SparkSession, folder: str) -> DataFrame:
    return W.sliding_min(_readings(spark, folder))


def window_session_min(spark: SparkSession, folder: str) -> DataFrame:
    return W.session_min(_readings(spark, folder))


def window_count_min(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return W.count_window_min(_readings(spark, folder), n)


def sensor_lateness_class(spark: SparkSession, folder: str) -> DataFrame:
    return W.lateness_classes(_readings(spark, folder)).select(
        "line_no", "id", "ts", "window_start", "wm", "class")


def window_allowed_lateness(spark: SparkSession, folder: str) -> DataFrame:
    return W.allowed_lateness_min(W.lateness_classes(_readings(spark, folder)))


def window_late_side_output(spark: SparkSession, folder: str) -> DataFrame:
    return W.too_late_readings(W.lateness_classes(_readings(spark, folder)))


def sustained_rise_alert(spark: SparkSession, folder: str, interval_s: int = 10) -> DataFrame:
    return W.sustained_rise_alerts(_readings(spark, folder), interval_s)


# --- DuckDB statements stating the same results (used by the tests) ---------

SENSOR_CSV_INGEST_SQL = r"""
WITH p AS (SELECT line_no, string_split(line, ',') AS f FROM sensor_log),
v AS (
  SELECT line_no, f[1] AS id,
         CASE WHEN regexp_full_match(f[2], '[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS ts,
         CASE WHEN regexp_full_match(f[3], '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(f[3] AS DOUBLE) END AS t,
         len(f) AS n
  FROM p),
o AS (SELECT *, coalesce(n >= 3 AND length(id) > 0 AND ts IS NOT NULL AND t IS NOT NULL AND isfinite(t), false) AS ok FROM v)
SELECT line_no, CASE WHEN ok THEN id END AS id, CASE WHEN ok THEN ts END AS ts,
       CASE WHEN ok THEN t END AS temperature, ok
FROM o
"""

READINGS_SQL = f"SELECT line_no, id, ts, temperature FROM ({SENSOR_CSV_INGEST_SQL}) WHERE ok"

SENSOR_HIGH_LOW_SPLIT_SQL = f"""
SELECT line_no, id, ts, temperature, CASE WHEN temperature > 30.0 THEN 'high' ELSE 'low' END AS tag
FROM ({READINGS_SQL})
"""

SENSOR_SIDE_OUTPUT_SPLIT_SQL = f"""
SELECT line_no, CASE WHEN temperature > 30.0 THEN 'main' ELSE 'side' END AS output, id, ts, temperature
FROM ({READINGS_SQL})
"""

UNION_STREAMS_SQL = f"""
SELECT 'all' AS source, line_no, id, ts, temperature FROM ({READINGS_SQL})
UNION ALL
SELECT CASE WHEN temperature > 30.0 THEN 'high' ELSE 'low' END, line_no, id, ts, temperature FROM ({READINGS_SQL})
"""

CONNECT_COMAP_SQL = f"""
SELECT line_no, id, CASE WHEN temperature > 30.0 THEN temperature END AS temperature,
       CASE WHEN temperature > 30.0 THEN 'warning' ELSE 'healthy' END AS status
FROM ({READINGS_SQL})
"""

SENSOR_RUNNING_MIN_SQL = f"""
SELECT line_no, id, first_value(ts) OVER (PARTITION BY id ORDER BY line_no) AS ts,
       min(temperature) OVER (PARTITION BY id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS min_temperature
FROM ({READINGS_SQL})
"""

SENSOR_RUNNING_MIN_LATEST_TS_SQL = f"""
SELECT line_no, id, ts,
       min(temperature) OVER (PARTITION BY id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS min_temperature
FROM ({READINGS_SQL})
"""

SENSOR_JUMP_ALERT_SQL = f"""
SELECT line_no, id, previous, temperature AS current FROM (
  SELECT *, lag(temperature) OVER (PARTITION BY id ORDER BY line_no) AS previous FROM ({READINGS_SQL}))
WHERE previous IS NOT NULL AND abs(temperature - previous) > 10.0
"""

KEYED_STATE_PROFILE_SQL = f"""
SELECT id, arg_max(temperature, line_no) AS last_temperature, min(temperature) AS min_temperature,
       arg_max(ts, line_no) AS last_ts, count(*)::BIGINT AS readings
FROM ({READINGS_SQL}) GROUP BY id
"""

WINDOW_TUMBLING_MIN_SQL = f"""
SELECT id, make_timestamp((ts // 5) * 5 * 1000000) AS window_start,
       make_timestamp(((ts // 5) * 5 + 5) * 1000000) AS window_end,
       min(temperature) AS min_temperature, arg_max(ts, line_no) AS ts
FROM ({READINGS_SQL}) GROUP BY id, ts // 5
"""

WINDOW_SLIDING_MIN_SQL = f"""
SELECT id, make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 15) * 1000000) AS window_end,
       min(temperature) AS min_temperature, arg_max(ts, line_no) AS ts
FROM (SELECT *, ((ts // 5) - k) * 5 AS s FROM ({READINGS_SQL}), range(3) t(k))
GROUP BY id, s
"""

WINDOW_SESSION_MIN_SQL = f"""
WITH g AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR ts - prev_ts > 10 THEN 1 ELSE 0 END)
              OVER (PARTITION BY id ORDER BY ts, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sess
  FROM (SELECT *, lag(ts) OVER (PARTITION BY id ORDER BY ts, line_no) AS prev_ts FROM ({READINGS_SQL})))
SELECT id, make_timestamp(min(ts) * 1000000) AS session_start, make_timestamp((max(ts) + 10) * 1000000) AS session_end,
       min(temperature) AS min_temperature, arg_max(ts, line_no) AS ts
FROM g GROUP BY id, sess
"""

WINDOW_COUNT_MIN_SQL = f"""
SELECT id, grp AS group_no, min(temperature) AS min_temperature, arg_max(ts, line_no) AS ts
FROM (SELECT *, (row_number() OVER (PARTITION BY id ORDER BY line_no) - 1) // 10 AS grp FROM ({READINGS_SQL}))
GROUP BY id, grp HAVING count(*) = 10
"""

LATENESS_SQL = f"""
SELECT *, make_timestamp((ts // 5) * 5 * 1000000) AS window_start,
       CASE WHEN wm IS NULL OR wm < (ts // 5) * 5 + 5 THEN 'on_time'
            WHEN wm < (ts // 5) * 5 + 5 + 60 THEN 'late' ELSE 'too_late' END AS class
FROM (SELECT *, max(ts) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3 AS wm
      FROM ({READINGS_SQL}))
"""

SENSOR_LATENESS_CLASS_SQL = f"SELECT line_no, id, ts, window_start, wm, class FROM ({LATENESS_SQL})"

WINDOW_ALLOWED_LATENESS_SQL = f"""
SELECT id, window_start, min(temperature) AS min_temperature, arg_max(ts, line_no) AS ts
FROM ({LATENESS_SQL}) WHERE class <> 'too_late' GROUP BY id, window_start
"""

WINDOW_LATE_SIDE_OUTPUT_SQL = f"""
SELECT line_no, id, temperature, ts FROM ({LATENESS_SQL}) WHERE class = 'too_late'
"""

SENSOR_QUARANTINE_SQL = f"""
SELECT s.line_no, s.line FROM sensor_log s
JOIN ({SENSOR_CSV_INGEST_SQL}) p ON p.line_no = s.line_no WHERE NOT p.ok
"""

# The arm/fire/cancel rules run reading by reading per sensor as a recursive query.
SUSTAINED_RISE_ALERT_SQL = f"""
WITH RECURSIVE r AS (
  SELECT id, ts, temperature AS t, row_number() OVER (PARTITION BY id ORDER BY ts, line_no) AS rn
  FROM ({READINGS_SQL})),
st(id, rn, prev, armed, fired) AS (
  SELECT id, rn, t, NULL::BIGINT, NULL::BIGINT FROM r WHERE rn = 1
  UNION ALL
  SELECT r.id, r.rn, r.t,
         CASE WHEN st.armed IS NOT NULL AND st.armed + 10 <= r.ts
              THEN CASE WHEN r.t > st.prev THEN r.ts END
              ELSE CASE WHEN r.t > st.prev AND st.armed IS NULL THEN r.ts
                        WHEN r.t < st.prev THEN NULL ELSE st.armed END END,
         CASE WHEN st.armed IS NOT NULL AND st.armed + 10 <= r.ts THEN st.armed END
  FROM st JOIN r ON r.id = st.id AND r.rn = st.rn + 1),
last AS (SELECT id, max(rn) AS rn FROM r GROUP BY id)
SELECT id, fired AS armed_at, fired + 10 AS fired_at FROM st WHERE fired IS NOT NULL
UNION ALL
SELECT st.id, st.armed, st.armed + 10 FROM st JOIN last ON last.id = st.id AND last.rn = st.rn
WHERE st.armed IS NOT NULL
"""
