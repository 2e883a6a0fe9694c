"""Order, dimension and change-feed jobs over the raw database feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators import cdc as C
from martflow.operators import metrics as M
from martflow.operators import orders as O
from martflow.operators import wide as Wd
from martflow.sources.tables import read_table

DEFAULT_DAY = "2026-03-04"
WINDOW_JOIN_REACH_S = 15.0
BUFFERED_JOIN_REACH_S = 600.0


def _maxwell(spark, folder):
    return read_table(spark, folder, "maxwell_log")


def _orders(spark, folder):
    return O.typed_orders(_maxwell(spark, folder))


def _lines(spark, folder):
    return O.typed_lines(_maxwell(spark, folder))


def _changes(spark, folder):
    return C.dimension_changes(read_table(spark, folder, "dim_bootstrap"), _maxwell(spark, folder))


def dimension_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Version history of the six dimensions, kept in memory for the lookups of
    one job (it is small: one row per dimension change)."""
    return C.dimension_versions(_changes(spark, folder)).persist()


# --- routing and dimensions --------------------------------------------------

def maxwell_cdc_route(spark: SparkSession, folder: str) -> DataFrame:
    """Kept messages of the one-row-per-message feed with their topic."""
    r = C.route_single_row_feed(_maxwell(spark, folder))
    return r.where(F.col("topic").isNotNull()).select("msg_offset", "topic", "op", "ts", "data")


def canal_cdc_route(spark: SparkSession, folder: str) -> DataFrame:
    """One raw row per changed row of each fact insert of the batched feed."""
    r = C.route_batched_feed(read_table(spark, folder, "canal_log"))
    return r.where(F.col("ok")).select("msg_offset", "pos", "topic", "data")


def cdc_feed_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    single = C.route_single_row_feed(_maxwell(spark, folder))
    batched = C.route_batched_feed(read_table(spark, folder, "canal_log")).where(F.col("ok"))
    return C.reconcile_fact_feeds(single.where(F.col("topic").isNotNull()), batched)


def dimension_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Current state of the six dimensions (batch form of the upsert job)."""
    return C.dimension_state(_changes(spark, folder))


# --- orders -------------------------------------------------------------------

def order_info_typed(spark: SparkSession, folder: str) -> DataFrame:
    return _orders(spark, folder).select(*O.ORDER_COLUMNS)


def order_detail_normalize(spark: SparkSession, folder: str) -> DataFrame:
    return _lines(spark, folder).select(*O.LINE_COLUMNS)


def order_time_parts(spark: SparkSession, folder: str) -> DataFrame:
    return O.with_time_parts(_orders(spark, folder)).select(
        "id", "create_time", "create_date", "create_hour")


def user_consumed_state(spark: SparkSession, folder: str) -> DataFrame:
    return O.consumed_users(_orders(spark, folder))


def first_order_flag(spark: SparkSession, folder: str) -> DataFrame:
    return O.first_order_flags(_orders(spark, folder)).select(
        "id", "user_id", "create_time", "if_first_order")


def order_prior_buyer_lookup(spark: SparkSession, folder: str,
                             day: str = DEFAULT_DAY) -> DataFrame:
    return O.prior_buyer_flags(_orders(spark, folder), day)


def _final_dimension(spark, folder, tab):
    # Not kept in memory: the choice of the dimension reaches the messages before they are grouped.
    return C.dimension_table(C.dimension_state(_changes(spark, folder).where(F.col("tab") == tab)), tab)


def order_province_enrich(spark: SparkSession, folder: str) -> DataFrame:
    orders = _orders(spark, folder)
    out = O.province_columns(orders, _final_dimension(spark, folder, "base_province"))
    return out.select("id", "province_id", "province_name", "province_area_code",
                      "province_3166_2_code")


def order_user_enrich(spark: SparkSession, folder: str) -> DataFrame:
    orders = O.with_time_parts(_orders(spark, folder))
    out = O.user_columns(orders, _final_dimension(spark, folder, "user_info"))
    return out.select("id", "user_id", "user_gender", "user_age_group")


ENRICHED_ORDER_COLUMNS = [
    "id", "user_id", "province_id", "create_time", "create_date", "create_hour",
    "final_total_amount", "benefit_reduce_amount", "original_total_amount", "feight_fee",
    "if_first_order", "province_name", "province_area_code", "province_3166_2_code",
    "user_age_group", "user_gender"]

ENRICHED_LINE_COLUMNS = [*O.LINE_COLUMNS, "spu_id", "tm_id", "category3_id", "spu_name",
                         "tm_name", "category3_name"]


def enriched_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with date parts, first-order flag and dimension attributes as of
    each order's capture time (all columns kept)."""
    versions = dimension_versions(spark, folder)
    flagged = O.first_order_flags(O.with_time_parts(_orders(spark, folder)))
    return O.enrich_orders_as_of(flagged, versions)


def enriched_lines(spark: SparkSession, folder: str) -> DataFrame:
    versions = dimension_versions(spark, folder)
    return O.enrich_lines_as_of(_lines(spark, folder), versions)


def order_info_enrich(spark: SparkSession, folder: str) -> DataFrame:
    return enriched_orders(spark, folder).select(*ENRICHED_ORDER_COLUMNS)


def order_detail_enrich(spark: SparkSession, folder: str) -> DataFrame:
    return enriched_lines(spark, folder).select(*ENRICHED_LINE_COLUMNS)


# --- joins --------------------------------------------------------------------

def order_detail_full_outer(spark: SparkSession, folder: str) -> DataFrame:
    return Wd.order_line_kinds(_orders(spark, folder), _lines(spark, folder))


def _pairs(spark, folder, reach):
    p = Wd.pair_orders_with_lines(_orders(spark, folder), _lines(spark, folder), reach)
    return p.select(F.col("o.id").alias("order_id"), F.col("l.id").alias("order_detail_id"),
                    F.col("o.create_time").alias("order_create_time"),
                    F.col("l.create_time").alias("line_create_time"),
                    F.col("l.sku_id").alias("sku_id"), F.col("l.sku_num").alias("sku_num"))


def order_detail_equi_join(spark: SparkSession, folder: str) -> DataFrame:
    return _pairs(spark, folder, None)


def order_wide_window_join(spark: SparkSession, folder: str,
                           reach_seconds: float = WINDOW_JOIN_REACH_S) -> DataFrame:
    return _pairs(spark, folder, reach_seconds).drop("sku_id", "sku_num")


def order_wide_buffered_join(spark: SparkSession, folder: str,
                             reach_seconds: float = BUFFERED_JOIN_REACH_S) -> DataFrame:
    return _pairs(spark, folder, reach_seconds).drop("sku_id", "sku_num")


def join_pair_dedup(spark: SparkSession, folder: str,
                    reach_seconds: float = WINDOW_JOIN_REACH_S) -> DataFrame:
    """Raw pairs of every message copy, collapsed to one row per pair.

    Copies are counted per id on each side first (a pre-aggregation), so the
    join multiplies counts instead of emitting every copy pair.
    """
    raw = _maxwell(spark, folder)
    orders = O.typed_orders(raw)
    lines = O.typed_lines(raw)
    order_copies = O.copies_per_id(raw, "order_info")
    line_copies = O.copies_per_id(raw, "order_detail")
    o = orders.join(order_copies, "id").alias("o")
    li = lines.join(line_copies, "id").alias("l")
    reach_us = int(round(reach_seconds * 1_000_000))
    cond = ((F.col("l.order_id") == F.col("o.id"))
            & (F.abs(F.unix_micros(F.col("l.create_time")) - F.unix_micros(F.col("o.create_time")))
               <= F.lit(reach_us)))
    return o.join(li, cond).select(
        F.col("o.id").alias("order_id"), F.col("l.id").alias("order_detail_id"),
        (F.col("o.copies") * F.col("l.copies")).alias("raw_pairs"))


def sliding_row_window(spark: SparkSession, folder: str, length: str = "15 seconds",
                       slide: str = "5 seconds") -> DataFrame:
    orders = _orders(spark, folder).where(F.col("create_time").isNotNull())
    w = F.window("create_time", length, slide)
    return orders.select(w.alias("w"), "id").select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "id")


# --- wide table and payments -------------------------------------------------

def payment_allocation(spark: SparkSession, folder: str) -> DataFrame:
    orders = _orders(spark, folder)
    lines = _lines(spark, folder)
    pairs = Wd.pair_orders_with_lines(orders, lines).select(
        F.col("o.id").alias("order_id"), F.col("l.id").alias("order_detail_id"),
        F.col("l.order_price").alias("sku_price"), F.col("l.sku_num").alias("sku_num"),
        F.col("o.final_total_amount").alias("final_total_amount"),
        F.col("o.original_total_amount").alias("original_total_amount"))
    return Wd.allocate_payments(pairs).select("order_id", "order_detail_id",
                                              "final_detail_amount")


def order_wide_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The whole wide table, every captured line joined to its order."""
    return Wd.wide_rows(enriched_orders(spark, folder), enriched_lines(spark, folder), None)


def order_wide_rows(spark: SparkSession, folder: str,
                    reach_seconds: float = WINDOW_JOIN_REACH_S) -> DataFrame:
    """The wide table of the stream job: pairs within the join reach only."""
    return Wd.wide_rows(enriched_orders(spark, folder), enriched_lines(spark, folder),
                        reach_seconds)


def day_amounts(spark: SparkSession, folder: str, day: str,
                reach_seconds: float = WINDOW_JOIN_REACH_S) -> DataFrame:
    """Amount paid per line of a day's orders, as in the wide table: other days are left
    out before the join, and no dimension is looked up."""
    raw = _maxwell(spark, folder)
    orders = O.with_time_parts(O.typed_orders(raw)).where(F.col("create_date") == day)
    pairs = Wd.pair_orders_with_lines(orders, O.typed_lines(raw), reach_seconds).select(
        F.col("o.create_date").alias("dt"), F.col("o.create_time").alias("create_time"),
        F.col("o.id").alias("order_id"), F.col("l.id").alias("order_detail_id"),
        F.col("l.order_price").alias("sku_price"), "l.sku_num", "o.final_total_amount", "o.original_total_amount")
    return Wd.allocate_payments(pairs)


def order_amount_total(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    return M.amount_total(day_amounts(spark, folder, day), day)


def order_amount_by_hour(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    return M.amount_by_hour(day_amounts(spark, folder, day), day)


def order_amount_by_province_day(spark: SparkSession, folder: str) -> DataFrame:
    return M.amount_by_province_day(order_wide_rows(spark, folder))


def order_amount_by_category_day(spark: SparkSession, folder: str) -> DataFrame:
    return M.amount_by_category_day(order_wide_rows(spark, folder))


def order_amount_by_age_gender(spark: SparkSession, folder: str) -> DataFrame:
    return M.amount_by_age_gender(order_wide_rows(spark, folder))


def new_buyers_by_day(spark: SparkSession, folder: str) -> DataFrame:
    flagged = O.first_order_flags(O.with_time_parts(_orders(spark, folder)))
    return M.new_buyers_by_day(flagged)


# --- DuckDB statements stating the same results (used by the tests) ---------

def _sql_int(path: str) -> str:
    """Integer from a JSON number or a digit string at ``path`` of ``v``."""
    return (f"(CASE WHEN json_type(v, '{path}') IN ('UBIGINT', 'BIGINT') "
            f"THEN TRY_CAST(json_extract(v, '{path}')::VARCHAR AS BIGINT) "
            f"WHEN json_type(v, '{path}') = 'VARCHAR' "
            f"AND regexp_full_match(json_extract_string(v, '{path}'), '[0-9]+') "
            f"THEN TRY_CAST(json_extract_string(v, '{path}') AS BIGINT) END)")


def _sql_money(path: str) -> str:
    return (f"(CASE WHEN json_type(v, '{path}') IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
            f"THEN TRY_CAST(json_extract(v, '{path}')::VARCHAR AS DECIMAL(18,2)) "
            f"WHEN json_type(v, '{path}') = 'VARCHAR' "
            f"THEN TRY_CAST(json_extract_string(v, '{path}') AS DECIMAL(18,2)) END)")


def _sql_time(path: str) -> str:
    return (f"(CASE WHEN regexp_full_match(json_extract_string(v, '{path}'), "
            f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime(json_extract_string(v, '{path}'), '%Y-%m-%d %H:%M:%S') END)")


def _sql_inserts(tab: str) -> str:
    return f"""
  SELECT msg_offset, v FROM (
    SELECT msg_offset,
           CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS v
    FROM maxwell_log)
  WHERE json_extract_string(v, '$.table') = '{tab}' AND json_extract_string(v, '$.type') = 'insert'
    AND json_type(v, '$.data') = 'OBJECT'"""


# Order rows, one per id, with the envelope time and the wall-clock text.
ORDERS_SQL = f"""
SELECT * FROM (
  SELECT msg_offset, {_sql_int('$.ts')} AS env_ts, {_sql_int('$.data.id')} AS id,
         {_sql_int('$.data.province_id')} AS province_id,
         json_extract_string(v, '$.data.order_status') AS order_status,
         {_sql_int('$.data.user_id')} AS user_id,
         {_sql_money('$.data.final_total_amount')} AS final_total_amount,
         {_sql_money('$.data.benefit_reduce_amount')} AS benefit_reduce_amount,
         {_sql_money('$.data.original_total_amount')} AS original_total_amount,
         {_sql_money('$.data.feight_fee')} AS feight_fee,
         {_sql_time('$.data.expire_time')} AS expire_time,
         {_sql_time('$.data.create_time')} AS create_time,
         {_sql_time('$.data.operate_time')} AS operate_time,
         json_extract_string(v, '$.data.create_time') AS create_text
  FROM ({_sql_inserts('order_info')}))
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_offset) = 1
"""

LINES_SQL = f"""
SELECT * FROM (
  SELECT msg_offset, {_sql_int('$.ts')} AS env_ts, {_sql_int('$.data.id')} AS id,
         {_sql_int('$.data.order_id')} AS order_id, {_sql_int('$.data.sku_id')} AS sku_id,
         {_sql_money('$.data.order_price')} AS order_price, {_sql_int('$.data.sku_num')} AS sku_num,
         json_extract_string(v, '$.data.sku_name') AS sku_name,
         {_sql_time('$.data.create_time')} AS create_time
  FROM ({_sql_inserts('order_detail')}))
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_offset) = 1
"""

ORDER_INFO_TYPED_SQL = f"""
SELECT id, province_id, order_status, user_id, final_total_amount, benefit_reduce_amount,
       original_total_amount, feight_fee, expire_time, create_time, operate_time
FROM ({ORDERS_SQL})
"""

ORDER_DETAIL_NORMALIZE_SQL = f"""
SELECT id, order_id, sku_id, order_price, sku_num, sku_name, create_time FROM ({LINES_SQL})
"""

ORDER_TIME_PARTS_SQL = f"""
SELECT id, create_time,
       CASE WHEN create_time IS NOT NULL THEN substr(create_text, 1, 10) END AS create_date,
       CASE WHEN create_time IS NOT NULL THEN substr(create_text, 12, 2) END AS create_hour
FROM ({ORDERS_SQL})
"""

USER_CONSUMED_STATE_SQL = f"""
SELECT DISTINCT user_id, '1' AS if_consumed FROM ({ORDERS_SQL}) WHERE user_id IS NOT NULL
"""

# Orders with date parts and the first-order flag.
FLAGGED_ORDERS_SQL = f"""
SELECT *,
       CASE WHEN create_time IS NOT NULL THEN substr(create_text, 1, 10) END AS create_date,
       CASE WHEN create_time IS NOT NULL THEN substr(create_text, 12, 2) END AS create_hour,
       CASE WHEN user_id IS NOT NULL AND row_number() OVER (
              PARTITION BY user_id ORDER BY create_time ASC NULLS LAST, id) = 1
            THEN '1' ELSE '0' END AS if_first_order
FROM ({ORDERS_SQL})
"""

FIRST_ORDER_FLAG_SQL = f"""
SELECT id, user_id, create_time, if_first_order FROM ({FLAGGED_ORDERS_SQL})
"""

NEW_BUYERS_BY_DAY_SQL = f"""
SELECT create_date AS dt, count(*) FILTER (WHERE if_first_order = '1')::BIGINT AS new_buyers,
       count(*)::BIGINT AS orders
FROM ({FLAGGED_ORDERS_SQL}) WHERE create_date IS NOT NULL GROUP BY create_date
"""

ORDER_PRIOR_BUYER_LOOKUP_SQL = f"""
WITH o AS (SELECT *, CASE WHEN create_time IS NOT NULL THEN substr(create_text, 1, 10) END AS d
           FROM ({ORDERS_SQL}))
SELECT id, user_id,
       CASE WHEN EXISTS (SELECT 1 FROM o p WHERE p.user_id = o.user_id AND p.d < '{DEFAULT_DAY}')
            THEN '0' ELSE '1' END AS if_first_order
FROM o WHERE d = '{DEFAULT_DAY}'
"""

# Distinct dimension changes (identical bodies once, at their smallest offset).
DIMENSION_CHANGES_SQL = f"""
SELECT tab, id, body, min(msg_offset) AS msg_offset, any_value(op) AS op, any_value(ts) AS ts,
       any_value(row) AS row
FROM (
  SELECT msg_offset, body, json_extract_string(v, '$.table') AS tab,
         json_extract_string(v, '$.type') AS op, {_sql_int('$.ts')} AS ts,
         {_sql_int('$.data.id')} AS id, json_extract(v, '$.data')::VARCHAR AS row
  FROM (SELECT msg_offset, body,
               CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS v
        FROM (SELECT msg_offset, body FROM dim_bootstrap UNION ALL SELECT msg_offset, body FROM maxwell_log))
  WHERE json_type(v, '$.data') = 'OBJECT')
WHERE tab IN ('base_province', 'user_info', 'sku_info', 'spu_info', 'base_trademark', 'base_category3')
  AND op IN ('insert', 'update', 'delete', 'bootstrap-insert') AND id IS NOT NULL
GROUP BY tab, id, body
"""

DIMENSION_STATE_SQL = f"""
SELECT tab, id, op, ts, row FROM ({DIMENSION_CHANGES_SQL})
QUALIFY row_number() OVER (PARTITION BY tab, id ORDER BY ts DESC NULLS LAST, msg_offset DESC) = 1
  AND op <> 'delete'
"""

ORDER_PROVINCE_ENRICH_SQL = f"""
WITH p AS (SELECT id AS pid, json_extract_string(row, '$.name') AS province_name,
                  json_extract_string(row, '$.area_code') AS province_area_code,
                  json_extract_string(row, '$.iso_3166_2') AS province_3166_2_code
           FROM ({DIMENSION_STATE_SQL}) WHERE tab = 'base_province')
SELECT o.id, o.province_id, p.province_name, p.province_area_code, p.province_3166_2_code
FROM ({ORDERS_SQL}) o LEFT JOIN p ON p.pid = o.province_id
"""


def _sql_age_band(birthday: str, on_date: str) -> str:
    age = (f"(CASE WHEN regexp_full_match({birthday}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
           f"THEN date_sub('year', try_strptime({birthday}, '%Y-%m-%d')::DATE, {on_date}) END)")
    return (f"(CASE WHEN {age} IS NULL THEN NULL WHEN {age} >= 30 THEN '30+' "
            f"WHEN {age} >= 20 THEN '20-29' ELSE '<20' END)")


ORDER_USER_ENRICH_SQL = f"""
WITH u AS (SELECT id AS uid, json_extract_string(row, '$.gender') AS gender,
                  json_extract_string(row, '$.birthday') AS birthday
           FROM ({DIMENSION_STATE_SQL}) WHERE tab = 'user_info'),
o AS (SELECT *, CASE WHEN create_time IS NOT NULL THEN substr(create_text, 1, 10) END AS d FROM ({ORDERS_SQL}))
SELECT o.id, o.user_id, u.gender AS user_gender,
       {_sql_age_band('u.birthday', 'CAST(o.d AS DATE)')} AS user_age_group
FROM o LEFT JOIN u ON u.uid = o.user_id
"""


def _sql_as_of(facts: str, fact_key: str, tab: str, fields: dict[str, str], alias: str) -> str:
    """Left join of each fact (with ``rid`` and ``env_ts``) to the dimension row
    version valid at its envelope time."""
    cols = ", ".join(f"CASE WHEN c.op <> 'delete' THEN json_extract_string(c.row, '{p}') END AS {n}"
                     for n, p in fields.items())
    outs = ", ".join(f"{alias}.{n}" for n in fields)
    return f"""
SELECT f.*, {outs} FROM ({facts}) f LEFT JOIN (
  SELECT f2.rid, {cols}
  FROM ({facts}) f2 JOIN ({DIMENSION_CHANGES_SQL}) c
    ON c.tab = '{tab}' AND c.id = f2.{fact_key} AND c.ts <= f2.env_ts
  QUALIFY row_number() OVER (PARTITION BY f2.rid ORDER BY c.ts DESC, c.msg_offset DESC) = 1
) {alias} ON {alias}.rid = f.rid
"""


_ORDERS_WITH_RID = f"SELECT *, id AS rid FROM ({FLAGGED_ORDERS_SQL})"
_ORDERS_P = _sql_as_of(_ORDERS_WITH_RID, "province_id", "base_province",
                       {"province_name": "$.name", "province_area_code": "$.area_code",
                        "province_3166_2_code": "$.iso_3166_2"}, "p")
_ORDERS_PU = _sql_as_of(_ORDERS_P, "user_id", "user_info",
                        {"user_gender": "$.gender", "u_birthday": "$.birthday"}, "u")

ENRICHED_ORDERS_SQL = f"""
SELECT *, {_sql_age_band('u_birthday', 'CAST(create_date AS DATE)')} AS user_age_group
FROM ({_ORDERS_PU})
"""

ORDER_INFO_ENRICH_SQL = f"""
SELECT id, user_id, province_id, create_time, create_date, create_hour, final_total_amount,
       benefit_reduce_amount, original_total_amount, feight_fee, if_first_order, province_name,
       province_area_code, province_3166_2_code, user_age_group, user_gender
FROM ({ENRICHED_ORDERS_SQL})
"""

_LINES_WITH_RID = f"SELECT *, id AS rid FROM ({LINES_SQL})"
_LINES_S = _sql_as_of(_LINES_WITH_RID, "sku_id", "sku_info",
                      {"spu_id_t": "$.spu_id", "tm_id_t": "$.tm_id",
                       "category3_id_t": "$.category3_id"}, "s")
_LINES_S_TYPED = f"""
SELECT *, TRY_CAST(spu_id_t AS BIGINT) AS spu_id, TRY_CAST(tm_id_t AS BIGINT) AS tm_id,
       TRY_CAST(category3_id_t AS BIGINT) AS category3_id FROM ({_LINES_S})"""
_LINES_SP = _sql_as_of(_LINES_S_TYPED, "spu_id", "spu_info", {"spu_name": "$.spu_name"}, "sp")
_LINES_SPT = _sql_as_of(_LINES_SP, "tm_id", "base_trademark", {"tm_name": "$.tm_name"}, "t")
ENRICHED_LINES_SQL = _sql_as_of(_LINES_SPT, "category3_id", "base_category3",
                                {"category3_name": "$.name"}, "c3")

ORDER_DETAIL_ENRICH_SQL = f"""
SELECT id, order_id, sku_id, order_price, sku_num, sku_name, create_time, spu_id, tm_id,
       category3_id, spu_name, tm_name, category3_name
FROM ({ENRICHED_LINES_SQL})
"""

_PAIRS_SQL = f"""
SELECT o.id AS order_id, l.id AS order_detail_id, o.create_time AS order_create_time,
       l.create_time AS line_create_time, l.sku_id, l.sku_num
FROM ({ORDERS_SQL}) o JOIN ({LINES_SQL}) l ON l.order_id = o.id
"""

ORDER_DETAIL_EQUI_JOIN_SQL = _PAIRS_SQL

ORDER_WIDE_WINDOW_JOIN_SQL = f"""
SELECT order_id, order_detail_id, order_create_time, line_create_time FROM ({_PAIRS_SQL})
WHERE abs(epoch_us(line_create_time) - epoch_us(order_create_time)) <= {int(WINDOW_JOIN_REACH_S * 1e6)}
"""

ORDER_WIDE_BUFFERED_JOIN_SQL = f"""
SELECT order_id, order_detail_id, order_create_time, line_create_time FROM ({_PAIRS_SQL})
WHERE abs(epoch_us(line_create_time) - epoch_us(order_create_time)) <= {int(BUFFERED_JOIN_REACH_S * 1e6)}
"""

ORDER_DETAIL_FULL_OUTER_SQL = f"""
SELECT coalesce(o.id, l.order_id) AS order_id, l.id AS order_detail_id,
       CASE WHEN o.id IS NOT NULL AND l.id IS NOT NULL THEN 'matched'
            WHEN o.id IS NULL THEN 'line_only' ELSE 'order_only' END AS kind
FROM ({ORDERS_SQL}) o FULL OUTER JOIN ({LINES_SQL}) l ON l.order_id = o.id
"""

SLIDING_ROW_WINDOW_SQL = f"""
SELECT make_timestamp((s + k) * 5000000) AS window_start,
       make_timestamp((s + k) * 5000000 + 15000000) AS window_end, id
FROM (SELECT id, floor(epoch_us(create_time) / 5000000)::BIGINT - 2 AS s FROM ({ORDERS_SQL})
      WHERE create_time IS NOT NULL) o, range(3) t(k)
"""


def _sql_allocation(pairs: str) -> str:
    """Payment allocation over ``pairs`` (order_id, order_detail_id, sku_price,
    sku_num, final_total_amount, original_total_amount), in integer cents."""
    return f"""
WITH w AS (
  SELECT *, (sku_price * sku_num * 100)::HUGEINT AS line_c, (final_total_amount * 100)::HUGEINT AS paid_c,
         (original_total_amount * 100)::HUGEINT AS orig_c
  FROM ({pairs})),
s AS (
  SELECT *, CASE WHEN orig_c <> 0 THEN
              CASE WHEN paid_c * line_c >= 0 THEN (2 * paid_c * line_c + orig_c) // (2 * orig_c)
                   ELSE -((2 * (-paid_c * line_c) + orig_c) // (2 * orig_c)) END END AS share_c,
         sum(line_c) OVER (PARTITION BY order_id ORDER BY order_detail_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
         row_number() OVER (PARTITION BY order_id ORDER BY order_detail_id) AS rn
  FROM w),
t AS (
  SELECT *, sum(share_c) OVER (PARTITION BY order_id ORDER BY order_detail_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier,
         sum(CASE WHEN running = orig_c THEN 1 ELSE 0 END) OVER (
             PARTITION BY order_id ORDER BY order_detail_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hits
  FROM s)
SELECT * EXCLUDE (line_c, paid_c, orig_c, share_c, running, rn, earlier, hits),
       (CASE WHEN orig_c = 0 THEN CASE WHEN rn = 1 THEN paid_c ELSE 0 END
             WHEN running = orig_c AND hits = 1 THEN paid_c - coalesce(earlier, 0)
             ELSE share_c END / 100)::DECIMAL(18,2) AS final_detail_amount
FROM t
"""


PAYMENT_ALLOCATION_SQL = f"""
SELECT order_id, order_detail_id, final_detail_amount FROM ({_sql_allocation(f'''
  SELECT o.id AS order_id, l.id AS order_detail_id, l.order_price AS sku_price, l.sku_num,
         o.final_total_amount, o.original_total_amount
  FROM ({ORDERS_SQL}) o JOIN ({LINES_SQL}) l ON l.order_id = o.id''')})
"""


def _sql_wide(reach_us: int | None) -> str:
    cond = "" if reach_us is None else (
        f" AND abs(epoch_us(l.create_time) - epoch_us(o.create_time)) <= {reach_us}")
    pairs = f"""
  SELECT l.id AS order_detail_id, l.order_id, o.order_status, o.create_time, o.user_id, l.sku_id,
         l.order_price AS sku_price, l.sku_num, l.sku_name, o.benefit_reduce_amount,
         o.original_total_amount, o.feight_fee, o.final_total_amount, o.if_first_order,
         o.province_name, o.province_area_code, o.user_age_group, o.user_gender,
         o.create_date AS dt, l.spu_id, l.tm_id, l.category3_id, l.spu_name, l.tm_name,
         l.category3_name
  FROM ({ENRICHED_ORDERS_SQL}) o JOIN ({ENRICHED_LINES_SQL}) l ON l.order_id = o.id{cond}"""
    return f"""
SELECT order_detail_id, order_id, order_status, create_time, user_id, sku_id, sku_price, sku_num,
       sku_name, benefit_reduce_amount, original_total_amount, feight_fee, final_total_amount,
       final_detail_amount, if_first_order, province_name, province_area_code, user_age_group,
       user_gender, dt, spu_id, tm_id, category3_id, spu_name, tm_name, category3_name
FROM ({_sql_allocation(pairs)})
"""


ORDER_WIDE_BACKFILL_SQL = _sql_wide(None)
ORDER_WIDE_BUILD_SQL = _sql_wide(int(WINDOW_JOIN_REACH_S * 1e6))

ORDER_AMOUNT_TOTAL_SQL = f"""
SELECT '{DEFAULT_DAY}' AS dt, coalesce(sum(final_detail_amount), 0)::DECIMAL(18,2) AS sum_amount
FROM ({ORDER_WIDE_BUILD_SQL}) WHERE dt = '{DEFAULT_DAY}'
"""

ORDER_AMOUNT_BY_HOUR_SQL = f"""
SELECT hour(create_time)::INTEGER AS hrm, sum(final_detail_amount)::DECIMAL(18,2) AS am
FROM ({ORDER_WIDE_BUILD_SQL}) WHERE dt = '{DEFAULT_DAY}' GROUP BY 1
"""

ORDER_AMOUNT_BY_PROVINCE_DAY_SQL = f"""
SELECT dt, province_name, sum(final_detail_amount)::DECIMAL(18,2) AS amount,
       count(DISTINCT order_id)::BIGINT AS orders
FROM ({ORDER_WIDE_BUILD_SQL}) GROUP BY dt, province_name
"""

ORDER_AMOUNT_BY_CATEGORY_DAY_SQL = f"""
SELECT dt, category3_id, max(category3_name) AS category3_name,
       coalesce(sum(final_detail_amount), 0)::DECIMAL(18,2) AS amount,
       coalesce(sum(sku_num), 0)::BIGINT AS units, count(*)::BIGINT AS lines
FROM ({ORDER_WIDE_BUILD_SQL}) GROUP BY dt, category3_id
"""

ORDER_AMOUNT_BY_AGE_GENDER_SQL = f"""
SELECT dt, user_age_group, user_gender, coalesce(sum(final_detail_amount), 0)::DECIMAL(18,2) AS amount,
       count(DISTINCT order_id)::BIGINT AS orders
FROM ({ORDER_WIDE_BUILD_SQL}) GROUP BY dt, user_age_group, user_gender
"""

JOIN_PAIR_DEDUP_SQL = f"""
WITH oc AS (SELECT id, count(*) AS n FROM (SELECT {_sql_int('$.data.id')} AS id FROM ({_sql_inserts('order_info')})) WHERE id IS NOT NULL GROUP BY id),
lc AS (SELECT id, count(*) AS n FROM (SELECT {_sql_int('$.data.id')} AS id FROM ({_sql_inserts('order_detail')})) WHERE id IS NOT NULL GROUP BY id)
SELECT p.order_id, p.order_detail_id, (oc.n * lc.n)::BIGINT AS raw_pairs
FROM ({ORDER_WIDE_WINDOW_JOIN_SQL}) p JOIN oc ON oc.id = p.order_id JOIN lc ON lc.id = p.order_detail_id
"""

MAXWELL_CDC_ROUTE_SQL = f"""
SELECT msg_offset, 'ODS_' || upper(tab) AS topic, op, ts, data FROM (
  SELECT msg_offset, json_extract_string(v, '$.table') AS tab, json_extract_string(v, '$.type') AS op,
         {_sql_int('$.ts')} AS ts, json_extract(v, '$.data')::VARCHAR AS data, json_type(v, '$.data') AS kind
  FROM (SELECT msg_offset,
               CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS v
        FROM maxwell_log)
  WHERE v IS NOT NULL)
WHERE kind = 'OBJECT' AND length(data) > 3
  AND ((tab IN ('order_info', 'order_detail') AND op = 'insert')
       OR tab IN ('base_province', 'user_info', 'sku_info', 'spu_info', 'base_trademark', 'base_category3'))
"""

CANAL_CDC_ROUTE_SQL = """
SELECT msg_offset, (pos - 1)::INTEGER AS pos, 'ODS_' || upper(tab) AS topic, elem::VARCHAR AS data FROM (
  SELECT msg_offset, json_extract_string(v, '$.table') AS tab,
         unnest(json_extract(v, '$.data[*]')) AS elem,
         generate_subscripts(json_extract(v, '$.data[*]'), 1) AS pos
  FROM (SELECT msg_offset,
               CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS v
        FROM canal_log)
  WHERE json_extract_string(v, '$.type') = 'INSERT'
    AND json_extract_string(v, '$.table') IN ('order_info', 'order_detail')
    AND coalesce(json_extract(v, '$.isDdl')::VARCHAR, 'false') <> 'true'
    AND json_type(v, '$.data') = 'ARRAY')
"""

DIMENSION_UPSERT_SQL = DIMENSION_STATE_SQL


def order_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Order and line insert messages without a usable integer id (quarantine)."""
    raw = _maxwell(spark, folder)
    return (O.order_quarantine(raw).withColumn("tab", F.lit("order_info"))
            .unionByName(O.line_quarantine(raw).withColumn("tab", F.lit("order_detail"))))


def order_status_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Latest status of every captured order from its insert and update changes.

    ``(id, order_status, status_ts, changes)``: the status of the change with
    the largest ``(envelope ts, msg_offset)``, its time, and how many distinct
    ``(time, status)`` changes the order had (redelivered copies count once).
    Partial aggregation per task keeps a busy order cheap.
    """
    from martflow.functions import json as J
    from martflow.sources.cdc import parse_single_row_envelope

    p = parse_single_row_envelope(_maxwell(spark, folder))
    changes = p.where(F.col("ok") & (F.col("tab") == "order_info")
                      & F.col("op").isin("insert", "update")
                      & F.col("data_kind").startswith("OBJECT")).select(
        "msg_offset", "ts", J.integer(F.col("data"), "$.id").alias("id"),
        J.field(F.col("data"), "$.order_status").alias("order_status"))
    latest = F.max_by(F.struct("order_status", "ts"), F.struct("ts", "msg_offset"))
    return (changes.where(F.col("id").isNotNull()).groupBy("id")
            .agg(latest.alias("l"), F.count_distinct("ts", "order_status").alias("changes"))
            .select("id", "l.order_status", F.col("l.ts").alias("status_ts"), "changes"))


ORDER_STATUS_LATEST_SQL = f"""
SELECT id, arg_max(order_status, [coalesce(ts, -1), msg_offset]) AS order_status,
       arg_max(ts, [coalesce(ts, -1), msg_offset]) AS status_ts,
       count(DISTINCT (ts, order_status))::BIGINT AS changes
FROM (
  SELECT msg_offset, {_sql_int('$.ts')} AS ts, {_sql_int('$.data.id')} AS id,
         json_extract_string(v, '$.data.order_status') AS order_status
  FROM (SELECT msg_offset,
               CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS v
        FROM maxwell_log)
  WHERE json_extract_string(v, '$.table') = 'order_info'
    AND json_extract_string(v, '$.type') IN ('insert', 'update')
    AND json_type(v, '$.data') = 'OBJECT')
WHERE id IS NOT NULL
GROUP BY id
"""


# Each fact row is reduced to its fields with numbers (JSON numbers or numeric
# text) normalised as decimals and JSON nulls dropped; an identity is "same" when
# both feeds have it and all its rows reduce to one text.
CDC_FEED_RECONCILE_SQL = f"""
WITH s AS (
  SELECT 'single' AS feed, msg_offset * 100000 AS row_id, lower(substr(topic, 5)) AS tab, data
  FROM ({MAXWELL_CDC_ROUTE_SQL}) WHERE topic IN ('ODS_ORDER_INFO', 'ODS_ORDER_DETAIL')
  UNION ALL
  SELECT 'batched', msg_offset * 100000 + pos + 1, lower(substr(topic, 5)), data
  FROM ({CANAL_CDC_ROUTE_SQL})),
r AS (
  SELECT *, CASE WHEN json_type(data::JSON, '$.id') IN ('UBIGINT', 'BIGINT')
                 THEN TRY_CAST(json_extract(data::JSON, '$.id')::VARCHAR AS BIGINT)
                 WHEN json_type(data::JSON, '$.id') = 'VARCHAR'
                      AND regexp_full_match(json_extract_string(data::JSON, '$.id'), '[0-9]+')
                 THEN TRY_CAST(json_extract_string(data::JSON, '$.id') AS BIGINT) END AS id
  FROM s),
kv AS (
  SELECT feed, row_id, k, json_extract_string(data::JSON, '$."' || k || '"') AS v
  FROM r, unnest(json_keys(data::JSON)) t(k) WHERE r.id IS NOT NULL),
c AS (
  SELECT feed, row_id,
         string_agg(k || '=' || CASE WHEN k IN ({", ".join(f"'{f}'" for f in C.NUMBER_FIELDS)}) AND regexp_full_match(v, '-?[0-9]+(\\.[0-9]+)?')
                                          AND TRY_CAST(v AS DECIMAL(38,10)) IS NOT NULL
                                     THEN rtrim(rtrim(CAST(CAST(v AS DECIMAL(38,10)) AS VARCHAR), '0'), '.')
                                     ELSE v END, chr(1) ORDER BY k) AS h
  FROM kv WHERE v IS NOT NULL GROUP BY feed, row_id)
SELECT r.tab, r.id, count(*) FILTER (WHERE r.feed = 'single')::BIGINT AS maxwell_copies,
       count(*) FILTER (WHERE r.feed = 'batched')::BIGINT AS canal_copies,
       count(*) FILTER (WHERE r.feed = 'single') > 0 AND count(*) FILTER (WHERE r.feed = 'batched') > 0
         AND count(DISTINCT coalesce(c.h, '')) = 1 AS same
FROM r LEFT JOIN c ON c.feed = r.feed AND c.row_id = r.row_id
WHERE r.id IS NOT NULL
GROUP BY r.tab, r.id
"""

ORDER_QUARANTINE_SQL = f"""
SELECT msg_offset, tab FROM (
  SELECT msg_offset, json_extract_string(v, '$.table') AS tab, {_sql_int('$.data.id')} AS id
  FROM (SELECT msg_offset,
               CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS v
        FROM maxwell_log)
  WHERE json_extract_string(v, '$.type') = 'insert' AND json_type(v, '$.data') = 'OBJECT')
WHERE tab IN ('order_info', 'order_detail') AND id IS NULL
"""
