"""Change-data-capture routing, dimension state and cross-format reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions import json as J
from martflow.operators.joins import version_intervals
from martflow.sources.cdc import parse_batched_envelope, parse_single_row_envelope

FACT_TABLES = ["order_info", "order_detail"]
DIMENSION_TABLES = ["base_province", "user_info", "sku_info", "spu_info",
                    "base_trademark", "base_category3"]
DIMENSION_OPS = ["insert", "update", "delete", "bootstrap-insert"]
TOPIC_PREFIX = "ODS_"


def topic_of(tab_col):
    return F.concat(F.lit(TOPIC_PREFIX), F.upper(tab_col))


def route_single_row_feed(raw: DataFrame) -> DataFrame:
    """``(msg_offset, ok, topic, op, ts, data, body)`` for every message.

    Kept (``topic`` not null): fact-table messages of type exactly ``insert`` and
    every change of the six dimension tables, provided ``data`` is a non-empty
    JSON object. ``ok`` false marks bodies that are not JSON objects; only these
    keep their ``body``.
    """
    p = parse_single_row_envelope(raw, keep=("msg_offset", "body"))
    data_json = F.to_json(F.col("data"))
    kept = (F.col("ok") & F.col("data_kind").startswith("OBJECT") & (F.length(data_json) > 3)
            & ((F.col("tab").isin(FACT_TABLES) & (F.col("op") == "insert"))
               | F.col("tab").isin(DIMENSION_TABLES)))
    return p.select("msg_offset", "ok",
                    F.when(kept, topic_of(F.col("tab"))).alias("topic"),
                    "op", "ts", data_json.alias("data"), F.when(~F.col("ok"), F.col("body")).alias("body"))


def route_batched_feed(raw: DataFrame) -> DataFrame:
    """``(msg_offset, ok, pos, topic, data, body)``: one row per element of ``data`` of
    each fact-table ``INSERT`` message (DDL and empty arrays give none); bodies
    that are not JSON objects appear once with ``ok`` false, null ``pos`` and their ``body``."""
    p = parse_batched_envelope(raw, keep=("msg_offset", "body"))
    kept = (F.col("tab").isin(FACT_TABLES) & (F.col("op") == "INSERT")
            & ~F.coalesce(F.col("is_ddl"), F.lit(False)) & (F.size("rows") > 0))
    # A body without rows to give still stands once, if it did not parse.
    rows = F.when(F.col("ok") & kept, F.col("rows")).when(~F.col("ok"), F.array(F.lit(None).cast("variant")))
    routed = p.select("msg_offset", "ok", "tab", "body", F.posexplode(rows).alias("pos", "row"))
    ok = F.col("ok")
    return routed.select("msg_offset", "ok", F.when(ok, F.col("pos")).cast("int").alias("pos"),
                         F.when(ok, topic_of(F.col("tab"))).alias("topic"), F.to_json("row").alias("data"),
                         F.when(~ok, F.col("body")).alias("body"))


def change_rows(raw: DataFrame) -> DataFrame:
    """Dimension change messages of one feed, before collapsing copies."""
    p = parse_single_row_envelope(raw, keep=("msg_offset", "body"))
    return (p.where(F.col("ok") & F.col("tab").isin(DIMENSION_TABLES)
                    & F.col("op").isin(DIMENSION_OPS) & F.col("data_kind").startswith("OBJECT"))
            .select(F.sha2(F.col("body"), 256).alias("body_key"), "msg_offset", "tab", "op", "ts",
                    J.integer(F.col("data"), "$.id").alias("id"), F.to_json("data").alias("row"))
            .where(F.col("id").isNotNull()))


def dimension_changes(*raw_feeds: DataFrame) -> DataFrame:
    """``(tab, id, body_key, msg_offset, op, ts, row)``: one row per distinct
    change body of the six dimensions, placed at the smallest offset of its copies."""
    allc = change_rows(raw_feeds[0])
    for raw in raw_feeds[1:]:
        allc = allc.unionByName(change_rows(raw))
    return distinct_changes(allc)


def distinct_changes(changes: DataFrame) -> DataFrame:
    """Identical bodies are one change, placed at the smallest offset of their
    copies (bodies are compared through their SHA-256 key, so the shuffle
    carries a fixed-size key instead of the body text)."""
    return (changes.groupBy("tab", "id", "body_key")
            .agg(F.min("msg_offset").alias("msg_offset"), F.any_value("op").alias("op"),
                 F.any_value("ts").alias("ts"), F.any_value("row").alias("row")))


def dimension_state(changes: DataFrame) -> DataFrame:
    """``(tab, id, op, ts, row)``: per key the latest change by ``(ts, msg_offset)``;
    a key whose latest change is a delete is absent."""
    latest = F.max_by(F.struct("op", "ts", "row"), F.struct("ts", "msg_offset"))
    return (changes.groupBy("tab", "id").agg(latest.alias("l"))
            .select("tab", "id", "l.op", "l.ts", "l.row")
            .where(F.col("op") != "delete"))


def dimension_versions(changes: DataFrame) -> DataFrame:
    """Validity intervals of every dimension row version (``deleted`` marks deletes)."""
    v = version_intervals(changes, ["tab", "id"], ["ts", "msg_offset"])
    return v.withColumn("deleted", F.col("op") == "delete")


def dimension_history(changes: DataFrame) -> DataFrame:
    """``(tab, id, valid_from, valid_to, name, row)``: one row per version of a dimension row.

    A version holds until the key's next change, a delete included; of several changes at
    one time only the last counts.
    """
    row = F.try_parse_json(F.col("row"))
    own_name = {"sku_info": "sku_name", "spu_info": "spu_name", "base_trademark": "tm_name"}
    name = J.field(row, "$.name")
    for tab, field in own_name.items():
        name = F.when(F.col("tab") == tab, J.field(row, f"$.{field}")).otherwise(name)
    held = F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to"))
    return (dimension_versions(changes).where(~F.col("deleted") & held)
            .select("tab", "id", "valid_from", "valid_to", name.alias("name"), "row"))


# Declared attributes of each dimension: (output column, JSON path, type).
DIMENSION_ATTRIBUTES = {
    "base_province": [("name", "$.name", "string"), ("area_code", "$.area_code", "string"),
                      ("iso_code", "$.iso_code", "string"),
                      ("iso_3166_2", "$.iso_3166_2", "string"),
                      ("region_id", "$.region_id", "string")],
    "user_info": [("birthday", "$.birthday", "string"), ("gender", "$.gender", "string")],
    "sku_info": [("spu_id", "$.spu_id", "bigint"), ("tm_id", "$.tm_id", "bigint"),
                 ("category3_id", "$.category3_id", "bigint")],
    "spu_info": [("spu_name", "$.spu_name", "string")],
    "base_trademark": [("tm_name", "$.tm_name", "string")],
    "base_category3": [("name", "$.name", "string")],
}


def dimension_table(rows: DataFrame, tab: str) -> DataFrame:
    """Typed columns of one dimension from state or version rows (``row`` JSON)."""
    v = F.try_parse_json(F.col("row"))
    cols = []
    for name, path, type_ in DIMENSION_ATTRIBUTES[tab]:
        cols.append((J.integer(v, path) if type_ == "bigint" else J.field(v, path, type_)).alias(name))
    extra = [c for c in rows.columns if c not in ("tab", "row")]
    return rows.where(F.col("tab") == tab).select(*extra, *cols)


# Whole numbers and amounts of the fact tables; all other fields are text.
NUMBER_FIELDS = ["id", "user_id", "province_id", "parent_order_id", "order_id", "sku_id", "sku_num", "source_id",
                 "final_total_amount", "original_total_amount", "benefit_reduce_amount", "feight_fee", "order_price"]


def canonical_fields(data_json) -> "F.Column":
    """Canonical text of a row for cross-format comparison: number fields (JSON or
    numeric strings) as normalised decimals, other values as text, JSON nulls
    dropped, keys sorted."""
    m = F.try_variant_get(F.try_parse_json(data_json), "$", "map<string,string>")
    m = F.map_filter(m, lambda k, val: val.isNotNull())

    def canon(k, val):
        num = val.try_cast("decimal(38,10)")
        norm = F.regexp_replace(F.regexp_replace(num.cast("string"), r"(\.[0-9]*?)0+$", "$1"),
                                r"\.$", "")
        return F.when(k.isin(NUMBER_FIELDS) & val.rlike(r"^-?[0-9]+(\.[0-9]+)?$") & num.isNotNull(), norm).otherwise(val)

    m = F.transform_values(m, canon)
    return F.to_json(F.array_sort(F.map_entries(m)))


def reconcile_fact_feeds(single_rows: DataFrame, batched_rows: DataFrame) -> DataFrame:
    """``(tab, id, maxwell_copies, canal_copies, same)`` per fact row identity.

    Inputs are the kept fact rows of the two routers as ``(topic, data)``. Each
    row is reduced to a canonical text; a key is ``same`` when both feeds have
    it and exactly one distinct canonical row exists across them.
    """
    def prep(df: DataFrame, feed: str) -> DataFrame:
        facts = df.where(F.col("topic").isin([f"{TOPIC_PREFIX}{t.upper()}" for t in FACT_TABLES]))
        v = F.try_parse_json(F.col("data"))
        return facts.select(
            F.lower(F.substring(F.col("topic"), len(TOPIC_PREFIX) + 1, 100)).alias("tab"),
            J.integer(v, "$.id").alias("id"),
            F.lit(feed).alias("feed"),
            canonical_fields(F.col("data")).alias("h"))

    both = prep(single_rows, "single").unionByName(prep(batched_rows, "batched"))
    return (both.where(F.col("id").isNotNull()).groupBy("tab", "id").agg(
        F.count_if(F.col("feed") == "single").alias("maxwell_copies"),
        F.count_if(F.col("feed") == "batched").alias("canal_copies"),
        F.count_distinct("h").alias("_variants"))
        .select("tab", "id", "maxwell_copies", "canal_copies",
                ((F.col("maxwell_copies") > 0) & (F.col("canal_copies") > 0)
                 & (F.col("_variants") == 1)).alias("same")))
