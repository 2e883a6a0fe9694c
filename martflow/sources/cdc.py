"""Database change feeds in their two envelope formats.

* one-change-per-message envelopes: ``{database, table, type (lower case), ts
  (epoch s), data: {row}, old?}``; also used by the dimension initial load;
* batched envelopes: ``{data: [rows], table, type (upper case), isDdl, es, ts
  (epoch ms), ...}`` whose row values are all JSON strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions import json as J
from martflow.operators.barrier import compute_once


def parse_single_row_envelope(raw: DataFrame, keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """``keep + (ok, tab, op, ts, data_kind, data)``.

    ``ok`` is false when the body is not a JSON object (quarantine); ``data`` is
    the row as a VARIANT and ``data_kind`` its JSON type.
    """
    v = J.json_object(F.col("body"))
    staged = raw.select(*keep, v.alias("_v"))
    return compute_once(staged.select(
        *keep,
        F.col("_v").isNotNull().alias("ok"),
        J.field(F.col("_v"), "$.table").alias("tab"),
        J.field(F.col("_v"), "$.type").alias("op"),
        J.integer(F.col("_v"), "$.ts").alias("ts"),
        J.field_kind(F.col("_v"), "$.data").alias("data_kind"),
        F.try_variant_get(F.col("_v"), "$.data", "variant").alias("data"),
    ))


def parse_batched_envelope(raw: DataFrame, keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """``keep + (ok, tab, op, is_ddl, ts, rows)`` with ``rows`` an array of VARIANT rows."""
    v = J.json_object(F.col("body"))
    staged = raw.select(*keep, v.alias("_v"))
    return compute_once(staged.select(
        *keep,
        F.col("_v").isNotNull().alias("ok"),
        J.field(F.col("_v"), "$.table").alias("tab"),
        J.field(F.col("_v"), "$.type").alias("op"),
        J.field(F.col("_v"), "$.isDdl", "boolean").alias("is_ddl"),
        J.integer(F.col("_v"), "$.ts").alias("ts"),
        F.try_variant_get(F.col("_v"), "$.data", "array<variant>").alias("rows"),
    ))
