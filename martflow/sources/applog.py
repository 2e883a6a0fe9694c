"""App logs: raw JSON bodies -> the declared log schema.

A body is parsed once into a VARIANT; only the declared fields are lifted out,
so long ``actions``/``displays`` arrays and error texts are never materialised
as columns. Nothing is trimmed or recased.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions import json as J
from martflow.operators.barrier import compute_once

COMMON_FIELDS = ["mid", "uid", "ar", "ch", "vc", "os", "md", "ba"]

PARSED_COLUMNS = ["msg_offset", *COMMON_FIELDS, "ts", "is_start", "page_id", "ok"]


def parse_app_log(raw: DataFrame, keep: tuple[str, ...] = ("msg_offset",),
                  more: dict[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """One row per raw log with ``mid, uid, ar, ch, vc, os, md, ba, ts, is_start,
    page_id, ok`` (plus the ``keep`` columns, and ``more`` ones taken from the parsed body).

    ``ok`` is true when the body is a JSON object with a non-empty ``common.mid``
    and an integral ``ts``; every parsed column is null for non-object bodies.
    ``is_start`` is true when ``start`` is present, not JSON null and not ``""``.
    """
    v = J.json_object(F.col("body"))
    staged = raw.select(*keep, v.alias("_v"))
    start = J.field(F.col("_v"), "$.start")
    cols: list[Column] = [F.col(k) for k in keep]
    cols += [J.field(F.col("_v"), f"$.common.{name}").alias(name) for name in COMMON_FIELDS]
    cols += [
        J.integer(F.col("_v"), "$.ts").alias("ts"),
        F.when(F.col("_v").isNotNull(), start.isNotNull() & (start != "")).alias("is_start"),
        J.field(F.col("_v"), "$.page.page_id").alias("page_id"),
        *[take(F.col("_v")).alias(name) for name, take in (more or {}).items()],
    ]
    # A device id is text; a number or an object in its place names no device.
    device = J.field_kind(F.col("_v"), "$.common.mid") == "STRING"
    parsed = staged.select(*cols, device.alias("_device"))
    ok = F.coalesce(F.col("_device") & (F.length("mid") > 0) & F.col("ts").isNotNull(), F.lit(False))
    return compute_once(parsed.withColumn("ok", ok).drop("_device"))


def is_json_object(body: Column) -> Column:
    """True when the body parses as a JSON object."""
    return J.json_object(body).isNotNull()


def launch_logs(raw: DataFrame, keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """Usable launch logs: ok rows with a start section."""
    return parse_app_log(raw, keep).where(F.col("ok") & F.col("is_start"))
