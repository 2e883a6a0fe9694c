"""Orders and order lines: typing, date parts, first-order flags and enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions import clock
from martflow.functions import json as J
from martflow.operators.cdc import dimension_table
from martflow.operators.joins import as_of_join, small_dimensions
from martflow.sources.cdc import parse_single_row_envelope

ORDER_MONEY = ["final_total_amount", "benefit_reduce_amount", "original_total_amount",
               "feight_fee"]
ORDER_COLUMNS = ["id", "province_id", "order_status", "user_id", *ORDER_MONEY,
                 "expire_time", "create_time", "operate_time"]
LINE_COLUMNS = ["id", "order_id", "sku_id", "order_price", "sku_num", "sku_name", "create_time"]

# Age bands (lower bound in whole years, label), applied in ascending order.
DEFAULT_AGE_BANDS = [(0, "<20"), (20, "20-29"), (30, "30+")]


def _insert_messages(raw: DataFrame, tab: str, keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    # A message whose data is no object has no field, so it gives no id either.
    p = parse_single_row_envelope(raw, keep)
    return p.where(F.col("ok") & (F.col("tab") == tab) & (F.col("op") == "insert"))


def one_per_id(df: DataFrame) -> DataFrame:
    # Copies of a captured row are identical; keep the earliest copy per id.
    first = F.min_by(F.struct(*[c for c in df.columns if c not in ("id",)]), F.col("msg_offset"))
    return df.groupBy("id").agg(first.alias("r")).select("id", "r.*")


def order_messages(raw: DataFrame, keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """Order inserts on the declared schema, one row per message, with the ``keep`` columns,
    ``env_ts`` (the envelope's epoch seconds) and ``create_text`` (wall-clock text).
    ``id`` is null where the message gives no integer."""
    m = _insert_messages(raw, "order_info", keep)
    d = F.col("data")
    typed = m.select(
        *keep, F.col("ts").alias("env_ts"),
        J.integer(d, "$.id").alias("id"),
        J.integer(d, "$.province_id").alias("province_id"),
        J.field(d, "$.order_status").alias("order_status"),
        J.integer(d, "$.user_id").alias("user_id"),
        *[J.money(d, f"$.{c}").alias(c) for c in ORDER_MONEY],
        clock.shop_time(J.field(d, "$.expire_time")).alias("expire_time"),
        J.field(d, "$.create_time").alias("create_text"),
        clock.shop_time(J.field(d, "$.operate_time")).alias("operate_time"))
    return typed.withColumn("create_time", clock.shop_time(F.col("create_text")))


def typed_orders(raw: DataFrame) -> DataFrame:
    """Order inserts with an integer id, one row per id; see :func:`order_messages`."""
    return one_per_id(order_messages(raw).where(F.col("id").isNotNull()))


def order_quarantine(raw: DataFrame) -> DataFrame:
    """Order insert messages without a usable integer id."""
    m = _insert_messages(raw, "order_info")
    return m.where(J.integer(F.col("data"), "$.id").isNull()).select("msg_offset")


def typed_lines(raw: DataFrame) -> DataFrame:
    """Order-line inserts on the declared line schema, one per id, plus ``env_ts``."""
    m = _insert_messages(raw, "order_detail")
    d = F.col("data")
    typed = m.select(
        "msg_offset", F.col("ts").alias("env_ts"),
        J.integer(d, "$.id").alias("id"),
        J.integer(d, "$.order_id").alias("order_id"),
        J.integer(d, "$.sku_id").alias("sku_id"),
        J.money(d, "$.order_price").alias("order_price"),
        J.integer(d, "$.sku_num").alias("sku_num"),
        J.field(d, "$.sku_name").alias("sku_name"),
        clock.shop_time(J.field(d, "$.create_time")).alias("create_time"),
    ).where(F.col("id").isNotNull())
    return one_per_id(typed)


def line_quarantine(raw: DataFrame) -> DataFrame:
    m = _insert_messages(raw, "order_detail")
    return m.where(J.integer(F.col("data"), "$.id").isNull()).select("msg_offset")


def with_time_parts(orders: DataFrame) -> DataFrame:
    """``create_date`` (yyyy-MM-dd) and ``create_hour`` (HH) as written in the
    wall-clock text; null when the time does not parse."""
    ok = F.col("create_time").isNotNull()
    return orders.select(
        "*",
        F.when(ok, F.substring("create_text", 1, 10)).alias("create_date"),
        F.when(ok, F.substring("create_text", 12, 2)).alias("create_hour"))


def first_orders(orders: DataFrame) -> DataFrame:
    """``(user_id, first)``: each customer's smallest ``(create_time, id)``, null times last.

    A minimum combines map-side, so a customer with a large share of all orders is
    never sorted in one task.
    """
    place = F.struct(F.col("create_time").isNull().alias("undated"), F.col("create_time").alias("at"),
                     F.col("id").alias("id"))
    return (orders.where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.min(place).alias("first")))


def first_order_flags(orders: DataFrame, firsts: DataFrame | None = None) -> DataFrame:
    """``if_first_order``: '1' on each customer's first order, '0' elsewhere and for
    orders without a customer. ``firsts`` gives the first orders if others than
    those of ``orders`` count."""
    firsts = first_orders(orders) if firsts is None else firsts
    joined = orders.join(firsts, "user_id", "left")
    flag = F.when(F.col("id") == F.col("first.id"), F.lit("1")).otherwise(F.lit("0"))
    return joined.withColumn("if_first_order", flag).drop("first")


def prior_buyer_flags(orders: DataFrame, day: str) -> DataFrame:
    """``(id, user_id, if_first_order)`` for orders created on ``day``: '0' when
    the user ordered on an earlier day, else '1' (no correction within the day)."""
    dated = with_time_parts(orders)
    earlier = (dated.where(F.col("create_date") < day).where(F.col("user_id").isNotNull())
               .select("user_id").distinct())
    today = dated.where(F.col("create_date") == day)
    flagged = today.join(earlier.withColumn("_seen", F.lit(True)), "user_id", "left")
    return flagged.select("id", "user_id",
                          F.when(F.col("_seen"), F.lit("0")).otherwise(F.lit("1"))
                          .alias("if_first_order"))


def consumed_users(orders: DataFrame) -> DataFrame:
    """``(user_id, if_consumed)``: users with at least one captured order."""
    return (orders.where(F.col("user_id").isNotNull()).select("user_id").distinct()
            .withColumn("if_consumed", F.lit("1")))


def age_band(age, bands=DEFAULT_AGE_BANDS):
    """Label of the band an age lies in; the first band takes everything below the second."""
    (_, first), *rest = sorted(bands)
    band = F.lit(first)
    for lower, label in rest:
        band = F.when(age >= lower, F.lit(label)).otherwise(band)
    return F.when(age.isNotNull(), band)


def whole_years(birthday_text, on_date):
    """Whole years from a ``yyyy-MM-dd`` birthday to a date; null if unparsable.

    Computed from calendar fields (a year is complete on the birthday's month
    and day), so no time zone or month-length rounding is involved.
    """
    b = F.when(birthday_text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
               F.try_to_date(birthday_text, "yyyy-MM-dd"))
    before_birthday = ((F.month(on_date) < F.month(b))
                       | ((F.month(on_date) == F.month(b))
                          & (F.dayofmonth(on_date) < F.dayofmonth(b))))
    return (F.year(on_date) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def province_columns(orders: DataFrame, provinces: DataFrame) -> DataFrame:
    """Left join the current province dimension on ``province_id`` (never on the user)."""
    p = provinces.select(F.col("id").alias("_pid"), F.col("name").alias("province_name"),
                         F.col("area_code").alias("province_area_code"),
                         F.col("iso_3166_2").alias("province_3166_2_code"))
    # The current dimension is an aggregate: once it is computed, its size decides the join.
    return orders.join(p, orders["province_id"] == p["_pid"], "left").drop("_pid")


def user_columns(orders: DataFrame, users: DataFrame, bands=DEFAULT_AGE_BANDS) -> DataFrame:
    """Left join the current customer dimension: gender and age band at order date."""
    u = users.select(F.col("id").alias("_uid"), F.col("gender").alias("user_gender"),
                     F.col("birthday").alias("_birthday"))
    j = orders.join(u, orders["user_id"] == u["_uid"], "left")
    age = whole_years(F.col("_birthday"), F.to_date(F.col("create_date")))
    return j.withColumn("user_age_group", age_band(age, bands)).drop("_uid", "_birthday")


def enrich_orders_as_of(orders: DataFrame, versions: DataFrame,
                        bands=DEFAULT_AGE_BANDS) -> DataFrame:
    """Province and customer attributes as of each order's envelope time.

    ``orders`` needs ``province_id, user_id, env_ts, create_date``; ``versions``
    is the dimension version table.
    """
    prov = dimension_table(versions, "base_province")
    users = dimension_table(versions, "user_info")
    small = small_dimensions(versions)
    o = as_of_join(orders, prov, "province_id", "id", "env_ts", "p_",
                   ["name", "area_code", "iso_3166_2"], broadcast="base_province" in small)
    o = as_of_join(o, users, "user_id", "id", "env_ts", "u_", ["gender", "birthday"],
                   broadcast="user_info" in small)
    age = whole_years(F.col("u_birthday"), F.to_date(F.col("create_date")))
    return (o.withColumnRenamed("p_name", "province_name")
            .withColumnRenamed("p_area_code", "province_area_code")
            .withColumnRenamed("p_iso_3166_2", "province_3166_2_code")
            .withColumnRenamed("u_gender", "user_gender")
            .withColumn("user_age_group", age_band(age, bands))
            .drop("u_birthday"))


def enrich_lines_as_of(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Product ids and names of each line as of its envelope time."""
    sku = dimension_table(versions, "sku_info")
    spu = dimension_table(versions, "spu_info")
    tm = dimension_table(versions, "base_trademark")
    c3 = dimension_table(versions, "base_category3")
    small = small_dimensions(versions)
    x = as_of_join(lines, sku, "sku_id", "id", "env_ts", "",
                   ["spu_id", "tm_id", "category3_id"], broadcast="sku_info" in small)
    x = as_of_join(x, spu, "spu_id", "id", "env_ts", "", ["spu_name"], broadcast="spu_info" in small)
    x = as_of_join(x, tm, "tm_id", "id", "env_ts", "", ["tm_name"], broadcast="base_trademark" in small)
    x = as_of_join(x, c3, "category3_id", "id", "env_ts", "c3_", ["name"], broadcast="base_category3" in small)
    return x.withColumnRenamed("c3_name", "category3_name")


def copies_per_id(raw: DataFrame, tab: str) -> DataFrame:
    """``(id, copies)``: how many insert messages of ``tab`` carry each row id."""
    m = _insert_messages(raw, tab)
    return (m.select(J.integer(F.col("data"), "$.id").alias("id")).where(F.col("id").isNotNull())
            .groupBy("id").agg(F.count(F.lit(1)).alias("copies")))


def order_rows(raw: DataFrame) -> DataFrame:
    """Typed order inserts, one row per message copy (no grouping, so it also
    serves streams); see :func:`typed_orders` for one row per id."""
    m = _insert_messages(raw, "order_info")
    d = F.col("data")
    return m.select(
        "msg_offset", F.col("ts").alias("env_ts"), J.integer(d, "$.id").alias("id"),
        J.integer(d, "$.user_id").alias("user_id"),
        clock.shop_time(J.field(d, "$.create_time")).alias("create_time"),
    ).where(F.col("id").isNotNull())


def line_rows(raw: DataFrame) -> DataFrame:
    """Typed order-line inserts, one row per message copy."""
    m = _insert_messages(raw, "order_detail")
    d = F.col("data")
    return m.select(
        "msg_offset", F.col("ts").alias("env_ts"), J.integer(d, "$.id").alias("id"),
        J.integer(d, "$.order_id").alias("order_id"), J.integer(d, "$.sku_id").alias("sku_id"),
        J.integer(d, "$.sku_num").alias("sku_num"),
        clock.shop_time(J.field(d, "$.create_time")).alias("create_time"),
    ).where(F.col("id").isNotNull())
