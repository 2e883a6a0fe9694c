"""What is known of each customer, which visit led to an order, and forgetting a customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions import json as J
from martflow.operators import scan
from martflow.operators.barrier import compute_once
from martflow.operators.joins import small_side

_CHUNK_MS = 1 << 24  # a busy customer's touches are scanned in ranges of about five hours


def signed_in(uid: Column) -> Column:
    """The customer id of a log's ``uid`` text; null unless it consists of digits."""
    return F.when(uid.rlike(r"^[0-9]+\z"), uid.try_cast("bigint"))


def customer_summary(orders: DataFrame, payments: DataFrame, users: DataFrame, logs: DataFrame) -> DataFrame:
    """One row per customer known from orders, the customer table or signed-in logs.

    ``orders`` has ``(order_id, user_id, create_time, returned_at)``, ``payments`` any number
    of ``(order_id, total_amount)``, ``users`` the ids of the customer table as ``user_id`` and
    ``logs`` ``(user_id, mid, ts)``. Each source comes down to one row per customer before
    they are put together, so none multiplies another's figures.
    """
    paid = payments.where("order_id is not null").groupBy("order_id").agg(F.sum("total_amount").alias("paid"))
    bought = orders.where("user_id is not null").join(paid, "order_id", "left").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count("returned_at").alias("returned_orders"),
        F.min("create_time").alias("first_order_at"), F.max("create_time").alias("last_order_at"), F.sum("paid").alias("paid"))
    devices = logs.where("user_id is not null").groupBy("user_id", "mid").agg(F.max("ts").alias("ts"))
    seen = devices.groupBy("user_id").agg(F.count(F.lit(1)).alias("devices"), F.max("ts").alias("last_seen_ts"))
    known = users.select("user_id", F.lit(True).alias("registered"))
    together = known.unionByName(bought, True).unionByName(seen, True)

    def number(name: str) -> Column:
        return F.coalesce(F.max(name), F.lit(0).cast("long")).alias(name)

    return together.groupBy("user_id").agg(
        F.coalesce(F.max("registered"), F.lit(False)).alias("registered"), number("orders"), number("returned_orders"),
        F.max("first_order_at").alias("first_order_at"), F.max("last_order_at").alias("last_order_at"),
        F.coalesce(F.max("paid"), F.lit(0)).cast("decimal(18,2)").alias("paid_amount"),
        number("devices"), F.max("last_seen_ts").alias("last_seen_ts"))


def attribute_orders(orders: DataFrame, touches: DataFrame) -> DataFrame:
    """``orders`` with ``(mid, visit_no, ch, touch_ts)`` of the customer's latest touch that is
    not after ``create_time``; nulls if there is none.

    ``touches`` are logs with ``(user_id, ts, msg_offset, mid, visit_no, ch)``. Orders and
    touches of a customer share one time line, on which the latest touch so far is a running
    maximum. It is scanned in chunks, so a customer with a large share of the orders is
    spread over many tasks.
    """
    dated = F.col("user_id").isNotNull() & F.col("create_time").isNotNull()
    touch = F.struct("ts", "msg_offset", "mid", "visit_no", "ch")
    line = orders.where(dated).select("user_id", F.unix_millis("create_time").alias("at"), F.struct(*orders.columns).alias("order"))
    line = line.unionByName(touches.where("user_id is not null").select("user_id", F.col("ts").alias("at"), touch.alias("touch")), True)
    # At one time touches come first: a visit may lead to an order within the same millisecond.
    line = line.withColumn("is_order", F.col("order").isNotNull())
    latest = scan.running_max(line, ["user_id"], ["at", "is_order"], "touch", "latest", "at", _CHUNK_MS)
    credited = latest.where("is_order").select("order.*", "latest.mid", "latest.visit_no", "latest.ch",
                                               F.col("latest.ts").alias("touch_ts"))
    return credited.unionByName(orders.where(~dated), True)


# Fields of customers and orders that tell who somebody is.
PERSONAL_FIELDS = ["login_name", "nick_name", "name", "birthday", "gender", "email",
                   "consignee", "consignee_tel", "delivery_address", "order_comment"]


def deleted_customers(changes: DataFrame) -> DataFrame:
    """``user_id`` of the customers whose latest change (of the dimension changes) is a delete."""
    last = changes.where("tab = 'user_info'").groupBy("id").agg(F.max_by("op", F.struct("ts", "msg_offset")).alias("op"))
    return last.where("op = 'delete'").select(F.col("id").alias("user_id"))


def _owner(tab: Column, record: Column) -> Column:
    """The customer whom a row of a change message belongs to."""
    return (F.when(tab == "user_info", J.integer(record, "$.id"))
            .when(tab == "order_info", J.integer(record, "$.user_id")))


def _elements(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "array<variant>")


def _blanked(record: Column) -> Column:
    fields = F.try_variant_get(record, "$", "map<string,variant>")
    cleaned = F.transform_values(fields, lambda k, x: F.when(~k.isin(PERSONAL_FIELDS), x))
    return F.when(J.is_object(record, "$"), F.to_variant_object(cleaned)).otherwise(record)


def _without_customers(v: Column, customers: Column) -> Column:
    """The message ``v`` with the personal fields of these customers set to null, both in the
    rows and in their old values."""
    tab, listed = J.field(v, "$.table"), J.field_kind(v, "$.data").startswith("ARRAY")

    def theirs(record: Column) -> Column:
        return F.coalesce(F.array_contains(customers, _owner(tab, record)), F.lit(False))

    def cleaned(path: str) -> Column:
        whole, rows = F.try_variant_get(v, path, "variant"), _elements(v, "$.data")
        each = F.transform(_elements(v, path), lambda x, i: F.when(theirs(F.get(rows, i)), _blanked(x)).otherwise(x))
        return (F.when(listed & J.field_kind(v, path).startswith("ARRAY"), F.to_variant_object(each))
                .when(~listed, _blanked(whole)).otherwise(whole))

    fields = F.try_variant_get(v, "$", "map<string,variant>")
    return F.to_variant_object(F.transform_values(fields, lambda k, x: F.when(k == "data", cleaned("$.data"))
                                                  .when(k == "old", cleaned("$.old")).otherwise(x)))


def erase_customers(messages: DataFrame, customers: DataFrame) -> DataFrame:
    """Change messages ``(feed, msg_offset, body, ...)`` without personal data of ``customers``
    (``user_id``), and whether each was changed (``erased``).

    Keys, amounts and the rows of other customers in the same message stay. A body that is
    no JSON object becomes null, since nobody can tell whom it speaks of. A first pass
    finds the messages concerned; only these are written anew, all others keep their text.
    """
    v = F.col("_v")
    parsed = compute_once(messages.select("feed", "msg_offset", J.json_object(F.col("body")).alias("_v")))
    tab = J.field(v, "$.table")
    rows = F.when(J.is_object(v, "$.data"), F.array(F.try_variant_get(v, "$.data", "variant"))).otherwise(_elements(v, "$.data"))
    owners = parsed.where(tab.isin("user_info", "order_info")).select(
        "feed", "msg_offset", F.explode(F.array_distinct(F.transform(rows, lambda r: _owner(tab, r)))).alias("user_id"))
    concerned = (owners.join(small_side(customers), "user_id", "left_semi").groupBy("feed", "msg_offset")
                 .agg(F.collect_set("user_id").alias("_customers")).checkpoint(eager=True))

    both = messages.join(small_side(concerned), ["feed", "msg_offset"], "left").withColumn("_v", J.json_object(F.col("body")))
    both = compute_once(both)
    new = F.when(F.col("_customers").isNotNull(), F.to_json(_without_customers(v, F.col("_customers"))))
    both = compute_once(both.withColumn("_new", new).withColumn("_old", F.when(F.col("_customers").isNotNull(), F.to_json(v)))
                        .withColumn("_readable", v.isNotNull()).drop("_v", "_customers"))
    changed = F.coalesce(F.col("_new") != F.col("_old"), F.lit(False))
    body = F.when(changed, F.col("_new")).when(F.col("_readable"), F.col("body"))
    return both.withColumn("erased", changed | ~F.col("_readable")).withColumn("body", body).drop("_new", "_old", "_readable")
