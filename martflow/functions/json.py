"""JSON access on raw message bodies.

Bodies are parsed once into Spark's binary VARIANT. Unlike ``from_json`` into a
fixed schema, a variant keeps the JSON type of every value, so the helpers below
can tell a JSON number from a quoted number, keep decimals exact (money never
passes through a binary float) and re-serialise nested objects faithfully.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant type names (as reported by schema_of_variant) of integral JSON numbers.
_INTEGRAL = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def json_object(body: Column) -> Column:
    """The body as a VARIANT when it is a JSON object; null for anything else
    (empty, torn, plain text, a scalar or an array, an object with text after it)."""
    # The parser stops after the first value; inside an array it has to read to the end.
    # The filter looks at the parsed value without parsing the body a second time.
    listed = F.when(body.rlike(r"^\s*\{"), F.try_parse_json(F.concat(F.lit("["), body, F.lit(",0]"))))
    alone = F.filter(F.array(listed), lambda v: F.try_variant_get(v, "$[2]", "variant").isNull())
    return F.try_variant_get(F.get(alone, 0), "$[0]", "variant")


def field(v: Column, path: str, type_: str = "string") -> Column:
    """Field at ``path`` cast to ``type_``; null when absent, JSON null or not castable."""
    return F.try_variant_get(v, path, type_)


def field_kind(v: Column, path: str) -> Column:
    """JSON type of the field at ``path`` (BIGINT, DECIMAL(p,s), STRING, OBJECT<...>,
    ARRAY<...>, VOID for JSON null), or null when absent."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def integer(v: Column, path: str) -> Column:
    """An integer given as a JSON number or as a string of ASCII digits; else null.

    Fractional numbers, signs or padding inside strings and values beyond
    bigint all give null.
    """
    kind = field_kind(v, path)
    text = F.try_variant_get(v, path, "string")
    return (F.when(kind.isin(_INTEGRAL), F.try_variant_get(v, path, "bigint"))
            .when((kind == "STRING") & text.rlike(r"^[0-9]+\z"),
                  text.try_cast("bigint")))


def money(v: Column, path: str) -> Column:
    """Exact decimal(18,2) from a JSON number or numeric string (never via double)."""
    kind = field_kind(v, path)
    return (F.when(kind.startswith("DECIMAL") | kind.isin(_INTEGRAL),
                   F.try_variant_get(v, path, "decimal(18,2)"))
            .when(kind == "STRING",
                  F.try_variant_get(v, path, "string").try_cast("decimal(18,2)")))


def json_text(v: Column, path: str) -> Column:
    """The JSON text of the value at ``path`` (objects and arrays included)."""
    return F.to_json(F.try_variant_get(v, path, "variant"))


def is_object(v: Column, path: str) -> Column:
    return field_kind(v, path).startswith("OBJECT")
