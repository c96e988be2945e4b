"""Validation of raw sale request bodies, field by field.

A valid sale is a JSON object (a repeated key keeps its last value) with
``user_id``, ``transaction_id``, ``timestamp`` and ``store_id`` as JSON
strings, ``total_amount`` a number or numeric text, and ``items`` a
non-empty array of objects, each with ``item_id`` and ``name`` strings,
``price`` a number or numeric text and ``quantity`` a whole number: an
integer, a number with a zero fraction (``2.0``) or integer text (``"2"``).
Extra fields are ignored; timestamp content, signs and ids are not checked.

Every check is a Spark expression over the parsed variant, so validation
runs on the JVM with no Python on the executors.  The body is walked once:
``sale_facts`` pulls out the JSON type and the typed values of every field
(and of every item's fields) into one struct, and the checks and the wire
values are then plain field accesses on it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.functions.json_fields import (
    is_array,
    is_integral_literal,
    is_number,
    is_object,
    is_string,
    json_type,
    strict_json,
)

STRING_FIELDS = ["user_id", "transaction_id", "timestamp", "store_id"]
ITEM_STRING_FIELDS = ["item_id", "name"]

_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
# Text of a decimal number: no hexadecimal digits, type letters or words.
_NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_WHOLE_DECIMAL = r"^DECIMAL\([0-9]+,0\)$"


def parse_body(body: Column) -> Column:
    """The body as a variant; null when it is not JSON (needs the session
    setting that lets a repeated key keep its last value)."""
    return strict_json(body)


def _number_facts(doc: Column, path: str, prefix: str) -> list[Column]:
    return [
        json_type(doc, path).alias(f"{prefix}_t"),
        F.try_variant_get(doc, path, "double").alias(f"{prefix}_d"),
        F.try_variant_get(doc, path, "string").alias(f"{prefix}_s"),
    ]


def _item_facts(item: Column) -> Column:
    return F.struct(
        F.schema_of_variant(item).alias("t"),
        json_type(item, "$.item_id").alias("item_id_t"),
        F.try_variant_get(item, "$.item_id", "string").alias("item_id"),
        json_type(item, "$.name").alias("name_t"),
        *_number_facts(item, "$.price", "price"),
        *_number_facts(item, "$.quantity", "qty"),
        F.try_variant_get(item, "$.quantity", "decimal(38,0)").alias("qty_dec"),
    )


def sale_facts(doc: Column) -> Column:
    """Types and typed values of every field the validation looks at."""
    items = F.try_variant_get(doc, "$.items", "array<variant>")
    return F.struct(
        doc.isNotNull().alias("parsed"),
        F.schema_of_variant(doc).alias("t"),
        *[json_type(doc, f"$.{name}").alias(f"{name}_t") for name in STRING_FIELDS],
        *[F.try_variant_get(doc, f"$.{name}", "string").alias(name) for name in STRING_FIELDS],
        *_number_facts(doc, "$.total_amount", "amount"),
        json_type(doc, "$.items").alias("items_t"),
        F.transform(items, _item_facts).alias("items"),
    )


def _numeric_ok(f: Column, prefix: str) -> Column:
    t = f[f"{prefix}_t"]
    return F.coalesce(is_number(t) | (is_string(t) & f[f"{prefix}_s"].rlike(_NUMBER_TEXT)), F.lit(False))


def _numeric_value(f: Column, prefix: str) -> Column:
    t = f[f"{prefix}_t"]
    return F.when(is_number(t), f[f"{prefix}_d"]).when(
        is_string(t), f[f"{prefix}_s"].try_cast("double")
    )


def _quantity_kinds(f: Column) -> tuple[Column, Column, Column]:
    t = f["qty_t"]
    d = f["qty_d"]
    integral = is_integral_literal(t) | t.rlike(_WHOLE_DECIMAL)
    # ``d % 1`` is exact for doubles; ``floor`` would overflow its 64-bit result.
    finite = ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))
    whole_double = (t == "DOUBLE") & finite & (F.when(finite, d % F.lit(1.0)) == F.lit(0.0))
    whole_text = is_string(t) & f["qty_s"].rlike(_INTEGER_TEXT)
    return integral, whole_double, whole_text


def _quantity_ok(f: Column) -> Column:
    integral, whole_double, whole_text = _quantity_kinds(f)
    return F.coalesce(integral | whole_double | whole_text, F.lit(False))


def _quantity_value(f: Column) -> Column:
    integral, whole_double, whole_text = _quantity_kinds(f)
    return F.when(integral | whole_double, f["qty_dec"]).when(
        whole_text, F.trim(f["qty_s"]).try_cast("decimal(38,0)")
    )


def _item_errors(f: Column) -> Column:
    checks = [F.when(~F.coalesce(is_object(f["t"]), F.lit(False)), F.lit("item is not an object"))]
    for name in ITEM_STRING_FIELDS:
        ok = F.coalesce(is_string(f[f"{name}_t"]), F.lit(False))
        checks.append(F.when(~ok, F.lit(f"items.{name} must be a string")))
    checks.append(F.when(~_numeric_ok(f, "price"), F.lit("items.price must be a number")))
    checks.append(F.when(~_quantity_ok(f), F.lit("items.quantity must be a whole number")))
    return F.filter(F.array(*checks), lambda m: m.isNotNull())


def validation_errors(facts: Column) -> Column:
    """All error messages for a request; empty exactly when it is valid."""
    parsed = facts["parsed"]
    checks = [
        F.when(~parsed, F.lit("body is not JSON")).when(
            ~is_object(facts["t"]), F.lit("body is not a JSON object")
        )
    ]
    for name in STRING_FIELDS:
        ok = F.coalesce(is_string(facts[f"{name}_t"]), F.lit(False))
        checks.append(F.when(parsed & ~ok, F.lit(f"{name} must be a string")))
    checks.append(F.when(parsed & ~_numeric_ok(facts, "amount"), F.lit("total_amount must be a number")))
    checks.append(
        F.when(parsed & ~F.coalesce(is_array(facts["items_t"]), F.lit(False)), F.lit("items must be an array"))
        .when(parsed & (F.size(facts["items"]) < 1), F.lit("items must not be empty"))
    )
    top = F.filter(F.array(*checks), lambda m: m.isNotNull())
    empty = F.array().cast("array<string>")
    per_item = F.flatten(F.transform(facts["items"], _item_errors))
    return F.concat(top, F.coalesce(per_item, empty))


def wire_items(facts: Column) -> Column:
    """Items in wire shape: name dropped, price as float, quantity as decimal."""
    return F.transform(
        facts["items"],
        lambda f: F.struct(
            f["item_id"].alias("item_id"),
            _numeric_value(f, "price").cast("float").alias("price"),
            _quantity_value(f).alias("quantity"),
        ),
    )


def total_amount(facts: Column) -> Column:
    return _numeric_value(facts, "amount")
