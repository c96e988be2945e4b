"""Strictly typed access to JSON fields through Spark's variant type.

``from_json`` coerces freely (a number read as a string, a string read as
null), which hides the difference between a wrong type, a null and a
missing field.  Parsing to a variant keeps the JSON type of every value;
``schema_of_variant`` then names it: ``STRING``, ``BIGINT``, ``DECIMAL(p,s)``,
``DOUBLE``, ``BOOLEAN``, ``VOID`` (JSON null), ``OBJECT<...>``,
``ARRAY<...>``, or SQL NULL when the field is missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_json(text: Column) -> Column:
    """``text`` as a variant; null unless all of it is one JSON value.

    Spark's parser ignores whatever follows the first value.  So the text is
    read as the first item of an array whose second one is a hash of the text.
    If more or less than one value comes before it, or the text closes the
    array itself, the second item is not that hash.
    """
    mark = F.xxhash64(text)
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    # A function of one item, so that the text is parsed once.
    whole = F.transform(
        F.array(listed),
        lambda v: F.when(F.try_variant_get(v, "$[1]", "bigint") == mark, F.variant_get(v, "$[0]", "variant")),
    )
    return whole[0]


def json_type(doc: Column, path: str) -> Column:
    """JSON type name of the value at ``path``; null when it is missing."""
    return F.schema_of_variant(F.variant_get(doc, path, "variant"))


def is_string(type_name: Column) -> Column:
    return type_name == F.lit("STRING")


def is_number(type_name: Column) -> Column:
    """Integral, decimal or floating JSON numbers."""
    return type_name.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "DOUBLE", "FLOAT") | (
        type_name.startswith("DECIMAL")
    )


def is_integral_literal(type_name: Column) -> Column:
    """Numbers written without a point or exponent parse as integer types."""
    return type_name.isin("TINYINT", "SMALLINT", "INT", "BIGINT")


def is_object(type_name: Column) -> Column:
    return type_name.startswith("OBJECT")


def is_array(type_name: Column) -> Column:
    return type_name.startswith("ARRAY")


def is_absent(type_name: Column) -> Column:
    """Missing (SQL NULL) or JSON null (``VOID``)."""
    return type_name.isNull() | (type_name == F.lit("VOID"))
