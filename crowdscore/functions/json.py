"""Strict JSON decoding of raw lines with Spark's variant type.

A line is parsed once into a VARIANT. It is wrapped as '[' + line + ',"\u0000"]'
before parsing: a strict line gives exactly two elements, the second being the
sentinel string. Text after the first JSON value either breaks the parse, closes the
array early (no sentinel) or adds elements; in each case the line is not strict JSON. Typed members are read with
explicit JSON type checks, so a number is never taken for a string.

Repeated keys keep their last value; this needs the session setting
``spark.sql.variant.allowDuplicateKeys`` which :func:`allow_duplicate_keys` turns on.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Second element appended to every wrapped line: the JSON string "\u0000".
_SENTINEL_JSON = ',"\\u0000"]'
_SENTINEL_VALUE = "\u0000"

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_NUMBER_PREFIXES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "DECIMAL")


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Let the variant parser keep the last value of a repeated key, as JSON readers usually do."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def wrapped_parse(value: Column) -> Column:
    """Parse the line wrapped with the sentinel into a VARIANT array; null when it is not JSON."""
    return F.try_parse_json(F.concat(F.lit("["), value, F.lit(_SENTINEL_JSON)))


def parse_members(value: Column, *names: str) -> Column:
    """Read only the named members of a line, each as a VARIANT; the rest is checked to be JSON but not kept.

    The line is wrapped as for wrapped_parse, with an object as sentinel. See is_one_object for the result.
    """
    members = ", ".join(f"{name} variant" for name in names)
    sentinel = f',{{"{names[0]}":"\\u0000"}}]'
    # By default this parser also takes single quotes and NaN, which are not JSON.
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.from_json(F.concat(F.lit("["), value, F.lit(sentinel)), f"array<struct<{members}>>", strict)


def is_one_object(members: Column, first: str) -> Column:
    """True when the line of parse_members held a single JSON object, whose members are then in element 0.

    first is the first name that was asked for.
    """
    return (F.size(members) == 2) & members[0].isNotNull() & (string_member(members[1][first], "$") == F.lit(_SENTINEL_VALUE))


def is_strict_json(wrapped: Column) -> Column:
    """True when the line held exactly one JSON value and nothing after it; else false or null."""
    # No other JSON value reads as the sentinel's text, so its type needs no test.
    return (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_SENTINEL_VALUE)) & F.try_variant_get(
        wrapped, "$[2]", "variant"
    ).isNull()


def first_value(wrapped: Column) -> Column:
    return F.try_variant_get(wrapped, "$[0]", "variant")


def is_object(v: Column, path: str = "$") -> Column:
    """True when the value at path is a JSON object (it casts to a struct)."""
    return F.try_variant_get(v, path, "struct<>").isNotNull()


def json_type(v: Column) -> Column:
    """The JSON type name of a VARIANT: string, number, object, array, boolean or null."""
    sch = F.schema_of_variant(v)
    number = sch.startswith("DECIMAL")
    for p in _NUMBER_PREFIXES:
        number = number | (sch == p)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(sch == "STRING", "string")
        .when(number, "number")
        .when(sch.startswith("OBJECT"), "object")
        .when(sch.startswith("ARRAY"), "array")
        .when(sch == "BOOLEAN", "boolean")
        .when(sch == "VOID", "null")
        .otherwise(F.lower(sch))
    )


def string_member(v: Column, path: str) -> Column:
    """The member at path when it is a JSON string, else null."""
    member = F.variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(member) == "STRING", F.variant_get(v, path, "string"))


def integer_member(v: Column, path: str) -> Column:
    """The member at path when it is a JSON integer within 64 bits, else null."""
    member = F.variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(member).isin(*_INTEGER_TYPES), F.variant_get(v, path, "bigint"))


def number_member(v: Column, path: str) -> Column:
    """The member at path as a double when it is a JSON number, else null."""
    member = F.variant_get(v, path, "variant")
    return F.when(json_type(member) == "number", F.try_variant_get(v, path, "double"))
