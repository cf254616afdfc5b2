"""Reading typed values out of JSON payloads held as Variant.

Strict readers raise on a value that is present but cannot be read as its type,
so one malformed value fails the whole projection; the ``try_`` readers give
NULL instead and drive the quarantine report. Missing paths and JSON null give
NULL in both.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from trendstate.session import setting

# A JSON integer renders as optional minus and digits; text counters must be digits.
INTEGER_TEXT = r"^-?[0-9]+$"


def parse(text: Column | str, strict: bool = True) -> Column:
    """JSON text -> Variant. Strict parsing fails on invalid JSON."""
    return F.parse_json(text) if strict else F.try_parse_json(text)


def document(text: str) -> Column:
    """The Variant of a text that is one JSON value, else NULL.

    The parser stops after the first value, so text behind it would pass. Such
    a text cannot also be the only field of an object and the only element of
    an array.
    """
    as_field = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    as_element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return F.when(as_element.isNotNull(), F.try_variant_get(as_field, "$.v", "variant"))


def valid_document(text: str, *about: str) -> Column:
    """The Variant of a JSON text; any other text fails the job with the columns ``about`` in the message."""
    place = [part for name in about for part in (F.lit(f", {name} "), F.coalesce(name, F.lit("NULL")))]
    return F.coalesce(document(text), F.raise_error(F.concat(F.lit("payload is not valid JSON"), *place)).cast("variant"))


def type_name(v: Column) -> Column:
    """``object``, ``array``, ``string``, ``number`` or ``boolean``; NULL for JSON null and where there is no value."""
    first = F.regexp_extract(F.schema_of_variant(v), "^[A-Z]+", 0)
    names = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean"}
    known = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    return F.when(first != "VOID", F.coalesce(F.try_element_at(known, first), F.lit("number")))


def repeated_keys_allowed(spark: SparkSession) -> AbstractContextManager[None]:
    """JSON objects may repeat a key in frames that run inside; afterwards the session is as before."""
    return setting(spark, "spark.sql.variant.allowDuplicateKeys", "true")


def text(v: Column | str, path: str) -> Column:
    """A scalar as text; objects and arrays as compact JSON with sorted keys."""
    return F.variant_get(v, path, "string")


def json_text(v: Column | str, path: str) -> Column:
    """Compact JSON text of the value at ``path``, object keys sorted."""
    return F.variant_get(v, path, "string")


def try_long(v: Column | str, path: str) -> Column:
    """Integer value, or NULL if absent, JSON null or not an integer."""
    t = F.try_variant_get(v, path, "string")
    return F.when(t.rlike(INTEGER_TEXT), F.try_variant_get(v, path, "bigint"))


def long_ok(v: Column | str, path: str) -> Column:
    """True when the value is absent, JSON null or readable as an integer."""
    t = F.try_variant_get(v, path, "string")
    return t.isNull() | (t.rlike(INTEGER_TEXT) & F.try_variant_get(v, path, "bigint").isNotNull())


def strict_long(v: Column | str, path: str) -> Column:
    """Integer value from a JSON integer or digit text; anything else fails."""
    t = F.try_variant_get(v, path, "string")
    return (
        F.when(t.isNull(), F.lit(None).cast("bigint"))
        .when(t.rlike(INTEGER_TEXT), F.variant_get(v, path, "bigint"))
        .otherwise(F.raise_error(F.concat(F.lit(f"cannot read {path} as an integer: "), t)).cast("bigint"))
    )


def strict_timestamp(v: Column | str, path: str) -> Column:
    """ISO 8601 text -> wall time; a zone suffix or offset is dropped, not applied."""
    return F.variant_get(v, path, "timestamp_ntz")


def try_timestamp(v: Column | str, path: str) -> Column:
    return F.try_variant_get(v, path, "timestamp_ntz")


def strict_boolean(v: Column | str, path: str) -> Column:
    return F.variant_get(v, path, "boolean")


def try_boolean(v: Column | str, path: str) -> Column:
    return F.try_variant_get(v, path, "boolean")


def present(v: Column | str, path: str) -> Column:
    """True when the path exists and is not JSON null."""
    return F.try_variant_get(v, path, "string").isNotNull()


def raw(v: Column | str, path: str) -> Column:
    """The value at ``path`` as JSON text (strings keep their quotes)."""
    return F.to_json(F.variant_get(v, path, "variant"))


def read(v: Column | str, path: str, kind: str) -> Column:
    """Strict read of ``path`` as ``kind`` (see ``schemas.Field``)."""
    if kind in ("text", "json"):
        return text(v, path)
    if kind == "long":
        return strict_long(v, path)
    if kind == "timestamp":
        return strict_timestamp(v, path)
    if kind == "boolean":
        return strict_boolean(v, path)
    raise ValueError(f"unknown field kind {kind!r}")


def is_object(v: Column | str) -> Column:
    """True when a Variant holds a JSON object."""
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def items(v: Column | str) -> Column:
    """The ``items`` array of a response, NULL when missing."""
    return F.variant_get(v, "$.items", "array<variant>")


def item_count(v: Column | str) -> Column:
    """Number of items of a response, 0 when missing or not an array."""
    return F.coalesce(F.array_size(F.try_variant_get(v, "$.items", "array<variant>")), F.lit(0))
