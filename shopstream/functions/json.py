"""Strict JSON decoding and typed field extraction, as Column expressions.

Spark's ``try_parse_json`` stops at the end of the first JSON value and
ignores whatever follows, so ``{"a": 1} trailing text`` would parse.  A
message or model reply must be exactly one JSON value, so the text is parsed
inside a two-element array whose second element is a sentinel: the array only
comes out as ``[value, sentinel]`` when the text is one complete value.  A
text that itself closes the array early (it would have to contain ``]``) is
checked a second time against a different sentinel, which it cannot match as
well.  Everything stays inside the JVM and whole-stage code generation.

Repeated keys keep the last value; that needs
``spark.sql.variant.allowDuplicateKeys`` (see :func:`shopstream.session.configure`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SENTINEL_A = "~"
_SENTINEL_B = "^"


def _wrapped(text: Column, sentinel: str) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{sentinel}"]')))


def _closes_with(arr: Column, sentinel: str) -> Column:
    return (F.try_variant_get(arr, "$[1]", "string") == F.lit(sentinel)) & F.try_variant_get(
        arr, "$[2]", "variant").isNull()


def strict_json(text: Column) -> Column:
    """The JSON document in ``text``, or NULL unless it is exactly one JSON value.

    Outer JSON white space is allowed.  SQL NULL, empty text, truncated text,
    trailing text and non-JSON give NULL; a JSON ``null`` gives a variant null,
    which is a document.
    """
    arr = _wrapped(text, _SENTINEL_A)
    ok = _closes_with(arr, _SENTINEL_A)
    needs_second_look = F.instr(text, "]") > 0
    ok = ok & (~needs_second_look | _closes_with(_wrapped(text, _SENTINEL_B), _SENTINEL_B))
    return F.when(ok, F.variant_get(arr, "$[0]", "variant"))


def is_object(doc: Column) -> Column:
    """True when the variant holds a JSON object, false for other values, NULL for NULL."""
    return F.when(doc.isNotNull(), F.try_variant_get(doc, "$", "struct<>").isNotNull())


def has_key(doc: Column, key: str) -> Column:
    """True when the object holds ``key``, also when its value is JSON null."""
    return F.coalesce(F.try_variant_get(doc, f"$.{key}", "variant").isNotNull(), F.lit(False))


def text_field(doc: Column, key: str) -> Column:
    """A JSON string as is, a number or boolean as its JSON text, NULL when absent or null."""
    return F.try_variant_get(doc, f"$.{key}", "string")


# A plain decimal number written as text: optional sign, digits with an
# optional fraction, no exponent and no surrounding space.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def price_field(doc: Column, key: str = "price") -> Column:
    """A JSON number, or a string holding a plain decimal number; otherwise NULL."""
    value = F.try_variant_get(doc, f"$.{key}", "variant")
    kind = F.schema_of_variant(value)
    as_text = F.try_variant_get(value, "$", "string")
    return (
        F.when(kind == "STRING",
               F.when(as_text.rlike(PLAIN_DECIMAL), as_text.try_cast("double")))
        .when(kind.startswith("DECIMAL") | kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT",
                                                     "DOUBLE", "FLOAT"),
              F.try_variant_get(value, "$", "double"))
    )


# ISO-8601 local time with 'T', optional fraction up to microseconds, and an
# optional zone suffix that is dropped without shifting.
ISO_LOCAL_TIME = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)"
                  r"(Z|[+-][0-9]{2}:[0-9]{2})?\z")


def timestamp_field(doc: Column, key: str = "timestamp") -> Column:
    """The event time as TIMESTAMP_NTZ; numbers, invalid dates and other text give NULL."""
    text = F.try_variant_get(doc, f"$.{key}", "string")
    local = F.regexp_extract(text, ISO_LOCAL_TIME, 1)
    return F.when(text.rlike(ISO_LOCAL_TIME), local.try_cast("timestamp_ntz"))
