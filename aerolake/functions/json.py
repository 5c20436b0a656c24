"""JSON helpers on top of Spark's native parsers.

``from_json`` with a declared schema is the path for landing rows: it yields
NULL for an absent, null or mistyped field without disturbing its neighbours.
It also stops reading where the first value ends and takes Python-like
spellings, so whether text is JSON at all is asked of :func:`is_json`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Options of every from_json call: strict quoting, "NaN" accepted as a number.
FROM_JSON_OPTIONS = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}
# Also refuses a bare NaN or Infinity, which JSON does not have.
STRICT_OPTIONS = {**FROM_JSON_OPTIONS, "allowNonNumericNumbers": "false"}


def parse_struct(text: Column, schema: T.StructType) -> Column:
    """Parse JSON text against a fixed struct schema, field by field."""
    return F.from_json(text, schema, FROM_JSON_OPTIONS)


def _values(text: Column) -> Column:
    return F.size(F.from_json(text, "array<string>", STRICT_OPTIONS))


def is_json(text: Column) -> Column:
    """True when the whole text is one JSON value; never NULL.

    Inside an array, text is read to its end.  Text with a bracket that closes
    that array early would hide what follows, so it must also leave room for a
    second element.
    """
    alone = _values(F.concat(F.lit("["), text, F.lit("]"))) == 1
    followed = _values(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.coalesce(alone & (~F.contains(text, F.lit("]")) | followed), F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when the whole text is one JSON object."""
    return F.coalesce(text.rlike(r"^[ \t\r\n]*\{"), F.lit(False)) & is_json(text)


def is_json_array(text: Column) -> Column:
    """True when the whole text is one JSON array."""
    return F.coalesce(text.rlike(r"^[ \t\r\n]*\["), F.lit(False)) & is_json(text)


def array_elements(text: Column) -> Column:
    """Elements of a JSON array as an array of JSON texts; NULL for other text.

    ``from_json`` strips the quotes of text elements, which makes text that
    holds JSON look like JSON.  Arrays that may hold such text are read through
    VARIANT instead, which keeps the quotes.
    """
    plain = F.from_json(text, "array<string>", STRICT_OPTIONS)
    quoted = F.transform(F.from_json(text, "array<variant>", STRICT_OPTIONS), lambda e: F.to_json(e))
    elements = F.when(text.rlike(r'"\s*[\{\\]'), F.coalesce(quoted, plain)).otherwise(plain)
    return F.when(is_json_array(text), elements)


def finite_or_nan(number: Column) -> Column:
    """``number``, with infinities as NULL: fields name only NaN as text."""
    return F.when(F.abs(number) != F.lit(float("inf")), number)
