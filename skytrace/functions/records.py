"""JSON state records: parsing, decoding positional vectors, encoding.

A positional vector's slots are typed exactly as a message's fields are: a
value whose JSON type does not fit gives NULL in both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytrace.functions.timeutil import iso_utc_text
from skytrace.schemas import MESSAGE_SCHEMA, STATE_FIELD_NAMES, STATE_FIELDS

STATE_SCHEMA = T.StructType([T.StructField(name, dtype) for name, dtype in STATE_FIELDS])

# Text that may start a JSON object, after optional white space.
OBJECT_START = r"^\s*\{"


def json_object(text: Column) -> Column:
    """The text as a VARIANT when it is one well-formed JSON object and
    nothing else, else NULL.  Inside brackets, text after the object's end is
    a syntax error or a second element."""
    elements = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    return F.when(text.rlike(OBJECT_START) & (F.size(elements) == 1), F.get(elements, 0))


def typed_value(value: Column, dtype: T.DataType) -> Column:
    """A JSON value as ``dtype``; NULL when its JSON type does not fit: text
    only from strings, numbers only from numbers, integers without fraction."""
    kind = F.schema_of_variant(value)
    if isinstance(dtype, T.ArrayType):
        return F.when(kind.startswith("ARRAY"), F.from_json(F.to_json(value), dtype))
    fits = {"string": "STRING", "boolean": "BOOLEAN", "double": "(BIGINT|DOUBLE|FLOAT|DECIMAL.*)"}
    pattern = fits.get(dtype.simpleString(), "BIGINT")
    return F.when(kind.rlike(f"^{pattern}$"), F.try_variant_get(value, "$", dtype.simpleString()))


def _fields(value_of, schema: T.StructType) -> Column:
    return F.struct(*(typed_value(value_of(i, f.name), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)))


def parse_message(text: Column) -> Column:
    """A message's JSON text as a struct of the 18 record fields.  Malformed
    text or a non-object gives a struct of NULLs; a field of the wrong JSON
    type gives NULL for that field only."""
    # The one-element array keeps the parsed document from being parsed again.
    def fields(doc: Column) -> Column:
        return _fields(lambda _, name: F.try_variant_get(doc, f"$.{name}", "variant"), MESSAGE_SCHEMA)

    return F.get(F.transform(F.array(json_object(text)), fields), 0)


def variant_array(doc: Column, path: str) -> Column:
    """The array at ``path`` of a VARIANT document as ``ARRAY<VARIANT>``;
    NULL when missing, JSON null or not an array."""
    return F.try_variant_get(doc, path, "array<variant>")


def has_field(doc: Column, path: str) -> Column:
    """True when the document has the field, even if its value is null."""
    return F.try_variant_get(doc, path, "variant").isNotNull()


def as_vector(element: Column) -> Column:
    """A state element as ``ARRAY<VARIANT>``; NULL for null or non-arrays."""
    return F.try_variant_get(element, "$", "array<variant>")


def decode_vector(vector: Column) -> Column:
    """A positional vector as a struct of the 17 typed state fields.  Missing
    slots are NULL; slots past the 17th are ignored."""
    return _fields(lambda index, _: F.get(vector, index), STATE_SCHEMA)


def decode_element(vector: Column, element: Column) -> Column:
    """A state of an archived snapshot as a struct of the 18 message fields:
    by position when ``vector`` is not NULL, else by name."""

    def value(index: int, name: str) -> Column:
        named = F.try_variant_get(element, f"$.{name}", "variant")
        return named if name == "timestamp" else F.when(vector.isNotNull(), F.get(vector, index - 1)).otherwise(named)

    return _fields(value, MESSAGE_SCHEMA)


def encode_record(
    timestamp: Column | None, fields: dict[str, Column] | None = None, timestamp_text: Column | None = None
) -> Column:
    """The JSON text of one state record: ``timestamp`` as ISO-8601 UTC text
    ending in ``+00:00`` plus the 17 fields, NULLs written out as JSON null.

    ``fields`` maps field names to columns; missing names are read from the
    column of the same name.  ``timestamp_text`` passes the text already
    formatted (inside array lambdas, format it once outside).
    """
    fields = fields or {}
    text = iso_utc_text(timestamp) if timestamp_text is None else timestamp_text
    cols = [text.alias("timestamp")]
    for name, dtype in STATE_FIELDS:
        cols.append(fields.get(name, F.col(name)).cast(dtype).alias(name))
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
