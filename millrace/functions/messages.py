"""Column expressions for message envelopes: UTF-8 text, JSON keys and fields.

Message keys and values are bytes. Text is decoded as UTF-8 with each invalid
sequence replaced by U+FFFD. JSON is read into a variant first, so that a
field is taken only when its JSON type matches (a JSON integer for a ``BIGINT``
field, a JSON string for a ``STRING`` field) rather than converted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Columns of a message as it sits in a topic (a subset of Spark's Kafka columns).
ENVELOPE_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
    ]
)

MESSAGE_ID = ["topic", "partition", "offset"]

# The write that put a message into a topic folder; offsets there are unique within it.
RUN = "run"


def message_id(df: DataFrame) -> list[str]:
    """The columns that identify a message of ``df``."""
    return MESSAGE_ID + ([RUN] if RUN in df.columns else [])


def utf8_text(data: Column) -> Column:
    """Bytes as UTF-8 text, invalid sequences replaced by U+FFFD; null stays null."""
    return F.make_valid_utf8(data.cast("string"))


def json_of(data: Column) -> Column:
    """Variant of bytes that hold one valid UTF-8 JSON value and nothing else, else null.

    The parser stops after the first value, so the text is parsed as the first
    element of an array whose second is the text's own hash: anything behind the
    value moves or loses the hash. Of members with the same name the last counts,
    if the session allows them (see :mod:`millrace.session`).
    """
    text = data.cast("string")
    seal = F.xxhash64(text)
    pair = F.when(F.is_valid_utf8(text), F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), seal.cast("string"), F.lit("]"))))
    return F.when(F.try_variant_get(pair, "$[1]", "bigint") == seal, F.try_variant_get(pair, "$[0]", "variant"))


def _type_of(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_json_object(v: Column) -> Column:
    return F.coalesce(_type_of(v).startswith("OBJECT<"), F.lit(False))


def json_field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def json_long(v: Column) -> Column:
    """The value when it is a JSON integer that fits 64 bits, else null."""
    return F.when(_type_of(v) == "BIGINT", F.try_variant_get(v, "$", "bigint"))


def json_string(v: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(_type_of(v) == "STRING", F.try_variant_get(v, "$", "string"))


def json_string_array(v: Column) -> Column:
    """The value when it is a JSON array of strings (nulls allowed), else null."""
    t = _type_of(v)
    return F.when(t.isin("ARRAY<STRING>", "ARRAY<VOID>"), F.try_variant_get(v, "$", "array<string>"))


def json_long_or_digits(v: Column) -> Column:
    """A JSON integer, or a JSON string of an optional sign and digits, fitting 64 bits."""
    as_text = json_string(v)
    digits = F.when(as_text.rlike(r"\A[+-]?[0-9]+\z"), as_text.try_cast("bigint"))
    return F.coalesce(json_long(v), digits)


def key_text(key: Column, parsed: Column | None = None) -> Column:
    """Readable message key: '' for null, a JSON string's content, else the text.

    ``parsed`` may carry ``json_of(key)`` computed in an earlier projection.
    """
    v = json_of(key) if parsed is None else parsed
    return (
        F.when(key.isNull(), F.lit(""))
        .when(_type_of(v) == "STRING", F.try_variant_get(v, "$", "string"))
        .otherwise(utf8_text(key))
    )


def typed_json_fields(value: Column, schema: StructType, parsed: Column | None = None) -> tuple[Column, list[Column]]:
    """Decode a JSON object in ``value`` into the fields of ``schema``.

    Returns ``(corrupt, fields)``: ``corrupt`` is the value as text when it is
    not valid UTF-8 JSON holding an object (null for a null value), and each
    field takes the member of its name only when its JSON type matches.
    ``parsed`` may carry ``json_of(value)`` computed in an earlier projection,
    so the text is parsed once rather than once per field.
    """
    v = json_of(value) if parsed is None else parsed
    is_obj = is_json_object(v)
    fields = []
    for field in schema.fields:
        member = json_field(v, field.name)
        if isinstance(field.dataType, LongType):
            decoded = json_long(member)
        elif isinstance(field.dataType, StringType):
            decoded = json_string(member)
        elif isinstance(field.dataType, ArrayType) and isinstance(field.dataType.elementType, StringType):
            decoded = json_string_array(member)
        else:
            raise TypeError(f"unsupported JSON field type {field.dataType.simpleString()}")
        fields.append(F.when(is_obj, decoded).cast(field.dataType).alias(field.name))
    corrupt = F.when(~is_obj, utf8_text(value)).alias("corrupt")
    return corrupt, fields
