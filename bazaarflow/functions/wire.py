"""JSON wire codec: tolerant decoding of message values and encoding of records.

Decoding never fails on bad input. A value first loses its ill-formed UTF-8 bytes; it then
decodes when it holds exactly one syntactically valid JSON object, read with the fixed event
schema (never inferred). Fields of the wrong type come out null one by one; anything that is
not one JSON object gives null in every field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bazaarflow.functions.text import scrub_invalid_utf8
from bazaarflow.schemas import EVENT_FIELDS, ISO_LOCAL_PATTERN, WIRE_EVENT_SCHEMA

# JSON insignificant whitespace: space, tab, line feed and carriage return.
_JSON_SPACE = " \t\n\r"


def repaired_text(value: Column) -> Column:
    """The message value with ill-formed UTF-8 removed, as text."""
    return scrub_invalid_utf8(value).cast("string")


def is_json_object(text: Column) -> Column:
    """True when the text is one syntactically valid JSON object (false for null).

    ``try_parse_json`` is a strict parser (no single quotes, unquoted names or trailing commas) but
    stops after the first value. Text behind that would break the array, or add items to it, that the
    text is put into; a text that closes this array itself breaks an object around it.
    """
    core = F.btrim(text, F.lit(_JSON_SPACE))
    alone = F.json_array_length(F.concat(F.lit("["), core, F.lit("]"))) == 1
    closed = F.json_object_keys(F.concat(F.lit('{"v":'), core, F.lit("}"))).isNotNull()
    return F.coalesce(
        core.startswith("{") & core.endswith("}") & alone & (~core.contains("]") | closed) & F.try_parse_json(core).isNotNull(),
        F.lit(False),
    )


def parse_iso_local(text: Column) -> Column:
    """ISO-8601 date-time text without zone, read in the session time zone (UTC); else null."""
    return F.try_to_timestamp(text, F.lit(ISO_LOCAL_PATTERN))


def decoded_struct(text: Column, well_formed: Column) -> Column:
    """The event struct read from the text with the fixed schema; null unless well formed."""
    return F.when(well_formed, F.from_json(text, WIRE_EVENT_SCHEMA))


def int32(value: Column) -> Column:
    """The whole number when it fits a signed 32-bit integer, else null."""
    return F.when(value.between(-(2**31), 2**31 - 1), value.cast("int"))


def _typed_value(text: Column, name: str) -> Column:
    """A key's value in the JSON object, with its type."""
    return F.try_variant_get(F.try_parse_json(text), f"$.{name}", "variant")


def _text_field(value: Column, text: Column, name: str) -> Column:
    """``value``, read as text, if the key holds a string; numbers, objects and the like give null.

    Only values that could also be something else are looked up again.
    """
    unclear = value.rlike(r"^(-?[0-9]|[\[{]|true$|false$)")
    return F.when(unclear, F.when(F.schema_of_variant(_typed_value(text, name)) == "STRING", value)).otherwise(value)


def event_columns(struct_col: str = "_event", text_col: str = "_text") -> list[Column]:
    """The twelve typed event columns from a decoded struct column and the text it was read from."""
    cols = []
    for name in EVENT_FIELDS:
        c = F.col(f"{struct_col}.{name}")
        if name == "timestamp":
            c = parse_iso_local(c)
        elif name in ("price_rub", "stock"):
            c = int32(c)
        elif name == "seller_rating":
            c = F.when(F.abs(c) < float("inf"), c)  # texts such as "NaN" are read as numbers
        else:
            c = _text_field(c, F.col(text_col), name)
        cols.append(c.alias(name))
    return cols


# Extra decoded columns a caller may ask for: price and stock as any JSON number, and the raw
# event-time text, before narrowing and parsing.
RAW_EXTRAS = {"price_raw": "price_rub", "stock_raw": "stock", "timestamp_text": "timestamp"}


def _raw_number(value: Column, text: Column, name: str) -> Column:
    """The JSON number under a key as a double, also when fractional or beyond 64 bits."""
    found = _typed_value(text, name)
    numeric = F.schema_of_variant(found).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    other = F.when(text.contains(name), F.when(numeric, F.try_variant_get(found, "$", "double")))
    return F.when(value.isNotNull(), value.cast("double")).otherwise(other)


def raw_extra_columns(names, struct_col: str = "_event", text_col: str = "_text") -> list[Column]:
    text, cols = F.col(text_col), []
    for n in names:
        value = F.col(f"{struct_col}.{RAW_EXTRAS[n]}")
        c = _text_field(value, text, RAW_EXTRAS[n]) if n == "timestamp_text" else _raw_number(value, text, RAW_EXTRAS[n])
        cols.append(c.alias(n))
    return cols


def encode_record_json(record: Column) -> Column:
    """One JSON object per record: non-ASCII kept as is, control characters escaped, null
    fields left out."""
    return F.to_json(record)
