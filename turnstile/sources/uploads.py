"""Parse and validate uploaded files. Each line's payload should be a single JSON object."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions.formats import try_parse
from turnstile.functions.logic import any_of, first_match
from turnstile.operators.rows import default_value
from turnstile.schema import CLASS_SESSIONS, MEMBERS, PASSES, VISITS, Field, Table

# Payload fields for each table that accepts uploads, excluding the primary key and notes.
UPLOAD_FIELDS = {
    table.name: tuple(field for field in table.fields[1:] if field.name != "notes")
    for table in (MEMBERS, PASSES, CLASS_SESSIONS, VISITS)
}

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_payload_entries(lines: DataFrame, fields: Iterable[Field]) -> DataFrame:
    """Add a ``malformed`` flag, plus ``given_<name>`` and ``text_<name>`` columns for each field.

    An explicit JSON null counts as provided, with a null ``text_<name>``. For duplicate keys, the
    last value is used.
    """
    field_names = [field.name for field in fields]
    entries = _with_json_object(lines).select(
        *lines.columns,
        F.isnull("object").alias("malformed"),
        F.reverse(F.map_keys("object")).alias("keys"),
        F.reverse(F.map_values("object")).alias("texts"),
    )
    key_index = {
        name: F.array_position("keys", name).cast("int") - 1 for name in field_names
    }
    return entries.select(
        *lines.columns,
        "malformed",
        *((key_index[name] >= 0).alias(f"given_{name}") for name in field_names),
        *(
            F.get("texts", key_index[name]).alias(f"text_{name}")
            for name in field_names
        ),
    )


def is_missing(field: Field) -> Column:
    """Check whether a required field is explicitly null, or is omitted and has no default."""
    if field.optional:
        return F.lit(False)
    is_null = _raw_text(field).isNull()
    return is_null if field.default is None else is_null & _is_provided(field)


def is_unfit(field: Field) -> Column:
    """Check whether the raw value exceeds the column width or cannot be parsed as its type."""
    if field.width:
        return F.length(_raw_text(field)) > field.width
    return (
        _raw_text(field).isNotNull() & try_parse(_raw_text(field), field.type).isNull()
    )


def parse_lines(lines: DataFrame, table: Table, as_of: datetime) -> DataFrame:
    """Parse payloads into typed columns with defaults, reporting validation errors in ``status``."""
    fields = UPLOAD_FIELDS[table.name]
    status = first_match(
        MALFORMED=F.col("malformed"),
        MISSING_FIELD=any_of(map(is_missing, fields)),
        BAD_VALUE=any_of(map(is_unfit, fields)),
    )
    parsed_columns = (
        F.when(_is_provided(field), try_parse(_raw_text(field), field.type))
        .otherwise(default_value(field, as_of))
        .alias(field.name)
        for field in fields
    )
    entries = with_payload_entries(lines, fields)
    return entries.select(*lines.columns, status.alias("status"), *parsed_columns)


def _is_provided(field: Field) -> Column:
    return F.col(f"given_{field.name}")


def _raw_text(field: Field) -> Column:
    return F.col(f"text_{field.name}")


def _with_json_object(lines: DataFrame) -> DataFrame:
    """Add ``object``: the payload as a string map, or null unless it is exactly one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the payload is
    wrapped in an array and followed by a sentinel, which parses as the second element only if the
    payload is valid.
    """
    sentinel = F.xxhash64("payload").cast("string")
    wrapped_payload = F.concat(
        F.lit("["), "payload", F.lit(',{"end":"'), sentinel, F.lit('"}]')
    )
    objects = F.from_json(wrapped_payload, "array<map<string,string>>", _STRICT_JSON)
    payload_object = F.when(F.get("objects", 1)["end"] == sentinel, F.get("objects", 0))
    return lines.withColumn("objects", objects).withColumn("object", payload_object)
