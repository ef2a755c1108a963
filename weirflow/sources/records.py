"""Message serialization: each row is encoded as a UTF-8 JSON object and keyed by its hash."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    octet_length,
    struct,
    to_json,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from weirflow.functions.parsing import parse_time
from weirflow.functions.rows import flatten, is_valid, missing_columns
from weirflow.schemas import POSITION_COLUMNS, RECORD_SCHEMA, TEXT, TIME, WEI, Dataset

_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}
_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "doubtful",
}

# Randomized so that no payload can collide with or spoof this field name.
_WRAPPER_FIELD = f"row_{secrets.token_hex(16)}"


def record_key() -> Column:
    """Return the message key, which routes all versions of a row to the same topic partition."""
    return col("hash").alias("record_key")


def encode(df: DataFrame, dataset: Dataset, *extra_columns: Column | str) -> DataFrame:
    """Serialize rows to (topic, record_key, payload), preserving wei and microsecond precision."""
    payload = to_json(struct(*dataset.columns), _WRITE_OPTIONS)
    topic = lit(dataset.topic).alias("topic")
    return df.select(topic, record_key(), payload.alias("payload"), *extra_columns)


def as_text(column: str) -> Column:
    """Decode a binary key or payload as a string, returning null for invalid UTF-8."""
    return try_validate_utf8(col(column).cast("string"))


def _parse_object(text: Column, fields: list[StructField]) -> Column:
    """Parse a JSON object into a struct that `_is_object` can validate.

    `from_json` ignores trailing content and cannot distinguish ``{}`` from malformed input, so the
    text is parsed as the first element of a two-element array that it cannot close or reopen.
    """
    wrapped_json = concat(
        lit(f'{{"{_WRAPPER_FIELD}":['), text, lit(f',{{"{_WRAPPER_FIELD}":true}}]}}')
    )
    array_type = ArrayType(StructType([*fields]).add(_WRAPPER_FIELD, "boolean"))
    return from_json(
        wrapped_json,
        StructType().add(_WRAPPER_FIELD, array_type).add("doubtful", TEXT),
        _READ_OPTIONS,
    )


def _is_object(parsed: Column | DataFrame) -> Column:
    """Check whether the parsed text was exactly one JSON object.

    The JSON reader treats type mismatches and some malformed strings alike, so the few records
    that it flags as corrupt get a second, syntax-only check.
    """
    is_well_formed = (
        parsed["doubtful"].isNull() | json_object_keys(parsed["doubtful"]).isNotNull()
    )
    row = get(parsed[_WRAPPER_FIELD], 0)
    sentinel = get(parsed[_WRAPPER_FIELD], 1)
    return sentinel[_WRAPPER_FIELD] & row.isNotNull() & is_well_formed


def _enforce_field_type(field: StructField) -> Column:
    """Extract a parsed field, enforcing its type where the JSON reader is lenient."""
    value = get(_WRAPPER_FIELD, 0)[field.name]
    if field.dataType == TIME:
        return parse_time(value)
    if field.dataType == WEI:
        # The decimal parser also accepts strings and fractions. In the few payloads that may have
        # either, reparse the field as a double, which rejects strings and exposes fractions.
        text = col("payload").cast("string")
        needs_reparse = text.rlike(rf'"{field.name}"\s*:\s*(?:"|-?\d++[.eE])')
        double_value = from_json(text, f"`{field.name}` double")[field.name]
        return when(~needs_reparse | (double_value % 1 == 0), value)
    return value


def decode_nested(
    records: DataFrame, dataset: Dataset, optional: list[str] | None = None
) -> DataFrame:
    """Filter records to a dataset's topic and decode each payload into the typed struct `row`.

    Fields are matched by exact name. Missing fields and type mismatches become null, and a payload
    that is not a JSON object yields a null row. List the needed `optional` columns to let the
    parser skip the rest, especially call data.
    """
    fields = dataset.fields(optional)
    json_fields = [
        StructField(f.name, TEXT if f.dataType == TIME else f.dataType) for f in fields
    ]
    topic_df = records.filter(col("topic") == dataset.topic)
    parsed_df = topic_df.select(
        "*", flatten(_parse_object(as_text("payload"), json_fields))
    )
    row = struct(*(_enforce_field_type(field).alias(field.name) for field in fields))
    return parsed_df.select(
        *records.columns, when(_is_object(parsed_df), row).alias("row")
    )


def decode(
    records: DataFrame, dataset: Dataset, optional: list[str] | None = None
) -> DataFrame:
    """Filter records to a dataset's topic and add the decoded fields as top-level columns."""
    return decode_nested(records, dataset, optional).select(
        *records.columns, flatten(col("row"))
    )


def decode_valid(
    records: DataFrame, dataset: Dataset, optional: list[str] | None = None
) -> DataFrame:
    """Decode records as in `decode`, dropping those that are missing a required column."""
    return decode(records, dataset, optional).filter(is_valid(dataset))


def decode_and_validate(
    records: DataFrame, dataset: Dataset, optional: list[str] | None = None
) -> DataFrame:
    """Return each record's decoded columns, position and `rejection` struct (null if valid).

    The struct contains the raw record, including its position and bytes, and the rejection reason.
    """
    payload_size = coalesce(octet_length("payload"), lit(0)).cast("long")
    is_object = _is_object(
        _parse_object(as_text("payload"), [StructField("hash", TEXT)])
    )
    reason = (
        when(payload_size == 0, "empty")
        .when(is_object, "missing_required")
        .otherwise("malformed")
    )
    rejection = struct(
        *RECORD_SCHEMA.fieldNames(),
        reason.alias("reason"),
        when(is_object, missing_columns(dataset)).alias("missing_columns"),
        payload_size.alias("payload_bytes"),
    )
    return decode(records, dataset, optional).select(
        *(field.name for field in dataset.fields(optional)),
        *POSITION_COLUMNS,
        when(~is_valid(dataset), rejection).alias("rejection"),
    )


def rejections(screened: DataFrame, dataset: Dataset) -> DataFrame:
    """Extract rejected records from `decode_and_validate` output as top-level columns."""
    return screened.filter(~is_valid(dataset)).select(flatten(col("rejection")))
