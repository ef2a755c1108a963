"""Detect schema drift by comparing producers' fields and types with the declared schemas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    array_union,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    element_at,
    explode,
    from_json,
    inline,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    reverse,
    struct,
    substr,
    substring,
    transform,
    when,
)

from weirflow.functions.rows import flatten
from weirflow.schemas import LONG, TIME, WEI, Dataset
from weirflow.sources.records import decode_nested

_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'

# Maps a value's first character to its JSON type. Assumes strings have been prefixed with "s".
_JSON_TYPE_BY_PREFIX = {
    "s": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}
_JSON_TYPE_BY_COLUMN_TYPE = {LONG: "number", WEI: "number", TIME: "string"}


def _to_map_literal(mapping: dict) -> Column:
    return create_map(*(lit(item) for entry in mapping.items() for item in entry))


def _infer_json_type(value: Column) -> Column:
    json_type = coalesce(
        _to_map_literal(_JSON_TYPE_BY_PREFIX)[substring(value, 1, 1)], lit("number")
    )
    return when(value.isNull(), "null").otherwise(json_type)


def _parse_json_fields(text: Column) -> Column:
    """Parse a JSON object into a string map, prefixing every key and string value with "s".

    Without the prefix, the string "12" and the number 12 would parse to the same text.
    """
    return from_json(
        regexp_replace(text, _JSON_STRING_PATTERN, '"s$1"'), "map<string, string>"
    )


def schema_drift(records: DataFrame, dataset: Dataset) -> DataFrame:
    """Report a topic's record count, lost values and time range per top-level field and JSON type.

    A value is lost if it is non-null in the payload but is dropped or set to null during decoding.
    Schema columns missing from an object get the type 'absent'. For duplicate keys, the last value
    is used.
    """
    parsed_fields = struct(
        _parse_json_fields(col("payload").cast("string")).alias("members")
    )
    null_cols = array(
        *(when(col("row")[name].isNull(), name) for name in dataset.columns)
    )
    field_names = transform(map_keys("members"), lambda name: substr(name, lit(2)))
    parsed_records = (
        decode_nested(records, dataset)
        .select("topic", "broker_time", "payload", explode(array("row")).alias("row"))
        .filter(col("row").isNotNull())
        .select("*", flatten(parsed_fields))
        .withColumns({"names": field_names, "nulls": array_compact(null_cols)})
    )

    def describe_field(name: Column) -> Column:
        reverse_index = array_position(reverse("names"), name).cast("int")
        value = element_at(map_values("members"), -reverse_index)
        json_type = when(reverse_index == 0, "absent").otherwise(
            _infer_json_type(value)
        )
        return struct(name.alias("field_name"), json_type.alias("json_type"))

    name = col("field_name")
    json_type = col("json_type")
    expected_types = _to_map_literal(
        {
            column.name: _JSON_TYPE_BY_COLUMN_TYPE.get(column.dataType)
            for column in dataset.schema
        }
    )
    is_declared = name.isin(dataset.columns)
    is_dropped = (
        ~is_declared
        | array_contains("nulls", name)
        | (json_type != expected_types[name])
    )
    fields = transform(array_union("names", lit(dataset.columns)), describe_field)
    return (
        parsed_records.select("topic", "broker_time", "nulls", inline(fields))
        .groupBy("topic", name, json_type, is_declared.alias("declared"))
        .agg(
            count("*").alias("record_count"),
            count_if(~json_type.isin("null", "absent") & is_dropped).alias(
                "lost_count"
            ),
            F.min("broker_time").alias("first_seen"),
            F.max("broker_time").alias("last_seen"),
        )
    )
