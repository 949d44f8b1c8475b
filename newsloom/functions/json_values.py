"""Strict parsing of JSON documents, with lenient extraction of their fields.

Each document is parsed once into Spark's ``variant`` type. Unlike the JSON file reader, this detects
truncated documents, preserves the position of each array element, and nulls out a field with the
wrong type without affecting the other fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    expr,
    from_json,
    lit,
    md5,
    schema_of_variant,
    substring_index,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import DataType, StructType

from newsloom.functions.timestamps import parse_utc
from newsloom.schemas import BOOLEAN, LONG, TEXT, UTC

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}


def with_parsed_json(
    df: DataFrame, json_col: str = "body", into: str = "document"
) -> DataFrame:
    """Parse a string column into a variant column; null unless it is exactly one valid JSON value.

    Spark's parser stops after the first value it finds. To reject trailing text as well, the input
    is parsed as the first element of an array, with a sentinel as the second. The sentinel is the
    input's own MD5 hash, so the input cannot contain it.

    JSON allows duplicate keys in an object, with the last value taking precedence. Spark's parser
    only accepts them with a session config enabled, so this function sets it.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    def parse(sentinel: Column) -> Column:
        def unwrap(pair: Column) -> Column:
            is_complete = try_variant_get(pair, "$[1]", "string") == sentinel
            return when(is_complete, try_variant_get(pair, "$[0]", "variant"))

        wrapped = concat(lit("["), json_col, lit(',"'), sentinel, lit('"]'))
        return transform(array(try_parse_json(wrapped)), unwrap)[0]

    return df.withColumn(into, transform(array(md5(json_col)), parse)[0])


def serialize_json(value: Column) -> Column:
    """Serialize a struct or array to JSON, keeping null fields and writing timestamps in UTC."""
    return to_json(value, _JSON_OPTIONS)


def deserialize_json(json_text: Column, data_type: DataType) -> Column:
    """Deserialize JSON written by ``serialize_json``, failing on malformed input."""
    return from_json(json_text, data_type, {**_JSON_OPTIONS, "mode": "FAILFAST"})


def elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other value."""
    return try_variant_get(value, "$", "array<variant>")


def members(value: Column) -> Column:
    """Return the fields of a JSON object as a map, or null for any other value."""
    return try_variant_get(value, "$", "map<string,variant>")


def member(value: Column, field_name: str) -> Column:
    """Return a field of a JSON object, or null if it is missing or the value is not an object."""
    return try_variant_get(value, f"$.{field_name}", "variant")


def is_object(value: Column) -> Column:
    """Check whether the value is a JSON object. Only objects can be cast to a struct."""
    return try_variant_get(value, "$", "struct<any:variant>").isNotNull()


def json_type_of(value: Column) -> Column:
    """Return 'string', 'number', 'boolean', 'array', 'object' or 'null'; SQL null if missing."""
    sql_type = substring_index(schema_of_variant(value), "<", 1)
    json_types = expr(
        "map('STRING', 'string', 'BOOLEAN', 'boolean', 'ARRAY', 'array',"
        " 'OBJECT', 'object', 'VOID', 'null')"
    )
    return when(value.isNotNull(), coalesce(json_types[sql_type], lit("number")))


def strict_cast(value: Column, data_type: DataType) -> Column:
    """Extract a scalar without type coercion: the string "7" read as an integer is null."""
    sql_type = data_type.simpleString()
    type_matches = schema_of_variant(value) == sql_type.upper()
    return when(type_matches, try_variant_get(value, "$", sql_type))


def extract_typed_fields(value: Column, schema: StructType) -> list[Column]:
    """Extract one column per schema field from a JSON object, null where missing or invalid."""
    return [
        _try_cast_variant(member(value, field.name), field.dataType).alias(field.name)
        for field in schema
    ]


def _try_cast_variant(value: Column, data_type: DataType) -> Column:
    if data_type == UTC:
        return parse_utc(try_variant_get(value, "$", "string"))
    if data_type in (LONG, BOOLEAN):
        return strict_cast(value, data_type)
    if data_type == TEXT:
        value = when(~schema_of_variant(value).endswith(">"), value)
    return try_variant_get(value, "$", data_type.simpleString())
