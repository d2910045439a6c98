"""Strict parsing of JSON payloads with Spark's built-in parser."""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    concat,
    expr,
    from_json,
    get,
    isnull,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    substr,
    transform,
    when,
)

from tillhouse.functions.evaluation import evaluate_once

_JSON_PARSE_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}
_STRING_LITERAL_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MAP_SCHEMA = "map<string,string>"
# A random field name that producers cannot guess, so a payload cannot spoof the wrapper it is parsed in.
_SENTINEL = f"_{secrets.token_hex(8)}"


def with_json_object(
    df: DataFrame,
    output_col: str,
    payload: Column | str,
    fields: Sequence[str] = (),
    reread: Sequence[str] = (),
) -> DataFrame:
    """Parse `payload` into `output_col`, which is null unless the payload is exactly one well-formed JSON object.

    The result is a struct of the typed `fields`, or a map of strings if none are given. `from_json` alone ignores
    content after the first value and returns the same nulls for `{}` as for malformed input. The payload is therefore
    parsed as the first element of an array, and is valid only if the second element is the sentinel.

    `reread` adds `<output_col>_reread`, a struct of those fields from a second parse. If all `fields` of an object
    match their declared types, the second parse is skipped and the struct is null.
    """
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":['), payload, lit(f',{{"{_SENTINEL}":""}}]}}')
    )
    schema = (
        f"struct<{', '.join(fields)}, {_SENTINEL} string>"
        if fields
        else _STRING_MAP_SCHEMA
    )
    # The parser reports a type mismatch the same way as a syntax error it recovered from. Reparsing those few
    # payloads with every field as a string leaves only the syntax errors.
    is_well_formed = isnull(
        _parse_wrapped_json(expr(f"{output_col}.flawed"), _STRING_MAP_SCHEMA)["flawed"]
    )
    unwrapped = expr(
        f"if(get({output_col}.{_SENTINEL}, 1)['{_SENTINEL}'] IS NULL, NULL, get({output_col}.{_SENTINEL}, 0))"
    )
    parsed = df.withColumn(
        output_col, evaluate_once(_parse_wrapped_json(wrapped, schema))
    )
    if reread:
        reparsed = _parse_wrapped_json(
            expr(f"{output_col}.flawed"), f"struct<{', '.join(reread)}>"
        )
        parsed = parsed.withColumn(f"{output_col}_reread", get(reparsed[_SENTINEL], 0))
    return parsed.withColumn(output_col, when(is_well_formed, unwrapped))


def json_number(variant: Column) -> Column:
    """Cast any JSON number to a double. Quoted numbers and other values become null."""
    return when(
        ~schema_of_variant(variant).isin("STRING", "BOOLEAN"),
        variant.try_cast("double"),
    )


def json_int(variant: Column) -> Column:
    """Cast a JSON number with no fraction or exponent to a 32-bit int. Out-of-range and other values become null."""
    return when(schema_of_variant(variant) == "BIGINT", variant.try_cast("int"))


def with_member_types(
    df: DataFrame, output_col: str, payload: Column | str
) -> DataFrame:
    """Add `output_col`, an array of (member_name, json_type) for the top-level fields of a JSON object.

    For duplicate keys, only the last occurrence is kept. `"1"` and `1` are indistinguishable when parsed as strings,
    so every string literal is prefixed with a marker character before parsing.
    """

    def infer_field_type(entry: Column) -> Column:
        value = entry["value"]
        json_type = (
            when(value.isNull(), "null")
            .when(value.startswith("s"), "string")
            .when(value.startswith("{"), "object")
            .when(value.startswith("["), "array")
            .when(value.isin("true", "false"), "boolean")
            .when(value.rlike(r"\A-?\d+\z"), "integer")
            .otherwise("decimal")
        )
        return struct(
            substr(entry["key"], lit(2)).alias("member_name"),
            json_type.alias("json_type"),
        )

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(
            F.slice(map_keys(output_col), index + 2, size(output_col)), entry["key"]
        )

    entries = map_entries(output_col)
    has_unique_keys = size(array_distinct(map_keys(output_col))) == size(output_col)
    deduplicated = when(has_unique_keys, entries).otherwise(
        F.filter(entries, is_last_occurrence)
    )
    parsed = with_json_object(
        df, output_col, regexp_replace(payload, _STRING_LITERAL_PATTERN, '"s$1"')
    )
    return parsed.withColumn(output_col, transform(deduplicated, infer_field_type))


def _parse_wrapped_json(wrapped: Column, schema: str) -> Column:
    """Parse a wrapped payload. On any parse error, the corrupt record column `flawed` holds the full input."""
    return from_json(
        wrapped, f"{_SENTINEL} array<{schema}>, flawed string", _JSON_PARSE_OPTIONS
    )
