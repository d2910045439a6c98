"""Parsing of branch CSV lines with a variable number of fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    substring,
    transform,
    when,
)

BLANK_LINE_PATTERN = r"\A *\z"

_QUOTED_FIELD_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_FIELD_PATTERN = rf"(?s),({_QUOTED_FIELD_PATTERN}(?=,|\z)|[^,]*)"


def split_fields(line: Column | str) -> Column:
    """Split a CSV line into an array of unquoted, unescaped fields. Empty fields become null."""

    def unquote(field: Column) -> Column:
        unquoted = substring(field, 2, length(field) - 2)
        return (
            when(field.isin("", '""'), None)
            .when(
                field.startswith('"') & field.endswith('"'),
                regexp_replace(unquoted, r'\\(["\\])', "$1"),
            )
            .otherwise(field)
        )

    return transform(
        regexp_extract_all(concat(lit(","), line), lit(_FIELD_PATTERN)), unquote
    )
