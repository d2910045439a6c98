"""String normalisation for ids, names and labels."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, nullif, pandas_udf, trim, upper


def empty_as_null(column: Column | str) -> Column:
    """Convert empty strings to null, since CSV cannot distinguish an empty value from a missing one."""
    return nullif(column, lit(""))


def clean_label(label: Column | str) -> Column:
    """Trim and uppercase a category or channel to form the grouping key used by the marts."""
    return upper(trim(label))


def visual_form(label: Column | str) -> Column:
    """Normalise a label to Unicode NFKC and strip surrounding spaces, tabs and line breaks.

    Spark has no built-in Unicode normalisation, so this uses a pandas UDF. Apply it to distinct labels rather than
    to every sale.
    """
    nfkc_udf = pandas_udf(lambda labels: labels.str.normalize("NFKC"), "string")
    return btrim(nfkc_udf(label), lit(" \t\r\n"))
