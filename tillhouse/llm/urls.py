"""Column expressions that extract URL components without decoding or validating them."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, translate

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`, or an empty string if absent."""
    return ascii_lower(regexp_extract(coalesce(url, lit("")), _HOST_PATH_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """Return the path, from the end of the host up to `?` or `#`, or an empty string if absent."""
    return regexp_extract(coalesce(url, lit("")), _HOST_PATH_PATTERN, 2)


def ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
