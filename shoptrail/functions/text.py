"""String normalization helpers that leave non-ASCII characters unchanged."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, nullif, substring_index, translate


def strip_whitespace(text: Column | str) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks."""
    return btrim(text, lit(" \t\r\n"))


def strip_to_null(text: Column | str) -> Column:
    """Trim whitespace and convert empty strings to null."""
    return nullif(strip_whitespace(text), lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters only."""
    return translate(text, ascii_lowercase, ascii_uppercase)


def page_path(url: Column | str) -> Column:
    """Strip the query string and fragment from a page URL."""
    return substring_index(substring_index(url, "?", 1), "#", 1)
