"""Column expressions for empty strings, comma-separated lists and numeric strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# IDs are limited to 18 digits and integers to 9, so neither can overflow its type.
ID_PATTERN = "[0-9]{1,18}"
INTEGER_PATTERN = "-?[0-9]{1,9}"


def matches(text: Column | str, pattern: str) -> Column:
    """Return whether the entire string matches the regular expression."""
    return F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z"))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def tokens(text: Column | str) -> Column:
    """Split on commas and drop empty tokens, preserving whitespace, order and duplicates."""
    return F.array_remove(F.split(text, ","), "")


def id_list(text: Column | str) -> Column:
    """Extract valid comma-separated IDs as a bigint array (empty if none), preserving order and duplicates."""
    token_pattern = F.lit(f"(?<![^,]){ID_PATTERN}(?![^,])")
    return F.coalesce(F.regexp_extract_all(text, token_pattern, 0), F.array()).cast(
        "array<bigint>"
    )


def comma_joined(values: Column | str) -> Column:
    """Join an array into a comma-separated string, returning '' for an empty array."""
    values = F.col(values) if isinstance(values, str) else values
    return F.array_join(values.cast("array<string>"), ",")


def parse_integer(text: Column) -> Column:
    """Parse an optional minus sign and 1 to 9 ASCII digits as an integer, returning null for any other input."""
    return F.when(matches(text, INTEGER_PATTERN), text.try_cast("int"))
