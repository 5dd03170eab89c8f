"""Packed records: pipe-delimited `key=value` fields with no escaping.

Tokens without "=" are ignored, values may contain "=", and the first occurrence of a duplicate key takes precedence.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RecordFormat:
    """A packed record format, defined by a single-character field delimiter and a key-value separator."""

    delimiter: str = "|"
    separator: str = "="

    def __post_init__(self):
        if (
            len(self.delimiter) != 1
            or not self.separator
            or self.delimiter in self.separator
        ):
            raise ValueError(
                "the delimiter must be one character, and the separator some other text"
            )

    def pack(self, fields: Mapping[str, Column]) -> Column:
        """Serialize the fields in order, each followed by the delimiter. Fields with null values are omitted."""
        suffix = F.lit(self.delimiter)
        tokens = (
            F.concat(F.lit(self._start(key)), value.cast("string"), suffix)
            for key, value in fields.items()
        )
        return F.concat_ws("", *tokens)

    def split(self, packed: Column) -> Column:
        """Split a record into tokens. Split once and reuse the result for all field lookups."""
        return F.split(packed, re.escape(self.delimiter))

    def get(self, tokens: Column, key: str) -> Column:
        """Return the value for `key` from a record's tokens, or null if the key is missing."""
        prefix = self._start(key)
        return F.substr(
            F.get(F.filter(tokens, lambda token: token.startswith(prefix)), 0),
            F.lit(len(prefix) + 1),
        )

    def replace(self, packed: Column, key: str, value: str) -> Column:
        """Replace a field's value, leaving the rest of the record unchanged. A missing field is not added."""
        if self.delimiter in value:
            raise ValueError(f"a value cannot hold {self.delimiter!r}: {value!r}")
        delimiter = re.escape(self.delimiter)
        first_match_pattern = (
            rf"(?s)\A((?:.*?{delimiter})??{re.escape(self._start(key))})[^{delimiter}]*"
        )
        escaped_value = "".join(f"\\{char}" for char in value)
        return F.regexp_replace(packed, first_match_pattern, f"$1{escaped_value}")

    def _start(self, key: str) -> str:
        if self.delimiter in key or self.separator in key:
            raise ValueError(
                f"a key cannot hold {self.delimiter!r} or {self.separator!r}: {key!r}"
            )
        return key + self.separator


DEFAULT_FORMAT = RecordFormat()
