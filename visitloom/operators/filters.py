"""The six optional filters that a task uses to select sessions.

An unset filter matches every row, and nulls never match a filter that is set. Conditions are SQL strings (None when
unset), so that lists of hundreds of keywords, or the filters of a whole task queue, reach Spark in a single call.
String values are hex-encoded to prevent SQL injection.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROFILE_FILTERS = ("age", "professionals", "cities", "sex")
ACTIVITY_FILTERS = ("keywords", "categories")
FILTER_NAMES = PROFILE_FILTERS + ACTIVITY_FILTERS

Conditions = dict[str, str | None]


@dataclass(frozen=True)
class Filters:
    """A task's filter criteria for a session's user and actions. Empty lists and incomplete age ranges are ignored."""

    start_age: int | None = None
    end_age: int | None = None
    professionals: Sequence[str] = ()
    cities: Sequence[str] = ()
    sex: Sequence[str] = ()
    keywords: Sequence[str] = ()
    category_ids: Sequence[str] = ()

    def on_profile(self) -> Conditions:
        """Return the conditions that must all be met by the same profile row."""
        return {
            "age": in_range("age", self.start_age, self.end_age),
            "professionals": any_token_in("professional", self.professionals),
            "cities": any_token_in("city", self.cities),
            "sex": any_token_in("sex", self.sex),
        }

    def on_action(self) -> Conditions:
        """Return the conditions that must each be met by at least one action in the session."""
        return {
            "keywords": any_token_in("search_keyword", self.keywords),
            "categories": number_in("click_category_id", self.category_ids),
        }

    def on_record(self) -> Conditions:
        """Return all six conditions for an unpacked session record."""
        return self.on_profile() | {
            "keywords": any_token_in("search_keywords", self.keywords),
            "categories": any_token_in("click_category_ids", self.category_ids),
        }

    def is_present(self, name: str) -> bool:
        return self.on_record()[name] is not None


def in_range(column: str, low: int | None, high: int | None) -> str | None:
    """Build an inclusive range condition, or return None if either bound is missing."""
    return (
        None
        if low is None or high is None
        else f"{column} BETWEEN {low:d} AND {high:d}"
    )


def any_token_in(column: str, allowed_values: Sequence[str]) -> str | None:
    """Build a condition matching any comma-separated token against `allowed_values`, case- and whitespace-sensitive."""
    if not allowed_values:
        return None
    tokens = [token for token in allowed_values if "," not in token]
    if not tokens:
        return "false"
    # Most values are a single token, for which a hash lookup avoids a linear scan of the list.
    token_pattern = f"(?<![^,])(?:{'|'.join(map(re.escape, tokens))})(?![^,])"
    multi_token_condition = f"{column} RLIKE {_to_string_literal(token_pattern)}"
    return f"IF(contains({column}, ','), {multi_token_condition}, {column} IN ({', '.join(map(_to_string_literal, tokens))}))"


def number_in(column: str, allowed_values: Sequence[str]) -> str | None:
    """Build an IN condition from the canonical decimal integers in `allowed_values`. "007" and " 7" match nothing."""
    if not allowed_values:
        return None
    numbers = [
        token for token in allowed_values if re.fullmatch("0|-?[1-9][0-9]{0,18}", token)
    ]
    return f"{column} IN ({', '.join(numbers)})" if numbers else "false"


def all_of(conditions: Iterable[str | None]) -> str:
    """Combine conditions with AND, skipping any that are unset."""
    return " AND ".join(condition for condition in conditions if condition) or "true"


def filter_by_values(df: DataFrame, **column_values: object) -> DataFrame:
    """Keep rows where each named column exactly equals the given value. None values are ignored."""
    for column, value in column_values.items():
        if value is not None:
            df = df.filter(F.col(column) == value)
    return df


def _to_string_literal(value: str) -> str:
    return f"CAST(X'{value.encode().hex()}' AS STRING)"
