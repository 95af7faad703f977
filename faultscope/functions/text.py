"""Small helpers for literal text matching and ``~``-separated settings."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

LIST_SEPARATOR = "~"


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, using a balanced expression tree to avoid deep nesting for long lists."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else F.lit(False)
    mid = len(conditions) // 2
    return any_of(conditions[:mid]) | any_of(conditions[mid:])


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether ``text`` contains any of the literal ``substrings``."""
    return any_of([text.contains(substring) for substring in substrings])


def starts_with_any(text: Column, prefixes: Iterable[str]) -> Column:
    """Check whether ``text`` starts with any of the literal ``prefixes``."""
    return any_of([text.startswith(prefix) for prefix in prefixes])


def split_list(text: Column) -> Column:
    """Split a ``~``-separated string, preserving empty items, whitespace and duplicates."""
    return F.split(text, LIST_SEPARATOR)
