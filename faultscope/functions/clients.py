"""Client id extraction and pattern matching for report filters."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

ClientMatch = Literal["regex", "prefix"]

CLIENT_ID_LENGTH = 7


def extract_client_id(signature: Column) -> Column:
    """Extract the client id prefix from an execution signature."""
    return F.substring(signature, 1, CLIENT_ID_LENGTH)


def _build_regex_alternation(patterns: Column) -> Column:
    return F.array_join(patterns, "|")


def are_valid_patterns(patterns: Column) -> Column:
    """Check whether an array of client patterns is null or forms a valid Java regular expression."""
    compiled = F.try_reflect(
        F.lit("java.util.regex.Pattern"),
        F.lit("compile"),
        _build_regex_alternation(patterns),
    )
    return patterns.isNull() | compiled.isNotNull()


def matches_client(
    client_id: Column, patterns: Column, client_match: ClientMatch = "regex"
) -> Column:
    """Check whether a client id matches any of ``patterns``. A null or empty array matches all clients.

    In ``regex`` mode patterns are unanchored, so ``2001`` also matches ``92001KV``. In ``prefix``
    mode the id must start with the literal pattern. Both modes are case-sensitive.
    """
    if client_match == "regex":
        matched = F.regexp_like(client_id, _build_regex_alternation(patterns))
    elif client_match == "prefix":
        matched = F.exists(patterns, lambda prefix: client_id.startswith(prefix))
    else:
        raise ValueError(
            f"client_match must be 'regex' or 'prefix', not {client_match!r}"
        )
    return patterns.isNull() | (F.size(patterns) == 0) | matched
