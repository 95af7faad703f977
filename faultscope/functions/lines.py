"""Column expressions for decoding log files and parsing log lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from faultscope.functions.times import ISO_DATE_PATTERN

# Text that a script logs before its Spark log path. The trailing "S" is the path's drive letter.
LINK_MARKER = "Redirecting Spark logging to S"

_TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss")


def link_of(line: Column, marker: str = LINK_MARKER) -> Column:
    """Extract the raw Spark log path (the text after the last space), or null if the line lacks ``marker``."""
    return F.when(line.contains(marker), F.substring_index(line, " ", -1))


def stamp_of(line: Column) -> Column:
    """Parse a line's leading ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null if it is missing or invalid."""
    prefix = F.substring(line, 1, _TIMESTAMP_LENGTH)
    return F.when(
        prefix.rlike(rf"\A{ISO_DATE_PATTERN} \d\d:\d\d:\d\d"),
        prefix.try_cast("timestamp_ntz"),
    )


def mask_digits(line: Column) -> Column:
    """Replace each run of digits with ``#``, so messages that differ only in their numbers compare equal."""
    return F.regexp_replace(line, "[0-9]+", "#")


def detect_encoding(content: Column) -> Column:
    """Return ``utf-8`` if the entire file is valid UTF-8, otherwise ``latin-1``."""
    return F.when(F.is_valid_utf8(content.cast("string")), "utf-8").otherwise("latin-1")


def decode_lines(content: Column, encoding: Column) -> Column:
    """Decode a file into an array of lines without LF, CRLF or CR endings. Null or empty content yields null."""
    text = F.when(encoding == "utf-8", content.cast("string")).otherwise(
        F.decode(content, "ISO-8859-1")
    )
    line_feed = F.lit("\n")
    text = F.replace(F.replace(text, F.lit("\r\n"), line_feed), F.lit("\r"), line_feed)
    lines = F.split(text, "\n")
    has_trailing_newline = F.substring(content, -1, 1).isin(b"\n", b"\r")
    return F.when(
        F.length(content) > 0,
        F.slice(lines, 1, F.size(lines) - has_trailing_newline.cast("int")),
    )
