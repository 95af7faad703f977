"""Rules for detecting errors in log lines and classifying their causes."""

from dataclasses import dataclass, replace
from string import ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from faultscope.functions.lines import LINK_MARKER, link_of
from faultscope.functions.text import contains_any

UNCLASSIFIED = "Miscellaneous error"


def _can_match_lowercase(pattern: str) -> bool:
    return not set(pattern) & set(ascii_uppercase)


@dataclass(frozen=True)
class RuleSet:
    """Literal substring rules for classifying log lines.

    ``indicators`` and the patterns in ``causes`` are matched as is against the lowercased line, so patterns
    with uppercase letters never match unless lowercased by ``folded``. ``false_alarms`` are matched against
    the original line. ``causes`` are (pattern, label) pairs, and the last match takes precedence.
    """

    indicators: tuple[str, ...]
    false_alarms: tuple[str, ...] = ()
    causes: tuple[tuple[str, str], ...] = ()
    link_marker: str = LINK_MARKER

    def folded(self, *, indicators: bool = True, causes: bool = True) -> "RuleSet":
        """Return the rules with case-insensitive matching for indicators, causes or both."""
        rules = self
        if indicators:
            rules = replace(
                rules, indicators=tuple(pattern.lower() for pattern in self.indicators)
            )
        if causes:
            rules = replace(
                rules,
                causes=tuple(
                    (pattern.lower(), label) for pattern, label in self.causes
                ),
            )
        return rules

    def is_error(self, line: Column, line_lower: Column | None = None) -> Column:
        """Check whether a line matches an indicator and none of ``false_alarms``.

        Pass ``line_lower`` to reuse an already lowercased line.
        """
        line_lower = F.lower(line) if line_lower is None else line_lower
        has_indicator = contains_any(
            line_lower, filter(_can_match_lowercase, self.indicators)
        )
        return has_indicator & ~contains_any(line, self.false_alarms)

    def cause(self, message: Column) -> Column:
        """Return the label of the last cause that matches the message, or null if none matches."""
        message_lower = F.lower(message)
        matches = [
            F.when(message_lower.contains(pattern), label)
            for pattern, label in reversed(self.causes)
            if _can_match_lowercase(pattern)
        ]
        return F.coalesce(*matches, F.lit(None).cast("string"))

    def describe(self, message: Column) -> Column:
        """Return the message's cause label, defaulting to ``UNCLASSIFIED``. Only a null message yields null."""
        return F.when(
            message.isNotNull(), F.coalesce(self.cause(message), F.lit(UNCLASSIFIED))
        )

    def link(self, line: Column) -> Column:
        """Extract the raw Spark log path, or null if the line lacks ``link_marker``."""
        return link_of(line, self.link_marker)


BUILT_IN_RULES = RuleSet(
    # Substrings that flag a line as an error.
    indicators=(
        "exception",
        "error",
        "INFO:",
        "WARNING:",
        "NOTE: Variable",
        "NOTE: Invalid",
        "NOTE: Library",
        "NOTE: MERGE Statement",
        "NOTE: A hardware",
        "NOTE: Character",
        "NOTE: Missing",
        "NOTE: Division",
        "NOTE: Mathematical",
        "NOTE: Interact",
        "NOTE: SAS set option OBS=0",
    ),
    # False positives: lines that look like errors but are harmless or only refer to an earlier error.
    false_alarms=(
        "Not validating SparkApp cache due to prior exception",
        "failed with return code",
        "ERROR: The process",
        "During handling of the above exception, another exception occurred:",
        "saved parquet references",
        "Error_Ch",
        "Global Macro launcher_",
        "root|INFO|Exception while sending command",
    ),
    # Known Spark error patterns and their labels.
    causes=(
        ("Connection refused: no further information", "Connection refused"),
        ("connection was forcibly closed", "Connection closed"),
        ("Connection reset", "Connection reset"),
        ("Failed to connect", "Connection failed"),
        ("ConnectionResetError", "Connection reset error"),
        ("Exception in connection from /", "Connection Exception"),
        ("OutOfMemoryError", "Out of memory"),
        ("There is not enough space on the disk", "Out of memory"),
        ("TimeoutException", "Timeout error"),
        ("Error while sending", "Error while sending"),
        ("Error while receiving", "Error while receiving"),
        ("FetchFailed", "Fetch failure while reading to or from disk"),
        ("fetch", "Fetch failure while reading to or from disk"),
        ("PermissionError", "Permissions error"),
        ("Python worker failed to connect back", "Lost worker connection"),
        ("Python worker exited unexpectedly (crashed)", "Python worker crashed"),
        ("Caused by: java.io.EOFException", "End of file exception"),
        ("UncaughtExceptions", "Uncaught exception"),
    ),
)
