"""Test column expressions against hand-computed expected values."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from faultscope.functions import clients, lines, paths, times
from faultscope.functions.rules import BUILT_IN_RULES, RuleSet
from tests.support import parse_ts, make_df, collect_rows

X = "x"


@pytest.fixture
def check(spark):
    """Return a helper that checks a column expression against (input, expected) pairs."""

    def check(expression, data_type, *cases):
        input_df = make_df(spark, f"{X} {data_type}", [(value,) for value, _ in cases])
        assert collect_rows(
            input_df.select(X, expression(F.col(X)).alias("result"))
        ) == list(cases)

    return check


def test_period_covers_previous_three_full_months(check):
    check(
        lambda as_of: F.array(times.period_start(as_of), times.period_end(as_of)),
        "date",
        (date(2024, 4, 1), [date(2024, 1, 1), date(2024, 3, 31)]),
        (date(2024, 3, 15), [date(2023, 12, 1), date(2024, 2, 29)]),
        (date(2025, 1, 31), [date(2024, 10, 1), date(2024, 12, 31)]),
    )


def test_calendar_fields_ignore_daylight_saving(check):
    check(
        lambda ts: F.concat_ws(" ", *times.calendar_fields(ts).values()),
        "timestamp_ntz",
        (parse_ts("2024-01-01 00:00"), "0 0 2024-01"),
        (parse_ts("2024-03-10 02:30"), "2 6 2024-03"),
        (None, ""),
    )


def test_durations_and_time_buckets_ignore_daylight_saving(check):
    start = F.expr("TIMESTAMP_NTZ '2024-03-10 01:00:00'")
    end = parse_ts("2024-03-10 04:00:00.000001")
    check(
        lambda ts: times.seconds_between(start, ts),
        "timestamp_ntz",
        (end, 10800.000001),
    )
    check(
        lambda ts: times.floor_time(ts, timedelta(minutes=15)),
        "timestamp_ntz",
        (parse_ts("2024-03-10 02:29:59.999999"), parse_ts("2024-03-10 02:15")),
        (parse_ts("1969-12-31 23:59:59.5"), parse_ts("1969-12-31 23:45")),
    )


def test_parses_only_strictly_valid_iso_dates(check):
    out_of_range = ["2023-02-29", "0000-01-01"]
    invalid = [
        *out_of_range,
        "2024-4-1",
        " 2024-05-01",
        "2024-05-01\n",
        "2024-05-01T00",
        "２０２４-01-01",
        "",
        None,
    ]
    check(
        times.parse_iso_date,
        "string",
        ("2024-02-29", date(2024, 2, 29)),
        *((text, None) for text in invalid),
    )


def test_unknown_modes_raise_value_error(spark):
    with pytest.raises(ValueError, match="end_mode"):
        times.within_period(F.col(X), F.col(X), F.col(X), "noon")
    with pytest.raises(ValueError, match="client_match"):
        clients.matches_client(F.col(X), F.col(X), "glob")


def test_patterns_are_validated_as_a_combined_java_regex(check):
    valid = [None, [], [""], ["(20", "30)"], [r"\p{javaLowerCase}"]]
    invalid = [["20(01"], ["(?P<name>a)"], ["a", "*"]]
    check(
        clients.are_valid_patterns,
        "array<string>",
        *((p, True) for p in valid),
        *((p, False) for p in invalid),
    )


def test_link_is_last_token_of_redirect_line(check):
    format_redirect = "Redirecting Spark logging to {}".format
    check(
        lines.link_of,
        "string",
        (format_redirect("S:\\a.txt"), "S:\\a.txt"),
        (format_redirect("S:/my logs/a.txt"), "logs/a.txt"),
        (format_redirect("S:/a.txt "), ""),
        (format_redirect("D:/a.txt"), None),
    )


def test_parses_only_valid_timestamps(check):
    # The malformed timestamps are synthetic test data.
    malformed = [
        f"2024-02-{suffix}"
        for suffix in (
            "30 10:00:00",
            "01 24:00:00",
            "01 23:59:60",
            "01T10:00:00",
            "01 10:0",
        )
    ]
    valid_case = ("2024-03-10 02:30:00,5|x", parse_ts("2024-03-10 02:30"))
    check(lines.stamp_of, "string", valid_case, *((text, None) for text in malformed))


def test_decode_lines_splits_only_on_cr_and_lf(check):
    check(
        lambda content: lines.decode_lines(content, lines.detect_encoding(content)),
        "binary",
        (b"a\r\nb\rc\n\nd", ["a", "b", "c", "", "d"]),
        (b"a\r\r\n", ["a", ""]),
        ("\ufeffé\u2028x\x0c\n".encode(), ["\ufeffé\u2028x\x0c"]),
        (b"\xc3\xa9\n\xe9\x85", ["Ã©", "é\x85"]),
        (b"\n", [""]),
        (b"", None),
        (None, None),
    )


def test_each_log_directory_in_path_yields_a_workspace(check):
    check(
        paths.enclosing_workspaces,
        "string",
        ("S:/a/02_Logs/02_Logs/x.log", ["S:/a", "S:/a/02_Logs"]),
        ("/02_Logs/x.log", [""]),
        ("02_Logs/a/02_Logs_old/02_Logs", []),
    )


def test_capitalised_indicators_match_only_after_case_folding(check):
    texts = [
        "WARNING: low disk",
        "NOTE: Division by zero",
        "0 errors",
        "ERROR: The process",
        "error: the process",
    ]
    check(
        BUILT_IN_RULES.is_error,
        "string",
        *zip(texts, [False, False, True, False, True]),
    )
    check(
        BUILT_IN_RULES.folded().is_error,
        "string",
        *zip(texts, [True, True, True, False, True]),
    )


def test_last_matching_cause_takes_precedence(check):
    fetch_cause = "Fetch failure while reading to or from disk"
    texts = [
        "java.lang.OutOfMemoryError",
        "Error in fetch: connection was forcibly closed",
        "ConnectionResetError: connection was forcibly closed",
        None,
    ]
    check(
        BUILT_IN_RULES.describe,
        "string",
        *zip(texts, ["Miscellaneous error", fetch_cause, "Connection closed", None]),
    )
    case_folded_causes = ["Out of memory", fetch_cause, "Connection reset error", None]
    check(BUILT_IN_RULES.folded().describe, "string", *zip(texts, case_folded_causes))


def test_supports_empty_and_large_rule_sets(check):
    check(RuleSet(()).is_error, "string", ("error", False))
    large_rule_set = RuleSet(tuple(f"e{n}." for n in range(1500)))
    check(large_rule_set.is_error, "string", ("E1499.", True), ("e1499x", False))
