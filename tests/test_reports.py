"""Test report publishing, mailer messages and the CLI."""

import inspect
from datetime import date

import pytest
from faultscope.operators.audiences import (
    match_audience_clients,
    parse_subscription_settings,
)
from tests.awkward import SETTINGS
from tests.support import assert_same_rows, parse_ts, make_df, settings

PARTITION_SCHEMA = "date_end date, subscription_id string"
HISTORY = {
    "tasks": [(1, "one", "<load> & co", None), (2, "two", "join", "h")],
    "task_parameters": [
        (1, "pipeline_signature", "2001AAA_5_support_files"),
        (2, "pipeline_signature", "92001FF_5_support_files"),
    ],
    "task_events": [
        (
            task_id * 100 + index,
            task_id,
            "RUNNING" if index else "FAILED",
            parse_ts("2024-03-15 12:00"),
        )
        for task_id in (1, 2)
        for index in range(33)
    ],
}


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_audience_matching_is_consistent_with_and_without_broadcast(
    spark, broadcast_bytes
):
    audiences_df = parse_subscription_settings(
        make_df(spark, "subscriptions", SETTINGS["subscriptions"])
    )
    clients_df = make_df(spark, "client_id string", [("2001AAA",), ("3002CCC",)])
    matches_df = match_audience_clients(audiences_df, clients_df).select(
        "client_id", "subscription_id"
    )
    first_client_subs = ["007", "all", "east/west é", ""]
    second_client_subs = ["7", "all", ""]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        assert_same_rows(
            matches_df,
            [
                *(("2001AAA", sub_id) for sub_id in first_client_subs),
                *(("3002CCC", sub_id) for sub_id in second_client_subs),
            ],
        )
