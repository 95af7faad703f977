"""Test model accuracy on held-out data and robustness to edge cases and missing data."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from faultscope.functions.rules import RuleSet
from faultscope.models.anomalies import score_log_anomalies
from faultscope.models.attempts import build_failure_features, predict_failure
from faultscope.models.causes import (
    fit_cause_model,
    extract_log_terms,
    predict_cause,
    assign_train_test_split,
)
from faultscope.models.clusters import cluster_unclassified_errors
from faultscope.models.forecast import forecast_failures
from faultscope.models.templates import mine_templates
from faultscope.operators.triage import union_log_sources
from faultscope.plans import models
from faultscope.plans.sql import load_statements
from faultscope.sources.schemas import HISTORY_TABLES
from faultscope.sources.tables import read_tables
from tests.awkward import LINK, generate_edge_case_tables
from tests.support import (
    IN_SCOPE_SIGNATURE,
    add_rows,
    assert_same_rows,
    parse_ts,
    make_df,
    make_history,
    make_lines_df,
    collect_rows,
    run_sql,
    query_shared_view,
)

TABLES = ["ledger", "parcel", "roster", "größe", "tariff"]


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    return add_rows(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


def test_failure_model_auc_and_calibration_on_held_out_attempts(spark, data_root):
    scored_pdf = models.run_failure_prediction(spark, data_root / "sf0.01").toPandas()
    n_failed = scored_pdf.failed.sum()
    concordant_pairs = (
        scored_pdf.failure_probability.rank()[scored_pdf.failed].sum()
        - n_failed * (n_failed + 1) / 2
    )
    auc = concordant_pairs / (n_failed * (len(scored_pdf) - n_failed))
    assert auc >= 0.7
    assert abs(scored_pdf.failure_probability.mean() - scored_pdf.failed.mean()) <= 0.1


def test_saved_failure_model_scores_do_not_depend_on_future_events(
    spark, awkward_dir, tmp_path
):
    scored_rows = collect_rows(
        models.run_failure_prediction(spark, awkward_dir, output_dir=tmp_path)
    )
    holdout_filter = "WHERE started_at >= '2025-01-01' AND ended_at IS NOT NULL"
    expected = query_shared_view(
        awkward_dir, "attempts", "event_id, task_id, outcome = 'FAILED'", holdout_filter
    )
    assert_same_rows([row[:3] for row in scored_rows], expected)
    assert all(0 <= row[3] <= 1 for row in scored_rows)

    events_df, parameters_df, tasks_df = read_tables(
        spark, awkward_dir, *HISTORY_TABLES
    )
    features_df = build_failure_features(
        events_df.where("ts <= TIMESTAMP_NTZ '2025-03-02 01:00:00'"),
        parameters_df,
        tasks_df,
    )
    model = PipelineModel.load(str(tmp_path / "run_failure_model"))
    scores_at_cutoff = dict(
        collect_rows(
            predict_failure(model, features_df).select(
                "event_id", "failure_probability"
            )
        )
    )
    common_rows = [row for row in scored_rows if row[0] in scores_at_cutoff]
    assert common_rows and all(
        row[3] == pytest.approx(scores_at_cutoff[row[0]]) for row in common_rows
    )


def test_run_time_model_beats_median_baseline(spark, data_root):
    data_dir = data_root / "sf0.01"
    scored_pdf = models.run_time_prediction(spark, data_dir).toPandas()
    train_filter = "WHERE outcome = 'DONE' AND ended_at < '2025-01-01'"
    [(median,)] = query_shared_view(
        data_dir, "attempts", "median(seconds)", train_filter
    )
    log_actual = np.log1p(scored_pdf.seconds)
    assert (np.log1p(scored_pdf.predicted_seconds) - log_actual).abs().mean() <= 0.6 * (
        math.log1p(median) - log_actual
    ).abs().mean()


@pytest.mark.parametrize(
    "job", [models.run_time_prediction, models.error_cause_classifier]
)
def test_reloaded_model_reproduces_predictions(spark, awkward_dir, tmp_path, job):
    predictions = collect_rows(job(spark, awkward_dir, output_dir=tmp_path))
    assert predictions and all(row[-1] is not None for row in predictions)
    assert_same_rows(
        job(spark, awkward_dir, output_dir=tmp_path, reuse_model=True), predictions
    )


def test_forecast_beats_weekday_mean_and_zero_baselines(spark, data_root):
    daily_pdf = models.daily_failure_forecast(spark, data_root / "sf0.1").toPandas()

    def compute_msle(forecast):
        return ((np.log1p(forecast) - np.log1p(daily_pdf.actual_failures)) ** 2).mean()

    assert compute_msle(daily_pdf.forecast) < min(
        compute_msle(daily_pdf.baseline), compute_msle(0)
    )


def test_old_failures_still_affect_forecast(spark):
    def run_forecast(*extra_failure_ages: int) -> list[tuple]:
        events = [
            (1, "FAILED", parse_ts("2025-03-01") - timedelta(days=age))
            for age in (1500, *range(1, 200, 3), *extra_failure_ages)
        ]
        history = make_history(spark, {1: ("load", "h", IN_SCOPE_SIGNATURE)}, events)
        return [
            row[4]
            for row in sorted(
                collect_rows(forecast_failures(history, date(2025, 3, 1)))
            )
        ]

    assert run_forecast(*range(1200, 1500, 7)) != pytest.approx(
        run_forecast(), abs=1e-3
    )


def test_input_size_and_attempt_count_features_are_not_clipped(spark):
    sizes = ["0", "1,000", "1e13", "1e15", "-1", "inf", "NaN", "many"]
    parameters_df = make_df(
        spark,
        "task_parameters",
        [(task_id, "input_rows", size) for task_id, size in enumerate(sizes)],
    )
    events_df = make_df(
        spark,
        "task_events",
        [(n, n % len(sizes), "RUNNING", parse_ts("2024-01-01")) for n in range(80)],
    )
    features_pdf = (
        build_failure_features(events_df, parameters_df, make_df(spark, "tasks", []))
        .toPandas()
        .sort_values("event_id")
    )
    assert list(features_pdf.has_input_size[:8]) == [True] * 4 + [False] * 4
    assert (np.diff(features_pdf.input_size[:4]) > 0).all() and (
        np.diff(features_pdf.tries[::8]) > 0
    ).all()


def test_forecast_does_not_leak_future_data(spark, awkward_dir, tmp_path):
    cutoff = date(2024, 3, 20)
    tables = generate_edge_case_tables()
    tables["task_events"] = [
        event
        for event in tables["task_events"]
        if event[3] and event[3] < parse_ts("2024-03-20")
    ]
    full_result = sorted(
        collect_rows(models.daily_failure_forecast(spark, awkward_dir, cut=cutoff))
    )
    truncated_result = sorted(
        collect_rows(
            models.daily_failure_forecast(spark, add_rows(tmp_path, tables), cut=cutoff)
        )
    )
    assert [row[4] for row in full_result] == pytest.approx(
        [row[4] for row in truncated_result], abs=1e-4
    )

    failure_filter = "WHERE event_name = 'FAILED' AND ts IS NOT NULL"
    failure_counts = Counter(
        query_shared_view(awkward_dir, "history", "client_id, ts::DATE", failure_filter)
    )
    assert len(full_result) == 28 * len(
        {client for client, day in failure_counts if day < cutoff}
    )
    for client, day, actual, baseline, forecast in full_result:
        lookback_days = [cutoff - timedelta(days=lag) for lag in range(1, 57)]
        weekday_counts = [
            failure_counts[client, past_day]
            for past_day in lookback_days
            if past_day.weekday() == day.weekday()
        ]
        assert (actual, baseline) == (
            failure_counts[client, day],
            sum(weekday_counts) / 8,
        )
        assert 0 <= forecast < math.inf


@pytest.mark.parametrize(("scale", "accuracy"), [("sf0.01", 0.6), ("sf0.1", 0.8)])
def test_cause_model_accuracy_on_held_out_labels(spark, data_root, scale, accuracy):
    files_pdf = (
        models.error_cause_classifier(spark, data_root / scale)
        .toPandas()
        .sort_values("file_path")
    )
    labelled_pdf = files_pdf[files_pdf.reviewed_cause.notna()]
    assert list(labelled_pdf.role) == [
        "train" if row_number % 5 else "test"
        for row_number in range(1, len(labelled_pdf) + 1)
    ]
    assert set(files_pdf.role[files_pdf.reviewed_cause.isna()]) == {"unreviewed"}
    test_pdf = labelled_pdf[labelled_pdf.role == "test"]
    assert (test_pdf.predicted_cause == test_pdf.reviewed_cause).mean() >= accuracy


def test_cause_model_handles_single_class_and_orphan_label(spark):
    terms_df = extract_log_terms(
        make_lines_df(spark, {"a": ["heap error"], "b": [""], "c": ["é"]})
    )
    files_df = assign_train_test_split(
        terms_df,
        make_df(spark, "log_labels", [("a", "memory"), ("b", None), ("gone", "disk")]),
    )
    predictions_df = predict_cause(
        fit_cause_model(files_df.where("role = 'train'")), files_df
    )
    assert_same_rows(
        predictions_df.select("file_path", "role", "predicted_cause"),
        [
            ("a", "train", "memory"),
            ("b", "unreviewed", "memory"),
            ("c", "unreviewed", "memory"),
        ],
    )


def test_failure_factors_match_python_reference(spark, awkward_dir):
    tables = generate_edge_case_tables()
    pair_by_task = {
        task_id: (name, host)
        for task_id, _, name, host in tables["tasks"]
        if name is not None and host is not None
    }
    event_counts = Counter(
        (pair_by_task[task_id], state)
        for _, task_id, state, _ in tables["task_events"]
        if task_id in pair_by_task
    )
    run_counts = {
        pair: count
        for (pair, state), count in event_counts.items()
        if state == "RUNNING"
    }
    edges_by_entity = defaultdict(list)
    for name, host in run_counts:
        edges_by_entity["name", name].append(((name, host), ("host", host)))
        edges_by_entity["host", host].append(((name, host), ("name", name)))
    failure_counts = {
        entity: sum(event_counts[pair, "FAILED"] for pair, _ in edges)
        for entity, edges in edges_by_entity.items()
    }
    factors = dict.fromkeys(edges_by_entity, 1.0)
    for entity_type, prior in [("name", 0), ("host", 1)] * 20:
        for entity, edges in edges_by_entity.items():
            if entity[0] == entity_type:
                expected_failures = sum(
                    run_counts[pair] * factors[neighbour] for pair, neighbour in edges
                )
                factors[entity] = (prior + failure_counts[entity]) / (
                    prior + expected_failures
                )
    expected = [
        (
            *entity,
            sum(run_counts[pair] for pair, _ in edges),
            failure_counts[entity],
            factors[entity],
        )
        for entity, edges in edges_by_entity.items()
    ]
    assert_same_rows(models.host_task_failure_factors(spark, awkward_dir), expected)


def test_templates_distinguish_variable_from_constant_tokens(spark):
    messages = [
        *(f"wrote {len(table)} rows to {table}" for table in TABLES),
        *(
            f"sorted {table} by {column}"
            for table, column in product(TABLES, ["band", "tier", "due_day", "zone"])
        ),
        *[
            "could not lock ledger, giving up",
            "could not lock parcel, giving up",
            "the ledger is closed",
        ],
        *[
            "slice 1 started",
            "slice 2 stopped",
            "id 0af3",
            "id c9",
            "see S:\\logs\\a.txt",
            "see /var/b",
            "",
        ],
        *["columns: a.x, b.y, c.z", "columns: d.x, e.y, f.z, g.w"],
    ]
    lines_df = make_lines_df(spark, {"a": messages})
    templates_df = mine_templates(
        union_log_sources(lines_df.union(lines_df), lines_df.limit(0))
    )
    assert dict(collect_rows(templates_df.select("template", "lines"))) == {
        "see <*>": 2,
        "wrote <*> rows to <*>": 5,
        "sorted <*> by <*>": 20,
        "could not lock <*>, giving up": 2,
        "the ledger is closed": 1,
        "slice <*> started": 1,
        "slice <*> stopped": 1,
        "columns: <*>": 2,
        "id <*>": 2,
        "": 1,
    }


def test_clusters_cover_unclassified_errors_and_propose_matching_rules(spark):
    rules = RuleSet(("error",), causes=(("memory", "Memory"),))
    files = {
        table: [f"LockError: the lease ran out on {table}", "MemoryError", "fine"]
        for table in TABLES
    }
    lease_error = "LockError: the lease ran out on"
    files["more"] = [
        f"Caused by: {lease_error} ledger",
        "Error 7",
        f"{lease_error} memory",
    ]
    clusters_df = cluster_unclassified_errors(make_lines_df(spark, files), rules)
    assert_same_rows(
        clusters_df.select(
            "template", "error_lines", "files", "proposed_pattern", "other_lines"
        ),
        [
            (f"{lease_error} <*>", 6, 6, lease_error.lower(), 1),
            ("Error <*>", 1, 1, "error", 0),
        ],
    )


def test_anomalous_logs_are_flagged_without_error_keywords(spark):
    load_lines = ["begin", "read 5 rows", "all done"]
    ship_lines = ["begin", "sent the parcel away", "all done"]
    files = {f"x/load{n}.log": load_lines for n in range(300)} | {
        f"x/ship{n}.log": ship_lines for n in range(30)
    }
    files["x/load0.log"] = [*load_lines, "clock moved backwards"]
    files["x/load1.log"] = load_lines * 40
    files["x/load2.log"] = ["begin", "read 1 rows", "read 2 rows"]
    tasks_df = make_df(
        spark,
        "tasks",
        [(task_id, path[2:-4], path[2:6], None) for task_id, path in enumerate(files)],
    )
    scored_rows = score_log_anomalies(
        make_lines_df(spark, files | {"stray": load_lines}), tasks_df
    ).collect()
    assert len(scored_rows) == 331
    assert {row.file_path: row.reason for row in scored_rows if row.is_unusual} == {
        "x/load0.log": "rare_message",
        "x/load1.log": "unusual_length",
        "x/load2.log": "missing_message",
    }
    assert (
        max(scored_rows, key=lambda row: row.score).rarest_template
        == "clock moved backwards"
    )


def test_detects_anomalies_injected_into_sample_logs(spark, data_root):
    data_dir = data_root / "sf0.1"
    rng = random.Random(3)
    file_lines_query = "SELECT file_path, list(line ORDER BY pos) FROM (SELECT DISTINCT * FROM script_lines) GROUP BY 1"
    files = dict(run_sql(data_dir, file_lines_query)[1])
    finished_paths = [
        path
        for path, lines in sorted(files.items())
        if len(lines) > 9 and "steps finished" in lines[-1]
    ]
    control_path, *anomaly_paths = rng.sample(
        [path for path in finished_paths if LINK in files[path][1]], 241
    )
    files[control_path][1] = files[control_path][1].replace(
        f"{LINK}S:", f"{LINK}S:/my own folder"
    )
    # Inject synthetic anomalies: a random message, a repeated message, truncation and a line from another task type.
    for index, path in enumerate(anomaly_paths):
        head, tail = files[path][:5], files[path][5:]
        words = ("".join(rng.choices("qxzvw", k=6)) for _ in range(rng.randint(2, 9)))
        random_line = f"{head[0][:23]}|clock|INFO|{' '.join(words)}"
        other_task_line = f"{head[0][:23]}|{'intake' if '/export.' in path else 'export'}|INFO|step 1 started"
        anomalies = (
            [*head, random_line, *tail],
            head + head[-1:] * 40 + tail,
            head,
            [*head, other_task_line, *tail],
        )
        files[path] = anomalies[index % 4]

    scored_df = score_log_anomalies(
        make_lines_df(spark, files), *read_tables(spark, data_dir, "tasks")
    )
    flagged = dict(
        collect_rows(scored_df.where("is_unusual").select("file_path", "reason"))
    )
    true_positives = len(flagged.keys() & anomaly_paths)
    assert true_positives >= 0.9 * len(anomaly_paths) and true_positives >= 0.9 * len(
        flagged
    )
    assert control_path not in flagged
    assert scored_df.where(
        f"reason = 'rare_message' AND contains(rarest_template, '{LINK}')"
    ).isEmpty()
