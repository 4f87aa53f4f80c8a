"""Boundary tests for monitoring, lineage and schema change detection."""

from collections import defaultdict
from datetime import date, datetime, timedelta

from tests.support import NOON, make_input_df, collect_sorted_tuples
from tunelake.operators import lineage, monitoring, schema_changes
from tunelake.registry import CONTRACTS

QUERIES_USED = ("lineage_impact", "registry_schema_drift")


def make_task_runs(spark, *attempts):
    """Build a task_runs DataFrame, defaulting to successful attempts of one task on consecutive days."""
    task_defaults = {
        "workspace_id": 1,
        "task_name": "load",
        "stage": "ingest",
        "run_state": "success",
        "try_number": 1,
    }
    daily_defaults = [
        {"attempt_id": i, "logical_date": date(2025, 3, 9) + timedelta(i)}
        for i in range(len(attempts))
    ]
    return make_input_df(
        spark,
        "task_runs",
        [
            task_defaults | day | attempt
            for day, attempt in zip(daily_defaults, attempts)
        ],
    )


def test_volume_drop_of_exactly_20_percent_does_not_alert(spark):
    runs_df = make_task_runs(
        spark, *({"row_count": count} for count in (100, 80, None, 63, 0, 0))
    )
    drift_df = monitoring.volume_drift(runs_df).sort("logical_date")
    assert [row.alert for row in drift_df.collect()] == [
        False,
        False,
        True,
        True,
        False,
    ]


def test_sla_status_boundaries(spark):
    epsilon = timedelta(microseconds=1)
    risk_window = timedelta(minutes=30)
    offsets = (-risk_window - epsilon, -risk_window, timedelta(0), epsilon)
    attempts = [
        {"ended_at": datetime(2025, 3, 9 + day, 4) + offset}
        for day, offset in enumerate(offsets)
    ]
    compliance_df = monitoring.sla_compliance(
        make_task_runs(spark, *attempts, {})
    ).sort("logical_date")
    assert [row.status for row in compliance_df.collect()] == [
        "on_time",
        "at_risk",
        "at_risk",
        "missed",
        "missed",
    ]


def test_gap_of_exactly_26_hours_is_not_a_missed_run(spark):
    runs_df = make_task_runs(
        spark,
        *(
            {"started_at": NOON + timedelta(hours=hours)}
            for hours in (0, 0, 26, 53, 500)
        ),
    )
    assert collect_sorted_tuples(
        monitoring.missed_runs(runs_df, NOON + timedelta(hours=83.5)), "gap_hours"
    ) == [(27.0,), (30.5,)]


def find_paths_bfs(edges):
    successors = defaultdict(set)
    for source, target in edges:
        successors[source].add(target)
    paths = set()
    for start in list(successors):
        visited, frontier, hops = {start}, {start}, 0
        while (
            frontier := {target for node in frontier for target in successors[node]}
            - visited
        ):
            visited, hops = visited | frontier, hops + 1
            paths |= {(start, node, hops) for node in frontier}
    return sorted(paths)


def test_lineage_with_long_cycle_and_shortcut_edge(spark):
    edges = [(str(i), str((i + 1) % 18)) for i in range(18)] + [
        ("2", "6"),
        ("4", "4"),
        ("root", "0"),
    ]
    attempts = [
        {"input_datasets": [source, None, ""], "output_dataset": target}
        for source, target in edges
    ]
    paths_df = lineage.compute_shortest_paths(
        lineage.extract_lineage_edges(make_task_runs(spark, *attempts))
    )
    assert sorted(collect_sorted_tuples(paths_df)) == find_paths_bfs(edges)


def test_run_log_lineage_matches_bfs(result, duck):
    edges = duck.sql(
        "SELECT unnest(input_datasets), output_dataset FROM task_runs WHERE run_state = 'success'"
    )
    expected = find_paths_bfs(edge for edge in edges.fetchall() if all(edge))
    assert sorted(tuple(row.values()) for row in result("lineage_impact")) == expected


def test_schema_changes_across_attempt_id_buckets(spark):
    schema_versions = [
        [
            ("a", "int", None),
            ("a", "text", True),
            None,
            (None, "int", True),
            ("b", None, True),
        ],
        [("b", None, False), ("a", "int", False), ("c", "int", None)],
        [("a", None, True), ("b", None, True), ("d", "int", True)],
    ]
    same_day = {"logical_date": date(2025, 4, 1)}
    attempts = [
        same_day | {"attempt_id": i << 30, "output_fields": fields}
        for i, fields in enumerate(schema_versions)
    ]
    changes_df = schema_changes.build_schema_changelog(make_task_runs(spark, *attempts))
    assert collect_sorted_tuples(
        changes_df, "field_name", "change_type", "breaking"
    ) == [
        ("a", "retyped", True),
        ("b", "made_optional", True),
        ("b", "made_required", True),
        ("c", "added", False),
        ("c", "removed", True),
        ("d", "added", True),
    ]


def test_registry_schema_drift_matches_reference(result, duck):
    latest_schemas = duck.sql(
        """SELECT workspace_id, task_name, last(output_fields ORDER BY logical_date, attempt_id) FROM task_runs
        WHERE run_state = 'success' AND output_fields IS NOT NULL GROUP BY ALL"""
    ).fetchall()
    registered_schemas = {
        contract.task_name: {field.name: field.data_type for field in contract.fields}
        for contract in CONTRACTS.values()
    }
    expected = set()
    for workspace, task, fields in (
        row for row in latest_schemas if row[1] in registered_schemas
    ):
        old, new = registered_schemas[task], {
            field["name"]: field["data_type"] for field in reversed(fields) if field
        }
        for name in {name for name, _ in old.items() ^ new.items()} - {None}:
            change_type = (
                "added"
                if name not in old
                else "removed" if name not in new else "retyped"
            )
            expected.add(
                (workspace, task, name, change_type, old.get(name), new.get(name))
            )
    assert {tuple(row.values()) for row in result("registry_schema_drift")} == expected


def test_deadline_impact_counts_only_downstream_datasets(spark):
    def make_attempt(name, input_datasets, **overrides):
        on_time = {"logical_date": NOON.date(), "ended_at": datetime(2025, 4, 1, 0, 1)}
        return (
            on_time
            | {
                "task_name": name,
                "input_datasets": input_datasets,
                "output_dataset": name,
            }
            | overrides
        )

    attempts = [
        make_attempt("a", ["source"]),
        make_attempt("b", ["a"], ended_at=NOON),
        make_attempt("c", ["b"]),
        make_attempt("d", ["c", "a"]),
    ]
    runs_df = make_task_runs(
        spark,
        *attempts,
        make_attempt("e", ["b"]),
        make_attempt("leaf", ["a"], run_state="failed"),
    )
    impact_df = lineage.compute_deadline_impact(runs_df)
    assert collect_sorted_tuples(
        impact_df, "dataset", "downstream_datasets", "depth"
    ) == [("b", 3, 2), ("leaf", 0, 0)]
