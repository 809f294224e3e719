"""Tests for clustering error messages by cause. All messages are synthetic."""

from landfall.functions.clock import utc_datetime
from landfall.operators.error_causes import error_causes
from landfall.plans.monitoring.jobs import cluster_run_errors
from tests.support import normalize_rows, run_sql, collect_sorted

MESSAGES = {
    "ERROR disk full on <name> after <n> ms": [
        "ERROR disk full on node-1.invalid after 12 ms",
        "ERROR disk full on spare.invalid after 9000 ms\n    at copy.step(line 3)\n    at copy.run(line 70)",
        "ERROR disk full on node-2.invalid after 1 ms\n    a",
        "ERROR disk full on node-2.invalid after 5 ms",
        "ERROR disk fu",
    ],
    "ERROR bad value in row <n> of <*>": [
        "ERROR bad value in row 1 of loans",
        "ERROR bad value in row 22 of members",
        "ERROR bad value in row 333 of cards",
        "ERROR bad value in row 4 of Month End",
    ],
    "ERROR cannot write <path> (<n> rows)": [
        "ERROR cannot write s3://one/a/Month End/ (5 rows)",
        "ERROR cannot write s3://two/b/loans/ (0 rows)",
    ],
    "ERROR disk missing on <name> after <n> ms": [
        "ERROR disk missing on node-1.invalid after 12 ms"
    ],
    "ERROR": ["ERROR"],
}


def test_groups_variant_and_truncated_messages_by_cause(frame):
    messages = [message for group in MESSAGES.values() for message in group] + [
        None,
        "WARN slow",
        " ERROR indented",
    ]
    lines = [
        (line_no % 3, line_no, utc_datetime(2024, 1, 1), message)
        for line_no, message in enumerate(messages)
    ]
    log_df = frame(
        lines + lines[:4],
        "run_id bigint, line_no bigint, logged_at timestamp, message string",
    )
    causes_df = error_causes(
        log_df, frame([(0, "first"), (1, "second")], "run_id bigint, job_name string")
    )

    totals = collect_sorted(
        causes_df.select("cause", "cause_errors", "example").distinct()
    )
    assert {cause: errors for cause, errors, _ in totals} == {
        cause: len(group) for cause, group in MESSAGES.items()
    }
    assert all(
        example in MESSAGES[cause] and example != "ERROR disk fu"
        for cause, _, example in totals
    )
    disk_full_df = causes_df.filter(causes_df.cause.startswith("ERROR disk full"))
    assert collect_sorted(
        disk_full_df.select("job_name", "job_errors", "cause_jobs")
    ) == [
        (None, 1, 2),
        ("first", 2, 2),
        ("second", 2, 2),
    ]


def test_assigns_each_error_line_to_exactly_one_cause(spark, data_dir):
    job_errors_df = (
        cluster_run_errors(spark, data_dir).groupBy("job_name").sum("job_errors")
    )
    expected = run_sql(
        data_dir,
        "SELECT job_name, count(*) FROM (SELECT DISTINCT * FROM run_log) LEFT JOIN job_runs USING (run_id)"
        " WHERE message LIKE 'ERROR%' GROUP BY job_name",
    )
    assert dict(collect_sorted(job_errors_df)) == dict(normalize_rows(expected))


def test_clusters_large_log_into_few_causes(spark, data_root):
    causes = (
        cluster_run_errors(spark, str(data_root / "sf0.1"))
        .select("cause", "cause_errors")
        .distinct()
        .collect()
    )
    assert sum(cause.cause_errors for cause in causes) > 1000 and 5 <= len(causes) <= 10
