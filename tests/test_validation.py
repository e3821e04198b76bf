"""Test uniqueness, null and value checks."""

from hoplake import schemas
from hoplake.operators.check_suite import TableChecks, run_suite
from hoplake.operators.validation import Checks, matches, one_of, validate, within
from tests.support import create_df, collect_sorted_tuples

SCHEMA = "team string, shirt int, height double"
ROWS = [
    ("a", 1, 1.8),
    ("a", 1, 1.8),
    ("a", 1, float("nan")),
    ("b\n", None, None),
    ("b\n", None, 9.0),
    ("", 1, 2.0),
    (None, 2, 1.0),
    ("c", 2, 0.5),
]


def test_uniqueness_check_counts_duplicated_keys_including_nulls(spark):
    metrics_df = validate(
        create_df(spark, SCHEMA, ROWS), Checks(["team", "shirt"], ["team", "height"])
    )

    assert [tuple(row) for row in metrics_df.collect()] == [
        ("duplicates", "team,shirt", 2, 8, 25.0),
        ("NULLs", "team", 1, 8, 12.5),
        ("NULLs", "height", 1, 8, 12.5),
    ]


def test_value_rules_ignore_nulls(spark):
    rules = [one_of("team", ["a", "c"]), matches("team", "a|b"), within("height", 1, 2)]

    metrics_df = validate(create_df(spark, SCHEMA, ROWS), Checks(values=rules))

    assert collect_sorted_tuples(metrics_df, "metric", "invalid_count") == [
        ("malformed", 4),
        ("out_of_range", 3),
        ("unaccepted", 3),
    ]


def test_checks_run_per_group(spark):
    metrics_df = validate(
        create_df(spark, SCHEMA, ROWS), Checks(["team"]), by=["shirt"]
    )

    assert collect_sorted_tuples(
        metrics_df, "shirt", "invalid_count", "total_count"
    ) == [
        (None, 1, 2),
        (1, 1, 4),
        (2, 0, 2),
    ]


def test_check_without_columns_is_skipped(spark):
    df = create_df(spark, SCHEMA, ROWS)

    assert collect_sorted_tuples(
        validate(df, Checks(not_null=["shirt"])), "metric"
    ) == [("NULLs",)]
    assert collect_sorted_tuples(
        validate(df, Checks(unique_keys=["shirt"])), "metric"
    ) == [("duplicates",)]


def test_no_checks_returns_empty_df_with_metrics_schema(spark):
    metrics_df = validate(create_df(spark, SCHEMA, ROWS), Checks())

    assert metrics_df.isEmpty()
    assert metrics_df.schema.simpleString() == schemas.METRICS.simpleString()


def test_empty_table_reports_zero_violations(spark):
    metrics_df = validate(create_df(spark, SCHEMA, []), Checks(["team"], ["shirt"]))

    assert collect_sorted_tuples(metrics_df) == [
        ("NULLs", "shirt", 0, 0, 0.0),
        ("duplicates", "team", 0, 0, 0.0),
    ]


def test_check_without_columns_logs_warning(spark, caplog):
    validate(spark.range(1), Checks(not_null=["id"]))

    assert "duplicates is skipped" in caplog.text and "NULLs" not in caplog.text


def test_suite_counts_orphans_and_warns_once_per_skipped_check(spark, caplog):
    child_df = create_df(spark, "of long", [(1,), (5,), (5,), (None,)])
    tables = {"parents": spark.range(2), "kids": child_df}

    report_df = run_suite(
        tables, {"kids": TableChecks(links={"of": ("parents", "id")})}
    )

    assert collect_sorted_tuples(report_df) == [
        ("kids", "NULLs", None, None, 4, None, "skipped"),
        ("kids", "duplicates", None, None, 4, None, "skipped"),
        ("kids", "orphans", "of", 2, 4, 50.0, "failed"),
    ]
    assert caplog.text.count("check of kids") == 2
