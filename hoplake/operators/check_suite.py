"""A declarative suite of data quality checks for multiple tables and their foreign keys."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when, zeroifnull

from hoplake.functions.columns import percent, total
from hoplake.operators.validation import Checks, validate, warn_of_skipped_check

_RESULT_COLUMNS = ("metric", "column_or_keys", "invalid_count")


@dataclass(frozen=True)
class TableChecks:
    """Checks for one table. ``links`` maps each foreign key to its referenced (table, column)."""

    unique_keys: Sequence[str] = ()
    not_null: Sequence[str] = ()
    links: Mapping[str, tuple[str, str]] = field(default_factory=dict)


def run_suite(
    tables: Mapping[str, DataFrame], suite: Mapping[str, TableChecks]
) -> DataFrame:
    """Return one row per table and check, with a ``status`` of passed, failed or skipped.

    Reports the ``validate`` metrics plus ``orphans``: rows whose foreign key has no match in the
    referenced column. A metric not configured for a table produces a skipped row and a warning.
    """
    reports = []
    for table_name, checks in suite.items():
        results = reduce(
            DataFrame.union, _run_table_checks(tables, table_name, checks)
        ).toDF(*_RESULT_COLUMNS)
        invalid_count = col("invalid_count")
        row_count = lit(tables[table_name].count()).cast("long")
        pct_invalid = when(
            invalid_count.isNotNull(), zeroifnull(percent(invalid_count, row_count))
        )
        status = (
            when(invalid_count == 0, "passed")
            .when(invalid_count > 0, "failed")
            .otherwise("skipped")
        )
        report = results.select(lit(table_name).alias("table_name"), "*")
        reports.append(
            report.withColumns(
                dict(total_count=row_count, pct_invalid=pct_invalid, status=status)
            )
        )
    return reduce(DataFrame.unionByName, reports)


def _run_table_checks(
    tables: Mapping[str, DataFrame], table_name: str, checks: TableChecks
) -> Iterator[DataFrame]:
    df = tables[table_name]
    yield validate(
        df, Checks(checks.unique_keys, checks.not_null), table=table_name
    ).select(*_RESULT_COLUMNS)
    for foreign_key, (parent_table, parent_column) in checks.links.items():
        key_counts = (
            df.groupBy(col(foreign_key).alias("value"))
            .count()
            .filter("value IS NOT NULL")
        )
        parent_keys = (
            tables[parent_table].select(col(parent_column).alias("value")).distinct()
        )
        orphans = key_counts.join(parent_keys, "value", "left_anti")
        yield orphans.select(lit("orphans"), lit(foreign_key), total("count"))
    if not checks.links:
        warn_of_skipped_check(table_name, "orphans")
    columns_by_metric = {
        "duplicates": checks.unique_keys,
        "NULLs": checks.not_null,
        "orphans": checks.links,
    }
    for metric in (
        metric for metric, columns in columns_by_metric.items() if not columns
    ):
        yield df.sparkSession.range(1, numPartitions=1).select(
            *map(lit, (metric, None, None))
        )
