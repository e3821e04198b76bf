"""Uniqueness, null and value checks on any table, in a single scan."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)
from pyspark.sql.types import ArrayType

from hoplake import schemas
from hoplake.functions.columns import named, percent, total

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Rule:
    """A validation rule for one column. ``metric`` counts the rows where ``is_broken`` is true."""

    metric: str
    column: str
    is_broken: Callable[[Column], Column]


def one_of(column: str, accepted: Sequence[str]) -> Rule:
    """Require non-null values to be in ``accepted``."""
    return Rule("unaccepted", column, lambda value: ~value.isin(*accepted))


def matches(column: str, pattern: str) -> Rule:
    """Require non-null values to fully match the regex ``pattern``."""
    return Rule("malformed", column, lambda value: ~value.rlike(rf"\A(?:{pattern})\z"))


def within(column: str, low: float, high: float) -> Rule:
    """Require non-null values to be between ``low`` and ``high``, inclusive. NaN is out of range."""
    return Rule("out_of_range", column, lambda value: ~value.between(low, high))


@dataclass(frozen=True)
class Checks:
    """A table's data quality checks: a composite unique key, non-null columns and value rules."""

    unique_keys: Sequence[str] = ()
    not_null: Sequence[str] = ()
    values: Sequence[Rule] = ()

    @property
    def rules(self) -> dict[str, Rule]:
        """The row-level rules, keyed by counter name."""
        rules = [*(Rule("NULLs", name, isnull) for name in self.not_null), *self.values]
        return {f"broken_{index}": rule for index, rule in enumerate(rules)}

    def counters(
        self,
        row_filter: Column | None = None,
        resolve_column: Callable[[str], Column] = col,
    ) -> dict[str, Column]:
        """Build ``total_count`` and per-rule violation counts over rows matching ``row_filter``."""
        row_filter = lit(True) if row_filter is None else row_filter
        return {"total_count": count_if(row_filter)} | {
            counter: count_if(row_filter & rule.is_broken(resolve_column(rule.column)))
            for counter, rule in self.rules.items()
        }


def validate(
    df: DataFrame, checks: Checks, by: Sequence[str] = (), table: str = "the table"
) -> DataFrame:
    """Return one metric row per check, for the whole table or for each ``by`` group.

    ``duplicates`` counts the key values that occur more than once, treating null as a value, and
    ``NULLs`` counts the nulls in a column. A check without columns is skipped with a warning; the
    warning is suppressed when only value rules are configured.

    Only keys and partially aggregated counters are shuffled, so hot keys do not cause skew.
    """
    if checks.unique_keys or checks.not_null or not checks.values:
        for metric, columns in {
            "duplicates": checks.unique_keys,
            "NULLs": checks.not_null,
        }.items():
            if not columns:
                warn_of_skipped_check(table, metric)
    keys = {f"key_{index}": col(name) for index, name in enumerate(checks.unique_keys)}
    key_counts = df.groupBy(*by, *named(keys)).agg(*named(checks.counters()))
    return aggregate_key_metrics(key_counts, checks, by)


def warn_of_skipped_check(table: str, metric: str) -> None:
    log.warning("The check of %s for %s is skipped: it names no columns", table, metric)


def aggregate_key_metrics(
    key_counts: DataFrame, checks: Checks, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate per-key ``Checks.counters`` into metric rows for each group."""
    totals = key_counts.groupBy(*by).agg(
        count_if(col("total_count") > 1).alias("duplicates"),
        *[total(counter).alias(counter) for counter in ("total_count", *checks.rules)],
    )
    return unpivot_metrics(totals, checks, by)


def unpivot_metrics(
    totals: DataFrame, checks: Checks, by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot each group's ``duplicates`` and ``Checks.counters`` into one row per check."""

    def build_metric(name: str, column_label: str, counter: str) -> Column:
        violation_pct = coalesce(percent(counter, "total_count"), lit(0.0))
        metric_struct = struct(
            lit(name), lit(column_label), counter, "total_count", violation_pct
        )
        return metric_struct.cast(schemas.METRICS)

    metrics = [
        build_metric(rule.metric, rule.column, counter)
        for counter, rule in checks.rules.items()
    ]
    if checks.unique_keys:
        metrics.insert(
            0, build_metric("duplicates", ",".join(checks.unique_keys), "duplicates")
        )
    return totals.select(*by, inline(array(*metrics).cast(ArrayType(schemas.METRICS))))
