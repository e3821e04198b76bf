"""Rule-based cleaning of all-string records: one filter and one projection, batch or streaming."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    trim,
    upper,
    when,
)

from hoplake.functions.text import empty_to_null, is_present

# Optional minus, digits, a dot and optional digits. A trailing newline is allowed.
PLAIN_DECIMAL = r"^-?[0-9]+\.[0-9]*\n?\z"


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning rules for a table.

    Attributes:
        required: A row is dropped if any of these columns is null or empty before trimming.
        trimmed: Columns to trim of leading and trailing spaces.
        upper_cased: Columns to convert to upper case.
        defaults: Fill value for nulls, per column. These are intended as partition columns, and
            a directory name cannot be empty, so empty strings in them become null.
        blank_as_missing: Replace empty strings with the default too, instead of null.
        flags: New column -> (column, pattern): whether the pattern occurs in the column.
        decimals: New column -> column: cast to double if it is a plain decimal, else null.
        first_of: New column -> columns to coalesce, in order.
    """

    required: Sequence[str] = ()
    trimmed: Sequence[str] = ()
    upper_cased: Sequence[str] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    blank_as_missing: bool = False
    flags: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    decimals: Mapping[str, str] = field(default_factory=dict)
    first_of: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @property
    def rewritten(self) -> list[str]:
        """The columns whose values cleaning may change."""
        return list(dict.fromkeys([*self.trimmed, *self.upper_cased, *self.defaults]))

    def is_kept(self) -> Column:
        return reduce(and_, map(is_present, self.required), lit(True))

    def reject_reason(self) -> Column:
        """Return ``null_COLUMN``/``empty_COLUMN`` for the first missing required value, or null."""
        reasons = [
            when(col(name).isNull(), f"null_{name}").when(
                col(name) == "", f"empty_{name}"
            )
            for name in self.required
        ]
        return coalesce(*reasons, lit(None).cast("string"))

    def standard_value(self, name: str) -> Column:
        """Return the column with its trim, upper-case and default rules applied."""
        value = col(name)
        if name in self.trimmed:
            value = trim(value)
        if name in self.upper_cased:
            value = upper(value)
        if name not in self.defaults:
            return value
        default = lit(self.defaults[name])
        if self.blank_as_missing:
            return coalesce(empty_to_null(value), default)
        return empty_to_null(coalesce(value, default))

    def derived_columns(self) -> dict[str, Column]:
        """Return the derived column expressions, to be applied after standardization."""
        return {
            **{
                target: col(source).rlike(pattern)
                for target, (source, pattern) in self.flags.items()
            },
            **{
                target: plain_decimal(col(source))
                for target, source in self.decimals.items()
            },
            **{target: coalesce(*sources) for target, sources in self.first_of.items()},
        }


def plain_decimal(text: Column) -> Column:
    """Cast to double if the whole string matches ``PLAIN_DECIMAL``, otherwise return null."""
    return when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def standardize(df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Apply the trim, upper-case and default rules without dropping any rows."""
    return df.withColumns(
        {name: rules.standard_value(name) for name in rules.rewritten}
    )


def clean(df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Drop incomplete rows, standardize the rest and add the derived columns."""
    return standardize(df.filter(rules.is_kept()), rules).withColumns(
        rules.derived_columns()
    )


def get_rejected_rows(df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return the rows that ``clean`` drops, unchanged, with a rejection ``reason``."""
    return df.filter(~rules.is_kept()).withColumn("reason", rules.reject_reason())


def measure_rule_impact(df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Count the values each rule changes in valid rows, per rewritten column, in a single pass."""

    def count_changes(name: str) -> Column:
        value = col(name)
        is_padded = value.startswith(" ") | value.endswith(" ")
        metrics = {
            "trimmed": (rules.trimmed, is_padded),
            "emptied": (rules.trimmed, is_padded & (trim(value) == "")),
            "recased": (rules.upper_cased, upper(value) != value),
            "defaulted": (rules.defaults, value.isNull()),
        }
        counts = [
            count_if(is_changed if name in columns else lit(False)).alias(metric)
            for metric, (columns, is_changed) in metrics.items()
        ]
        return struct(
            lit(name).alias("column_name"), count("*").alias("kept_rows"), *counts
        )

    per_column = array(*map(count_changes, rules.rewritten)).alias("per_column")
    return df.filter(rules.is_kept()).agg(per_column).select(inline("per_column"))
