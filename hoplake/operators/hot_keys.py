"""Data skew detection: find hot keys that have too many rows for a single task."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, count, desc, expr, lit, xxhash64

log = logging.getLogger(__name__)

# Session config key for the row count above which a key is considered hot.
HOT_KEY_ROWS = "spark.hoplake.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

MAX_HOT_KEYS = 10_000

_SAMPLES_PER_HOT_KEY = 50


@dataclass(frozen=True)
class HotKeys:
    """Up to ``MAX_HOT_KEYS`` key hashes, each with the estimated number of tasks its rows need."""

    key_types: Mapping[str, str]
    tasks: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.tasks)

    def match(self) -> Column:
        """Return a predicate matching rows with a hot key, even if the key column types differ."""
        if not self.tasks:
            return lit(False)
        keys = ", ".join(
            f"try_cast(`{key}` AS {dtype})" for key, dtype in self.key_types.items()
        )
        return expr(
            f"xxhash64({keys}) IN ({', '.join(f'{key}L' for key in self.tasks)})"
        )


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    min_rows: int | None = None,
    at_most: int | None = None,
) -> HotKeys:
    """Estimate which keys have more than ``min_rows`` rows, sampling to minimize the shuffle.

    The estimate only selects the execution strategy. Whether or not a hot key is detected, all its
    rows are processed and the result is the same. Pass a known upper bound on the row count as
    ``at_most`` to skip the scan when no key can be hot.
    """
    min_rows = min_rows or int(
        df.sparkSession.conf.get(HOT_KEY_ROWS, str(DEFAULT_HOT_KEY_ROWS))
    )
    key_types = dict(df.select(*keys).dtypes)
    if at_most is not None and at_most <= min_rows:
        return HotKeys(key_types, {})
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    top_keys = (
        df.select(xxhash64(*keys).alias("key"))
        .sample(fraction, seed=0)
        .groupBy("key")
        .agg(ceil(count("*") / (fraction * min_rows)).alias("tasks"))
        .filter("tasks > 1")
        .orderBy(desc("tasks"))
        .limit(MAX_HOT_KEYS)
    )
    tasks = dict(top_keys.collect())
    if len(tasks) == MAX_HOT_KEYS:
        log.warning(
            "Splitting only the %d largest of %s; raise %s",
            len(tasks),
            keys,
            HOT_KEY_ROWS,
        )
    return HotKeys(key_types, tasks)
