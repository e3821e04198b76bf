"""Keyed tables whose upsert cost scales with the size of the change, not of the table."""

from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hoplake.sources.folders import Folder
from hoplake.sources.layers import Layer

# Newer parts are compacted into an older one once they exceed this fraction of its row count.
MERGE_SHARE = 0.25


class _Part(NamedTuple):
    slot: int
    rows: int


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, merge-on-read table of a base and a few progressively smaller deltas.

    Each part is a Parquet folder. Keys must be non-null, and each key resolves to its rows in the
    newest part that contains it. A version is committed by a marker file listing its parts, so an
    interrupted update leaves the previous version current. Later updates overwrite folders that
    neither of the last two versions references.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: tuple[str, ...]
    partition_by: tuple[str, ...] = ()

    @property
    def version(self) -> int:
        """The latest committed version, or -1 for a new table."""
        return max(self._versions(), default=-1)

    def read(self) -> DataFrame:
        """Return the current snapshot. It stays readable through the next update."""
        return self._combined(self._parts())

    def upsert(self, updates_df: DataFrame, version: int | None = None) -> None:
        """Upsert ``updates_df``, replacing all rows with matching keys. It is evaluated once.

        This is a no-op if the table has already reached ``version``, as with a replayed batch.
        """
        self._update(
            self._parts(), updates_df, self.version + 1 if version is None else version
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        self._update([], rows, self.version + 1)

    def _update(
        self, retained_parts: list[_Part], updates_df: DataFrame, version: int
    ) -> None:
        if version <= self.version:
            return
        new_part = self._write(updates_df, self._parts())
        parts = [*retained_parts, new_part] if new_part.rows else retained_parts
        for index, older in enumerate(parts):
            if (
                sum(newer.rows for newer in parts[index + 1 :])
                > MERGE_SHARE * older.rows
            ):
                compacted_part = self._write(self._combined(parts[index:]), parts)
                parts = [*parts[:index], compacted_part]
                break
        self._markers().mark(
            "-".join(
                [str(version), *(f"{slot}x{row_count}" for slot, row_count in parts)]
            )
        )

    def _write(self, rows: DataFrame, active_parts: list[_Part]) -> _Part:
        slot = next(
            slot for slot in count() if all(slot != part.slot for part in active_parts)
        )
        return _Part(slot, self._layer(slot).write(rows))

    def _combined(self, parts: list[_Part]) -> DataFrame:
        """Merge parts by key. Each anti join needs only the keys of the smaller, newer parts."""
        if not parts:
            return self.spark.range(0).drop("id").to(self.schema)
        *older_dfs, merged_df = (self._layer(part.slot).read() for part in parts)
        for part_df in reversed(older_dfs):
            merged_df = merged_df.unionByName(
                part_df.join(merged_df, list(self.keys), "left_anti")
            )
        return merged_df

    def _layer(self, slot: int) -> Layer:
        return Layer(
            self.spark, f"{self.path}/part-{slot}", self.schema, self.partition_by
        )

    def _markers(self) -> Folder:
        return Folder(self.spark, f"{self.path}/versions")

    def _versions(self) -> dict[int, list[str]]:
        markers = (name.split("-") for name in self._markers().names())
        return {int(version): parts for version, *parts in markers}

    def _parts(self) -> list[_Part]:
        _, parts = max(self._versions().items(), default=(-1, []))
        return [_Part(*map(int, part.split("x"))) for part in parts]
