"""Incrementally maintained counts of current listings by brewery type and location."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, inline, lit, struct
from pyspark.sql.types import StructType

from hoplake import schemas
from hoplake.operators.joins import join_lookup
from hoplake.sources.keyed_table import KeyedTable
from hoplake.sources.layers import Layer
from hoplake.sources.scratch import materialize, materialize_and_count

GROUP_COLUMNS = ("brewery_type", *schemas.PLACE)

# Each ID is counted in the group of its latest row, found by taking the max of this struct.
_STATE_SCHEMA = StructType(
    [schemas.SILVER[name] for name in ("ingestion_timestamp", *GROUP_COLUMNS)]
)
_LISTINGS_SCHEMA = schemas.schema(StructType([schemas.SILVER["id"]]), now=_STATE_SCHEMA)
_COUNTS_SCHEMA = StructType(
    [schemas.GOLD[name] for name in (*GROUP_COLUMNS, "breweries_qty")]
)


class RunningCounts:
    """Persisted counts, with a state table that tracks the current group of each ID.

    An update upserts only the IDs whose latest row changed. The counts are double-buffered across
    two directories and the state table's version selects the active one, so an interrupted update
    leaves the last committed state intact.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._listings = KeyedTable(
            spark, f"{path}/listings", _LISTINGS_SCHEMA, ("id",)
        )

    def read(self) -> DataFrame:
        """Return the current counts. The DataFrame remains readable through the next update."""
        if (version := self._listings.version) < 0:
            return self._spark.range(0).drop("id").to(_COUNTS_SCHEMA)
        return self._counts(version).read()

    def apply(self, listings: DataFrame) -> None:
        """Update the counts for new IDs and for IDs whose latest row is in a different group.

        Rows that were already applied or are older than the stored state are ignored.
        """
        changes, change_count = materialize_and_count(
            _get_state_changes(self._listings.read(), listings)
        )
        if not change_count:
            return
        counts = (
            self.read()
            .unionByName(_compute_count_deltas(changes))
            .groupBy(*GROUP_COLUMNS)
            .agg(F.sum("breweries_qty").alias("breweries_qty"))
            .filter("breweries_qty > 0")
        )
        self._counts(self._listings.version + 1).write(counts, rebalance=False)
        self._listings.upsert(changes)

    def _counts(self, version: int) -> Layer:
        return Layer(self._spark, f"{self._path}/counts-{version % 2}", _COUNTS_SCHEMA)


def _get_state_changes(existing: DataFrame, listings: DataFrame) -> DataFrame:
    """Return changed IDs with their ``now`` and ``before`` states (``before`` is null if new)."""
    latest_state = F.max(struct(*_STATE_SCHEMA.names).cast(_STATE_SCHEMA)).alias("now")
    incoming = materialize(listings.groupBy("id").agg(latest_state))
    matched = join_lookup(existing, incoming.select("id"), ["id"], "left_semi")
    joined = incoming.join(matched.toDF("id", "before"), "id", "left")
    return joined.filter("before IS NULL OR before < now")


def _compute_count_deltas(changes: DataFrame) -> DataFrame:
    """Emit -1 for the old group and +1 for the new group of each ID whose group changed."""

    def get_group_key(state_col: str) -> Column:
        return col(state_col).dropFields("ingestion_timestamp")

    decrement = get_group_key("before").withField("breweries_qty", lit(-1))
    increment = get_group_key("now").withField("breweries_qty", lit(1))
    group_changes = changes.filter(
        ~get_group_key("before").eqNullSafe(get_group_key("now"))
    )
    return group_changes.select(inline(array_compact(array(decrement, increment))))
