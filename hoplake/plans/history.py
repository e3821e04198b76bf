"""Listing history derived from successive loads of the bronze layer.

Rows are deduplicated to one per id and load before any window function runs, so an id that
accounts for a large share of the table does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    explode,
    expr,
    first,
    floor,
    getbit,
    inline,
    isnull,
    lag,
    lead,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftleft,
    struct,
    trim,
    when,
)

from hoplake.functions.columns import to_wide_integer, percent
from hoplake.functions.geo import great_circle_km
from hoplake.functions.text import is_filled, is_present
from hoplake.operators.cleaning import standardize
from hoplake.plans.listings import LISTING_RULES, clean_listings, build_load_calendar
from hoplake.plans.maps import COORDINATES, is_located
from hoplake.schemas import PLACE, SOURCE_FIELDS

# A change to any of these fields creates a new version. Their order breaks ties between duplicates.
TRACKED_FIELDS = ("name", "brewery_type", "city", "phone", "website_url")

BEST_KNOWN_FIELDS = (
    "name",
    "brewery_type",
    "address_1",
    "city",
    "state",
    "postal_code",
    "country",
    "phone",
    "website_url",
)

_DATES_PER_MASK = 62


def _history_window() -> WindowSpec:
    return Window.partitionBy("id").orderBy("ingestion_timestamp")


def extract_snapshots(bronze: DataFrame) -> DataFrame:
    """Return one ``tracked`` struct per ``id`` and ``ingestion_timestamp``, keeping the greatest."""
    grouped = clean_listings(bronze).groupBy("id", "ingestion_timestamp")
    return grouped.agg(F.max(struct(*TRACKED_FIELDS)).alias("tracked"))


def build_scd2_versions(
    snapshots: DataFrame, current: DataFrame | None = None
) -> DataFrame:
    """Build SCD Type 2 versions (``valid_from`` to ``valid_to``) from ``extract_snapshots`` output.

    If the ``current`` versions of an existing history are given, the result includes and extends
    them. That history must end before the first snapshot.
    """
    timeline = snapshots.selectExpr(
        "id", "ingestion_timestamp", "tracked", "0 AS earlier_versions"
    )
    if current is not None:
        open_versions = current.select(
            "id", "valid_from", struct(*TRACKED_FIELDS), col("version_no") - 1
        )
        timeline = timeline.union(open_versions)
    is_unchanged = col("tracked").eqNullSafe(lag("tracked").over(_history_window()))
    version_starts = timeline.withColumn("unchanged", is_unchanged).filter(
        "NOT unchanged"
    )
    version_offset = first("earlier_versions").over(_history_window())
    return version_starts.select(
        "id",
        (version_offset + row_number().over(_history_window())).alias("version_no"),
        "tracked.*",
        col("ingestion_timestamp").alias("valid_from"),
        lead("ingestion_timestamp").over(_history_window()).alias("valid_to"),
    ).withColumn("is_current", isnull("valid_to"))


def type_transitions(bronze: DataFrame) -> DataFrame:
    """Count the transitions and distinct listings for each change from one type to another."""
    snapshots = (
        bronze.filter(is_present("id") & is_filled("brewery_type"))
        .groupBy("id", "ingestion_timestamp")
        .agg(F.max(LISTING_RULES.standard_value("brewery_type")).alias("to_type"))
    )
    return (
        snapshots.withColumn("from_type", lag("to_type").over(_history_window()))
        .filter("from_type != to_type")
        .groupBy("from_type", "to_type")
        .agg(
            F.count("*").alias("transitions"),
            count_distinct("id").alias("listings"),
            F.max("ingestion_timestamp").alias("last_change"),
        )
    )


def detect_relocations(bronze: DataFrame, min_km: float) -> DataFrame:
    """Return one row each time a listing moves more than ``min_km`` from its previous location.

    Duplicates within a load resolve to the first row ordered by latitude, longitude and city.
    """
    snapshots = (
        clean_listings(bronze)
        .filter(is_located())
        .groupBy("id", "ingestion_timestamp")
        .agg(F.min(struct(*COORDINATES, "city")).alias("new"))
    )
    coordinate_cols = [
        f"{prefix}.{name}" for prefix in ("old", "new") for name in COORDINATES
    ]
    return (
        snapshots.withColumn("old", lag("new").over(_history_window()))
        .select(
            "id",
            col("ingestion_timestamp").alias("moved_at"),
            col("old.city").alias("from_city"),
            col("new.city").alias("to_city"),
            great_circle_km(*coordinate_cols).alias("distance_km"),
        )
        .filter(col("distance_km") > min_km)
    )


def compute_presence_spans(bronze: DataFrame) -> DataFrame:
    """Return each id's spans of consecutive load dates and the number of dates missed after each."""
    id_dates = (
        bronze.filter(is_present("id"))
        .select("id", "ingestion_date")
        .distinct()
        .join(broadcast(build_load_calendar(bronze)), "ingestion_date")
    )
    # Gaps and islands: the running count of missed dates is constant within a span.
    missed_count = col("load_no") - row_number().over(
        Window.partitionBy("id").orderBy("load_no")
    )
    spans = (
        id_dates.withColumn("missed", missed_count)
        .groupBy("id", "missed", "loads")
        .agg(
            F.min("ingestion_date").alias("first_date"),
            F.max("ingestion_date").alias("last_date"),
            F.count("*").alias("load_count"),
            F.min("load_no").alias("start"),
        )
    )
    next_start = lead("start").over(Window.partitionBy("id").orderBy("start"))
    missed_after = coalesce(next_start, "loads") - col("start") - col("load_count")
    return spans.select(
        "id",
        "first_date",
        "last_date",
        "load_count",
        missed_after.alias("missed_after"),
        next_start.isNotNull().alias("came_back"),
    )


def build_change_feed(bronze: DataFrame) -> DataFrame:
    """Return the ids added, removed or changed on each load date relative to the previous one.

    A field has changed if its set of values across the id's rows differs. Instead of collecting
    those sets, each value gets a bitmask of the load dates on which the id had it; adjacent bits
    that differ indicate a change. Unchanged rows, the bulk of the table, are collapsed by the
    first aggregation.
    """
    calendar = build_load_calendar(bronze).withColumns(
        {
            "mask_no": floor((col("load_no") - 1) / _DATES_PER_MASK),
            "bit": pmod(col("load_no") - 1, lit(_DATES_PER_MASK)) + 1,
        }
    )
    changes = _decode_change_masks(_build_date_masks(bronze, calendar))
    dates_after_first = broadcast(
        calendar.filter("previous_date IS NOT NULL").drop("loads")
    )
    return changes.join(dates_after_first, ["mask_no", "bit"]).select(
        "ingestion_date", "previous_date", "id", "change_type", "changed_fields"
    )


def _build_date_masks(bronze: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build bitmasks of the load ``dates`` on which each (id, ``field_no``, value) occurs."""
    # A long history needs several masks. They overlap: the last date of one is bit 0 of the next.
    date_bits = calendar.filter("load_no > 0").select(
        "ingestion_date", "loads", "mask_no", "bit"
    )
    overlap_bits = calendar.filter(col("bit") == _DATES_PER_MASK).select(
        "ingestion_date", "loads", col("mask_no") + 1, lit(0)
    )
    distinct_rows = (
        bronze.filter(is_present("id"))
        .join(broadcast(date_bits.union(overlap_bits)), "ingestion_date")
        .groupBy("loads", "mask_no", *SOURCE_FIELDS)
        .agg(bit_or(expr("shiftleft(1L, bit)")).alias("dates"))
    )
    fields = posexplode(array(*SOURCE_FIELDS)).alias("field_no", "value")
    return (
        distinct_rows.select("id", "loads", "mask_no", "dates", fields)
        .groupBy("id", "loads", "mask_no", "field_no", "value")
        .agg(bit_or("dates").alias("dates"))
    )


def _decode_change_masks(value_masks: DataFrame) -> DataFrame:
    def bit_or_for_field(field_no: int, mask: Column) -> Column:
        return bit_or(when(col("field_no") == field_no, mask))

    def is_bit_set(mask: Column | str) -> Column:
        return getbit(mask, "bit") == 1

    date_mask = col("dates")
    change_mask = date_mask.bitwiseXOR(shiftleft(date_mask, 1))
    id_masks = value_masks.groupBy("id", "loads", "mask_no").agg(
        bit_or(date_mask).alias("present"),
        bit_or(change_mask).alias("any_flips"),
        *[
            bit_or_for_field(index, change_mask).alias(f"{name}_flips")
            for index, name in enumerate(SOURCE_FIELDS)
        ],
    )
    change_type = (
        when(~is_bit_set("id_flips"), "changed")
        .when(is_bit_set("present"), "added")
        .otherwise("removed")
    )
    changed_fields = concat_ws(
        ",", *[when(is_bit_set(f"{name}_flips"), name) for name in SOURCE_FIELDS]
    )
    last_bit = expr(
        f"int(least(loads - 1 - mask_no * {_DATES_PER_MASK}, {_DATES_PER_MASK}))"
    )
    return (
        id_masks.withColumn("last_bit", last_bit)
        .filter("(any_flips >>> 1) & ((1L << last_bit) - 1) != 0")
        .withColumn("bit", explode(sequence(lit(1), "last_bit")))
        .filter(is_bit_set("any_flips"))
        .withColumn("change_type", change_type)
        .withColumn(
            "changed_fields", when(col("change_type") == "changed", changed_fields)
        )
    )


def compute_state_growth(bronze: DataFrame) -> DataFrame:
    """Compare each state's distinct id count on each load date with the previous load date."""
    grouped = clean_listings(bronze).groupBy("ingestion_date", *PLACE)
    counts = grouped.agg(count_distinct("id").alias("count"))
    return (
        _compare_with_previous_date(counts, PLACE, build_load_calendar(bronze))
        .withColumnsRenamed({"now": "listings", "before": "previous_listings"})
        .withColumn("growth", col("listings") - col("previous_listings"))
        .withColumn("growth_pct", percent("growth", "previous_listings"))
    )


def compute_value_drift(bronze: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Measure drift in each column's distribution of cleaned values between consecutive load dates.

    ``drift_pct`` is the total variation distance: the percentage of rows that would need a different
    value to restore the previous distribution. ``top_value`` is the value whose share changed most.
    """
    calendar = build_load_calendar(bronze)
    unpivoted = standardize(bronze, LISTING_RULES).unpivot(
        "ingestion_date", list(columns), "column_name", "value"
    )
    counts = unpivoted.groupBy(unpivoted.columns).count()
    with_previous = _compare_with_previous_date(
        counts, ["column_name", "value"], calendar
    )

    # Compare shares over a common denominator so that equal changes tie exactly.
    row_count = to_wide_integer("row_count")
    previous_row_count = to_wide_integer("previous_row_count")
    scaled_change = (
        to_wide_integer("now") * previous_row_count
        - to_wide_integer("before") * row_count
    )
    changes = with_previous.join(broadcast(calendar), "ingestion_date").withColumns(
        {
            "change": scaled_change,
            "whole": (row_count * previous_row_count).cast("double"),
        }
    )
    largest_change = F.min(struct(-F.abs("change"), "value", "change"))
    return changes.groupBy("ingestion_date", "column_name").agg(
        percent(F.sum(F.abs("change")), 2 * F.max("whole")).alias("drift_pct"),
        largest_change["value"].alias("top_value"),
        percent(largest_change["change"], F.max("whole")).alias("top_change_pct"),
    )


def _compare_with_previous_date(
    counts: DataFrame, keys: Sequence[str], calendar: DataFrame
) -> DataFrame:
    """Pair each key's count (``now``) with its previous one (``before``), skipping the first date."""

    def build_entry(
        load_date: Column, current_count: Column, previous_count: Column
    ) -> Column:
        return struct(
            load_date.alias("day"),
            current_count.alias("now"),
            previous_count.alias("before"),
        )

    # Emit each count for its own load date and the next, to handle keys that are absent on either.
    count = col("count")
    zero = lit(0).cast("long")
    current_load_date = when(col("load_no") > 0, col("ingestion_date"))
    entries = array(
        build_entry(current_load_date, count, zero),
        build_entry(col("next_date"), zero, count),
    )
    return (
        counts.join(broadcast(calendar), "ingestion_date")
        .select(*keys, inline(entries))
        .filter("day IS NOT NULL")
        .groupBy(col("day").alias("ingestion_date"), *keys)
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )


def get_best_known_records(bronze: DataFrame) -> DataFrame:
    """Return each field's latest non-blank value per id, so a faulty load cannot erase known values."""

    def latest_non_blank(name: str) -> Column:
        timestamped_value = struct("ingestion_timestamp", trim(name).alias("value"))
        return F.max(when(is_filled(name), timestamped_value))["value"].alias(name)

    return (
        bronze.filter(is_present("id"))
        .groupBy("id")
        .agg(
            *map(latest_non_blank, BEST_KNOWN_FIELDS),
            F.max("ingestion_timestamp").alias("last_seen"),
        )
    )
