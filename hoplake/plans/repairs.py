"""Repairs for issues that remain after cleaning: states, spellings, coordinates and addresses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    equal_null,
    first,
    inline,
    isnotnull,
    levenshtein,
    lit,
    lower,
    struct,
    transform,
    trim,
    upper,
    when,
)

from hoplake.functions.columns import ColumnOrName, most_frequent
from hoplake.functions.geo import great_circle_km, is_valid_coordinate, loose_degrees
from hoplake.functions.text import empty_to_null, is_present, plain_form
from hoplake.operators.addresses import ADDRESS_PARTS, split_address
from hoplake.operators.joins import join_lookup, join_salted
from hoplake.plans.listings import BREWERY_TYPES, is_known
from hoplake.plans.maps import (
    COORDINATES,
    TOWN_CENTRE,
    is_located,
    get_points_with_town_centres,
)
from hoplake.schemas import PLACE, TOWN

_REPAIRED_FIELDS = (
    "brewery_type",
    "city",
    "state",
    "valid_longitude",
    "valid_latitude",
)


def _normalized_province() -> Column:
    """Normalize ``state_province`` the way cleaning normalizes states; return null if unknown."""
    province = upper(trim("state_province"))
    return when(is_known(province), province)


def propose_states(silver: DataFrame) -> DataFrame:
    """Impute each unknown state from the row's province, or else its city's most frequent state."""
    city_keys = ["country", "city"]
    has_state = is_known("state")
    missing_state = silver.filter(~has_state).select(
        "id", *city_keys, _normalized_province().alias("by_province")
    )
    state_by_city = (
        silver.filter(has_state & is_known("country") & is_present("city"))
        .groupBy(*TOWN)
        .agg(count("*").alias("rows"))
        .groupBy(city_keys)
        .agg(most_frequent("state", "rows").alias("by_city"))
    )
    fill_source = (
        when(isnotnull("by_province"), "state_province")
        .when(isnotnull("by_city"), "city")
        .otherwise("none")
    )
    return join_salted(missing_state, state_by_city, city_keys, "left").select(
        "id",
        *city_keys,
        coalesce("by_province", "by_city").alias("filled_state"),
        fill_source.alias("filled_from"),
    )


def map_city_spellings(silver: DataFrame) -> DataFrame:
    """Map each city spelling to the most frequent one with the same normalized form in its state."""
    spellings = (
        silver.filter(is_present("city"))
        .groupBy(*TOWN)
        .agg(count("*").alias("row_count"))
        .withColumn("plain", plain_form("city"))
        .filter("plain != ''")
    )
    city_window = Window.partitionBy(*PLACE, "plain")
    frequency_window = city_window.orderBy(desc("row_count"), "city")
    return spellings.select(
        *TOWN,
        "row_count",
        first("city").over(frequency_window).alias("canonical_city"),
        F.sum("row_count").over(city_window).alias("canonical_count"),
    )


def map_type_spellings(silver: DataFrame, max_edits: int) -> DataFrame:
    """Map each unrecognized brewery type to its closest match in ``BREWERY_TYPES``.

    The proposal is null if no type is within edit distance ``max_edits`` of the normalized spelling.
    """
    unrecognized_types = (
        silver.filter(
            is_present("brewery_type") & ~col("brewery_type").isin(*BREWERY_TYPES)
        )
        .groupBy("brewery_type")
        .agg(count("*").alias("row_count"))
        .withColumn("plain", plain_form("brewery_type"))
    )

    def score_candidate(known_type: Column) -> Column:
        distance = levenshtein("plain", lower(known_type), max_edits)
        return when(
            distance >= 0, struct(distance.alias("edits"), known_type.alias("type"))
        )

    best_match = array_min(transform(lit(list(BREWERY_TYPES)), score_candidate))
    return unrecognized_types.select(
        "brewery_type", "row_count", best_match["type"].alias("proposed_type")
    )


def propose_coordinates(silver: DataFrame, max_km: float, min_points: int) -> DataFrame:
    """Propose repairs for coordinates that are invalid or over ``max_km`` from their town's centre.

    The raw strings are parsed leniently and tried as is, then with signs flipped, then swapped.
    The first candidate within ``max_km`` of the centre is proposed.
    """
    town = struct(*TOWN).alias("town")
    centres = (
        get_points_with_town_centres(silver, min_points)
        .select(town, *TOWN_CENTRE)
        .distinct()
    )
    complete_rows = silver.filter(
        is_present("city") & is_present("latitude") & is_present("longitude")
    )
    points = complete_rows.select("id", town, "latitude", "longitude", *COORDINATES)
    is_valid = is_located() & (great_circle_km(*COORDINATES, *TOWN_CENTRE) <= max_km)
    invalid_points = join_salted(points, centres, ["town"]).filter(
        ~is_valid.eqNullSafe(True)
    )

    def try_repair(repair: str, latitude: Column, longitude: Column) -> Column:
        distance = great_circle_km(latitude, longitude, *TOWN_CENTRE)
        proposal = struct(
            lit(repair).alias("repair"),
            latitude.alias("proposed_latitude"),
            longitude.alias("proposed_longitude"),
            distance.alias("distance_km"),
        )
        return when(
            is_valid_coordinate(latitude, longitude) & (distance <= max_km), proposal
        )

    latitude = col("north")
    longitude = col("east")
    proposal = coalesce(
        try_repair("format", latitude, longitude),
        try_repair("longitude_sign", latitude, -longitude),
        try_repair("latitude_sign", -latitude, longitude),
        try_repair("both_signs", -latitude, -longitude),
        try_repair("swapped", longitude, latitude),
    )
    parsed_coordinates = {
        "north": loose_degrees("latitude"),
        "east": loose_degrees("longitude"),
    }
    return (
        invalid_points.withColumns(parsed_coordinates)
        .select("id", "town.*", "latitude", "longitude", inline(array(proposal)))
        .filter(isnotnull("repair"))
        .distinct()
    )


def apply_repairs(
    silver: DataFrame, max_edits: int, max_km: float, min_points: int
) -> DataFrame:
    """Return all rows with the proposed type, city, state and coordinate repairs applied.

    States are filled first, then city spellings are standardized within the new states, and then
    coordinates are validated against the resulting towns. ``repaired_fields`` lists the changed
    columns, or is null if none changed. The raw coordinate strings are preserved. The lookup tables
    cover only invalid values, so they are usually small.
    """
    rows = silver.withColumn("_stored", struct(*_REPAIRED_FIELDS))

    state_repairs = propose_states(silver).filter("filled_from = 'city'")
    filled_state = when(
        ~is_known("state"), coalesce(_normalized_province(), "filled_state")
    )
    rows = _apply_proposals(
        rows, state_repairs, ["country", "city"], ["filled_state"], state=filled_state
    )

    type_repairs = map_type_spellings(silver, max_edits)
    rows = _apply_proposals(
        rows,
        type_repairs,
        ["brewery_type"],
        ["proposed_type"],
        brewery_type="proposed_type",
    )

    city_repairs = map_city_spellings(rows).filter("city != canonical_city")
    rows = _apply_proposals(
        rows, city_repairs, TOWN, ["canonical_city"], city="canonical_city"
    )

    coordinate_repairs = propose_coordinates(rows, max_km, min_points)
    column_mapping = {
        "valid_latitude": "proposed_latitude",
        "valid_longitude": "proposed_longitude",
    }
    join_keys = ["id", *TOWN, "latitude", "longitude"]
    rows = _apply_proposals(
        rows,
        coordinate_repairs,
        join_keys,
        list(column_mapping.values()),
        **column_mapping,
    )

    changed = [
        when(~equal_null(name, f"_stored.{name}"), name) for name in _REPAIRED_FIELDS
    ]
    repaired_fields = empty_to_null(concat_ws(",", *changed)).alias("repaired_fields")
    return rows.select(*silver.columns, repaired_fields)


def _apply_proposals(
    rows: DataFrame,
    proposals: DataFrame,
    keys: Sequence[str],
    lookup_columns: Sequence[str],
    **new_values: ColumnOrName,
) -> DataFrame:
    """Join ``lookup_columns`` on ``keys``, which must uniquely determine them, and apply ``new_values``.

    The join is null-safe. A field keeps its current value when the new value is null.
    """
    join_key = struct(*keys).alias("_key")
    lookup = proposals.select(join_key, *lookup_columns).distinct()
    joined = join_lookup(rows.select("*", join_key), lookup, ["_key"], "left")
    updates = {name: coalesce(value, name) for name, value in new_values.items()}
    return joined.withColumns(updates).select(rows.columns)


def address_components(silver: DataFrame) -> DataFrame:
    """Parse ``valid_address`` into components, falling back to address lines 2 and 3 for the unit."""
    parsed = split_address(
        silver, "valid_address", further_lines=("address_2", "address_3")
    )
    return parsed.select("id", "country", "valid_address", *ADDRESS_PARTS)
