"""Tests for spelling and coordinate repairs and address parsing. Names and addresses are synthetic."""

import unicodedata
from collections import Counter, defaultdict

import pytest

from hoplake import schemas
from hoplake.operators.addresses import ADDRESS_PARTS, split_address
from hoplake.plans import repairs
from hoplake.plans.listings import BREWERY_TYPES, clean_listings, is_known
from hoplake.queries import cleaning
from hoplake.sources.scratch import materialize
from tests.support import (
    edit_distance,
    create_df,
    make_listing,
    table,
    collect_sorted_tuples,
)


def normalize_text(text: str) -> str:
    decomposed = unicodedata.normalize("NFD", text).lower()
    return "".join(char for char in decomposed if char.isalpha() or char.isdecimal())


def test_city_spellings_match_python_reference(spark, data_dir):
    spelling_counts = defaultdict(Counter)
    for row in table(data_dir, "silver_listings"):
        if normalized_city := normalize_text(row["city"] or ""):
            spelling_counts[row["country"], row["state"], normalized_city][
                row["city"]
            ] += 1
    expected = Counter(
        (
            country,
            state,
            city,
            count,
            max(sorted(spellings), key=spellings.get),
            spellings.total(),
        )
        for (country, state, _), spellings in spelling_counts.items()
        for city, count in spellings.items()
    )

    assert (
        Counter(collect_sorted_tuples(cleaning.city_spellings(spark, data_dir)))
        == expected
    )


def test_type_spellings_match_python_reference(spark, data_dir):
    type_counts = Counter(
        row["brewery_type"] for row in table(data_dir, "silver_listings")
    )
    expected = []
    for unknown_type in sorted(set(type_counts) - {None, "", *BREWERY_TYPES}):
        distance, closest_type = min(
            (edit_distance(normalize_text(unknown_type), t.lower()), t)
            for t in BREWERY_TYPES
        )
        expected.append(
            (
                unknown_type,
                type_counts[unknown_type],
                closest_type if distance <= 1 else None,
            )
        )

    assert collect_sorted_tuples(cleaning.type_spellings(spark, data_dir)) == expected


def test_coordinates_are_repaired_only_when_a_candidate_is_near_the_city(
    spark, either_route
):
    valid_coords = {f"sound {n}": (f"-33.{n}", f"-120.{n}") for n in range(10, 25)}
    invalid_coords = {
        "comma": ("-33,2", " -120.2°"),
        "no minus east": ("-33.2", "120.2"),
        "no minus north": ("+33.2", "-120.2"),
        "no minus at all": ("33.2", "120.2"),
        "swapped": ("-120.2", "-33.2"),
        "elsewhere": ("10.5", "10.5"),
        "unreadable": ("NaN", "-120.2"),
    }
    rows = [
        make_listing(
            listing_id, state="", city="Aby", latitude=latitude, longitude=longitude
        )
        for listing_id, (latitude, longitude) in (valid_coords | invalid_coords).items()
    ]
    rows += [
        rows[-3],
        make_listing("hamlet", city="Bru", latitude="-33,2", longitude="-120.2"),
    ]
    silver_df = clean_listings(create_df(spark, schemas.BRONZE, rows))

    proposals_df = repairs.propose_coordinates(silver_df, max_km=50, min_points=5)

    assert collect_sorted_tuples(proposals_df, "id", "repair") == [
        ("comma", "format"),
        ("no minus at all", "both_signs"),
        ("no minus east", "longitude_sign"),
        ("no minus north", "latitude_sign"),
        ("swapped", "swapped"),
    ]
    assert set(
        collect_sorted_tuples(proposals_df, "proposed_latitude", "proposed_longitude")
    ) == {(-33.2, -120.2)}


def test_coordinate_repairs_are_unique_and_within_max_distance(spark, data_dir):
    proposals = cleaning.coordinate_repairs(spark, data_dir).collect()

    assert len(set(proposals)) == len(proposals)
    assert all(0 <= row.distance_km <= 50 for row in proposals)


ADDRESSES = {
    ("12 Mill Rd", None): ("12", "Mill", "Road", None, None),
    (" 12b  St. Anne St. ", "Ste 4"): ("12b", "St. Anne", "Street", "Suite", "4"),
    ("7 Hall Ave NW, Apt. 3B", "Box 9"): ("7", "Hall NW", "Avenue", "Apartment", "3B"),
    ("10-12 Old Court Road #5", None): ("10-12", "Old Court", "Road", "Unit", "5"),
    ("Mühlenstr. 12", None): ("12", "Mühlen", "Straße", None, None),
    ("Küföstraße 856", "a long note"): ("856", "Küfö", "Straße", None, None),
    ("Av. Nova, 12", None): ("12", "Nova", "Avenida", None, None),
    ("ул. Мира, 12/3", None): ("12/3", "Мира", "Улица", None, None),
    ("카카, 452", "Unit 300"): ("452", "카카", None, "Unit", "300"),
    ("PO Box 141", None): (None, None, None, "Box", "141"),
    ("The Old Mill", None): (None, "The Old Mill", None, None, None),
    ("", None): (None,) * 5,
    (None, None): (None,) * 5,
}


def test_split_address_parses_each_format(spark):
    df = create_df(spark, "line string, further string", list(ADDRESSES))

    parsed_rows = split_address(df, "line", ["further"]).collect()

    assert {row[:2]: row[2:] for row in parsed_rows} == ADDRESSES


def test_address_components_preserve_row_count_and_use_only_source_text(
    spark, data_dir
):
    parsed_rows = cleaning.address_components(spark, data_dir).collect()

    assert len(parsed_rows) == len(table(data_dir, "silver_listings"))
    for row in parsed_rows:
        address = " ".join((row.valid_address or "").split())
        assert (row.house_number or "") in address
        assert all(word in address for word in (row.street_name or "").split())


def test_nearly_all_sample_addresses_are_parsed(spark, sample_dir):
    parsed_df = cleaning.address_components(spark, sample_dir).filter(
        "trim(valid_address) != ''"
    )

    components = collect_sorted_tuples(parsed_df, *ADDRESS_PARTS)
    parsed_flags = [
        bool(number and street or unit) for number, street, _, _, unit in components
    ]
    assert sum(parsed_flags) / len(components) == pytest.approx(1, abs=0.02)


def test_repairs_fill_proposed_states_and_apply_all_spelling_corrections(
    spark, data_dir
):
    silver_rows = table(data_dir, "silver_listings")
    known_states = [
        (r["id"], r["state"])
        for r in silver_rows
        if r["state"] not in (None, "", "UNKNOWN")
    ]
    filled_df = cleaning.fill_unknown_state(spark, data_dir).filter(
        "filled_from != 'none'"
    )

    repaired_df = materialize(cleaning.silver_repaired(spark, data_dir))

    assert (
        repairs.map_city_spellings(repaired_df)
        .filter("city != canonical_city")
        .isEmpty()
    )
    assert (
        repairs.map_type_spellings(repaired_df, 1)
        .filter("proposed_type IS NOT NULL")
        .isEmpty()
    )
    before_df = create_df(spark, schemas.SILVER, silver_rows)
    after_df = repaired_df.drop("repaired_fields")
    repairable_columns = [
        "brewery_type",
        "city",
        "state",
        "valid_latitude",
        "valid_longitude",
    ]
    assert_same_rows(
        after_df.drop(*repairable_columns), before_df.drop(*repairable_columns)
    )
    assert after_df.filter("repaired_fields IS NULL").exceptAll(before_df).isEmpty()
    assert collect_sorted_tuples(
        repaired_df.filter(is_known("state")), "id", "state"
    ) == sorted(known_states + collect_sorted_tuples(filled_df, "id", "filled_state"))


def assert_same_rows(actual, expected) -> None:
    assert actual.count() == expected.count()
    assert actual.exceptAll(expected).isEmpty()


def test_repaired_fields_lists_changed_columns(spark):
    valid_fields = {"city": "Aby", "latitude": "-33.2", "longitude": "-120.2"}
    invalid_fields_by_id = {
        "spelled": {"brewery_type": "brew pub", "city": "ABY"},
        "stateless": {"state": None},
        "unsigned": {"longitude": "120.2"},
    }
    rows = [make_listing(str(number), **valid_fields) for number in range(5)]
    rows += [
        make_listing(listing_id, **valid_fields | fields)
        for listing_id, fields in invalid_fields_by_id.items()
    ]
    silver_df = clean_listings(create_df(spark, schemas.BRONZE, rows))

    repaired_df = repairs.apply_repairs(silver_df, max_edits=1, max_km=50, min_points=5)

    assert collect_sorted_tuples(
        repaired_df.filter("repaired_fields IS NOT NULL"), "id", "repaired_fields"
    ) == [
        ("spelled", "brewery_type,city"),
        ("stateless", "state"),
        ("unsigned", "valid_longitude"),
    ]


def test_city_spelling_is_standardized_within_the_filled_state(spark):
    missing_state = {"state": None, "state_province": "X"}
    rows = [make_listing(listing_id, city="Aby") for listing_id in "abc"] + [
        make_listing("d", city="Aby", **missing_state)
    ]
    rows += [
        make_listing(listing_id, city="ABY", **missing_state) for listing_id in "ef"
    ]

    repaired_df = repairs.apply_repairs(
        clean_listings(create_df(spark, schemas.BRONZE, rows)), 1, 50, 5
    )

    assert collect_sorted_tuples(repaired_df, "state", "city") == [("X", "Aby")] * 6
