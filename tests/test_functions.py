"""Test column expressions on individual values. Malformed bodies and URLs are synthetic."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, unix_seconds
from pyspark.sql.types import StructType

from hoplake.functions import geo, text
from hoplake.functions.columns import utc_date, utc_midnight
from hoplake.functions.json_pages import parse_page_records, record_count
from hoplake.operators.cleaning import plain_decimal
from tests.awkward_tables import MALFORMED_BODIES
from tests.support import create_df


def evaluate_column_function(spark, function, values, data_type="string") -> dict:
    df = create_df(spark, f"place int, value {data_type}", list(enumerate(values)))
    results = dict(df.select("place", function(col("value"))).collect())
    return {value: results[index] for index, value in enumerate(values)}


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (text.is_present, {None: False, "": False, " ": True}),
        (text.is_filled, {None: False, "  ": False, "\t": True, " ": True}),
        (
            text.plain_form,
            {
                "São-Tomé 2": "saotome2",
                "Zürn": "zurn",
                "ЙОР": "иор",
                "--": "",
                None: None,
            },
        ),
        (
            text.character_shape,
            {"AB1 2cd": "AA9 9AA", "é١-0": "é١-9", "": "", None: None},
        ),
        (
            text.phone_digits,
            {
                "(555) 010-0": "5550100",
                "555010": None,
                "000-000-0000": None,
                None: None,
            },
        ),
        (
            text.web_host,
            {
                "HTTPS://WWW.Elk.example:80/a": "elk.example",
                "elk.example?x": "elk.example",
                "www.example": None,
                "http://a..example": None,
                "elk.example\n": None,
                "n/a": None,
            },
        ),
        (
            plain_decimal,
            {"-97.5": -97.5, "12.": 12.0, "3.5\n": 3.5, "999.0": 999.0}
            | dict.fromkeys(
                ["12", "+1.5", " 7.25", "1.0E-5", ".5", "NaN", "١.٥", "", None]
            ),
        ),
        (
            geo.loose_degrees,
            {"+1.5": 1.5, "-1,5": -1.5, "12": 12.0, " 7.25° ": 7.25}
            | dict.fromkeys(["NaN", "-", "", None]),
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_text_function(spark, function, expected):
    assert evaluate_column_function(spark, function, list(expected)) == expected


def test_dates_use_utc_regardless_of_session_time_zone(spark):
    end_of_day = datetime(2024, 1, 14, 23, 59, 59, 999_999, tzinfo=UTC)
    before_epoch = datetime(1969, 12, 31, 12, tzinfo=UTC)

    dates = evaluate_column_function(
        spark, utc_date, [end_of_day, before_epoch], "timestamp"
    )
    midnights = evaluate_column_function(
        spark, lambda day: unix_seconds(utc_midnight(day)), [date.min], "date"
    )

    assert dates == {end_of_day: date(2024, 1, 14), before_epoch: date(1969, 12, 31)}
    assert midnights == {date.min: datetime.min.replace(tzinfo=UTC).timestamp()}


def test_record_count_requires_complete_json_array_of_objects(spark):
    valid_page_counts = {"[]": 0, ' [ {},\n{"tags": [1, "]"]} ] ': 2}

    counts = evaluate_column_function(
        spark, record_count, [*valid_page_counts, *MALFORMED_BODIES]
    )

    assert counts == valid_page_counts | dict.fromkeys(MALFORMED_BODIES)


def test_parse_page_records_matches_keys_exactly_and_returns_strings(spark):
    schema = StructType.fromDDL("id string, phone string, longitude string")
    body = """[
        {"id": 12, "Phone": "other key", "longitude": -97.5, "extra": {"id": "nested"}},
        {"id": " \\u00e9 ", "phone": true, "longitude": -0.0005},
        {"id": "", "phone": null, "longitude": "1.0E-5"}
    ]"""

    records = evaluate_column_function(
        spark, lambda value: parse_page_records(value, schema), [body]
    )[body]

    assert records == [
        ("12", None, "-97.5"),
        (" é ", "true", "-0.0005"),
        ("", None, "1.0E-5"),
    ]


def test_great_circle_distance_handles_antimeridian_and_poles(spark):
    pairs_df = create_df(
        spark,
        "a double, b double, c double, d double",
        [(0.0, 179.5, 0.0, -179.5), (90.0, 0.0, -90.0, 33.0), (12.5, 7.0, 12.5, 7.0)],
    )

    distances = [
        row[0] for row in pairs_df.select(geo.great_circle_km(*"abcd")).collect()
    ]

    assert distances == pytest.approx([111.195, 20015.087, 0.0], abs=1e-3)


def test_parse_page_records_preserves_decimal_formatting(spark):
    numbers = ["-97.5", "12", "-0.0005", "5550100123.5", "-97.123456789012345678"]
    expected = {f'[{{"latitude": {number}\n}}]': number for number in numbers}
    expected |= {f'[{{"latitude":{number},"id":1}}]': number for number in numbers}
    expected['[{"latitude": 05550100123.5}]'] = None

    def parse_latitude(body):
        return parse_page_records(body, StructType().add("latitude", "string"))[0][
            "latitude"
        ]

    assert evaluate_column_function(spark, parse_latitude, list(expected)) == expected


def test_record_count_rejects_injected_array_terminators(spark):
    # These bodies are crafted to close the array that the parser wraps around them.
    crafted_bodies = [
        '[{"id":"a"}],null] <html>',
        '[{"id":"a"}],[]] x',
        '[{"id":"a"}],[{},null]]',
    ]

    assert evaluate_column_function(
        spark, record_count, crafted_bodies
    ) == dict.fromkeys(crafted_bodies)


def test_loose_degrees_accepts_missing_leading_zero_and_scientific_notation(spark):
    expected = {
        ".5": 0.5,
        "-.5": -0.5,
        "4.15E1": 41.5,
        "1.0E-5": 1e-5,
        ".": None,
        "E1": None,
    }

    assert (
        evaluate_column_function(spark, geo.loose_degrees, list(expected)) == expected
    )
