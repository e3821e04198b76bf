"""Small edge-case input tables with ties, nulls, duplicates and boundary values.

All values, including the malformed response bodies, are synthetic test data.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from hoplake.sources import tables

SCHEMAS = {
    table.name: to_arrow_schema(table.schema)
    for table in vars(tables).values()
    if isinstance(table, tables.Table)
} | {
    "lineitem": pa.schema(
        {
            "l_orderkey": pa.int64(),
            "l_linenumber": pa.int32(),
            "l_partkey": pa.int64(),
            "l_quantity": pa.float64(),
            "l_returnflag": pa.string(),
            "l_shipdate": pa.timestamp("us"),
        }
    )
}

MISSING_VALUES = [None, "", "  "]
COORDINATE_STRINGS = [
    "12",
    "12.",
    "-97.5",
    "+1.5",
    "1,5",
    ".5",
    "1.0E-5",
    "999.0",
    " 7.25",
    "3.5\n",
]
FIELD_VALUES = {
    "id": [
        " ",
        " a1",
        "A1",
        *[f"{letter}{digit}" for letter in "abcdefgh" for digit in range(9)],
    ],
    "name": [
        "Elk Ales",
        " elk ales ",
        "Elk Ale",
        "Elks Alms",
        "\tElk",
        "🍺 Elk",
        "￮",
        "a",
        "bc",
    ],
    "brewery_type": ["micro", " Micro ", "nano", "closed\t", "große"],
    "address_1": [
        "1 Mill Rd",
        " 1 mill rd ",
        *[f"{number} Elm St" for number in range(40)],
    ],
    "address_2": ["Suite 4"],
    "address_3": ["Dock 9"],
    "city": ["Aby", "aby", " Aby", "Zürn"],
    "state_province": ["north ", "unknown", "Süd"],
    "postal_code": ["12345", " 12345-6789 ", "x012345-67890", "AB1 2cd", "١٢٣٤٥-٦٧٨٩"],
    "country": ["OSTMARROW", "OSTMARROW", " são varelo", "UNKNOWN"],
    "longitude": COORDINATE_STRINGS,
    "latitude": COORDINATE_STRINGS,
    "phone": [
        "000-000-0000",
        "555010",
        "(555) 010-0",
        "5550100",
        "n/a",
        "x",
        "-",
        "?",
        "12",
    ],
    "website_url": [
        "n/a",
        "HTTP://WWW.Elk.example:80/a",
        "elk.example?x",
        "www.example",
        "https://www.www.example",
        "http://a..example",
        "elk.example\n",
    ],
    "state": ["01", "01", "1", "a/b=c: 50% o'q", "UNKNOWN"],
    "street": [" 2 Side St "],
}
COORDINATE_PAIRS = [
    (None, 3.0),
    (0.0, 0.0),
    (-0.0, 12.0),
    (float("nan"), 1.0),
    (float("inf"), 1.0),
    (120.0, 45.0),
    (90.0, 180.0),
    (-90.0, -180.0),
    (-0.25, -4.0),
]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "<html>Back soon</html>",
    '{"id": "lone"}',
    '[{"id": "whole"}, {"id": "cut',
    '[{"id": "mixed"}, 1]',
    '[{"id": "mixed"}, null]',
    '[[{"id": "nested"}]]',
    '[{"id": "trailed"}] text',
    '[{"id": "twice"}][]',
    "[{'id': 'single quotes'}]",
]


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    silver_rows = [_generate_silver_row(rng) for _ in range(260)]
    return {
        "fetch_runs": _generate_fetch_runs(),
        "listing_pages": [_generate_response(rng, fetch_id) for fetch_id in range(160)],
        "bronze_listings": _generate_bronze_rows(rng),
        "silver_listings": silver_rows + silver_rows[:15],
        "match_reviews": [
            _generate_review(rng, review_id) for review_id in range(-5, 60)
        ],
        "lineitem": [_generate_line_item(rng) for _ in range(40)],
    }


def write(output_dir: Path, rows: dict[str, list[dict]]) -> str:
    """Write all tables to ``output_dir`` as Parquet; tables missing from ``rows`` are empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(rows.get(name, []), schema)
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=100)
    return str(output_dir)


def _generate_listing(rng: random.Random) -> dict:
    return {
        field: rng.choice(values * 2 + MISSING_VALUES)
        for field, values in FIELD_VALUES.items()
    }


def _make_ingestion_fields(timestamp: datetime) -> dict:
    return {"ingestion_timestamp": timestamp, "ingestion_date": timestamp.date()}


def _generate_bronze_rows(rng: random.Random) -> list[dict]:
    listings = [_generate_listing(rng) for _ in range(60)]
    rows = []
    for day, hour in [(2, 0), (14, 23), (15, 0), (15, 20), (20, 6), (31, 12)]:
        ingestion_fields = _make_ingestion_fields(
            datetime(2024, 1, day, hour, tzinfo=UTC)
        )
        for listing in rng.sample(listings, 20):
            field = rng.choice(["brewery_type", *FIELD_VALUES])
            listing[field] = _generate_listing(rng)[field]
        rows += [listing | ingestion_fields for listing in rng.choices(listings, k=80)]
    rejected_load_row = _make_ingestion_fields(datetime(2024, 1, 25, tzinfo=UTC))
    valid_load_fields = _make_ingestion_fields(datetime(2024, 1, 1, tzinfo=UTC)) | {
        "name": "Elk",
        "brewery_type": "nano",
    }
    # Exactly 10% of the rows in the otherwise valid load have a null id.
    return [
        *rows,
        rejected_load_row,
        valid_load_fields,
        *[valid_load_fields | {"id": f"a{digit}"} for digit in range(9)],
    ]


def _generate_silver_row(rng: random.Random) -> dict:
    listing = _generate_listing(rng)
    antimeridian_point = 10 + rng.random() / 30, (rng.random() / 30 - 0.015) % 360 - 180
    latitude, longitude = rng.choice([antimeridian_point] * 30 + COORDINATE_PAIRS)
    return listing | {
        **_make_ingestion_fields(
            datetime(2024, 1, rng.choice([1, 2, 31]), rng.choice([0, 12]), tzinfo=UTC)
        ),
        "id": listing["id"] or "",
        "name": listing["name"] or "",
        "fl_valid_postal_code": rng.choice([True, False, None]),
        "valid_latitude": latitude,
        "valid_longitude": longitude,
        "valid_address": listing["address_1"],
    }


def _generate_fetch_runs() -> list[dict]:
    start = datetime(2024, 1, 31, 23, 50, tzinfo=UTC)
    return [
        {
            "run_id": run_id,
            "started_at": start + timedelta(hours=12 * run_id),
            "max_records": max_records,
        }
        for run_id, max_records in {
            0: 7,
            1: None,
            2: 0,
            3: -(2**63),
            4: 2**63 - 1,
            9: 5,
        }.items()
    ]


def _generate_response(rng: random.Random, fetch_id: int) -> dict:
    def generate_record() -> dict:
        extra_fields = {
            "Phone": "1",
            "tags": [1, "]"],
            "geo": {"id": 2},
            "id": 12,
            "longitude": -0.0005,
        }
        extra_fields |= {
            "phone": True,
            "latitude": -97.5,
            "name": 'say "id": 0.0001, \\',
        }
        sampled_fields = rng.sample(sorted(_generate_listing(rng).items()), 14)
        return dict(
            sampled_fields + rng.sample(list(extra_fields.items()), rng.randrange(3))
        )

    records = [generate_record() for _ in range(rng.randrange(5))]
    body = json.dumps(
        records, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    return {
        "fetch_id": fetch_id,
        "run_id": rng.randrange(6),
        "page": rng.choice([-1, 0, *range(1, 13), 70_000]),
        "fetched_at": datetime(2024, 1, 31, 23, 40, tzinfo=UTC)
        + timedelta(minutes=rng.randrange(0, 40, 5)),
        "http_status": rng.choice([200] * 9 + [None, 429, 500]),
        "body": body if rng.random() < 0.7 else rng.choice(MALFORMED_BODIES),
    }


def _generate_review(rng: random.Random, review_id: int) -> dict:
    left_id, right_id = rng.choices([*FIELD_VALUES["id"], "unlisted", "gone"], k=2)
    is_same = rng.choice([True, False, False, None])
    return {
        "review_id": review_id,
        "left_id": left_id,
        "right_id": right_id,
        "is_same": is_same,
    }


def _generate_line_item(rng: random.Random) -> dict:
    return {
        "l_orderkey": rng.randrange(9),
        "l_linenumber": rng.choice([None, 1, 2]),
        "l_partkey": rng.choice([None, 1]),
        "l_quantity": rng.choice([None, float("nan"), 1.0]),
        "l_returnflag": rng.choice([None, "", "R"]),
        "l_shipdate": rng.choice([None, datetime(2024, 1, 1)]),
    }
