"""Check the edit-distance self-join and near-duplicate detection against brute-force results."""

import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from hoplake import schemas
from hoplake.operators import joins
from hoplake.operators.similar_text import find_similar_pairs
from hoplake.plans import matching
from hoplake.plans.matching import find_near_duplicates
from hoplake.queries.matching import near_duplicate_listings
from tests.support import (
    edit_distance,
    executed_plan,
    create_df,
    make_listing,
    table,
    collect_sorted_tuples,
)


def mutate_text(rng: random.Random, text: str) -> str:
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", "a", "b", "é", "🍺"])
            + text[pos + rng.randrange(2) :]
        )
    return text


def bounded_edit_distance(a: str, b: str, max_edits: int) -> int | None:
    if abs(len(a) - len(b)) > max_edits or len(set(a) ^ set(b)) > 2 * max_edits:
        return None
    distance = 0 if a == b else edit_distance(a, b)
    return distance if distance <= max_edits else None


@pytest.mark.parametrize(("max_edits", "anchors_per_block"), [(2, 64), (2, 3), (1, 1)])
def test_similar_pairs_match_brute_force(spark, max_edits, anchors_per_block):
    rng = random.Random(max_edits)
    base_texts = [
        "",
        "ab",
        "abab",
        "elk ales",
        "the elk brewing company",
        "the elm brewing company",
    ]
    texts = sorted(
        {
            (key, mutate_text(rng, base_text))
            for key in "xy"
            for base_text in base_texts * 18
        }
    )
    expected = [
        (key, a, b, distance)
        for (key, a), (other_key, b) in combinations(texts, 2)
        if key == other_key and (distance := bounded_edit_distance(a, b, max_edits))
    ]

    df = create_df(spark, "key string, text string", texts)
    result_df = find_similar_pairs(df, ["key"], "text", max_edits, anchors_per_block)

    assert collect_sorted_tuples(result_df) == expected


@pytest.mark.parametrize("anchors_per_block", [64, 30], ids=["whole", "divided"])
def test_block_with_one_anchor_and_many_shorter_texts_is_salted(
    spark, hot_keys, capsys, anchors_per_block
):
    short_texts = [f"{number:02}" for number in range(60)]
    df = create_df(
        spark,
        "key string, text string",
        [("x", text) for text in [*short_texts, "123"]],
    )

    result_df = find_similar_pairs(
        df, ["key"], "text", max_edits=1, anchors_per_block=anchors_per_block
    )

    result_df.explain()
    assert "_lane" in capsys.readouterr().out
    assert collect_sorted_tuples(result_df) == [
        ("x", a, b, 1)
        for a, b in combinations(sorted([*short_texts, "123"]), 2)
        if bounded_edit_distance(a, b, 1)
    ]


def test_small_groups_are_shuffled_once(spark):
    df = create_df(
        spark, "key string, text string", [("x", "elk"), ("x", "elks"), ("y", "elm")]
    )

    result_df = find_similar_pairs(df, ["key"], "text", max_edits=2)

    plan = executed_plan(result_df).partition("Initial Plan")[0]
    assert plan.count("- Exchange") == 1 and "Generate" not in plan
    assert collect_sorted_tuples(result_df) == [("x", "elk", "elks", 1)]


@pytest.mark.parametrize("broadcast_rows", [10, 0], ids=["broadcast", "shuffled"])
def test_each_pair_is_returned_once_for_any_group_size(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    texts = [(size, "a" * length) for size in range(1, 8) for length in range(size)]

    result_df = find_similar_pairs(
        create_df(spark, "key int, text string", texts), ["key"], "text", 1, 2
    )

    assert collect_sorted_tuples(result_df) == [
        (size, text[:-1], text, 1) for size, text in texts if text
    ]


@pytest.mark.parametrize("anchors_per_block", [64, 2], ids=["whole", "divided"])
def test_similar_pairs_ignore_duplicate_texts_and_nulls(spark, anchors_per_block):
    texts = [
        (key, text) for key in ("x", None) for text in ("elk", "elks", "", None)
    ] * 2

    df = create_df(spark, "key string, text string", texts)
    result_df = find_similar_pairs(df, ["key"], "text", 1, anchors_per_block)

    assert collect_sorted_tuples(result_df) == [("x", "elk", "elks", 1)]


def test_near_duplicates_match_brute_force(spark, data_dir):
    listings_by_city = defaultdict(set)
    for row in table(data_dir, "silver_listings"):
        name, city = (
            (row[field] or "").lower().strip(" ") for field in ("name", "city")
        )
        if name and city and row["country"] and row["state"]:
            listings_by_city[row["country"], row["state"], city].add((row["id"], name))
    expected = {}
    for listings in listings_by_city.values():
        for (left_id, a), (right_id, b) in combinations(sorted(listings), 2):
            if (
                left_id != right_id
                and (distance := bounded_edit_distance(a, b, 2)) is not None
            ):
                expected[left_id, right_id] = min(
                    distance, expected.get((left_id, right_id), distance)
                )

    result_df = near_duplicate_listings(spark, data_dir)

    assert collect_sorted_tuples(result_df) == sorted(
        (*pair, distance) for pair, distance in expected.items()
    )


def test_long_names_are_compared_without_truncation(spark):
    base_text = "elk ales " * 600
    names = {"a": f"{base_text}one", "b": f"X{base_text}on", "c": f"{base_text}three"}
    silver_rows = [
        make_listing(listing_id, name=name, city="Aby")
        for listing_id, name in names.items()
    ]

    assert collect_sorted_tuples(
        find_near_duplicates(create_df(spark, schemas.SILVER, silver_rows), 2)
    ) == [("a", "b", 2)]


def test_all_ids_with_the_same_name_are_paired(spark):
    num_ids = 1_200
    silver_rows = [
        make_listing(f"{number:04}", city="Aby") for number in range(num_ids)
    ]
    silver_rows.append(make_listing("typo", name="Elk Ale", city="aby "))

    pairs_df = find_near_duplicates(create_df(spark, schemas.SILVER, silver_rows), 2)

    assert collect_sorted_tuples(pairs_df.groupBy("name_distance").count()) == [
        (0, num_ids * (num_ids - 1) // 2),
        (1, num_ids),
    ]


def test_hash_collisions_do_not_match_listings_across_cities(spark, monkeypatch):
    monkeypatch.setattr(
        matching, "_with_town_hash", lambda df: df.withColumn("town_hash", lit(0))
    )
    silver_rows = [
        make_listing("a", city="Aby"),
        make_listing("b", city="Aby", state="Y"),
    ]
    silver_rows += [
        make_listing("c", city="Bro"),
        make_listing("d", city="Bro", name="Elk Ale"),
    ]

    assert collect_sorted_tuples(
        find_near_duplicates(create_df(spark, schemas.SILVER, silver_rows), 2)
    ) == [("c", "d", 1)]


@pytest.mark.parametrize("others", [0, 20_000], ids=["mostly repeats", "few repeats"])
def test_near_duplicates_ignore_repeated_rows_and_missing_values(spark, others):
    silver_rows = [
        make_listing(f"{number}", city=f"Town {number}") for number in range(others)
    ]
    silver_rows += [make_listing("a", city="Aby")] * 1_200 + [
        make_listing("a", city="Aby", name="Elk Ale")
    ]
    silver_rows += [make_listing("b", city=" ABY", name="elk al")] * 2 + [
        make_listing(None, city="Aby")
    ]
    for field in ("name", "city", "country", "state"):
        for value in (None, ""):
            silver_rows += [
                make_listing(listing_id, **{"city": "Aby", field: value})
                for listing_id in "cd"
            ]

    assert collect_sorted_tuples(
        find_near_duplicates(create_df(spark, schemas.SILVER, silver_rows), 2)
    ) == [("a", "b", 1)]
