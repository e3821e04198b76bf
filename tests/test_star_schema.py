"""Test fact and dimension completeness, and surrogate key stability across loads."""

from hoplake import schemas
from hoplake.jobs.star_schema import DIMENSIONS, StarSchema
from hoplake.queries import counts, sql
from tests.support import (
    assert_same_table,
    create_df,
    make_listing,
    list_parquet_files,
    run_sql,
    collect_sorted_tuples,
)

FACT_VALUES_SQL = """
SELECT ingestion_date, id, brewery_type, country, state, city, count(*) AS breweries_qty
FROM {{cleaned_bronze}} GROUP BY ALL
"""


def test_facts_count_all_rows_and_dimension_keys_map_one_to_one(spark, data_dir):
    facts = counts.gold_star_schema(spark, data_dir).toArrow()

    expected = run_sql(data_dir, sql.expand_subqueries(FACT_VALUES_SQL))
    assert_same_table(facts.drop_columns(list(DIMENSIONS)), expected)
    for key_col, attribute_cols in DIMENSIONS.items():
        pairs = {
            (row[key_col], tuple(row[col] for col in attribute_cols))
            for row in facts.to_pylist()
        }
        assert len(pairs) == len(dict(pairs)) == len({member for _, member in pairs})


def test_incremental_load_preserves_keys_and_overwrites_only_its_partitions(
    spark, tmp_path
):
    star = StarSchema(spark, str(tmp_path))
    star.load(
        create_df(
            spark,
            schemas.BRONZE,
            [make_listing("m", 1), make_listing("n", 2, brewery_type=None)],
        )
    )
    first_day_files = list_parquet_files(f"{star.facts.path}/ingestion_date=2024-01-01")

    for _ in range(2):
        star.load(
            create_df(
                spark,
                schemas.BRONZE,
                [make_listing("a", 2, brewery_type=""), make_listing("m", 2)],
            )
        )

    assert collect_sorted_tuples(star.dimension("listing_key").read()) == [
        (1, "m"),
        (2, "n"),
        (3, "a"),
    ]
    assert collect_sorted_tuples(star.dimension("type_key").read()) == [
        (1, None),
        (2, "MICRO"),
        (3, ""),
    ]
    assert [
        row[0] for row in collect_sorted_tuples(star.facts.read(), "listing_key")
    ] == [1, 1, 3]
    assert first_day_files < list_parquet_files(star.facts.path)
