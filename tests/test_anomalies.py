"""Tests for ranking listings by anomaly score."""

from hoplake import schemas
from hoplake.models.anomalies import rank_anomalies
from hoplake.queries import predictions
from tests.support import create_df, make_listing, collect_sorted_tuples


def test_injected_anomalies_rank_first_within_their_country(spark):
    def make_row(listing_id: str, country: str, **overrides) -> dict:
        defaults = {
            "postal_code": "12345" if country == "A" else "AB1 2CD",
            "phone": "5550100",
        }
        coordinates = {"valid_latitude": 41.5, "valid_longitude": 12.5}
        return make_listing(
            listing_id, country=country, **defaults | coordinates | overrides
        )

    rows = [make_row(f"{country}{n}", country) for country in "AB" for n in range(40)]
    rows += [
        make_row("foreign-code", "A", postal_code="AB1 2CD"),
        make_row("far-away", "B", valid_longitude=-12.5),
        make_row("fails-a-check", "A", brewery_type=None, phone="1", postal_code="?"),
        make_row("breaks-a-value-rule", "B", valid_latitude=999.0),
        *[make_row("repeated", "B", phone="1", postal_code="?")] * 2,
    ]

    ranked_df = rank_anomalies(create_df(spark, schemas.SILVER, rows), review_pct=5)

    assert ranked_df.count() == 82
    assert collect_sorted_tuples(
        ranked_df.filter("anomaly_rank = 1")
    ) == collect_sorted_tuples(ranked_df.filter("for_review"))
    assert collect_sorted_tuples(
        ranked_df.filter("for_review"), "country", "id", "oddest_trait", "oddest_value"
    ) == [
        ("A", "foreign-code", "postal_code_form", "AA9 9AA"),
        ("B", "far-away", "map_tile", "40,-20"),
    ]


def test_ranks_by_descending_score_within_each_country(spark, data_dir):
    rows = predictions.listing_anomaly_scores(spark, data_dir).collect()

    for country in {row.country for row in rows}:
        ranked = sorted(
            (r.anomaly_rank, r.anomaly_score) for r in rows if r.country == country
        )
        ranks, scores = map(list, zip(*ranked))
        assert ranks == list(range(1, len(ranks) + 1))
        assert scores == sorted(scores, reverse=True)


def test_high_cardinality_feature_is_scored_with_exact_counts(spark):
    patterns = [format(i, "b").replace("0", "A") for i in range(1, 1_200)]
    postal_codes = patterns * 2 + [patterns[0]] * 6 + ["once"]
    rows = [
        make_listing(str(i), postal_code=code) for i, code in enumerate(postal_codes)
    ]

    ranked_df = rank_anomalies(create_df(spark, schemas.SILVER, rows), review_pct=1)

    assert collect_sorted_tuples(ranked_df.groupBy("anomaly_score").count()) == [
        (0, 8),
        (2, 2 * 1_198),
        (3, 1),
    ]
