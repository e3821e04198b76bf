"""Test the fetch job against a fake directory API, without network requests."""

import json
from dataclasses import dataclass
from urllib.parse import parse_qs, urlsplit

import pytest

from hoplake.jobs.bronze import ingest
from hoplake.jobs.fetch import DirectoryUnavailable, fetch_run, refetch_missing
from hoplake.sources.directory import HttpResponse, Directory, http_get
from hoplake.sources.tables import FETCH_RUNS, LISTING_PAGES
from tests.support import collect_sorted_tuples


@dataclass(frozen=True)
class FakeListingApi:
    """Serve ``size`` records, with HTTP 503 for ``broken`` pages and ``[]`` for ``empty`` pages."""

    size: int
    broken: tuple[int, ...] = ()
    empty: tuple[int, ...] = ()
    short: tuple[int, ...] = ()

    def __call__(self, url: str) -> HttpResponse:
        query = parse_qs(urlsplit(url).query)
        page = int(query["page"][0])
        per_page = int(query["per_page"][0])
        if page in self.broken:
            return 503, None
        ids = range(self.size)[(page - 1) * per_page : page * per_page]
        ids = ids[: 0 if page in self.empty else 50 if page in self.short else None]
        return 200, json.dumps([{"id": str(listing_id)} for listing_id in ids])


def make_directory(fake_api: FakeListingApi) -> Directory:
    url = "https://directory.example/breweries?sort=id"
    return Directory(url, connections=2, attempts=2, pause_seconds=0, get=fake_api)


def loaded(spark, data_dir: str, max_records: int | None = None) -> int:
    landed_dfs = LISTING_PAGES.read(spark, data_dir), FETCH_RUNS.read(spark, data_dir)
    return ingest(*landed_dfs, f"{data_dir}/bronze", max_records).loaded


def test_fetch_stops_at_end_of_data_and_refetch_recovers_missing_pages(spark, tmp_path):
    data_dir = str(tmp_path)

    run_id = fetch_run(
        spark, make_directory(FakeListingApi(850, broken=(2,))), data_dir
    )

    responses_df = LISTING_PAGES.read(spark, data_dir)
    assert collect_sorted_tuples(responses_df.filter("http_status != 200"), "page") == [
        (2,),
        (2,),
    ]
    assert (responses_df.count(), loaded(spark, data_dir)) == (11, 650)

    refetch_missing(spark, make_directory(FakeListingApi(850)), data_dir, run_id)

    fetches = collect_sorted_tuples(
        LISTING_PAGES.read(spark, data_dir), "fetch_id", "page"
    )
    assert (len(dict(fetches)), fetches[-1][1], loaded(spark, data_dir)) == (12, 2, 850)


def test_max_records_limits_pages_and_run_ids_are_unique(spark, tmp_path):
    data_dir = str(tmp_path)

    for max_records in (0, 401):
        fetch_run(
            spark,
            make_directory(FakeListingApi(5_000)),
            data_dir,
            max_records=max_records,
        )

    assert collect_sorted_tuples(
        FETCH_RUNS.read(spark, data_dir), "run_id", "max_records"
    ) == [(1, 0), (2, 401)]
    pages = collect_sorted_tuples(LISTING_PAGES.read(spark, data_dir), "run_id", "page")
    assert pages == [(2, 1), (2, 2), (2, 3)]
    assert loaded(spark, data_dir, max_records=401) == 401


@pytest.mark.parametrize(("cap", "expected"), [(None, 1_450), (500, 500)])
def test_pagination_continues_past_short_and_empty_pages(
    spark, tmp_path, cap, expected
):
    fetch_run(
        spark,
        make_directory(FakeListingApi(2_000, empty=(5, 6), short=(2,))),
        str(tmp_path),
        cap,
    )

    assert loaded(spark, str(tmp_path), cap) == expected


def test_unavailable_api_fails_run_but_responses_are_stored(spark, tmp_path):
    with pytest.raises(DirectoryUnavailable, match="pages 1 to 2"):
        fetch_run(
            spark, make_directory(FakeListingApi(850, broken=(1, 2))), str(tmp_path)
        )

    assert (
        collect_sorted_tuples(LISTING_PAGES.read(spark, str(tmp_path)), "http_status")
        == [(503,)] * 4
    )


def test_http_get_does_not_raise_when_there_is_no_response(tmp_path):
    assert http_get((tmp_path / "absent.json").as_uri()) == (None, None)
