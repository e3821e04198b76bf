"""Tests for writing and scanning page files. The malformed bodies are synthetic."""

import pytest
from pyspark.sql.types import StringType

from hoplake.schemas import schema
from hoplake.session import settings
from hoplake.sources.page_files import (
    MalformedPagesError,
    scan_page_files,
    write_page_files,
)
from tests.support import (
    executed_plan,
    create_df,
    count_started_jobs,
    collect_sorted_tuples,
)

SCHEMA = schema(id=StringType(), city=StringType())
PAGES = [
    (7, 1, '[\r\n {"id": "a", "city": "Zürn"},\n {"id": "a"}\n]\n'),
    (7, 2, "[]"),
    (7, 3, '[{"id": "whole"}, {"id": "cut'),
    (2**40, -1, '[{"id": 12}]'),
]


@pytest.fixture
def folder(spark, tmp_path):
    path = tmp_path / "landed pages"
    write_page_files(
        create_df(spark, "run_id bigint, page int, body string", PAGES), str(path)
    )
    return path


def test_bodies_are_written_byte_for_byte(folder):
    written = {
        str(file.relative_to(folder)): file.read_bytes() for file in folder.rglob("*.*")
    }

    assert written == {
        f"run-{run_id}/page-{page}.json": body.encode() for run_id, page, body in PAGES
    }


def test_records_include_run_id_page_and_record_number(spark, folder):
    assert collect_sorted_tuples(
        scan_page_files(spark, str(folder), SCHEMA).records
    ) == [
        (7, 1, 1, "a", "Zürn"),
        (7, 1, 2, "a", None),
        (2**40, -1, 1, "12", None),
    ]


def test_malformed_files_are_reported(spark, folder, caplog):
    (folder / "run-7" / "page-4.json").write_bytes(b'[{"id": "\xff is not UTF-8"}]')

    scan = scan_page_files(spark, str(folder), SCHEMA)

    assert collect_sorted_tuples(scan.malformed, "run_id", "page") == [(7, 3), (7, 4)]
    assert "2 malformed page files" in caplog.text


def test_strict_scan_fails_only_on_malformed_files(spark, folder):
    with pytest.raises(MalformedPagesError, match="run-7/page-3.json"):
        scan_page_files(spark, str(folder), SCHEMA, strict=True)

    valid_scan = scan_page_files(
        spark, str(folder / f"run-{2**40}"), SCHEMA, strict=True
    )
    assert valid_scan.records.count() == 1


def test_empty_file_is_malformed(spark, folder):
    run_dir = folder / f"run-{2**40}"
    (run_dir / "page-2.json").touch()

    assert collect_sorted_tuples(
        scan_page_files(spark, str(run_dir), SCHEMA).malformed, "page"
    ) == [(2,)]
    with pytest.raises(MalformedPagesError, match="page-2.json"):
        scan_page_files(spark, str(run_dir), SCHEMA, strict=True)


def test_scan_results_do_not_reread_source_files(spark, folder):
    scan = scan_page_files(spark, str(folder), SCHEMA)

    for plan in map(executed_plan, (scan.records, scan.malformed)):
        assert "binaryFile" not in plan and "Exchange" not in plan


def test_scan_reads_and_counts_malformed_files_in_one_job(spark, folder, caplog):
    jobs_before = count_started_jobs(spark)

    scan_page_files(spark, str(folder), SCHEMA)

    assert count_started_jobs(spark) - jobs_before == 1
    assert "1 malformed page files" in caplog.text


@pytest.mark.parametrize("body", ["", "{}"])
def test_error_reports_malformed_file_count_and_example_paths(spark, tmp_path, body):
    for page in range(25):
        (tmp_path / f"page-{page}.json").write_text(body)

    with pytest.raises(MalformedPagesError, match="^25 malformed") as exc_info:
        scan_page_files(spark, str(tmp_path), SCHEMA, strict=True)

    examples = str(exc_info.value).partition("such as ")[2].split(", ")
    assert 1 < len(examples) <= 10 and examples == sorted(set(examples))
    assert set(examples) < {f"file:{file}" for file in tmp_path.iterdir()}


def test_strict_scan_accepts_empty_directory(spark, tmp_path):
    scan = scan_page_files(spark, str(tmp_path), SCHEMA, strict=True)

    assert scan.records.isEmpty() and scan.malformed.isEmpty()


def test_small_files_share_partitions_unless_open_cost_is_configured(spark, tmp_path):
    def count_scan_partitions() -> int:
        records_df = scan_page_files(spark, str(tmp_path), SCHEMA).records
        assert records_df.count() == 64
        return records_df.rdd.getNumPartitions()

    for page in range(64):
        (tmp_path / f"page-{page}.json").write_text('[{"id": "a"}]')
    open_cost_key = "spark.sql.files.openCostInBytes"

    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": "4m", open_cost_key: "4m"}
    ):
        assert count_scan_partitions() == 64
        spark.conf.unset(open_cost_key)
        assert count_scan_partitions() == 8
        assert spark.conf.get(open_cost_key, None) is None


def test_malformed_files_are_reported_together_without_dropping_records(
    spark, tmp_path, caplog
):
    (tmp_path / "run-1").mkdir()
    for page, body in enumerate(
        ['[{"id": null}, {}, {"id": ""}]', "", " ", "[null]", "{}"], 1
    ):
        (tmp_path / "run-1" / f"page-{page}.json").write_text(body)
    (tmp_path / "page-stray.json").write_text('[{"id": "a"}, {"id": "a"}]')

    scan = scan_page_files(spark, str(tmp_path), SCHEMA)

    assert "4 malformed page files, such as file:" in caplog.text
    assert collect_sorted_tuples(scan.malformed, "run_id", "page") == [
        (1, 2),
        (1, 3),
        (1, 4),
        (1, 5),
    ]
    assert collect_sorted_tuples(scan.records, "run_id", "page", "record_no", "id") == [
        (None, None, 1, "a"),
        (None, None, 2, "a"),
        (1, 1, 1, None),
        (1, 1, 2, None),
        (1, 1, 3, ""),
    ]


def test_strict_scan_fails_on_unterminated_string_before_newline(spark, tmp_path):
    (tmp_path / "page-1.json").write_text('[{"id": "cut\n}]')

    with pytest.raises(MalformedPagesError, match="1 malformed"):
        scan_page_files(spark, str(tmp_path), SCHEMA, strict=True)
