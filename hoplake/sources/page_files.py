"""Read and write page files: ``FOLDER/run-RUN/page-PAGE.json``, each a JSON array of objects."""

import logging
import re
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote, unquote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    pmod,
    posexplode,
    regexp_extract,
    sort_array,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import StructType

from hoplake import schemas
from hoplake.functions.columns import named
from hoplake.functions.json_pages import parse_page_records, record_count
from hoplake.session import settings_if_unset
from hoplake.sources.folders import Folder
from hoplake.sources.scratch import materialize_and_measure

log = logging.getLogger(__name__)

_PAGE_PATH = r"/run-(-?[0-9]+)/page-(-?[0-9]+)\.json$"
_PATHS_IN_REPORT = 10

# Spark's default open cost of 4 MB per file would pack only a few small pages into each task.
_SCAN_SETTINGS = {"spark.sql.files.openCostInBytes": "512k"}


class MalformedPagesError(ValueError):
    """A strict scan found malformed page files."""


@dataclass(frozen=True)
class PageScan:
    """Scan result: the parsed ``records``, and the path, run and page of ``malformed`` files."""

    records: DataFrame
    malformed: DataFrame


def scan_page_files(
    spark: SparkSession,
    folder: str,
    schema: StructType = schemas.LISTING,
    *,
    strict: bool = False,
) -> PageScan:
    """Parse every page file under ``folder`` using the all-string ``schema``.

    Each record includes its ``run_id``, ``page`` and ``record_no`` (1-based position in the page).
    A malformed file yields no records and is logged; with ``strict`` it fails the scan. An empty
    file, such as one left by a failed download, counts as malformed.

    Each file is read once. Its records and parse status are stored in the shared scratch folder.
    """
    files_df = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter="page-*.json"
    )
    decoded_df = files_df.withColumn(
        "body", try_validate_utf8(col("content").cast("string"))
    )
    is_malformed = record_count("body").isNull().alias("is_malformed")
    parsed_records = parse_page_records("body", schema).alias("records")
    pages_df = decoded_df.select("path", is_malformed, parsed_records)
    with settings_if_unset(spark, _SCAN_SETTINGS):
        pages_df, metrics = materialize_and_measure(pages_df, **_scan_aggregates())
    status_df, metrics = _with_empty_files(
        pages_df.drop("records"), metrics, files_df.inputFiles()
    )
    _report_malformed_files(metrics, strict)

    run_and_page = [
        regexp_extract("path", _PAGE_PATH, 1).try_cast("long").alias("run_id"),
        regexp_extract("path", _PAGE_PATH, 2).try_cast("int").alias("page"),
    ]
    records_df = (
        pages_df.select(*run_and_page, "records")
        .select("run_id", "page", posexplode("records").alias("position", "record"))
        .select("run_id", "page", (col("position") + 1).alias("record_no"), "record.*")
    )
    return PageScan(
        records_df, status_df.filter("is_malformed").select("path", *run_and_page)
    )


def _with_empty_files(
    status_df: DataFrame, metrics: Row, uris: list[str]
) -> tuple[DataFrame, Row]:
    """Add zero-byte files, which Spark lists but does not scan, to the statuses and metrics."""
    if metrics.files == len(uris):
        return status_df, metrics
    paths = [re.sub("^([^:/]+):///", r"\1:/", unquote(uri)) for uri in uris]
    paths_df = status_df.sparkSession.createDataFrame(
        pa.table({"path": pa.array(paths, pa.string())})
    )
    status_df = paths_df.join(status_df, "path", "full").fillna(True, "is_malformed")
    return status_df, status_df.agg(*named(_scan_aggregates())).first()


def _scan_aggregates() -> dict[str, Column]:
    """Return aggregates for the total and malformed file counts and a sample of malformed paths."""
    bucket = when(col("is_malformed"), pmod(F.hash("path"), lit(_PATHS_IN_REPORT)))
    examples = [
        F.min(when(bucket == index, col("path"))) for index in range(_PATHS_IN_REPORT)
    ]
    return {
        "files": count("*"),
        "malformed": count_if("is_malformed"),
        "examples": concat_ws(", ", sort_array(array(*examples))),
    }


def _report_malformed_files(metrics: Row, strict: bool) -> None:
    if not metrics.malformed:
        return
    message = f"{metrics.malformed} malformed page files, such as {metrics.examples}"
    if strict:
        raise MalformedPagesError(message)
    log.warning(message)


def write_page_files(pages_df: DataFrame, folder: str) -> None:
    """Write the ``body`` of each ``run_id`` and ``page`` to its own file, byte for byte.

    Spark's text writer would add a newline and a folder per page, so tasks write through
    Arrow's file systems. Each file is committed by a rename, which makes task retries idempotent.
    """
    target = Folder(pages_df.sparkSession, folder)
    target.create()
    scheme, _, location = target.uri.partition(":")
    uri = f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            for run_id, page, body in zip(*batch.columns, strict=True):
                run_folder = f"{root}/run-{run_id}"
                temp_path = f"{run_folder}/.{uuid4().hex}"
                file_system.create_dir(run_folder)
                with file_system.open_output_stream(temp_path) as file:
                    file.write(body.as_buffer())
                file_system.move(temp_path, f"{run_folder}/page-{page}.json")
            yield batch.select(["page"])

    written_df = pages_df.select("run_id", "page", "body").mapInArrow(
        write_batches, "page int"
    )
    written_df.write.format("noop").mode("append").save()
