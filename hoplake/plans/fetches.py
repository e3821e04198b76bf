"""Parse landed API responses into records and report fetch errors.

A response is *usable* if its status is 200 and its body is a JSON array of objects. For each run
and page, the latest usable response is the one *used*.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_union,
    col,
    count,
    count_if,
    element_at,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    map_keys,
    map_values,
    max_by,
    posexplode,
    reverse,
    session_window,
    substr,
    substring,
    timestamp_seconds,
    transform,
    unix_seconds,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from hoplake import schemas
from hoplake.functions.columns import to_wide_integer, named, total
from hoplake.functions.json_pages import (
    json_type,
    parse_type_tagged_objects,
    parse_page_records,
    record_count,
)
from hoplake.functions.text import is_present
from hoplake.operators.groups import aggregate_preceding
from hoplake.operators.hot_keys import find_hot_keys
from hoplake.operators.joins import join_salted, anti_join_ids
from hoplake.sources.scratch import materialize_and_measure

HTTP_OK = 200
HTTP_THROTTLED = 429


def is_http_ok() -> Column:
    """Return whether the response has status 200. The result is never null."""
    return col("http_status").eqNullSafe(HTTP_OK)


def summarize_pages(responses: DataFrame) -> DataFrame:
    """Return one summary row per run and page, validating the bodies without retaining them.

    ``responses``, ``answered`` and ``usable`` count the page's total, HTTP 200 and usable responses.
    ``fetch_id`` and ``records`` describe the used response and are null if there is none.
    """
    with_record_counts = responses.withColumn(
        "records", when(is_http_ok(), record_count("body"))
    )
    usable_fetch_id = when(col("records").isNotNull(), col("fetch_id"))
    return with_record_counts.groupBy("run_id", "page").agg(
        count("*").alias("responses"),
        count_if(is_http_ok()).alias("answered"),
        count("records").alias("usable"),
        F.min("fetch_id").alias("first_fetch_id"),
        F.max(usable_fetch_id).alias("fetch_id"),
        max_by("records", usable_fetch_id).alias("records"),
    )


def outcome_counts() -> dict[str, Column]:
    """Build aggregates over ``summarize_pages`` output: responses by outcome and records used."""
    return {
        "responses": total("responses"),
        "failed": total("responses") - total("answered"),
        "malformed": total("answered") - total("usable"),
        "superseded": total("usable") - count("fetch_id"),
        "used": count("fetch_id"),
        "empty_pages": count_if(col("records") == 0),
        "records": total("records"),
    }


def audit_runs(page_summary: DataFrame, runs: DataFrame) -> DataFrame:
    """Return ``outcome_counts`` for every run, with zeros for runs that have no responses."""
    counts = outcome_counts()
    run_counts = page_summary.groupBy("run_id").agg(*named(counts))
    return (
        runs.select("run_id").join(run_counts, "run_id", "left").fillna(0, list(counts))
    )


def drop_superseded_responses(
    responses: DataFrame, refetched_pages: DataFrame, id_span: int
) -> DataFrame:
    """Drop responses superseded by a later fetch, identifying them without shuffling bodies.

    ``refetched_pages`` has the ``run_id``, ``page`` and ``fetch_id`` to keep for each page with
    multiple responses. ``id_span`` is the ``fetch_id_span`` of all pages.
    """
    page_keys = ["run_id", "page"]
    latest_fetches = refetched_pages.select(*page_keys, col("fetch_id").alias("winner"))
    ids = responses.select(*page_keys, "fetch_id")
    candidates = join_salted(
        ids,
        latest_fetches,
        page_keys,
        hot=find_hot_keys(ids, page_keys, at_most=id_span + 1),
    )
    superseded_ids = candidates.filter("fetch_id < winner").select("fetch_id")
    return anti_join_ids(responses, superseded_ids, "fetch_id", id_span)


def fetch_id_span() -> Column:
    """Build an aggregate over pages: the last used ``fetch_id`` minus the first landed one."""
    return zeroifnull(to_wide_integer(F.max("fetch_id")) - F.min("first_fetch_id"))


def select_pages_within_cap(
    page_summary: DataFrame, runs: DataFrame, cap: Column
) -> DataFrame:
    """Select the used responses that contain each run's first ``cap`` records.

    ``cap`` is an expression over ``runs``. In the result, ``before`` is the number of preceding
    records in the run and ``wanted`` is the number of records to take from the response.
    """
    pages = page_summary.filter("records > 0").select(
        "run_id", "page", "fetch_id", "records"
    )
    pages = aggregate_preceding(pages, ["run_id"], "page", "records", F.sum, "before")
    record_limit = least("records", greatest(cap, "before") - col("before")).cast("int")
    return (
        pages.fillna(0, "before")
        .join(runs, "run_id")
        .select("fetch_id", "before", record_limit.alias("wanted"))
        .filter("wanted > 0")
    )


def records_of_pages(pages: DataFrame, schema: StructType) -> DataFrame:
    """Parse page responses into records, skipping malformed bodies.

    ``pages`` must include the run's ``started_at``. If it was joined with the output of
    ``select_pages_within_cap``, only the first ``wanted`` records of each page are returned, and
    ``record_no`` is the record's 1-based position in its run.
    """
    records = parse_page_records("body", schema)
    if "wanted" in pages.columns:
        records = F.slice(records, 1, col("wanted"))
    else:
        pages = pages.withColumn("before", lit(None).cast("long"))
    record_no = (col("before") + col("position") + 1).alias("record_no")
    exploded = pages.select("*", posexplode(records).alias("position", "record"))
    return exploded.select("run_id", record_no, "page", "started_at", "record.*")


def parse_response_records(responses: DataFrame, schema: StructType) -> DataFrame:
    """Parse all usable responses into records; ``record_no`` is the 1-based position on the page."""
    return (
        responses.filter(is_http_ok())
        .select(
            "*",
            posexplode(parse_page_records("body", schema)).alias("position", "record"),
        )
        .select(
            "fetch_id",
            (col("position") + 1).alias("record_no"),
            "fetched_at",
            "record.*",
        )
    )


def get_unusable_responses(responses: DataFrame) -> DataFrame:
    """Return the unusable responses with an added ``reason`` column: failed or malformed."""
    unusable = responses.filter(~is_http_ok() | record_count("body").isNull())
    return unusable.withColumn(
        "reason", when(is_http_ok(), "malformed").otherwise("failed")
    )


def get_latest_bodies(responses: DataFrame) -> DataFrame:
    """Return the latest HTTP 200 response with a body per run and page, even if it is malformed."""
    ok_responses = responses.filter(is_http_ok() & is_present("body"))
    pages = ok_responses.groupBy("run_id", "page").agg(
        F.min("fetch_id").alias("first_fetch_id"), F.max("fetch_id").alias("fetch_id")
    )
    pages, (id_span,) = materialize_and_measure(pages, id_span=fetch_id_span())
    return drop_superseded_responses(
        ok_responses, pages.filter("first_fetch_id < fetch_id"), id_span
    )


def find_missing_page_ranges(page_summary: DataFrame) -> DataFrame:
    """Find page ranges with no usable response, from page 1 to each run's highest page."""
    pages = page_summary.filter("page >= 1").withColumn(
        "page", col("page").cast("long")
    )
    # Add a sentinel page after the highest one so that a gap at the end of the run is detected.
    sentinels = pages.groupBy("run_id").agg((F.max("page") + 1).alias("page"))
    covered_pages = (
        pages.filter("usable > 0").select("run_id", "page").unionByName(sentinels)
    )
    with_previous = aggregate_preceding(
        covered_pages, ["run_id"], "page", "page", F.max, "previous"
    )
    gap_start = zeroifnull("previous") + 1
    gap_end = col("page") - 1
    return with_previous.filter(gap_start <= gap_end).select(
        "run_id",
        gap_start.cast("int").alias("first_page"),
        gap_end.cast("int").alias("last_page"),
        (gap_end - gap_start + 1).alias("page_count"),
    )


def detect_schema_drift(
    responses: DataFrame, schema: StructType = schemas.LISTING
) -> DataFrame:
    """Count records per run, field and JSON type, including records missing a ``schema`` field.

    Most records share the same keys and types, so they are counted by layout first and only the
    distinct layouts are exploded. If a key is duplicated, its last occurrence is used.
    """
    type_tags = transform(map_values("record"), lambda value: substring(value, 1, 1))
    layouts = (
        responses.filter(is_http_ok())
        .select("run_id", explode(parse_type_tagged_objects("body")).alias("record"))
        .groupBy(
            "run_id", map_keys("record").alias("keys"), type_tags.alias("initials")
        )
        .agg(count("*").alias("records"))
        .withColumn(
            "keys", transform("keys", lambda prefixed_key: substr(prefixed_key, lit(2)))
        )
    )
    fields = layouts.withColumn(
        "field_name", explode(array_union("keys", lit(schema.names)))
    )
    position_from_end = array_position(reverse("keys"), col("field_name")).cast("int")
    observed_type = json_type(element_at("initials", -position_from_end))
    field_type = when(position_from_end == 0, "missing").otherwise(observed_type)
    return fields.groupBy(
        "run_id",
        "field_name",
        field_type.alias("json_type"),
        col("field_name").isin(schema.names).alias("in_schema"),
    ).agg(F.sum("records").alias("record_count"))


def detect_outages(
    responses: DataFrame, max_gap_seconds: int, min_failures: int
) -> DataFrame:
    """Sessionize each run's failed requests into outages, with time range, causes and page range.

    An outage continues while failures are at most ``max_gap_seconds`` apart, with timestamps
    truncated to the second. Failures are pre-aggregated per second, so the run's duration bounds
    the number of rows sorted.
    """
    status = col("http_status")
    failures_per_second = (
        responses.filter(~is_http_ok())
        .groupBy(
            "run_id", timestamp_seconds(unix_seconds("fetched_at")).alias("second")
        )
        .agg(
            F.min("fetched_at").alias("first_failure"),
            F.max("fetched_at").alias("last_failure"),
            count("*").alias("failures"),
            count_if(status == HTTP_THROTTLED).alias("throttled"),
            count_if(status.isNull()).alias("unanswered"),
            F.min("page").alias("first_page"),
            F.max("page").alias("last_page"),
        )
    )
    outage_window = session_window("second", f"{max_gap_seconds} seconds")
    outages = failures_per_second.groupBy("run_id", outage_window).agg(
        F.min("first_failure").alias("first_failure"),
        F.max("last_failure").alias("last_failure"),
        *[F.sum(name).alias(name) for name in ("failures", "throttled", "unanswered")],
        F.min("first_page").alias("first_page"),
        F.max("last_page").alias("last_page"),
    )
    return outages.filter(col("failures") >= min_failures).drop("session_window")


def find_cross_page_duplicates(responses: DataFrame) -> DataFrame:
    """Find ids that appear on more than one page of a run's used responses.

    If the result set shifts during pagination, some records are duplicated and as many are skipped.
    The bodies are parsed once, and only their ids are shuffled.
    """
    id_schema = StructType([schemas.LISTING["id"]])
    parsed = responses.filter(is_http_ok()).withColumn(
        "ids", parse_page_records("body", id_schema)["id"]
    )
    usable_fetch_id = when(isnotnull("ids"), col("fetch_id"))
    ids_per_page = parsed.groupBy("run_id", "page").agg(
        max_by("ids", usable_fetch_id).alias("ids")
    )
    return (
        ids_per_page.select(
            "run_id", "page", explode(array_distinct("ids")).alias("id")
        )
        .filter(is_present("id"))
        .groupBy("run_id", "id")
        .agg(
            count("*").alias("pages"),
            F.min("page").alias("first_page"),
            F.max("page").alias("last_page"),
        )
        .filter("pages > 1")
    )
