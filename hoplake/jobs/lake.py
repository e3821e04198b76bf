"""End-to-end pipeline from landed API responses to the bronze, silver, gold and quality layers."""

import logging
import time
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import cache

from pyspark.sql import DataFrame

from hoplake.jobs.bronze import ingest
from hoplake.jobs.gold import count_listings
from hoplake.jobs.quality import record_metrics
from hoplake.jobs.silver import clean_layer
from hoplake.sources.folders import Folder
from hoplake.sources.layers import Overwrite, silver_layer
from hoplake.sources.scratch import new_path

log = logging.getLogger(__name__)

STEPS = ("ingest", "clean", "count", "check")

_RUN_DATE_MARKER = "run-date-"
_STARTED_MARKER = "started-"


@dataclass(frozen=True)
class LakePaths:
    """Storage paths of the four layers."""

    bronze: str
    silver: str
    gold: str
    quality: str

    @classmethod
    def under(cls, root: str) -> "LakePaths":
        return cls(
            f"{root}/bronze", f"{root}/silver", f"{root}/gold", f"{root}/quality"
        )


class StepFailed(RuntimeError):
    """Raised when a step has exhausted its retries, in this call or an earlier one."""

    def __init__(self, step: str, progress_path: str):
        super().__init__(
            f"Step {step!r} failed; resume with the progress folder {progress_path}"
        )
        self.step = step
        self.progress_path = progress_path


def run_lake(
    responses: DataFrame,
    runs: DataFrame,
    paths: LakePaths,
    run_date: date | None = None,
    *,
    max_records: int | None = None,
    overwrite: Overwrite = Overwrite.STATIC,
    progress_path: str | None = None,
    steps: Collection[str] = STEPS,
    retries: int = 1,
    retry_delay_seconds: float = 0,
) -> dict[str, object]:
    """Run the ingest, clean, count and check steps, passing data through the persisted layers.

    The run date (today in UTC by default) and completed steps are checkpointed in
    ``progress_path``. Rerunning with that path reuses the date and resumes at the first incomplete
    step. Each step overwrites its own output, so retries leave no partial or duplicate data.
    A scheduler can use ``steps`` to run each step as a separate task. A step never starts while
    the checkpoint shows that an upstream step failed.

    Returns the reports of the steps that ran in this call.
    """
    if unknown_steps := set(steps) - set(STEPS):
        raise ValueError(f"Unknown steps {sorted(unknown_steps)}; a run has {STEPS}")
    spark = responses.sparkSession
    progress = Folder(spark, progress_path or new_path(spark, "progress"))
    run_date = _pin_run_date(progress, run_date)
    # Memoize the read so that the last two steps list the silver files only once.
    read_silver = cache(silver_layer(spark, paths.silver).read)
    jobs = {
        "ingest": lambda: ingest(responses, runs, paths.bronze, max_records, overwrite),
        "clean": lambda: clean_layer(
            spark, paths.bronze, paths.silver, run_date, overwrite
        ),
        "count": lambda: count_listings(read_silver(), paths.gold, run_date, overwrite),
        "check": lambda: record_metrics(
            read_silver(), paths.quality, run_date, overwrite
        ),
    }
    reports = {}
    for step in sorted(steps, key=STEPS.index):
        if not _is_step_pending(progress, step):
            log.info("Step %r of the run for %s is finished already", step, run_date)
            continue
        progress.mark(f"{_STARTED_MARKER}{step}")
        try:
            reports[step] = _with_retries(jobs[step], retries, retry_delay_seconds)
        except Exception as error:
            raise StepFailed(step, progress.path) from error
        progress.mark(step)
    return reports


def _is_step_pending(progress: Folder, step: str) -> bool:
    """Return whether ``step`` is pending. Raise if an upstream step started but did not finish."""
    markers = progress.names()
    for upstream in STEPS[: STEPS.index(step)]:
        if f"{_STARTED_MARKER}{upstream}" in markers and upstream not in markers:
            raise StepFailed(upstream, progress.path)
    return step not in markers


def _pin_run_date(progress: Folder, requested_date: date | None) -> date:
    for marker in progress.names():
        if marker.startswith(_RUN_DATE_MARKER):
            pinned_date = date.fromisoformat(marker.removeprefix(_RUN_DATE_MARKER))
            if requested_date not in (None, pinned_date):
                raise ValueError(
                    f"{progress.path} belongs to the run for {pinned_date}"
                )
            return pinned_date
    run_date = requested_date or datetime.now(UTC).date()
    progress.mark(f"{_RUN_DATE_MARKER}{run_date}")
    return run_date


def _with_retries(
    step: Callable[[], object], retries: int, delay_seconds: float
) -> object:
    for _ in range(retries):
        try:
            return step()
        except Exception as error:
            log.warning("Trying the step again in %s s after: %s", delay_seconds, error)
            time.sleep(delay_seconds)
    return step()
