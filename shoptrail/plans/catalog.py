"""Discovery of jobs and their DuckDB reference queries, and periodic job execution."""

import inspect
import re
import time
from collections.abc import Callable, Iterator
from datetime import timedelta
from importlib import import_module, resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame

SUBJECTS = (
    "ingestion",
    "storage",
    "revenue",
    "shoppers",
    "monitoring",
    "training",
    "scoring",
)

_INCLUDE = re.compile(r"\$\{(\w+)\}")


def get_subject_jobs(subject: str) -> dict[str, Callable[..., DataFrame]]:
    """Return a subject area's jobs by name, in definition order."""
    module = import_module(f"{__package__}.{subject}.jobs")
    return {
        name: job
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every job by name."""
    return {
        name: job
        for subject in SUBJECTS
        for name, job in get_subject_jobs(subject).items()
    }


def run_periodically(
    job: Callable[[], DataFrame], interval: timedelta
) -> Iterator[DataFrame]:
    """Run a job repeatedly, starting at most once per `interval`, and yield each result.

    Runs against the same warehouse are incremental: each processes only newly arrived data.
    """
    while True:
        next_start = time.monotonic() + interval.total_seconds()
        yield job()
        time.sleep(max(0.0, next_start - time.monotonic()))


def expected_sql() -> dict[str, str]:
    """Return the DuckDB queries by job name, expanding `${name}` from `shared_sql/name.sql`."""
    root = resources.files(__package__)

    def render_sql(file: Traversable) -> str:
        sql = file.read_text("utf-8")
        return _INCLUDE.sub(
            lambda match: render_sql(root / "shared_sql" / f"{match[1]}.sql"), sql
        )

    return {
        file.name.removesuffix(".sql"): render_sql(file)
        for subject in SUBJECTS
        for file in sorted((root / subject).iterdir(), key=lambda file: file.name)
        if file.name.endswith(".sql")
    }
