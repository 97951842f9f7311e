"""Fault injection that crashes a job immediately after one of its table writes is committed."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest import mock

from shoptrail.sources.files import Folder

CRASH_MESSAGE = "stopped on purpose"


class Crashes:
    """Injects a job failure after a set number of writes, tracked per warehouse directory."""

    def __init__(self):
        self._writes_left: dict[str, int] = {}

    def run(self, work_dir: str, max_writes: int, job: Callable[[], object]) -> bool:
        """Run a job, crashing it after `max_writes` table writes. Return whether it crashed."""
        self._writes_left[work_dir] = max_writes
        try:
            job()
        except Exception as exc:
            if CRASH_MESSAGE not in str(exc):
                raise
            return True
        finally:
            del self._writes_left[work_dir]
        return False

    @contextmanager
    def installed(self) -> Iterator["Crashes"]:
        original_publishing = Folder.publishing

        @contextmanager
        def patched_publishing(folder: Folder, name: str) -> Iterator[Folder]:
            work_dir = folder.path.partition("/tables/")[0]
            with original_publishing(folder, name) as staging_dir:
                yield staging_dir
                self._stop_if_due(work_dir)
            if work_dir in self._writes_left:
                self._writes_left[work_dir] -= 1
            self._stop_if_due(work_dir)

        with mock.patch.object(Folder, "publishing", patched_publishing):
            yield self

    def _stop_if_due(self, work_dir: str) -> None:
        if self._writes_left.get(work_dir, 1) <= 0:
            raise RuntimeError(CRASH_MESSAGE)
