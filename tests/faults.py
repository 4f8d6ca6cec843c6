"""Fault injection helpers that simulate a process crash at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from hailhouse.sources.filesystem import FileSystem
from hailhouse.sources.table import TableSpec


class SimulatedCrash(BaseException):
    """Derives from ``BaseException`` so that the job's ``except Exception`` handlers cannot clean up."""


@contextmanager
def killed_before_commit(
    spec: TableSpec, commits_allowed: int = 0, by: type[BaseException] = SimulatedCrash
) -> Iterator[None]:
    """Crash the job after it writes rows for the table but before it commits them."""
    original_create_text = FileSystem.create_text
    commit_counter = count()

    def create_text_or_crash(fs: FileSystem, path: str, text: str) -> None:
        if (
            f"/{spec.layer}/{spec.name}/" in path
            and next(commit_counter) >= commits_allowed
        ):
            raise by
        original_create_text(fs, path, text)

    with patch.object(FileSystem, "create_text", create_text_or_crash):
        yield
