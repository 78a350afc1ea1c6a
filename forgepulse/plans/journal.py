"""A journal that tracks which loads completed for each source date and which files they read.

A job that crashes mid-commit leaves a partially loaded day, which cannot be detected from the rows
alone. To detect it, the journal writes a marker file before and after each load, in a table
subfolder that readers ignore. The completion marker lists the lake files that were loaded.
"""

import datetime as dt
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager

from forgepulse.warehouse.table import Table

JOURNAL_FOLDER = "_loads"

# A lake file, identified by (source date, file name).
LakeFile = tuple[dt.date, str]


class LoadJournal:
    def __init__(self, table: Table):
        self._table = table
        self._folder = table.location / JOURNAL_FOLDER

    def attempts(self) -> dict[dt.date, int]:
        """Return each day's latest attempt number, which increases when a job modifies the day."""
        return {day: attempt for attempt, day, _ in sorted(self._markers())}

    def unfinished_days(self) -> set[dt.date]:
        """Return the days whose latest load started but never completed."""
        load_markers = sorted(
            marker for marker in self._markers() if marker[2] != "changed"
        )
        latest_states = {day: state for _, day, state in load_markers}
        return {day for day, state in latest_states.items() if state == "began"}

    def loaded_files(self, days: Collection[dt.date]) -> set[LakeFile]:
        """Return the files for `days` that were read by any completed load or merge."""
        return {
            (day, name)
            for attempt, day, state in self._markers()
            if state != "began" and day in days
            for name in (self._folder / f"{attempt}.{day}.{state}")
            .read_text()
            .splitlines()
        }

    @contextmanager
    def loading(
        self, days: Collection[dt.date], files: Iterable[LakeFile] = ()
    ) -> Iterator[None]:
        """Write start markers for `days` on entry, and completion markers if the block succeeds."""
        attempt = self._next_attempt()
        for day in days:
            (self._folder / f"{attempt}.{day}.began").write_text("")
        yield
        self._mark(attempt, days, "ended", files)

    def receipts(self, files: Iterable[LakeFile]) -> dict[str, str]:
        """Build completion markers for `files`, which `Table.append_whole` commits with the data."""
        attempt = self._next_attempt()
        return {
            f"{JOURNAL_FOLDER}/{attempt}.{day}.ended": text
            for day, text in _group_file_names_by_day(files).items()
        }

    def note_change(
        self, days: Iterable[dt.date], files: Collection[LakeFile] = ()
    ) -> None:
        """Record that an operation other than a load modified `days` and ingested `files`."""
        self._mark(
            self._next_attempt(), {*days, *(day for day, _ in files)}, "changed", files
        )

    def _mark(
        self,
        attempt: int,
        days: Iterable[dt.date],
        state: str,
        files: Iterable[LakeFile],
    ) -> None:
        file_names_by_day = _group_file_names_by_day(files)
        for day in days:
            # Write to a temporary file and rename it, so a partial marker is never visible.
            temp_file = self._folder / f"_{uuid.uuid4().hex}"
            temp_file.write_text(file_names_by_day[day])
            temp_file.rename(self._folder / f"{attempt}.{day}.{state}")

    def _next_attempt(self) -> int:
        return 1 + max(self.attempts().values(), default=0)

    def _markers(self) -> Iterator[tuple[int, dt.date, str]]:
        self._table.finish_pending()
        for name in self._folder.names():
            if not name.startswith("_"):
                attempt, day, state = name.split(".")
                yield int(attempt), dt.date.fromisoformat(day), state


def _group_file_names_by_day(files: Iterable[LakeFile]) -> dict[dt.date, str]:
    file_names_by_day = defaultdict(str)
    for day, name in sorted(files):
        file_names_by_day[day] += f"{name}\n"
    return file_names_by_day
