"""Atomic publishing of outputs by date and as the latest version.

A job writes to new, unreferenced directories and publishes them by writing one small JSON entry.
Readers therefore see either the old output or the new one, never a mix, and a job that fails
partway leaves published outputs unchanged. A catalog supports only one writer at a time.
"""

import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, date, datetime

from battedball.sources.files import Location

LATEST = "latest"
_DATED_ENTRY_PATTERN = re.compile(r"(\d{4}-\d{2}-\d{2})\.json")


def today() -> date:
    """Return the current date in UTC."""
    return datetime.now(UTC).date()


def new_version_location(parent: Location) -> Location:
    """Return a unique, timestamped location under ``parent``."""
    return parent / f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class Catalog:
    """A directory of ``<date>.json`` and ``latest.json`` entries, each describing one output."""

    root: Location

    def publish(
        self, day: date, entry: Mapping, latest_entry: Mapping | None = None
    ) -> None:
        """Write or overwrite the entry for ``day``, and update ``LATEST`` unless it is newer."""
        date_field = {"date": day.isoformat()}
        (self.root / f"{day}.json").write_json({**entry, **date_field})
        current_latest = self.find(LATEST)
        if current_latest is None or current_latest["date"] <= date_field["date"]:
            (self.root / f"{LATEST}.json").write_json(
                {**(latest_entry or entry), **date_field}
            )

    def find(self, version: date | str) -> dict | None:
        """Return the entry for a date or ``LATEST``, or None if it is not published."""
        try:
            return (self.root / f"{version}.json").read_json()
        except FileNotFoundError:
            return None

    def dates(self) -> list[date]:
        """Return the published dates in ascending order."""
        matches = map(_DATED_ENTRY_PATTERN.fullmatch, self.root.children())
        return [date.fromisoformat(match[1]) for match in matches if match]

    def get(self, version: date | str | None = None) -> dict:
        """Return an entry or raise if missing. Defaults to ``LATEST``, then the newest date."""
        for candidate in [version] if version else [LATEST, *reversed(self.dates())]:
            if entry := self.find(candidate):
                return entry
        raise FileNotFoundError(
            f"nothing is published in {self.root} as {version or LATEST}"
        )
