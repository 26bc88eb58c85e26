"""High-water marks for incremental jobs."""

from datetime import date

from parcelclock.paths import SharedPath


class FilingWatermark:
    """Tracks the last ingestion date processed. Each date is a new file, so a crash cannot corrupt it."""

    def __init__(self, folder: SharedPath):
        self._folder = folder

    def day(self) -> date | None:
        """Return the last processed date, or None if nothing has been processed."""
        return max(map(date.fromisoformat, self._folder.names("[0-9]*")), default=None)

    def advance(self, day: date) -> None:
        """Record that all rows ingested so far, up to and including ``day``, have been processed."""
        (self._folder / str(day)).write_text()
