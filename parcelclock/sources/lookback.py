"""The rolling window of ingestion dates that the report covers."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame

from parcelclock.functions import ColumnOrName, to_column
from parcelclock.functions.times import LOCAL_OFFSET_MINUTES

LOOKBACK_DAYS = 60


def local_now() -> datetime:
    """Return the current time in the business time zone, regardless of the host's time zone."""
    return datetime.now(timezone(timedelta(minutes=LOCAL_OFFSET_MINUTES))).replace(
        tzinfo=None
    )


@dataclass(frozen=True)
class Lookback:
    """A date window that starts ``days`` days before ``as_of``, inclusive.

    By default there is no upper bound, so a live run includes the latest data. To replay a past date,
    set ``closed``, which ends the window on ``as_of`` and excludes rows ingested later. The bounds
    are literals, which enables partition pruning and predicate pushdown.
    """

    as_of: date
    days: int = LOOKBACK_DAYS
    closed: bool = False

    def __post_init__(self) -> None:
        if self.days < 0:
            raise ValueError(
                f"a look-back of {self.days} days would start after its as-of date"
            )

    @property
    def start(self) -> date:
        """The first day of the window."""
        return self.as_of - timedelta(days=self.days)

    def covers(self, column: ColumnOrName) -> Column:
        """Check whether a date or timestamp falls within the window."""
        return self._within(
            to_column(column), self.start, self.as_of + timedelta(days=1)
        )

    def covers_text(self, column: ColumnOrName) -> Column:
        """Check whether a timestamp string, assuming it is valid, falls within the window.

        Valid timestamps sort lexicographically, so the predicate needs no parsing and can skip row groups.
        """
        return self._within(
            to_column(column), str(self.start), str(self.as_of + timedelta(days=1))
        )

    def scan(self, df: DataFrame, by: str = "dt") -> DataFrame:
        """Return the rows whose ``by`` column falls within the window."""
        return df.filter(self.covers(by))

    def filed(self, df: DataFrame) -> DataFrame:
        """Apply only the upper bound, excluding rows ingested after the end of a closed window."""
        return (
            df.filter(df.dt <= self.as_of) if self.closed and "dt" in df.columns else df
        )

    def _within(
        self, value: Column, start: date | str, end_exclusive: date | str
    ) -> Column:
        return (
            (value >= start) & (value < end_exclusive)
            if self.closed
            else value >= start
        )


# Named queries default to this fixed quarter-end date so that their results are reproducible
# across runs. The nightly job defaults to today instead.
DEFAULT_AS_OF = date(2024, 6, 30)
DEFAULT_WINDOW = Lookback(DEFAULT_AS_OF)
