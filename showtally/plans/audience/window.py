"""The range of local dates that a report covers."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import datediff, lit

# Profile spans assume at most one age group change per user, so windows must be under ten years.
_MAX_DAYS = 3650


@dataclass(frozen=True)
class ReportWindow:
    """An inclusive range of `as_of` and the preceding `days` dates (29 dates by default)."""

    as_of: date
    days: int = 28

    def __post_init__(self):
        if not 0 <= self.days <= _MAX_DAYS:
            raise ValueError(
                f"a window looks back 0 to {_MAX_DAYS} days, not {self.days}"
            )

    @property
    def start(self) -> date:
        """The first date in the window."""
        return self.as_of - timedelta(days=self.days)

    @property
    def size(self) -> int:
        """The number of dates in the window."""
        return self.days + 1

    @property
    def dates(self) -> list[date]:
        """All dates in the window, in ascending order."""
        return [self.start + timedelta(days=offset) for offset in range(self.size)]

    def shifted(self, days: int) -> "ReportWindow":
        """Return a window of the same length that ends `days` later."""
        return ReportWindow(self.as_of + timedelta(days=days), self.days)

    def widened(self, days: int) -> "ReportWindow":
        """Return a window with the same end date that starts `days` earlier."""
        return ReportWindow(self.as_of, self.days + days)

    def day_index(self, date_col: Column | str) -> Column:
        """Return a date's zero-based offset from the start of the window."""
        return datediff(date_col, lit(self.start))
