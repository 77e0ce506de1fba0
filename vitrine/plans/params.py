"""Parameters of a monthly report run."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from vitrine.functions.periods import DEFAULT_CUTOFF_DAY, previous_month, reporting_month


@dataclass(frozen=True)
class ReportParams:
    """A run date, the allow-list of account managers and the cut-off day.

    The library never reads the clock: the run date is always given.
    """

    as_of: date
    managers: tuple[str, ...]
    cutoff_day: int = DEFAULT_CUTOFF_DAY

    @property
    def month(self) -> date:
        """First day of the reporting month M."""
        return reporting_month(self.as_of, self.cutoff_day)

    @property
    def previous(self) -> date:
        """First day of the month before M."""
        return previous_month(self.month)

    def for_month(self, month: date) -> "ReportParams":
        """The same run, moved to the cut-off day of ``month`` so that it reports ``month``."""
        return ReportParams(month.replace(day=self.cutoff_day), self.managers, self.cutoff_day)
