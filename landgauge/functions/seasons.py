"""UTC dates and meteorological seasons, independent of the session time zone.

Imagery is selected from a season's first day (inclusive) to its last day (exclusive). The last day is
intentionally excluded to match how the published seasonal temperatures were computed.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from landgauge.errors import ParameterError
from landgauge.functions.expressions import floor_div, literal

# In calendar order. Winter starts in December of the previous year.
SEASON_NAMES = ("winter", "spring", "summer", "autumn")
SEASON_YEARS = (2022, 2023, 2024, 2025)
SECONDS_PER_DAY = 86400


@dataclass(frozen=True)
class Season:
    """A three-month meteorological season in a given year."""

    year: int
    name: str

    def __post_init__(self):
        if self.name not in SEASON_NAMES:
            raise ParameterError(
                f"A season must be one of {SEASON_NAMES}, not {self.name!r}."
            )

    def __str__(self) -> str:
        return self.label

    @classmethod
    def from_label(cls, label: str) -> Season:
        """Parse a season label such as ``2024-winter``."""
        year, _, name = label.partition("-")
        return cls(int(year), name)

    @property
    def number(self) -> int:
        """A sequential integer encoding the year and season, stored in tables as ``season_no``."""
        return 4 * self.year + SEASON_NAMES.index(self.name)

    @property
    def label(self) -> str:
        """The season label, such as ``2024-winter``."""
        return f"{self.year}-{self.name}"

    @property
    def first_day(self) -> date:
        """The first calendar day, used as the inclusive lower bound for imagery."""
        return _first_day(self.number)

    @property
    def last_day(self) -> date:
        """The last calendar day, used as the exclusive upper bound for imagery."""
        return _first_day(self.number + 1) - timedelta(days=1)


SEASONS = tuple(Season(year, name) for year in SEASON_YEARS for name in SEASON_NAMES)


def _first_day(season_no: int) -> date:
    year, month = divmod(3 * season_no - 1, 12)
    return date(year, month + 1, 1)


def utc_date(timestamp: str) -> str:
    """Return the UTC calendar date of a timestamp."""
    return f"date_from_unix_date(int({floor_div(f'unix_seconds({timestamp})', SECONDS_PER_DAY)}))"


def in_date_range(timestamp: str, start: date, end: date) -> str:
    """Check whether a timestamp is in ``[start, end)``, with both bounds at midnight UTC."""
    return f"({timestamp} >= TIMESTAMP '{start} 00:00:00Z' AND {timestamp} < TIMESTAMP '{end} 00:00:00Z')"


def season_of(day: str) -> str:
    """Return the ``season_no`` for an imagery date, or null on the last day of a season."""

    def calendar_season(date_expr: str) -> str:
        return f"int((year({date_expr}) * 12 + month({date_expr})) div 3)"

    return f"if({calendar_season(day)} = {calendar_season(f'date_add({day}, 1)')}, {calendar_season(day)}, NULL)"


def season_number(year: str, name: str) -> str:
    """Return the ``season_no`` for a year and season name."""
    return f"int(4 * {year} + array_position({_season_names_array()}, {name}) - 1)"


def season_year(season_no: str = "season_no") -> str:
    """Extract the year from a season number."""
    return f"int({season_no} div 4)"


def season_name(season_no: str = "season_no") -> str:
    """Return the season name: ``winter``, ``spring``, ``summer`` or ``autumn``."""
    return f"{_season_names_array()}[{season_no} % 4]"


def season_label(season_no: str = "season_no") -> str:
    """Format a season number as a label such as ``2024-winter``."""
    return f"concat(string({season_year(season_no)}), '-', {season_name(season_no)})"


def season_first_day(season_no: str = "season_no") -> str:
    """Return the first calendar day of a season."""
    return f"add_months(make_date({season_year(season_no)}, 1, 1), 3 * ({season_no} % 4) - 1)"


def season_last_day(season_no: str = "season_no") -> str:
    """Return the last calendar day of a season."""
    return f"last_day(add_months({season_first_day(season_no)}, 2))"


def season_columns(season_no: str = "season_no") -> tuple[str, str]:
    """Return the ``season_year`` and ``season`` output columns."""
    return (
        f"{season_year(season_no)} AS season_year",
        f"{season_name(season_no)} AS season",
    )


def _season_names_array() -> str:
    return f"array({', '.join(map(literal, SEASON_NAMES))})"
