"""Definitions of the four metrics: names, output columns, units and parameters."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from numbers import Integral

from landgauge.errors import ParameterError
from landgauge.functions.bands import EPOCHS
from landgauge.functions.seasons import SEASON_NAMES, SEASON_YEARS


@dataclass(frozen=True)
class Parameter:
    """A required parameter: an integer unless its choices are strings. Without choices, any integer is valid."""

    name: str
    choices: tuple[int, ...] | tuple[str, ...] = ()

    @property
    def is_text(self) -> bool:
        """Whether the parameter takes strings rather than integers."""
        return any(isinstance(choice, str) for choice in self.choices)

    def accepts(self, value: object) -> bool:
        """Return whether the value has the expected type, without coercion, and is allowed."""
        has_valid_type = isinstance(
            value, str if self.is_text else Integral
        ) and not isinstance(value, bool)
        return has_valid_type and (not self.choices or value in self.choices)


@dataclass(frozen=True)
class Metric:
    """A metric that produces one nullable numeric value per zone."""

    name: str
    column: str
    unit: str
    parameters: tuple[Parameter, ...]

    def check(self, arguments: Mapping[str, object]) -> None:
        """Raise ``ParameterError`` if a parameter is missing, unexpected or has an invalid value."""
        expected = {parameter.name for parameter in self.parameters}
        if missing := sorted(expected - set(arguments)):
            raise ParameterError(f"{self.name} needs the parameters {missing}.")
        if extra := sorted(set(arguments) - expected):
            raise ParameterError(f"{self.name} doesn't take the parameters {extra}.")
        for parameter in self.parameters:
            if not parameter.accepts(arguments[parameter.name]):
                allowed = (
                    f"one of {parameter.choices}" if parameter.choices else "an integer"
                )
                raise ParameterError(
                    f"{parameter.name} must be {allowed}, not {arguments[parameter.name]!r}."
                )


MIN_TREE_HEIGHT = Parameter("min_tree_height")

TEMPERATURE = Metric(
    "temperature",
    "temperature_c",
    "degC",
    (Parameter("year", SEASON_YEARS), Parameter("season", SEASON_NAMES)),
)
TREE_COVERAGE = Metric("tree_coverage", "tree_coverage_m2", "m2", (MIN_TREE_HEIGHT,))
URBANIZED_AREA = Metric(
    "urbanized_area", "urbanized_area_m2", "m2", (Parameter("year", EPOCHS),)
)
URBANIZATION_YEAR = Metric(
    "urbanization_year", "urbanization_year", "calendar_year", ()
)

METRICS = {
    metric.name: metric
    for metric in (TEMPERATURE, TREE_COVERAGE, URBANIZED_AREA, URBANIZATION_YEAR)
}
COLUMN_OF_METRIC = {name: metric.column for name, metric in METRICS.items()}
UNIT_OF_METRIC = {name: metric.unit for name, metric in METRICS.items()}
