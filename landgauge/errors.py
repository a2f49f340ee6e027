"""Exceptions for expected job failures."""


class ParameterError(ValueError):
    """Raised when a job parameter is missing, unexpected or out of range."""


class DataQualityError(ValueError):
    """Raised when an input or result fails a strict data quality check."""


class NoImageryError(ValueError):
    """Raised when no image intersects the bounding box of a required location."""


def require_positive(**parameters: int) -> None:
    """Raise ``ParameterError`` unless every value is a positive integer."""
    for name, value in parameters.items():
        if type(value) is not int or value < 1:
            raise ParameterError(f"{name} must be a positive integer, not {value!r}.")
