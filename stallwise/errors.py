"""Exceptions raised when a job's input fails validation."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date


class InputError(ValueError):
    """An argument, rule or input table is invalid. The message identifies it and the reason."""


class MissingColumnsError(InputError):
    """An input is missing required columns."""

    def __init__(self, source: str, columns: Iterable[str]):
        self.columns = list(columns)
        super().__init__(f"{source} lacks the columns: {', '.join(self.columns)}")


class MissingDaysError(InputError):
    """A daily input has no value for one or more requested days."""

    def __init__(self, input_name: str, days: Iterable[date]):
        self.days = list(days)
        super().__init__(f"no {input_name} for: {', '.join(map(str, self.days))}")
