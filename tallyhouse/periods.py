"""Helpers for load periods, which are either years (integers) or days (dates)."""

from collections.abc import Iterable
from datetime import date, timedelta

Period = int | date


def shift_period(period: Period, offset: int) -> Period:
    """Shift `period` forward by `offset` periods, or backward if `offset` is negative."""
    return period + (timedelta(days=offset) if isinstance(period, date) else offset)


def span(start: Period, end: Period) -> list[Period]:
    """Return all periods from `start` to `end` inclusive; empty if `end` is before `start`."""
    length = (end - start).days if isinstance(start, date) else end - start
    return [shift_period(start, offset) for offset in range(length + 1)]


def get_month_starts(days: Iterable[date]) -> list[date]:
    """Return the sorted, distinct month start dates of `days`."""
    return sorted({day.replace(day=1) for day in days})


def parse(text: str) -> Period:
    """Parse a year such as `2022` or an ISO date such as `2023-01-31`."""
    return int(text) if text.removeprefix("-").isdigit() else date.fromisoformat(text)
